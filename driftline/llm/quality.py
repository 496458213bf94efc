"""Text quality by votes of the nearest labelled documents in a latent space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.storage import widened
from driftline.llm.tokens import mix, slices, words

#: Hashed dimensions of the raw counts: character-class triples, then words.
SHAPES, TERMS = 1536, 512
_SMALL = " \n.,;:!?'\"-_()[]{}<>|/\\*#$%&@+="
_CLASS = np.full(256, 1, np.uint64)  # other ASCII
_CLASS[128:] = 2
_CLASS[[ord(c) for c in "0123456789"]] = 3
_CLASS[65:91], _CLASS[97:123] = 4, 5
_CLASS[[ord(c) for c in _SMALL]] = np.arange(6, 6 + len(_SMALL), dtype=np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """Labelled documents as unit vectors, and how to project others beside them."""

    scale: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    prior: float


def raw_counts(texts: pa.Array) -> np.ndarray:
    """Damped frequencies of hashed character-class triples, words and word repeats in whole texts."""
    found = words(texts)
    n, width = len(texts), SHAPES + TERMS + 2
    out = np.zeros((n, width), np.float32)
    if len(found.data) > 2:
        kinds = _CLASS[found.data]
        triple = (mix((kinds[:-2] << np.uint64(16)) | (kinds[1:-1] << np.uint64(8)) | kinds[2:]) % np.uint64(SHAPES)).astype(np.int64)
        start = np.arange(len(triple))
        row = np.searchsorted(found.offsets, start, "right") - 1
        inside = start + 2 < found.offsets[row + 1]  # a triple ends in the text it begins in
        row, triple = row[inside], triple[inside]
        out[:, :SHAPES] = np.bincount(row * SHAPES + triple, minlength=n * SHAPES).reshape(n, SHAPES)
    term = (found.hashes % np.uint64(TERMS)).astype(np.int64)
    rows = found.rows
    out[:, SHAPES : SHAPES + TERMS] = np.bincount(rows * TERMS + term, minlength=n * TERMS).reshape(n, TERMS)
    again = np.zeros(len(term), bool)
    again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (rows[1:] == rows[:-1])
    out[:, -2] = np.bincount(rows[again], minlength=n)
    out[:, -1] = found.counts
    size = np.maximum(found.counts, 1)[:, None]
    return np.sqrt(out / size)


def project(model: QualityModel, counts: np.ndarray) -> np.ndarray:
    vectors = (counts * model.scale) @ model.axes
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def fit_quality(docs: DataFrame, labels: DataFrame, references: int = 4096, dimensions: int = 48, neighbours: int = 15) -> QualityModel:
    """Learn from at most ``references`` labelled documents: ``docs(id, text)``, ``labels(id, label)``.

    The labelled rows with the smallest id hashes are taken, so reruns agree.  The references bound
    what is gathered and broadcast, whatever the size of the tables.  Null labels are left out.
    """
    chosen = labels.where("id is not null and label is not null").groupBy("id").agg(F.avg("label").alias("label")).join(docs.select("id"), "id", "left_semi")
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(references)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                raw = raw_counts(part.column("text")).astype(np.float16)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), pa.array([r.tobytes() for r in raw], pa.binary())], ["id", "label", "raw"])

    rows = docs.join(F.broadcast(chosen), "id").select("id", "label", "text").mapInArrow(counted, "id long, label double, raw binary").toArrow().sort_by("id")
    if not len(rows):
        return QualityModel(np.ones(SHAPES + TERMS + 2, np.float32), np.zeros((SHAPES + TERMS + 2, 1), np.float32), np.zeros((1, 1), np.float32), np.full(1, 0.5, np.float32), 1, 0.5)
    raw = np.frombuffer(b"".join(rows.column("raw").to_pylist()), np.float16).reshape(len(rows), -1).astype(np.float32)
    scale = np.log((1 + len(raw)) / (1 + (raw > 0).sum(axis=0))).astype(np.float32) + 1
    scaled = raw * scale
    _, axes = np.linalg.eigh(scaled.T @ scaled)
    known = rows.column("label").to_numpy().astype(np.float32)
    model = QualityModel(scale, np.ascontiguousarray(axes[:, ::-1][:, :dimensions]).astype(np.float32), np.zeros((0, 0), np.float32), known, min(neighbours, len(known)), float(known.mean()))
    return QualityModel(scale, model.axes, project(model, raw), known, model.neighbours, model.prior)


def votes(model: QualityModel, vectors: np.ndarray) -> np.ndarray:
    """Mean label of the nearest references, weighted by how much closer than the next one they are."""
    near = vectors @ model.vectors.T
    k = model.neighbours
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    close = np.maximum(np.take_along_axis(near, best, axis=1), 0) ** 8
    total = close.sum(axis=1)
    return np.where(total > 0, (close * model.labels[best]).sum(axis=1) / np.maximum(total, 1e-30), model.prior)


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1, computed from the whole text alone.

    Null and empty texts get the share of label 1 among the references.  All columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_column):
                vectors = project(shared.value, raw_counts(part.column(text_column)))
                marks = np.concatenate([votes(shared.value, vectors[i : i + 256]) for i in range(0, len(vectors), 256)])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.clip(marks, 0, 1), pa.float64())], [*part.schema.names, "quality_score"])

    fields = docs.drop("quality_score")
    return fields.mapInArrow(scored, widened(fields, quality_score="double"))

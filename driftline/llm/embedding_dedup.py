"""Near-duplicate embeddings: random hyperplanes propose pairs, exact cosines confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.components import connected_components, local_roots
from driftline.llm.storage import stored
from driftline.llm.tokens import groups
from driftline.llm.vectors import matrix, whole

#: Sign bits in a bucket and number of tables.  A pair at cosine 0.98 meets in no table with
#: probability (1 - (1 - acos(0.98) / pi)^10)^16, about 9 in a million.
BITS, TABLES = 10, 16
#: Vectors of a bucket that are compared as one block; larger buckets are compared block by block.
BLOCK = 1024


def hyperplanes(width: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((width, BITS * TABLES))


def _readable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good = whole(batch.column("vector"))
        rows = [np.array(v, np.float64) if ok else None for ok, v in zip(good, batch.column("vector").to_pylist())]
        scaled = [None if v is None or not v.any() else (v + 0.0).tobytes() for v in rows]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(scaled, pa.binary())], ["id", "label", "vector"])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            vectors = matrix(batch.column("vector").to_pylist())
            bits = (vectors @ hyperplanes(vectors.shape[1]) > 0).reshape(len(batch), TABLES, BITS)
            signs = (bits @ (1 << np.arange(BITS))).astype("<i2")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([s.tobytes() for s in signs], pa.binary()), pa.array(signs.tolist(), pa.list_(pa.int32()))], [*batch.schema.names, "signs", "buckets"])


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for group in groups(batches, ["label_key", "table", "bucket", "one", "two"]):
        if len(group) < 2:
            continue
        ids, copies, block = (group.column(c).to_numpy() for c in ("id", "copies", "block"))
        table, one, two = (group.column(c)[0].as_py() for c in ("table", "one", "two"))
        vectors = matrix(group.column("vector").to_pylist())
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        signs = np.frombuffer(b"".join(group.column("signs").to_pylist()), "<i2").reshape(len(ids), TABLES)
        close = vectors @ vectors.T >= least
        np.fill_diagonal(close, False)
        if one != two:
            close &= block[:, None] != block[None, :]
        linked = np.flatnonzero(close.any(axis=1))
        if not len(linked):
            continue
        close = close[np.ix_(linked, linked)]
        roots = local_roots(close)
        for earlier in range(table):  # a pair counts in the first table where it meets
            same = signs[linked, earlier]
            close &= same[:, None] != same[None, :]
        found = close @ copies[linked]
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(found.astype(np.int64)), pa.array(ids[linked[roots]])], ["id", "links", "root"])


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", cosine: float = 0.98) -> DataFrame:
    """Links between vectors of one label with at least this cosine: ``id_column, n_links, component_id, kept``.

    A vector that is null, empty, zero or holds a null or non-finite number has no links, nor has
    one without a label or id.  A shorter vector counts as filled with zeros.  Equal vectors are
    compared once and counted as often as they occur; rows that repeat an id count as vectors of
    their own and each comes out.  No pair leaves the task that compares it: tasks return counts and
    one tie for each linked vector.
    """
    source = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"), F.col(vector_column).alias("vector"))
    rows = stored(source.mapInArrow(_readable, "id long, label string, vector binary"), "vectors")
    usable = rows.where("id is not null and label is not null and vector is not null")
    heads = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("id").alias("copies"))
    signed = stored(heads.mapInArrow(_signed, "label string, vector binary, id long, copies long, signs binary, buckets array<int>"), "signed")

    spread = signed.withColumn("label_key", F.xxhash64("label")).select("*", F.posexplode("buckets").alias("table", "bucket")).drop("buckets", "label")
    bucket = ["label_key", "table", "bucket"]
    blocks = spread.groupBy(*bucket).agg(F.ceil(F.count("id") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = spread.join(blocks, bucket, "left").fillna(1, ["blocks"]).withColumn("block", block).withColumn("partner", partner)
    paired = placed.withColumn("one", F.least("block", "partner")).withColumn("two", F.greatest("block", "partner")).drop("blocks", "partner")
    keys = [*bucket, "one", "two"]
    ordered = paired.repartition(*keys).sortWithinPartitions(*keys)
    found = stored(ordered.mapInArrow(lambda b: _compare(b, cosine), "id long, links long, root long"), "near")

    counts = found.groupBy(F.col("id").alias("head")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "head")
    classes = signed.select("label", "vector", F.col("id").alias("head"), "copies").join(counts, "head", "left").join(parts, "head", "left")
    usable_id = F.when(F.col("id").isNotNull(), F.coalesce("component", "head", "id"))
    links = F.when(F.col("id").isNotNull(), F.coalesce(F.col("links"), F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).otherwise(0)
    return (
        rows.join(classes, ["label", "vector"], "left")
        .select(F.col("id").alias(id_column), links.alias("n_links"), usable_id.alias("component_id"))
        .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
    )

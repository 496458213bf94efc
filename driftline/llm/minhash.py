"""Near-duplicate documents by circulant MinHash, confirmed by exact Jaccard similarity.

One permutation of the hashed shingles and circular shifts of a second one give every signature
coordinate.  Bands of the signature propose groups, shingle sets confirm the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.llm.components import connected_components, local_roots
from driftline.llm.storage import stored
from driftline.llm.tokens import Words, groups, mix, slices, words

#: Bands times rows are the signature's coordinates.  A pair at similarity 0.8 shares no band with
#: probability (1 - 0.8^6)^40, about 5 in a million.
BANDS, ROWS = 40, 6
#: Share of equal coordinates at which two documents are compared in full.  Unrelated texts stay
#: far below; a pair at 0.8 stays above by over twelve standard deviations.
ALIKE = 0.4
#: Share of equal coordinates with a bucket's smallest id at which a document needs no further ties
#: there: whatever is 0.8 similar to it is then at least 0.5 similar to that id, and so tied to it too.
SETTLED = 0.7
#: Times that buckets are tied to their smallest id before what is left is compared pair by pair,
#: and the documents in a block of those comparisons.
TIE_ROUNDS, BLOCK_SKETCHES = 3, 1024
#: Shingles and documents that one task compares with each other at once.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1 << 17, 512


@dataclass(frozen=True)
class Similarity:
    """Documents are linked if ``100 * |A and B| >= percent * |A or B|`` over sets of word shingles."""

    shingle_words: int = 5
    percent: int = 80


def shingle_sets(found: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words counts as one shingle."""
    h, bounds = found.hashes, found.bounds
    n = len(h)
    rolled = np.zeros(n, np.uint64)
    for j in range(min(size, n)):
        rolled[: n - j] = mix(rolled[: n - j] * np.uint64(3) + h[j:])
    out = []
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(rolled[a : b - size + 1]))
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for word in h[a:b]:
                whole = mix(whole * np.uint64(3) + word)
            out.append(whole)
        else:
            out.append(h[:0])
    return out


def signature(shingles: np.ndarray, coordinates: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash: coordinate k is the least value of one permutation shifted by k."""
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    least = np.full(coordinates, 0xFFFFFFFF, np.uint32)
    first = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(first), 512):
        x = first[None, start : start + 512] + shifts
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        np.minimum(least, x.min(axis=1), out=least)
    return least


def _features(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    salts = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(words(part.column("text")), size)
            prints, sketches, bands = [], [], []
            for s in sets:
                if not len(s):
                    prints.append(None), sketches.append(None), bands.append(None)
                    continue
                low = signature(s)
                keys = salts.copy()
                for column in low.reshape(BANDS, ROWS).T:
                    keys = mix(keys * np.uint64(3) + column)
                place = np.arange(1, len(s) + 1, dtype=np.uint64)
                prints.append(np.array([len(s), (mix(s)).sum(), (mix(s ^ place)).sum()], np.uint64).tobytes())
                sketches.append((low & np.uint32(0xFF)).astype(np.uint8).tobytes())
                bands.append(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints, pa.binary()), pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "fingerprint", "sketch", "bands"],
            )


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(batch), -1) for c in ("left", "right"))
            share = (left == right).mean(axis=1)
            found = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(share >= SETTLED)], ["a", "b", "settled"])
            yield found.filter(pa.array(share >= ALIKE))


def _alike_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in groups(batches, ["band", "low", "high"]):
        ids = group.column("id").to_numpy()
        sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(len(ids), -1)
        roots = local_roots(np.stack([(sketches == own).mean(axis=1) >= ALIKE for own in sketches]))
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[roots])], ["a", "b"])


def proposed_ties(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """Ties ``(a, b)`` that bring alike documents of a bucket together.

    ``members`` has ``id, band`` and ``sketches`` has ``id, sketch``.  Members are tied to the smallest
    id of their bucket.  Those that are not close to it are tied to the smallest among themselves, and
    so on; what a few such rounds leave is compared in full, block by block.
    """
    ties, rest = [], members
    for _ in range(TIE_ROUNDS):
        firsts = rest.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last")
        inside = rest.join(firsts, "band").where("id <> first").select("band", F.col("id").alias("a"), F.col("first").alias("b"))
        sketched = inside.select("a", "b").distinct().join(sketches.toDF("a", "left"), "a").join(sketches.toDF("b", "right"), "b")
        found = stored(sketched.mapInArrow(_alike, "a long, b long, settled boolean"), "ties")
        ties.append(found.select("a", "b"))
        left = inside.join(found.where("settled"), ["a", "b"], "left_anti").select(F.col("a").alias("id"), "band")
        shared = left.groupBy("band").agg(F.count("id").alias("n")).where("n > 1")
        rest = stored(left.join(shared, "band").select("id", "band", "n"), "rest")
        if rest.isEmpty():
            return reduce(DataFrame.union, ties)
    blocks = F.ceil(F.col("n") / BLOCK_SKETCHES).cast("int")
    placed = rest.select("id", "band", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    keyed = placed.join(sketches, "id").select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "id", "sketch")
    keyed = keyed.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
    return reduce(DataFrame.union, [*ties, keyed.mapInArrow(_alike_in_blocks, "a long, b long")])


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs whose exact Jaccard similarity reaches ``percent``."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, column, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = shared > 1
    place = np.cumsum(common) - 1
    keep = common[column]
    member = np.zeros((len(sets), int(common.sum())), np.float32)
    member[owners[keep], place[column[keep]]] = 1
    both = np.rint(member @ member.T).astype(np.int64)
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)


def _confirm(batches: Iterator[pa.RecordBatch], like: Similarity) -> Iterator[pa.RecordBatch]:
    for group in groups(batches, ["cluster", "block", "other"]):
        group = group.combine_chunks()
        ids = group.column("id").to_numpy()
        sets = []
        for batch in group.to_batches():
            for part in slices(batch, "text"):
                sets += shingle_sets(words(part.column("text")), like.shingle_words)
        roots = local_roots(linked_sets(sets, like.percent))
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[roots])], ["a", "b"])


def _confirmed(rows: DataFrame, like: Similarity) -> DataFrame:
    """Links that hold on full shingle sets, as a tie of every document to one of its component."""
    keyed = rows.select("cluster", "block", "other", "id", "text").repartition("cluster", "block", "other")
    return keyed.sortWithinPartitions("cluster", "block", "other").mapInArrow(lambda b: _confirm(b, like), "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", like: Similarity = Similarity()) -> DataFrame:
    """Components of near-duplicate texts: ``id_column, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id reachable over links, ``kept`` marks that document.  A text
    that is null or without words has no shingles and no links.  Rows that repeat an id come out
    as often as they came in.  A null id takes part in no link: it stays alone with a null
    component and is kept.

    Texts with equal shingle sets are handled once.  Members of each band's bucket are tied to
    an alike one with a smaller id, not to all others.  Groups that such ties form are compared in blocks on full sets: every block with itself and with the
    first block, then documents that still stand apart with all blocks of their group.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    schema = "id long, n_shingles long, fingerprint binary, sketch binary, bands array<long>"
    features = stored(source.mapInArrow(lambda b: _features(b, like.shingle_words), schema), "minhash")

    classes = features.where("fingerprint is not null").groupBy("fingerprint").agg(F.min("id").alias("rep")).where("rep is not null")
    heads = stored(features.join(classes.select(F.col("rep").alias("id")), "id", "left_semi").select("id", "n_shingles", "sketch", "bands"), "heads")
    members = heads.select("id", F.explode("bands").alias("band"))
    clusters = stored(connected_components(proposed_ties(members, heads.select("id", "sketch"))), "clusters")

    sizes = clusters.join(heads.select("id", "n_shingles"), "id").groupBy("component").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("id") / BLOCK_DOCUMENTS)).cast("int").alias("blocks")
    )
    placed = clusters.join(sizes, "component").select(
        "id", F.col("component").alias("cluster"), "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block")
    )
    texts = stored(source.join(placed, "id"), "candidates")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    spread = texts.withColumn("other", F.explode(F.when(F.col("block") == 0, every).otherwise(F.array("block"))))
    ties = stored(_confirmed(spread.withColumn("block", F.lit(0)), like), "ties")

    if not texts.where("blocks > 1").isEmpty():
        joined = connected_components(ties).withColumnRenamed("component", "part")
        large = texts.where("blocks > 1").join(joined, "id", "left").withColumn("part", F.coalesce("part", "id"))
        main = large.groupBy("cluster", "part").count().groupBy("cluster").agg(F.max_by("part", F.struct("count", "part")).alias("main"))
        large = large.join(main, "cluster")
        apart = large.where("part <> main")
        chunks = apart.groupBy("cluster").agg(F.ceil(F.count("id") / BLOCK_DOCUMENTS).cast("int").alias("chunks"))
        chunk = F.pmod(F.xxhash64(F.col("id") + 1), F.col("chunks")).cast("int")
        both = apart.join(chunks, "cluster").select("cluster", F.explode(every).alias("block"), chunk.alias("other"), "id", "text").union(
            large.join(chunks, "cluster").select("cluster", "block", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"), "id", "text")
        )
        ties = ties.union(_confirmed(both, like))
    parts = connected_components(ties).withColumnRenamed("id", "rep")

    component = F.coalesce("component", "rep", "id")
    return (
        features.select("id", "n_shingles", "fingerprint")
        .join(classes, "fingerprint", "left")
        .join(parts, "rep", "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
    )

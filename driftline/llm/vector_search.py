"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are stored in blocks of consecutive ids with the greatest and least value of every
component.  For each query these give an upper bound on a block's scores.  Blocks are scored in the
order of their bounds until a bound falls below the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.storage import stored
from driftline.llm.tokens import groups
from driftline.llm.vectors import matrix, whole

#: Vectors in a block, blocks that one task holds at once, and queries that it answers together.
BLOCK, SHARD_BLOCKS, QUERIES = 1024, 64, 256


def quantised(vectors: np.ndarray, scale: float) -> np.ndarray:
    return np.floor(vectors * scale)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products of whole-valued rows; beyond 64 bits they stop at the limit."""
    most = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    if most < 2.0**53:
        return (left @ right.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in left], object) @ np.array([[int(x) for x in row] for row in right], object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], scale: float, size: int) -> Iterator[pa.RecordBatch]:
    held_ids, held = [], []

    def block(ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        columns = [[ids.tobytes()], [rows.tobytes()], [rows.shape[1]]]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.binary(), pa.int32()))], ["ids", "rows", "width"])

    for batch in batches:
        batch = batch.filter(pa.array(whole(batch.column("vector"))))
        held_ids += batch.column("id").to_pylist()
        held += [np.array(v, np.float64).tobytes() for v in batch.column("vector").to_pylist()]
        while len(held) >= size:
            yield block(np.array(held_ids[:size], np.int64), quantised(matrix(held[:size]), scale))
            held_ids, held = held_ids[size:], held[size:]
    if held:
        yield block(np.array(held_ids, np.int64), quantised(matrix(held), scale))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search_blocks(queries: np.ndarray, own: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The k best rows of ``blocks`` (ids, rows) for each query: scores and ids, ties to smaller ids."""
    high, low = (np.stack([f(rows, axis=0) for _, rows in blocks]) for f in (np.max, np.min))
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    bounds += np.abs(bounds) * 1e-12  # above any rounding of very large numbers
    order = np.argsort(-bounds, axis=1, kind="stable")
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
    least = np.full(len(queries), -np.inf)
    for turn in range(len(blocks)):
        following = order[:, turn]
        open_ = bounds[np.arange(len(queries)), following] >= least
        if not open_.any():
            break
        for b in np.unique(following[open_]):
            asking = np.flatnonzero(open_ & (following == b))
            ids, rows = blocks[b]
            for q, scores in zip(asking, products(queries[asking], rows)):
                near = np.flatnonzero((scores >= least[q]) & (ids != own[q]))
                if len(near):
                    found[q] = best(np.concatenate([found[q][0], scores[near]]), np.concatenate([found[q][1], ids[near]]), k)
                    if len(found[q][0]) == k:
                        least[q] = found[q][0][-1]
    return found


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for group in groups(batches, ["part", "shard"]):
        blocks, asked = [], []
        for row in group.to_pylist():
            ids = np.frombuffer(row["ids"], np.int64)
            (asked if row["asked"] else blocks).append((ids, np.frombuffer(row["rows"], np.float64).reshape(len(ids), -1)))
        if not blocks or not asked:
            continue
        width = max(rows.shape[1] for _, rows in blocks + asked)
        blocks, asked = ([(ids, np.pad(rows, ((0, 0), (0, width - rows.shape[1])))) for ids, rows in x] for x in (blocks, asked))
        for own, queries in asked:
            found = search_blocks(queries, own, blocks, k)
            sizes = [len(s) for s, _ in found]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(own, sizes)), pa.array(np.concatenate([i for _, i in found])), pa.array(np.concatenate([s for s, _ in found]))], ["query_id", "id", "score"])


def top_matches(vectors: DataFrame, queries: Column, k: int = 10, scale: float = 1024, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each row where ``queries`` holds, its ``k`` best other rows: ``query_id, rank, id_column, score``.

    Components are ``floor(scale * x)``, scores their integer inner products, ties go to the smaller
    id.  Vectors that are null, empty or hold a null or non-finite number, and rows without an id,
    take no part.  A shorter vector counts as filled with zeros.  A row is never matched with rows of
    its own id; rows that repeat an id are matched once.  With fewer than ``k`` others all come out.
    """
    source = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asked")).where("id is not null").dropDuplicates(["id"])
    schema = "ids binary, rows binary, width int"
    ranged = source.repartitionByRange("id").sortWithinPartitions("id")
    blocks = stored(ranged.select("id", "vector").mapInArrow(lambda b: _blocks(b, scale, BLOCK), schema), "blocks")
    asked = stored(source.where("asked").select("id", "vector").repartitionByRange("id").mapInArrow(lambda b: _blocks(b, scale, QUERIES), schema), "queries")
    shards = max(1, -(-blocks.count() // SHARD_BLOCKS))
    parts = max(1, -(-asked.count() // 4))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def one(n: int) -> Column:
        return F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")

    sides = blocks.select(every(parts).alias("part"), one(shards).alias("shard"), F.lit(False).alias("asked"), "ids", "rows").union(
        asked.select(one(parts).alias("part"), every(shards).alias("shard"), F.lit(True).alias("asked"), "ids", "rows")
    )
    found = sides.repartition(parts * shards, "part", "shard").sortWithinPartitions("part", "shard").mapInArrow(lambda b: _search(b, k), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")

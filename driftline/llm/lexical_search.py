"""The best documents for each of some texts by weighted terms, found in quadtrees of term by document.

Documents are cut into blocks.  The cells of a block, one for each term in a document, lie in a square
grid that is halved in both directions again and again.  Only quarters with cells are kept, each as
one bit in its parent, together with the largest impact below it.  A search follows the rows of all
its terms down the tree at once: the weighted sum of their maxima bounds the score of every document
in a range, so the most promising ranges are opened first and the rest is left when its bounds
fall below the scores already found.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.storage import stored
from driftline.llm.tokens import slices, words

#: A block is full at so many documents or cells.
BLOCK_DOCUMENTS, BLOCK_CELLS = 1 << 14, 1 << 20
#: Text of the searches that are made in one pass over the documents, in bytes.
PASS_BYTES = 16 << 20
#: Ranges that are opened together.
OPENED = 256
#: One block in so many is searched first, for scores that the best of all blocks reach at least.
FIRST_BLOCKS = 50

SEPARATORS = np.zeros(256, bool)
SEPARATORS[:128] = [not chr(b).isalnum() for b in range(128)]

#: Quarters present in each set of quarters before a given one.
_BEFORE = np.array([[bin(s & ((1 << q) - 1)).count("1") for q in range(4)] for s in range(16)], np.int32)

BLOCK = "ids array<bigint>, sizes array<int>, terms array<int>, places array<int>, times array<int>, frequencies array<int>"


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero bit before each of the low 31 bits."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


@dataclass(frozen=True)
class Level:
    """Squares of one size: the quarters of each that hold cells, the number of its first quarter, and its maximum.

    A last, empty square stands for all that aren't there.
    """

    quarters: np.ndarray
    first: np.ndarray
    maxima: np.ndarray


class ImpactTree:
    """A quadtree over (term, document) cells with the largest impact of every square."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray) -> None:
        side = int(max(terms.max(initial=0), documents.max(initial=0)))
        self.height = side.bit_length()
        codes = _spread(terms) << np.uint64(1) | _spread(documents)
        order = np.argsort(codes)
        codes, maxima = codes[order], impacts[order].astype(np.int64)
        nothing = np.zeros(len(codes) + 1, np.uint8)
        self.levels = [Level(nothing, nothing, np.append(maxima, 0))]
        for _ in range(self.height):
            above = codes >> np.uint64(2)
            first = np.flatnonzero(np.diff(above, prepend=~above[:1]))
            quarters = np.bitwise_or.reduceat(np.uint8(1) << (codes & np.uint64(3)).astype(np.uint8), first) if len(first) else np.zeros(0, np.uint8)
            maxima = np.maximum.reduceat(maxima, first) if len(first) else maxima
            self.levels.append(Level(np.append(quarters, np.uint8(0)), np.append(first, 0), np.append(maxima, 0)))
            codes = above[first]
        self.levels.reverse()

    def halves(self, level: int, squares: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each range (row) and term (column), the squares in the two halves of the range."""
        here, none = self.levels[level], len(self.levels[level + 1].maxima) - 1
        quarters, first = here.quarters[squares], here.first[squares]
        lower = 2 * (terms >> (self.height - level - 1) & 1)
        return tuple(np.where(quarters >> (lower + half) & 1, first + _BEFORE[quarters, lower + half], none) for half in (0, 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, kept: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``kept`` best documents that score at least ``least``, smaller ids first among equals."""
        scores, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        turn = count()
        root = np.zeros((1, len(terms)), np.int64)
        bound = self.levels[0].maxima[root] @ weights
        waiting = [(-int(bound[0]), next(turn), 0, np.zeros(1, np.int64), root, bound)]
        while waiting and -waiting[0][0] >= least:
            _, _, level, ranges, squares, bounds = heapq.heappop(waiting)
            open_ = bounds >= least
            ranges, squares, bounds = ranges[open_], squares[open_], bounds[open_]
            if level == self.height:  # ranges are single documents, bounds their scores
                scores, found = np.concatenate([scores, bounds]), np.concatenate([found, ids[ranges]])
                order = np.lexsort((found, -scores))[:kept]
                scores, found = scores[order], found[order]
                if len(scores) == kept:
                    least = max(least, int(scores[-1]))
                continue
            squares = np.concatenate(self.halves(level, squares, terms))
            ranges = np.concatenate([2 * ranges, 2 * ranges + 1])
            bounds = self.levels[level + 1].maxima[squares] @ weights
            order = np.flatnonzero(bounds >= least)
            order = order[np.argsort(-bounds[order], kind="stable")]
            for part in (order[:OPENED], order[OPENED:]):
                if len(part):
                    heapq.heappush(waiting, (-int(bounds[part[0]]), next(turn), level + 1, ranges[part], squares[part], bounds[part]))
        return found, scores


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch, "text")):
        found = words(part.column("text"), SEPARATORS)
        yield pa.record_batch({"item_id": part.column("item_id").take(pa.array(found.rows)), "term": found.hashes.view(np.int64)})


def _blocks(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Blocks of documents with the cells of the terms in ``vocabulary``."""
    held: list[tuple[np.ndarray, ...]] = []
    documents = cells = 0

    def block() -> pa.RecordBatch:
        columns = [np.concatenate(x) for x in zip(*held)]
        frequencies = np.bincount(columns[2], minlength=len(vocabulary))
        kinds = [pa.int64(), *[pa.int32()] * 5]
        names = [c.split()[0] for c in BLOCK.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([x], pa.list_(kind)) for x, kind in zip([*columns, frequencies], kinds)], names)

    for part in (part for batch in batches for part in slices(batch, "text")):
        found = words(part.column("text"), SEPARATORS)
        filled = np.flatnonzero(found.counts)
        at = np.searchsorted(vocabulary, hashes := found.hashes.view(np.int64))
        at[at == len(vocabulary)] = 0
        known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(at), bool)
        place = np.zeros(len(part), np.int64)
        place[filled] = np.arange(len(filled))
        keys, times = np.unique(place[found.rows[known]] * len(vocabulary) + at[known], return_counts=True)
        ids = part.column("doc_id").to_numpy(zero_copy_only=False)[filled]
        held.append((ids, found.counts[filled], keys % max(1, len(vocabulary)), documents + keys // max(1, len(vocabulary)), times))
        documents, cells = documents + len(filled), cells + len(keys)
        if documents >= BLOCK_DOCUMENTS or cells >= BLOCK_CELLS:
            yield block()
            held, documents, cells = [], 0, 0
    if documents:
        yield block()


@dataclass(frozen=True)
class Searches:
    """What a pass looks for: terms (as places in the vocabulary) and weights of each item, and least scores."""

    terms: list[np.ndarray]
    weights: np.ndarray
    least: np.ndarray
    documents: int
    length: int
    kept: int

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best documents of all blocks in a task, for every item."""
        least = self.least.copy()
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.terms]
        for batch in batches:
            for row in range(len(batch)):
                ids, sizes, terms, places, times = (batch.column(i)[row].values.to_numpy().astype(np.int64) for i in range(5))
                order = np.lexsort((ids, sizes))  # documents of like length have like impacts
                rank = np.empty_like(order)
                rank[order] = np.arange(len(order))
                spread = 50 + 50 * sizes * self.documents // self.length
                tree = ImpactTree(terms, rank[places], 1_000_000_000 * times // (1000 * times + 20 * spread[places]))
                for i, wanted in enumerate(self.terms):
                    found, scores = tree.best(wanted, self.weights[wanted], ids[order], self.kept, int(least[i]))
                    if len(found):
                        found, scores = np.concatenate([best[i][0], found]), np.concatenate([best[i][1], scores])
                        top = np.lexsort((found, -scores))[: self.kept]
                        best[i] = found[top], scores[top]
                        if len(top) == self.kept:
                            least[i] = max(least[i], scores[top[-1]])
        for i, (found, scores) in enumerate(best):
            yield pa.record_batch({"item": np.full(len(found), i), "doc_id": found, "score": scores})


def _pass(docs: DataFrame, items: DataFrame, kept: int) -> DataFrame:
    """The best documents for a bounded number of items."""
    spark = docs.sparkSession
    pairs = items.mapInArrow(_term_rows, f"item_id {items.schema['item_id'].dataType.simpleString()}, term bigint").distinct().toArrow()
    names = pairs.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
    vocabulary, at = np.unique(pairs.column("term").to_numpy(), return_inverse=True)
    owner = names.indices.to_numpy()
    order = np.argsort(owner, kind="stable")
    terms = np.split(at[order], np.flatnonzero(np.diff(owner[order])) + 1) if len(at) else []
    blocks = stored(docs.mapInArrow(lambda b: _blocks(b, vocabulary), BLOCK), "term-cells")
    sizes = blocks.agg(F.sum(F.size("ids")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    documents, length = sizes[0] or 0, sizes[1] or 1
    holding = np.zeros(len(vocabulary), np.int64)
    for row in blocks.select(F.posexplode("frequencies").alias("term", "n")).groupBy("term").agg(F.sum("n").alias("n")).collect():
        holding[row.term] = row.n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    cells = blocks.select("ids", "sizes", "terms", "places", "times")

    def best(rows: DataFrame, least: np.ndarray) -> DataFrame:
        shared = spark.sparkContext.broadcast(Searches(terms, weights, least, documents, length, kept))
        found = rows.mapInArrow(lambda b: shared.value.run(b), "item bigint, doc_id bigint, score bigint")
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= kept)

    least = np.ones(len(terms), np.int64)
    first = cells.where(F.pmod(F.xxhash64(F.element_at("ids", 1)), F.lit(FIRST_BLOCKS)) == 0)
    for row in best(first, least).where(F.col("rank") == kept).collect():
        least[row.item] = row.score
    named = spark.createDataFrame(pa.table({"item": pa.array(range(len(terms)), pa.int64()), "item_id": names.dictionary}))
    return best(cells, least).join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, kept: int = 50) -> DataFrame:
    """The ``kept`` highest-scoring of all ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Terms are runs of letters, digits and non-ASCII characters; A to Z count as lower case.  A term
    weighs 1000 times the logarithm of how rare it is among documents; its impact grows with its
    occurrences in a document and falls with the document's length.  A score sums weight times
    impact over the distinct terms of an item, in whole numbers.

    Returns item_id, rank (from 1), doc_id and score; only scores above 0, equal ones by smaller
    doc_id.  Documents without terms or without an id take no part, and an item without terms finds
    nothing.  Rows of items that share an id are one item.  Repeated documents each count.  Other
    columns don't matter; empty tables give no rows.  Items of more than ``PASS_BYTES`` of text are
    searched in several passes.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    items = items.select("item_id", "text")
    passes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    group = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = _pass(docs, items.where(group == 0), kept)
    for i in range(1, passes):
        found = found.union(_pass(docs, items.where(group == i), kept))
    return found

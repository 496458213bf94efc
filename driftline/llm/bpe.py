"""Byte-level BPE by replaying the merges over all distinct pieces of a body of text at once.

An inverted index leads from each merge rank to the places where its token pair stands.  Ranks are
applied in order; a merge touches only its two neighbours, whose new pairs join the index.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from driftline.llm.storage import widened
from driftline.llm.token_columns import token_columns

#: How a text is split before encoding: contractions, letters, numbers, other marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""".replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
#: Rows that are decoded at once.
ROWS = 1000


@dataclass(frozen=True)
class Merges:
    """Tokens by id, and the merge of each pair of tokens whose bytes together are a token."""

    tokens: list[bytes]
    ids: dict[bytes, int]
    pairs: np.ndarray
    ranks: np.ndarray
    singles: np.ndarray


@lru_cache(maxsize=2)
def read_merges(path: str) -> Merges:
    """Read a rank file: on each line a token in base64 and its rank, which is its id."""
    with open(path, "rb") as lines:
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ids.values()) + 1)
    pairs, ranks = [], []
    for token, rank in ids.items():
        tokens[rank] = token
        for i in range(1, len(token)):
            left, right = ids.get(token[:i]), ids.get(token[i:])
            if left is not None and right is not None:
                pairs.append(left << 32 | right)
                ranks.append(rank)
    order = np.argsort(np.array(pairs, np.int64))
    singles = np.array([ids[bytes([b])] for b in range(256)], np.int64)
    return Merges(tokens, ids, np.array(pairs, np.int64)[order], np.array(ranks, np.int64)[order], singles)


def encode_piece(merges: Merges, piece: bytes) -> list[int]:
    """Ids of one piece, always merging its lowest-ranked pair next, from the left."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, i = min((merges.ids.get(a + b, 1 << 40), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == 1 << 40:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [merges.ids[p] for p in parts]


def encode_pieces(merges: Merges, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pieces one after another, and where each piece's ids begin and end."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    n = len(data)
    ends = np.cumsum(np.array([len(p) for p in pieces], np.int64))
    token = np.append(merges.singles[data], -1)
    after, before = np.arange(1, n + 2), np.arange(-1, n)  # place n stands for the end of a piece
    last = np.zeros(n + 1, bool)
    last[ends[ends > 0] - 1] = True
    after[last] = n
    before[ends[(ends > 0) & (ends < n)]] = n
    before[:1] = n
    alive = np.ones(n, bool)

    def rank_at(at: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each place; -1 where none can be merged."""
        right = after[at]
        pair = token[at] << 32 | np.where(right < n, token[right], 0)
        found = np.minimum(np.searchsorted(merges.pairs, pair), len(merges.pairs) - 1)
        return np.where((right < n) & (merges.pairs[found] == pair), merges.ranks[found], -1)

    index: dict[int, list[np.ndarray]] = {}

    def enter(at: np.ndarray, ranks: np.ndarray, heap: list[int]) -> None:
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, places in zip(ranks[cuts].tolist(), np.split(at, cuts[1:]) if len(cuts) else []):
            if rank not in index:
                index[rank] = []
                heapq.heappush(heap, rank)
            index[rank].append(places)

    heap: list[int] = []
    start = np.arange(n)
    ranks = rank_at(start)
    enter(start[ranks >= 0], ranks[ranks >= 0], heap)
    odd: list[np.ndarray] = []
    while heap:
        rank = heapq.heappop(heap)
        held = index.pop(rank)
        at = np.unique(np.concatenate(held)) if len(held) > 1 else held[0]
        at = at[alive[at]]
        at = at[rank_at(at) == rank]
        if len(at) > 1:  # of places that overlap, as in "aaa", every second one from the left merges
            follows = np.zeros(len(at), bool)
            follows[1:] = after[at[:-1]] == at[1:]
            if follows.any():
                run = np.arange(len(at)) - np.maximum.accumulate(np.where(follows, 0, np.arange(len(at))))
                at = at[run % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        token[at] = rank
        alive[gone] = False
        following = after[gone]
        after[at] = following
        inner = following < n
        before[following[inner]] = at[inner]
        previous = before[at]
        near = np.concatenate([at, previous[previous < n]])
        new = rank_at(near)
        odd.append(near[(new >= 0) & (new < rank)])
        enter(near[new >= 0], new[new >= 0], heap)

    owner = np.searchsorted(ends, np.flatnonzero(alive), "right")
    ids = token[:n][alive]
    bounds = np.searchsorted(owner, np.arange(len(pieces) + 1))
    early = np.unique(np.searchsorted(ends, np.concatenate(odd), "right")) if odd else []
    if len(early):  # a merge made a pair of lower rank: these pieces are encoded one by one
        lists = np.split(ids, bounds[1:-1])
        for i in early:
            lists[i] = np.array(encode_piece(merges, pieces[i]), np.int64)
        ids, bounds = np.concatenate(lists), np.cumsum([0, *map(len, lists)])
    return ids, bounds


class ByteCoder:
    """Splits, encodes and decodes texts by a rank file."""

    def __init__(self, merges: Merges) -> None:
        self.merges = merges
        self.split = regex.compile(SPLIT).findall

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return encode_pieces(self.merges, [p.encode() for p in pieces])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.merges.tokens.__getitem__, ids.tolist()))


def _decoded(batches: Iterator[pa.RecordBatch], ranks: str, ids: str) -> Iterator[pa.RecordBatch]:
    decode = ByteCoder(read_merges(SparkFiles.get(ranks))).decode
    for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, len(whole), ROWS)):
        texts = [None if x is None else decode(x.values.to_numpy()) if len(x) else b"" for x in batch.column(ids)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])


def encode_texts(docs: DataFrame, ranks_path: str, text_column: str = "text", kinds: tuple[str, ...] = ("token_ids",)) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of the whole text without special tokens, or other ``kinds`` derived from them.

    Null and empty texts get an empty list.  ``ranks_path`` is a file on the driver, which Spark
    hands to the executors.  All other columns pass through.  ``token_columns`` lists the kinds; what
    is wanted of a text is best asked for at once, as one Python process then does it all.
    """
    docs.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)
    return token_columns(docs, lambda: ByteCoder(read_merges(SparkFiles.get(name))), kinds, text_column)


def decode_ids(rows: DataFrame, ranks_path: str, ids_column: str = "token_ids") -> DataFrame:
    """``rows`` with ``decoded``: the bytes that the ids stand for; null ids give null."""
    rows.sparkSession.sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)
    fields = rows.drop("decoded")
    return fields.mapInArrow(lambda b: _decoded(b, name, ids_column), widened(fields, decoded="binary"))

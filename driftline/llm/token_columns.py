"""Columns derived from the token ids of whole texts, all made in one Python stage."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count, islice
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from driftline.llm.storage import widened
from driftline.llm.tokens import slices

#: Bytes of text whose distinct pieces are encoded together.
BODY_BYTES = 4 << 20
#: Distinct pieces remembered from one body to the next.
KNOWN_PIECES = 150_000

#: What can be asked for, with its type.  Ids are hashed as little-endian unsigned 32-bit integers.
KINDS = {"token_ids": "array<int>", "n_tokens": "long", "n_bytes": "long", "decoded": "binary", "ids_sha256": "string", "decoded_sha256": "string"}


class Coder(Protocol):
    """A tokenizer: pieces of a text, the ids of pieces, and the bytes that ids stand for."""

    def split(self, text: str) -> list[str]: ...

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and the bounds of each piece's ids."""

    def decode(self, ids: np.ndarray) -> bytes: ...


class Encoder:
    """Encodes texts piece by piece, remembering the pieces it has met."""

    def __init__(self, coder: Coder) -> None:
        self.coder = coder
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = defaultdict(count().__next__)  # a new piece gets the next number
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > KNOWN_PIECES:
            self.forget()
        number, old = self.known.__getitem__, len(self.known)
        places = [np.fromiter(map(number, self.coder.split(text)), np.int32) for text in texts]
        fresh = list(islice(self.known, old, None))
        if fresh:
            ids, bounds = self.coder.encode_pieces(fresh)
            self.starts = np.concatenate([self.starts, bounds[:-1] + len(self.ids)])
            self.sizes = np.concatenate([self.sizes, np.diff(bounds)])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        return [self._joined(place) for place in places]

    def _joined(self, place: np.ndarray) -> np.ndarray:
        sizes = self.sizes[place]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[place] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _column(kind: str, ids: list[np.ndarray], decoded: list[bytes]) -> pa.Array:
    if kind == "token_ids":
        bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids)))
    if kind == "n_tokens":
        return pa.array(map(len, ids), pa.int64())
    if kind == "n_bytes":
        return pa.array(map(len, decoded), pa.int64())
    if kind == "decoded":
        return pa.array(decoded, pa.binary())
    rows = decoded if kind == "decoded_sha256" else (x.astype("<u4").tobytes() for x in ids)
    return pa.array([hashlib.sha256(x).hexdigest() for x in rows], pa.string())


def token_columns(docs: DataFrame, coder: Callable[[], Coder], kinds: tuple[str, ...], text: str = "text") -> DataFrame:
    """``docs`` with the columns ``kinds`` (see ``KINDS``) for the whole texts; null counts as empty.

    They replace columns of the same names.  Each task calls ``coder`` once.
    """
    docs = docs.drop(*(k for k in kinds if k != text))
    decodes = any(k.startswith("decoded") or k == "n_bytes" for k in kinds)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(coder())
        for part in (part for batch in batches for part in slices(batch, text, BODY_BYTES)):
            ids = encoder.encode([x or "" for x in part.column(text).to_pylist()])
            decoded = [encoder.coder.decode(x) for x in ids] if decodes else []
            yield pa.RecordBatch.from_arrays([*part.columns, *(_column(k, ids, decoded) for k in kinds)], [*part.schema.names, *kinds])

    return docs.mapInArrow(rows, widened(docs, **{k: KINDS[k] for k in kinds}))

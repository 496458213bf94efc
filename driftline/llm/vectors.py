"""Embedding columns as plain numbers: which vectors count, and their bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def whole(column: pa.Array) -> np.ndarray:
    """Marks vectors that are neither null nor empty and hold only finite numbers."""
    lists = column.cast(pa.large_list(pa.float64()))
    values = lists.flatten()
    good = pc.fill_null(pc.is_finite(values), False).to_numpy(zero_copy_only=False)
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    bad = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[~good], minlength=len(sizes))
    return (sizes > 0) & (bad == 0)


def matrix(parts: list[bytes]) -> np.ndarray:
    """Vectors from their bytes as rows; shorter ones are filled with zeros."""
    width = max(map(len, parts)) // 8
    if all(len(p) == 8 * width for p in parts):
        return np.frombuffer(b"".join(parts), np.float64).reshape(len(parts), width)
    return np.stack([np.pad(np.frombuffer(p, np.float64), (0, width - len(p) // 8)) for p in parts])

"""Compact bytes for arrays of integers that travel between tasks."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa


def packed(values: np.ndarray) -> bytes:
    """Integers as compressed bytes.

    All first bytes are compressed together, then all second ones, and so on, since high bytes are mostly zero.
    """
    planes = values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    return pickle.dumps((len(values), [pa.compress(np.ascontiguousarray(p), "zstd", asbytes=True) for p in planes]))


def unpacked(data: bytes) -> np.ndarray:
    size, planes = pickle.loads(data)
    if not size:
        return np.zeros(0, np.uint64)
    columns = [np.frombuffer(pa.decompress(p, size, "zstd"), np.uint8) for p in planes]
    return np.stack(columns, axis=1).view(np.uint64).ravel()

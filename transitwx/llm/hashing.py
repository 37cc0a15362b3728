"""Vectorised hashing of words, shingles and bytes inside Arrow tasks.

Texts are handled in chunks of about a megabyte, so memory follows the
longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SHINGLE = 5
_BASE = 0x9E3779B97F4A7C15
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers whose every output bit depends on all input bits."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2^64, and of its inverse."""
    if len(_POWERS["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_WORD_BYTE = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums of byte values times powers, over every prefix of ``data``."""
    up, _ = powers(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges; equal bytes have equal hashes wherever they stand."""
    _, down = powers(len(prefix))
    return mixed((prefix[end] - prefix[start]) * down[start])


class Words(NamedTuple):
    """Word hashes of a chunk of texts; ``first`` has each text's first word, and the end."""

    rows: range
    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray


def byte_chunks(texts: pa.Array) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """Runs of rows with their UTF-8 bytes and offsets; null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield range(at, end), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def word_chunks(texts: pa.Array) -> Iterator[Words]:
    """Word hashes of lower-cased texts. Words are runs of letters and digits; bytes beyond ASCII count as letters."""
    for rows, data, offsets in byte_chunks(texts):
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = _WORD_BYTE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside[:-1]
        start = np.flatnonzero(inside & (~before | edge))
        end = np.flatnonzero(before & (~inside | edge))
        hashes = range_hashes(prefix_hashes(data), start, end)
        first = np.searchsorted(start, offsets)
        yield Words(rows, hashes, np.repeat(np.arange(len(rows)), np.diff(first)), first)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of five successive words and the index of the text of each.

    A text of one to four words has one shingle of all of them.
    """
    n = len(words.hashes)
    padded = np.concatenate([words.hashes, np.zeros(SHINGLE, np.uint64)])
    text = np.concatenate([words.text, np.full(SHINGLE, -1)])
    total = np.zeros(n, np.uint64)
    for j in range(SHINGLE):
        same = text[j : j + n] == words.text
        total = total * np.uint64(_BASE) + np.where(same, padded[j : j + n], np.uint64(0))
    counts = np.diff(words.first)
    short = np.zeros(n, bool)
    short[words.first[:-1][(counts > 0) & (counts < SHINGLE)]] = True
    whole = (text[SHINGLE - 1 : SHINGLE - 1 + n] == words.text) | short
    return mixed(total[whole]), words.text[whole]

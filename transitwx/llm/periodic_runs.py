"""Periodic runs: stretches of words that repeat themselves four times or more.

A run with a period from L to 2L - 1 holds blocks of L words that occur again
one period later, inside the 2L words behind the block. So at every power of
two L, a block is compared with all places of its following window at once:
the sum of squared differences is a convolution, computed as exact integers by
a number-theoretic transform, and it is zero where all words agree. The
distance to such a place is a candidate period, which is then extended word by
word in both directions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitwx.llm.hashing import mixed

#: A prime with roots of unity for every transform length up to 2^27, and its generator.
FIELD, GENERATOR = 15 * 2**27 + 1, 31
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Texts are searched together up to this number of words.
CHUNK_WORDS = 1 << 18
#: Most numbers that one transform holds, unless a single block is longer.
TRANSFORM_CELLS = 1 << 20


def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first ``size / 2`` powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (FIELD - 1) // size, FIELD)
    if inverse:
        root = pow(root, -1, FIELD)
    out = np.ones(max(1, size // 2), np.uint64)
    done = 1
    while done < len(out):
        out[done : 2 * done] = out[:done] * np.uint64(pow(root, done, FIELD)) % np.uint64(FIELD)
        done *= 2
    return out


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row; its values stand in bit-reversed order.

    The inverse takes that order and returns the natural one.
    """
    field = np.uint64(FIELD)
    size = rows.shape[1]
    out = rows.astype(np.uint64)
    roots = _roots(size, inverse)
    halves = [size >> k for k in range(1, size.bit_length())]
    for half in reversed(halves) if inverse else halves:
        pairs = out.reshape(len(out), -1, 2, half)
        turn = roots[:: size // (2 * half)]
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        if inverse:
            right = right * turn % field
            pairs[:, :, 0], pairs[:, :, 1] = (left + right) % field, (left + (field - right)) % field
        else:
            pairs[:, :, 0], pairs[:, :, 1] = (left + right) % field, (left + (field - right)) * turn % field
    return out * np.uint64(pow(size, -1, FIELD)) % field if inverse else out


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each block of L numbers, its squared distance from the first L places of its window of 2L.

    Exact as long as L times the greatest square stays below the prime.
    """
    length = blocks.shape[1]
    backwards = np.zeros_like(windows)
    backwards[:, 0] = blocks[:, 0]
    backwards[:, length + 1 :] = blocks[:, :0:-1]
    product = transform(transform(backwards) * transform(windows) % np.uint64(FIELD), inverse=True)
    sums = np.cumsum(np.pad(windows.astype(np.int64) ** 2, ((0, 0), (1, 0))), axis=1)
    own = (blocks.astype(np.int64) ** 2).sum(axis=1, keepdims=True)
    return own + sums[:, length : 2 * length] - sums[:, :length] - 2 * product[:, :length].astype(np.int64)


def _repeats(words: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(block start, distance) of the places where the blocks occur again, length to 2 * length - 1 words on.

    Words are told apart by small numbers here, so that sums stay exact; two words may share one.
    """
    codes = mixed(words) % np.uint64(math.isqrt((FIELD - 1) // length))
    step = max(1, TRANSFORM_CELLS // (2 * length))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at in range(0, len(starts), step):
        start = starts[at : at + step]
        blocks = codes[start[:, None] + np.arange(length)]
        windows = codes[start[:, None] + np.arange(length, 3 * length)]
        row, shift = np.nonzero(squared_differences(blocks, windows) == 0)
        found.append((start[row], shift + length))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _neighbours(start: np.ndarray, distance: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the block before, and the one behind, repeats at the same distance; input sorted by distance, start."""
    before, behind = np.zeros((2, len(start)), bool)
    before[1:] = behind[:-1] = (np.diff(start) == length) & (np.diff(distance) == 0)
    return before, behind


def _agreeing(words: np.ndarray, at: np.ndarray, distance: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many words from ``at`` on, along ``steps``, equal the word one distance later."""
    place = at[:, None] + steps
    same = words[place] == words[place + distance[:, None]]
    return np.argmin(np.pad(same, ((0, 0), (0, 1))), axis=1)


def find_runs(codes: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in the word codes, by start, then period.

    Texts may lie end to end if a code that occurs nowhere else parts them;
    ``longest`` is the number of words in the longest text.
    """
    if longest < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    top = 1 << (max(longest // LEAST_PERIODS, 1).bit_length() - 1)
    # Words that occur nowhere else surround the texts, so that blocks and windows never end early.
    size = (-(-len(codes) // top) + 4) * top
    words = np.arange(-1, -size - 1, -1, dtype=np.int64)
    words[top : top + len(codes)] = codes
    order = np.argsort(words, kind="stable")
    returns = np.full(size, size)
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    returns[order[again]] = order[again + 1] - order[again]

    runs = [np.zeros((0, 3), np.int64)]
    ends = np.zeros(size, np.int64)
    length = 1
    while length <= top:
        # A block can only occur again in its window if each of its words returns within it, and a run holds
        # two such blocks in a row. Blocks inside a run of a shorter period show multiples of that period only.
        alive = returns < 2 * length
        joined = alive[1:] & alive[:-1]
        covered = np.maximum.accumulate(ends)
        start = np.flatnonzero(np.append(joined, False) | np.append(False, joined)) * length
        start, distance = _repeats(words, start[covered[start] < start + 3 * length], length)
        fresh = covered[start] < start + length + distance
        start, distance = start[fresh], distance[fresh]
        order = np.lexsort((start, distance))
        start, distance = start[order], distance[order]
        before, behind = _neighbours(start, distance, length)
        start, distance = start[before | behind], distance[before | behind]
        same = _agreeing(words, start, distance, np.arange(length)) == length
        start, distance = start[same], distance[same]
        before, behind = _neighbours(start, distance, length)
        period, first, last = distance[~before], start[~before], start[~behind] + length
        first = first - _agreeing(words, first - 1, period, -np.arange(length))
        last = last + _agreeing(words, last, period, np.arange(length)) + period
        whole = last - first >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        first, last, period = first[whole], last[whole], period[whole]
        np.maximum.at(ends, first, last)
        runs.append(np.stack([first - top, last - first, period], axis=1))
        returns = returns.reshape(-1, 2).max(axis=1) if length < top else returns
        length *= 2
    found = np.concatenate(runs)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _chunks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of successive texts, as many texts as make a chunk."""
    chunk, size = [], 0
    for text in texts:
        # Without arguments, bytes are split at space, tab, line feed, vertical tab, form feed and carriage return.
        chunk.append((text.as_py() or "").encode().split())
        size += len(chunk[-1])
        if size >= CHUNK_WORDS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in _chunks(batch.column(1)):
            sizes = np.array([len(t) for t in texts])
            codes = pa.array([w for t in texts for w in t], pa.large_binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False)
            # Behind each text stands a code of its own.
            first = np.cumsum(sizes + 1) - sizes - 1
            laid = np.full(int(sizes.sum()) + len(texts), -1, np.int64)
            laid[first + sizes] = len(codes) + np.arange(len(texts))
            laid[laid < 0] = codes
            runs = find_runs(laid, int(sizes.max()))
            change = np.zeros(len(laid) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change) == 0
            edges = np.searchsorted(runs[:, 0], np.append(first, len(laid)))
            collapsed = []
            for i, words in enumerate(texts):
                if edges[i] < edges[i + 1]:
                    words = [words[k] for k in np.flatnonzero(kept[first[i] : first[i] + sizes[i]])]
                collapsed.append(b" ".join(words).decode())
            runs[:, 0] -= np.repeat(first, np.diff(edges))
            fields = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[at : at + len(texts)], pa.array(sizes), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), fields), pa.array(collapsed)],
                ["doc_id", "n_words", "runs", "collapsed"],
            )
            at += len(texts)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, the ``runs`` and the ``collapsed`` text of every document (doc_id, text).

    A run is a stretch of words with the smallest period q, at least 4 q and at
    least six words long, that cannot be made longer. Runs are listed by start
    (the number of the word, from 0), then period. The collapsed text keeps of
    each run the first q words, joined by single spaces. Null and empty texts
    have no words and no runs; repeated rows each give a row.
    """
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_collapse, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    The longest run has the greatest length; ties go to the smallest start, then
    period; without a run its columns are null. ``exponent_milli`` is its length
    in thousandths of its period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

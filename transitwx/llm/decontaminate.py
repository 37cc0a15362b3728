"""Benchmark decontamination: find documents that hold benchmark items.

A window as long as an item slides over each document; windows and items have
SimHash fingerprints of their word pairs. If two fingerprints of 64 bits
differ in at most ``RADIUS`` bits, then one of their four blocks differs in at
most a quarter of that, so block tables find every fingerprint within the
radius. Candidates are verified by the exact similarity of weighted shingles.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.llm.hashing import SHINGLE, Words, mixed, word_chunks
from transitwx.llm.store import small, stored
from transitwx.session import table_path

#: Largest Hamming distance of a candidate. A window is at most a sixteenth of its length off a
#: passage and a twentieth longer or shorter, which leaves copies 9 bits apart on average, 2.7 the deviation.
RADIUS, BLOCKS = 18, 4
#: Neighbouring window lengths differ by this factor.
LENGTH_STEP = 1.1
MIN_SIMILARITY = 0.8
#: Items held by a task at a time; larger benchmarks are searched in several blocks.
ITEMS_PER_BLOCK = 20_000


def _pairs(words: np.ndarray) -> np.ndarray:
    return mixed(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])


def _runs(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hashes of ``size`` successive words, text borders ignored."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for j in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[j : j + len(total)]
    return mixed(total)


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)


def _packed(more_ones: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(more_ones, axis=1)).view(np.uint64).ravel()


class Spread(NamedTuple):
    """How many items a benchmark has, and how many of them hold each shingle, sorted, that several hold."""

    items: int
    shingles: np.ndarray
    holders: np.ndarray

    def weights(self, shingles: np.ndarray) -> np.ndarray:
        """Shingles weigh more the fewer items hold them; one that no item holds weighs as if one did."""
        holders = np.ones(len(shingles))
        if len(self.shingles):
            at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
            holders = np.where(self.shingles[at] == shingles, self.holders[at], 1)
        return np.log(1 + self.items / holders)


def shingle_spread(items: DataFrame) -> Spread:
    """Counts over all ``items`` (item_id, lower-cased text) that are long enough to be searched for."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_chunks(batch.column(0)):
                texts = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:]) if b - a >= SHINGLE]
                for own in texts:
                    # The null stands for the item itself.
                    yield pa.RecordBatch.from_arrays([pa.array([None, *np.unique(_runs(own)).view(np.int64).tolist()], pa.int64())], ["shingle"])

    counts = items.select("text").mapInArrow(distinct, "shingle long").groupBy("shingle").agg(F.count("*").alias("n"))
    found = counts.where("shingle IS NULL OR n > 1").toArrow()
    total = found.filter(pc.is_null(found["shingle"]))["n"].to_pylist()
    several = found.filter(pc.is_valid(found["shingle"]))
    shingles = several["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return Spread(sum(total), shingles[order], several["n"].to_numpy()[order])


class ItemIndex:
    """Fingerprints, block tables and weighted shingles of benchmark items; ``spread`` is that of the whole benchmark."""

    def __init__(self, items: list[tuple[int, str]], spread: Spread):
        self.ids, runs, pairs, lengths = [], [], [], []
        short: list[tuple[int, int, int]] = []
        for words in word_chunks(pa.array([text for _, text in items], pa.string())):
            for i, row in enumerate(words.rows):
                own = words.hashes[words.first[i] : words.first[i + 1]]
                if len(own) >= SHINGLE:
                    self.ids.append(items[row][0])
                    runs.append(Counter(_runs(own).tolist()))
                    pairs.append(_pairs(own))
                    lengths.append(len(own))
                elif len(own):
                    short.append((len(own), int(_runs(own, len(own))[0]), items[row][0]))
        #: Items too short for a shingle, by length and hash of all their words. They come after the others.
        self.short: dict[int, dict[int, list[int]]] = {}
        for size, run, item in short:
            self.short.setdefault(size, {}).setdefault(run, []).append(len(self.ids))
            self.ids.append(item)
        self.spread = spread
        self.runs, self.sizes = runs, np.array(lengths, np.int64) - SHINGLE + 1
        self.item_weights = np.array([self.weigh(r) for r in runs])
        self.known = np.array(sorted({s for r in runs for s in r}), np.uint64)
        self.known_weights = spread.weights(self.known)
        self.groups: dict[int, tuple[np.ndarray, np.ndarray, list[np.ndarray]]] = {}
        by_width: dict[int, list[int]] = {}
        for i, n in enumerate(lengths):
            by_width.setdefault(round(LENGTH_STEP ** round(math.log(n, LENGTH_STEP))), []).append(i)
        near = np.flatnonzero(np.bitwise_count(np.arange(1 << 16, dtype=np.uint16)) <= RADIUS // BLOCKS).astype(np.uint16)
        for width, members in by_width.items():
            prints = np.concatenate([_packed((_bits(pairs[i]).sum(axis=0, dtype=np.int64) * 2 > len(pairs[i]))[None]) for i in members])
            tables = []
            for b in range(BLOCKS):
                table = np.zeros(1 << 16, bool)
                table[np.unique(prints.view(np.uint16).reshape(-1, BLOCKS)[:, b])[:, None] ^ near] = True
                tables.append(table)
            self.groups[width] = (np.array(members), prints, tables)

    def candidates(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and word positions of all windows whose fingerprint is within the radius of the item's.

        Windows slide over the texts of a chunk as if they were one; the
        verification stays within a text. The counts of several bits are summed
        as one integer: what runs over from one count into the next cancels out
        in the difference between two places.
        """
        count = np.uint8 if max(self.groups) < 1 << 8 else np.uint16 if max(self.groups) < 1 << 16 else np.uint32
        bits = _bits(_pairs(words)).astype(count, copy=False).view(np.uint64)
        sums = np.zeros((len(words), bits.shape[1]), np.uint64)
        np.cumsum(bits, axis=0, out=sums[1:])
        items, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for width, (members, prints, tables) in self.groups.items():
            last = max(0, len(words) - width)
            start = np.append(np.arange(0, last, max(1, width // 8)), last)
            end = np.minimum(start + width - 1, len(words) - 1)
            found = _packed((sums[end] - sums[start]).view(count) > ((end - start) // 2).astype(count)[:, None])
            parts = found.view(np.uint16).reshape(-1, BLOCKS)
            close = tables[0][parts[:, 0]]
            for b in range(1, BLOCKS):
                close |= tables[b][parts[:, b]]
            close = np.flatnonzero(close)
            near = found[close]
            for item, fingerprint in zip(members, prints):
                hits = start[close[np.bitwise_count(near ^ fingerprint) <= RADIUS]]
                items.append(np.full(len(hits), item))
                places.append(hits)
        return np.concatenate(items), np.concatenate(places)

    def leaks(self, words: Words) -> dict[tuple[int, int], float]:
        """Similarity of the verified pairs (row, item) in a chunk of texts."""
        best = self.short_leaks(words)
        if len(words.hashes) < SHINGLE or not self.runs:
            return best
        runs = _runs(words.hashes)
        at = np.minimum(np.searchsorted(self.known, runs), len(self.known) - 1)
        weights = np.concatenate([[0.0], np.cumsum(np.where(self.known[at] == runs, self.known_weights[at], 0.0))])
        items, places = self.candidates(words.hashes)
        size = self.sizes[items]
        slack = np.maximum(2, size // 4)
        low, high = np.maximum(0, places - slack), np.minimum(len(runs), places + size + slack)
        # What a text shares with an item weighs at least so much of the item, or they are not similar enough.
        enough = weights[high] - weights[np.minimum(low, high)] >= MIN_SIMILARITY * self.item_weights[items] - 1e-6
        for item, start, end in zip(items[enough].tolist(), low[enough].tolist(), high[enough].tolist()):
            for text in range(words.text[start], words.text[end - 1] + 1):
                own = runs[max(start, words.first[text]) : max(0, min(end, words.first[text + 1] - SHINGLE + 1))]
                score = self.similarity(item, own)
                if score >= MIN_SIMILARITY:
                    pair = (words.rows[text], item)
                    best[pair] = max(best.get(pair, 0.0), score)
        return best

    def short_leaks(self, words: Words) -> dict[tuple[int, int], float]:
        """Pairs (row, item) of texts that hold all words of a short item in a row."""
        found = {}
        for size, items in self.short.items():
            runs = _runs(words.hashes, size)
            for at in np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64))).tolist():
                if words.text[at] == words.text[at + size - 1]:
                    found.update(((words.rows[words.text[at]], item), 1.0) for item in items[int(runs[at])])
        return found

    def similarity(self, item: int, near: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item and the best window of its length among a text's shingles."""
        wanted, n = self.runs[item], self.sizes[item]
        hits = np.fromiter((s in wanted for s in near.tolist()), np.int64, len(near))
        sums = np.concatenate([[0], np.cumsum(hits)])
        best = int(np.argmax(sums[n:] - sums[:-n])) if len(near) > n else 0
        window = Counter(near[best : best + n].tolist())
        return self.weigh(wanted & window) / self.weigh(wanted | window)

    def weigh(self, runs: Counter) -> float:
        shingles, counts = np.fromiter(runs.keys(), np.uint64, len(runs)), np.fromiter(runs.values(), float, len(runs))
        return float((counts * self.spread.weights(shingles)).sum())


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs (doc_id, item_id, similarity) of documents that hold a benchmark item.

    ``docs`` has doc_id and text, ``items`` item_id and text. Similarity is 0.8
    or more, that of the best place. Texts compare by lower-cased words. Items
    of fewer than five words must occur word for word, and texts without words
    match nothing. Repeated rows give repeated pairs.
    """
    items = items.select("item_id", F.lower("text").alias("text")).where("text IS NOT NULL")
    blocks = max(1, math.ceil(items.count() / ITEMS_PER_BLOCK))
    spread = shingle_spread(items)
    docs = docs.select("doc_id", F.lower("text").alias("text"))
    found = None
    for block in range(blocks):
        held = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]

        def scan(batches: Iterator[pa.RecordBatch], held: list = held) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(held, spread)
            for batch in batches:
                out = []
                for words in word_chunks(batch.column(1)) if index.ids else ():
                    out += [(batch.column(0)[row].as_py(), index.ids[k], s) for (row, k), s in index.leaks(words).items()]
                ids, item_ids, similarity = zip(*out) if out else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(item_ids, pa.int64()), pa.array(similarity, pa.float64())],
                    ["doc_id", "item_id", "similarity"],
                )

        part = docs.mapInArrow(scan, "doc_id long, item_id long, similarity double")
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns are kept."""
    key = F.xxhash64("doc_id", "text")
    leaks = find_leaks(docs.select(key.alias("doc_id"), "text"), items).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(small(stored(leaks, "leaks")), key == F.col("_leak"), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items held by stored documents."""
    return find_leaks(spark.read.parquet(table_path(data_dir, "documents")), spark.read.parquet(table_path(data_dir, "benchmark")))

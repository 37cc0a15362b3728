"""Scores texts with a trigram model whose orders are mixed by deleted interpolation.

The probability of a word is a mixture of four estimates: its relative frequency
after the two words before it, after one of them, and alone, and an equal share
for every known word and the unknown one. The weights depend on how often the
two contexts occur in the training texts, in buckets of powers of two. They are
learned by expectation-maximisation on held-out counts: each block of training
texts is scored with its own counts deleted from the totals.

Texts are kept in blocks of about half a million words. A block asks for the totals
of its distinct n-grams only, by ranges of their hashes, so an n-gram reaches
the shuffle at most once per block, however frequent it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.llm.hashing import mixed, prefix_hashes, range_hashes
from transitwx.llm.packing import packed, unpacked
from transitwx.llm.store import stored
from transitwx.session import table_path

BLOCK_WORDS = 1 << 19
#: N-grams that one task adds up at once, about.
RANGE_GRAMS = 1 << 21
#: Marks around every text. No word has these hashes but by a chance of 2^-64.
BEGIN, END = 3, 5
_PAIR, _TRIPLE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
ROUNDS = 200
#: Bits that longer n-grams spare of their 64-bit hashes. Among 10^13 n-grams, an unseen one is taken for another once in 7000 times.
_SPARED = np.uint64(8)

_BLOCK = "block long, doc_id array<long>, held_out array<boolean>, tokens array<long>, words binary, places binary"
_CELL = "bucket int, cell long, n long, triple double, pair double, word double"
_SCORE = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs texts (doc_id, text, held_out) into blocks of word hashes."""
    number = TaskContext.get().partitionId() << 32
    ids, held, texts, size = [], [], [], 0

    def block() -> pa.RecordBatch:
        sizes = np.array([len(t) for t in texts])
        coded = pa.array([w for t in texts for w in t], pa.large_binary()).dictionary_encode()
        words = coded.dictionary
        offsets = np.frombuffer(words.buffers()[1], np.int64)[: len(words) + 1] if len(words) else np.zeros(1, np.int64)
        data = np.frombuffer(words.buffers()[2], np.uint8)[: offsets[-1]] if len(words) else np.zeros(0, np.uint8)
        hashes = range_hashes(prefix_hashes(data), offsets[:-1], offsets[1:])
        # Each text is laid out as two begin marks, its words, and an end mark. Frequent words get low
        # numbers, equally frequent ones by hash, since small numbers and differences compress well.
        codes = coded.indices.to_numpy(zero_copy_only=False)
        order = np.lexsort((hashes, -np.bincount(codes, minlength=len(words))))
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(2, len(words) + 2)
        start = np.cumsum(sizes + 3) - sizes - 3
        places = np.full(int(sizes.sum()) + 3 * len(texts), -1, np.int64)
        places[start] = places[start + 1] = 0
        places[start + 2 + sizes] = 1
        places[places < 0] = rank[codes]
        hashes = np.append(np.array([BEGIN, END], np.uint64), hashes[order])
        row = [[number], [ids], [held], [(sizes + 1).tolist()], [packed(np.diff(hashes, prepend=np.uint64(0)))], [packed(places)]]
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, types)], ["block", "doc_id", "held_out", "tokens", "words", "places"])

    for batch in batches:
        for doc_id, text, held_out in zip(*(batch.column(i) for i in range(3))):
            ids.append(doc_id.as_py())
            held.append(held_out.as_py())
            # Lower-casing bytes changes A to Z only; without arguments they are split at ASCII white space.
            texts.append((text.as_py() or "").encode().lower().split())
            size += len(texts[-1]) + 1
            if size >= BLOCK_WORDS:
                yield block()
                number += 1
                ids, held, texts, size = [], [], [], 0
    if texts:
        yield block()


class Counts(NamedTuple):
    """Counts of words in the order of their numbers, and of distinct longer n-grams in the order of their hashes."""

    words: np.ndarray
    grams: np.ndarray


class Grams(NamedTuple):
    """The distinct n-grams of a block by hash, and where each token finds its own.

    ``own`` counts the n-grams in the block's training texts. The last five fields
    have an index into its counts for each token: the word, the pair and the triple
    that it ends, and the word and the pair before it.
    """

    words: np.ndarray
    keys: np.ndarray
    own: Counts
    word: np.ndarray
    pair: np.ndarray
    triple: np.ndarray
    before: np.ndarray
    pair_before: np.ndarray


def _grams(row: dict) -> Grams:
    tokens, number = np.array(row["tokens"]), unpacked(row["places"]).astype(np.int32)
    words = np.cumsum(unpacked(row["words"]), dtype=np.uint64)
    word = words[number]
    pair, triple = np.zeros((2, len(word)), np.uint64)
    pair[1:] = mixed(word[:-1] * _PAIR + word[1:])
    triple[1:] = mixed(pair[:-1] * _TRIPLE + word[1:])
    # The first begin mark of a text ends no n-gram, the second one a word and a pair.
    start = np.cumsum(tokens + 2) - tokens - 2
    marks = np.zeros(len(word), np.int8)
    marks[start], marks[start + 1] = 2, 1
    some, token = np.flatnonzero(marks < 2), np.flatnonzero(marks == 0)
    keys, index = np.unique(np.concatenate([pair[some], triple[token]]) >> _SPARED, return_inverse=True)
    trained = np.repeat(~np.array(row["held_out"]), tokens + 2)
    own = Counts(
        np.bincount(number[some[trained[some]]], minlength=len(words)),
        np.bincount(index[np.concatenate([trained[some], trained[token]])], minlength=len(keys)),
    )
    pairs = np.zeros(len(word), np.int32)
    pairs[some] = index[: len(some)]
    return Grams(words, keys, own, number[token], pairs[token], index[len(some) :], number[token - 1], pairs[token - 1])


def _requests(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's distinct n-grams and their counts in its training texts, by range of hashes.

    Words have ranges of their own, with numbers below zero.
    """
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                grams = _grams(row)
                order = np.argsort(grams.words)
                lists = [(-ranges, edges, grams.words[order], grams.own.words[order]), (0, edges >> _SPARED, grams.keys, grams.own.grams)]
                for first, borders, keys, own in lists:
                    cuts = np.searchsorted(keys, borders)
                    for number, (some, counts) in enumerate(zip(np.split(keys, cuts), np.split(own, cuts))):
                        if len(some):
                            columns = [[first + number], [row["block"]], [packed(np.diff(some, prepend=np.uint64(0)))], [packed(counts)]]
                            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["range", "block", "steps", "own"])

    return ask


def _totals(table: pa.Table) -> pa.Table:
    """Adds up the counts of one range over all blocks and answers each block in the order it asked."""
    keys = [np.cumsum(unpacked(s.as_py()), dtype=np.uint64) for s in table["steps"]]
    own = np.concatenate([unpacked(s.as_py()) for s in table["own"]])
    distinct, index = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(index, own, len(distinct)).astype(np.uint64)
    answers = np.split(total[index], np.cumsum([len(k) for k in keys])[:-1])
    known = np.zeros(len(keys), np.int64)
    known[0] = np.count_nonzero(total) if table["range"][0].as_py() < 0 else 0
    columns = [table["block"], table["range"], pa.array([packed(a) for a in answers], pa.binary()), pa.array(known)]
    return pa.table(columns, ["block", "range", "totals", "known_words"])


class Estimates(NamedTuple):
    """For each token: its bucket, and the estimates from two words before it, one, and none."""

    bucket: np.ndarray
    triple: np.ndarray
    pair: np.ndarray
    word: np.ndarray


def _estimates(grams: Grams, counts: Counts, tokens: float) -> Estimates:
    contexts = [counts.grams[grams.pair_before], counts.words[grams.before]]
    bucket = [np.frexp(c)[1] for c in contexts]
    share = [counts.grams[g] / np.maximum(c, 1) for g, c in zip((grams.triple, grams.pair), contexts)]
    return Estimates(bucket[0] * 64 + bucket[1], *share, counts.words[grams.word] / max(tokens, 1))


def _read(block: pa.Table, answers: pa.Table) -> tuple[dict, Grams, Counts]:
    """A block, its n-grams and their totals."""
    row = block.to_pylist()[0]
    grams = _grams(row)
    row["tokens"], row["held_out"] = np.array(row["tokens"]), np.array(row["held_out"])
    totals = np.concatenate([unpacked(t.as_py()) for t in answers.sort_by("range")["totals"]]).astype(np.float64)
    words = np.empty(len(grams.words))
    words[np.argsort(grams.words)] = totals[: len(words)]
    return row, grams, Counts(words, totals[len(words) :])


def _held_out_cells(trained_tokens: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The estimates of a block's training texts from all other blocks, counted in cells of similar ones."""

    def count(block: pa.Table, answers: pa.Table) -> pa.Table:
        row, grams, totals = _read(block, answers)
        trained = np.repeat(~row["held_out"], row["tokens"])
        others = Counts(totals.words - grams.own.words, totals.grams - grams.own.grams)
        found = _estimates(grams, others, trained_tokens - np.count_nonzero(trained))
        found = Estimates(*(e[trained] for e in found))
        cell = found.bucket.astype(np.int64)
        for share in found[1:]:
            # Estimates within a factor of four share a cell, which keeps their mean.
            cell = cell * 64 + np.where(share > 0, (np.frexp(share)[1] >> 1) + 60, 0)
        cells, first, index = np.unique(cell, return_index=True, return_inverse=True)
        sums = [np.bincount(index, shares, len(cells)).astype(np.float64) for shares in found[1:]]
        columns = [found.bucket[first].astype(np.int32), cells, np.bincount(index, minlength=len(cells)), *sums]
        return pa.table([pa.array(c) for c in columns], ["bucket", "cell", "n", "triple", "pair", "word"])

    return count


def even_weights(bucket: int) -> np.ndarray:
    """Equal weights for the estimates whose context occurs in the bucket; the last two need none."""
    possible = np.array([bucket >= 64, bucket % 64 > 0, True, True], float)
    return possible / possible.sum()


def _learned(known_words: int) -> Callable[[pa.Table], pa.Table]:
    """The weights of one bucket by expectation-maximisation."""

    def learn(cells: pa.Table) -> pa.Table:
        bucket = cells["bucket"][0].as_py()
        n = cells["n"].to_numpy()
        shares = np.stack([cells[c].to_numpy() / n for c in ("triple", "pair", "word")] + [np.full(len(n), 1 / (known_words + 1))])
        even = even_weights(bucket)
        weights = even
        for _ in range(ROUNDS):
            parts = weights[:, None] * shares
            # One made-up token in all keeps every possible weight above zero.
            expected = (parts / parts.sum(axis=0) * n).sum(axis=1) + even
            last, weights = weights, expected / expected.sum()
            if np.abs(weights - last).max() < 1e-7:
                break
        return pa.table([pa.array([bucket], pa.int32()), pa.array([weights.tolist()])], ["bucket", "weights"])

    return learn


def _scores(weights: dict[int, list[float]], trained_tokens: int, known_words: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores all texts of a block with the totals of all training texts."""
    table = np.stack([weights.get(b, even_weights(b)) for b in range(64 * 64)], axis=1)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        row, grams, totals = _read(block, answers)
        found = _estimates(grams, totals, trained_tokens)
        text = np.repeat(np.arange(len(row["tokens"])), row["tokens"])
        mix = table[:, found.bucket]
        probability = mix[0] * found.triple + mix[1] * found.pair + mix[2] * found.word + mix[3] / (known_words + 1)
        count = totals.words[grams.word]
        base = np.log10((count + 1) / (trained_tokens + known_words + 1))
        sums = [np.bincount(text, w, len(row["tokens"])) for w in (count > 0, base, np.log10(probability))]
        columns = [pa.array(row["doc_id"], pa.int64()), pa.array(row["held_out"]), pa.array(row["tokens"]), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])]
        return pa.table(columns, ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores every document (doc_id, text, held_out), learning from those that are not held out.

    Words are runs of characters other than ASCII white space, A to Z lower-cased;
    an end mark follows each text and counts as a token. ``score`` is the base-10
    logarithm of the text's probability. ``base_score`` adds up the logarithms of
    (c + 1) / (N + V + 1), with c the count of the token, N of all tokens and V of
    distinct ones in training; ``n_known`` counts tokens with c > 0. Null texts are
    empty, a null ``held_out`` is false, and repeated rows each give a row.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    blocks = stored(rows.mapInArrow(_blocks, _BLOCK), "text-blocks")
    trained = F.aggregate(F.zip_with("tokens", "held_out", lambda n, h: F.when(h, 0).otherwise(n)), F.lit(0).cast("long"), lambda a, n: a + n)
    every = F.aggregate("tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    size = blocks.select(F.coalesce(F.sum(trained), F.lit(0)).alias("trained"), F.coalesce(F.sum(every), F.lit(0)).alias("every")).first()
    requests = blocks.mapInArrow(_requests(1 + 3 * size.every // RANGE_GRAMS), "range long, block long, steps binary, own binary")
    answers = stored(requests.groupBy("range").applyInArrow(_totals, "block long, range long, totals binary, known_words long"), "gram-totals")
    # The begin mark counts among the words, but is no token.
    known = max(0, (answers.agg(F.sum("known_words").alias("n")).first().n or 0) - 1)

    def per_block(function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        return blocks.groupBy("block").cogroup(answers.select("block", "range", "totals").groupBy("block")).applyInArrow(function, schema)

    cells = per_block(_held_out_cells(size.trained), _CELL).groupBy("bucket", "cell")
    cells = cells.agg(*[F.sum(c).alias(c) for c in ("n", "triple", "pair", "word")])
    weights = cells.groupBy("bucket").applyInArrow(_learned(known), "bucket int, weights array<double>").collect()
    scored = per_block(_scores({r.bucket: r.weights for r in weights}, size.trained, known), _SCORE)
    return scored.withColumn("train_tokens", F.lit(size.trained).cast("long"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all stored documents; a seventh of them, by the CRC-32 of their ids, is held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs.select("doc_id", "text", held_out.alias("held_out"))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

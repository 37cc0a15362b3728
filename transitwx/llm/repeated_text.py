"""Removal of text that repeats: every 400-byte string that starts twice anywhere.

A prefix-free parse cuts the corpus where a rolling hash is least: in each
400-byte window the least hash of 16 bytes is a trigger, and equal windows have
their trigger at the same place. The windows with one trigger are dealt into
phrases by their distance from it. A phrase's windows share a core; the
dictionary of distinct cores tells which phrases can repeat at all, and which
repeat as a whole. Only phrases whose core repeats in different surroundings
are parsed again with shorter phrases, down to single windows.

Equality over 400 bytes is all that is asked of the corpus order, so suffixes
are grouped by hashes of that length and never sorted as one array.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.llm.hashing import byte_chunks, mixed, powers, prefix_hashes, range_hashes
from transitwx.llm.store import small, stored
from transitwx.session import table_path

LENGTH = 400
TRIGGER_BYTES = 16
#: Most windows in a phrase, parse by parse.
PHRASES = (128, 16, 1)
#: Phrases to parse again are broadcast up to this number; each takes 12 bytes.
BROADCAST_PHRASES = 1_500_000
_PHRASE = "text_key long, start int, windows int, core long, surroundings long"
_ODD = np.uint64(0xD6E8FEB86659FD93)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value in every window of ``width`` values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def _phrases(data: np.ndarray, usable: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, core hash and surroundings hash of the phrases of the usable windows."""
    prefix = prefix_hashes(data)
    grams = mixed((prefix[TRIGGER_BYTES:] - prefix[:-TRIGGER_BYTES]) * powers(len(prefix))[1][: len(prefix) - TRIGGER_BYTES])
    low = np.uint64(0xFFFFFFFF)
    triggers = (_least(grams & ~low | np.arange(len(grams), dtype=np.uint64), LENGTH - TRIGGER_BYTES + 1) & low).astype(np.int64)
    window = np.flatnonzero(usable[: len(triggers)])
    trigger = triggers[window]
    part = (trigger - window) // most
    new = np.ones(len(window), bool)
    new[1:] = (np.diff(window) != 1) | (np.diff(trigger) != 0) | (np.diff(part) != 0)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(window)))
    start, trigger, part = window[first], trigger[first], part[first]
    core = trigger - part * most
    cores = mixed(range_hashes(prefix, core, core - most + 1 + LENGTH) + part.astype(np.uint64) * _ODD)
    around = range_hashes(prefix, start, start + count - 1 + LENGTH)
    return start, count, cores, mixed(around + (trigger - start).astype(np.uint64) * _ODD)


def _parser(most: int, chosen: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Parses (text_key, text, places) into phrases: all windows of a text, or those in the chosen places."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, data, offsets in byte_chunks(batch.column(1)):
                if len(data) < LENGTH:
                    continue
                change = np.zeros(len(data) + 1, np.int32)
                if chosen:
                    for i, row in enumerate(rows):
                        places = batch.column(2)[row].values
                        start = offsets[i] + places.field("start").to_numpy()
                        np.add.at(change, start, 1)
                        np.add.at(change, start + places.field("windows").to_numpy(), -1)
                else:
                    long = np.flatnonzero(np.diff(offsets) >= LENGTH)
                    np.add.at(change, offsets[long], 1)
                    np.add.at(change, offsets[long + 1] - LENGTH + 1, -1)
                start, count, cores, around = _phrases(data, np.cumsum(change) > 0, most)
                text = np.searchsorted(offsets, start, "right") - 1
                columns = [keys[rows.start + text], (start - offsets[text]).astype(np.int32), count.astype(np.int32), cores.view(np.int64), around.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["text_key", "start", "windows", "core", "surroundings"])

    return parse


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs (text_key, start, windows) of 400-byte windows that occur elsewhere, for texts by key."""
    found = None
    rows = docs.select("text_key", "text")
    for level, most in enumerate(PHRASES):
        phrases = stored(rows.mapInArrow(_parser(most, level > 0), _PHRASE), "phrases")
        cores = phrases.groupBy("core").agg(F.count("*").alias("n"), (F.min("surroundings") == F.max("surroundings")).alias("alike")).where("n > 1")
        again = stored(phrases.join(cores.select("core", "alike"), "core"), "repeated-phrases")
        whole = again.where("alike")
        if most > 1:
            mixed_ones = again.where("NOT alike")
            place = F.struct("text_key", "start", "windows")
            distinct = mixed_ones.groupBy("core", "surroundings").agg(F.count("*").alias("n"), F.min(place).alias("place"))
            distinct = stored(distinct, "distinct-phrases")
            copies = distinct.where("n > 1").select("core", "surroundings")
            whole = whole.unionByName(mixed_ones.join(copies, ["core", "surroundings"], "left_semi"))
            places = distinct.groupBy("place.text_key").agg(F.collect_list(F.struct("place.start", "place.windows")).alias("places"))
            if distinct.count() <= BROADCAST_PHRASES:
                places = F.broadcast(places)
            rows = docs.select("text_key", "text").join(places, "text_key").select("text_key", "text", "places")
        whole = whole.select("text_key", "start", "windows")
        found = whole if found is None else found.unionByName(whole)
    return found


def _merged(runs: DataFrame) -> DataFrame:
    """The byte spans (start, end) that the windows of each text cover, apart from each other."""
    spans = F.array_sort(F.collect_set(F.struct(F.col("start"), (F.col("start") + F.col("windows") - 1 + LENGTH).alias("end"))))
    none = F.array().cast("array<struct<start:int,end:int>>")

    def join(done, s):
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        touches = (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= s["start"])
        return F.when(touches, F.array_append(F.slice(done, 1, F.size(done) - 1), longer)).otherwise(F.array_append(done, s))

    return runs.groupBy("text_key").agg(spans.alias("spans")).select("text_key", F.aggregate("spans", none, join).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes, removed, counts = [], [], [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data = (text.as_py() or "").encode()
            spans = spans.as_py() or []
            edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes.append(len(data))
            removed.append(len(data) - len(kept[-1]))
            counts.append(len(spans))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the kept bytes of every document (doc_id, text).

    Texts are UTF-8 bytes, a null text is empty, and strings never cross
    documents. Repeated rows are repeats of each other. A cut may fall inside a
    character, so what is kept are bytes.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"))
    spans = small(stored(_merged(repeated_windows(keyed.where("text IS NOT NULL"))), "repeated-spans"), 300_000)
    cut = keyed.join(spans, "text_key", "left").select("doc_id", "text", "spans")
    return cut.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every stored document once repeated strings are removed."""
    cut = without_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Near duplicates by weighted Jaccard similarity of word shingles.

BagMinHash signatures sample each text's multiset of shingles: every shingle
owns Poisson processes over octaves of its weight, and the first arrival in
each signature position is kept, so that two texts agree in a position with a
probability equal to their weighted Jaccard similarity. Texts that agree in a
band of positions are candidates; their multisets are then compared exactly.

Each text is first compared with the least text that it shares a band with,
which already joins most copies. After that, texts of a band are compared with
each other only where the band still holds texts of different groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.llm.hashing import mixed, shingles, word_chunks
from transitwx.llm.store import small, stored
from transitwx.operators.components import component_labels
from transitwx.session import table_path

MIN_SIMILARITY = 0.8
#: Of pairs exactly at the least similarity, (1 - 0.8^4)^20 = 1 in 38,000 share no band.
BANDS, ROWS = 20, 4
#: Texts compared with as many others at once; a text counts once more for every so many shingles.
BLOCK, LONG_TEXT = 400, 2000
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _counted(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return hashes[first], text[first], np.diff(np.append(first, len(hashes)))


def bag_signatures(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """BagMinHash signatures, one row of BANDS * ROWS positions per text.

    Octave 0 of a weight is (0, 1], octave k is (2^(k-1), 2^k]. An arrival has a
    time, a position and a level inside its octave; it counts for the texts in
    which the shingle's weight reaches the level. Arrivals are followed until
    every position of a text is very likely taken.
    """
    size = BANDS * ROWS
    hashes, text, weight = _counted(hashes, text)
    total = np.bincount(text, weights=weight, minlength=texts)
    until = size * (math.log(size) + 9) / np.maximum(total, 1)
    octaves = 1 + np.ceil(np.log2(weight)).astype(np.int64)
    item = np.repeat(np.arange(len(hashes)), octaves)
    octave = np.arange(len(item)) - np.repeat(np.cumsum(octaves) - octaves, octaves)
    low = np.where(octave == 0, 0.0, 2.0 ** (octave - 1))
    width = np.maximum(low, 1.0)
    seed = mixed(hashes[item] + octave.astype(np.uint64) * _GOLDEN)
    text, weight = text[item], weight[item]
    limit, time = until[text], np.zeros(len(item))
    cells, times, marks = [], [], []
    arrival = 0
    while len(seed):
        arrival += 1
        draw = mixed(seed + np.uint64(arrival * int(_GOLDEN) % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / width
        alive = time <= limit
        seed, text, weight, low, width, limit, time, draw = (x[alive] for x in (seed, text, weight, low, width, limit, time, draw))
        mark = mixed(draw ^ _GOLDEN)
        level = low + ((mark >> np.uint64(40)).astype(float) + 0.5) / 2.0**24 * width
        counts = level <= weight
        cells.append((text * size + (mark & np.uint64(0xFFFFFFFF)).astype(np.int64) % size)[counts])
        times.append(time[counts])
        marks.append(mark[counts])
    out = np.zeros(texts * size, np.uint64)
    last_first = np.argsort(-np.concatenate(times)) if times else np.zeros(0, np.int64)
    if len(last_first):
        out[np.concatenate(cells)[last_first]] = np.concatenate(marks)[last_first]
    return out.reshape(texts, size)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys: list = [None] * batch.num_rows
        for words in word_chunks(batch.column(2)):
            hashes, text = shingles(words)
            if not len(hashes):
                continue
            signature = bag_signatures(hashes, text, len(words.rows)).reshape(-1, BANDS, ROWS)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(words.rows), 1))
            for r in range(ROWS):
                bands = mixed(bands * _GOLDEN + signature[:, :, r])
            for i in np.unique(text):
                keys[words.rows[i]] = bands[i].view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "text_key", "bands"])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles as bytes; the k-th repetition of a shingle is a value of its own."""
    for batch in batches:
        bags = [b""] * batch.num_rows
        for words in word_chunks(batch.column(1)):
            hashes, text = shingles(words)
            distinct, owner, count = _counted(hashes, text)
            item = np.repeat(np.arange(len(distinct)), count)
            nth = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
            values = mixed(distinct[item] + nth.astype(np.uint64) * _GOLDEN)
            first = np.searchsorted(owner[item], np.arange(len(words.rows) + 1))
            for i, row in enumerate(words.rows):
                bags[row] = values[first[i] : first[i + 1]].tobytes()
        load = pa.array([1 + len(bag) // (8 * LONG_TEXT) for bag in bags], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), load, pa.array(bags, pa.binary())], ["text_key", "load", "bag"])


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows (a, b, bag of a, bag of b) whose texts are similar."""
    for batch in batches:
        near = np.zeros(batch.num_rows, bool)
        for i, (bag, other) in enumerate(zip(batch.column(2), batch.column(3))):
            bag, other = np.frombuffer(bag.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
            common = len(np.intersect1d(bag, other, assume_unique=True))
            near[i] = common >= MIN_SIMILARITY * (len(bag) + len(other) - common) - 1e-3
        yield batch.select([0, 1]).filter(pa.array(near))


def _linked(group: pa.Table) -> pa.Table:
    """Links each text to the least one that similar texts of the group lead to."""
    group = group.combine_chunks()
    keys = group.column("text_key").to_numpy()
    order = np.argsort(keys)
    keys = keys[order]
    bags = [np.frombuffer(group.column("bag")[int(i)].as_py(), np.uint64) for i in order]
    weight = np.array([len(b) for b in bags], np.float32)
    owner = np.repeat(np.arange(len(bags)), weight.astype(np.int64))
    values, column, texts = np.unique(np.concatenate(bags), return_inverse=True, return_counts=True)
    shared = texts > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    by_column = np.argsort(column, kind="stable")
    column, owner = column[by_column], owner[by_column]
    common = np.zeros((len(bags), len(bags)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(bags), 4096), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held @ held.T
    near = common >= np.float32(MIN_SIMILARITY) * (weight[:, None] + weight[None, :] - common) - 1e-3
    np.fill_diagonal(near, True)
    label = np.arange(len(bags))
    while True:
        least = np.where(near, label[None, :], len(bags)).min(axis=1)
        least = least[least]
        if (least == label).all():
            break
        label = least
    linked = label != np.arange(len(bags))
    return pa.table({"a": pa.array(keys[linked], pa.int64()), "b": pa.array(keys[label[linked]], pa.int64())})


def _share(shares: Column) -> Column:
    """A text's share of so many, by its key."""
    return F.pmod(F.xxhash64("text_key"), shares).cast("int")


def _center_links(members: DataFrame, bags: DataFrame) -> DataFrame:
    """Links (a, b) from each text to the least text it shares a band with, if they are similar."""
    nearest = members.where("text_key <> center").groupBy("text_key").agg(F.min("center").alias("center"))
    shares = nearest.groupBy("center").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("shares"))
    # A text that is the center of many is copied to as many shares.
    centers = bags.join(shares, bags["text_key"] == shares["center"])
    centers = centers.select("center", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.col("bag").alias("other"))
    texts = nearest.join(shares, "center").withColumn("share", _share(F.col("shares"))).join(bags, "text_key")
    pairs = texts.join(centers, ["center", "share"]).select(F.col("text_key").alias("a"), F.col("center").alias("b"), "bag", "other")
    return pairs.mapInArrow(_near, "a long, b long")


def _band_links(members: DataFrame, bags: DataFrame, labels: DataFrame) -> DataFrame:
    """Links (a, b) between similar texts that share a band but no label yet.

    The texts of a band's largest label are compared only with the others, in
    blocks, so a large group of copies costs little more than one pass over it.
    """
    texts = bags.select("text_key", "load").join(labels, F.col("text_key") == F.col("node"), "left")
    texts = texts.select("text_key", "load", F.coalesce("label", "text_key").alias("label"))
    members = members.select("band", "text_key").join(texts, "text_key")
    parts = members.groupBy("band", "label").agg(F.sum("load").alias("load"), F.bit_xor(F.xxhash64("text_key")).alias("texts"))
    bands = parts.groupBy("band").agg(
        F.max(F.struct("load", "label")).alias("main"), F.sum("load").alias("load"), F.bit_xor("texts").alias("texts"), F.count("*").alias("labels")
    ).where("labels > 1")
    # Bands with the same texts are compared once.
    bands = bands.groupBy("texts", "load").agg(F.min(F.struct("band", "main")).alias("first")).select("first.*", "load")
    blocks = F.ceil((F.col("load") - F.col("main.load")) / BLOCK).cast("int")
    main_blocks = F.ceil(F.col("main.load") / BLOCK).cast("int")
    bands = bands.select("band", F.col("main.label").alias("main"), blocks.alias("blocks"), main_blocks.alias("main_blocks"))

    rows = members.join(bands, "band")
    in_main = F.col("label") == F.col("main")
    own = F.when(in_main, F.col("blocks") + _share(F.col("main_blocks"))).otherwise(_share(F.col("blocks")))
    last = F.when(in_main, F.col("blocks")).otherwise(F.col("blocks") + F.col("main_blocks")) - 1
    rows = rows.select("band", "text_key", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    rows = rows.select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "text_key")
    return rows.join(bags.select("text_key", "bag"), "text_key").groupBy("band", "i", "j").applyInArrow(_linked, "a long, b long")


def similar_texts(signed: DataFrame, docs: DataFrame) -> DataFrame:
    """Components (node, label) of text keys that exact similarity of 0.8 or more connects."""
    texts = signed.where("bands IS NOT NULL").groupBy("text_key").agg(F.min("doc_id").alias("of"), F.min("bands").alias("bands"))
    banded = texts.select("text_key", "of", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("text_key").alias("center"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(banded.join(shared, "band"), "shared-bands")

    chosen = small(stored(members.select(F.col("text_key").alias("node"), "of").distinct(), "candidate-texts"))
    found = docs.join(chosen, (docs["text_key"] == chosen["node"]) & docs["doc_id"].eqNullSafe(chosen["of"]))
    bags = found.select("text_key", "text").mapInArrow(_bags, "text_key long, load long, bag binary")
    bags = stored(bags.dropDuplicates(["text_key"]), "bags")

    links = stored(_center_links(members, bags), "center-links")
    more = stored(_band_links(members, bags, component_labels(links)), "band-links")
    return component_labels(links.union(more))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document's group of near copies: doc_id, text_key, group_id and group_size.

    Texts compare by lower-cased words. The group_id is the least doc_id of the
    group, or null if none is known. Texts without words, such as rows of
    symbols, group with exact copies only; null and empty texts form no groups.
    One row per input row; repeated rows are copies.
    """
    lowered = F.lower(F.coalesce("text", F.lit("")))
    docs = docs.select("doc_id", F.xxhash64(lowered).alias("text_key"), lowered.alias("text"))
    signed = stored(docs.mapInArrow(_band_keys, "doc_id long, text_key long, bands array<long>"), "signatures")
    labels = similar_texts(signed, docs)
    rows = signed.select("doc_id", "text_key", (F.col("text_key") == F.xxhash64(F.lit(""))).alias("empty"))
    rows = rows.join(labels, rows["text_key"] == labels["node"], "left")
    rows = stored(rows.select("doc_id", "text_key", "empty", F.coalesce("label", "text_key").alias("label")), "labelled")
    groups = rows.where("NOT empty").groupBy("label").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    rows = rows.join(groups, "label", "left")
    return rows.select(
        "doc_id", "text_key",
        F.when(F.col("empty"), F.col("doc_id")).otherwise(F.col("least")).alias("group_id"),
        F.when(F.col("empty"), F.lit(1)).otherwise(F.col("n")).cast("long").alias("group_size"),
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group left: the least by doc_id, then by text.

    Documents without text stay. All columns are kept.
    """
    groups = stored(near_duplicates(docs), "groups")
    # A group without any doc_id is known by its text alone.
    name = F.coalesce(F.col("group_id"), F.col("text_key"))
    several = groups.where("group_size > 1").withColumn("name", name)
    first = several.groupBy("name").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
    several = several.join(first, "name").withColumn("stays", F.struct(F.col("doc_id").isNull(), "doc_id", "text_key") == F.col("first"))
    once = several.groupBy("doc_id", "text_key").agg(F.max("stays").alias("stays"), F.count("*").alias("n")).where("NOT stays OR n > 1")
    once = stored(once.select(F.col("doc_id").alias("_of"), F.col("text_key").alias("_key"), "stays"), "copies")
    key = F.xxhash64(F.lower(F.coalesce(docs["text"], F.lit(""))))
    same = (key == F.col("_key")) & docs["doc_id"].eqNullSafe(F.col("_of"))
    rest = docs.join(small(once), same, "left_anti")
    repeated = docs.join(small(once.where("stays")), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return rest.unionByName(repeated)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every stored document."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents"))).drop("text_key")

"""Mixing sources to target weights.

Each source has a target number of words. Every document of a source is taken
in as many whole copies as the target allows for all of them; the rest of the
target is drawn by Pareto order sampling: documents are ranked by random odds
divided by inclusion odds, and the lowest ranks get one more copy until the
words are reached. The inclusion odds are those with which the expected words
of the draw are just the words that are left to draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitwx.llm.store import small, stored
from transitwx.llm.words import word_count
from transitwx.session import table_path

#: Words of the mix per word of the corpus, most copies of a document, and the weights that sources take in turn.
TOTAL_SHARE, MOST_COPIES, WEIGHTS = 1.5, 2, (5, 2, 1)
#: A document of this many words is half as likely to be drawn as a very long one: scraps are repeated less.
HALF_CHANCE_WORDS = 64
#: Ranks are first summed in so many bins; only the bin that the target falls into is sorted.
RANK_BINS = 1 << 16


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words by source, from rows (source, source_size).

    Sources in order of code points, null last, weigh 5, 2, 1 in turn and share
    the total by weight. No target exceeds the allowed copies of its source;
    what is above is shared among the others, which comes to one common level
    of words per unit of weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*[F.lit(w) for w in WEIGHTS])[(F.row_number().over(by_name) - 1) % len(WEIGHTS)]
    rows = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(MOST_COPIES))
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(every) * TOTAL_SHARE - capped) / left)
    fits = F.col("cap") >= F.col("level") * F.col("weight")
    rows = rows.withColumn("level", F.max(F.when(fits, F.col("level"))).over(every))
    return rows.select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def _doublings(size: Column) -> Column:
    """How often 1 doubles within ``size``; 0 for 0."""
    return F.length(F.bin(size)) - 1


def _appeal(doublings: Column) -> Column:
    """How likely a document is drawn, relative to a very long one. Equal within a doubling of the length."""
    low = F.pow(F.lit(2.0), doublings)
    return low / (low + float(HALF_CHANCE_WORDS))


def draw_levels(lengths: DataFrame) -> DataFrame:
    """By source, the level for which probabilities min(1, level * appeal) draw ``rest`` words on average.

    ``lengths`` has rows (source, rest, doublings, words), at most one for each
    doubling of the length. Documents that reach probability 1 are the longest,
    so one running sum from the longest down finds the level.
    """
    longest = Window.partitionBy("source").orderBy(F.desc("doublings"))
    certain = F.coalesce(F.sum("words").over(longest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    appeal = _appeal(F.col("doublings"))
    others = F.sum(F.col("words") * appeal).over(longest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = lengths.where("words > 0").withColumn("level", (F.col("rest") - certain) / others)
    fits = F.col("level") * appeal <= 1 + 1e-9
    return rows.groupBy("source").agg(F.max(F.when(fits, F.col("level"))).alias("level"))


def _rank(text_key: Column, size: Column, level: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped to 0..1 in the same order. Certain documents rank first."""
    u = (F.pmod(F.xxhash64(F.lit(seed), text_key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    chance = F.least(F.lit(1.0), level * _appeal(_doublings(size)))
    against = u * (1 - chance)
    return F.when((size > 0) & (chance > 0), against / (against + (1 - u) * chance)).otherwise(1.0)


def mix_sources(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Adds a struct ``mix`` (size, source_size, target, copies) to documents with doc_id, text and source.

    The same rows and seed give the same copies. Documents without words get
    only whole copies; a source's words differ from its target by at most half
    of the document at the cut. Rows that are equal in doc_id and text rank
    equally and get the same copies. An input column ``mix`` is replaced.
    """
    key = F.xxhash64("doc_id", "text")
    rows = stored(docs.select("source", word_count(F.col("text")).alias("size"), key.alias("key")), "mix-sizes")
    lengths = stored(rows.groupBy("source", _doublings(F.col("size")).alias("doublings")).agg(F.sum("size").alias("words")), "mix-lengths")
    targets = source_targets(lengths.groupBy("source").agg(F.sum("words").alias("source_size")))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(share + 1e-12).cast("int"))
    targets = targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    targets = stored(targets.withColumnRenamed("source", "of"), "mix-rests")
    levels = draw_levels(lengths.join(small(targets), F.col("source").eqNullSafe(F.col("of"))))
    targets = targets.join(levels, F.col("of").eqNullSafe(F.col("source")), "left")
    targets = stored(targets.select("of", "source_size", "target", "whole", "rest", F.coalesce("level", F.lit(0.0)).alias("level")), "mix-targets")

    ranked = rows.join(small(targets.select("of", "level")), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    ranked = ranked.withColumn("rank", _rank(F.col("key"), F.col("size"), F.col("level"), seed))
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * RANK_BINS))
    bins = ranked.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    bins = bins.join(small(targets), F.col("source").eqNullSafe(F.col("of")))
    cut = bins.where("before < rest AND before + words >= rest").select("of", F.col("bin").alias("cut_bin"), "before", "rest")
    last = ranked.join(small(stored(cut, "mix-cuts")), F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("cut_bin")))
    within = Window.partitionBy("source").orderBy("rank", "key").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    last = last.withColumn("in", reached <= F.col("rest"))
    cuts = last.groupBy("source", "cut_bin").agg(F.max(F.when(F.col("in"), F.col("rank"))).alias("last_rank"))
    cuts = cuts.select(F.col("source").alias("cut_of"), F.coalesce("last_rank", F.col("cut_bin") / RANK_BINS - 1e-15).alias("cut"))
    plan = targets.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left").select(
        F.col("of").alias("_of"), F.struct("source_size", "target", "whole", "rest", "level", "cut").alias("_plan")
    )
    plan = small(stored(plan, "mix-plan"))

    joined = docs.withColumn("mix", word_count(F.col("text"))).join(plan, docs["source"].eqNullSafe(plan["_of"]))
    size, p = F.col("mix"), F.col("_plan")
    more = (p["rest"] > 0) & (_rank(key, size, p["level"], seed) <= p["cut"])
    copies = p["whole"] + F.coalesce(more, F.lit(False)).cast("int")
    mix = F.struct(size.alias("size"), p["source_size"].alias("source_size"), p["target"].alias("target"), copies.alias("copies"))
    return joined.withColumn("mix", mix).drop("_of", "_plan")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every stored document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source", "text")
    mixed = mix_sources(docs).select("doc_id", "mix.*")
    taken = (F.col("copies") * F.col("size")).cast("long")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))

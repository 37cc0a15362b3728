"""Quality rules: does a document read like trusted text?

Two multinomials over hashed n-grams (neighbouring words) are counted: one over a trusted sample, one over the whole raw corpus. A
document's score is the mean log ratio of the two over its n-grams, so long
and short documents compare. Documents below a fixed score are rejected, as
are those that fail simple rules on length and repetition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.llm.words import let, word_array
from transitwx.session import table_path

#: Hash buckets of the n-gram multinomials; bounds what a task counts and what is broadcast.
BUCKETS = 1 << 15
#: Trusted documents that the target model is fitted on, at most.
TRUSTED_DOCS = 20_000
#: Pseudo-count of each bucket on both sides of the ratio.
PRIOR = 10.0
#: Lowest mean log ratio of a kept document.
MIN_SCORE = -0.15
#: Fewest words, and the largest percentage of words in repeated windows, of a kept document.
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
WINDOW = 8


def ngram_bucket(word: Column, following: Column) -> Column:
    """Bucket of two neighbouring words; the last word of a text has none after it.

    Of the first word the last three characters count, of the second the first
    three: endings and beginnings are shared by many words, so that a text of
    unseen words is rated too.
    """
    return F.pmod(F.xxhash64(F.substring(word, -3, 3), F.substring(following, 1, 3)), F.lit(BUCKETS)).cast("int")


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Log of trusted over raw n-gram probability, by bucket: one row, one array.

    ``trusted`` holds doc_ids. Only the first ``TRUSTED_DOCS`` of them by hash
    are used; the raw side counts every document.
    """
    ids = trusted.select(F.col("doc_id").alias("trusted_id")).where("trusted_id IS NOT NULL").distinct()
    ids = ids.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(TRUSTED_DOCS)
    words = docs.join(F.broadcast(ids), docs["doc_id"] == ids["trusted_id"], "left").select(
        F.col("trusted_id").isNotNull().cast("long").alias("t"), word_array(docs["text"]).alias("a")
    )
    pairs = words.select("t", F.explode(F.arrays_zip("a", F.slice("a", 2, F.greatest(F.size("a"), F.lit(1))).alias("b"))).alias("p"))
    grams = pairs.select("t", ngram_bucket(F.col("p.a"), F.col("p.b")).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.sum("t").alias("target"), F.count("*").alias("raw"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counts = every.join(counts, "bucket", "left").na.fill(0)
    listed = counts.agg(
        F.array_sort(F.collect_list(F.struct("bucket", "target", "raw"))).alias("c"),
        F.sum("target").alias("nt"),
        F.sum("raw").alias("nr"),
    )

    # Where the corpus is thin, both counts are small beside the prior, and the ratio says nothing.
    share = F.when(F.col("nr") > 0, F.col("nt") / F.col("nr")).otherwise(0.0)
    return listed.select(F.transform("c", lambda x: F.log(x["target"] + PRIOR) - F.log(x["raw"] * share + PRIOR)).alias("ratios"))


def repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in the text, the first occurrence included."""

    def joined(step: int) -> Callable[[Column], Column]:
        """Hashes of runs twice as long, from those of runs of ``step`` words."""
        return lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step)))

    def starts(hashes: Column) -> Column:
        """Ordered starts of the repeated windows: equal hashes are neighbours once sorted."""
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(
            pairs,
            lambda s: F.array_sort(
                F.array_compact(
                    F.transform(
                        s,
                        lambda x, k: F.when((F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), x["i"]),
                    )
                )
            ),
        )

    def covered(at: Column) -> Column:
        """Length of the union of windows that start at the ordered positions."""
        return F.aggregate(
            F.transform(at, lambda i, k: F.least(F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0),
            lambda a, b: a + b,
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):  # hashes of 2, 4 and then 8 words
        hashes = let(hashes, joined(step))
    windows = let(hashes, lambda h: F.slice(h, 1, F.size(h) - (WINDOW - 1)))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(
        let(
            windows,
            lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(starts(h), covered)),
        )
    )


def measured(text: Column, ratios: Column) -> Column:
    """Word, symbol and repetition counts and the score of a text, as one struct."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def mean_ratio(words: Column) -> Column:
        each = F.transform(words, lambda a, i: F.get(ratios, ngram_bucket(a, F.get(words, i + 1))))
        return F.aggregate(each, F.lit(0.0), lambda a, x: a + x) / F.greatest(F.size(words), F.lit(1))

    return let(
        word_array(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            mean_ratio(w).alias("score"),
        ),
    )


def fails_rules(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def without_rejected(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``rate_quality`` rejects; all columns are kept."""
    ratios = log_ratios(docs.select("doc_id", "text"), trusted).scalar()
    rated = docs.withColumn("_ratios", ratios).withColumn("_m", measured(F.col("text"), F.col("_ratios")))
    good = ~fails_rules(F.col("_m.n_words"), F.col("_m.n_repeat_words")) & (F.col("_m.score") >= MIN_SCORE)
    return rated.where(good).drop("_ratios", "_m")


def rate_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Every document's rule counts, score and verdict.

    ``docs`` has doc_id and text; ``trusted`` has the doc_ids of trusted
    documents. Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, score and kept, one row per input row.
    A null text counts as empty; documents of too few words fail the base
    rules whatever their score. Repeated rows are rated each by itself.
    Without trusted documents every score is taken from the smoothed raw
    counts alone, and only the base rules should be relied on.
    """
    docs = docs.select("doc_id", "text")
    ratios = log_ratios(docs, trusted).scalar()
    rated = docs.select("doc_id", "text", ratios.alias("ratios"))
    rated = rated.select("doc_id", measured(F.col("text"), F.col("ratios")).alias("m")).select("doc_id", "m.*")
    failed = fails_rules(F.col("n_words"), F.col("n_repeat_words"))
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "score", (~failed & (F.col("score") >= MIN_SCORE)).alias("kept"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates every stored document; documents labelled of good quality are the trusted text."""
    trusted = spark.read.parquet(table_path(data_dir, "labels")).where("quality = 1")
    return rate_quality(spark.read.parquet(table_path(data_dir, "documents")), trusted)

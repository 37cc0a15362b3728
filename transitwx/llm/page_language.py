"""Language identification of web pages by fusing evidence.

A page's language is the one with the highest posterior: the likelihood of its
text under byte-trigram counts, how often pages of a language declare the
given markup language and carry the given address suffix, and a prior of the
host, smoothed towards its domain, and that towards the whole crawl.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.llm.hashing import byte_chunks
from transitwx.llm.store import small, stored
from transitwx.session import table_path

#: Hash buckets of byte trigrams, and the languages scored at a time: they bound the table that a task holds.
BUCKETS, LANGUAGES_PER_BLOCK = 1 << 15, 200
#: Trigrams overlap and repeat: this many count as one independent observation.
DEPENDENT = 10.0
#: Pages of pseudo-evidence that a host or domain takes from the level above.
PRIOR_PAGES = 5.0
_MARKUP = r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&[#\w]+;"


def _trigram_buckets(data: np.ndarray) -> np.ndarray:
    wide = data.astype(np.uint32)
    return ((wide[:-2] * np.uint32(0x01000193) ^ wide[1:-1]) * np.uint32(0x01000193) ^ wide[2:]) * np.uint32(0x9E3779B1) >> np.uint32(17)


def trigram_counts(docs: DataFrame) -> DataFrame:
    """(lang, bucket, n) over whole texts, summed in each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for rows, data, offsets in byte_chunks(batch.column(1)):
                for i, row in enumerate(rows):
                    text = data[offsets[i] : offsets[i + 1]]
                    if len(text) > 2:
                        own = sums.setdefault(langs[row], np.zeros(BUCKETS, np.int64))
                        own += np.bincount(_trigram_buckets(text), minlength=BUCKETS)
        for lang, own in sums.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used, pa.int32()), pa.array(own[used])], ["lang", "bucket", "n"])

    rows = docs.where("lang IS NOT NULL").select("lang", F.lower("text").alias("text"))
    return rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def _scored(pages: DataFrame, counts: DataFrame) -> tuple[list[str], DataFrame]:
    """The languages, and pages with the log likelihood of their text in each."""
    langs = sorted(r.lang for r in counts.select("lang").distinct().collect())
    others, parts = pages.columns[:-1], []
    for at in range(0, max(1, len(langs)), LANGUAGES_PER_BLOCK):
        if parts:
            pages = stored(pages, "partly-scored")
        block = {lang: i for i, lang in enumerate(langs[at : at + LANGUAGES_PER_BLOCK])}
        table = np.ones((BUCKETS, len(block)), np.float32)
        for r in counts.where(F.col("lang").isin(list(block))).toLocalIterator():
            table[r.bucket, block[r.lang]] += r.n
        parts.append(f"likelihoods_{at}")
        pages = _with_likelihoods(pages, np.log(table / table.sum(axis=0)), parts[-1], at + LANGUAGES_PER_BLOCK < len(langs))
    return langs, pages.select(*others, F.concat(*parts).alias("likelihoods"))


def _with_likelihoods(pages: DataFrame, table: np.ndarray, name: str, keep_text: bool) -> DataFrame:
    """``pages`` with the log likelihoods of their last column, the text, under each column of ``table``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((batch.num_rows, table.shape[1]))
            for rows, data, offsets in byte_chunks(batch.column(batch.num_columns - 1)):
                for i, row in enumerate(rows):
                    text = data[offsets[i] : offsets[i + 1]]
                    if len(text) > 2:
                        seen = np.bincount(_trigram_buckets(text), minlength=BUCKETS)
                        used = np.flatnonzero(seen)
                        out[row] = seen[used] @ table[used] / DEPENDENT
            *columns, text = batch.columns
            columns += [pa.array(list(out), pa.list_(pa.float64())), *([text] if keep_text else [])]
            yield pa.RecordBatch.from_arrays(columns, names)

    fields = [*pages.dtypes[:-1], (name, "array<double>"), *(pages.dtypes[-1:] if keep_text else [])]
    names = [field for field, _ in fields]
    return pages.mapInArrow(score, ", ".join(f"{field} {kind}" for field, kind in fields))


def _shares(rows: DataFrame, keys: list[str], n_langs: int, name: str) -> DataFrame:
    """For each key, the number of pages whose text alone speaks for each language."""
    counts = [F.sum((F.col("guess") == i).cast("double")).alias(f"c{i}") for i in range(n_langs)]
    return rows.groupBy(*keys).agg(*counts).select(*keys, F.array(*[f"c{i}" for i in range(n_langs)]).alias(name))


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """page_id, url, declared, lang and confidence (posterior of lang) of every page.

    ``docs`` has texts of known lang; the model counts all of them. A page
    without text is decided by the other evidence; a null url or declaration
    is a value like any other. Ties go to the language first by name.
    """
    address = F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-z]+://(?:[^/@]*@)?([^/:?#]+)", 1)
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html[^>]*\blang\s*=\s*["']?([a-z]+)""", 1))
    rows = pages.select(
        "page_id", "url", declared.alias("declared"), address.alias("host"),
        F.regexp_extract(address, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.concat_ws("/", F.substring_index(address, ".", -1), F.regexp_extract(F.coalesce("url", F.lit("")), r"://[^/]+/([a-z]{2})(?:[/?#]|$)", 1)).alias("suffix"),
        F.lower(F.regexp_replace(F.coalesce("html", F.lit("")), _MARKUP, " ")).alias("text"),
    )
    langs, scored = _scored(rows, stored(trigram_counts(docs), "language-counts"))
    n = len(langs)
    scored = scored.withColumn("guess", (F.array_position("likelihoods", F.array_max("likelihoods")) - 1).cast("int"))
    scored = stored(scored, "page-likelihoods")

    hosts = stored(_shares(scored, ["domain", "host"], n, "host_pages"), "host-pages")

    def summed(keys: list[str], name: str) -> DataFrame:
        sums = [F.sum(F.col("host_pages")[i]).alias(f"c{i}") for i in range(n)]
        return hosts.groupBy(*keys).agg(*sums).select(*keys, F.array(*[f"c{i}" for i in range(n)]).alias(name))

    def total(counts: Column) -> Column:
        return F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)

    def smoothed(counts: Column, above: Column) -> Column:
        return F.zip_with(counts, above, lambda c, p: (c + p * PRIOR_PAGES) / (total(counts) + PRIOR_PAGES))

    everywhere = F.array(*[F.lit(float(c)) for c in (summed([], "all_pages").first() or [[0.0] * n])[0] or [0.0] * n])
    crawl = F.transform(everywhere, lambda c: (c + 1.0) / (total(everywhere) + n))
    priors = hosts.join(summed(["domain"], "domain_pages"), "domain").select(
        "host", smoothed(F.col("host_pages"), smoothed(F.col("domain_pages"), crawl)).alias("prior")
    )
    joined = scored.join(small(stored(priors, "host-priors"), 50_000), "host")
    for key in ("declared", "suffix"):
        given = F.transform(F.col(f"{key}_pages"), lambda c: c + 0.5)
        share = F.zip_with(given, everywhere, lambda c, t: F.log(c / (t + 1.0))).alias(f"{key}_share")
        table = stored(_shares(scored, [key], n, f"{key}_pages").select(key, share), f"{key}-shares")
        joined = joined.join(small(table, 50_000), key)
    logs = F.transform(
        "likelihoods", lambda x, i: x + F.log(F.get("prior", i)) + F.get("declared_share", i) + F.get("suffix_share", i)
    )
    best = joined.select("page_id", "url", "declared", logs.alias("logs")).withColumn("top", F.array_max("logs"))
    odds = F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    names = F.array(*[F.lit(lang) for lang in langs]) if langs else F.array().cast("array<string>")
    return best.select("page_id", "url", "declared", F.get(names, (F.array_position("logs", F.col("top")) - 1).cast("int")).alias("lang"), (1 / odds).alias("confidence"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every stored page, with a text model from all stored documents of known language."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return identify_languages(spark.read.parquet(table_path(data_dir, "pages")), docs)

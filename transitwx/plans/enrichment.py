"""Batch enrichment jobs over the stored snapshot and weather tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.operators.enrich import WEATHER_COLUMNS, add_flags, enrich
from transitwx.operators.joins import asof_forward
from transitwx.operators.snapshots import dedup_snapshots, first_entry_per_line
from transitwx.operators.tables import by_day, with_day
from transitwx.functions.flags import CAUSE_KEYWORDS
from transitwx.functions.times import time_bucket
from transitwx.schemas import ENRICHED, ENRICHED_COLUMNS
from transitwx.session import work_dir
from transitwx.sources.tables import read_store, status_snapshots, weather_obs

def enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched line rows computed from the stored tables (not written)."""
    return enrich(status_snapshots(spark, data_dir), weather_obs(spark, data_dir))


def enriched_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched line rows without delay texts and causes.

    Notice texts are by far the widest data of a snapshot. They are left out
    before the deduplication, so that they are neither read nor shuffled.
    """
    no_text = F.lit(None).cast("string").alias("raw_text")
    lines = F.zip_with("lines.line", "lines.status", lambda line, status: F.struct(line.alias("line"), status.alias("status"), no_text))
    snaps = status_snapshots(spark, data_dir).withColumn("lines", lines)
    return enrich(snaps, weather_obs(spark, data_dir)).drop("delay_text", *CAUSE_KEYWORDS)


def enriched_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched line rows with their causes, but without delay texts.

    Each notice is cut down to the cause keywords it contains before the
    deduplication, so that the flags stay right and no notice is shuffled.
    """

    def keywords(text: Column) -> Column:
        return F.concat_ws(" ", *[F.when(F.lower(text).contains(word), word) for word in CAUSE_KEYWORDS.values()])

    short = F.transform("lines", lambda e: F.struct(e["line"].alias("line"), e["status"].alias("status"), keywords(e["raw_text"]).alias("raw_text")))
    return enrich(status_snapshots(spark, data_dir).withColumn("lines", short), weather_obs(spark, data_dir)).drop("delay_text")


def write_processed(rows: DataFrame, path: str) -> None:
    """Writes enriched rows as a table partitioned by New York day.

    Partitioning by day lets extract, repair and report jobs prune whole days
    instead of scanning the table. Rows are first shuffled by day so each day
    is written by one task (one row per line and feed time bounds a day's
    size), instead of every task writing a small file into every day. The
    folder must be new: a retry after a failure takes another one.
    """
    by_day(with_day(rows)).write.partitionBy("day").parquet(path)


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    return read_store(spark, path, ENRICHED)


def delay_weather_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch enrichment: writes the processed table by day and returns its rows.

    One row per line and snapshot time, with the earliest weather reading of
    the same two-minute bucket, the delay text, and delay, service change,
    rain and cause flags.
    """
    out = os.path.join(work_dir(spark, "processed"), "processed")
    write_processed(enriched_rows(spark, data_dir), out)
    return read_processed(spark, out)


def delay_weather_enriched_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrichment variant whose weather is the first reading strictly after each snapshot."""
    snaps = dedup_snapshots(status_snapshots(spark, data_dir))
    weather = weather_obs(spark, data_dir)
    paired = asof_forward(
        snaps.select("timestamp", "timestamp_unix", "lines"),
        "timestamp_unix",
        weather.select("time", "_id", *WEATHER_COLUMNS),
        "time",
        "_id",
    )
    keyed = paired.select(
        time_bucket("timestamp_unix", 120).alias("rounded_timestamp"),
        "timestamp",
        F.col("timestamp_unix").alias("timestamp_unix_mta"),
        F.col("time").alias("timestamp_unix_weather"),
        *WEATHER_COLUMNS,
        F.inline(first_entry_per_line("lines")),
    )
    return add_flags(keyed).select(*ENRICHED_COLUMNS)

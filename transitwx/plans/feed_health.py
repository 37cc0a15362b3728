"""Health of the status feed: gaps, frozen times, repeated polls, lag, late messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.functions.records import snapshot_from_json
from transitwx.functions.times import landing_epoch, local_date
from transitwx.operators.series import gaps, running_max_before
from transitwx.sources.tables import raw_messages, status_snapshots

POLL_GAP_SECONDS = 900
STUCK_SECONDS = 3600
STALE_SECONDS = 600
LATE_SECONDS = 6 * 3600


def poll_gap_report(spark: SparkSession, data_dir: str, threshold: int = POLL_GAP_SECONDS) -> DataFrame:
    """Gaps longer than ``threshold`` seconds between consecutive distinct feed times."""
    return gaps(status_snapshots(spark, data_dir), "timestamp_unix", threshold)


def stuck_feed_detection(spark: SparkSession, data_dir: str, threshold: int = STUCK_SECONDS) -> DataFrame:
    """Feed times served by polls whose landing times span more than ``threshold`` seconds.

    One aggregation; partial aggregates collapse a frozen time's many polls
    before the shuffle.
    """
    snaps = status_snapshots(spark, data_dir).where(F.col("timestamp_unix").isNotNull())
    landed = landing_epoch("oid")
    return (
        snaps.groupBy("timestamp_unix")
        .agg(F.count(F.lit(1)).alias("polls"), F.min(landed).alias("first_landed"), F.max(landed).alias("last_landed"))
        .withColumn("stuck_seconds", F.col("last_landed") - F.col("first_landed"))
        .where(F.col("stuck_seconds") > threshold)
    )


def duplicate_poll_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed times stored more than once, with how many distinct line lists they carry.

    Two aggregations: first per (time, lines) to collapse identical polls,
    then per time. A null list is a value of its own.
    """
    snaps = status_snapshots(spark, data_dir)
    per_variant = snaps.groupBy("timestamp_unix", "lines").agg(
        F.count(F.lit(1)).alias("n"), F.min("oid").alias("lowest")
    )
    return (
        per_variant.groupBy("timestamp_unix")
        .agg(
            F.sum("n").cast("long").alias("polls"),
            F.count(F.lit(1)).alias("variants"),
            F.min("lowest").alias("lowest_oid"),
        )
        .where(F.col("polls") >= 2)
    )


def feed_freshness_lag(spark: SparkSession, data_dir: str, stale: int = STALE_SECONDS) -> DataFrame:
    """Per New York day of landing: polls, mean and greatest lag of feed time behind landing."""
    snaps = status_snapshots(spark, data_dir).where(F.col("timestamp_unix").isNotNull())
    landed = landing_epoch("oid")
    lagged = snaps.select(landed.alias("landed"), (landed - F.col("timestamp_unix")).alias("lag"))
    return lagged.groupBy(local_date("landed").alias("date")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.avg("lag").alias("avg_lag"),
        F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") > stale).cast("long").alias("stale_polls"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str, threshold: int = LATE_SECONDS) -> DataFrame:
    """Messages whose feed time trails the greatest earlier feed time of their partition by over ``threshold``."""
    msgs = raw_messages(spark, data_dir).select(
        "topic", "partition", "offset", snapshot_from_json("value")["timestamp_unix"].alias("timestamp_unix")
    )
    ranked = running_max_before(msgs, ["topic", "partition"], "offset", "timestamp_unix", "_m")
    return ranked.where(
        F.col("timestamp_unix").isNotNull() & (F.col("_m") - F.col("timestamp_unix") > threshold)
    ).select("partition", "offset", "timestamp_unix", (F.col("_m") - F.col("timestamp_unix")).alias("lag_seconds"))

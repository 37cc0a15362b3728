"""Jobs pairing snapshots with weather readings by bucket or by nearest time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.functions.times import local_date, time_bucket
from transitwx.operators.joins import asof_forward, asof_nearest, bucket_join
from transitwx.operators.snapshots import dedup_snapshots, explode_lines
from transitwx.operators.weather import prepare_weather
from transitwx.sources.tables import status_snapshots, weather_obs


def bucket_line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line rows of the lowest-oid snapshot per feed time, every entry kept, with their bucket."""
    snaps = dedup_snapshots(status_snapshots(spark, data_dir))
    rows = explode_lines(snaps, with_position=False)
    return rows.select(
        time_bucket("timestamp_unix", 120).alias("rounded_timestamp"),
        "timestamp",
        F.col("timestamp_unix").alias("timestamp_unix_mta"),
        "oid",
        "line",
        "status",
        "raw_text",
    )


def weather_bucket_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line rows left-joined to every reading of the same two-minute bucket (a multiset)."""
    weather = prepare_weather(weather_obs(spark, data_dir)).drop("extra")
    return bucket_join(bucket_line_rows(spark, data_dir), weather, "rounded_timestamp")


def drop_storage_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bucket-joined rows without the snapshot ``oid`` and the weather ``_id``."""
    return weather_bucket_join(spark, data_dir).drop("_id", "oid")


def _snapshot_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_snapshots(status_snapshots(spark, data_dir).select("oid", "timestamp_unix"))


def weather_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot with the first reading strictly after its time (lowest ``_id`` on a tie)."""
    paired = asof_forward(_snapshot_times(spark, data_dir), "timestamp_unix", weather_obs(spark, data_dir), "time", "_id", [])
    return paired.select("oid", "timestamp_unix", "_id", F.col("time").alias("timestamp_unix_weather"))


def weather_nearest_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot with the reading closest in time; the earlier reading wins a tie."""
    paired = asof_nearest(_snapshot_times(spark, data_dir), "timestamp_unix", weather_obs(spark, data_dir), "time", "_id", [])
    return paired.select("oid", "timestamp_unix", "_id", F.col("time").alias("timestamp_unix_weather"), "gap_seconds")


def weather_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per New York day: line rows, rows that found weather in their bucket, and the join's fan-out.

    Readings are counted per bucket first, so the fan-out is computed
    without materialising the multiplied rows.
    """
    rows = bucket_line_rows(spark, data_dir).where(F.col("timestamp_unix_mta").isNotNull())
    per_bucket = (
        weather_obs(spark, data_dir)
        .where(F.col("time").isNotNull())
        .groupBy(time_bucket("time", 120).alias("rounded_timestamp"))
        .agg(F.count(F.lit(1)).alias("_readings"))
    )
    joined = rows.join(per_bucket, "rounded_timestamp", "left")
    agg = joined.groupBy(local_date("timestamp_unix_mta").alias("date")).agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.count_if(F.col("_readings").isNotNull()).cast("long").alias("matched_rows"),
        F.sum(F.coalesce(F.col("_readings"), F.lit(1))).cast("long").alias("joined_rows"),
    )
    return agg.withColumn("match_rate", F.col("matched_rows") / F.col("line_rows")).withColumn(
        "fanout", F.col("joined_rows") / F.col("line_rows")
    )


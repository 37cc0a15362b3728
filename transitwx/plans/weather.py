"""Jobs over the stored weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.functions import flags
from transitwx.functions.times import epoch_to_instant, epoch_to_local as epoch_to_local_expr, time_bucket as bucket_expr
from transitwx.operators.lookups import point_lookup as lookup
from transitwx.operators.series import gaps
from transitwx.operators.weather import dedup_cached_readings, prepare_weather
from transitwx.schemas import WEATHER_OBS_FLAT
from transitwx.sources.tables import weather_obs

HOUR = 3600


def point_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading lookups by ``time``: once for null, once for the lowest-``_id`` timed reading's time.

    Each run returns at most one reading (lowest ``_id``); ``lookup_value``
    tells the runs apart. The second value is one scalar aggregate.
    """
    weather = weather_obs(spark, data_dir).select(*WEATHER_OBS_FLAT.fieldNames())
    first = weather.where(F.col("time").isNotNull()).agg(F.min_by("time", "_id").alias("v")).first()
    values = [None] + ([first["v"]] if first is not None and first["v"] is not None else [])
    runs = [
        lookup(weather, "time", v, "_id").select(F.lit(v).cast("long").alias("lookup_value"), *weather.columns)
        for v in values
    ]
    out = runs[0]
    for r in runs[1:]:
        out = out.unionByName(r)
    return out


def rain_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain flag of each reading from its summary."""
    return weather_obs(spark, data_dir).select("_id", "summary", flags.rain_flag("summary").alias("raining"))


def scale_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability, intensity and humidity of each reading in percent."""
    return weather_obs(spark, data_dir).select(
        "_id",
        flags.scale_percent("precipProbability").alias("precip_proba_scaled"),
        flags.scale_percent("precipIntensity").alias("precip_inten_scaled"),
        flags.scale_percent("humidity").alias("humidity_scaled"),
    )


def epoch_to_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's time as an instant and as New York wall-clock time."""
    return weather_obs(spark, data_dir).select(
        "_id", epoch_to_instant("time").alias("instant"), epoch_to_local_expr("time").alias("ny_local")
    )


def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's time floored to the two-minute join bucket."""
    return weather_obs(spark, data_dir).select("_id", "time", bucket_expr("time", 120).alias("bucket"))


def weather_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with ``time`` renamed and the bucket join key added."""
    return prepare_weather(weather_obs(spark, data_dir))


def weather_dedup_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per weather time, dropping repeated cached readings."""
    return dedup_cached_readings(weather_obs(spark, data_dir))


def weather_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly summary of readings: counts, distinct times, mean temperature, peak probability, rain."""
    timed = weather_obs(spark, data_dir).where(F.col("time").isNotNull())
    return timed.groupBy(bucket_expr("time", HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct("time").alias("distinct_times"),
        F.avg("temperature").alias("avg_temperature"),
        F.max("precipProbability").alias("max_precip_probability"),
        F.max(flags.rain_flag("summary")).alias("any_rain"),
    )


def weather_gap_report(spark: SparkSession, data_dir: str, threshold: int = HOUR) -> DataFrame:
    """Gaps longer than ``threshold`` seconds between consecutive distinct reading times."""
    return gaps(weather_obs(spark, data_dir), "time", threshold)

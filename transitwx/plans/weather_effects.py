"""Whether rain leads delays: line delay rates around the moments rain begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.functions import flags
from transitwx.functions.times import epoch_to_local
from transitwx.operators.joins import asof_backward, asof_forward
from transitwx.operators.series import with_neighbors
from transitwx.operators.weather import dedup_cached_readings
from transitwx.plans.enrichment import enriched_statuses
from transitwx.sources.tables import weather_obs

ONSET_WINDOW_SECONDS = 3600


def rain_onsets(weather: DataFrame, window: int = ONSET_WINDOW_SECONDS) -> DataFrame:
    """Times at which rain begins: a raining reading soon after one known to be dry.

    Readings are first reduced to one per time. The reading before must have a
    summary without rain and be at most ``window`` seconds older; otherwise
    the start of the rain is unknown and the reading is not an onset.
    """
    dry = F.col("summary").isNotNull() & (flags.rain_flag("summary") == 0)
    readings = dedup_cached_readings(weather).select(
        "time", "_id", flags.rain_flag("summary").alias("raining"), F.when(dry, F.col("time")).alias("dry_time")
    )
    nb = with_neighbors(readings, [], "time", ["dry_time"])
    return nb.where((F.col("raining") == 1) & (F.col("time") - F.col("prev_dry_time") <= window)).select(
        F.col("time").alias("onset"), F.col("_id")
    )


def onset_response(rows: DataFrame, onsets: DataFrame, window: int = ONSET_WINDOW_SECONDS) -> DataFrame:
    """Per line, delay rates in the ``window`` seconds before and after rain onsets.

    A row is *after* an onset when the latest onset at or before its time is
    less than ``window`` seconds earlier, and *before* one when the next
    onset is at most ``window`` seconds later; it may be both.
    """
    timed = rows.where(F.col("timestamp_unix_mta").isNotNull()).select("line", "timestamp_unix_mta", "delay")
    right = onsets.select(F.col("onset").alias("time"), "_id")
    back = asof_backward(timed, "timestamp_unix_mta", right, "time", "_id", []).withColumnRenamed("time", "_last")
    both = asof_forward(back.drop("_id"), "timestamp_unix_mta", right, "time", "_id", []).withColumnRenamed("time", "_next")
    after = F.coalesce(F.col("timestamp_unix_mta") - F.col("_last") < window, F.lit(False))
    before = F.coalesce(F.col("_next") - F.col("timestamp_unix_mta") <= window, F.lit(False))
    agg = both.groupBy("line").agg(
        F.count_if(before).cast("long").alias("before_rows"),
        F.sum(F.when(before, F.col("delay")).otherwise(0)).cast("long").alias("before_delays"),
        F.count_if(after).cast("long").alias("after_rows"),
        F.sum(F.when(after, F.col("delay")).otherwise(0)).cast("long").alias("after_delays"),
    )
    before_rate = F.when(F.col("before_rows") > 0, F.col("before_delays") / F.col("before_rows"))
    after_rate = F.when(F.col("after_rows") > 0, F.col("after_delays") / F.col("after_rows"))
    return agg.select(
        "*", before_rate.alias("before_rate"), after_rate.alias("after_rate"), (after_rate - before_rate).alias("change")
    )


def rain_onset_delay_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: delay rate in the hour before rain begins against the hour after."""
    return onset_response(enriched_statuses(spark, data_dir), rain_onsets(weather_obs(spark, data_dir)))


def adjusted_rain_effect(rows: DataFrame) -> DataFrame:
    """Per line, wet and dry delay rates as if rain fell equally often in every month, hour and kind of day.

    Rows that matched weather are compared within strata of a line's rows of one
    New York month, hour of day, and weekend or not. A stratum of ``w`` wet and
    ``d`` dry rows weighs w d / (w + d), so one without either says nothing.
    """
    local = epoch_to_local("timestamp_unix_mta")
    strata = rows.where(F.col("timestamp_unix_weather").isNotNull()).groupBy(
        "line", F.date_format(local, "yyyy-MM").alias("month"), F.hour(local).alias("hour"), (F.weekday(local) >= 5).alias("weekend")
    )
    counts = strata.agg(
        F.count_if(F.col("raining") == 1).alias("w"), F.count_if(F.col("raining") == 0).alias("d"),
        F.sum(F.col("delay") * F.col("raining")).alias("wet_delays"), F.sum(F.col("delay") * (1 - F.col("raining"))).alias("dry_delays"),
    )
    weight = F.col("w") * F.col("d") / (F.col("w") + F.col("d"))
    lines = counts.where("w > 0 AND d > 0").groupBy("line").agg(
        F.count("*").alias("strata"), F.sum("w").alias("wet_rows"), F.sum("d").alias("dry_rows"),
        (F.sum(weight * F.col("wet_delays") / F.col("w")) / F.sum(weight)).alias("adjusted_wet_rate"),
        (F.sum(weight * F.col("dry_delays") / F.col("d")) / F.sum(weight)).alias("adjusted_dry_rate"),
    )
    return lines.withColumn("adjusted_ratio", F.try_divide("adjusted_wet_rate", "adjusted_dry_rate"))


def rain_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does rain itself go with more delays? Rates per line, compared within month, hour and kind of day."""
    return adjusted_rain_effect(enriched_statuses(spark, data_dir))

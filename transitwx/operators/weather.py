"""Weather reading operators: bucket key, one reading per bucket or per time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitwx.functions.times import time_bucket
from transitwx.schemas import WEATHER_OBS_FLAT


def prepare_weather(weather: DataFrame, width: int = 120) -> DataFrame:
    """Renames ``time`` to ``timestamp_unix_weather`` and adds its bucket ``rounded_timestamp``."""
    cols = []
    for c in weather.columns:
        if c == "_id":
            cols += [F.col("_id"), time_bucket("time", width).alias("rounded_timestamp")]
        elif c == "time":
            cols.append(F.col("time").alias("timestamp_unix_weather"))
        else:
            cols.append(F.col(c))
    return weather.select(*cols)


def earliest_per_bucket(weather: DataFrame, width: int = 120, columns: list[str] | None = None) -> DataFrame:
    """One reading per bucket: the earliest time, then the lowest ``_id``.

    The result has ``rounded_timestamp``, ``timestamp_unix_weather`` and the
    chosen measure columns. Readings without a time belong to no bucket.
    Partial aggregation keeps the shuffle at one row per bucket per task.
    """
    columns = columns if columns is not None else [
        c for c in WEATHER_OBS_FLAT.fieldNames() if c not in ("_id", "time")
    ]
    timed = weather.where(F.col("time").isNotNull())
    pick = F.min(F.struct("time", "_id", *columns)).alias("_w")
    return (
        timed.groupBy(time_bucket("time", width).alias("rounded_timestamp"))
        .agg(pick)
        .select(
            "rounded_timestamp",
            F.col("_w.time").alias("timestamp_unix_weather"),
            F.col("_w._id").alias("_id"),
            *[F.col(f"_w.{c}").alias(c) for c in columns],
        )
    )


def dedup_cached_readings(weather: DataFrame) -> DataFrame:
    """One stored reading per weather time (the lowest ``_id``); untimed readings are dropped."""
    cols = WEATHER_OBS_FLAT.fieldNames()
    others = [c for c in cols if c not in ("_id", "time")]
    return (
        weather.where(F.col("time").isNotNull())
        .groupBy("time")
        .agg(F.min(F.struct("_id", *others)).alias("_w"))
        .select("_w._id", "time", *[F.col(f"_w.{c}").alias(c) for c in others])
    )

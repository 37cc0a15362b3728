"""How much time trains lose on their way, from the predictions of successive fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.functions.flags import rain_flag
from transitwx.operators.joins import asof_nearest
from transitwx.plans.realtime import predicted_arrivals
from transitwx.sources.gtfs_realtime import decode_feeds
from transitwx.sources.tables import read_table, weather_obs

#: Weather further than this from an arrival says nothing about it.
WEATHER_SECONDS = 3600


def slippages(arrivals: DataFrame) -> DataFrame:
    """Per route, stop and trip, the last predicted arrival and how much later it is than the first one.

    ``arrivals`` is as ``predicted_arrivals`` gives it. Trips that only one fetch
    lists at a stop are left out; one listed twice in a fetch arrives at the earlier time.
    """
    fetch = F.struct("fetched_at", "fetch_id")
    first, last = (F.struct(fetch.alias("fetch"), (sign * F.col("arrival_time")).alias("arrival")) for sign in (1, -1))
    trips = arrivals.groupBy("route_id", "stop_id", "trip_id", "start_date").agg(F.min(first).alias("first"), F.max(last).alias("last"))
    trips = trips.where(F.col("first.fetch") != F.col("last.fetch"))
    return trips.select("route_id", (-F.col("last.arrival")).alias("arrival"), (-F.col("last.arrival") - F.col("first.arrival")).alias("slippage"))


def slippage_by_rain(arrivals: DataFrame, weather: DataFrame) -> DataFrame:
    """Per route, and rain at the last predicted arrival, the mean and 90th percentile of slippage.

    The weather is the reading closest in time, the earlier one of two; ``raining``
    is null without one within an hour.
    """
    readings = weather.where("time IS NOT NULL").select("time", "_id", "summary")
    met = asof_nearest(slippages(arrivals), "arrival", readings, "time", "_id", ["summary"])
    raining = F.when(F.abs("gap_seconds") <= WEATHER_SECONDS, rain_flag("summary"))
    return met.groupBy("route_id", raining.alias("raining")).agg(
        F.count("*").alias("arrivals"),
        F.avg("slippage").alias("mean_slippage"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY slippage)").cast("long").alias("p90_slippage"),
    )


def arrival_slippage_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much time trains lose between predictions, in rain and in dry weather."""
    polls = decode_feeds(read_table(spark, data_dir, "realtime_polls"))
    return slippage_by_rain(predicted_arrivals(polls), weather_obs(spark, data_dir))

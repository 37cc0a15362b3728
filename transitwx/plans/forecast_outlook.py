"""Whether the minute-by-minute rain forecast warns of delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.functions.times import time_bucket
from transitwx.plans.enrichment import enriched_statuses
from transitwx.sources.documents import minute_forecasts
from transitwx.sources.tables import read_table


def delay_outlook(forecasts: DataFrame, rows: DataFrame) -> DataFrame:
    """Delay rate by forecast rain probability and lead time.

    Each forecast (``issued``, ``time``, ``probability``) pairs with every line row of
    its minute. Both sides are counted by minute before they meet, so forecasts
    that overlap cost no more than one. Lead times go down to tens of minutes,
    probabilities to tens of percent; a certain one counts as 90.
    """
    lead = F.greatest(F.floor((F.col("time") - F.col("issued")) / 600) * 10, F.lit(0)).cast("int")
    percent = F.least(F.floor(F.col("probability").cast("decimal(20,18)") * 10) * 10, F.lit(90)).cast("int")
    issued = forecasts.where("time IS NOT NULL AND probability BETWEEN 0 AND 1")
    issued = issued.groupBy(time_bucket("time", 60).alias("minute"), lead.alias("lead_minutes"), percent.alias("rain_percent")).agg(F.count("*").alias("forecasts"))
    seen = rows.where("timestamp_unix_mta IS NOT NULL").groupBy(time_bucket("timestamp_unix_mta", 60).alias("minute")).agg(
        F.count("*").alias("rows"), F.sum("delay").alias("delays"), F.sum("raining").alias("raining")
    )
    paired = issued.join(seen, "minute").groupBy("lead_minutes", "rain_percent").agg(
        *[F.sum(F.col("forecasts") * F.col(c)).alias(name) for c, name in (("rows", "pairs"), ("delays", "delays"), ("raining", "raining_pairs"))]
    )
    return paired.select("lead_minutes", "rain_percent", "pairs", "delays", (F.col("delays") / F.col("pairs")).alias("delay_rate"), "raining_pairs")


def delay_outlook_from_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay rate by rain probability and lead time of the landed minute-by-minute forecasts."""
    return delay_outlook(minute_forecasts(read_table(spark, data_dir, "weather_json")), enriched_statuses(spark, data_dir))

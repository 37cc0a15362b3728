"""Repair of processed rows written before their weather reading landed.

A reading can land after the snapshots of its bucket were processed; those
rows were written with null weather. The repair finds the days holding such
rows whose bucket now has a reading, recomputes the weather, rain flag and
scaled measures of those rows (rows that had weather keep it), and writes
only those day partitions, as a layer that readers lay over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.functions import flags
from transitwx.operators.enrich import WEATHER_COLUMNS
from transitwx.operators.tables import by_day, store_exists
from transitwx.operators.weather import earliest_per_bucket
from transitwx.schemas import ENRICHED, ENRICHED_COLUMNS

WEATHER_DERIVED = ["timestamp_unix_weather", *WEATHER_COLUMNS, "raining", "precip_proba_scaled", "precip_inten_scaled", "humidity_scaled"]


def repaired_rows(rows: DataFrame, weather: DataFrame) -> DataFrame:
    """``rows`` with weather filled in where it was missing and the bucket now has a reading."""
    w = earliest_per_bucket(weather).select(
        "rounded_timestamp",
        *[F.col(c).alias(f"_w_{c}") for c in ["timestamp_unix_weather", *WEATHER_COLUMNS]],
    )
    j = rows.join(w, "rounded_timestamp", "left")
    fix = F.col("timestamp_unix_weather").isNull() & F.col("_w_timestamp_unix_weather").isNotNull()
    fixed = {c: F.when(fix, F.col(f"_w_{c}")).otherwise(F.col(c)) for c in ["timestamp_unix_weather", *WEATHER_COLUMNS]}
    fixed["raining"] = F.when(fix, flags.rain_flag(F.col("_w_summary"))).otherwise(F.col("raining"))
    fixed["precip_proba_scaled"] = F.when(fix, flags.scale_percent(F.col("_w_precipProbability"))).otherwise(F.col("precip_proba_scaled"))
    fixed["precip_inten_scaled"] = F.when(fix, flags.scale_percent(F.col("_w_precipIntensity"))).otherwise(F.col("precip_inten_scaled"))
    fixed["humidity_scaled"] = F.when(fix, flags.scale_percent(F.col("_w_humidity"))).otherwise(F.col("humidity_scaled"))
    extra = [c for c in rows.columns if c not in ENRICHED_COLUMNS]
    return j.select(*[fixed.get(c, F.col(c)).alias(c) for c in ENRICHED_COLUMNS], *extra)


def repair_missing_weather(spark: SparkSession, table: str, weather: DataFrame, out: str) -> int:
    """Writes the repaired day partitions of ``table`` to ``out``; returns how many days.

    Only days holding a row without weather whose bucket now has a reading
    are rewritten, into ``out``; the table is read, never written.
    ``read_repaired`` lays those days over the table.
    """
    current = spark.read.schema(_with_day_schema()).parquet(table)
    buckets = earliest_per_bucket(weather).select("rounded_timestamp")
    days = (
        current.where(F.col("timestamp_unix_weather").isNull())
        .join(buckets, "rounded_timestamp", "left_semi")
        .select("day")
        .distinct()
    )
    affected = current.join(days, "day", "left_semi")
    by_day(repaired_rows(affected, weather)).write.partitionBy("day").parquet(out)
    return spark.read.parquet(out).select("day").distinct().count() if store_exists(spark, out) else 0


def _with_day_schema():
    from pyspark.sql.types import StringType, StructField, StructType

    return StructType(list(ENRICHED.fields) + [StructField("day", StringType())])


def read_repaired(spark: SparkSession, table: str, repaired: str) -> DataFrame:
    """The table with its repaired days taken from ``repaired`` and all other days unchanged."""
    base = spark.read.schema(_with_day_schema()).parquet(table)
    if not store_exists(spark, repaired):
        return base.select(*ENRICHED_COLUMNS)
    patch = spark.read.schema(_with_day_schema()).parquet(repaired)
    kept = base.join(patch.select("day").distinct(), "day", "left_anti")
    return kept.select(*ENRICHED_COLUMNS).unionByName(patch.select(*ENRICHED_COLUMNS))

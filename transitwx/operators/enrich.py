"""The enrichment chain: deduplicated snapshots, matched weather, derived flags.

The same functions serve the batch job and each micro-batch of the
streaming job, so both produce identical rows for identical input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitwx.functions import flags
from transitwx.functions.times import time_bucket
from transitwx.operators.snapshots import dedup_snapshots, first_entry_per_line
from transitwx.operators.weather import earliest_per_bucket
from transitwx.schemas import ENRICHED_COLUMNS, WEATHER_MEASURES, WEATHER_PLACE

WEATHER_COLUMNS = [n for n, _ in WEATHER_MEASURES + WEATHER_PLACE]

BUCKET_SECONDS = 120


def add_flags(rows: DataFrame) -> DataFrame:
    """Derives delay text, status flags, rain flag, scaled measures and cause flags.

    Expects ``status``, ``raw_text``, ``summary`` and the three 0..1 measures;
    ``raw_text`` is dropped. One projection, fully inside generated code.
    """
    text = flags.delay_text("status", "raw_text")
    derived = {
        "delay_text": text,
        "delay": flags.status_is("status", flags.DELAY_STATUS),
        "service_change": flags.status_is("status", flags.SERVICE_CHANGE_STATUS),
        "raining": flags.rain_flag("summary"),
        "precip_proba_scaled": flags.scale_percent("precipProbability"),
        "precip_inten_scaled": flags.scale_percent("precipIntensity"),
        "humidity_scaled": flags.scale_percent("humidity"),
    }
    for name, keyword in flags.CAUSE_KEYWORDS.items():
        derived[name] = flags.keyword_flag(text, keyword)
    keep = [c for c in rows.columns if c not in ("raw_text",) and c not in derived]
    return rows.select(*keep, *[col.alias(name) for name, col in derived.items()])


def snapshot_lines(snapshots: DataFrame) -> DataFrame:
    """Line rows of already-deduplicated snapshots: first entry per line name only."""
    return snapshots.select(
        "timestamp",
        F.col("timestamp_unix").alias("timestamp_unix_mta"),
        "rounded_timestamp",
        *[c for c in snapshots.columns if c not in ("timestamp", "timestamp_unix", "rounded_timestamp", "lines", "oid")],
        F.inline(first_entry_per_line("lines")),
    )


def enrich_snapshots(snapshots: DataFrame, weather_per_bucket: DataFrame, width: int = BUCKET_SECONDS) -> DataFrame:
    """Enriched line rows for snapshots that are already one per feed time.

    The weather side holds at most one reading per bucket, so the left join
    never multiplies rows. The join runs before the lines are exploded, on a
    side ten times narrower in rows; Catalyst and adaptive execution pick
    broadcast or sort-merge from the measured size of the weather side.
    """
    keyed = snapshots.select(
        "timestamp", "timestamp_unix", "lines", time_bucket("timestamp_unix", width).alias("rounded_timestamp")
    )
    weather = weather_per_bucket.select("rounded_timestamp", "timestamp_unix_weather", *WEATHER_COLUMNS)
    joined = keyed.join(weather, "rounded_timestamp", "left")
    rows = snapshot_lines(joined)
    return add_flags(rows).select(*ENRICHED_COLUMNS)


def enrich(snapshots: DataFrame, weather: DataFrame, width: int = BUCKET_SECONDS) -> DataFrame:
    """The processed rows: one per line and snapshot time, with weather and flags.

    Snapshots reduce to the lowest ``oid`` per ``timestamp_unix``; each keeps
    the first entry per line; the reading is the earliest in the same bucket.
    """
    return enrich_snapshots(dedup_snapshots(snapshots), earliest_per_bucket(weather, width), width)

"""Jobs over the stored status snapshots: scans, lookups, line rows, times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitwx.functions import flags
from transitwx.functions.records import row_to_json as to_json_text
from transitwx.functions.times import with_local_epoch
from transitwx.operators.lookups import after, latest_by
from transitwx.operators.snapshots import dedup_snapshots, explode_lines as explode
from transitwx.schemas import STATUS_SNAPSHOT
from transitwx.sources.tables import status_snapshots

# Parameter of the stored-snapshot range query: 2019-01-01 00:00:00 UTC.
FILTER_AFTER_DEFAULT = 1546300800


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored snapshot, unchanged, read with the declared schema."""
    return status_snapshots(spark, data_dir).select(*STATUS_SNAPSHOT.fieldNames())


def filter_after(spark: SparkSession, data_dir: str, value: int = FILTER_AFTER_DEFAULT) -> DataFrame:
    """Snapshots whose ``timestamp_unix`` is strictly greater than ``value``; the filter reaches the scan."""
    return after(status_snapshots(spark, data_dir), "timestamp_unix", value)


def latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot with the greatest ``timestamp_unix``, lowest ``oid`` on a tie."""
    return latest_by(status_snapshots(spark, data_dir), "timestamp_unix", "oid")


def snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One snapshot per feed time (null is one value), the lowest ``oid``."""
    return dedup_snapshots(status_snapshots(spark, data_dir))


def line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lines entry of every stored snapshot, with its 0-based position."""
    return explode(status_snapshots(spark, data_dir))


def explode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot's line entries as rows: oid, times, position and the entry fields."""
    return line_rows(spark, data_dir).select(
        "oid", "timestamp", "timestamp_unix", "position", "line", "status", "raw_text"
    )


def delay_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay text of each line entry."""
    return line_rows(spark, data_dir).select(
        "oid", "position", "status", flags.delay_text("status", "raw_text").alias("delay_text")
    )


def status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay and service-change flags of each line entry, from its exact status."""
    return line_rows(spark, data_dir).select(
        "oid",
        "position",
        "status",
        flags.status_is("status", flags.DELAY_STATUS).alias("delay"),
        flags.status_is("status", flags.SERVICE_CHANGE_STATUS).alias("service_change"),
    )


def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal, police and sick-passenger flags of each line entry's delay text."""
    text = flags.delay_text("status", "raw_text")
    return line_rows(spark, data_dir).select(
        "oid",
        "position",
        *[flags.keyword_flag(text, kw).alias(name) for name, kw in flags.CAUSE_KEYWORDS.items()],
    )


def parse_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wall-clock time each snapshot's local time text names."""
    snaps = status_snapshots(spark, data_dir).select("oid", "timestamp")
    return with_local_epoch(snaps, "timestamp", None, "local_time").select("oid", "local_time")


def local_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch seconds of each snapshot's local time text read as New York time."""
    snaps = status_snapshots(spark, data_dir).select("oid", "timestamp")
    return with_local_epoch(snaps, "timestamp", "epoch").select("oid", "epoch")


def row_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored snapshot as one JSON object, null fields left out."""
    snaps = status_snapshots(spark, data_dir)
    return snaps.select("oid", to_json_text(*snaps.columns).alias("json"))

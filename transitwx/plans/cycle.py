"""The periodic cycle: extract new snapshots, publish, enrich, load, serve, report.

``incremental_extract`` sends every stored snapshot newer than the saved
cursor as a keyed JSON message and saves a new cursor only after the whole
write succeeded. ``run_cycle`` then enriches the published snapshots that are
not loaded yet, loads them under the unique (line, time) key, rebuilds the
serving copy and stores the hourly panels anew.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.functions.records import snapshot_message_value, utf8_bytes
from transitwx.functions.times import with_local_epoch
from transitwx.operators.enrich import enrich
from transitwx.operators.lookups import after
from transitwx.operators.tables import (
    append_batch,
    finished_writes,
    load_unique,
    new_version,
    read_batch,
    read_batches,
    read_serving,
    refresh_serving,
    version_name,
)
from transitwx.plans.enrichment import enriched_rows, read_processed, write_processed
from transitwx.plans.reports import hourly_panels, rain_split
from transitwx.schemas import ENRICHED, EXTRACT_CURSOR, MESSAGE, STATUS_SNAPSHOT
from transitwx.session import work_dir
from transitwx.sources.tables import read_table, status_snapshots, weather_obs
from transitwx.streaming.sources import parsed_snapshots

def snapshot_messages(snapshots: DataFrame) -> DataFrame:
    """One keyed message per snapshot: key the ``oid`` as UTF-8, value the record as JSON."""
    return snapshots.select(utf8_bytes("oid").alias("key"), snapshot_message_value().alias("value"))


def publish(messages: DataFrame, target: str, write_id: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Writes messages to a topic folder (retry-safe per ``write_id``) or, by format, to a broker topic.

    With ``fmt="kafka"`` the options name the servers and topic and the
    connector must be on the classpath; ``acks=all`` is the default there.
    """
    if fmt == "parquet":
        append_batch(messages, target, write_id)
        return
    writer = messages.write.format(fmt).option("kafka.acks", "all")
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def keyed_message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored snapshot published as a keyed JSON message; returns the published messages."""
    topic = os.path.join(work_dir(spark, "publish"), "topic")
    publish(snapshot_messages(status_snapshots(spark, data_dir)), topic, "0")
    return read_batches(spark, topic, MESSAGE)


@dataclass
class ExtractReport:
    found: int
    sent: int
    cursor: int | None
    write_id: str


def saved_cursor(cursors: DataFrame) -> int | None:
    """The greatest saved ``last_timestamp_unix`` (one scalar), or None without cursors."""
    row = cursors.agg(F.max("last_timestamp_unix").alias("c")).first()
    return None if row is None else row["c"]


def incremental_extract(
    spark: SparkSession,
    snapshots: DataFrame,
    cursors: DataFrame,
    topic: str,
    cursor_store: str,
    write_id: str | None = None,
) -> ExtractReport:
    """Publishes snapshots newer than the saved cursor, then saves the new cursor.

    Without cursors every snapshot is sent; otherwise those with
    ``timestamp_unix`` strictly greater than it (a pushed-down filter). The
    cursor row, the greatest time sent and the run's end, is appended only
    when something was sent and the write succeeded.
    """
    write_id = write_id or uuid.uuid4().hex[:12]
    c = saved_cursor(cursors)
    selected = snapshots if c is None else after(snapshots, "timestamp_unix", c)
    publish(snapshot_messages(selected), topic, write_id)
    # Counted from what was published, so that a repeated call saves the cursor that its first try did not.
    time = F.get_json_object(F.col("value").cast("string"), "$.timestamp_unix").cast("long")
    sent = read_batch(spark, topic, write_id, MESSAGE).agg(F.count("*").alias("rows"), F.max(time).alias("latest")).first()
    found, latest = sent["rows"], sent["latest"]
    if found > 0 and latest is not None:
        row = spark.createDataFrame([(int(latest), dt.datetime.now(dt.timezone.utc))], EXTRACT_CURSOR)
        append_batch(row, cursor_store, write_id)
    return ExtractReport(found=found, sent=found, cursor=latest, write_id=write_id)


def saved_cursors(spark: SparkSession, data_dir: str, cursor_store: str) -> DataFrame:
    """Cursor rows of past runs (the stored table) plus those this store has saved."""
    return read_table(spark, data_dir, "extract_cursor").unionByName(read_batches(spark, cursor_store, EXTRACT_CURSOR))


def incremental_extract_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots newer than the saved cursor, published as keyed messages; returns those messages."""
    root = work_dir(spark, "extract")
    topic, cursor_store = os.path.join(root, "topic"), os.path.join(root, "cursors")
    incremental_extract(spark, status_snapshots(spark, data_dir), saved_cursors(spark, data_dir, cursor_store), topic, cursor_store)
    return read_batches(spark, topic, MESSAGE)


def enrich_messages(messages: DataFrame, weather: DataFrame) -> DataFrame:
    """Enriched rows for the snapshots carried by status messages (lowest ``oid`` per feed time)."""
    return enrich(parsed_snapshots(messages), weather)


@dataclass
class CycleReport:
    found: int
    sent: int
    loaded: int
    skipped: int
    served: int
    processed: str
    serving: str
    panels: str


def run_cycle(spark: SparkSession, snapshots: DataFrame, weather: DataFrame, cursors: DataFrame, root: str) -> CycleReport:
    """One extract, enrich, load and serve cycle under ``root``.

    Loads all published writes that no earlier cycle has loaded, so snapshots
    of a cycle that failed after its extract are not lost. A load repeated
    after a failure adds nothing, since stored keys win.
    """
    topic, cursor_store, loads = (os.path.join(root, name) for name in ("topic", "cursors", "loads"))
    processed, serving = os.path.join(root, "processed"), os.path.join(root, "serving")
    ext = incremental_extract(spark, snapshots, cursors, topic, cursor_store)
    published, loaded = (finished_writes(spark, os.path.join(store, "write_id=*")) for store in (topic, loads))
    waiting = sorted(published.keys() - loaded.keys())
    sent = spark.read.schema(MESSAGE).parquet(*[published[name] for name in waiting])
    rows = enrich_messages(sent, weather).persist()
    load = load_unique(spark, rows, processed, ENRICHED)
    rows.unpersist()
    report = spark.createDataFrame([(load.inserted, load.skipped)], "inserted bigint, skipped bigint")
    for name in waiting:
        append_batch(report, loads, name.removeprefix("write_id="))
    served = refresh_serving(read_processed(spark, processed), serving)
    panels = new_version(hourly_panels(spark.read.parquet(served.path)), os.path.join(root, "panels"), version_name())
    return CycleReport(ext.found, ext.sent, load.inserted, load.skipped, served.rows, processed, serving, panels)


def _cycle(spark: SparkSession, data_dir: str, name: str) -> CycleReport:
    root = work_dir(spark, name)
    cursors = saved_cursors(spark, data_dir, os.path.join(root, "cursors"))
    return run_cycle(spark, status_snapshots(spark, data_dir), weather_obs(spark, data_dir), cursors, root)


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows found, sent and loaded by one cycle over the stored tables (one row)."""
    r = _cycle(spark, data_dir, "run-counts")
    return spark.createDataFrame([(r.found, r.sent, r.loaded)], "rows_found bigint, rows_sent bigint, rows_loaded bigint")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cycle, then the rain versus disruption panel over the rebuilt serving table."""
    r = _cycle(spark, data_dir, "dashboard")
    return rain_split(read_serving(spark, r.serving))


def serving_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving copy rebuilt from a processed table of all enriched rows."""
    root = work_dir(spark, "serving")
    processed, serving = os.path.join(root, "processed"), os.path.join(root, "serving")
    write_processed(enriched_rows(spark, data_dir), processed)
    refresh_serving(read_processed(spark, processed), serving)
    return read_serving(spark, serving)


@dataclass
class BackfillReport:
    path: str
    changed: int


def backfill_timestamps(snapshots: DataFrame, out_base: str, version: str) -> BackfillReport:
    """Recomputes every snapshot's ``timestamp_unix`` from its text into a new table version."""
    cols = STATUS_SNAPSHOT.fieldNames()
    fresh = with_local_epoch(snapshots.withColumnRenamed("timestamp_unix", "_old"), "timestamp", "timestamp_unix")
    changed = fresh.where(~F.col("_old").eqNullSafe(F.col("timestamp_unix"))).count()
    return BackfillReport(new_version(fresh.select(*cols), out_base, version), changed)


def timestamp_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot store with every epoch time recomputed from its local time text."""
    report = backfill_timestamps(status_snapshots(spark, data_dir), work_dir(spark, "backfill"), "1")
    return spark.read.schema(STATUS_SNAPSHOT).parquet(report.path)

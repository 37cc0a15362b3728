"""A live board of every line: its status, its notice, and since when the status has held.

Each batch stores its snapshots by day and sums up the days that it touched: the
last status of every line and the start of the run that it ends. The board
follows from these short summaries. So a message that arrives late, or one that
takes the place of a later copy, corrects the past at the cost of its own day,
and no state grows with the stream.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitwx.functions.flags import delay_text
from transitwx.functions.times import time_bucket
from transitwx.operators.snapshots import first_entry_per_line
from transitwx.operators.tables import by_day, finished_writes, latest_version, write_once
from transitwx.streaming.sources import first_messages

BOARD = "line string, as_of bigint, status string, delay_text string, since bigint"
DAY_SECONDS = 86400
_ENTRY = "struct<line: string, status: string, delay_text: string>"
_SNAPSHOTS = (
    "position struct<timestamp: timestamp, topic: string, partition: int, offset: bigint>, "
    f"timestamp_unix bigint, lines array<{_ENTRY}>, day bigint"
)
_SUMMARY = "day bigint, line string, first bigint, as_of bigint, since bigint, last struct<status: string, delay_text: string>"


def _entries(lines: str) -> Column:
    """The first entry of each line with its delay text in place of the notice."""
    return F.transform(
        first_entry_per_line(lines),
        lambda e: F.struct(e["line"].alias("line"), e["status"].alias("status"), delay_text(e["status"], e["raw_text"]).alias("delay_text")),
    )


def _same_as_before(window) -> Column:
    """Whether the row before in ``window`` ends with the status of this one; false for the first row."""
    before = F.lag(F.struct("last.status")).over(window)
    return before.isNotNull() & before["status"].eqNullSafe(F.col("last.status"))


def day_summaries(snapshots: DataFrame) -> DataFrame:
    """Per day and line: first and last time, last status and text, and since when that status has held that day."""
    firsts = snapshots.groupBy("day", "timestamp_unix").agg(F.min(F.struct("position", "lines")).alias("first"))
    rows = firsts.select("day", "timestamp_unix", F.inline("first.lines"))
    rows = rows.select("day", "line", "timestamp_unix", F.struct("status", "delay_text").alias("last"))
    same = _same_as_before(Window.partitionBy("day", "line").orderBy("timestamp_unix"))
    return rows.withColumn("start", F.when(~same, F.col("timestamp_unix"))).groupBy("day", "line").agg(
        F.min("timestamp_unix").alias("first"), F.max("timestamp_unix").alias("as_of"), F.max("start").alias("since"),
        F.max_by("last", "timestamp_unix").alias("last"),
    )


def board(days: DataFrame) -> DataFrame:
    """One row per line from its day summaries.

    A day of one status only, the last one of the day before, starts no run.
    """
    goes_on = (F.col("since") == F.col("first")) & _same_as_before(Window.partitionBy("line").orderBy("day"))
    runs = days.withColumn("start", F.when(~goes_on, F.col("since")))
    lines = runs.groupBy("line").agg(F.max("as_of").alias("as_of"), F.max_by("last", "day").alias("last"), F.max("start").alias("since"))
    return lines.select("line", "as_of", "last.status", "last.delay_text", "since")


def update_board(batch: DataFrame, batch_id: int, root: str) -> None:
    """Stores one batch of topic messages and writes the board anew. A repeated batch changes nothing."""
    spark, version = batch.sparkSession, f"version={batch_id:012d}"
    snapshots, days, boards = (os.path.join(root, name) for name in ("snapshots", "days", "boards"))
    fresh = first_messages(batch).where("timestamp_unix IS NOT NULL")
    fresh = fresh.select("position", "timestamp_unix", _entries("lines").alias("lines"), time_bucket("timestamp_unix", DAY_SECONDS).alias("day"))
    write_once(by_day(fresh), os.path.join(snapshots, version), ("day",))
    writes = finished_writes(spark, os.path.join(snapshots, "version=*"))
    touched = [r.day for r in spark.read.schema(_SNAPSHOTS).parquet(writes[version]).select("day").distinct().collect()]
    if not touched:
        return
    known = latest_version(spark, days, "version=")
    stored = spark.read.schema(_SNAPSHOTS).option("basePath", snapshots).parquet(*writes.values())
    summaries = day_summaries(stored.where(F.col("day").isin(touched)))
    if known:
        summaries = spark.read.schema(_SUMMARY).parquet(known).where(~F.col("day").isin(touched)).unionByName(summaries)
    write_once(summaries, os.path.join(days, version))
    write_once(board(spark.read.schema(_SUMMARY).parquet(latest_version(spark, days, "version="))), os.path.join(boards, version))


def run_status_board(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps the board under ``root`` up to date with a stream of topic messages."""
    writer = messages.writeStream.foreachBatch(lambda batch, batch_id: update_board(batch, batch_id, root))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def read_board(spark: SparkSession, root: str) -> DataFrame:
    """The latest board; no rows before the first one."""
    path = latest_version(spark, os.path.join(root, "boards"), "version=")
    return spark.read.schema(BOARD).parquet(path) if path else spark.createDataFrame([], BOARD)

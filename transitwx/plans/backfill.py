"""Publishes stored snapshots that every extract has missed.

An extract sends snapshots newer than the cursor. A snapshot that lands after
the cursor has passed its feed time is never sent, unless another snapshot of
the same time was.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitwx.functions.records import utf8_bytes
from transitwx.functions.times import landing_epoch
from transitwx.operators.joins import asof_backward
from transitwx.operators.tables import anti_join, read_batch, read_batches
from transitwx.plans.cycle import publish, snapshot_messages
from transitwx.schemas import MESSAGE, STATUS_SNAPSHOT
from transitwx.session import work_dir
from transitwx.sources.tables import extract_cursor, status_snapshots


def cursor_steps(cursors: DataFrame) -> DataFrame:
    """The cursor from the second ``time`` on, in which an extract ended: the greatest of all saved so far.

    There is a row per extract, a few a day, so ordering them in one task is no burden.
    """
    ended = cursors.groupBy(F.floor(F.unix_micros("run_complete_timestamp") / 1_000_000).alias("time"))
    so_far = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    return ended.agg(F.max("last_timestamp_unix").alias("last")).select("time", F.max("last").over(so_far).alias("cursor_unix"))


def missed_snapshots(snapshots: DataFrame, cursors: DataFrame) -> DataFrame:
    """The first stored snapshot of every feed time that no extract has sent, with the cursor it met.

    The extract that could send a snapshot is the first to end at or after its
    landing; the cursor it starts from is the greatest that extracts had saved
    before the landing. Ids begin with the landing time, so the lowest id of a
    feed time landed first: if the cursor had passed it, it had passed all.
    Only ids and times are searched; notices are read for what was missed.
    """
    firsts = snapshots.where("timestamp_unix IS NOT NULL").groupBy("timestamp_unix").agg(F.min("oid").alias("oid"))
    landed = firsts.withColumn("landed", landing_epoch("oid"))
    steps = cursor_steps(cursors).withColumn("step", F.col("time"))
    met = asof_backward(landed, "landed", steps, "time", "step", ["cursor_unix"], inclusive=False)
    missed = met.where("timestamp_unix <= cursor_unix").select("oid", "cursor_unix")
    return snapshots.join(missed, "oid").select(*STATUS_SNAPSHOT.fieldNames(), "cursor_unix")


@dataclass
class Backfill:
    write_id: str
    sent: int


def backfill_missed(spark: SparkSession, snapshots: DataFrame, cursors: DataFrame, topic: str) -> Backfill:
    """Publishes missed snapshots that are not in ``topic`` yet. The saved cursor stays as it is.

    A backfill that is repeated, also after a failure, publishes nothing twice.
    """
    keyed = missed_snapshots(snapshots, cursors).withColumn("key", utf8_bytes("oid"))
    fresh = anti_join(keyed, read_batches(spark, topic, MESSAGE), ["key"])
    write_id = f"backfill-{uuid.uuid4().hex[:12]}"
    publish(snapshot_messages(fresh), topic, write_id)
    return Backfill(write_id, read_batch(spark, topic, write_id, MESSAGE).count())


def missed_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the stored snapshots that all past extracts missed, and returns them."""
    snapshots, cursors = status_snapshots(spark, data_dir), extract_cursor(spark, data_dir)
    topic = os.path.join(work_dir(spark, "missed-snapshots"), "topic")
    backfill_missed(spark, snapshots, cursors, topic)
    sent = read_batches(spark, topic, MESSAGE).select(F.col("key").cast("string").alias("oid"))
    return missed_snapshots(snapshots, cursors).join(sent, "oid", "left_semi")

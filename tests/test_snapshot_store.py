"""Snapshots stored by feed time are deduplicated without a shuffle."""

import tempfile
import uuid

from pyspark.sql import functions as F

from transitwx.operators.snapshots import dedup_snapshots, store_by_time
from transitwx.schemas import STATUS_SNAPSHOT


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_over_the_bucketed_store_needs_no_exchange(spark):
    rows = [(f"o{i:03}", "t", None if i % 50 == 0 else 7 if i % 3 == 0 else i // 2, [("A", str(i), None)]) for i in range(300)]
    snapshots = spark.createDataFrame(rows, STATUS_SNAPSHOT)
    table = f"snapshots_{uuid.uuid4().hex[:8]}"
    store_by_time(snapshots, table, f"{tempfile.mkdtemp(prefix='buckets-')}/snapshots", 4)
    stored = dedup_snapshots(spark.table(table))
    assert "Exchange" in plan(dedup_snapshots(snapshots)) and "Exchange" not in plan(stored)
    assert sorted(map(str, stored.collect())) == sorted(map(str, dedup_snapshots(snapshots).collect()))
    assert spark.table(table).where(F.col("timestamp_unix").isNull()).count() == 6

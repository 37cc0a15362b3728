"""Unique-key loads, retry-safe appends, updates, upserts, merges and serving."""

import glob
import os
import tempfile

from pyspark.sql import Observation
from pyspark.sql import functions as F

from transitwx.operators.tables import (
    append_batch,
    apply_updates,
    load_unique,
    merge_new,
    read_batches,
    read_or_empty,
    read_serving,
    refresh_serving,
)
from transitwx.schemas import ENRICHED, ENRICHED_COLUMNS, STATUS_SNAPSHOT


def _scratch():
    return tempfile.mkdtemp(prefix="tables-")


def enriched(spark, rows):
    """Enriched rows from (line, time, weather time, status); other columns null or zero."""
    out = []
    for line, t, w, status in rows:
        values = {c: None for c in ENRICHED_COLUMNS}
        values.update(line=line, timestamp_unix_mta=t, timestamp_unix_weather=w, status=status)
        for c in ["delay", "service_change", "raining", "signal_problem", "nypd_related", "sick_passenger"]:
            values[c] = 0
        out.append(tuple(values[c] for c in ENRICHED_COLUMNS))
    return spark.createDataFrame(out, ENRICHED)


def test_unique_load_first_write_wins(spark):
    table = os.path.join(_scratch(), "processed")
    batch = enriched(spark, [("123", 10, 30, "A"), ("123", 10, 20, "B"), ("123", 10, None, "C"), ("L", None, None, "D"), ("L", None, 5, "E")])
    r1 = load_unique(spark, batch, table, ENRICHED)
    assert (r1.inserted, r1.skipped) == (2, 3)
    stored = {(r.line, r.timestamp_unix_mta): r.status for r in read_or_empty(spark, table, ENRICHED).collect()}
    assert stored == {("123", 10): "B", ("L", None): "E"}
    assert load_unique(spark, batch, table, ENRICHED).inserted == 0
    changed = enriched(spark, [("123", 10, 1, "Z"), ("L", None, 1, "Z"), ("G", 1, None, "N")])
    r3 = load_unique(spark, changed, table, ENRICHED)
    assert (r3.inserted, r3.skipped) == (1, 2)
    stored = {(r.line, r.timestamp_unix_mta): r.status for r in read_or_empty(spark, table, ENRICHED).collect()}
    assert stored == {("123", 10): "B", ("L", None): "E", ("G", 1): "N"}


def test_unique_load_reads_only_the_days_of_the_batch(spark):
    table = os.path.join(_scratch(), "processed")
    day = 86400
    assert load_unique(spark, enriched(spark, [("A", i * day, None, "G") for i in range(1, 5)]), table, ENRICHED).inserted == 4
    # A broken file in the folder of the third day shows whether it is read.
    with open(os.path.join(table, "day=1970-01-03", "part-broken.parquet"), "w") as file:
        file.write("no table")
    late = enriched(spark, [("A", day, None, "Z"), ("B", day, None, "N"), ("A", 9 * day, None, "N")])
    assert load_unique(spark, late, table, ENRICHED).inserted == 2


def test_unique_load_reads_only_the_keys_of_stored_rows(spark):
    table = os.path.join(_scratch(), "processed")
    batch = enriched(spark, [("A", 10, None, "G"), ("B", 10, None, "G"), ("A", 90000, None, "G")])
    assert load_unique(spark, batch, table, ENRICHED).inserted == 3
    unread = batch.withColumn("status", F.raise_error(F.lit("a status was read")).cast("string"))
    again = load_unique(spark, unread, table, ENRICHED)
    assert (again.inserted, again.skipped) == (0, 3)


def test_retried_append_adds_no_copies(spark):
    store = os.path.join(_scratch(), "store")
    rows = [(f"o{i}", "t", i, None) for i in range(5)]
    df = spark.createDataFrame(rows, STATUS_SNAPSHOT)
    append_batch(df.where("timestamp_unix < 2"), store, "1")
    append_batch(df.where("timestamp_unix >= 2"), store, "2")
    append_batch(df.where("timestamp_unix >= 2"), store, "2")
    assert sorted(r.oid for r in read_batches(spark, store, STATUS_SNAPSHOT).collect()) == [f"o{i}" for i in range(5)]


def test_update_and_upsert(spark):
    table = spark.createDataFrame([("a", "x", 1, None), ("b", "y", 2, None), ("c", "z", None, None)], STATUS_SNAPSHOT)
    updates = spark.createDataFrame([("a", 10), ("c", None), ("n", 7)], "oid string, timestamp_unix bigint")
    upd = {r.oid: (r.timestamp, r.timestamp_unix) for r in apply_updates(table, updates, ["oid"]).collect()}
    assert upd == {"a": ("x", 10), "b": ("y", 2), "c": ("z", None)}
    ups = {r.oid: (r.timestamp, r.timestamp_unix) for r in apply_updates(table, updates, ["oid"], upsert=True).collect()}
    assert ups == {"a": ("x", 10), "b": ("y", 2), "c": ("z", None), "n": (None, 7)}
    twice = apply_updates(apply_updates(table, updates, ["oid"], upsert=True), updates, ["oid"], upsert=True)
    assert {r.oid: (r.timestamp, r.timestamp_unix) for r in twice.collect()} == ups


def test_merge_skips_stored_and_repeated(spark):
    store = spark.createDataFrame([("s1", "t", 1, [("1", "G", None)])], STATUS_SNAPSHOT)
    incoming = spark.createDataFrame(
        [("p2", "i1", "t", 1, [("1", "G", None)]), ("p2", "i2", "t", 2, [("1", "G", None)]), ("p1", "i3", "t", 2, [("1", "G", None)]), ("p3", "i4", "t", 2, [("1", "D", None)])],
        "path string, oid string, timestamp string, timestamp_unix bigint, lines array<struct<line:string,status:string,raw_text:string>>",
    )
    fresh, merged = merge_new(store, incoming, ["timestamp_unix", "lines"], "path")
    assert sorted(r.oid for r in fresh.collect()) == ["i3", "i4"]
    assert merged.count() == 3


def test_serving_keeps_every_row(spark):
    for n in (0, 49, 50, 51):
        rows = enriched(spark, [("L", i, None, "G") for i in range(n)])
        path = os.path.join(_scratch(), "serving")
        assert refresh_serving(enriched(spark, [("old", 1, None, "G")]), path).rows == 1
        assert refresh_serving(rows, path).rows == n
        served = read_serving(spark, path)
        assert served.count() == n
        assert served.where(F.col("formatted_ts") != F.timestamp_seconds("timestamp_unix_mta")).count() == 0


def test_served_rows_are_counted_without_observed_metrics(spark, monkeypatch):
    def lost(self):
        raise AssertionError("the write ended without metrics")

    monkeypatch.setattr(Observation, "get", property(lost))
    assert refresh_serving(enriched(spark, [("L", 1, None, "A"), ("L", 2, None, "A")]), os.path.join(_scratch(), "serving")).rows == 2


def test_retried_write_after_commit_adds_nothing(spark):
    store = os.path.join(_scratch(), "store")
    df = spark.createDataFrame([("o1", "t", 1, None)], STATUS_SNAPSHOT)
    assert append_batch(df, store, "9") is True
    assert append_batch(df, store, "9") is False
    assert read_batches(spark, store, STATUS_SNAPSHOT).count() == 1


def test_retry_after_an_attempt_without_marker_adds_no_copies(spark):
    store = os.path.join(_scratch(), "store")
    df = spark.createDataFrame([("o1", "t", 1, None)], STATUS_SNAPSHOT)
    append_batch(df, store, "9")
    for marker in glob.glob(os.path.join(store, "*", "*", "*_SUCCESS*")) + glob.glob(os.path.join(store, "*", "*", "._SUCCESS*")):
        os.remove(marker)
    assert read_batches(spark, store, STATUS_SNAPSHOT).count() == 0
    assert append_batch(df, store, "9") is True
    assert read_batches(spark, store, STATUS_SNAPSHOT).count() == 1

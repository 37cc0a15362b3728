"""Incremental extract: strict cursor, cursor saved only when something was sent."""

import json
import os
import tempfile

from transitwx.operators.tables import read_batches
from transitwx.plans.cycle import incremental_extract, run_cycle
from transitwx.plans.enrichment import read_processed
from transitwx.schemas import EXTRACT_CURSOR, MESSAGE, STATUS_SNAPSHOT, WEATHER_OBS


def snaps(spark, times):
    return spark.createDataFrame([(f"o{i}-{t}", f"t{t}", t, [("1", "GOOD SERVICE", None)]) for i, t in enumerate(times)], STATUS_SNAPSHOT)


def test_runs_send_only_newer_snapshots(spark):
    root = tempfile.mkdtemp(prefix="extract-")
    topic, cursors = os.path.join(root, "topic"), os.path.join(root, "cursors")

    def run(times, write_id):
        saved = read_batches(spark, cursors, EXTRACT_CURSOR)
        return incremental_extract(spark, snaps(spark, times), saved, topic, cursors, write_id)

    r1 = run([10, 20, None], "1")
    assert (r1.found, r1.cursor) == (3, 20)
    r2 = run([10, 20, None, 20, 30], "2")
    assert (r2.found, r2.cursor) == (1, 30)
    r3 = run([10, 20, None, 20, 30], "3")
    assert r3.found == 0
    cursor_rows = sorted(r.last_timestamp_unix for r in read_batches(spark, cursors, EXTRACT_CURSOR).collect())
    assert cursor_rows == [20, 30]
    sent = [json.loads(bytes(r.value)) for r in read_batches(spark, topic, MESSAGE).collect()]
    assert sorted((m.get("timestamp_unix") or -1) for m in sent) == [-1, 10, 20, 30]
    assert all(m["lines"] == [{"line": "1", "status": "GOOD SERVICE"}] for m in sent)


def test_a_repeated_run_saves_the_cursor_its_first_try_did_not(spark):
    root = tempfile.mkdtemp(prefix="extract-")
    topic = os.path.join(root, "topic")
    none = read_batches(spark, os.path.join(root, "none"), EXTRACT_CURSOR)
    incremental_extract(spark, snaps(spark, [10, 20]), none, topic, os.path.join(root, "lost"), "1")
    again = incremental_extract(spark, snaps(spark, [10, 20, 30]), none, topic, os.path.join(root, "cursors"), "1")
    assert (again.found, again.cursor) == (2, 20)
    assert [r.last_timestamp_unix for r in read_batches(spark, os.path.join(root, "cursors"), EXTRACT_CURSOR).collect()] == [20]
    assert read_batches(spark, topic, MESSAGE).count() == 2


def test_a_cycle_loads_what_a_failed_one_published(spark):
    root = tempfile.mkdtemp(prefix="cycle-")
    topic, cursors = os.path.join(root, "topic"), os.path.join(root, "cursors")
    weather = spark.createDataFrame([], WEATHER_OBS)
    incremental_extract(spark, snaps(spark, [10, 20]), read_batches(spark, cursors, EXTRACT_CURSOR), topic, cursors)
    for loaded in (3, 0):
        r = run_cycle(spark, snaps(spark, [10, 20, 4000]), weather, read_batches(spark, cursors, EXTRACT_CURSOR), root)
        assert (r.loaded, r.served) == (loaded, 3)
    assert sorted(x.timestamp_unix_mta for x in read_processed(spark, r.processed).collect()) == [10, 20, 4000]
    assert sorted((x.bucket_start, x.rows) for x in spark.read.parquet(r.panels).collect()) == [(0, 2), (3600, 1)]

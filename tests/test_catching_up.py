"""Missed snapshots, the published backlog and the replay of landed documents against plain Python."""

import datetime as dt
import json
import random
import tempfile

from pyspark.sql import functions as F

from transitwx.operators.tables import read_batches
from transitwx.plans.backfill import backfill_missed, missed_snapshots
from transitwx.plans.catch_up import catch_up
from transitwx.plans.enrichment import read_processed
from transitwx.plans.ingest import REJECT
from transitwx.plans.replay import read_replayed, replay_landing
from transitwx.schemas import EXTRACT_CURSOR, LANDED_DOCUMENT, MESSAGE, RAW_MESSAGE, STATUS_SNAPSHOT, WEATHER_OBS_FLAT

UTC = dt.timezone.utc
LINES = [("A", "DELAYS", "x"), ("A", "GOOD SERVICE", None), ("B", "GOOD SERVICE", None)]


def plainly_missed(snapshots, cursors):
    """Follows every snapshot to its extract and that extract's cursor."""
    by_time = {}
    for oid, _, time, _ in snapshots:
        if time is None:
            continue
        landed = dt.datetime.fromtimestamp(int(oid[:8], 16), UTC)
        ends = min((end for _, end in cursors if end >= landed), default=None)
        saved = [last for last, end in cursors if ends is None or end < ends]
        by_time.setdefault(time, []).append((oid, max(saved, default=None)))
    firsts = {time: min(rows) for time, rows in by_time.items() if all(c is not None and time <= c for _, c in rows)}
    return {(oid, time, cursor) for time, (oid, cursor) in firsts.items()}


def test_missed_snapshots_are_published_once(spark):
    draw, at = random.Random(3), 1_530_000_000
    snapshots = [(f"{at + draw.randint(0, 900):08x}{i:016x}", "t", draw.choice([None, *range(at - 50, at + 900, 25)]), LINES) for i in range(300)]
    cursors = [(at + draw.randint(-50, 800), dt.datetime.fromtimestamp(at + draw.choice([k, k + 0.5]), UTC)) for k in range(60, 900, 70)]
    cursors += [(at + 5, cursors[2][1]), (at + 700, cursors[2][1] + dt.timedelta(milliseconds=200))]
    stored, saved = spark.createDataFrame(snapshots, STATUS_SNAPSHOT), spark.createDataFrame(cursors, EXTRACT_CURSOR)
    want = plainly_missed(snapshots, cursors)
    assert 5 < len(want) and {(r.oid, r.timestamp_unix, r.cursor_unix) for r in missed_snapshots(stored, saved).collect()} == want
    assert missed_snapshots(stored, saved.limit(0)).count() == 0
    topic = tempfile.mkdtemp(prefix="topic-")
    half = stored.where(F.col("oid") <= sorted(want)[len(want) // 2][0])
    counts = [backfill_missed(spark, part, saved, topic).sent for part in (half, stored, stored)]
    assert counts[0] > 0 and sum(counts) == len(want) and counts[2] == 0
    sent = [json.loads(bytes(r.value)) for r in read_batches(spark, topic, MESSAGE).collect()]
    assert sorted(m["oid"] for m in sent) == sorted(oid for oid, _, _ in want) and all(m["lines"][0]["line"] == "A" for m in sent)


def message(offset, seconds, time, oid, value=None):
    body = value or json.dumps({"timestamp": oid, "timestamp_unix": time, "oid": oid, "lines": [{"line": "A", "status": "DELAYS"}]})
    return (None, body.encode(), "t", 0, offset, dt.datetime(2019, 7, 1, tzinfo=UTC) + dt.timedelta(seconds=seconds))


def test_the_backlog_is_loaded_once(spark):
    rows = [
        message(0, -10, 1200, "loaded"), message(1, 5, 1200, "copy of a loaded time"), message(2, 0, 2400, "at the border"),
        message(3, 9, 3600, "second"), message(4, 8, 3600, "first"), message(5, 8, 3600, "same moment"),
        message(6, 9, None, "untimed"), message(7, 9, 0, "", "{bad"), message(8, -9, 0, "", "{bad"), message(3, 9, 3600, "second"),
    ]
    messages = spark.createDataFrame(rows, RAW_MESSAGE)
    weather = spark.createDataFrame([("w", 3610, "Rain", *[None] * 9)], WEATHER_OBS_FLAT)
    until, table = dt.datetime(2019, 7, 1, tzinfo=UTC), f"{tempfile.mkdtemp(prefix='backlog-')}/processed"
    part = catch_up(spark, messages.where("offset < 3"), until, weather, table)
    assert (part.inserted, part.unparseable) == (1, 0)
    whole = catch_up(spark, messages, until, weather, table)
    assert (whole.inserted, whole.skipped, whole.unparseable) == (2, 1, 1)
    assert catch_up(spark, messages, until, weather, table).inserted == 0
    got = {(r.timestamp_unix_mta, r.timestamp, r.raining) for r in read_processed(spark, table).collect()}
    assert got == {(2400, "at the border", 0), (3600, "first", 1), (None, "untimed", 0)}


def status_document(path, minute, status, extra=""):
    body = (
        f"<service><timestamp>1/2/2018 10:{minute:02d}:00 AM</timestamp><subway><line><name>A</name><status>{status}</status>"
        f"<text>Signal</text></line></subway>{extra}</service>"
    )
    return (path, dt.datetime(2018, 1, 2), body)


def test_replay_takes_the_first_document_by_path_then_body(spark):
    status = [status_document("b", 0, "DELAYS"), status_document("a", 0, "X", "<z/>"), status_document("a", 0, "GOOD SERVICE"), status_document("c", 5, "DELAYS")]
    status += [status[0], ("d", dt.datetime(2018, 1, 2), "<service>"), ("d", dt.datetime(2018, 1, 3), "<service>")]
    at = 1514905200
    forecasts = [(p, dt.datetime(2018, 1, 2), json.dumps({"currently": {"time": at + s, "summary": t}})) for p, s, t in (("b", 1, "b"), ("a", 1, "a"), ("a", 2, "late"))]
    forecasts += [("x", dt.datetime(2018, 1, 2), "{}"), forecasts[0]]
    root = tempfile.mkdtemp(prefix="replay-")
    frames = [spark.createDataFrame(rows, LANDED_DOCUMENT) for rows in (status, forecasts)]
    results = []
    for turn in range(2):
        replay_landing(spark, *(f.repartition(3 + turn) for f in frames), f"{root}/processed", f"{root}/rejects-{turn}")
        results.append(sorted(map(str, read_replayed(spark, f"{root}/processed").collect())))
        reasons = sorted((r.path, r.reason) for r in read_batches(spark, f"{root}/rejects-{turn}", REJECT).collect())
        assert reasons == [("d", "malformed"), ("x", "no_currently")]
    assert results[0] == results[1]
    rows = {r.timestamp_unix_mta: r for r in read_replayed(spark, f"{root}/processed").collect()}
    assert {t - at: (r.status, r.summary) for t, r in rows.items()} == {0: ("GOOD SERVICE", "a"), 300: ("DELAYS", None)}

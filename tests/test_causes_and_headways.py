"""Notice causes, gaps between trains and strict message fields, on made-up rows."""

import json

from pyspark.sql import functions as F

from transitwx.functions.records import object_id, snapshot_from_json
from transitwx.plans.realtime import headways
from transitwx.plans.reports import count_causes

JULY = 1530500000


def test_causes_of_notices(spark):
    texts = [
        "Signal problems at a train", "SIGNAL   problems at a train", "<b class='police'>NYPD</b> helps a sick rider",
        "<rain>", "Trains are late", "Overcrowding, icy tracks",
    ]
    rows = [("A", JULY + i, t, " ".join(t.lower().split())) for i, t in enumerate(texts)]
    rows += [("A", None, "signal", "signal"), (None, JULY, "switch", "switch")]
    frame = spark.createDataFrame(rows, "line string, timestamp_unix_mta long, delay_text string, text_norm string")
    got = {(r.line, r.cause_class): (r.month, r.rows, r.notices, r.share) for r in count_causes(frame).collect()}
    one = ("2018-07", 1, 1, 0.2)
    assert got == {
        ("A", "signal"): ("2018-07", 2, 1, 0.4), ("A", "police"): one, ("A", "medical"): one, ("A", "other"): one,
        ("A", "crowding"): one, ("A", "weather"): one, ("A", "track"): one, (None, "track"): ("2018-07", 1, 1, 1.0),
    }


def test_headways_take_each_trip_from_its_last_fetch(spark):
    hour = 1530500400 // 3600 * 3600
    rows = [
        # An early fetch; its gap from t1 is replaced by the later fetch's.
        (1, 10, "1", "t1", None, "S", hour + 100), (1, 10, "1", "t2", None, "S", hour + 700),
        (2, 20, "1", "t1", None, "S", hour + 130), (2, 20, "1", "t2", None, "S", hour + 430),
        # Listed twice: the earliest time counts. A tie is ordered by trip.
        (2, 20, "1", "t3", "d", "S", hour + 4000), (2, 20, "1", "t3", "d", "S", hour + 3900),
        (2, 20, "1", "t4", "d", "S", hour + 3900),
        (2, 20, "1", "t1", None, "LAST", hour),
    ]
    arrivals = spark.createDataFrame(
        rows, "fetch_id long, fetched_at long, route_id string, trip_id string, start_date string, stop_id string, arrival_time long"
    )
    hours = spark.createDataFrame([(hour, "123")], "hour_start long, line string")
    [r] = headways(arrivals, hours).collect()
    # Gaps: t1 300, t2 3470, t3 0; the first two begin in the hour with delays.
    assert (r.route_id, r.stop_id, r.gaps, r.median_gap, r.p90_gap, r.max_gap) == ("1", "S", 3, 300, 3470, 3470)
    assert (r.mean_gap, r.delay_gaps, r.delay_mean_gap) == (3770 / 3, 2, 1885.0)


def test_message_fields_of_the_wrong_type_are_null(spark):
    good = {"timestamp": "t", "timestamp_unix": 5, "oid": "o", "lines": [{"line": "A", "status": 7, "raw_text": "x\n"}, None]}
    texts = [
        json.dumps(good), '{"oid": 5, "timestamp": true, "timestamp_unix": "5", "lines": {}}', json.dumps(good) + " junk", "[]", None,
        '{"_id": {"$oid": 3}, "oid": "o"}', '{"_id": {"$oid": "i"}, "oid": "o"}',
    ]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = frame.select("i", snapshot_from_json("t").alias("s"), object_id("t").alias("id")).orderBy("i").collect()
    first = rows[0].s.asDict(recursive=True)
    assert first == {**good, "lines": [{"line": "A", "status": None, "raw_text": "x\n"}, None]}
    assert all(v is None for r in rows[1:5] for v in r.s)
    assert [r.id for r in rows] == ["o", None, None, None, None, "o", "i"]
    assert frame.select(F.col("t")).count() == len(texts)

"""Parsing landed status XML and forecast JSON documents."""

import datetime as dt

from pyspark.sql import functions as F

from transitwx.functions.records import object_id, snapshot_from_json
from transitwx.plans.ingest import parsed_forecasts, parsed_status
from transitwx.schemas import LANDED_DOCUMENT

LANDED = dt.datetime(2018, 5, 15, 14, 43, 10)

STATUS = (
    '<?xml version="1.0" encoding="utf-8"?><service><responsecode>0</responsecode>'
    "<timestamp>5/15/2018 10:42:59 AM</timestamp><subway>"
    "<line><name>123</name><status>DELAYS</status><text> &lt;b&gt;Signal&lt;/b&gt; problems \n</text></line>"
    "<line><name>L</name><status>GOOD SERVICE</status><text/></line>"
    "<line><name>G</name><text> \n </text></line>"
    "</subway><bus><line><name>B1</name><status>DELAYS</status><text>Detour</text></line></bus></service>"
)


def docs(spark, bodies):
    return spark.createDataFrame([(f"p{i}", LANDED, b) for i, b in enumerate(bodies)], LANDED_DOCUMENT)


def test_status_document_fields(spark):
    bodies = [
        STATUS,
        STATUS,
        STATUS.replace("<timestamp>5/15/2018 10:42:59 AM</timestamp>", ""),
        STATUS.replace("5/15/2018 10:42:59 AM", "3/11/2018 2:30:00 AM"),
        STATUS[:200],
        "<service><timestamp>1/1/2018 12:00:00 AM</timestamp></service>",
        STATUS + "junk",
    ]
    df = docs(spark, bodies)
    rows = {r.path: r for r in parsed_status(df.unionByName(df.limit(1))).collect()}
    assert len(rows) == 7
    ok = rows["p0"]
    assert ok.reason is None and ok.timestamp == "5/15/2018 10:42:59 AM" and ok.timestamp_unix == 1526395379
    assert [tuple(e) for e in ok.lines] == [("123", "DELAYS", " <b>Signal</b> problems \n"), ("L", "GOOD SERVICE", None), ("G", None, " \n ")]
    assert rows["p1"].oid != ok.oid and len(ok.oid) == 40
    assert [rows[p].reason for p in ("p2", "p3", "p4", "p6")] == ["no_timestamp", "bad_time", "malformed", "malformed"]
    assert rows["p5"].reason is None and rows["p5"].lines == []


def test_forecast_document_fields(spark):
    bodies = [
        '{"latitude": 40.7, "longitude": -73.9, "timezone": "America/New_York", "currently": {"time": 1526395320, '
        '"summary": "Light Rain", "precipProbability": 0, "humidity": 0.75, "minute_status": "stray", "dewPoint": 50.5, '
        '"icon": "rain"}, "minutely": {"summary": "Rain for the hour."}}',
        '{"latitude": 40.7, "currently": {"summary": "x"}}',
        '{"latitude": 40.7}',
        '{"latitude": 40.7, "currently": {"time": 1',
        '{"currently": {"time": 5}}',
    ]
    rows = {r.path: r for r in parsed_forecasts(docs(spark, bodies)).collect()}
    ok = rows["p0"]
    assert ok.reason is None and ok.time == 1526395320 and ok.precipProbability == 0.0 and ok.precipIntensity is None
    assert ok.minute_status == "Rain for the hour." and ok.timezone == "America/New_York"
    assert ok.extra == {"dewPoint": "50.5", "icon": "rain"}
    assert [rows[p].reason for p in ("p1", "p2", "p3")] == ["no_time", "no_currently", "malformed"]
    assert rows["p4"].reason is None and rows["p4"].minute_status is None and rows["p4"].latitude is None


def test_only_comments_may_follow_the_root(spark):
    short = "<service><timestamp>1/1/2018 12:00:00 AM</timestamp></service>"
    good = [short, f"{short} \n<!-- </service> -->\n", f"<?xml version='1.0'?><!DOCTYPE service>{short}<?end?>", f"<!-- <a> -->{short}", STATUS + "\n"]
    bad = [short + short, f"{short}<other/>", f"{short} junk >", f"{short}<!-- open", f"{short}</service>", f"junk {short}", ""]
    rows = {r.path: r.reason for r in parsed_status(docs(spark, good + bad)).collect()}
    assert [rows[f"p{i}"] for i in range(len(good + bad))] == [None] * len(good) + ["malformed"] * len(bad)


def test_only_standard_json_is_accepted(spark):
    bodies = ["{'currently': {'time': 1}}", '{"currently": {"time": 1, "ozone": NaN}}', '{"currently": {"time": 1}} {}', '{"currently": {"time": 1, "x": "it\'s"}}']
    rows = {r.path: r for r in parsed_forecasts(docs(spark, bodies)).collect()}
    assert [rows[f"p{i}"].reason for i in range(4)] == ["malformed"] * 3 + [None] and rows["p3"].extra == {"x": "it's"}
    messages = spark.createDataFrame([("{'oid': 'a'}",), ('{"oid": "b", "timestamp_unix": NaN}',), ('{"oid": "c"}',)], "value string")
    got = messages.select(snapshot_from_json("value")["oid"], object_id("value")).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), ("c", "c")]


def test_a_document_that_lands_again_adds_nothing(spark):
    import tempfile

    from transitwx.plans.ingest import ingest_status_documents

    root = tempfile.mkdtemp(prefix="ingest-")
    first = docs(spark, [STATUS, "<a"])
    later = first.withColumn("landed_at", F.expr("landed_at + interval 1 hour"))
    reports = [ingest_status_documents(spark, d, f"{root}/snapshots", f"{root}/rejects") for d in (first, later)]
    assert [(r.accepted, r.rejected) for r in reports] == [(1, 1), (0, 0)]


def test_ingest_reruns_add_nothing(spark):
    import os
    import tempfile

    from transitwx.plans.ingest import ingest_forecast_documents, ingest_status_documents
    from transitwx.plans.realtime import ingest_realtime
    from transitwx.sources.tables import read_table

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = tempfile.mkdtemp(prefix="ingest-")
    for run in (0, 1):
        s = ingest_status_documents(spark, read_table(spark, d, "status_xml"), f"{root}/snap", f"{root}/snap_rejects")
        w = ingest_forecast_documents(spark, read_table(spark, d, "weather_json"), f"{root}/obs", f"{root}/obs_rejects")
        r = ingest_realtime(spark, read_table(spark, d, "realtime_feeds"), f"{root}/rt", f"{root}/rt_rejects")
        if run == 0:
            assert s.accepted > 0 and w.accepted > 0 and r[0] > 0
        else:
            assert (s.accepted, s.rejected, w.accepted, w.rejected, r) == (0, 0, 0, 0, (0, 0))

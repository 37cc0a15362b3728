"""The enrichment chain on a hand-worked case, and its plan."""

from pyspark.sql import functions as F

from transitwx.operators.enrich import enrich
from transitwx.operators.joins import asof_forward, bucket_join
from transitwx.operators.snapshots import dedup_snapshots, explode_lines
from transitwx.operators.weather import prepare_weather
from transitwx.schemas import STATUS_SNAPSHOT, WEATHER_OBS

SNAPSHOTS = [
    ("a", "5/15/2018 10:42:59 AM", 1526395379, [("123", "DELAYS", " Signal problems, NYPD on scene "), ("ACE", "PLANNED WORK", "signal upgrade"), ("L", "GOOD SERVICE", None)]),
    ("b", "5/15/2018 10:42:59 AM", 1526395379, [("123", "GOOD SERVICE", None)]),
    ("c", "5/15/2018 10:44:00 AM", 1526395440, [("123", "SERVICE CHANGE", "Sick passenger"), ("G", None, " signal "), ("123", "DELAYS", "second entry")]),
    ("d", "5/15/2018 10:46:00 AM", 1526395560, []),
    ("e", "bad", None, [("L", "DELAYS", "x")]),
    ("f", "bad", None, None),
]

READINGS = [
    ("w1", 1526395320, "Light Rain", 0.5, 0.25, 0.75, 60.0, 300.0, "m", 40.7, -73.9, "America/New_York", {"k": "v"}),
    ("w2", 1526395410, "Drizzle", 0.25, 0.0, 0.5, 61.0, 301.0, "m", 40.7, -73.9, "America/New_York", None),
    ("w3", 1526395560, "Clear", 0.0, 0.0, 0.5, 62.0, 302.0, "m", 40.7, -73.9, "America/New_York", None),
    ("w4", None, "Rain", 0.9, 0.9, 0.9, 0.0, 0.0, None, None, None, None, None),
]


def frames(spark):
    return spark.createDataFrame(SNAPSHOTS, STATUS_SNAPSHOT), spark.createDataFrame(READINGS, WEATHER_OBS)


def test_enriched_golden_rows(spark):
    snaps, weather = frames(spark)
    rows = {(r.line, r.timestamp_unix_mta): r for r in enrich(snaps, weather).collect()}
    assert set(rows) == {("123", 1526395379), ("ACE", 1526395379), ("L", 1526395379), ("123", 1526395440), ("G", 1526395440), ("L", None)}
    a123 = rows[("123", 1526395379)]
    assert (a123.delay_text, a123.delay, a123.service_change, a123.raining) == ("Signal problems, NYPD on scene", 1, 0, 1)
    assert (a123.signal_problem, a123.nypd_related, a123.sick_passenger, a123.humidity_scaled) == (1, 1, 0, 75.0)
    assert a123.timestamp_unix_weather == 1526395320 and a123.rounded_timestamp == 1526395320
    ace = rows[("ACE", 1526395379)]
    assert (ace.delay_text, ace.signal_problem, ace.raining) == (None, 0, 1)
    c123 = rows[("123", 1526395440)]
    assert (c123.delay_text, c123.service_change, c123.sick_passenger, c123.timestamp_unix_weather, c123.raining) == ("Sick passenger", 1, 1, None, 0)
    g = rows[("G", 1526395440)]
    assert (g.delay_text, g.signal_problem, g.delay) == ("signal", 1, 0)
    assert rows[("L", None)].rounded_timestamp is None


def test_bucket_join_fans_out(spark):
    snaps, weather = frames(spark)
    lines = explode_lines(dedup_snapshots(snaps), with_position=False).withColumn(
        "rounded_timestamp", F.col("timestamp_unix") - F.pmod("timestamp_unix", F.lit(120))
    )
    joined = bucket_join(lines, prepare_weather(weather), "rounded_timestamp")
    # Snapshot a's three lines meet w1 and w2; c's three entries meet nothing; e's one line has no time.
    assert joined.count() == 3 * 2 + 3 + 1


def test_asof_forward_golden(spark):
    snaps, weather = frames(spark)
    times = dedup_snapshots(snaps).select("oid", "timestamp_unix")
    got = {r.oid: r._id for r in asof_forward(times, "timestamp_unix", weather, "time", "_id", []).collect()}
    assert got == {"a": "w2", "c": "w3", "d": None, "e": None}


def test_enrich_plan_stays_in_the_jvm(spark):
    snaps, weather = frames(spark)
    plan = enrich(snaps, weather)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan

"""Message parsing and JSON rendering."""

import json

from pyspark.sql import functions as F

from transitwx.functions.records import is_json_object, object_id, row_to_json, snapshot_from_json, snapshot_message_value
from transitwx.schemas import STATUS_SNAPSHOT


def test_snapshot_from_json_types(spark):
    values = [
        '{"timestamp":"t","timestamp_unix":"15","lines":[{"line":"1","raw_text":"x"}],"oid":"ab","source":"z"}',
        '{"timestamp":"t","timestamp_unix":15,"lines":null,"_id":{"$oid":"cd"}}',
        "{bad",
    ]
    df = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    got = df.select(snapshot_from_json("value").alias("s"), object_id("value").alias("id"), is_json_object(F.col("value").cast("string")).alias("o")).collect()
    assert (got[0].s.timestamp_unix, got[0].s.oid, got[0].id, got[0].o) == (None, "ab", "ab", True)
    assert got[0].s.lines[0].status is None and got[0].s.lines[0].raw_text == "x"
    assert (got[1].s.timestamp_unix, got[1].s.oid, got[1].id) == (15, None, "cd")
    assert (got[2].s.timestamp, got[2].s.lines, got[2].id, got[2].o) == (None, None, None, False)


def test_message_round_trip_keeps_text_exactly(spark):
    # Made-up notice text with markup, a no-break space and an en dash.
    rows = [("o1", "1/1/2018 1:00:00 AM", 1514786400, [("1", "DELAYS", " <b>Signal</b> – x \n"), ("2", None, None)]), ("o2", None, None, None)]
    df = spark.createDataFrame(rows, STATUS_SNAPSHOT)
    out = df.select(snapshot_message_value().alias("v"), row_to_json(*df.columns).alias("j")).collect()
    first = json.loads(bytes(out[0].v).decode("utf-8"))
    assert first["lines"][0]["raw_text"] == " <b>Signal</b> – x \n" and "status" not in first["lines"][1]
    assert json.loads(out[1].j) == {"oid": "o2"}
    back = spark.createDataFrame([(bytes(r.v),) for r in out], "value binary").select(snapshot_from_json("value").alias("s")).select("s.*")
    assert sorted(tuple(r) for r in back.select("oid", "timestamp", "timestamp_unix").collect()) == [("o1", "1/1/2018 1:00:00 AM", 1514786400), ("o2", None, None)]


def test_only_a_lone_json_object_counts(spark):
    texts = {'{"a": {"b": [1, 2]}}': True, ' \n{} \n': True, '{"a": 1} junk': False, '{"a": 1}, {"b": 2}': False, '"{}"': False, "[{}]": False, "": False}
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select("t", is_json_object("t").alias("o")).collect()
    assert {r.t: r.o for r in rows} == {**texts, None: False}

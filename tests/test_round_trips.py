"""Exact round trips over the stored tables: published values, row JSON and message parsing."""

import json
import os

import pyarrow.parquet as pq

from transitwx.plans.cycle import snapshot_messages
from transitwx.plans.messages import snapshot_from_json
from transitwx.plans.snapshots import row_to_json
from transitwx.sources.tables import status_snapshots


def stored(d, name):
    return pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()


def without_nulls(v):
    if isinstance(v, dict):
        return {k: without_nulls(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [without_nulls(x) for x in v]
    return v


def test_published_values_carry_every_field(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = {r["oid"]: r for r in stored(d, "status_snapshots")}
    msgs = snapshot_messages(status_snapshots(spark, d)).collect()
    assert len(msgs) == len(rows)
    for m in msgs:
        oid = bytes(m.key).decode("utf-8")
        want = without_nulls({k: rows[oid][k] for k in ("timestamp", "timestamp_unix", "lines", "oid")})
        assert json.loads(bytes(m.value).decode("utf-8")) == want


def test_row_json_round_trip(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = {r["oid"]: r for r in stored(d, "status_snapshots")}
    for r in row_to_json(spark, d).collect():
        assert json.loads(r.json) == without_nulls(rows[r.oid])


def expected_parse(value):
    try:
        doc = json.loads(value.decode("utf-8"))
    except ValueError:
        return (None, None, None, None)
    if not isinstance(doc, dict):
        return (None, None, None, None)

    def text(v):
        return v if isinstance(v, str) else None

    ts = doc.get("timestamp_unix")
    ts = ts if isinstance(ts, int) and not isinstance(ts, bool) else None
    lines = doc.get("lines")
    if isinstance(lines, list):
        lines = [None if not isinstance(e, dict) else (text(e.get("line")), text(e.get("status")), text(e.get("raw_text"))) for e in lines]
    else:
        lines = None
    return (text(doc.get("oid")), text(doc.get("timestamp")), ts, lines)


def test_message_parsing_matches_python_json(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    want = {(r["partition"], r["offset"]): expected_parse(r["value"]) for r in stored(d, "raw_messages")}
    got = snapshot_from_json(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        lines = None if r.lines is None else [None if e is None else tuple(e) for e in r.lines]
        assert (r.oid, r.timestamp, r.timestamp_unix, lines) == want[(r.partition, r.offset)], (r.partition, r.offset)

"""Realtime feed decoding and route filtering, on payloads encoded here byte by byte."""

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from transitwx.operators import realtime as rt
from transitwx.plans.realtime import realtime_snapshots, trip_sightings
from transitwx.schemas import REALTIME_FEED
from transitwx.sources.gtfs_realtime import _decode_batches, decode_feeds


def varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        out.append(b | (0x80 if n else 0))
        if not n:
            return bytes(out)


def num(field: int, n: int) -> bytes:
    return varint(field << 3) + varint(n)


def sub(field: int, body: bytes) -> bytes:
    return varint((field << 3) | 2) + varint(len(body)) + body


def text(field: int, s: str) -> bytes:
    return sub(field, s.encode("utf-8"))


def trip(route=None, trip_id="t", start="20180515"):
    body = text(1, trip_id) + text(3, start)
    return body + (text(5, route) if route is not None else b"")


def trip_update(eid, route, stops=()):
    body = sub(1, trip(route, f"trip-{eid}"))
    for seq, stop, at in stops:
        body += sub(2, num(1, seq) + sub(2, num(2, at)) + text(4, stop))
    return sub(2, text(1, eid) + sub(3, body))


def vehicle(eid, route, ts=100, status=1):
    body = sub(1, trip(route, f"trip-{eid}")) + num(3, 4) + num(4, status) + num(5, ts) + text(7, "S1")
    return sub(2, text(1, eid) + sub(4, body))


def both(eid, trip_route, vehicle_route):
    return sub(2, text(1, eid) + sub(3, sub(1, trip(trip_route))) + sub(4, sub(1, trip(vehicle_route))))


def alert(eid, message):
    return sub(2, text(1, eid) + sub(5, sub(10, sub(1, text(1, message) + text(2, "en")))))


def feed(ts, *entities):
    header = text(1, "1.0") + num(2, 0) + num(3, ts)
    return sub(1, header) + b"".join(entities)


def payloads():
    good = feed(
        1526395200,
        trip_update("e0", "1", [(1, "101N", 1526395300), (2, "102N", 1526395400)]),
        trip_update("e1", "2"),
        vehicle("e2", "1"),
        vehicle("e3", "A"),
        # Made-up service notice for the test.
        alert("e4", "Trains are delayed – signal problems"),
        both("e5", "2", "1"),
        trip_update("e6", None),
    )
    return [
        (1, "irt", good),
        (2, "irt", good),
        (3, "irt", good[:-3]),
        (4, "irt", b""),
        (5, "ace", feed(1526395300, vehicle("v0", "A", ts=None or 0), trip_update("v1", "C"))),
        (6, "bus", feed(1526395300, trip_update("x", "1"))),
        (7, "irt", trip_update("z", "1")),
    ]


def decoded(spark):
    rows = [(i, f, dt.datetime(2018, 5, 15, 14, 40), p) for i, f, p in payloads()]
    return decode_feeds(spark.createDataFrame(rows, REALTIME_FEED))


def test_decoding_and_rejects(spark):
    d = {r.fetch_id: r for r in decoded(spark).collect()}
    assert d[1].reject is None and d[1].header_timestamp == 1526395200 and len(d[1].entities) == 7
    assert d[1].payload_digest == d[2].payload_digest
    assert d[3].reject == "undecodable" and d[4].reject == "empty" and d[7].reject == "no_header"
    e0 = d[1].entities[0]
    assert [tuple(s) for s in e0.trip_update.stop_time_updates] == [(1, "101N", 1526395300), (2, "102N", 1526395400)]
    assert d[1].entities[4].alert.text == "Trains are delayed – signal problems"
    assert d[1].entities[2].vehicle.current_status == 1 and d[1].entities[2].vehicle.trip.route_id == "1"


def test_route_filter_keeps_target_and_alerts(spark):
    f = rt.filtered_entities(decoded(spark))
    kept = {r.fetch_id: [e.id for e in r.kept] for r in f.collect()}
    assert kept == {1: ["e0", "e2", "e4"], 2: ["e0", "e2", "e4"], 5: ["v0"]}
    snaps = {r.fetch_id: r for r in realtime_snapshots(decoded(spark)).collect()}
    first = snaps[1]
    assert (first.timestamp, first.line, first.route) == (1526395200, "irt", "1")
    assert first.messages[0].tripUpdate.trip.routeId == "1" and first.messages[0].vehicle is None
    assert first.messages[2].alert.text.startswith("Trains") and first.messages[2].tripUpdate is None


def test_trip_sightings_count_both_kinds(spark):
    s = trip_sightings(decoded(spark)).where(F.col("fetch_id") == 1)
    kinds = sorted(((r.kind, r.route_id) for r in s.collect()), key=lambda k: (k[0], k[1] or ""))
    assert kinds == [("trip", None), ("trip", "1"), ("trip", "2"), ("trip", "2"), ("vehicle", "1"), ("vehicle", "1"), ("vehicle", "A")]


def test_a_task_holds_few_decoded_payloads_at_once():
    payload = feed(100, *[trip_update(f"e{i}", "1", [(1, "S1", 200)]) for i in range(200)])
    rows = [{"fetch_id": i, "feed": "irt", "fetched_at": None, "payload_digest": "d", "payload": payload} for i in range(300)]
    types = [pa.int64(), pa.string(), pa.timestamp("us", "UTC"), pa.string(), pa.binary()]
    batch = pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(rows[0], types))))
    decoded = list(_decode_batches(iter([batch])))
    assert [i for b in decoded for i in b.column("fetch_id").to_pylist()] == list(range(300))
    assert max(b.num_rows * len(payload) for b in decoded) < 1_000_000 < 300 * len(payload)

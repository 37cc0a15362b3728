"""Realtime reports against plain Python over the decoded fetches."""

import os
from collections import defaultdict

from transitwx.operators.realtime import FEED_TARGETS, ROUTE_LINE_GROUPS
from transitwx.plans import realtime as rtp


def decoded(spark, d):
    return [r for r in rtp.decoded_feeds(spark, d).collect() if r.reject is None]


def hour(t):
    return None if t is None else t - t % 3600


def test_trip_counts_alerts_and_dedup(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    fetches = decoded(spark, d)
    trips, vehicles, alerts, groups = defaultdict(set), defaultdict(set), defaultdict(list), defaultdict(list)
    for f in fetches:
        groups[(f.feed, f.payload_digest)].append((f.fetch_id, f.header_timestamp))
        for e in f.entities:
            if e.trip_update is not None and e.trip_update.trip is not None and e.trip_update.trip.trip_id is not None:
                trips[(f.feed, e.trip_update.trip.route_id, hour(f.header_timestamp))].add(e.trip_update.trip.trip_id)
            if e.vehicle is not None and e.vehicle.trip is not None and e.vehicle.trip.trip_id is not None:
                vehicles[(f.feed, e.vehicle.trip.route_id, hour(f.header_timestamp))].add(e.vehicle.trip.trip_id)
            if e.alert is not None:
                alerts[(f.feed, e.alert.text)].append((f.fetch_id, f.header_timestamp))
    want = {k: (len(trips.get(k, ())), len(vehicles.get(k, ()))) for k in set(trips) | set(vehicles)}
    got = {(r.feed, r.route_id, r.hour_start): (r.trips, r.vehicles) for r in rtp.realtime_trip_counts(spark, d).collect()}
    assert got == want
    want_alerts = {
        k: (len(v), len({f for f, _ in v}), min(t for _, t in v), max(t for _, t in v)) for k, v in alerts.items()
    }
    got_alerts = {(r.feed, r.text): (r.alerts, r.fetches, r.first_seen, r.last_seen) for r in rtp.realtime_alert_texts(spark, d).collect()}
    assert got_alerts == want_alerts
    want_dedup = {min(g)[0]: (feed, min(g)[1], len(g)) for (feed, _), g in groups.items()}
    got_dedup = {r.fetch_id: (r.feed, r.header_timestamp, r.copies) for r in rtp.realtime_feed_dedup(spark, d).collect()}
    assert got_dedup == want_dedup


def test_route_filter_latest_vehicle_and_stops(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    fetches = decoded(spark, d)
    kept, latest, stops = {}, {}, {}
    for f in fetches:
        target = FEED_TARGETS.get(f.feed)
        for e in f.entities:
            if target is not None:
                if e.trip_update is not None:
                    route = e.trip_update.trip.route_id if e.trip_update.trip else None
                    keep, kind = route == target, "trip"
                elif e.vehicle is not None:
                    route = e.vehicle.trip.route_id if e.vehicle.trip else None
                    keep, kind = route == target, "vehicle"
                else:
                    keep, kind, route = True, "alert", None
                if keep:
                    kept[(f.fetch_id, e.position)] = (e.id, kind, route)
            v = e.vehicle
            if v is not None and v.trip is not None and v.trip.trip_id is not None:
                key = (v.trip.start_date, v.trip.trip_id)
                rank = (v.timestamp is not None, v.timestamp or 0, f.fetched_at, f.fetch_id)
                value = (v.trip.route_id, v.stop_id, v.current_stop_sequence, v.current_status, v.timestamp, f.fetch_id)
                if key not in latest or rank > latest[key][0]:
                    latest[key] = (rank, value)
            if e.trip_update is not None:
                t = e.trip_update.trip
                for i, s in enumerate(e.trip_update.stop_time_updates):
                    stops[(f.fetch_id, e.position, i)] = (
                        f.feed, t.route_id if t else None, t.trip_id if t else None, t.start_date if t else None, s.stop_id, s.arrival_time
                    )
    got = {(r.fetch_id, r.position): (r.entity_id, r.kind, r.route_id) for r in rtp.realtime_route_filter(spark, d).collect()}
    assert got == kept
    got_latest = {
        (r.start_date, r.trip_id): (r.route_id, r.stop_id, r.current_stop_sequence, r.current_status, r.vehicle_timestamp, r.fetch_id)
        for r in rtp.realtime_latest_vehicle(spark, d).collect()
    }
    assert got_latest == {k: v for k, (_, v) in latest.items()}
    got_stops = {
        (r.fetch_id, r.position, r.stop_index): (r.feed, r.route_id, r.trip_id, r.start_date, r.stop_id, r.arrival_time)
        for r in rtp.realtime_stop_arrivals(spark, d).collect()
    }
    assert got_stops == stops
    assert set(ROUTE_LINE_GROUPS.values()) == {"123", "456", "S", "ACE"}


def test_status_crosscheck(spark):
    from transitwx.plans.enrichment import enriched_rows

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    trips = defaultdict(set)
    for f in decoded(spark, d):
        for e in f.entities:
            tu = e.trip_update
            if tu is not None and tu.trip is not None and tu.trip.trip_id is not None:
                group = ROUTE_LINE_GROUPS.get(tu.trip.route_id)
                if group is not None:
                    trips[(hour(f.header_timestamp), group)].add(tu.trip.trip_id)
    status = defaultdict(lambda: [0, 0])
    for r in enriched_rows(spark, d).collect():
        s = status[(hour(r.timestamp_unix_mta), r.line)]
        s[0] += 1
        s[1] += r.delay
    keys = set(trips) | set(status)
    want = {k: (len(trips.get(k, ())), status[k][0] if k in status else 0, status[k][1] if k in status else 0) for k in keys}
    got = {(r.hour_start, r.line): (r.trips, r.status_rows, r.delay_rows) for r in rtp.realtime_status_crosscheck(spark, d).collect()}
    assert got == want

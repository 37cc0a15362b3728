"""As-of joins and ordered-series operators against brute-force answers.

Slices are made tiny (a few seconds) so most answers cross slice edges and
the per-slice carry tables are exercised, not only the in-slice windows.
"""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from transitwx.operators.joins import asof_forward, asof_nearest
from transitwx.operators.series import fill_forward, gaps, running_max_before, with_neighbors

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

times = st.lists(st.one_of(st.none(), st.integers(-30, 60)), min_size=0, max_size=25)
readings = st.lists(st.tuples(st.one_of(st.none(), st.integers(-30, 60)), st.integers(0, 5)), min_size=0, max_size=25)


def brute_forward(ts, rs):
    out = {}
    for i, t in enumerate(ts):
        cands = sorted((s, rid) for s, rid in rs if s is not None and t is not None and s > t)
        out[i] = cands[0] if cands else (None, None)
    return out


def brute_nearest(ts, rs):
    out = {}
    for i, t in enumerate(ts):
        cands = sorted((abs(s - t), s, rid) for s, rid in rs if s is not None and t is not None)
        out[i] = (cands[0][1], cands[0][2]) if cands else (None, None)
    return out


def frames(spark, ts, rs):
    left = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "i int, t bigint")
    right = spark.createDataFrame([(s, f"r{rid}", k) for k, (s, rid) in enumerate(rs)], "time bigint, _id string, k int")
    return left, right


@SETTINGS
@given(ts=times, rs=readings, width=st.sampled_from([3, 7, 1000]))
def test_asof_forward_matches_brute_force(spark, ts, rs, width):
    left, right = frames(spark, ts, rs)
    got = {r.i: (r.time, r._id and int(r._id[1:])) for r in asof_forward(left, "t", right, "time", "_id", [], width).collect()}
    assert got == brute_forward(ts, rs)


@SETTINGS
@given(ts=times, rs=readings, width=st.sampled_from([3, 7, 1000]))
def test_asof_nearest_matches_brute_force(spark, ts, rs, width):
    left, right = frames(spark, ts, rs)
    rows = asof_nearest(left, "t", right, "time", "_id", [], width).collect()
    got = {r.i: (r.time, r._id and int(r._id[1:])) for r in rows}
    assert got == brute_nearest(ts, rs)
    for r in rows:
        assert r.gap_seconds == (None if r.time is None else r.time - r.t)


series = st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(0, 80), st.sampled_from(["x", "y", None])), max_size=30)


@SETTINGS
@given(rows=series, width=st.sampled_from([4, 9, 1000]))
def test_with_neighbors_matches_sorted_order(spark, rows, width):
    seen, uniq = set(), []
    for k, t, v in rows:
        if (k, t) not in seen:
            seen.add((k, t))
            uniq.append((k, t, v))
    df = spark.createDataFrame(uniq, "k string, t bigint, v string")
    got = {(r.k, r.t): (r.prev_t, r.next_t, r.prev_v, r.next_v) for r in with_neighbors(df, ["k"], "t", ["v"], width).collect()}
    want = {}
    for key in {k for k, _, _ in uniq}:
        items = sorted((t, v) for k, t, v in uniq if k == key)
        for j, (t, v) in enumerate(items):
            p = items[j - 1] if j > 0 else (None, None)
            n = items[j + 1] if j + 1 < len(items) else (None, None)
            want[(key, t)] = (p[0], n[0], p[1], n[1])
    assert got == want


@SETTINGS
@given(rows=series, width=st.sampled_from([4, 9, 1000]))
def test_fill_forward_and_running_max(spark, rows, width):
    uniq = {}
    for k, t, v in rows:
        uniq.setdefault((k, t), v)
    data = [(k, t, v, (t * 7) % 11 if v else None) for (k, t), v in uniq.items()]
    df = spark.createDataFrame(data, "k string, t bigint, v string, m bigint")
    ff = {(r.k, r.t): r.f for r in fill_forward(df, ["k"], "t", "v", "f", width).collect()}
    rm = {(r.k, r.t): r.b for r in running_max_before(df, ["k"], "t", "m", "b", width).collect()}
    for k, t, v, m in data:
        earlier = sorted((tt, vv, mm) for kk, tt, vv, mm in data if kk == k and tt <= t)
        vals = [vv for _, vv, _ in earlier if vv is not None]
        assert ff[(k, t)] == (vals[-1] if vals else None)
        before = [mm for tt, _, mm in earlier if tt < t and mm is not None]
        assert rm[(k, t)] == (max(before) if before else None)


def test_gaps_over_threshold(spark):
    rnd = random.Random(7)
    ts = sorted({rnd.randrange(0, 5000) for _ in range(60)})
    df = spark.createDataFrame([(t,) for t in ts] + [(None,), (ts[3],)], "t bigint")
    got = sorted((r.gap_start, r.gap_end) for r in gaps(df, "t", 150, 500).collect())
    want = [(a, b) for a, b in zip(ts, ts[1:]) if b - a > 150]
    assert got == want

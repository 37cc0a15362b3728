"""Approximate reports within their stated error bounds of exact answers."""

import os
from collections import defaultdict

from compare import duck_rows
from transitwx.plans.line_history import disruption_episodes, timed_rows
from transitwx.plans.reports import approx_distinct_delay_texts, approx_episode_duration_quantiles
from transitwx.sql import sql_text, with_enriched


def test_distinct_notices_within_ten_percent(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    _, exact = duck_rows(with_enriched(sql_text("transitwx.plans", "approx_distinct_delay_texts")), d)
    exact = {line: n for line, n in exact}
    got = {r.line: r.approx_distinct for r in approx_distinct_delay_texts(spark, d).collect()}
    assert set(got) == set(exact)
    for line, n in exact.items():
        assert abs(got[line] - n) <= 0.1 * n


def test_episode_quantiles_meet_rank_bound(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    durations = defaultdict(list)
    for r in disruption_episodes(timed_rows(spark, d)).collect():
        if r.episode_end is not None:
            durations[r.line].append(r.episode_end - r.episode_start)
    got = {r.line: r for r in approx_episode_duration_quantiles(spark, d).collect()}
    assert set(got) == set(durations)
    for line, values in durations.items():
        values.sort()
        n = len(values)
        assert got[line].episodes == n
        for q, v in ((0.5, got[line].p50), (0.9, got[line].p90), (0.99, got[line].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1

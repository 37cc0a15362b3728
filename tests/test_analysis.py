"""Held-out quality of the delay model and the co-disruption graph against brute force."""

import os
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from transitwx.functions.flags import DELAY_STATUS, SERVICE_CHANGE_STATUS
from transitwx.plans.analysis import SPLIT_AT, co_disruption_components, delay_from_weather_model
from transitwx.plans.enrichment import enriched_rows


def test_model_beats_the_training_rate(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = delay_from_weather_model(spark, d)
    p = F.col("probability")
    ll = scored.agg(F.avg(-(F.col("delay") * F.log(p) + (1 - F.col("delay")) * F.log(1 - p)))).first()[0]
    rows = enriched_rows(spark, d).where(F.col("timestamp_unix_weather").isNotNull())
    rate = rows.where(F.col("timestamp_unix_mta") < SPLIT_AT).agg(F.avg("delay")).first()[0]
    c = F.lit(rate)
    base = scored.agg(F.avg(-(F.col("delay") * F.log(c) + (1 - F.col("delay")) * F.log(1 - c)))).first()[0]
    assert ll < base
    assert scored.where((p <= 0) | (p >= 1) | p.isNull()).count() == 0
    assert scored.count() == rows.where(~(F.col("timestamp_unix_mta") < SPLIT_AT) | F.col("timestamp_unix_mta").isNull()).count()


def test_components_match_union_find(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = enriched_rows(spark, d).where(F.col("line").isNotNull() & F.col("timestamp_unix_mta").isNotNull()).collect()
    lines = {r.line for r in rows}
    at = defaultdict(set)
    for r in rows:
        if r.status in (DELAY_STATUS, SERVICE_CHANGE_STATUS):
            at[r.timestamp_unix_mta].add(r.line)
    shared = defaultdict(int)
    for group in at.values():
        for a, b in combinations(sorted(group), 2):
            shared[(a, b)] += 1
    parent = {x: x for x in lines}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), n in shared.items():
        if n >= 5:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in lines:
        members[find(x)].append(x)
    want = {x: (min(members[find(x)]), len(members[find(x)])) for x in lines}
    got = {r.line: (r.component, r.component_size) for r in co_disruption_components(spark, d, 5).collect()}
    assert got == want
    strict = {r.line: r.component_size for r in co_disruption_components(spark, d, 10**9).collect()}
    assert set(strict.values()) == {1}

"""Store merges against a brute-force replay in Python."""

import json
import os

from pyspark.sql import functions as F

from transitwx.plans.ingest import parsed_forecasts, parsed_status, status_snapshot_merge, weather_obs_merge
from transitwx.sources.tables import read_table


def lines_key(lines):
    return None if lines is None else json.dumps([list(e) for e in lines])


def test_snapshot_merge_brute_force(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    store = read_table(spark, d, "status_snapshots").collect()
    accepted = sorted(parsed_status(read_table(spark, d, "status_xml")).where(F.col("reason").isNull()).collect(), key=lambda r: r.path)
    held = {(r.timestamp_unix, lines_key(r.lines)) for r in store}
    inserted = []
    for r in accepted:
        k = (r.timestamp_unix, lines_key(r.lines))
        if k not in held:
            held.add(k)
            inserted.append(r.oid)
    got = status_snapshot_merge(spark, d).collect()
    assert len(got) == len(store) + len(inserted)
    assert sorted(r.oid for r in got) == sorted([r.oid for r in store] + inserted)


def test_observation_merge_brute_force(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    store = read_table(spark, d, "weather_obs").collect()
    accepted = sorted(parsed_forecasts(read_table(spark, d, "weather_json")).where(F.col("reason").isNull()).collect(), key=lambda r: r.path)
    held = {r.time for r in store}
    inserted = []
    for r in accepted:
        if r.time not in held:
            held.add(r.time)
            inserted.append(r._id)
    got = weather_obs_merge(spark, d).collect()
    assert sorted(r._id for r in got) == sorted([r._id for r in store] + inserted)

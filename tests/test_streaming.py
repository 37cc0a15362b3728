"""Streaming dedup across a restart, and stream results equal to batch ones."""

import json
import os
import tempfile


from transitwx.schemas import RAW_MESSAGE, WEATHER_OBS
from transitwx.streaming import runs


def land(spark, folder, items, offset0):
    rows = []
    for k, (ts, oid, lines) in enumerate(items):
        value = json.dumps({"timestamp": "t", "timestamp_unix": ts, "oid": oid, "lines": lines}).encode()
        rows.append((oid.encode(), value, "topic", 0, offset0 + k, None))
    spark.createDataFrame(rows, RAW_MESSAGE).write.mode("append").parquet(folder)


def topic_of_many_files(spark):
    """A data folder whose topic table is a folder of several files."""
    root = tempfile.mkdtemp(prefix="topic-")
    for k, (ts, status) in enumerate([(3600, "DELAYS"), (3700, "DELAYS"), (7300, "GOOD SERVICE")]):
        land(spark, os.path.join(root, "raw_messages.parquet"), [(ts, f"o{k}", [{"line": "1", "status": status}])], k)
    return root


def test_episodes_of_a_topic_of_many_files(spark):
    got = [tuple(r) for r in runs.stream_disruption_episodes(spark, topic_of_many_files(spark)).collect()]
    assert got == [("1", 3600, 5500, 2)]


def test_rain_counts_of_a_topic_of_many_files(spark):
    root = topic_of_many_files(spark)
    spark.createDataFrame([], WEATHER_OBS).write.parquet(os.path.join(root, "weather_obs.parquet"))
    assert [tuple(r) for r in runs.stream_rain_delay_counts(spark, root).collect()] == [(0, 3, 2)]


def test_source_reads_a_topic_of_many_files(spark):
    got = runs.stream_source(spark, topic_of_many_files(spark)).collect()
    assert sorted((r.key, r.offset) for r in got) == [("o0", 0), ("o1", 1), ("o2", 2)]


def test_windows_of_a_topic_of_many_files(spark):
    got = runs.stream_windowed_disruptions(spark, topic_of_many_files(spark)).collect()
    assert sorted(tuple(r) for r in got) == [("1", 3600, 2, 2, 0), ("1", 7200, 1, 0, 0)]

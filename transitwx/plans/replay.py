"""Rebuilds the processed table from landed documents alone, as after a lost store or a changed parser."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.operators.enrich import enrich
from transitwx.operators.tables import append_batch, by_day, latest_version, new_version, version_name, with_day
from transitwx.plans.ingest import REJECT
from transitwx.schemas import ENRICHED, WEATHER_OBS_FLAT
from transitwx.session import work_dir
from transitwx.sources.documents import distinct_parsed, parse_forecast_json, parse_status_xml
from transitwx.sources.tables import read_store, read_table


def _in_landing_order(parsed: DataFrame, name: str) -> DataFrame:
    """Accepted documents once each with ``name``, an id that sorts by path, then body."""
    return distinct_parsed(parsed, name).where("reason IS NULL").withColumn(name, F.struct("path", "body"))


def replayed_rows(status_docs: DataFrame, forecast_docs: DataFrame) -> DataFrame:
    """Enriched rows of all accepted documents; neither their order nor exact copies matter.

    Where several documents have one feed time, the first by path, then body, counts.
    """
    snapshots = _in_landing_order(parse_status_xml(status_docs, keep_body=True), "oid")
    readings = _in_landing_order(parse_forecast_json(forecast_docs, keep_body=True), "_id")
    return enrich(snapshots.select("oid", "timestamp", "timestamp_unix", "lines"), readings.select(*WEATHER_OBS_FLAT.fieldNames()))


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected documents once each, with the reason."""
    return distinct_parsed(parsed, "doc_id").where("reason IS NOT NULL").select(*REJECT.fieldNames())


@dataclass
class Replay:
    version: str
    path: str


def replay_landing(spark: SparkSession, status_docs: DataFrame, forecast_docs: DataFrame, base: str, rejects: str) -> Replay:
    """Writes the processed table anew as a version under ``base``, and rejected documents to ``rejects``.

    Readers take the latest finished version (``read_replayed``), so the old
    table stays in use until the replay has succeeded as a whole.
    """
    version = version_name()
    bad = rejected(parse_status_xml(status_docs)).unionByName(rejected(parse_forecast_json(forecast_docs)))
    append_batch(bad, rejects, version)
    return Replay(version, new_version(by_day(with_day(replayed_rows(status_docs, forecast_docs))), base, version, ("day",)))


def read_replayed(spark: SparkSession, base: str) -> DataFrame:
    """The processed table as the latest finished replay left it."""
    path = latest_version(spark, base, "version=")
    if path is None:
        raise FileNotFoundError(f"no replay has finished under {base}")
    return read_store(spark, path, ENRICHED)


def landing_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed table rebuilt from the landed status and forecast documents."""
    root = work_dir(spark, "landing-replay")
    base, rejects = os.path.join(root, "processed"), os.path.join(root, "rejects")
    replay_landing(spark, read_table(spark, data_dir, "status_xml"), read_table(spark, data_dir, "weather_json"), base, rejects)
    return read_replayed(spark, base)

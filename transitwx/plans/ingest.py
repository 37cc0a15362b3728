"""Ingest jobs: landed documents into the snapshot and observation stores.

Each job parses every landed document once inside the JVM, appends accepted
records whose id is not stored yet (so a rerun over the same files adds
nothing), and appends rejected documents with their reason to a rejects
store.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitwx.operators.tables import append_new, merge_new, new_version, read_or_empty, write_once
from transitwx.schemas import STATUS_SNAPSHOT, WEATHER_OBS, WEATHER_OBS_FLAT
from transitwx.session import work_dir
from transitwx.sources.documents import distinct_parsed, parse_forecast_json, parse_status_xml
from transitwx.sources.tables import read_table

INGESTED_SNAPSHOT = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("oid", T.StringType())]
    + [f for f in STATUS_SNAPSHOT.fields if f.name != "oid"]
)
INGESTED_OBSERVATION = T.StructType([T.StructField("path", T.StringType())] + list(WEATHER_OBS.fields))
REJECT = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("doc_id", T.StringType()), T.StructField("reason", T.StringType())]
)


@dataclass
class IngestReport:
    accepted: int
    rejected: int


def parsed_status(docs: DataFrame) -> DataFrame:
    """One row per distinct landed status document, parsed, with its ``oid`` and reason."""
    return distinct_parsed(parse_status_xml(docs), "oid")


def parsed_forecasts(docs: DataFrame) -> DataFrame:
    """One row per distinct landed forecast document, parsed, with its ``_id`` and reason."""
    return distinct_parsed(parse_forecast_json(docs), "_id")


def _ingest(spark: SparkSession, parsed: DataFrame, id_col: str, schema: T.StructType, store: str, rejects: str) -> IngestReport:
    parsed = parsed.persist()
    accepted = parsed.where(F.col("reason").isNull()).select(*schema.fieldNames())
    rejected = parsed.where(F.col("reason").isNotNull()).select("path", F.col(id_col).alias("doc_id"), "reason")
    # An id is 8 digits of landing time, then the document's digest: a document that lands again keeps its first id.
    n_ok = append_new(spark, accepted, store, [f"substring({id_col}, 9)"], schema)
    n_bad = append_new(spark, rejected, rejects, ["substring(doc_id, 9)"], REJECT)
    parsed.unpersist()
    return IngestReport(n_ok, n_bad)


def ingest_status_documents(spark: SparkSession, docs: DataFrame, store: str, rejects: str) -> IngestReport:
    """Appends new accepted snapshots to ``store`` and rejected documents to ``rejects``."""
    return _ingest(spark, parsed_status(docs), "oid", INGESTED_SNAPSHOT, store, rejects)


def ingest_forecast_documents(spark: SparkSession, docs: DataFrame, store: str, rejects: str) -> IngestReport:
    """Appends new accepted observations to ``store`` and rejected documents to ``rejects``."""
    return _ingest(spark, parsed_forecasts(docs), "_id", INGESTED_OBSERVATION, store, rejects)


def status_xml_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed status XML into a fresh snapshot store; returns the stored snapshots with their path."""
    root = work_dir(spark, "status-ingest")
    store, rejects = os.path.join(root, "snapshots"), os.path.join(root, "rejects")
    ingest_status_documents(spark, read_table(spark, data_dir, "status_xml"), store, rejects)
    return read_or_empty(spark, store, INGESTED_SNAPSHOT)


def weather_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed forecast JSON into a fresh observation store; returns the stored observations with their path."""
    root = work_dir(spark, "weather-ingest")
    store, rejects = os.path.join(root, "observations"), os.path.join(root, "rejects")
    ingest_forecast_documents(spark, read_table(spark, data_dir, "weather_json"), store, rejects)
    return read_or_empty(spark, store, INGESTED_OBSERVATION)


def ingest_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed documents that ingest must reject, counted by source and reason."""
    status = parsed_status(read_table(spark, data_dir, "status_xml")).select(F.lit("status").alias("source"), "reason")
    weather = parsed_forecasts(read_table(spark, data_dir, "weather_json")).select(F.lit("weather").alias("source"), "reason")
    return (
        status.unionByName(weather)
        .where(F.col("reason").isNotNull())
        .groupBy("source", "reason")
        .agg(F.count(F.lit(1)).alias("documents"))
    )


@dataclass
class MergeReport:
    path: str
    inserted: int
    skipped: int


def merge_snapshots(spark: SparkSession, store: DataFrame, docs: DataFrame, out_base: str, version: str) -> MergeReport:
    """Merges accepted snapshots of landed documents into the snapshot store as a new version.

    A snapshot is skipped when the store, or an ingested snapshot with a
    lower path, already holds the same feed time and equal line list.
    """
    accepted = parsed_status(docs).where(F.col("reason").isNull()).select("path", *STATUS_SNAPSHOT.fieldNames())
    return _merge(store.select(*STATUS_SNAPSHOT.fieldNames()), accepted, ["timestamp_unix", "lines"], out_base, version)


def _merge(store: DataFrame, accepted: DataFrame, keys: list[str], out_base: str, version: str) -> MergeReport:
    """Writes store plus chosen new rows as a version.

    Counts come from the observed write, or from the stored rows when an
    earlier call has written this version already.
    """
    seen, added = Observation("accepted"), Observation("inserted")
    counted = accepted.observe(seen, F.count(F.lit(1)).alias("n"))
    fresh, _ = merge_new(store, counted, keys, "path")
    fresh = fresh.observe(added, F.count(F.lit(1)).alias("n"))
    merged = store.unionByName(fresh.select(*store.columns))
    wrote = write_once(merged, os.path.join(out_base, f"version={version}"))
    path = new_version(merged, out_base, version)
    if wrote:
        inserted, found = int(added.get["n"]), int(seen.get["n"])
    else:
        inserted, found = store.sparkSession.read.parquet(path).count() - store.count(), accepted.count()
    return MergeReport(path, inserted, found - inserted)


def merge_observations(spark: SparkSession, store: DataFrame, docs: DataFrame, out_base: str, version: str) -> MergeReport:
    """Merges accepted observations into the observation store as a new version, skipping stored times."""
    cols = WEATHER_OBS_FLAT.fieldNames()
    accepted = parsed_forecasts(docs).where(F.col("reason").isNull()).select("path", *cols)
    return _merge(store.select(*cols), accepted, ["time"], out_base, version)


def status_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot store after merging newly ingested status documents."""
    base = work_dir(spark, "snapshot-merge")
    report = merge_snapshots(spark, read_table(spark, data_dir, "status_snapshots"), read_table(spark, data_dir, "status_xml"), base, "1")
    return spark.read.schema(STATUS_SNAPSHOT).parquet(report.path)


def weather_obs_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation store after merging newly ingested forecast documents."""
    base = work_dir(spark, "observation-merge")
    report = merge_observations(spark, read_table(spark, data_dir, "weather_obs"), read_table(spark, data_dir, "weather_json"), base, "1")
    return spark.read.schema(WEATHER_OBS_FLAT).parquet(report.path)



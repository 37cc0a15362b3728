"""Readers for stored tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from transitwx.schemas import TABLES
from transitwx.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Every row of a stored table, read with its declared schema.

    Parquet by default. The schema fixes column types and order, so a
    projection or filter applied later is pushed into the scan by Catalyst.
    """
    declared = schema or TABLES[name]
    return spark.read.schema(declared).parquet(table_path(data_dir, name))


def read_store(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Every row of a store written by this library (or a connector table).

    ``fmt`` and ``options`` select another source, such as a document-store
    connector, with the same declared schema.
    """
    reader = spark.read.format(fmt).schema(schema)
    if options:
        reader = reader.options(**options)
    df = reader.load(path)
    return df.select(*schema.fieldNames())


def status_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_snapshots")


def weather_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_obs")


def raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_messages")


def realtime_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "realtime_feeds")


def extract_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_cursor")

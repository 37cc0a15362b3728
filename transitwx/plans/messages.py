"""Jobs over the raw status topic as landed: parsing and record ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.functions.records import is_json_object, object_id, snapshot_from_json as parse
from transitwx.sources.tables import raw_messages


def snapshot_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's value parsed into typed snapshot columns."""
    msgs = raw_messages(spark, data_dir)
    return msgs.select("partition", "offset", parse("value").alias("s")).select(
        "partition", "offset", "s.oid", "s.timestamp", "s.timestamp_unix", "s.lines"
    )


def flatten_object_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each JSON-object message with its record id flattened to a string ``oid``."""
    msgs = raw_messages(spark, data_dir)
    return msgs.where(is_json_object(F.col("value").cast("string"))).select(
        "partition", "offset", object_id("value").alias("oid")
    )

"""Loads what was published to the status topic but never reached the processed table."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.functions.records import is_json_object
from transitwx.operators.enrich import enrich_snapshots
from transitwx.operators.tables import load_unique
from transitwx.operators.weather import earliest_per_bucket
from transitwx.schemas import ENRICHED
from transitwx.streaming.sources import first_messages


def backlog_rows(messages: DataFrame, loaded_until: dt.datetime, weather: DataFrame) -> DataFrame:
    """Enriched rows of the feed times whose first message came at ``loaded_until`` or later.

    Of all messages of a feed time, loaded ones included, only the first counts.
    So a later copy of a time that is loaded already adds nothing, and it does
    not matter in how many runs the backlog is loaded.
    """
    waiting = first_messages(messages).where(F.col("position.timestamp") >= F.lit(loaded_until))
    return enrich_snapshots(waiting.drop("position"), earliest_per_bucket(weather))


@dataclass
class CatchUp:
    inserted: int
    skipped: int
    unparseable: int


def catch_up(spark: SparkSession, messages: DataFrame, loaded_until: dt.datetime, weather: DataFrame, processed: str) -> CatchUp:
    """Inserts the backlog's rows into the ``processed`` table and counts the messages that are not JSON objects.

    Stored keys win, so a repeated or interrupted catch-up inserts nothing twice.
    """
    rows = backlog_rows(messages, loaded_until, weather).persist()
    load = load_unique(spark, rows, processed, ENRICHED)
    rows.unpersist()
    late = F.col("timestamp") >= F.lit(loaded_until)
    unparseable = messages.where(late & ~is_json_object(F.col("value").cast("string"))).count()
    return CatchUp(load.inserted, load.skipped, unparseable)

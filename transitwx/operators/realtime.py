"""Operators over decoded realtime feeds: route filter and entity views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target route kept from each feed: feed irt keeps route 1, feed ace route A.
FEED_TARGETS = {"irt": "1", "ace": "A"}

# Line group of the status feed that each realtime route belongs to.
ROUTE_LINE_GROUPS = {
    "1": "123", "2": "123", "3": "123",
    "4": "456", "5": "456", "5X": "456", "6": "456", "6X": "456",
    "GS": "S", "H": "S", "FS": "S",
    "A": "ACE", "C": "ACE", "E": "ACE",
}


def mapping(values: dict, key: Column) -> Column:
    """A literal lookup of ``key`` in ``values``; unknown keys give null."""
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in values.items() for x in kv]), key)


def decoded(feeds: DataFrame) -> DataFrame:
    """Fetches whose payload decoded completely with a header."""
    return feeds.where(F.col("reject").isNull())


def keep_entity(e: Column, target: Column) -> Column:
    """Trip updates of the target route, else vehicles of it, and every other entity.

    A trip update decides when an entity also carries a vehicle; a missing
    route id never equals the target.
    """
    return (
        F.when(e["trip_update"].isNotNull(), F.coalesce(e["trip_update"]["trip"]["route_id"] == target, F.lit(False)))
        .when(e["vehicle"].isNotNull(), F.coalesce(e["vehicle"]["trip"]["route_id"] == target, F.lit(False)))
        .otherwise(F.lit(True))
    )


def entity_kind(e: Column) -> Column:
    return F.when(e["trip_update"].isNotNull(), "trip").when(e["vehicle"].isNotNull(), "vehicle").otherwise("alert")


def deciding_route(e: Column) -> Column:
    return F.when(e["trip_update"].isNotNull(), e["trip_update"]["trip"]["route_id"]).when(
        e["vehicle"].isNotNull(), e["vehicle"]["trip"]["route_id"]
    )


def with_target(feeds: DataFrame, targets: dict = FEED_TARGETS) -> DataFrame:
    """Decoded fetches of feeds that have a target route, with ``route``."""
    return decoded(feeds).withColumn("route", mapping(targets, F.col("feed"))).where(F.col("route").isNotNull())


def filtered_entities(feeds: DataFrame, targets: dict = FEED_TARGETS) -> DataFrame:
    """Fetches with ``kept``: their entities that pass the route filter, in payload order."""
    t = with_target(feeds, targets)
    return t.withColumn("kept", F.filter("entities", lambda e: keep_entity(e, F.col("route"))))


def entities(feeds: DataFrame) -> DataFrame:
    """One row per entity of every decoded fetch (repeated fetches included)."""
    return decoded(feeds).select(
        "fetch_id", "feed", "fetched_at", "header_timestamp", F.explode("entities").alias("e")
    )

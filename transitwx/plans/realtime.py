"""Jobs over realtime train feeds: ingest, route filter, trip counts, positions, alerts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitwx.functions.times import time_bucket
from transitwx.operators import realtime as rt
from transitwx.operators.tables import append_new, read_or_empty
from transitwx.plans.enrichment import enriched_rows, enriched_statuses
from transitwx.session import work_dir
from transitwx.sources.gtfs_realtime import decode_feeds
from transitwx.sources.tables import read_table

TRIP_REF = T.StructType([T.StructField("routeId", T.StringType()), T.StructField("tripId", T.StringType())])
MESSAGE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("tripUpdate", T.StructType([T.StructField("trip", TRIP_REF)])),
        T.StructField("vehicle", T.StructType([T.StructField("trip", TRIP_REF)])),
        T.StructField("alert", T.StructType([T.StructField("text", T.StringType())])),
    ]
)
REALTIME_SNAPSHOT = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("messages", T.ArrayType(MESSAGE)),
    ]
)
REALTIME_REJECT = T.StructType(
    [T.StructField("fetch_id", T.LongType()), T.StructField("feed", T.StringType()), T.StructField("reason", T.StringType())]
)


def decoded_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_feeds(read_table(spark, data_dir, "realtime_feeds"))


def _ref(trip):
    return F.when(trip.isNotNull(), F.struct(trip["route_id"].alias("routeId"), trip["trip_id"].alias("tripId")))


def realtime_snapshots(feeds: DataFrame) -> DataFrame:
    """One realtime snapshot per decoded fetch of a targeted feed, entities filtered to its route."""
    f = rt.filtered_entities(feeds)
    messages = F.transform(
        "kept",
        lambda e: F.struct(
            e["id"].alias("id"),
            F.when(e["trip_update"].isNotNull(), F.struct(_ref(e["trip_update"]["trip"]).alias("trip"))).alias("tripUpdate"),
            F.when(e["vehicle"].isNotNull(), F.struct(_ref(e["vehicle"]["trip"]).alias("trip"))).alias("vehicle"),
            F.when(e["alert"].isNotNull(), F.struct(e["alert"]["text"].alias("text"))).alias("alert"),
        ),
    )
    return f.select(
        "fetch_id", F.col("header_timestamp").alias("timestamp"), F.col("feed").alias("line"), "route", messages.alias("messages")
    )


def ingest_realtime(spark: SparkSession, feeds: DataFrame, table: str, rejects: str) -> tuple[int, int]:
    """Appends new realtime snapshots to ``table`` and undecodable fetches to ``rejects``."""
    decoded = decode_feeds(feeds).persist()
    snaps = realtime_snapshots(decoded)
    bad = decoded.where(F.col("reject").isNotNull()).select("fetch_id", "feed", F.col("reject").alias("reason"))
    n_ok = append_new(spark, snaps, table, ["fetch_id"], REALTIME_SNAPSHOT)
    n_bad = append_new(spark, bad, rejects, ["fetch_id"], REALTIME_REJECT)
    decoded.unpersist()
    return n_ok, n_bad


def realtime_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realtime payloads decoded into a fresh realtime table; returns its rows."""
    root = work_dir(spark, "realtime-ingest")
    table, rejects = os.path.join(root, "realtime"), os.path.join(root, "rejects")
    ingest_realtime(spark, read_table(spark, data_dir, "realtime_feeds"), table, rejects)
    return read_or_empty(spark, table, REALTIME_SNAPSHOT)


def realtime_route_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept entity: position in the payload, id, kind and deciding route."""
    f = rt.filtered_entities(decoded_feeds(spark, data_dir))
    kept = f.select("fetch_id", F.explode("kept").alias("e"))
    return kept.select(
        "fetch_id",
        F.col("e.position").alias("position"),
        F.col("e.id").alias("entity_id"),
        rt.entity_kind(F.col("e")).alias("kind"),
        rt.deciding_route(F.col("e")).alias("route_id"),
    )


def trip_sightings(feeds: DataFrame) -> DataFrame:
    """Trip ids reported by trip updates and by vehicle positions, one row per report."""
    ents = rt.entities(feeds)
    trips = ents.where(F.col("e.trip_update").isNotNull()).select(
        "fetch_id", "feed", "header_timestamp", F.lit("trip").alias("kind"),
        F.col("e.trip_update.trip.route_id").alias("route_id"), F.col("e.trip_update.trip.trip_id").alias("trip_id"),
    )
    vehicles = ents.where(F.col("e.vehicle").isNotNull()).select(
        "fetch_id", "feed", "header_timestamp", F.lit("vehicle").alias("kind"),
        F.col("e.vehicle.trip.route_id").alias("route_id"), F.col("e.vehicle.trip.trip_id").alias("trip_id"),
    )
    return trips.unionByName(vehicles)


def realtime_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, route and hour: distinct trips of trip updates and of vehicle positions."""
    s = trip_sightings(decoded_feeds(spark, data_dir)).where(F.col("trip_id").isNotNull())
    return s.groupBy("feed", "route_id", time_bucket("header_timestamp", 3600).alias("hour_start")).agg(
        F.count_distinct(F.when(F.col("kind") == "trip", F.col("trip_id"))).alias("trips"),
        F.count_distinct(F.when(F.col("kind") == "vehicle", F.col("trip_id"))).alias("vehicles"),
    )


def realtime_latest_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reported position of each trip's vehicle (by vehicle time, then fetch time, then fetch id)."""
    ents = rt.entities(decoded_feeds(spark, data_dir)).where(
        F.col("e.vehicle").isNotNull() & F.col("e.vehicle.trip.trip_id").isNotNull()
    )
    v = ents.select(
        F.col("e.vehicle.trip.start_date").alias("start_date"),
        F.col("e.vehicle.trip.trip_id").alias("trip_id"),
        F.struct(
            F.col("e.vehicle.timestamp").isNotNull().alias("_has_ts"),
            F.col("e.vehicle.timestamp").alias("_ts"),
            F.col("fetched_at").alias("_fetched"),
            F.col("fetch_id").alias("_fid"),
        ).alias("_rank"),
        F.struct(
            F.col("e.vehicle.trip.route_id").alias("route_id"),
            F.col("e.vehicle.stop_id").alias("stop_id"),
            F.col("e.vehicle.current_stop_sequence").alias("current_stop_sequence"),
            F.col("e.vehicle.current_status").alias("current_status"),
            F.col("e.vehicle.timestamp").alias("vehicle_timestamp"),
            F.col("fetch_id").alias("fetch_id"),
        ).alias("_pos"),
    )
    best = v.groupBy("start_date", "trip_id").agg(F.max_by("_pos", "_rank").alias("p"))
    return best.select("start_date", "trip_id", "p.*")


def realtime_alert_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alert texts per feed: alerts, fetches holding them, first and last header times."""
    ents = rt.entities(decoded_feeds(spark, data_dir)).where(F.col("e.alert").isNotNull())
    return ents.groupBy("feed", F.col("e.alert.text").alias("text")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("fetch_id").alias("fetches"),
        F.min("header_timestamp").alias("first_seen"),
        F.max("header_timestamp").alias("last_seen"),
    )


def realtime_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches collapsed by feed and identical payload (SHA-256), keeping the lowest fetch id."""
    d = rt.decoded(decoded_feeds(spark, data_dir))
    return d.groupBy("feed", "payload_digest").agg(
        F.min_by(F.struct("fetch_id", "header_timestamp"), "fetch_id").alias("first"),
        F.count(F.lit(1)).alias("copies"),
    ).select(F.col("first.fetch_id").alias("fetch_id"), "feed", F.col("first.header_timestamp").alias("header_timestamp"), "copies")


def realtime_stop_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per predicted stop arrival of every trip update."""
    ents = rt.entities(decoded_feeds(spark, data_dir)).where(F.col("e.trip_update").isNotNull())
    stops = ents.select(
        "fetch_id", "feed", "e.position", F.col("e.trip_update.trip").alias("trip"),
        F.posexplode("e.trip_update.stop_time_updates").alias("stop_index", "s"),
    )
    return stops.select(
        "fetch_id",
        "position",
        F.col("stop_index").cast("int").alias("stop_index"),
        "feed",
        F.col("trip.route_id").alias("route_id"),
        F.col("trip.trip_id").alias("trip_id"),
        F.col("trip.start_date").alias("start_date"),
        F.col("s.stop_id").alias("stop_id"),
        F.col("s.arrival_time").alias("arrival_time"),
    )


def predicted_arrivals(feeds: DataFrame) -> DataFrame:
    """Predicted arrivals with all their ids, and the fetch that predicted them."""
    ents = rt.entities(feeds).where(F.col("e.trip_update").isNotNull())
    trip = F.col("e.trip_update.trip")
    stops = ents.select(
        "fetch_id", "fetched_at", trip["route_id"].alias("route_id"), trip["trip_id"].alias("trip_id"),
        trip["start_date"].alias("start_date"), F.explode("e.trip_update.stop_time_updates").alias("s"),
    )
    stops = stops.select("fetch_id", "fetched_at", "route_id", "trip_id", "start_date", F.col("s.stop_id").alias("stop_id"), F.col("s.arrival_time").alias("arrival_time"))
    return stops.dropna(subset=["route_id", "trip_id", "stop_id", "arrival_time"])


def headways(arrivals: DataFrame, delay_hours: DataFrame) -> DataFrame:
    """Per route and stop, the distribution of seconds between one trip's predicted arrival and the next.

    ``arrivals`` is as ``predicted_arrivals`` gives it; a trip counts once at a
    stop, as the last fetch that lists it there predicts. ``delay_hours``
    (hour_start, line) holds the hours in which a line group had delays; gaps
    that begin in them are also averaged by themselves.
    """
    trip = ["trip_id", "start_date"]
    place = ["fetch_id", "fetched_at", "route_id", "stop_id"]
    # Dealt by fetch and stop once, for both the aggregation and the window; a group is one fetch's trips at a stop.
    once = arrivals.repartition(*place).groupBy(*place, *trip).agg(F.min("arrival_time").alias("arrival"))
    following = F.lead("arrival").over(Window.partitionBy(*place).orderBy("arrival", "trip_id", F.col("start_date").asc_nulls_first()))
    gaps = once.withColumn("gap", (following - F.col("arrival")).cast("long"))
    last = gaps.groupBy("route_id", "stop_id", *trip).agg(
        F.max_by(F.struct("arrival", "gap"), F.struct("fetched_at", "fetch_id")).alias("last")
    )
    last = last.where("last.gap IS NOT NULL").select(
        "route_id", "stop_id", "last.gap", time_bucket("last.arrival", 3600).alias("hour_start"),
        rt.mapping(rt.ROUTE_LINE_GROUPS, F.col("route_id")).alias("line"),
    )
    marked = last.join(delay_hours.select("hour_start", "line", F.lit(True).alias("delays")), ["hour_start", "line"], "left")
    in_delays = F.when(F.col("delays"), F.col("gap"))
    return marked.groupBy("route_id", "stop_id").agg(
        F.count("gap").alias("gaps"),
        F.avg("gap").alias("mean_gap"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap)").cast("long").alias("median_gap"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY gap)").cast("long").alias("p90_gap"),
        F.max("gap").alias("max_gap"),
        F.count(in_delays).alias("delay_gaps"),
        F.avg(in_delays).alias("delay_mean_gap"),
    )


def realtime_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between predicted trains at every stop, overall and in hours with reported delays."""
    delayed = enriched_statuses(spark, data_dir).where("delay = 1")
    hours = delayed.select(time_bucket("timestamp_unix_mta", 3600).alias("hour_start"), "line").distinct()
    polls = decode_feeds(read_table(spark, data_dir, "realtime_polls"))
    return headways(predicted_arrivals(polls), hours)


def realtime_status_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and line group: realtime trip counts beside status-feed rows and delays."""
    s = trip_sightings(decoded_feeds(spark, data_dir)).where((F.col("kind") == "trip") & F.col("trip_id").isNotNull())
    trips = (
        s.withColumn("line", rt.mapping(rt.ROUTE_LINE_GROUPS, F.col("route_id")))
        .where(F.col("line").isNotNull())
        .groupBy(time_bucket("header_timestamp", 3600).alias("hour_start"), "line")
        .agg(F.count_distinct("trip_id").alias("trips"))
    )
    status = enriched_statuses(spark, data_dir).groupBy(
        time_bucket("timestamp_unix_mta", 3600).alias("hour_start"), "line"
    ).agg(F.count(F.lit(1)).alias("status_rows"), F.sum("delay").cast("long").alias("delay_rows"))
    t = trips.select(F.col("hour_start").alias("_h"), F.col("line").alias("_l"), "trips")
    cond = t["_h"].eqNullSafe(status["hour_start"]) & t["_l"].eqNullSafe(status["line"])
    j = status.join(t, cond, "full")
    return j.select(
        F.coalesce("hour_start", "_h").alias("hour_start"),
        F.coalesce("line", "_l").alias("line"),
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        F.coalesce("status_rows", F.lit(0)).cast("long").alias("status_rows"),
        F.coalesce("delay_rows", F.lit(0)).cast("long").alias("delay_rows"),
    )

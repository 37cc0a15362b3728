"""Per-line history over the enriched rows: transitions, changes, episodes, availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitwx.functions import flags
from transitwx.functions.times import epoch_to_local, local_date
from transitwx.operators.series import fill_forward, with_neighbors
from transitwx.plans.enrichment import enriched_causes, enriched_rows

HOLD_SECONDS = 900


def timed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows with a feed time, without delay texts: one per (line, time)."""
    return enriched_causes(spark, data_dir).where(F.col("timestamp_unix_mta").isNotNull())


def status_transitions(rows: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive times of each line."""
    nb = with_neighbors(rows, ["line"], "timestamp_unix_mta", ["status"])
    moved = nb.where(F.col("prev_timestamp_unix_mta").isNotNull() & ~F.col("prev_status").eqNullSafe(F.col("status")))
    return moved.groupBy("line", F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def line_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each line moves from one status to another between consecutive snapshot times."""
    return status_transitions(timed_rows(spark, data_dir))


def change_feed(rows: DataFrame) -> DataFrame:
    """A line's row when it is the line's first or its status or delay text changed."""
    nb = with_neighbors(rows, ["line"], "timestamp_unix_mta", ["status", "delay_text"])
    first = F.col("prev_timestamp_unix_mta").isNull()
    changed = ~F.col("prev_status").eqNullSafe(F.col("status")) | ~F.col("prev_delay_text").eqNullSafe(
        F.col("delay_text")
    )
    return nb.where(first | changed).select(
        "line",
        "timestamp_unix_mta",
        "status",
        "delay_text",
        F.when(~first, F.col("prev_status")).alias("previous_status"),
    )


def status_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change feed of line statuses: rows whose status or delay text differs from the line's previous row."""
    return change_feed(enriched_rows(spark, data_dir).where(F.col("timestamp_unix_mta").isNotNull()))


def disruption_episodes(rows: DataFrame) -> DataFrame:
    """Maximal runs of consecutive disrupted rows per line, with end, length and causes.

    A run starts at a disrupted row whose previous row is not disrupted; each
    disrupted row is assigned the latest start at or before it, then runs
    are aggregated. ``episode_end`` is the time of the row after the run.
    """
    d = rows.withColumn("_dis", flags.is_disrupted("status"))
    nb = with_neighbors(d, ["line"], "timestamp_unix_mta", ["_dis"])
    starts = nb.withColumn(
        "_start",
        F.when(
            F.col("_dis") & (F.col("prev_timestamp_unix_mta").isNull() | ~F.coalesce(F.col("prev__dis"), F.lit(False))),
            F.col("timestamp_unix_mta"),
        ),
    )
    assigned = fill_forward(starts, ["line"], "timestamp_unix_mta", "_start", "episode_start").where(F.col("_dis"))
    return assigned.groupBy("line", "episode_start").agg(
        F.max_by("next_timestamp_unix_mta", "timestamp_unix_mta").alias("episode_end"),
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("delay").cast("long").alias("delay_snapshots"),
        F.max("signal_problem").alias("signal"),
        F.max("nypd_related").alias("nypd"),
        F.max("sick_passenger").alias("sick"),
    )


def line_disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's consecutive disrupted snapshots grouped into episodes."""
    return disruption_episodes(timed_rows(spark, data_dir))


def availability(rows: DataFrame, hold: int = HOLD_SECONDS) -> DataFrame:
    """Per line and New York day, the time-weighted share of observed time with good service.

    A row holds until the next row of its line, at most ``hold`` seconds.
    """
    nb = with_neighbors(rows, ["line"], "timestamp_unix_mta", [])
    held = F.coalesce(F.least(F.col("next_timestamp_unix_mta") - F.col("timestamp_unix_mta"), F.lit(hold)), F.lit(hold))
    good = F.col("status") == F.lit(flags.GOOD_SERVICE_STATUS)
    per = nb.select("line", local_date("timestamp_unix_mta").alias("date"), held.cast("long").alias("_held"), good.alias("_good"))
    agg = per.groupBy("line", "date").agg(
        F.sum("_held").cast("long").alias("observed_seconds"),
        F.sum(F.when(F.col("_good"), F.col("_held")).otherwise(0)).cast("long").alias("good_seconds"),
    )
    return agg.withColumn("availability", F.col("good_seconds") / F.col("observed_seconds"))


def daily_line_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and New York day, the share of observed time with good service."""
    return availability(timed_rows(spark, data_dir))


def disrupted_time(rows: DataFrame, hold: int = HOLD_SECONDS) -> DataFrame:
    """Per line and New York month: observed and disrupted seconds, and disrupted seconds by cause.

    Time is weighted as in ``availability``: a row holds until the line's
    next row, at most ``hold`` seconds. Causes may overlap.
    """
    nb = with_neighbors(rows, ["line"], "timestamp_unix_mta", [])
    held = F.coalesce(F.least(F.col("next_timestamp_unix_mta") - F.col("timestamp_unix_mta"), F.lit(hold)), F.lit(hold))
    dis = flags.is_disrupted("status")
    month = F.date_format(epoch_to_local("timestamp_unix_mta"), "yyyy-MM")
    per = nb.select("line", month.alias("month"), held.alias("_held"), dis.alias("_dis"), "signal_problem", "nypd_related", "sick_passenger")

    def seconds(cond):
        return F.sum(F.when(cond, F.col("_held")).otherwise(0)).cast("long")

    return per.groupBy("line", "month").agg(
        F.sum("_held").cast("long").alias("observed_seconds"),
        seconds(F.col("_dis")).alias("disrupted_seconds"),
        seconds(F.col("_dis") & (F.col("signal_problem") == 1)).alias("signal_seconds"),
        seconds(F.col("_dis") & (F.col("nypd_related") == 1)).alias("nypd_seconds"),
        seconds(F.col("_dis") & (F.col("sick_passenger") == 1)).alias("sick_seconds"),
    )


def disrupted_time_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and month, how long the line was disrupted, and for how much of it each cause was named."""
    return disrupted_time(timed_rows(spark, data_dir))

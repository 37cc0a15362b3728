"""Time joins between snapshots and weather readings.

``bucket_join`` is the equi-join on the two-minute bucket. The as-of joins
pair each left time with the nearest right time in one direction. Spark has
no as-of join, so they are built from a union of both sides and a running
``last`` over time. The window is partitioned by time slice (a day by
default) so no task holds more than one slice; a left row whose slice has
no candidate takes one from a small per-slice table carried across slices.
No nested loop and no window over a whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 86400


def bucket_join(line_rows: DataFrame, weather: DataFrame, key: str = "rounded_timestamp") -> DataFrame:
    """Left equi-join on the bucket; several readings multiply rows, none gives nulls."""
    return line_rows.join(weather, key, "left")


def _reduce_right(right: DataFrame, time_col: str, tiebreak: str, payload: list[str]) -> DataFrame:
    """One right row per time, the lowest ``tiebreak``, packed as ``_m``."""
    best = F.min(F.struct(F.col(tiebreak), *[F.col(c) for c in payload])).alias("_w")
    return (
        right.where(F.col(time_col).isNotNull())
        .groupBy(F.col(time_col).alias("_t"))
        .agg(best)
        .select("_t", F.struct(F.col("_t").alias(time_col), "_w.*").alias("_m"))
    )


def _asof(
    left: DataFrame,
    left_time: str,
    right: DataFrame,
    right_time: str,
    tiebreak: str,
    payload: list[str],
    forward: bool,
    inclusive: bool,
    slice_seconds: int,
) -> DataFrame:
    """Left rows with ``_m``, the matched right row as a struct (or null)."""
    r = _reduce_right(right, right_time, tiebreak, payload)
    m_type = r.schema["_m"].dataType
    null_m = F.lit(None).cast(m_type)

    def slice_of(c: str) -> Column:
        return F.floor(F.col(c) / slice_seconds).cast("long")

    lrows = left.withColumn("_t", F.col(left_time).cast("long")).withColumn("_side", F.lit(0)).withColumn("_m", null_m)
    rrows = r.withColumn("_side", F.lit(1))
    # Left rows without a time match nothing; a hash spreads them over many
    # window partitions so that many of them never meet in one task.
    spread = F.when(F.col("_t").isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(1024))).otherwise(
        F.lit(0)
    )
    both = (
        lrows.unionByName(rrows, allowMissingColumns=True)
        .withColumn("_slice", slice_of("_t"))
        .withColumn("_spread", spread)
    )

    # Right rows come before left rows at an equal time when equal counts.
    right_first = inclusive
    side_order = F.col("_side").desc() if right_first else F.col("_side").asc()
    time_order = F.col("_t").desc() if forward else F.col("_t").asc()
    w = Window.partitionBy("_slice", "_spread").orderBy(time_order, side_order).rowsBetween(Window.unboundedPreceding, 0)
    scanned = both.withColumn("_found", F.last("_m", ignorenulls=True).over(w)).where(F.col("_side") == 0)

    # Carry: per slice the right row nearest to the slice edge a left row
    # would look past (earliest for forward, latest for backward), then for
    # each slice the nearest such row in a later (or earlier) slice.
    edge = F.min("_m") if forward else F.max("_m")
    per_slice = r.groupBy(slice_of("_t").alias("_slice")).agg(edge.alias("_edge"))
    slices = (
        scanned.where(F.col("_slice").isNotNull())
        .select("_slice")
        .distinct()
        .withColumn("_edge", F.lit(None).cast(m_type))
        .withColumn("_own", F.lit(1))
    )
    ladder = slices.unionByName(per_slice.withColumn("_own", F.lit(0)))
    order = F.col("_slice").desc() if forward else F.col("_slice").asc()
    lw = Window.orderBy(order, F.col("_own").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        ladder.withColumn("_carry", F.last("_edge", ignorenulls=True).over(lw))
        .where(F.col("_own") == 1)
        .select("_slice", "_carry")
    )
    found = F.when(F.col("_t").isNotNull(), F.coalesce(F.col("_found"), F.col("_carry")))
    return (
        scanned.join(carry, "_slice", "left")
        .withColumn("_m", found)
        .drop("_found", "_carry", "_slice", "_spread", "_side", "_t")
    )


def asof_forward(
    left: DataFrame,
    left_time: str,
    right: DataFrame,
    right_time: str = "time",
    tiebreak: str = "_id",
    payload: list[str] | None = None,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Each left row with the right row of the smallest time strictly after its time.

    Ties on time go to the lowest ``tiebreak``; equal is not after; a null
    left time or no later row gives nulls. Right columns are appended with
    their own names (``right_time``, ``tiebreak`` and ``payload``).
    """
    payload = payload if payload is not None else [c for c in right.columns if c not in (right_time, tiebreak)]
    out = _asof(left, left_time, right, right_time, tiebreak, payload, True, False, slice_seconds)
    return out.select(*left.columns, *[F.col("_m")[c].alias(c) for c in [right_time, tiebreak, *payload]])


def asof_backward(
    left: DataFrame,
    left_time: str,
    right: DataFrame,
    right_time: str = "time",
    tiebreak: str = "_id",
    payload: list[str] | None = None,
    inclusive: bool = True,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Each left row with the right row of the greatest time at or before its time.

    With ``inclusive=False`` the right time must be strictly before. Ties go
    to the lowest ``tiebreak``; a null left time or no such row gives nulls.
    """
    payload = payload if payload is not None else [c for c in right.columns if c not in (right_time, tiebreak)]
    out = _asof(left, left_time, right, right_time, tiebreak, payload, False, inclusive, slice_seconds)
    return out.select(*left.columns, *[F.col("_m")[c].alias(c) for c in [right_time, tiebreak, *payload]])


def asof_nearest(
    left: DataFrame,
    left_time: str,
    right: DataFrame,
    right_time: str = "time",
    tiebreak: str = "_id",
    payload: list[str] | None = None,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Each left row with the right row closest in time; the earlier wins a tie.

    Among rows at the chosen time the lowest ``tiebreak`` wins. Adds
    ``gap_seconds`` = right time minus left time.
    """
    payload = payload if payload is not None else [c for c in right.columns if c not in (right_time, tiebreak)]
    ahead = _asof(left, left_time, right, right_time, tiebreak, payload, True, True, slice_seconds)
    ahead = ahead.withColumnRenamed("_m", "_ahead")
    both = _asof(ahead, left_time, right, right_time, tiebreak, payload, False, False, slice_seconds)
    t = F.col(left_time)
    gap_ahead = F.col("_ahead")[right_time] - t
    gap_behind = t - F.col("_m")[right_time]
    pick: Column = (
        F.when(F.col("_m").isNull(), F.col("_ahead"))
        .when(F.col("_ahead").isNull(), F.col("_m"))
        .when(gap_behind <= gap_ahead, F.col("_m"))
        .otherwise(F.col("_ahead"))
    )
    chosen = both.withColumn("_pick", pick)
    return chosen.select(
        *left.columns,
        *[F.col("_pick")[c].alias(c) for c in [right_time, tiebreak, *payload]],
        (F.col("_pick")[right_time] - t).alias("gap_seconds"),
    )

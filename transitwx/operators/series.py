"""Ordered-series operators: neighbours, running values and gaps per key.

A window ordered by time over a whole key (one subway line, or the whole
feed) would put that key's entire history in one task. These operators
partition the window by key *and* time slice (a day by default), then carry
the value across slice edges from a per-slice summary that holds one row per
key and slice. The summary grows with the time span, not with the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 86400


def _slice(c: str, width: int) -> Column:
    return F.floor(F.col(c) / F.lit(width)).cast("long")


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` plus ``_slice``, null-safe on the keys."""
    renamed = right
    for i, k in enumerate(keys):
        renamed = renamed.withColumnRenamed(k, f"_rk{i}")
    renamed = renamed.withColumnRenamed("_slice", "_rslice")
    cond = [left["_slice"] == renamed["_rslice"]] + [
        left[k].eqNullSafe(renamed[f"_rk{i}"]) for i, k in enumerate(keys)
    ]
    joined = left.join(renamed, reduce(lambda a, b: a & b, cond), "left")
    return joined.drop("_rslice", *[f"_rk{i}" for i in range(len(keys))])


def with_neighbors(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    cols: list[str] | None = None,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Adds ``prev_<c>`` and ``next_<c>`` for ``time_col`` and each of ``cols``.

    They are the values of the previous and next row of the same ``keys``
    ordered by ``time_col``; null for the first and last row. Times must be
    non-null and unique within a key.
    """
    cols = list(cols or [])
    carried = [time_col, *cols]
    d = df.withColumn("_slice", _slice(time_col, slice_seconds))
    w = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    for c in carried:
        d = d.withColumn(f"_p_{c}", F.lag(c).over(w)).withColumn(f"_n_{c}", F.lead(c).over(w))

    # Edges come from the windowed rows (first or last of their slice), so
    # both branches read the one shuffle that feeds the window.
    packed = F.struct(*[F.col(c) for c in carried])
    edge_rows = d.where(F.col(f"_p_{time_col}").isNull() | F.col(f"_n_{time_col}").isNull())
    edges = edge_rows.groupBy(*keys, "_slice").agg(F.min(packed).alias("_first"), F.max(packed).alias("_last"))
    ew = Window.partitionBy(*keys).orderBy("_slice")
    edges = edges.select(
        *keys,
        "_slice",
        F.lag("_last").over(ew).alias("_prev_last"),
        F.lead("_first").over(ew).alias("_next_first"),
    )
    d = _join_on_keys(d, edges, keys)
    first_in_slice = F.col(f"_p_{time_col}").isNull()
    last_in_slice = F.col(f"_n_{time_col}").isNull()
    out = d
    for c in carried:
        out = out.withColumn(
            f"prev_{c}", F.when(first_in_slice, F.col("_prev_last")[c]).otherwise(F.col(f"_p_{c}"))
        ).withColumn(f"next_{c}", F.when(last_in_slice, F.col("_next_first")[c]).otherwise(F.col(f"_n_{c}")))
    drop = ["_slice", "_prev_last", "_next_first"] + [f"_p_{c}" for c in carried] + [f"_n_{c}" for c in carried]
    return out.drop(*drop)


def fill_forward(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    slice_size: int = SLICE_SECONDS,
) -> DataFrame:
    """Adds ``out_col``: the last non-null ``value_col`` at or before each row within ``keys``."""
    d = df.withColumn("_slice", _slice(order_col, slice_size))
    w = Window.partitionBy(*keys, "_slice").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in", F.last(value_col, ignorenulls=True).over(w))
    per = d.where(F.col(value_col).isNotNull()).groupBy(*keys, "_slice").agg(
        F.max_by(value_col, order_col).alias("_slast")
    )
    # Every slice of the left side needs a row in the ladder, with or without a value.
    own = d.select(*keys, "_slice").distinct().withColumn("_slast", F.lit(None).cast(per.schema["_slast"].dataType))
    ladder = own.withColumn("_own", F.lit(1)).unionByName(per.withColumn("_own", F.lit(0)))
    # At an equal slice the row's own entry comes first, so only earlier slices count.
    pw = Window.partitionBy(*keys).orderBy(F.col("_slice").asc(), F.col("_own").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = (
        ladder.withColumn("_before", F.last("_slast", ignorenulls=True).over(pw))
        .where(F.col("_own") == 1)
        .select(*keys, "_slice", "_before")
    )
    d = _join_on_keys(d, carry, keys)
    return d.withColumn(out_col, F.coalesce(F.col("_in"), F.col("_before"))).drop("_slice", "_in", "_before")


def running_max_before(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    slice_size: int = 100_000,
) -> DataFrame:
    """Adds ``out_col``: the greatest non-null ``value_col`` among rows with a lower ``order_col``."""
    d = df.withColumn("_slice", _slice(order_col, slice_size))
    w = Window.partitionBy(*keys, "_slice").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in", F.max(value_col).over(w))
    per = d.groupBy(*keys, "_slice").agg(F.max(value_col).alias("_smax"))
    pw = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(*keys, "_slice", F.max("_smax").over(pw).alias("_before"))
    d = _join_on_keys(d, per, keys)
    return d.withColumn(out_col, F.greatest(F.col("_in"), F.col("_before"))).drop("_slice", "_in", "_before")


def gaps(df: DataFrame, time_col: str, threshold: int, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Consecutive distinct non-null times more than ``threshold`` apart."""
    times = df.where(F.col(time_col).isNotNull()).select(F.col(time_col).alias("_t")).distinct()
    nb = with_neighbors(times, [], "_t", [], slice_seconds)
    return nb.where(F.col("next__t") - F.col("_t") > threshold).select(
        F.col("_t").alias("gap_start"),
        F.col("next__t").alias("gap_end"),
        (F.col("next__t") - F.col("_t")).alias("gap_seconds"),
    )

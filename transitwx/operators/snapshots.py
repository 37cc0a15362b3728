"""Snapshot operators: one snapshot per feed time, and one row per line entry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitwx.functions.times import time_bucket


def dedup_snapshots(snapshots: DataFrame, key: str = "timestamp_unix", order: str = "oid") -> DataFrame:
    """One snapshot per ``key`` (null is one value): the one with the lowest ``order``.

    An aggregation rather than a window: the partial aggregate runs before the
    shuffle, so a feed time repeated by a third of all polls (a frozen feed)
    reaches the exchange as one row per map task, never as one huge group.
    """
    others = [c for c in snapshots.columns if c not in (key, order)]
    best = F.min_by(F.struct(order, *others), F.col(order)).alias("_best")
    return snapshots.groupBy(key).agg(best).select(
        *[F.col(f"_best.{c}").alias(c) if c != key else F.col(key) for c in snapshots.columns]
    )


def first_entry_per_line(lines) -> Column:
    """The lines list keeping only the first entry of each line name (null is a name)."""
    arr = F.col(lines) if isinstance(lines, str) else lines
    return F.filter(
        arr,
        lambda x, i: ~F.exists(F.slice(arr, 1, i), lambda y: y["line"].eqNullSafe(x["line"])),
    )


def explode_lines(snapshots: DataFrame, lines: str = "lines", keep: list[str] | None = None, with_position: bool = True) -> DataFrame:
    """One row per entry of each snapshot's lines list, entry fields as columns.

    ``position`` is the entry's 0-based index. Null or empty lists give no rows
    (the inner form of the generator); repeated entries stay.
    """
    keep = keep if keep is not None else [c for c in snapshots.columns if c != lines]
    if with_position:
        return snapshots.select(*keep, F.posexplode(lines).alias("position", "_entry")).select(
            *keep, F.col("position").cast("int").alias("position"), "_entry.*"
        )
    return snapshots.select(*keep, F.inline(lines))


def with_bucket(df: DataFrame, time_col: str, width: int = 120, name: str = "rounded_timestamp") -> DataFrame:
    """Adds the join bucket of a time column."""
    return df.withColumn(name, time_bucket(time_col, width))


def store_by_time(snapshots: DataFrame, table: str, path: str, buckets: int) -> None:
    """Stores snapshots as the catalog table ``table`` under ``path``, bucketed and sorted by feed time.

    All snapshots of a feed time then lie in one bucket, so ``dedup_snapshots``
    over the table shuffles nothing. Choose the number of buckets so that one
    fits in a task, 128 to 256 MB. A table that exists already is an error.
    """
    dealt = snapshots.repartition(buckets, "timestamp_unix")
    dealt.write.bucketBy(buckets, "timestamp_unix").sortBy("timestamp_unix").option("path", path).saveAsTable(table)

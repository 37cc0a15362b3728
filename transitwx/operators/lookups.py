"""Range, point and top-1 lookups on a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def after(df: DataFrame, field: str, value) -> DataFrame:
    """Rows whose ``field`` is strictly greater than ``value``; nulls never qualify.

    A literal comparison, so Catalyst pushes it into the Parquet scan.
    """
    return df.where(F.col(field) > F.lit(value))


def point_lookup(df: DataFrame, field: str, value, order: str) -> DataFrame:
    """At most one row whose ``field`` equals ``value`` (null matches null), lowest ``order``.

    The ordered limit runs as a per-partition top-1 and a final merge.
    """
    match = F.col(field).isNull() if value is None else F.col(field) == F.lit(value)
    return df.where(match).orderBy(F.col(order).asc_nulls_last()).limit(1)


def latest_by(df: DataFrame, field: str, order: str) -> DataFrame:
    """The row with the greatest non-null ``field``, lowest ``order`` on a tie; none for no such row."""
    return df.where(F.col(field).isNotNull()).orderBy(F.col(field).desc(), F.col(order).asc_nulls_last()).limit(1)

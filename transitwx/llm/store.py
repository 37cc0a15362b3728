"""Intermediate tables in the folder that the cluster shares.

A table that later steps read more than once is written there as Parquet, so
its lineage ends and a lost executor costs only the tasks that ran on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitwx.session import work_dir

#: A join side is broadcast only when its counted rows stay at or below this.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back."""
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows, else unchanged.

    Meant for stored tables of a few fixed-width columns, where counting is a
    footer read and the row bound is a size bound.
    """
    return F.broadcast(df) if df.count() <= rows else df

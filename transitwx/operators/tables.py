"""Writes with guarantees: retry-safe appends, unique keys, updates and merges.

Stores are Parquet folders (other formats by connector options). Nothing is
ever rewritten in place: appends add files, and updates and merges write a
new table version to a new folder, so a job never overwrites what it reads.
"""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from transitwx.functions.times import epoch_to_instant, local_date


def _fs(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def store_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table."""
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and len(fs.listStatus(hpath)) > 0


def finished_writes(spark: SparkSession, pattern: str) -> dict[str, str]:
    """The data folders of finished writes whose paths match ``pattern``, by the last part of the path.

    Each attempt at a write has a folder of its own, and Spark's commit leaves
    a success marker in it. Attempts without a marker are never read; of
    several with one, which hold the same rows, the last is.
    """
    fs, markers = _fs(spark, os.path.join(pattern, "attempt=*", "_SUCCESS"))
    attempts = sorted(st.getPath().getParent().toString() for st in fs.globStatus(markers) or [])
    return {os.path.basename(os.path.dirname(a)): a for a in attempts}


def write_once(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Writes ``df`` as the write ``path`` unless that has finished already; returns whether it wrote.

    Nothing is ever deleted or added to: a retry after an attempt that stored
    some or all rows but did not finish writes a new folder.
    """
    if finished_writes(df.sparkSession, path):
        return False
    df.write.partitionBy(*partition_by).parquet(os.path.join(path, f"attempt={version_name()}"))
    return True


def latest_version(spark: SparkSession, root: str, prefix: str) -> str | None:
    """The data folder of the finished write ``root/<prefix><name>`` with the greatest name, or None."""
    found = finished_writes(spark, os.path.join(root, f"{prefix}*"))
    return found[max(found)] if found else None


def version_name() -> str:
    """A version folder name that sorts by creation time."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when there is none yet."""
    if store_exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


def anti_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key (compared null-safely) is not in ``right``.

    A key is a column or an SQL expression over columns. The right side is
    reduced to its distinct keys first (a partial aggregate), so a key stored
    many times reaches the join once; its keys are renamed, so both sides may
    come from the same table.
    """
    r = right.select(*[F.expr(k).alias(f"_r_{i}") for i, k in enumerate(keys)]).distinct()
    cond = reduce(lambda a, b: a & b, [F.expr(k).eqNullSafe(F.col(f"_r_{i}")) for i, k in enumerate(keys)])
    return left.join(r, cond, "left_anti")


def append_batch(df: DataFrame, store: str, write_id: str) -> bool:
    """Appends ``df`` as write ``write_id``; repeating a committed write adds nothing.

    Each write lands in its own folder, so a retry of a write that landed
    but was reported as failed leaves every record exactly once.
    """
    return write_once(df, os.path.join(store, f"write_id={write_id}"))


def read_batches(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """All rows appended with ``append_batch``."""
    return read_batch(spark, store, "*", schema)


def read_batch(spark: SparkSession, store: str, write_id: str, schema: StructType) -> DataFrame:
    """The rows of one write of ``append_batch``, none if it has not finished."""
    folders = finished_writes(spark, os.path.join(store, f"write_id={write_id}")).values()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def append_new(spark: SparkSession, df: DataFrame, store: str, keys: list[str], schema: StructType) -> int:
    """Appends the rows of ``df`` whose key is not in the store yet; returns rows appended.

    The null-safe anti join makes a rerun over the same input add nothing.
    """
    fresh = anti_join(df, read_or_empty(spark, store, schema), keys)
    obs = Observation("append_new")
    fresh.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(store)
    return int(obs.get["rows"])


@dataclass
class LoadReport:
    inserted: int
    skipped: int


def first_per_key(batch: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key (null-safe): the least by ``order``, then by the whole row.

    An aggregation with partial aggregates, so many repeats of one key never
    meet in one task.
    """
    others = [c for c in batch.columns if c not in keys]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others])
    best = batch.groupBy(*keys).agg(F.min(ranked).alias("_b"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"_b.{c}").alias(c) for c in others]).select(*batch.columns)


PROCESSED_KEY = ["line", "timestamp_unix_mta"]


def processed_order() -> list[Column]:
    """Within a batch: earliest weather time first, rows without weather last."""
    return [F.col("timestamp_unix_weather").isNull(), F.col("timestamp_unix_weather")]


def by_day(rows: DataFrame) -> DataFrame:
    """Rows hash-partitioned by ``day`` so each day is written by one task.

    The partition count is explicit (the shuffle setting, at least the
    default parallelism): adaptive execution would otherwise merge the
    small per-day partitions and leave one task writing every day folder.
    """
    spark = rows.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return rows.repartition(n, "day")


def with_day(rows: DataFrame) -> DataFrame:
    """Adds ``day``, the New York date of ``timestamp_unix_mta`` as text (``none`` without a time)."""
    return rows.withColumn("day", F.coalesce(local_date("timestamp_unix_mta").cast("string"), F.lit("none")))


def load_unique(spark: SparkSession, batch: DataFrame, table: str, schema: StructType, keys: list[str] = PROCESSED_KEY) -> LoadReport:
    """Inserts batch rows whose key is not stored yet; stored rows always win.

    Within the batch one row per key survives (``processed_order``). Loading
    the same batch twice, or a batch of stored keys with other values,
    changes nothing. The table is partitioned by New York day; only the days
    that the batch touches are read, however late their rows come.

    The keys alone tell which days have new rows, and in which of them keys
    repeat or are stored in part. Whole rows are compared in the latter only,
    and otherwise moved once, to their day. So the batch is read more than
    once: persist it if it is costly to compute.
    """
    rows, stored = with_day(batch), StructType(list(schema.fields) + [StructField("day", StringType())])
    touched = [r.day for r in rows.select("day").distinct().collect()]
    existing = read_or_empty(spark, table, stored).where(F.col("day").isin(touched))
    both = rows.select("day", *keys, F.lit(1).alias("_rows")).unionByName(existing.select("day", *keys, F.lit(0).alias("_rows")))
    per_key = both.groupBy("day", *keys).agg(F.sum("_rows").alias("rows"), F.min("_rows").alias("new"))
    days = per_key.groupBy("day").agg(F.sum("rows").alias("rows"), F.sum("new").alias("new")).where("rows > 0").collect()
    whole = F.col("day").isin([d.day for d in days if d.new == d.rows])
    partly = [d.day for d in days if 0 < d.new < d.rows]
    fresh = rows.where(whole)
    if partly:
        firsts = first_per_key(rows.where(F.col("day").isin(partly)), keys, processed_order())
        fresh = fresh.unionByName(anti_join(firsts, existing.where(F.col("day").isin(partly)), keys))
    inserted = sum(d.new for d in days)
    if inserted or not store_exists(spark, table):
        by_day(fresh).write.mode("append").partitionBy("day").parquet(table)
    return LoadReport(inserted=inserted, skipped=sum(d.rows for d in days) - inserted)


@dataclass
class Refresh:
    path: str
    rows: int


def refresh_serving(processed: DataFrame, serving: str) -> Refresh:
    """Writes every processed row plus ``formatted_ts`` as a new serving version.

    The whole copy is written in one job, the last partial chunk included,
    into a new version folder under ``serving``; readers take the latest
    committed version (``read_serving``), so the new copy replaces the old
    one as a whole and rows gone from the processed table are gone from it.
    """
    path = new_version(processed.withColumn("formatted_ts", epoch_to_instant("timestamp_unix_mta")), serving, version_name())
    # Counted from the finished copy: Spark may end a write without its observed metrics.
    return Refresh(path, processed.sparkSession.read.parquet(path).count())


def read_serving(spark: SparkSession, serving: str) -> DataFrame:
    """The latest committed serving version."""
    path = latest_version(spark, serving, "version=")
    if path is None:
        raise FileNotFoundError(f"no serving version under {serving}")
    return spark.read.parquet(path)


def apply_updates(table: DataFrame, updates: DataFrame, keys: list[str], upsert: bool = False) -> DataFrame:
    """Sets the update's fields on rows matching its key; with ``upsert`` also inserts new keys.

    Updates carry the key columns and the fields they set (a null value sets
    null). Several updates of one key reduce to the least. Unmatched rows
    and fields are untouched; applying the same updates twice is a no-op
    after the first.
    """
    fields = [c for c in updates.columns if c not in keys]
    one = first_per_key(updates, keys, []).withColumn("_matched", F.lit(True))
    renamed = one.select(*[F.col(k).alias(f"_u_{k}") for k in keys], *[F.col(c).alias(f"_u_{c}") for c in fields], "_matched")
    cond = reduce(lambda a, b: a & b, [table[k].eqNullSafe(renamed[f"_u_{k}"]) for k in keys])
    how = "full" if upsert else "left"
    joined = table.withColumn("_present", F.lit(True)).join(renamed, cond, how)
    out = []
    for c in table.columns:
        if c in keys:
            out.append(F.when(F.col("_present").isNull(), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        elif c in fields:
            out.append(F.when(F.col("_matched").isNotNull(), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def new_version(df: DataFrame, base: str, version: str, partition_by: tuple[str, ...] = ()) -> str:
    """Writes ``df`` as table version ``version`` under ``base`` (once) and returns its data folder."""
    path = os.path.join(base, f"version={version}")
    write_once(df, path, partition_by)
    return finished_writes(df.sparkSession, path)[f"version={version}"]


def merge_new(store: DataFrame, incoming: DataFrame, match_keys: list[str], winner: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``incoming`` to insert, and the merged table.

    An incoming row is inserted unless the store, or an incoming row already
    chosen, has the same ``match_keys`` (null-safe); among equal incoming
    rows the lowest ``winner`` is chosen.
    """
    chosen = first_per_key(incoming, match_keys, [F.col(winner)])
    fresh = anti_join(chosen, store, match_keys)
    merged = store.unionByName(fresh.select(*store.columns))
    return fresh, merged

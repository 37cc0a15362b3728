"""Row comparison between Spark results and DuckDB statements."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

PROJECT_TABLES = [
    "status_snapshots",
    "status_xml",
    "weather_obs",
    "weather_json",
    "raw_messages",
    "realtime_feeds",
    "extract_cursor",
]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict(recursive=False).items()}
    if isinstance(v, dict):
        return {str(k): _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row) -> str:
    return json.dumps(_norm(list(row)), sort_keys=True, default=str)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str, columns: list[str] | None = None) -> int:
    """Asserts equal column names and equal multisets of rows; returns the row count."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, data_dir)
    assert scols == dcols, (scols, dcols)
    a = sorted(_key(r) for r in srows)
    b = sorted(_key(r) for r in drows)
    if a != b:
        sa, sb = set(a), set(b)
        only_s = [x for x in a if x not in sb][:5]
        only_d = [x for x in b if x not in sa][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows\nonly spark: {only_s}\nonly duckdb: {only_d}")
    return len(a)

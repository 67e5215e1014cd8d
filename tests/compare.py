"""Row-for-row comparison of a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["topic_records", "consumer_commits", "count_snapshot", "list_snapshot", "vocabulary", "trigger_offsets"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (bytes, bytearray, list)) and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Same columns (by name, in order) and the same multiset of rows; returns the row count."""
    got = spark_df.toPandas()
    cur = con.execute(sql)
    names = [c[0] for c in cur.description]
    want = cur.fetchall()
    assert list(got.columns) == names, (list(got.columns), names)
    g = _rows(got)
    w = sorted((tuple(_norm(x) for x in r) for r in want), key=lambda r: tuple((x is None, str(x)) for x in r))
    if g != w:
        gs, ws = set(g), set(w)
        raise AssertionError(
            f"{len(g)} rows vs {len(w)} expected; only in Spark: {sorted(gs - ws, key=str)[:5]}; "
            f"only expected: {sorted(ws - gs, key=str)[:5]}"
        )
    return len(g)

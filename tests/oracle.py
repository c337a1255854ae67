"""Comparing a Spark result with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "users", "posts", "comments", "likes", "friends",
    "signup_requests", "post_requests", "comment_requests", "like_requests",
    "friend_requests", "counter_changes", "erase_requests", "search_posts", "search_requests",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, sql: str) -> pd.DataFrame:
    return duck(root).execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").value if v.tzinfo else v.tz_localize("UTC").value
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v).tz_localize("UTC").value
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(sdf, columns) -> list:
    pdf = sdf.select(*columns).toPandas()
    return rows(pdf, columns)


def assert_same(sdf, root: str, sql: str, columns=None):
    columns = list(columns or sdf.columns)
    expected = rows(run_sql(root, sql), columns)
    got = spark_rows(sdf, columns)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if got != expected:
        diff = [(g, e) for g, e in zip(got, expected) if g != e][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")

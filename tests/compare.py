"""Row-multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from quire.schemas import TABLES

DIGITS = 6


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, DIGITS) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value.asDict().values())
    if hasattr(value, "item"):
        return norm(value.item())
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = Counter(tuple(norm(v) for v in row) for row in rel.fetchall())
    con.close()
    return names, rows


def differences(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in spark: {only_left}\nonly in duckdb: {only_right}"

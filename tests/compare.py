"""Canonical forms of query results so Spark and DuckDB output compare as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def canon(v, digits: int = 6):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df) -> Counter:
    return Counter(canon(tuple(r)) for r in df.collect())


def duckdb_rows(sql: str, data_dir: str, tables=("telemetry", "bus_messages", "telemetry_lines")) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return Counter(canon(tuple(r)) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 3) -> str:
    only_a, only_b = a - b, b - a
    return (f"{sum(only_a.values())} rows only in first, {sum(only_b.values())} only in second; "
            f"e.g. {list(only_a)[:limit]} vs {list(only_b)[:limit]}")

"""Comparing a Spark DataFrame with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value, digits: int = 9):
    """A hashable, order-free form of a value; floats rounded to ``digits``."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, dict):
        return ("map", tuple(sorted((normalize(k), normalize(v, digits)) for k, v in value.items())))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def spark_rows(df, digits: int = 9) -> Counter:
    return Counter(tuple(normalize(v, digits) for v in row) for row in df.collect())


def duckdb_rows(con, sql: str, digits: int = 9) -> Counter:
    cur = con.execute(sql)
    return Counter(tuple(normalize(v, digits) for v in row) for row in cur.fetchall())


def assert_same_rows(df, con, sql: str, digits: int = 9, columns: list[str] | None = None):
    got = spark_rows(df, digits)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = Counter(tuple(normalize(v, digits) for v in row) for row in cur.fetchall())
    if columns is not None:
        assert names == columns, (names, columns)
    assert list(df.columns) == names, (df.columns, names)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:2]}; extra e.g. {list(extra)[:2]}")

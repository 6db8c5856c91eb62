"""Comparing Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every ``<name>.parquet`` under ``root`` registered as view ``name``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def diff_rows(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    a = Counter(tuple(_norm(x) for x in r) for r in left)
    b = Counter(tuple(_norm(x) for x in r) for r in right)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    show_a = list(only_a.items())[:limit]
    show_b = list(only_b.items())[:limit]
    return f"{sum(only_a.values())} rows only in spark {show_a}; {sum(only_b.values())} only in sql {show_b}"


def assert_same_rows(df: DataFrame, sql: str, root: str) -> None:
    """The frame and the SQL result hold the same rows (as multisets) with the same columns."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, root)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    problem = diff_rows(srows, drows)
    assert not problem, problem

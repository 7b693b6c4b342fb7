"""Comparing a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

from shoplens.plans.sql_spec import SOURCE_TABLES

#: Relative tolerance for doubles; money is summed exactly on both sides, so
#: only last-place differences of divisions are expected.
REL_TOL = 1e-9


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        if value == int(value) and abs(value) < 2 ** 53:
            return ("n", int(value))
        return ("f", float(f"{value:.12g}"))
    if isinstance(value, int):
        return ("n", value)
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    return ("s", value)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, source_dir: str, sql: str, check_names: bool = True) -> int:
    """Assert that ``df`` and ``sql`` return the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(source_dir, sql)
    if check_names:
        assert s_cols == d_cols, f"columns differ:\n spark  {s_cols}\n duckdb {d_cols}"
    left = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    right = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_spark = left - right
    only_duck = right - left
    if only_spark or only_duck:
        sample_s = list(only_spark.elements())[:3]
        sample_d = list(only_duck.elements())[:3]
        raise AssertionError(
            f"{sum(only_spark.values())} rows only in Spark, {sum(only_duck.values())} only in DuckDB "
            f"(of {len(s_rows)} / {len(d_rows)})\n columns {s_cols}\n spark:  {sample_s}\n duckdb: {sample_d}")
    return len(s_rows)


def rows_equal(left: DataFrame, right: DataFrame) -> bool:
    """True when two Spark frames hold the same multiset of rows; on a
    difference, raise with a sample of the differing rows."""
    a = Counter(tuple(_norm(v) for v in r) for r in left.collect())
    b = Counter(tuple(_norm(v) for v in r) for r in right.collect())
    if a != b:
        raise AssertionError(
            f"{sum((a - b).values())} rows only left, {sum((b - a).values())} only right; "
            f"left: {list((a - b).elements())[:2]} right: {list((b - a).elements())[:2]}")
    return True

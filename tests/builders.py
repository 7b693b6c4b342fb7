"""Small staged tables built inside tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.schemas import RAW_SCHEMAS
from shoplens.sources.staging import STAGING

UTC = dt.timezone.utc


def ts(day: str, clock: str = "12:00:00") -> dt.datetime:
    """A UTC timestamp on a 2024 day given as MM-DD."""
    return dt.datetime.fromisoformat(f"2024-{day}T{clock}").replace(tzinfo=UTC)


def d(day: str) -> dt.date:
    return dt.date.fromisoformat(f"2024-{day}")


def raw(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A raw table with its declared schema; missing fields are NULL."""
    schema = RAW_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def staged(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A staged table from raw-named fields."""
    return STAGING[name][1](raw(spark, name, rows))

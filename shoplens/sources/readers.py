"""Reading raw shop tables against their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.schemas import RAW_SCHEMAS


class MissingColumnError(ValueError):
    """A raw source lacks a declared column."""


def source_path(location: str, name: str) -> str:
    """Path of a raw table stored as ``<location>/<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def conform(raw: DataFrame, name: str) -> DataFrame:
    """Check a raw frame against the declared schema of ``name``.

    Fails when a declared column is missing, drops undeclared columns and
    casts to the declared types (a no-op that Catalyst removes when the file
    already has them).
    """
    declared = RAW_SCHEMAS[name]
    present = set(raw.columns)
    missing = [f.name for f in declared.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"source {name!r} lacks declared columns {missing}")
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_source(spark: SparkSession, location: str, name: str,
                physical_name: str | None = None) -> DataFrame:
    """Scan one logical raw table; ``physical_name`` overrides the stored name."""
    raw = spark.read.parquet(source_path(location, physical_name or name))
    return conform(raw, name)


@dataclass(frozen=True)
class RawTables:
    """The seven raw shop tables, conformed to their declared schemas."""

    orders: DataFrame
    order_items: DataFrame
    products: DataFrame
    users: DataFrame
    events: DataFrame
    inventory: DataFrame
    spend: DataFrame


#: Attribute of ``RawTables`` -> raw table name.
RAW_TABLE_NAMES = {
    "orders": "shop_orders",
    "order_items": "order_items",
    "products": "products",
    "users": "shop_users",
    "events": "web_events",
    "inventory": "inventory_items",
    "spend": "marketing_spend",
}


def read_raw_tables(spark: SparkSession, location: str,
                    physical_names: dict[str, str] | None = None) -> RawTables:
    """Read all seven raw tables lazily; every declared column is checked up front."""
    overrides = physical_names or {}
    return RawTables(**{
        attr: read_source(spark, location, name, overrides.get(name))
        for attr, name in RAW_TABLE_NAMES.items()
    })

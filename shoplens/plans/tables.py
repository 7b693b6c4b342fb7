"""Loading the staged shop tables from a folder of raw exports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import apply_required_conf
from shoplens.sources.readers import read_source
from shoplens.sources.staging import STAGING

#: Attribute of ``ShopTables`` -> raw table it stages.
TABLE_SOURCES = {
    "orders": "shop_orders",
    "items": "order_items",
    "products": "products",
    "users": "shop_users",
    "events": "web_events",
    "inventory": "inventory_items",
    "spend": "marketing_spend",
}


class ShopTables:
    """The seven staged shop tables of one raw-table folder.

    Each table is read (and checked against its declared schema) the first
    time a job asks for it, so a job touching two tables lists and opens
    only those two.  ``check_all`` validates every source up front, for jobs
    that must fail before writing anything.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def _staged(self, raw_name: str) -> DataFrame:
        return STAGING[raw_name][1](read_source(self.spark, self.source_dir, raw_name))

    @cached_property
    def orders(self) -> DataFrame:
        return self._staged("shop_orders")

    @cached_property
    def items(self) -> DataFrame:
        return self._staged("order_items")

    @cached_property
    def products(self) -> DataFrame:
        return self._staged("products")

    @cached_property
    def users(self) -> DataFrame:
        return self._staged("shop_users")

    @cached_property
    def events(self) -> DataFrame:
        return self._staged("web_events")

    @cached_property
    def inventory(self) -> DataFrame:
        return self._staged("inventory_items")

    @cached_property
    def spend(self) -> DataFrame:
        return self._staged("marketing_spend")

    def check_all(self) -> "ShopTables":
        """Read every source now, failing on any missing declared column."""
        for attr in TABLE_SOURCES:
            getattr(self, attr)
        return self

    def by_raw_name(self) -> dict[str, DataFrame]:
        """Staged tables keyed by the raw table they come from."""
        return {raw: getattr(self, attr) for attr, raw in TABLE_SOURCES.items()}


def load_shop_tables(spark: SparkSession, source_dir: str) -> ShopTables:
    """The staged tables under ``source_dir`` (``<name>.parquet`` each), read
    lazily: only the tables, columns and rows a query uses are read."""
    apply_required_conf(spark)
    return ShopTables(spark, source_dir)

"""Staging: project each raw table onto the columns the models use.

Staging renames but never filters, casts, trims or deduplicates: repeated and
dirty rows pass through unchanged so that the quality checks can see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _project(raw: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    return raw.select([F.col(src).alias(dst) for src, dst in columns])


def stage_orders(raw: DataFrame) -> DataFrame:
    """Orders: the nine order columns unchanged."""
    return _project(raw, [(c, c) for c in (
        "order_id", "user_id", "status", "gender", "created_at", "returned_at",
        "shipped_at", "delivered_at", "num_of_item")])


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Order items (one row per unit sold); ``id`` becomes ``order_item_id``."""
    return _project(raw, [("id", "order_item_id")] + [(c, c) for c in (
        "order_id", "user_id", "product_id", "inventory_item_id", "status",
        "created_at", "shipped_at", "delivered_at", "returned_at", "sale_price")])


def stage_products(raw: DataFrame) -> DataFrame:
    """Products; ``id`` becomes ``product_id`` and ``name`` becomes ``product_name``."""
    return _project(raw, [
        ("id", "product_id"), ("cost", "cost"), ("category", "category"),
        ("name", "product_name"), ("brand", "brand"), ("retail_price", "retail_price"),
        ("department", "department"), ("sku", "sku")])


def stage_users(raw: DataFrame) -> DataFrame:
    """Users; ``id`` becomes ``user_id``; address details are dropped."""
    return _project(raw, [("id", "user_id")] + [(c, c) for c in (
        "first_name", "last_name", "email", "age", "gender", "state", "country",
        "city", "traffic_source", "created_at")])


def stage_events(raw: DataFrame) -> DataFrame:
    """Web events: all thirteen columns under their raw names."""
    return _project(raw, [(c, c) for c in (
        "id", "user_id", "sequence_number", "session_id", "created_at", "ip_address",
        "city", "state", "postal_code", "browser", "traffic_source", "uri", "event_type")])


def stage_inventory(raw: DataFrame) -> DataFrame:
    """Inventory units; ``id`` becomes ``inventory_item_id``."""
    return _project(raw, [("id", "inventory_item_id")] + [(c, c) for c in (
        "product_id", "created_at", "sold_at", "cost", "product_category",
        "product_name", "product_brand", "product_department")])


def stage_marketing(raw: DataFrame) -> DataFrame:
    """Daily ad spend rows: the six declared columns unchanged."""
    return _project(raw, [(c, c) for c in (
        "date", "campaign_id", "platform", "spend", "clicks", "impressions")])


#: Raw table name -> (staged name, staging function).
STAGING = {
    "shop_orders": ("stage_orders", stage_orders),
    "order_items": ("stage_order_items", stage_order_items),
    "products": ("stage_products", stage_products),
    "shop_users": ("stage_users", stage_users),
    "web_events": ("stage_events", stage_events),
    "inventory_items": ("stage_inventory", stage_inventory),
    "marketing_spend": ("stage_marketing", stage_marketing),
}

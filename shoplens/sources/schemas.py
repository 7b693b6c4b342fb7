"""Declared schemas of the seven raw shop tables.

The exports carry no enforced schema, so each source is declared here: its
columns and types.  Every field is nullable so that the quality checks can see
bad rows instead of the reader rejecting them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _TS, _DT = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


#: Raw table name -> declared columns.  Columns outside the declaration are
#: dropped on read; a missing declared column rejects the source.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", _L), ("user_id", _L), ("status", _S), ("gender", _S),
        ("created_at", _TS), ("returned_at", _TS), ("shipped_at", _TS),
        ("delivered_at", _TS), ("num_of_item", _L)),
    "order_items": _schema(
        ("id", _L), ("order_id", _L), ("user_id", _L), ("product_id", _L),
        ("inventory_item_id", _L), ("status", _S), ("created_at", _TS),
        ("shipped_at", _TS), ("delivered_at", _TS), ("returned_at", _TS),
        ("sale_price", _D)),
    "products": _schema(
        ("id", _L), ("cost", _D), ("category", _S), ("name", _S), ("brand", _S),
        ("retail_price", _D), ("department", _S), ("sku", _S),
        ("distribution_center_id", _L)),
    "shop_users": _schema(
        ("id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("age", _L), ("gender", _S), ("state", _S), ("street_address", _S),
        ("postal_code", _S), ("city", _S), ("country", _S), ("latitude", _D),
        ("longitude", _D), ("traffic_source", _S), ("created_at", _TS)),
    "web_events": _schema(
        ("id", _L), ("user_id", _L), ("sequence_number", _L), ("session_id", _S),
        ("created_at", _TS), ("ip_address", _S), ("city", _S), ("state", _S),
        ("postal_code", _S), ("browser", _S), ("traffic_source", _S), ("uri", _S),
        ("event_type", _S)),
    "inventory_items": _schema(
        ("id", _L), ("product_id", _L), ("created_at", _TS), ("sold_at", _TS),
        ("cost", _D), ("product_category", _S), ("product_name", _S),
        ("product_brand", _S), ("product_retail_price", _D),
        ("product_department", _S)),
    "marketing_spend": _schema(
        ("date", _DT), ("campaign_id", _S), ("platform", _S), ("spend", _D),
        ("clicks", _L), ("impressions", _L)),
}

#: Order statuses the shop defines (exact, case-sensitive).
ORDER_STATUSES = ("Complete", "Shipped", "Processing", "Cancelled", "Returned")

#: Order statuses whose revenue does not count in daily sales.
EXCLUDED_SALES_STATUSES = ("Cancelled", "Returned")

#: Ad platforms that spend is booked on.
AD_PLATFORMS = ("Google", "Facebook", "YouTube", "Email")

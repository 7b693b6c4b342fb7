"""Product margins and stock forecasts.

Item sales are aggregated per product before meeting the catalogue, so a
best-selling product costs one row in the join however many units it sold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.numeric import money_micros, micros_to_dollars, r1, r2, safe_div, sum_micros
from shoplens.functions.timeutil import midnight

PERFORMANCE_COLUMNS = [
    "product_id", "product_name", "brand", "category", "department", "cost", "retail_price",
    "total_orders", "total_revenue", "units_sold", "gross_profit", "avg_sale_price",
    "gross_margin_pct", "revenue_per_unit",
]

FORECAST_COLUMNS = [
    "product_id", "product_name", "brand", "category", "department", "cost", "retail_price",
    "total_inventory", "available_inventory", "sold_inventory", "avg_daily_sales_30d",
    "units_sold_30d", "days_of_stock_remaining", "inventory_status",
    "recommended_reorder_qty", "margin_pct",
]

#: Sales window of the stock forecast, in days; velocity is units per day.
VELOCITY_DAYS = 30

#: Stock cover thresholds in days (below each: the status named beside it).
COVER_STATUSES = [
    (7, "Critical - Reorder Now"),
    (14, "Low - Reorder Soon"),
    (30, "Normal"),
]
OVERSTOCKED, NO_RECENT_SALES = "Overstocked", "No Recent Sales"


def product_performance(items: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and gross margin per product over all its sales (any
    status).  A product id listed twice with two costs gives two rows;
    unsold products are absent.  ``gross_profit`` skips items without a
    price and is NULL when the product has no cost."""
    sold = items.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        sum_micros("sale_price").alias("_rev"),
        F.count(F.lit(1)).alias("units_sold"),
        F.count("sale_price").alias("_priced"),
    )
    joined = products.select(
        "product_id", "product_name", "brand", "category", "department", "cost", "retail_price",
    ).join(sold, "product_id")
    revenue = micros_to_dollars("_rev")
    # sum(price - cost) over priced items, computed exactly in micro-dollars.
    profit = micros_to_dollars(F.col("_rev") - money_micros("cost") * F.col("_priced"))
    return joined.select(
        "product_id", "product_name", "brand", "category", "department", "cost", "retail_price",
        "total_orders",
        revenue.alias("total_revenue"),
        "units_sold",
        F.when(F.col("_priced") > 0, profit).alias("gross_profit"),
        r2(safe_div(revenue, F.col("_priced"))).alias("avg_sale_price"),
    ).withColumns({
        "gross_margin_pct": r2(safe_div("gross_profit", "total_revenue") * 100.0),
        "revenue_per_unit": r2(safe_div("total_revenue", "units_sold")),
    })


def inventory_forecast(products: DataFrame, inventory: DataFrame, items: DataFrame,
                       as_of: dt.date | str) -> DataFrame:
    """Per product: stock on hand, sales velocity over the units sold since
    midnight of ``as_of`` minus 30 days (no upper bound), days of stock left,
    stock status and reorder quantity.

    Velocity is rounded to two decimals before it is used.  A
    selling product without inventory rows is 'Overstocked' with NULL cover
    and reorder quantity.
    """
    start = dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=VELOCITY_DAYS)
    stock = inventory.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_inventory"),
        F.count_if(F.col("sold_at").isNull()).alias("available_inventory"),
        F.count_if(F.col("sold_at").isNotNull()).alias("sold_inventory"),
    )
    recent = (
        items.filter(F.col("created_at") >= midnight(start))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_recent"))
    )
    joined = products.select(
        "product_id", "product_name", "brand", "category", "department", "cost", "retail_price",
    ).join(stock, "product_id", "left").join(recent, "product_id", "left")

    units = F.coalesce(F.col("_recent"), F.lit(0).cast("long"))
    velocity = r2(units / float(VELOCITY_DAYS))
    withv = joined.withColumns({"units_sold_30d": units, "avg_daily_sales_30d": velocity})
    v, avail = F.col("avg_daily_sales_30d"), F.col("available_inventory")
    cover = F.when(v > 0, avail / v)
    status = None
    for limit, name in COVER_STATUSES:
        status = (F.when(cover < limit, name) if status is None else status.when(cover < limit, name))
    status = F.when(v == 0, NO_RECENT_SALES).otherwise(status.otherwise(OVERSTOCKED))
    reorder = F.when(
        v > 0,
        F.when(avail.isNotNull(),
               F.greatest(F.lit(0.0), F.round(v * float(VELOCITY_DAYS) - avail)) + F.lit(0.0)),
    ).otherwise(F.lit(0.0))
    return withv.select(
        "product_id", "product_name", "brand", "category", "department", "cost", "retail_price",
        "total_inventory", "available_inventory", "sold_inventory",
        "avg_daily_sales_30d", "units_sold_30d",
        r1(cover).alias("days_of_stock_remaining"),
        status.alias("inventory_status"),
        reorder.alias("recommended_reorder_qty"),
        r2(safe_div(F.col("retail_price") - F.col("cost"), F.col("retail_price")) * 100.0)
        .alias("margin_pct"),
    )


__all__ = [
    "FORECAST_COLUMNS",
    "PERFORMANCE_COLUMNS",
    "inventory_forecast",
    "product_performance",
]

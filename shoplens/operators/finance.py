"""Daily sales, ad spend, profit and loss, and their trends.

Inputs are staged tables (see ``shoplens.sources.staging``).  Daily frames are
calendar-bounded (at most one row per day), so the windows over them run in a
single task without growing with the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import (
    micros_to_dollars,
    money_micros,
    money_sum,
    r2,
    safe_div,
    total_micros,
)
from shoplens.functions.timeutil import utc_date
from shoplens.sources.schemas import EXCLUDED_SALES_STATUSES

PNL_COLUMNS = [
    "date", "total_revenue", "total_orders", "items_sold", "total_ad_spend",
    "total_clicks", "total_impressions", "gross_profit", "roas", "cpa",
]


def daily_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue, distinct orders and units per UTC day of the item.

    Only items whose order status is set and is neither cancelled nor
    returned count; items without an order drop out.  An order row listed
    twice doubles its items, as an inner join does, so orders are first
    reduced to (order_id, copies) and the join stays one-to-one.
    """
    kept_orders = (
        orders
        .filter(F.col("status").isNotNull() & ~F.col("status").isin(*EXCLUDED_SALES_STATUSES))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    paired = (
        items.select("order_id", "created_at", "sale_price")
        .join(kept_orders, "order_id")
    )
    return (
        paired
        .groupBy(utc_date("created_at").alias("date"))
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            micros_to_dollars(F.sum(money_micros("sale_price") * F.col("_copies"))).alias("total_revenue"),
            F.sum("_copies").alias("items_sold"),
        )
    )


def daily_marketing(spend: DataFrame) -> DataFrame:
    """Spend, clicks and impressions per day over all platforms and campaigns."""
    return (
        spend.groupBy("date")
        .agg(
            money_sum("spend").alias("total_spend"),
            F.sum("clicks").alias("total_clicks"),
            F.sum("impressions").alias("total_impressions"),
        )
    )


def daily_pnl(sales: DataFrame, marketing: DataFrame) -> DataFrame:
    """Daily profit after advertising, return on ad spend and cost per order.

    One row per date with sales or spend (no gap days); missing measures are
    0.  ``gross_profit`` is revenue minus ad spend, unrounded.
    """
    joined = sales.join(marketing, "date", "full")
    revenue = F.coalesce(F.col("total_revenue"), F.lit(0.0))
    orders = F.coalesce(F.col("total_orders"), F.lit(0).cast("long"))
    spend = F.coalesce(F.col("total_spend"), F.lit(0.0))
    return joined.select(
        "date",
        revenue.alias("total_revenue"),
        orders.alias("total_orders"),
        F.coalesce(F.col("items_sold"), F.lit(0).cast("long")).alias("items_sold"),
        spend.alias("total_ad_spend"),
        F.coalesce(F.col("total_clicks"), F.lit(0).cast("long")).alias("total_clicks"),
        F.coalesce(F.col("total_impressions"), F.lit(0).cast("long")).alias("total_impressions"),
        (revenue - spend).alias("gross_profit"),
        F.when(spend > 0, r2(revenue / spend)).alias("roas"),
        F.when(orders > 0, r2(spend / orders)).alias("cpa"),
    )


def _window_mean(col: str, frame) -> F.Column:
    """Exact mean of a money-like column over a window frame (NULLs skipped)."""
    return micros_to_dollars(F.sum(total_micros(col)).over(frame)) / F.count(col).over(frame)


def pnl_trends(pnl: DataFrame, periods: int = 7) -> DataFrame:
    """Daily P&L plus moving averages over this row and the ``periods - 1``
    rows before it, running totals and the deviation from the average.

    The frame counts rows, not calendar days (see ``pnl_trends_calendar``).
    """
    by_date = Window.orderBy("date")
    recent = by_date.rowsBetween(-(periods - 1), 0)
    to_date = by_date.rowsBetween(Window.unboundedPreceding, 0)
    trended = pnl.select(
        *PNL_COLUMNS,
        _window_mean("total_revenue", recent).alias("revenue_7day_ma"),
        _window_mean("total_ad_spend", recent).alias("spend_7day_ma"),
        _window_mean("roas", recent).alias("roas_7day_ma"),
        micros_to_dollars(F.sum(total_micros("total_revenue")).over(to_date)).alias("cumulative_revenue"),
        micros_to_dollars(F.sum(total_micros("total_ad_spend")).over(to_date)).alias("cumulative_spend"),
    )
    return trended.withColumns({
        "revenue_vs_7day_avg_pct": r2(
            safe_div(F.col("total_revenue") - F.col("revenue_7day_ma"), F.col("revenue_7day_ma")) * 100.0),
        "cumulative_profit": r2(F.col("cumulative_revenue") - F.col("cumulative_spend")),
    })


def date_spine(spark, start, end, dim_col: str | None = None, dim_values=(),
               date_col: str = "date") -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive (date literals), times
    every value of ``dim_values`` in column ``dim_col`` when given.  The
    result is calendar-sized; dimension values are exploded, not joined."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))
        .alias(date_col))
    if dim_col is None:
        return days
    return days.select(date_col, F.explode(F.array(*[F.lit(v) for v in dim_values])).alias(dim_col))


def date_spine_of(frame: DataFrame, date_col: str = "date") -> DataFrame:
    """Every date from the earliest to the latest ``date_col`` of ``frame``."""
    bounds = frame.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return bounds.select(F.explode(F.sequence("_lo", "_hi")).alias(date_col))


def pnl_trends_calendar(pnl: DataFrame, periods: int = 7) -> DataFrame:
    """P&L over every calendar day between the first and last P&L date, gaps
    filled with zero, with true ``periods``-day moving averages and running
    totals."""
    # Each row stands for its own day and the days up to the next row.
    following = F.lead("date").over(Window.orderBy("date"))
    last = F.coalesce(F.date_sub(following, 1), F.col("date"))
    days = pnl.filter("date is not null").withColumn("_last", last).withColumn(
        "_day", F.explode(F.sequence("date", "_last")))

    def on_the_day(name: str) -> Column:
        return F.when(F.col("_day") == F.col("date"), F.col(name))

    dense = days.select(
        F.col("_day").alias("date"),
        F.coalesce(on_the_day("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(on_the_day("total_orders"), F.lit(0).cast("long")).alias("total_orders"),
        F.coalesce(on_the_day("total_ad_spend"), F.lit(0.0)).alias("total_ad_spend"),
        F.coalesce(on_the_day("gross_profit"), F.lit(0.0)).alias("gross_profit"),
        on_the_day("roas").alias("roas"),
    )
    by_date = Window.orderBy("date")
    recent = by_date.rowsBetween(-(periods - 1), 0)
    to_date = by_date.rowsBetween(Window.unboundedPreceding, 0)
    return dense.select(
        "*",
        _window_mean("total_revenue", recent).alias("revenue_7day_ma"),
        _window_mean("total_ad_spend", recent).alias("spend_7day_ma"),
        micros_to_dollars(F.sum(total_micros("total_revenue")).over(to_date)).alias("cumulative_revenue"),
        micros_to_dollars(F.sum(total_micros("total_ad_spend")).over(to_date)).alias("cumulative_spend"),
    )


def daily_sales_pnl(items: DataFrame, orders: DataFrame, spend: DataFrame) -> DataFrame:
    """Convenience composition: staged items, orders and spend to daily P&L."""
    return daily_pnl(daily_sales(items, orders), daily_marketing(spend))


__all__ = [
    "PNL_COLUMNS",
    "daily_marketing",
    "daily_pnl",
    "daily_sales",
    "daily_sales_pnl",
    "date_spine",
    "date_spine_of",
    "pnl_trends",
    "pnl_trends_calendar",
]

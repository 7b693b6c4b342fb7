"""Dashboard queries built on the analytical models.

These are the figures the shop's dashboards show: headline KPIs, trends,
channel and campaign tables, funnel, segments, stock and product reports.
Each takes model outputs and returns a small frame.  Top-k reports are the
only place rows are limited, and their ordering is total so the result is
unique.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numeric import micros_to_dollars, money_micros, money_sum, r2, safe_div, sum_micros, total_micros
from shoplens.functions.timeutil import utc_date
from shoplens.sources.schemas import AD_PLATFORMS


def _date(value) -> dt.date:
    return dt.date.fromisoformat(str(value))


def _share_of_total(count_col: str, partition: list[str] | None = None) -> F.Column:
    total = F.sum(count_col).over(Window.partitionBy(*(partition or [])))
    return r2(safe_div(F.col(count_col), total) * 100.0)


# ---------------------------------------------------------------- finance

def executive_kpis(trends: DataFrame, as_of) -> DataFrame:
    """Revenue, ad spend and gross profit over the 30 dates ending ``as_of``,
    their ROAS, and the latest 7-row ROAS average on or before ``as_of``."""
    end = _date(as_of)
    start = end - dt.timedelta(days=29)
    in_window = F.col("date").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    upto = F.col("date") <= F.lit(str(end)).cast("date")
    sums = trends.agg(
        F.sum(F.when(in_window, money_micros("total_revenue"))).alias("_rev"),
        F.sum(F.when(in_window, money_micros("total_ad_spend"))).alias("_spend"),
        F.sum(F.when(in_window, money_micros("gross_profit"))).alias("_profit"),
        F.max_by(F.col("roas_7day_ma"), F.when(upto, F.col("date"))).alias("roas_7day_ma"),
    )
    revenue = F.coalesce(micros_to_dollars("_rev"), F.lit(0.0))
    spend = F.coalesce(micros_to_dollars("_spend"), F.lit(0.0))
    return sums.select(
        F.lit(str(start)).cast("date").alias("window_start"),
        F.lit(str(end)).cast("date").alias("window_end"),
        revenue.alias("revenue"),
        spend.alias("ad_spend"),
        F.coalesce(micros_to_dollars("_profit"), F.lit(0.0)).alias("gross_profit"),
        r2(safe_div(revenue, spend)).alias("roas"),
        "roas_7day_ma",
    )


def revenue_spend_trend(trends: DataFrame, start, end) -> DataFrame:
    """Daily revenue, spend, ROAS and its moving average between two dates.

    The moving averages come from the full trend table, so the first rows of
    the range still average earlier dates."""
    lo, hi = F.lit(str(_date(start))).cast("date"), F.lit(str(_date(end))).cast("date")
    return trends.filter(F.col("date").between(lo, hi)).select(
        "date", "total_revenue", "total_ad_spend", "roas", "roas_7day_ma")


# -------------------------------------------------------------- campaigns

def campaign_summary(performance: DataFrame) -> DataFrame:
    """Per (campaign, platform): days, totals and ratios of the totals."""
    totals = performance.groupBy("campaign_id", "platform").agg(
        F.count(F.lit(1)).alias("days"),
        money_sum("spend").alias("spend"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        money_sum("attributed_revenue").alias("attributed_revenue"),
        F.sum("attributed_orders").alias("attributed_orders"),
    )
    return totals.withColumns({
        "ctr": r2(safe_div("clicks", "impressions") * 100.0),
        "cpc": r2(safe_div("spend", "clicks")),
        "cpa": r2(safe_div("spend", "attributed_orders")),
        "roas": r2(safe_div("attributed_revenue", "spend")),
    })


def top_campaigns(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with the highest ROAS (NULL last), ties by
    campaign and platform."""
    order = [F.col("roas").desc_nulls_last(), F.col("campaign_id").asc_nulls_first(),
             F.col("platform").asc_nulls_first()]
    top = summary.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def platform_roas(performance: DataFrame) -> DataFrame:
    """Per platform as stored: spend rows, totals, mean of daily ROAS and the
    ROAS of the totals."""
    per = performance.groupBy("platform").agg(
        F.count(F.lit(1)).alias("spend_rows"),
        money_sum("spend").alias("total_spend"),
        money_sum("attributed_revenue").alias("total_revenue"),
        sum_micros("roas").alias("_roas_sum"),
        F.count("roas").alias("_roas_n"),
    )
    return per.select(
        "platform", "spend_rows", "total_spend", "total_revenue",
        r2(safe_div(micros_to_dollars("_roas_sum"), F.col("_roas_n"))).alias("mean_daily_roas"),
        r2(safe_div("total_revenue", "total_spend")).alias("roas"),
    )


def spend_share(spend: DataFrame) -> DataFrame:
    """Spend per platform as stored and its percent of all spend."""
    per = spend.groupBy("platform").agg(sum_micros("spend").alias("_spend"))
    total = F.sum("_spend").over(Window.partitionBy())
    return per.select(
        "platform",
        micros_to_dollars("_spend").alias("spend"),
        r2(safe_div(F.col("_spend"), total) * 100.0).alias("share_pct"),
    )


def daily_platform_spend(spend: DataFrame, platforms=AD_PLATFORMS) -> DataFrame:
    """Spend and distinct campaigns per (date, platform) over every calendar
    date of the spend table, zero where a platform did not spend.  Only the
    exact platform names count."""
    bounds = spend.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    calendar = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("date")).select(
        "date", F.explode(F.array(*[F.lit(p) for p in platforms])).alias("platform"))
    per = spend.filter(F.col("platform").isin(*platforms)).groupBy("date", "platform").agg(
        money_sum("spend").alias("_spend"),
        F.count_distinct("campaign_id").alias("_campaigns"),
    )
    return calendar.join(per, ["date", "platform"], "left").select(
        "date", "platform",
        F.coalesce("_spend", F.lit(0.0)).alias("spend"),
        F.coalesce("_campaigns", F.lit(0).cast("long")).alias("campaigns"),
    )


# ----------------------------------------------------------------- web

def conversion_funnel(metrics: DataFrame) -> DataFrame:
    """Site-wide session funnel over all sessions, anonymous row included."""
    counts = metrics.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("product_views") > 0).alias("with_product_view"),
        F.count_if(F.col("cart_adds") > 0).alias("with_cart"),
        F.count_if(F.col("purchases") > 0).alias("with_purchase"),
        F.count_if(F.col("is_converting_session")).alias("converting"),
    )
    return counts.withColumns({
        "cart_rate_pct": r2(safe_div("with_cart", "sessions") * 100.0),
        "purchase_rate_pct": r2(safe_div("with_purchase", "sessions") * 100.0),
    })


def channel_daily_funnel(metrics: DataFrame) -> DataFrame:
    """Per (UTC start day, traffic source): sessions, funnel steps and revenue."""
    per = metrics.filter(F.col("session_start").isNotNull()).groupBy(
        utc_date("session_start").alias("date"), "traffic_source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("cart_adds") > 0).alias("with_cart"),
        F.count_if(F.col("purchases") > 0).alias("with_purchase"),
        F.count_if(F.col("is_converting_session")).alias("converting"),
        money_sum("session_revenue").alias("revenue"),
    )
    return per.withColumn("purchase_rate_pct", r2(F.col("with_purchase") / F.col("sessions") * 100.0))


def viewed_product() -> F.Column:
    """The product whose page an event shows (type 'product' on /product/<id>), else NULL."""
    number = F.regexp_extract("uri", r"^/product/([0-9]+)", 1)
    return F.when(F.col("event_type") == "product", number.try_cast("long"))


def product_view_conversion(events: DataFrame, items: DataFrame) -> DataFrame:
    """Product page views (event type 'product' on /product/<id>) against
    units sold per product, any order status."""
    views = (
        events.filter(F.col("event_type") == "product")
        .withColumn("product_id", viewed_product())
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers"))
    )
    units = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_units"))
    return views.join(units, "product_id", "left").select(
        "product_id", "views", "viewers",
        F.coalesce("_units", F.lit(0).cast("long")).alias("units_sold"),
        r2(F.coalesce("_units", F.lit(0).cast("long")) / F.col("views") * 100.0).alias("view_to_unit_pct"),
    )


# ------------------------------------------------------------ customers

def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, share and value per RFM segment present."""
    per = segments.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        sum_micros("monetary").alias("_value"),
        F.count("monetary").alias("_valued"),
    )
    value = micros_to_dollars("_value")
    return per.select(
        "customer_segment", "customers",
        _share_of_total("customers").alias("share_pct"),
        value.alias("total_value"),
        r2(safe_div(value, F.col("_valued"))).alias("avg_value"),
    )


def segment_by_channel(segments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Customers and value per (acquisition source, RFM segment)."""
    sources = profiles.select("user_id", "traffic_source")
    per = segments.join(sources, "user_id", "left").groupBy("traffic_source", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        money_sum("monetary").alias("total_value"),
    )
    return per.withColumn("share_of_source_pct", _share_of_total("customers", ["traffic_source"]))


def ltv_by_source(acquisition: DataFrame) -> DataFrame:
    """Users and lifetime value per acquisition source."""
    return acquisition.select(
        "traffic_source", "total_users", "converted_users", "total_ltv", "avg_ltv", "ltv_per_user")


def retention_matrix(cohorts: DataFrame, months: int = 12) -> DataFrame:
    """One row per cohort, columns m0..m<months> with the retention rate."""
    offsets = list(range(months + 1))
    wide = (
        cohorts.filter(F.col("months_since_first_purchase") <= months)
        .groupBy("cohort_month", "cohort_size")
        .pivot("months_since_first_purchase", offsets)
        .agg(F.first("retention_rate"))
    )
    return wide.select("cohort_month", "cohort_size",
                       *[F.col(str(k)).cast("double").alias(f"m{k}") for k in offsets])


def top_customers(profiles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest lifetime value, ties by user id."""
    order = [F.col("lifetime_value").desc(), F.col("user_id").asc()]
    top = profiles.filter(F.col("lifetime_value").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id", "first_name", "last_name", "email", "total_orders", "lifetime_value")


def customer_360(profiles: DataFrame, segments: DataFrame, metrics: DataFrame) -> DataFrame:
    """One wide row per customer: profile, RFM segment and session activity."""
    activity = metrics.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_sessions"),
        F.count_if(F.col("is_converting_session")).alias("_converting"),
        F.max("session_start").alias("last_session_start"),
    )
    return (
        profiles.select("user_id", "traffic_source", "total_orders", "lifetime_value", "customer_status")
        .join(segments.select("user_id", "customer_segment"), "user_id", "left")
        .join(activity, "user_id", "left")
        .select(
            "user_id", "traffic_source", "total_orders", "lifetime_value", "customer_status",
            "customer_segment",
            F.coalesce("_sessions", F.lit(0).cast("long")).alias("sessions"),
            F.coalesce("_converting", F.lit(0).cast("long")).alias("converting_sessions"),
            "last_session_start",
        )
    )


# --------------------------------------------------------------- stock

def inventory_kpis(forecast: DataFrame) -> DataFrame:
    """Products, overstocked and dead-stock counts, mean days of stock."""
    return forecast.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("inventory_status") == "Overstocked").alias("overstocked"),
        F.count_if(F.col("inventory_status") == "No Recent Sales").alias("dead_stock"),
        sum_micros("days_of_stock_remaining").alias("_cover"),
        F.count("days_of_stock_remaining").alias("_covered"),
    ).select("products", "overstocked", "dead_stock",
             r2(safe_div(micros_to_dollars("_cover"), F.col("_covered"))).alias("avg_days_of_stock"))


def inventory_status_share(forecast: DataFrame) -> DataFrame:
    """Products and percent of products per stock status."""
    per = forecast.groupBy("inventory_status").agg(F.count(F.lit(1)).alias("products"))
    return per.withColumn("share_pct", _share_of_total("products"))


def _tied_up(forecast: DataFrame, status: str) -> DataFrame:
    return forecast.filter(F.col("inventory_status") == status).select(
        "product_id", "product_name", "category", "cost", "available_inventory",
        "days_of_stock_remaining", "avg_daily_sales_30d",
        r2(F.col("available_inventory") * F.col("cost")).alias("tied_up_capital"),
    )


def overstocked_products(forecast: DataFrame) -> DataFrame:
    """Overstocked products with the capital tied up in unsold units."""
    return _tied_up(forecast, "Overstocked")


def dead_stock(forecast: DataFrame) -> DataFrame:
    """Products without recent sales with the capital tied up in them."""
    return _tied_up(forecast, "No Recent Sales")


def stock_cover_by_category(forecast: DataFrame) -> DataFrame:
    """Mean days of stock remaining per product category."""
    per = forecast.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("days_of_stock_remaining").alias("with_cover"),
        sum_micros("days_of_stock_remaining").alias("_cover"),
    )
    return per.select("category", "products", "with_cover",
                      r2(safe_div(micros_to_dollars("_cover"), F.col("with_cover"))).alias("avg_days_of_stock"))


def reorder_value(forecast: DataFrame) -> DataFrame:
    """Products to reorder, with quantity and purchase value at cost."""
    return forecast.filter(F.col("recommended_reorder_qty") > 0).select(
        "product_id", "cost", "product_name", "inventory_status", "available_inventory",
        "recommended_reorder_qty",
        r2(F.col("recommended_reorder_qty") * F.col("cost")).alias("reorder_value"),
    )


def inventory_value_by_category(inventory: DataFrame) -> DataFrame:
    """Units, units in stock, their value at cost and units sold per category."""
    in_stock = F.col("sold_at").isNull()
    per = inventory.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(in_stock).alias("in_stock"),
        F.count_if(~in_stock).alias("sold"),
        F.sum(F.when(in_stock, money_micros("cost"))).alias("_stock_cost"),
        F.count_distinct(F.when(in_stock, F.col("product_id"))).alias("products_in_stock"),
    )
    return per.select(
        "product_category", "units", "in_stock", "sold",
        F.coalesce(micros_to_dollars("_stock_cost"), F.lit(0.0)).alias("stock_cost"),
        "products_in_stock",
    )


# ------------------------------------------------------------- products

def top_products(performance: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue and their revenue share."""
    total = performance.agg(F.sum(total_micros("total_revenue"))).scalar()
    order = [F.col("total_revenue").desc(), F.col("product_id").asc(), F.col("cost").asc_nulls_first()]
    top = performance.filter(F.col("total_revenue").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id", "product_name", "category", "cost", "total_revenue", "units_sold",
        "gross_margin_pct",
        r2(safe_div(money_micros("total_revenue"), total) * 100.0).alias("revenue_share_pct"),
    )


def product_portfolio(performance: DataFrame) -> DataFrame:
    """Each sold product's revenue and margin beside its category's margin."""
    totals = performance.groupBy(F.col("category").alias("_category")).agg(
        F.sum(total_micros("gross_profit")).alias("_profit"), F.sum(total_micros("total_revenue")).alias("_revenue"))
    same = F.col("category").eqNullSafe(F.col("_category"))
    return performance.join(totals, same).select(
        "product_id", "cost", "product_name", "category", "total_revenue", "gross_margin_pct",
        r2(safe_div("_profit", "_revenue") * 100.0).alias("category_margin_pct"),
    )


__all__ = [
    "campaign_summary",
    "channel_daily_funnel",
    "conversion_funnel",
    "customer_360",
    "daily_platform_spend",
    "dead_stock",
    "executive_kpis",
    "inventory_kpis",
    "inventory_status_share",
    "inventory_value_by_category",
    "ltv_by_source",
    "overstocked_products",
    "platform_roas",
    "product_portfolio",
    "product_view_conversion",
    "reorder_value",
    "retention_matrix",
    "revenue_spend_trend",
    "segment_by_channel",
    "segment_summary",
    "spend_share",
    "stock_cover_by_category",
    "top_campaigns",
    "top_customers",
    "top_products",
    "viewed_product",
]

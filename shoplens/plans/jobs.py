"""End-to-end jobs: read a folder of raw shop tables and compute one result.

Each job takes the Spark session and the folder holding the raw tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame, except the
build and maintenance jobs, which write tables and return what they wrote.
The analysis lives in ``shoplens.operators``; a job only wires staged inputs
to operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.timeutil import midnight
from shoplens.operators import (
    anomalies,
    approx,
    channels,
    customers,
    demand,
    finance,
    identity,
    journeys,
    marketing,
    operations,
    products,
    quality,
    repurchase,
    reports,
    sessions,
    shelves,
)
from shoplens.plans.tables import load_shop_tables
from shoplens.sources import staging
from shoplens.sources.readers import read_source
from shoplens.sources.schemas import ORDER_STATUSES
from shoplens.sources.sinks import stored

#: Reports are dated as of the day after the four reporting years of the
#: exports (2021-2024) end; pass the run date to report as of another day.
DEFAULT_AS_OF = "2025-01-01"
#: The executive summary covers the last 30 days of the reporting period.
DEFAULT_KPI_DATE = "2024-12-31"
#: The trend chart shows the last reporting year.
DEFAULT_TREND_START, DEFAULT_TREND_END = "2024-01-01", "2024-12-31"
#: Customer segments are compared over the last half year of the reporting period.
DEFAULT_SEGMENTS_FROM = "2024-07-01"
#: Repurchases are forecast for the last quarter of the reporting period.
DEFAULT_FORECAST_DATE = "2024-10-01"


# ------------------------------------------------------------- staging

def stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_orders(read_source(spark, source_dir, "shop_orders"))


def stage_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_order_items(read_source(spark, source_dir, "order_items"))


def stage_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_products(read_source(spark, source_dir, "products"))


def stage_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_users(read_source(spark, source_dir, "shop_users"))


def stage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_events(read_source(spark, source_dir, "web_events"))


def stage_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_inventory(read_source(spark, source_dir, "inventory_items"))


def stage_marketing(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_marketing(read_source(spark, source_dir, "marketing_spend"))


# ------------------------------------------------------------- finance

def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return finance.daily_sales(t.items, t.orders)


def daily_marketing(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return finance.daily_marketing(t.spend)


def daily_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return finance.daily_sales_pnl(t.items, t.orders, t.spend)


def pnl_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return finance.pnl_trends(daily_pnl(spark, source_dir))


def pnl_trends_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return finance.pnl_trends_calendar(daily_pnl(spark, source_dir))


def unusual_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomalies.unusual_days(daily_pnl(spark, source_dir), load_shop_tables(spark, source_dir).events)


def spend_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomalies.spend_effect(pnl_trends_calendar(spark, source_dir), load_shop_tables(spark, source_dir).spend)


def executive_kpis(spark: SparkSession, source_dir: str, as_of=DEFAULT_KPI_DATE) -> DataFrame:
    return reports.executive_kpis(pnl_trends(spark, source_dir), as_of)


def revenue_spend_trend(spark: SparkSession, source_dir: str, start=DEFAULT_TREND_START,
                        end=DEFAULT_TREND_END) -> DataFrame:
    return reports.revenue_spend_trend(pnl_trends(spark, source_dir), start, end)


# ------------------------------------------------------------ sessions

def sessionize(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return sessions.sessionize(t.events)


def session_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return sessions.session_metrics(sessions.sessionize(t.events), t.items)


def conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.conversion_funnel(session_metrics(spark, source_dir))


def channel_daily_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.channel_daily_funnel(session_metrics(spark, source_dir))


def product_view_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return reports.product_view_conversion(t.events, t.items)


def daily_unique_visitors_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return approx.daily_unique_visitors_approx(t.events)


def visitors_by_range(spark: SparkSession, source_dir: str, ranges: list[tuple] | None = None) -> DataFrame:
    """``ranges`` are pairs of first and last dates; by default every month and
    year of the events."""
    summaries = stored(approx.visitor_summaries(load_shop_tables(spark, source_dir).events), "visitors")
    wanted = approx.months_and_years(summaries) if ranges is None else spark.createDataFrame(ranges, "first_date date, last_date date")
    return approx.visitors_by_range(summaries, wanted)


def session_duration_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.session_duration_quantiles_approx(session_metrics(spark, source_dir))


def session_path_top(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    labelled = sessions.sessionize(t.events)
    return journeys.session_path_top(labelled, sessions.session_metrics(labelled, t.items), k)


def abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return journeys.abandoned_carts(sessions.sessionize(t.events), t.items)


def ordered_funnel(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    return journeys.ordered_funnel(load_shop_tables(spark, source_dir).events, days)


# ----------------------------------------------------------- marketing

def campaign_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return marketing.campaign_attribution(sessions.sessionize(t.events), t.items, t.spend)


def last_touch_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return marketing.last_touch_attribution(sessions.sessionize(t.events), t.items, t.spend)


def multi_touch_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return marketing.multi_touch_attribution(sessions.sessionize(t.events), t.items, t.spend)


def attribution_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return marketing.attribution_comparison(sessions.sessionize(t.events), t.items, t.spend)


def data_driven_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return channels.data_driven_attribution(session_metrics(spark, source_dir), load_shop_tables(spark, source_dir).items)


def campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    attribution = marketing.campaign_attribution(sessions.sessionize(t.events), t.items, t.spend)
    return marketing.campaign_performance(attribution, t.spend)


def campaign_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.campaign_summary(campaign_performance(spark, source_dir))


def top_campaigns(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return reports.top_campaigns(campaign_summary(spark, source_dir), k)


def platform_roas(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.platform_roas(campaign_performance(spark, source_dir))


def campaign_reach_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.campaign_reach_approx(campaign_attribution(spark, source_dir))


def spend_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.spend_share(load_shop_tables(spark, source_dir).spend)


def daily_platform_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_platform_spend(load_shop_tables(spark, source_dir).spend)


# ----------------------------------------------------------- customers

def user_acquisition(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return customers.user_acquisition(t.users, t.items)


def ltv_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ltv_by_source(user_acquisition(spark, source_dir))


def customer_profiles(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return customers.customer_profiles(t.users, t.items, as_of)


def rfm_segments(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customers.rfm_segments(customer_profiles(spark, source_dir, as_of))


def rfm_segments_best_high(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customers.rfm_segments_best_high(customer_profiles(spark, source_dir, as_of))


def segment_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.segment_summary(rfm_segments(spark, source_dir, as_of))


def segment_by_channel(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    profiles = customer_profiles(spark, source_dir, as_of)
    return reports.segment_by_channel(customers.rfm_segments(profiles), profiles)


def top_customers(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    return reports.top_customers(customer_profiles(spark, source_dir, as_of), k)


def customer_360(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    profiles = customers.customer_profiles(t.users, t.items, as_of)
    metrics = sessions.session_metrics(sessions.sessionize(t.events), t.items)
    return reports.customer_360(profiles, customers.rfm_segments(profiles), metrics)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.cohort_retention(load_shop_tables(spark, source_dir).items)


def cohort_retention_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return customers.cohort_retention_by_channel(t.items, t.users)


def retention_matrix(spark: SparkSession, source_dir: str, months: int = 12) -> DataFrame:
    return reports.retention_matrix(cohort_retention(spark, source_dir), months)


def segment_migration(spark: SparkSession, source_dir: str, date_from=DEFAULT_SEGMENTS_FROM,
                      date_to=DEFAULT_AS_OF) -> DataFrame:
    t = load_shop_tables(spark, source_dir)

    def segments(day) -> DataFrame:
        past = t.items.filter(F.col("created_at") < midnight(day))
        return customers.rfm_segments_best_high(customers.customer_profiles(t.users, past, day))

    return customers.segment_migration(segments(date_from), segments(date_to))


def repurchase_forecast(spark: SparkSession, source_dir: str, as_of=DEFAULT_FORECAST_DATE) -> DataFrame:
    return repurchase.repurchase_forecast(load_shop_tables(spark, source_dir).items, as_of)


def second_purchase_curve(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return repurchase.second_purchase_curve(t.items, t.users, as_of)


def match_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.match_customers(read_source(spark, source_dir, "shop_users"), load_shop_tables(spark, source_dir).items)


def revenue_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return operations.revenue_by_region(t.items, t.users)


# ------------------------------------------------------------ products

def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return products.product_performance(t.items, t.products)


def top_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return reports.top_products(product_performance(spark, source_dir), k)


def product_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_portfolio(product_performance(spark, source_dir))


def inventory_forecast(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return products.inventory_forecast(t.products, t.inventory, t.items, as_of)


def inventory_kpis(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.inventory_kpis(inventory_forecast(spark, source_dir, as_of))


def inventory_status_share(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.inventory_status_share(inventory_forecast(spark, source_dir, as_of))


def overstocked_products(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.overstocked_products(inventory_forecast(spark, source_dir, as_of))


def dead_stock(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.dead_stock(inventory_forecast(spark, source_dir, as_of))


def stock_cover_by_category(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.stock_cover_by_category(inventory_forecast(spark, source_dir, as_of))


def reorder_value(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.reorder_value(inventory_forecast(spark, source_dir, as_of))


def inventory_value_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.inventory_value_by_category(load_shop_tables(spark, source_dir).inventory)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.products_bought_together(load_shop_tables(spark, source_dir).items)


def lost_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return shelves.lost_sales(t.events, t.inventory, t.items)


def product_cost_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return shelves.product_cost_history(t.inventory, t.items)


def demand_forecast(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return demand.demand_forecast(t.products, t.items, as_of)


def stock_ageing(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return operations.stock_ageing(load_shop_tables(spark, source_dir).inventory, as_of)


def stock_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.stock_movement(load_shop_tables(spark, source_dir).inventory)


# -------------------------------------------------- returns and deliveries

def refund_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return operations.refund_impact(t.items, t.orders)


def delivery_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    centers = read_source(spark, source_dir, "products").select(
        F.col("id").alias("product_id"), "distribution_center_id")
    return operations.delivery_lead_times(t.items, centers)


def reconcile_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return operations.reconcile_revenue(t.items, t.orders)


# ------------------------------------------------------------- quality

def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return quality.check_unique_keys(t.orders, t.items, t.products)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null(load_shop_tables(spark, source_dir).items, "sale_price")


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_shop_tables(spark, source_dir)
    return quality.check_relationship(t.items, "order_id", t.orders, "order_id")


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_accepted_values(load_shop_tables(spark, source_dir).orders, "status",
                                         ORDER_STATUSES)


def check_expressions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_expression(load_shop_tables(spark, source_dir).items, "sale_price >= 0")


def run_quality_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_report(load_shop_tables(spark, source_dir).by_raw_name())

"""Jobs that publish results to analysts: models as SQL views, the dashboards'
datasets as tables, and cleaned copies of the raw tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import customers, finance, marketing, products, quality, reports, sessions
from shoplens.plans.build import define_models
from shoplens.plans.jobs import DEFAULT_AS_OF, DEFAULT_KPI_DATE, DEFAULT_TREND_END, DEFAULT_TREND_START
from shoplens.plans.tables import load_shop_tables
from shoplens.session import run_folder
from shoplens.sources.sinks import publish_view, write_table
from shoplens.sources.staging import STAGING

#: Order in which views show their rows; the other views have none.
VIEW_ORDER = {
    "daily_pnl": "date",
    "pnl_trends": "date",
    "sessionize": "user_id, event_time",
    "session_metrics": "session_start DESC",
    "campaign_performance": "date DESC, attributed_revenue DESC",
    "user_acquisition": "total_ltv DESC",
    "rfm_segments": "rfm_score DESC",
    "cohort_retention": "cohort_month, months_since_first_purchase",
    "product_performance": "total_revenue DESC",
    "inventory_forecast": "days_of_stock_remaining ASC NULLS LAST",
}


def in_view_order(name: str, df: DataFrame) -> DataFrame:
    """``df`` sorted the way the view ``name`` shows it."""
    keys = []
    for key in filter(None, VIEW_ORDER.get(name, "").split(", ")):
        column, _, direction = key.partition(" ")
        keys.append({"": F.asc, "DESC": F.desc, "ASC NULLS LAST": F.asc_nulls_last}[direction](column))
    return df.orderBy(*keys) if keys else df


def publish_models(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Publish the staged tables and the analytical models as views of the
    session, replacing earlier ones, and return each view's columns and rows.

    ``as_of`` dates the models that depend on a day; the default is today in UTC."""
    tables = load_shop_tables(spark, source_dir).check_all()
    names: list[str] = []

    def publish(name: str, df: DataFrame) -> DataFrame:
        publish_view(in_view_order(name, df), name)
        names.append(name)
        return df

    for raw_name, staged in tables.by_raw_name().items():
        publish(STAGING[raw_name][0], staged)
    define_models(tables, as_of or dt.datetime.now(dt.timezone.utc).date(), publish)
    return reduce(DataFrame.unionByName, [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), F.lit(len(spark.table(name).columns)).cast("long").alias("column_count"),
            "row_count")
        for name in names])


def build_dashboards(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the datasets of the four dashboard pages, one table each, replacing
    earlier content, and return the rows of every written table.

    Models that several datasets need are written once to a working folder."""
    target = (target_dir or run_folder(spark, "dashboards")).rstrip("/")
    work = run_folder(spark, "dashboard-models")
    t = load_shop_tables(spark, source_dir).check_all()

    def once(name: str, df: DataFrame) -> DataFrame:
        return write_table(df, f"{work}/{name}")

    trends = once("pnl_trends", finance.pnl_trends(finance.daily_sales_pnl(t.items, t.orders, t.spend)))
    attribution = marketing.campaign_attribution(sessions.sessionize(t.events), t.items, t.spend)
    campaigns = once("campaign_performance", marketing.campaign_performance(attribution, t.spend))
    profiles = once("customer_profiles", customers.customer_profiles(t.users, t.items, as_of))
    stock = once("inventory_forecast", products.inventory_forecast(t.products, t.inventory, t.items, as_of))
    sold = once("product_performance", products.product_performance(t.items, t.products))
    summary = reports.campaign_summary(campaigns)
    pages = {
        1: {"executive_kpis": reports.executive_kpis(trends, DEFAULT_KPI_DATE),
            "revenue_spend_trend": reports.revenue_spend_trend(trends, DEFAULT_TREND_START, DEFAULT_TREND_END),
            "top_campaigns": reports.top_campaigns(summary)},
        2: {"platform_roas": reports.platform_roas(campaigns),
            "spend_share": reports.spend_share(t.spend),
            "daily_platform_spend": reports.daily_platform_spend(t.spend),
            "campaign_summary": summary},
        3: {"segment_summary": reports.segment_summary(customers.rfm_segments(profiles)),
            "ltv_by_source": reports.ltv_by_source(customers.user_acquisition(t.users, t.items)),
            "retention_matrix": reports.retention_matrix(customers.cohort_retention(t.items), 12),
            "top_customers": reports.top_customers(profiles)},
        4: {"inventory_kpis": reports.inventory_kpis(stock),
            "inventory_status_share": reports.inventory_status_share(stock),
            "overstocked_products": reports.overstocked_products(stock),
            "dead_stock": reports.dead_stock(stock),
            "top_products": reports.top_products(sold),
            "product_portfolio": reports.product_portfolio(sold),
            "stock_cover_by_category": reports.stock_cover_by_category(stock)},
    }
    return reduce(DataFrame.unionByName, [
        write_table(df, f"{target}/{name}").agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(page).alias("page"), F.lit(name).alias("dataset"), "rows_written")
        for page, datasets in pages.items() for name, df in datasets.items()])


def clean_sources(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Split every staged table into clean rows, rejected rows and copies.

    Of equal rows one goes on.  Rows that break a quality rule go to
    ``rejects`` (source, the whole row as JSON, the rules it broke), the others
    unchanged to ``clean/<staged table>``.  Returns the counts per source."""
    target = (target_dir or run_folder(spark, "cleaned")).rstrip("/")
    work = run_folder(spark, "checked")
    tables = load_shop_tables(spark, source_dir).check_all().by_raw_name()
    rejects, summary = [], []
    for source, staged in tables.items():
        rows = write_table(quality.with_failed_rules(source, staged.distinct(), tables), f"{work}/{source}")
        broken = F.size("failed_rules") > 0
        write_table(rows.filter(~broken).drop("failed_rules"), f"{target}/clean/{STAGING[source][0]}")
        rejects.append(rows.filter(broken).select(
            F.lit(source).alias("source"),
            F.to_json(F.struct(*staged.columns), {"ignoreNullFields": "false"}).alias("row"), "failed_rules"))
        read = staged.agg(F.count(F.lit(1))).scalar()
        summary.append(rows.agg(F.count(F.lit(1)).alias("_distinct"), F.count_if(broken).alias("rows_rejected")).select(
            F.lit(source).alias("source"), read.alias("rows_read"), (read - F.col("_distinct")).alias("copies_removed"),
            "rows_rejected", (F.col("_distinct") - F.col("rows_rejected")).alias("rows_clean")))
    write_table(reduce(DataFrame.unionByName, rejects), f"{target}/rejects")
    return reduce(DataFrame.unionByName, summary)

"""Jobs that write tables: staging load, nightly build, incremental refresh,
partitioned sessions and order-item quarantine.

Targets default to a fresh folder below the cluster's shared folder
(``spark.checkpoint.dir``); pass ``target_dir`` to write elsewhere.  Written
tables are Parquet folders named after what they hold.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shoplens.operators import customers, finance, marketing, products, quality, sessions
from shoplens.functions.timeutil import midnight
from shoplens.plans.jobs import DEFAULT_AS_OF
from shoplens.plans.tables import ShopTables, load_shop_tables
from shoplens.session import run_folder, shared_dir
from shoplens.sources.readers import RAW_TABLE_NAMES
from shoplens.sources.sinks import refresh_partitions, write_partitioned, write_table
from shoplens.sources.staging import STAGING

#: Default start of the incremental P&L refresh: the last quarter of the
#: reporting period, late enough to pick up returns booked on old orders.
DEFAULT_REFRESH_SINCE = "2024-10-01"


def _target(spark: SparkSession, target_dir: str | None, label: str) -> str:
    return (target_dir or run_folder(spark, label)).rstrip("/")


def load_raw_sources(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Read the seven raw tables with their declared schemas, stage them and
    write each staged table; return one row per source with the rows read
    and the columns kept.

    Every source is checked before anything is written, so a missing
    declared column fails the job without partial output.
    """
    tables = load_shop_tables(spark, source_dir).check_all().by_raw_name()
    target = _target(spark, target_dir, "staged")
    summary = []
    for raw_name, (staged_name, _) in STAGING.items():
        written = write_table(tables[raw_name], f"{target}/{staged_name}")
        summary.append(written.agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(raw_name).alias("source"), F.lit(staged_name).alias("staged"), "rows_read",
            F.lit(len(written.columns)).cast("long").alias("columns_kept")))
    return reduce(DataFrame.unionByName, summary)


def define_models(tables: ShopTables, as_of, keep: Callable[[str, DataFrame], DataFrame]) -> None:
    """Compute the fourteen analytical models in order of need and hand each to
    ``keep`` under its name; models built on others read what ``keep`` returned."""
    sales = keep("daily_sales", finance.daily_sales(tables.items, tables.orders))
    spend = keep("daily_marketing", finance.daily_marketing(tables.spend))
    pnl = keep("daily_pnl", finance.daily_pnl(sales, spend))
    keep("pnl_trends", finance.pnl_trends(pnl))
    labelled = keep("sessionize", sessions.sessionize(tables.events))
    keep("session_metrics", sessions.session_metrics(labelled, tables.items))
    attribution = keep("campaign_attribution",
                       marketing.campaign_attribution(labelled, tables.items, tables.spend))
    keep("campaign_performance", marketing.campaign_performance(attribution, tables.spend))
    keep("user_acquisition", customers.user_acquisition(tables.users, tables.items))
    profiles = keep("customer_profiles", customers.customer_profiles(tables.users, tables.items, as_of))
    keep("rfm_segments", customers.rfm_segments(profiles))
    keep("cohort_retention", customers.cohort_retention(tables.items))
    keep("product_performance", products.product_performance(tables.items, tables.products))
    keep("inventory_forecast",
         products.inventory_forecast(tables.products, tables.inventory, tables.items, as_of))


def build_models(spark: SparkSession, tables: ShopTables, target: str,
                 as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Compute and write the fourteen analytical models; return each written
    table read back.

    Sessions are computed once, written, and read back by the models that
    need them, which also cuts their lineage.
    """
    written: dict[str, DataFrame] = {}

    def save(name: str, df: DataFrame) -> DataFrame:
        written[name] = write_table(df, f"{target}/{name}")
        return written[name]

    define_models(tables, as_of, save)
    return written


def build_all_models(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Nightly build: read and check the raw tables, stage them, write every
    model as a table (replacing earlier content) and return one row per model
    with the rows written, counted from the written table."""
    tables = load_shop_tables(spark, source_dir).check_all()
    written = build_models(spark, tables, _target(spark, target_dir, "models"), as_of)
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("model"), "rows_written")
        for name, df in written.items()
    ])


def refresh_recent_pnl(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                       since=DEFAULT_REFRESH_SINCE) -> DataFrame:
    """Incremental refresh of a date-partitioned daily P&L table.

    When ``target_dir`` holds no table yet, a full build creates it first.
    Then every date on or after ``since`` is recomputed from the current raw
    tables and its partition replaced; older partitions are not touched, and
    a recent date without sales or spend any more loses its row.  Returns the
    whole table after the refresh.
    """
    target = _target(spark, target_dir, "daily_pnl")
    tables = load_shop_tables(spark, source_dir)
    try:
        spark.read.parquet(target)
    except AnalysisException:
        full = finance.daily_sales_pnl(tables.items, tables.orders, tables.spend)
        write_table(full, target, partition_by=["date"])
    since_day = F.lit(str(since)).cast("date")
    recent_items = tables.items.filter(F.col("created_at") >= midnight(since))
    recent_spend = tables.spend.filter(F.col("date") >= since_day)
    recent = finance.daily_pnl(finance.daily_sales(recent_items, tables.orders),
                               finance.daily_marketing(recent_spend))
    return refresh_partitions(recent, target, "date", since).select(*finance.PNL_COLUMNS)


def write_sessions_partitioned(spark: SparkSession, source_dir: str,
                               target_dir: str | None = None) -> DataFrame:
    """Sessionize the web events and write them partitioned by UTC event date,
    clustered by user within each date; return the table read back."""
    tables = load_shop_tables(spark, source_dir)
    labelled = sessions.sessionize(tables.events).withColumn("event_date", F.to_date("event_time"))
    return write_partitioned(labelled, _target(spark, target_dir, "sessions"), "event_date",
                             ["user_id", "event_time"])


def quarantine_order_items(spark: SparkSession, source_dir: str,
                           target_dir: str | None = None) -> DataFrame:
    """Validate order items, write the clean rows and the quarantined rows
    (with the names of the rules they break) as two tables, and return the
    clean table."""
    target = _target(spark, target_dir, "order_items_checked")
    tables = load_shop_tables(spark, source_dir)
    checked = quality.quarantine_order_items(tables.items, tables.orders)
    # Both tables derive from one evaluation of the rules.
    shared_dir(spark)
    checked = checked.checkpoint(eager=True)
    write_table(checked.filter(F.size("failed_rules") > 0), f"{target}/quarantine")
    clean = write_table(checked.filter(F.size("failed_rules") == 0).drop("failed_rules"),
                        f"{target}/clean")
    return clean


__all__ = [
    "RAW_TABLE_NAMES",
    "build_all_models",
    "build_models",
    "define_models",
    "load_raw_sources",
    "quarantine_order_items",
    "refresh_recent_pnl",
    "write_sessions_partitioned",
]

"""Jobs that write tables: loading, nightly build, refresh, partitioned
sessions and quarantine."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoplens.operators import finance, sessions
from shoplens.plans import build
from shoplens.plans.tables import load_shop_tables
from shoplens.sources.readers import MissingColumnError
from shoplens.sources.schemas import RAW_SCHEMAS
from tests.compare import rows_equal


@pytest.fixture()
def workdir():
    with tempfile.TemporaryDirectory(prefix="shoplens-writes-") as d:
        yield d


def _copy_sources(spark, source: str, folder: str, drop: dict[str, str] | None = None,
                  transform: dict | None = None) -> str:
    """Copy the raw tables into ``folder``, optionally dropping a column or
    changing rows, so a test can work on altered input."""
    for name in RAW_SCHEMAS:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if drop and name in drop:
            df = df.drop(drop[name])
        if transform and name in transform:
            df = transform[name](df)
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_missing_declared_column_fails_before_writing(spark, sf001, workdir):
    src = _copy_sources(spark, sf001, f"{workdir}/raw", drop={"products": "sku"})
    target = f"{workdir}/staged"
    with pytest.raises(MissingColumnError):
        build.load_raw_sources(spark, src, target)
    assert not Path(target).exists()
    with pytest.raises(MissingColumnError):
        build.build_all_models(spark, src, f"{workdir}/models")
    assert not Path(f"{workdir}/models").exists()


def test_load_raw_sources_drops_extra_columns(spark, sf001, workdir):
    src = _copy_sources(spark, sf001, f"{workdir}/raw",
                        transform={"shop_orders": lambda df: df.withColumn("extra", F.lit(1))})
    summary = {r["source"]: r for r in build.load_raw_sources(spark, src, f"{workdir}/staged").collect()}
    assert summary["shop_orders"]["columns_kept"] == 9
    assert spark.read.parquet(f"{workdir}/staged/stage_orders").columns[-1] == "num_of_item"
    assert summary["web_events"]["rows_read"] == spark.read.parquet(f"{sf001}/web_events.parquet").count()


def test_refresh_keeps_old_dates_and_drops_stale_ones(spark, sf001, workdir):
    target = f"{workdir}/pnl"
    since = "2024-10-01"
    first = build.refresh_recent_pnl(spark, sf001, target, since=since)
    full = finance.daily_sales_pnl(*[getattr(load_shop_tables(spark, sf001), a)
                                     for a in ("items", "orders", "spend")])
    assert rows_equal(first, full.select(*finance.PNL_COLUMNS))
    before = {r["date"]: r["total_revenue"] for r in first.collect()}

    # New raw tables: every sale and spend row of one recent date removed, and
    # every row of one old date changed (which the refresh must not pick up).
    stale, old = dt.date(2024, 11, 5), dt.date(2023, 3, 7)
    changed = _copy_sources(spark, sf001, f"{workdir}/raw2", transform={
        "order_items": lambda df: df.filter(F.to_date("created_at") != F.lit(stale))
        .withColumn("sale_price", F.when(F.to_date("created_at") == F.lit(old), F.col("sale_price") + 1)
                    .otherwise(F.col("sale_price"))),
        "marketing_spend": lambda df: df.filter(F.col("date") != F.lit(stale)),
    })
    refreshed = build.refresh_recent_pnl(spark, changed, target, since=since)
    dates = {r["date"] for r in refreshed.select("date").collect()}
    assert stale not in dates
    after = {r["date"]: r["total_revenue"] for r in refreshed.collect()}
    assert after[old] == before[old]
    assert all(after[k] == v for k, v in before.items() if k >= dt.date(2024, 10, 1) and k != stale)
    again = build.refresh_recent_pnl(spark, changed, target, since=since)
    assert {r["date"]: r["total_revenue"] for r in again.collect()} == after


def test_partitioned_sessions_read_back_by_date(spark, sf001, workdir):
    table = build.write_sessions_partitioned(spark, sf001, f"{workdir}/sessions")
    labelled = sessions.sessionize(load_shop_tables(spark, sf001).events)
    assert rows_equal(table.drop("event_date"), labelled)
    day = dt.date(2024, 6, 3)
    one_day = spark.read.parquet(f"{workdir}/sessions/event_date={day}")
    assert rows_equal(one_day, labelled.filter(F.to_date("event_time") == F.lit(day)))
    rewritten = build.write_sessions_partitioned(spark, sf001, f"{workdir}/sessions")
    assert rewritten.count() == labelled.count()


def test_build_all_models_rebuild_is_stable(spark, sf001, workdir):
    first = {r["model"]: r["rows_written"] for r in build.build_all_models(spark, sf001, f"{workdir}/m").collect()}
    second = {r["model"]: r["rows_written"] for r in build.build_all_models(spark, sf001, f"{workdir}/m").collect()}
    assert len(first) == 14 and first == second
    assert first["sessionize"] == spark.read.parquet(f"{sf001}/web_events.parquet").count()


def test_quarantine_splits_every_row(spark, odd, workdir):
    clean = build.quarantine_order_items(spark, odd, f"{workdir}/q")
    quarantined = spark.read.parquet(f"{workdir}/q/quarantine")
    total = spark.read.parquet(f"{odd}/order_items.parquet").count()
    assert clean.count() + quarantined.count() == total
    assert quarantined.filter(F.size("failed_rules") == 0).count() == 0
    assert clean.groupBy("order_item_id").count().filter("count > 1").count() == 0

"""Properties that hold on any input: rows kept, order independence, identities."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import customers, finance, products, sessions
from shoplens.plans.tables import load_shop_tables
from tests.compare import rows_equal


@pytest.fixture(scope="module")
def shop(spark, odd):
    return load_shop_tables(spark, odd)


def test_sessionize_keeps_every_row_and_ignores_input_order(shop):
    events = shop.events
    labelled = sessions.sessionize(events)
    assert labelled.count() == events.count()
    shuffled = events.repartition(7, F.rand(seed=3))
    assert rows_equal(sessions.sessionize(shuffled), labelled)


def test_sessionize_does_not_depend_on_bucket_width(shop):
    default = sessions.sessionize(shop.events)
    wide = sessions.sessionize(shop.events, bucket_seconds=1_860)
    minutes = sessions.sessionize(shop.events, bucket_seconds=60)
    assert rows_equal(default, wide) and rows_equal(default, minutes)


def test_pnl_revenue_equals_daily_sales(shop):
    sales = finance.daily_sales(shop.items, shop.orders)
    pnl = finance.daily_sales_pnl(shop.items, shop.orders, shop.spend)
    s = sales.agg(F.sum("total_revenue")).first()[0]
    p = pnl.agg(F.sum("total_revenue")).first()[0]
    assert abs(s - p) < 1e-6


def test_cohort_offset_zero_is_full_retention(shop):
    cohorts = customers.cohort_retention(shop.items)
    zero = cohorts.filter(F.col("months_since_first_purchase") == 0)
    assert zero.filter(F.col("retention_rate") != 100.0).count() == 0
    assert zero.count() == cohorts.select("cohort_month").distinct().count()


def test_quintile_sizes_differ_by_at_most_one(shop):
    profiles = customers.customer_profiles(shop.users, shop.items, "2025-01-01")
    scored = customers.rfm_segments(profiles)
    for col in ("r_score", "f_score", "m_score"):
        sizes = [r["count"] for r in scored.groupBy(col).count().collect()]
        assert max(sizes) - min(sizes) <= 1
        assert sorted(r[col] for r in scored.select(col).distinct().collect()) == [1, 2, 3, 4, 5]


def test_inventory_available_plus_sold_is_total(shop):
    forecast = products.inventory_forecast(shop.products, shop.inventory, shop.items, "2025-01-01")
    bad = forecast.filter(F.col("total_inventory").isNotNull() &
                          (F.col("available_inventory") + F.col("sold_inventory") != F.col("total_inventory")))
    assert bad.count() == 0
    assert forecast.count() == shop.products.count()

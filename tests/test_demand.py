"""The demand forecast beats the last 30 days and never looks ahead."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators.demand import demand_forecast
from shoplens.plans import jobs
from tests.builders import staged, ts


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_beats_recent_sales(spark, request, folder):
    rows = jobs.demand_forecast(spark, request.getfixturevalue(folder), "2025-01-01").toPandas()
    assert not rows.duplicated(["product_id", "window_start"]).any() and (rows["forecast_units"] >= 0).all()
    assert (rows["actual_units"].isna() == (rows["window_start"] == dt.date(2025, 1, 1))).all()
    past = rows[rows["actual_units"].notna()]
    assert past["actual_units"].sum() >= 300
    weight = 1 / (1 + past.groupby("product_id")["actual_units"].transform("mean"))

    def error(column):
        return ((past[column] - past["actual_units"]) ** 2 * weight).mean()

    assert error("forecast_units") < 0.8 * error("recent_units")


def test_later_sales_change_no_forecast(spark, sf001):
    products, items = jobs.stage_products(spark, sf001), jobs.stage_order_items(spark, sf001)
    whole = demand_forecast(products, items, "2025-01-01").filter("window_start <= '2024-07-05'")
    past = demand_forecast(products, items.filter(F.col("created_at") < "2024-07-05"), "2025-01-01").filter("window_start <= '2024-07-05'")
    assert {tuple(r[:3]) for r in whole.collect()} == {tuple(r[:3]) for r in past.collect()}


def test_windows_begin_at_midnight(spark):
    products = staged(spark, "products", [{"id": 1}, {"id": 1}, {"id": 2}])
    items = staged(spark, "order_items", [
        {"id": 1, "product_id": 1, "created_at": ts("05-31", "00:00:00")}, {"id": 2, "product_id": 1, "created_at": ts("05-30", "23:59:59")},
        {"id": 3, "product_id": 1, "created_at": ts("06-30", "00:00:00")}, {"id": 4, "product_id": 9, "created_at": ts("06-29", "23:59:59")},
        {"id": 5, "product_id": 1, "created_at": None}])
    rows = {(r.product_id, str(r.window_start)): (r.forecast_units, r.recent_units, r.actual_units)
            for r in demand_forecast(products, items, "2024-06-30").collect()}
    assert len(rows) == 26
    # Two of the shop's latest units, and shares of 1.9 and 1 of 2.9.
    assert rows[1, "2024-06-30"] == (pytest.approx(2 * 1.9 / 2.9), 1, None)
    assert rows[1, "2024-05-31"] == (1.0, 1, 1)
    assert rows[1, "2024-05-01"] == (0.0, 0, 1) and rows[2, "2024-06-30"] == (0.0, 0, None)

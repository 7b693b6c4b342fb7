"""The repurchase forecast is better than guessing and never looks ahead."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators.repurchase import repurchase_forecast
from shoplens.plans import jobs
from tests.builders import staged, ts


def test_forecast_ranks_and_estimates_better_than_the_overall_share(spark, sf001):
    rows = jobs.repurchase_forecast(spark, sf001).toPandas()
    hit = rows["bought_again"].astype(float)
    ranks, hits = rows["probability"].rank(), hit.sum()
    better = (ranks[hit == 1].sum() - hits * (hits + 1) / 2) / (hits * (len(rows) - hits))
    assert rows["user_id"].is_unique and rows["probability"].between(0, 1).all()
    assert better >= 0.65
    assert ((rows["probability"] - hit) ** 2).mean() < hit.mean() * (1 - hit.mean())


def test_later_purchases_change_no_probability(spark, sf001):
    items = jobs.stage_order_items(spark, sf001)
    whole = repurchase_forecast(items, "2024-10-01").select("user_id", "probability")
    past = repurchase_forecast(items.filter(F.col("created_at") < "2024-10-01"), "2024-10-01")
    assert dict(past.select("user_id", "probability").collect()) == pytest.approx(dict(whole.collect()))


def test_first_customers_have_no_past_to_learn_from(spark):
    items = staged(spark, "order_items", [{"id": 1, "user_id": 7, "created_at": ts("03-01")},
                                          {"id": 2, "user_id": 7, "created_at": ts("03-09")},
                                          {"id": 3, "user_id": None, "created_at": ts("03-01")}])
    assert [tuple(r) for r in repurchase_forecast(items, "2024-03-05").collect()] == [(7, 0.5, True)]

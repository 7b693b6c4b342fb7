"""Approximate queries stay within their stated error of the exact answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import approx, sessions
from shoplens.plans.tables import load_shop_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def shop(spark, request):
    from tests.conftest import data_root

    return load_shop_tables(spark, str(data_root() / request.param))


def _within(approx_value: float, exact: int, rel: float = 0.05) -> bool:
    return abs(approx_value - exact) <= rel * exact


def test_daily_unique_visitors(shop):
    got = approx.daily_unique_visitors_approx(shop.events)
    exact = (shop.events.filter(F.col("created_at").isNotNull())
             .groupBy(F.to_date("created_at").alias("date"))
             .agg(F.count(F.lit(1)).alias("e"), F.count_distinct("user_id").alias("u"),
                  F.count_if(F.col("user_id").isNull()).alias("a")))
    rows = got.join(exact, "date").collect()
    assert len(rows) == got.count() == exact.count()
    for r in rows:
        assert r["events"] == r["e"] and r["anonymous_events"] == r["a"]
        assert _within(r["approx_users"], r["u"])


def test_session_duration_quantiles(shop):
    metrics = sessions.session_metrics(sessions.sessionize(shop.events), shop.items).cache()
    got = {r["traffic_source"]: r for r in approx.session_duration_quantiles_approx(metrics).collect()}
    by_source = {}
    for r in metrics.select("traffic_source", "session_duration_minutes").collect():
        by_source.setdefault(r[0], []).append(r[1])
    assert set(got) == set(by_source)
    for source, values in by_source.items():
        values = sorted(v for v in values if v is not None)
        row = got[source]
        assert row["sessions"] == len(by_source[source])
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
    metrics.unpersist()

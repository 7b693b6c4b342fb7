"""Visitors of date ranges and the effect of ad spend.  Built rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import numpy as np
import pytest

from shoplens.operators.anomalies import spend_effect
from shoplens.operators.approx import months_and_years, visitor_summaries, visitors_by_range
from shoplens.plans import jobs
from tests.builders import staged, ts


def test_visitors_of_months_and_years(spark, sf001):
    exact = {(a, b): (n, users) for a, b, n, users in duckdb.connect().sql(f"""
        WITH e AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, user_id FROM '{sf001}/web_events.parquet' WHERE created_at IS NOT NULL),
        s AS (SELECT CAST(date_trunc(u, day) AS DATE) AS a, CAST(date_trunc(u, day) + CASE u WHEN 'month' THEN INTERVAL 1 MONTH ELSE INTERVAL 1 YEAR END AS DATE) - 1 AS b, user_id
              FROM e, (VALUES ('month'), ('year')) t(u))
        SELECT a, b, COUNT(*), COUNT(DISTINCT user_id) FROM s GROUP BY ALL""").fetchall()}
    rows = jobs.visitors_by_range(spark, sf001).collect()
    assert {(r.first_date, r.last_date) for r in rows} == exact.keys() and len(rows) == len(exact)
    for r in rows:
        events, users = exact[r.first_date, r.last_date]
        assert r.events == events and r.approx_users == pytest.approx(users, rel=0.05)


def test_new_summaries_are_added_to_stored_ones(spark):
    old = staged(spark, "web_events", [{"id": 1, "user_id": 7, "created_at": ts("03-01")}, {"id": 2, "user_id": None, "created_at": ts("03-02")}])
    new = staged(spark, "web_events", [{"id": 3, "user_id": 7, "created_at": ts("03-02")}, {"id": 4, "user_id": 8, "created_at": ts("03-01")},
                                       {"id": 5, "user_id": 9, "created_at": None}])
    stored = visitor_summaries(old).union(visitor_summaries(new))
    days = [dt.date(2024, 3, d) for d in range(1, 6)]
    ranges = spark.createDataFrame([(days[0], days[1]), (days[1], days[1]), (days[3], days[4])], "first_date date, last_date date")
    assert sorted(tuple(r)[2:] for r in visitors_by_range(stored, ranges).collect()) == [(0, 0.0), (2, 1.0), (4, 2.0)]
    assert months_and_years(visitor_summaries(old.limit(0))).count() == 0


def test_spend_effect_equals_a_plain_fit(spark):
    """Two platforms with known effects, one that is always booked together with
    another, and names that differ in case."""
    rng, days = random.Random(3), [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(120)]
    spend, revenue = [], []
    for day in days:
        a, b, c = rng.uniform(0, 900), rng.choice([0.0, 500.0]), rng.uniform(1, 50)
        spend += [{"date": day, "platform": " Google", "spend": a / 2}, {"date": day, "platform": "google ", "spend": a / 2},
                  {"date": day, "platform": "Email", "spend": b}, {"date": day, "platform": "x", "spend": c}, {"date": day, "platform": "y", "spend": 2 * c}]
        revenue.append((day, 3 * a + 0.5 * b + 100 * day.month + 10 * day.weekday() + rng.gauss(0, 5), a, b, c))
    calendar = spark.createDataFrame([r[:2] for r in revenue], "date date, total_revenue double")
    found = {r.platform: r for r in spend_effect(calendar, staged(spark, "marketing_spend", spend)).collect()}
    assert found.keys() == {"google", "email", "x", "y"} and found["x"].revenue_per_dollar is None and found["y"].standard_error is None
    design = np.array([[a, b, c, *(day.month == m for m in range(1, 5)), *(day.weekday() == w for w in range(1, 7))] for day, _, a, b, c in revenue], float)
    y = np.array([r[1] for r in revenue])
    fit, rest, rank, _ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rest[0] / (len(y) - rank))
    for i, name in enumerate(["google", "email"]):
        assert found[name].revenue_per_dollar == pytest.approx(fit[i]) and found[name].standard_error == pytest.approx(errors[i])
    assert found["google"].total_spend == pytest.approx(sum(r[2] for r in revenue))


def test_spend_effect_without_enough_days(spark):
    spend = staged(spark, "marketing_spend", [{"date": dt.date(2024, 1, 1), "platform": "Email", "spend": 5.0}])
    calendar = spark.createDataFrame([(dt.date(2024, 1, 1), 9.0)], "date date, total_revenue double")
    assert [tuple(r) for r in spend_effect(calendar, spend).collect()] == [("email", 5.0, None, None)]

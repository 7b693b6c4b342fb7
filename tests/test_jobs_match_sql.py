"""Every job with a SQL statement of its result returns exactly those rows,
on the sf0.01 sample and on the odd sample (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from shoplens.plans.catalog import JOBS
from shoplens.plans.sql_spec import ORACLE_SQL
from tests.compare import assert_same_rows

BATCH = sorted(n for n in ORACLE_SQL if n in JOBS)


@pytest.mark.parametrize("name", BATCH)
def test_matches_sql_sf001(spark, sf001, name):
    assert_same_rows(JOBS[name](spark, sf001), sf001, ORACLE_SQL[name])


@pytest.mark.parametrize("name", BATCH)
def test_matches_sql_odd(spark, odd, name):
    assert_same_rows(JOBS[name](spark, odd), odd, ORACLE_SQL[name])


@pytest.mark.parametrize("name", ["daily_sales", "session_metrics", "cohort_retention", "customer_profiles",
                                  "channel_daily_funnel"])
def test_results_use_utc_days_whatever_the_session_zone(spark, sf001, name):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    assert_same_rows(JOBS[name](spark, sf001), sf001, ORACLE_SQL[name])
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"

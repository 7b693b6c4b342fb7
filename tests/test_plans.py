"""Plan shape: built-in expressions only, no Cartesian products, pruned and
filtered scans, and no single-task window over event or customer rows."""

from __future__ import annotations

import contextlib
import io

import pytest

from shoplens.plans import jobs


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


EVENT_JOBS = ["sessionize", "session_metrics", "campaign_attribution", "campaign_performance",
              "last_touch_attribution", "multi_touch_attribution", "customer_profiles", "rfm_segments",
              "cohort_retention", "product_performance", "inventory_forecast", "daily_pnl",
              "user_acquisition", "top_products", "daily_platform_spend"]


@pytest.mark.parametrize("name", EVENT_JOBS)
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("name", ["sessionize", "session_metrics", "campaign_attribution", "rfm_segments",
                                  "customer_profiles", "cohort_retention"])
def test_no_single_partition_exchange_over_rows(spark, sf001, name):
    lines = plan_of(getattr(jobs, name)(spark, sf001)).splitlines()
    for i, line in enumerate(lines):
        if "Arguments: SinglePartition" in line:
            # Only the ranking's per-range count table (one row per range) may
            # be gathered into one partition.
            assert "_range" in lines[i - 1] and "_n" in lines[i - 1], f"{name}: {lines[i - 1]}"


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.daily_sales(spark, sf001))
    items_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "sale_price" in line]
    assert items_scan, plan
    assert all("shipped_at" not in line and "inventory_item_id" not in line for line in items_scan)


def test_time_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.inventory_forecast(spark, sf001))
    assert any("PushedFilters" in line and "created_at" in line and "GreaterThanOrEqual" in line
               for line in plan.splitlines()), plan


@pytest.mark.parametrize("name, most", [("run_quality_tests", 12), ("attribution_comparison", 6)])
def test_tables_are_not_read_again_for_each_figure(spark, sf001, name, most):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    scans = [line for line in plan.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert 0 < len(scans) <= most

"""Publishing jobs: views by name, dashboard tables and cleaned sources; and
segment moves between two dates."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from shoplens.operators import customers
from shoplens.plans import jobs, publish
from shoplens.plans.tables import load_shop_tables
from tests.compare import rows_equal


def test_models_are_queryable_by_name_and_sorted(spark, sf001):
    views = {r["view_name"]: r for r in publish.publish_models(spark, sf001, as_of="2025-01-01").collect()}
    assert len(views) == 21
    assert views["stage_orders"]["row_count"] == jobs.stage_orders(spark, sf001).count()
    assert views["stage_orders"]["column_count"] == 9
    rows_equal(spark.sql("SELECT * FROM customer_profiles"), jobs.customer_profiles(spark, sf001))
    revenue = [r[0] for r in spark.sql("SELECT total_revenue FROM product_performance").collect()]
    known = [x for x in revenue if x is not None]
    assert known == sorted(known, reverse=True) and revenue[:len(known)] == known
    cover = [r[0] for r in spark.sql("SELECT days_of_stock_remaining FROM inventory_forecast").collect()]
    known = [x for x in cover if x is not None]
    assert known == sorted(known) and cover[:len(known)] == known


def test_dashboard_tables_hold_their_reports(spark, sf001, tmp_path):
    built = publish.build_dashboards(spark, sf001, str(tmp_path / "d")).collect()
    assert [sum(r["page"] == p for r in built) for p in (1, 2, 3, 4)] == [3, 4, 4, 7]
    for r in built:
        report = getattr(jobs, r["dataset"])(spark, sf001)
        table = spark.read.parquet(str(tmp_path / "d" / r["dataset"]))
        assert table.columns == report.columns and table.count() == r["rows_written"]
        rows_equal(table, report)


def test_cleaned_sources_add_up_and_keep_no_failing_row(spark, odd, tmp_path):
    counts = {r["source"]: r for r in publish.clean_sources(spark, odd, str(tmp_path / "c")).collect()}
    staged = load_shop_tables(spark, odd).by_raw_name()
    for name, r in counts.items():
        assert r["rows_read"] == staged[name].count()
        assert r["copies_removed"] == r["rows_read"] - staged[name].distinct().count()
        assert r["copies_removed"] + r["rows_rejected"] + r["rows_clean"] == r["rows_read"]
    items = spark.read.parquet(str(tmp_path / "c/clean/stage_order_items"))
    good = staged["order_items"].distinct().filter("sale_price >= 0 and order_id is not null").join(
        staged["shop_orders"].select("order_id").distinct(), "order_id", "left_semi")
    rows_equal(items, good.select(items.columns))
    rejects = spark.read.parquet(str(tmp_path / "c/rejects")).filter("source = 'products'").collect()
    assert len(rejects) == counts["products"]["rows_rejected"] > 0
    assert all(set(json.loads(r["row"])) == set(staged["products"].columns) and r["failed_rules"] for r in rejects)


def test_segment_moves(spark):
    schema = "user_id long, monetary double, customer_segment string"
    before = spark.createDataFrame([(1, 5.0, "Lost"), (2, 5.0, "Lost"), (3, 5.0, "Champions")], schema)
    after = spark.createDataFrame([(1, 10.0, "Lost"), (2, None, "At Risk"), (3, 7.5, "Champions"),
                                   (4, 2.5, "Lost"), (5, 1.0, "Lost")], schema)
    moves = {(r[0], r[1]): tuple(r)[2:] for r in customers.segment_migration(before, after).collect()}
    assert moves == {("Lost", "Lost"): (1, 10.0, 50.0), ("Lost", "At Risk"): (1, None, 50.0),
                     ("Champions", "Champions"): (1, 7.5, 100.0), (None, "Lost"): (2, 3.5, 100.0)}


def test_segment_migration_counts_every_customer_once(spark, sf001):
    moved = jobs.segment_migration(spark, sf001).agg(F.sum("customers")).first()[0]
    assert moved == jobs.rfm_segments_best_high(spark, sf001).count()

"""Results that must not change with the number of rows or the size of sums."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators import finance
from shoplens.operators.ranking import exact_ntile
from shoplens.sources.sinks import write_partitioned


def test_tiles_of_many_customers(spark):
    """More rows than the sample from which range borders are drawn."""
    rows = spark.range(20_003, numPartitions=7).select(
        F.col("id").alias("user_id"), F.pmod(F.xxhash64("id"), F.lit(500)).alias("value"))
    order = [F.col("value").desc(), F.col("user_id").asc()]
    expected = rows.select("user_id", F.ntile(5).over(Window.orderBy(*order)).alias("expected"))
    found = exact_ntile(rows, order, 5, "tile", "user_id").join(expected, "user_id")
    assert found.count() == 20_003
    assert found.filter("tile <> expected").count() == 0


def test_totals_beyond_a_long(spark):
    """Running totals of days with trillions of dollars."""
    pnl = spark.sql("""select date_add(date'2024-01-01', cast(id * 2 as int)) as date, 6e12 as total_revenue,
                       1L as total_orders, 1L as total_items_sold, 5e12D as total_ad_spend, 1e12D as gross_profit,
                       1.2D as roas, 1.0D as cost_per_order, 1L as total_clicks, 1L as total_impressions from range(3)""")
    pnl = pnl.withColumn("total_revenue", F.col("total_revenue").cast("double"))
    for name in finance.PNL_COLUMNS:
        if name not in pnl.columns:
            pnl = pnl.withColumn(name, F.lit(1.0))
    assert finance.pnl_trends(pnl).agg(F.max("cumulative_revenue")).first()[0] == 1.8e13
    days = finance.pnl_trends_calendar(pnl).orderBy("date").collect()
    assert [d.total_revenue for d in days] == [6e12, 0, 6e12, 0, 6e12]
    assert days[-1].cumulative_revenue == 1.8e13


def test_rewriting_replaces_all_dates(spark, tmp_path):
    rows = spark.sql("select explode(sequence(date'2024-01-01', date'2024-01-03')) as day, 1 as n")
    target = str(tmp_path / "table")
    assert write_partitioned(rows, target, "day", ["n"]).count() == 3
    one = write_partitioned(rows.filter("day = '2024-01-02'"), target, "day", ["n"])
    assert [str(r.day) for r in one.collect()] == ["2024-01-02"]

"""Publishing a result as a view, writing tables, and the command line."""

from __future__ import annotations

import tempfile

from shoplens.__main__ import main
from shoplens.operators import finance
from shoplens.plans.tables import load_shop_tables
from shoplens.sources.sinks import publish_view, write_table
from tests.compare import rows_equal


def test_publish_view_is_queryable(spark, sf001):
    t = load_shop_tables(spark, sf001)
    publish_view(finance.daily_sales(t.items, t.orders), "daily_sales_view")
    total = spark.sql("SELECT SUM(items_sold) AS n FROM daily_sales_view").first()["n"]
    assert total == finance.daily_sales(t.items, t.orders).agg({"items_sold": "sum"}).first()[0]


def test_write_table_round_trip_and_append(spark, sf001):
    t = load_shop_tables(spark, sf001)
    marketing = finance.daily_marketing(t.spend)
    with tempfile.TemporaryDirectory(prefix="shoplens-sink-") as d:
        written = write_table(marketing, f"{d}/m")
        assert rows_equal(written, marketing)
        appended = write_table(marketing, f"{d}/m", mode="append")
        assert appended.count() == 2 * marketing.count()


def test_command_line_lists_and_runs(sf001, capsys):
    assert main(["list"]) == 0
    assert "daily_pnl" in capsys.readouterr().out.split()
    assert main(["run", "daily_marketing", sf001]) == 0
    assert capsys.readouterr().out.strip().splitlines()[-1] == "1461"


def test_date_spine_covers_every_day_and_dimension(spark):
    from shoplens.operators.finance import date_spine

    spine = date_spine(spark, "2024-02-27", "2024-03-01", "platform", ["Google", "Email"])
    rows = sorted((r["date"].isoformat(), r["platform"]) for r in spine.collect())
    days = ["2024-02-27", "2024-02-28", "2024-02-29", "2024-03-01"]
    assert rows == sorted((d, p) for d in days for p in ("Google", "Email"))
    assert date_spine(spark, "2024-03-01", "2024-03-01").count() == 1


def test_scale_conf_sizes_partitions():
    from shoplens.session import scale_conf

    conf = scale_conf(40 * 1024 ** 4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 163_840
    assert int(scale_conf(1024, 8)["spark.sql.shuffle.partitions"]) == 16

"""Hand-worked cases: small made-up shops whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import customers, finance, products, quality, sessions
from tests.builders import d, staged, ts

AS_OF = "2024-06-01"


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


# ---------------------------------------------------------------- P&L

@pytest.fixture(scope="module")
def pnl_inputs(spark):
    orders = staged(spark, "shop_orders", [
        {"order_id": 1, "status": "Complete"}, {"order_id": 2, "status": "Cancelled"},
        {"order_id": 3, "status": "Shipped"}, {"order_id": 4, "status": None}])
    items = staged(spark, "order_items", [
        {"id": 1, "order_id": 1, "created_at": ts("03-01"), "sale_price": 60.0},
        {"id": 2, "order_id": 1, "created_at": ts("03-01"), "sale_price": 40.0},
        {"id": 3, "order_id": 2, "created_at": ts("03-01"), "sale_price": 500.0},
        {"id": 4, "order_id": 3, "created_at": ts("03-04"), "sale_price": 50.0},
        {"id": 5, "order_id": 4, "created_at": ts("03-04"), "sale_price": 70.0},
        {"id": 6, "order_id": 99, "created_at": ts("03-04"), "sale_price": 80.0}])
    spend = staged(spark, "marketing_spend", [
        {"date": d("03-01"), "campaign_id": "c1", "platform": "Google", "spend": 30.0, "clicks": 20,
         "impressions": 1000},
        {"date": d("03-01"), "campaign_id": "c1", "platform": "Email", "spend": 10.0, "clicks": 0,
         "impressions": 0},
        {"date": d("03-02"), "campaign_id": "c2", "platform": "Google", "spend": 25.0, "clicks": 10,
         "impressions": 500}])
    return items, orders, spend


def test_pnl_and_trends(pnl_inputs):
    items, orders, spend = pnl_inputs
    trends = _by(finance.pnl_trends(finance.daily_sales_pnl(items, orders, spend)), "date")
    assert sorted(trends) == [d("03-01"), d("03-02"), d("03-04")]
    first, second, third = trends[d("03-01")], trends[d("03-02")], trends[d("03-04")]
    assert (first["total_revenue"], first["total_orders"], first["items_sold"]) == (100.0, 1, 2)
    assert (first["total_ad_spend"], first["gross_profit"], first["roas"], first["cpa"]) == (40.0, 60.0, 2.5, 40.0)
    assert (second["total_revenue"], second["gross_profit"], second["roas"], second["cpa"]) == (0.0, -25.0, 0.0, None)
    assert (third["total_revenue"], third["roas"], third["cpa"]) == (50.0, None, 0.0)
    assert [trends[k]["revenue_7day_ma"] for k in sorted(trends)] == [100.0, 50.0, 50.0]
    assert [trends[k]["roas_7day_ma"] for k in sorted(trends)] == [2.5, 1.25, 1.25]
    assert [trends[k]["revenue_vs_7day_avg_pct"] for k in sorted(trends)] == [0.0, -100.0, 0.0]
    assert [trends[k]["cumulative_profit"] for k in sorted(trends)] == [60.0, 35.0, 85.0]


def test_moving_average_frame_is_seven_rows(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=2 * k), float(10 * (k + 1))) for k in range(8)]
    sales = spark.createDataFrame(rows, "date date, total_revenue double").withColumns({
        "total_orders": F.lit(1).cast("long"), "items_sold": F.lit(1).cast("long")})
    marketing_days = spark.createDataFrame([], "date date, total_spend double, total_clicks long, "
                                               "total_impressions long")
    trends = finance.pnl_trends(finance.daily_pnl(sales, marketing_days))
    last = trends.orderBy(F.desc("date")).first()
    assert last["revenue_7day_ma"] == 50.0


def test_calendar_trends_fill_gaps(pnl_inputs):
    items, orders, spend = pnl_inputs
    cal = _by(finance.pnl_trends_calendar(finance.daily_sales_pnl(items, orders, spend)), "date")
    assert sorted(cal) == [d("03-01"), d("03-02"), d("03-03"), d("03-04")]
    assert cal[d("03-03")]["total_revenue"] == 0.0 and cal[d("03-03")]["roas"] is None
    assert cal[d("03-04")]["revenue_7day_ma"] == 150.0 / 4


# ------------------------------------------------------------ sessions

@pytest.fixture(scope="module")
def web(spark):
    events = staged(spark, "web_events", [
        {"id": 1, "user_id": 7, "created_at": ts("03-01", "10:00:00"), "event_type": "home",
         "traffic_source": "Email", "uri": "/"},
        {"id": 2, "user_id": 7, "created_at": ts("03-01", "10:30:59"), "event_type": "product",
         "traffic_source": "Email", "uri": "/p"},
        {"id": 3, "user_id": 7, "created_at": ts("03-01", "10:35:00"), "event_type": "cart",
         "traffic_source": "Email", "uri": "/c"},
        {"id": 4, "user_id": 7, "created_at": ts("03-01", "10:40:00"), "event_type": "purchase",
         "traffic_source": "Adwords", "uri": "/buy"},
        {"id": 5, "user_id": 7, "created_at": ts("03-01", "11:11:00"), "event_type": "purchase",
         "traffic_source": "Email", "uri": "/buy"},
        {"id": 6, "user_id": 7, "created_at": ts("03-01", "20:00:00"), "event_type": "home",
         "traffic_source": "Organic", "uri": "/"},
        {"id": 7, "user_id": None, "created_at": ts("03-01", "01:00:00"), "event_type": "home", "uri": "/"},
        {"id": 8, "user_id": None, "created_at": ts("03-01", "06:00:00"), "event_type": "home", "uri": "/x"},
    ]).withColumns({"browser": F.lit("Chrome"), "state": F.lit("s"), "city": F.lit("c")})
    items = staged(spark, "order_items", [
        {"id": 1, "order_id": 10, "user_id": 7, "created_at": ts("03-01", "10:40:00"), "sale_price": 60.0},
        {"id": 2, "order_id": 10, "user_id": 7, "created_at": ts("03-01", "10:40:01"), "sale_price": 40.0}])
    return events, items


def test_sessionize_gap_is_whole_minutes(web):
    events, _ = web
    labelled = {r["event_id"]: r for r in sessions.sessionize(events).collect()}
    assert [labelled[i]["session_id"] for i in range(1, 7)] == ["7-1", "7-1", "7-1", "7-1", "7-2", "7-3"]
    assert [labelled[i]["is_new_session"] for i in range(1, 7)] == [1, 0, 0, 0, 1, 1]
    assert labelled[7]["session_id"] is None and labelled[7]["user_session_number"] == 1
    assert labelled[8]["user_session_number"] == 2


def test_session_metrics(web):
    events, items = web
    m = {r["session_id"]: r for r in sessions.session_metrics(sessions.sessionize(events), items).collect()}
    one = m["7-1"]
    assert (one["session_duration_minutes"], one["total_events"], one["landing_page"], one["exit_page"]) == \
        (40, 4, "/", "/buy")
    assert (one["add_to_cart_rate"], one["cart_to_purchase_rate"], one["overall_conversion_rate"]) == \
        (100.0, 100.0, 100.0)
    assert (one["events_per_minute"], one["session_revenue"], one["is_converting_session"]) == (0.1, 100.0, True)
    assert one["traffic_source"] == "Email"
    two, three = m["7-2"], m["7-3"]
    assert (two["session_duration_minutes"], two["events_per_minute"], two["add_to_cart_rate"]) == (0, 1.0, 0.0)
    assert (three["session_revenue"], three["is_converting_session"]) == (100.0, True)
    anon = m[None]
    assert (anon["session_duration_minutes"], anon["orders_placed"], anon["session_revenue"],
            anon["is_converting_session"]) == (300, 0, None, False)


def test_ties_at_one_instant_order_by_id(spark):
    events = staged(spark, "web_events", [
        {"id": 2, "user_id": 1, "created_at": ts("03-01"), "uri": "/second"},
        {"id": 1, "user_id": 1, "created_at": ts("03-01"), "uri": "/first"}])
    empty_items = staged(spark, "order_items", [])
    row = sessions.session_metrics(sessions.sessionize(events), empty_items).first()
    assert (row["landing_page"], row["exit_page"]) == ("/first", "/second")


# ---------------------------------------------------------- attribution


# ------------------------------------------------------------ customers

@pytest.fixture(scope="module")
def shop_customers(spark):
    as_of = dt.date.fromisoformat(AS_OF)
    days_before = {1: 1, 2: 30, 3: 31, 4: 90, 5: 91}
    orders_of = {1: 5, 2: 4, 3: 3, 4: 2, 5: 1}
    users = staged(spark, "shop_users", [
        {"id": u, "traffic_source": "Search" if u <= 3 else "Email", "created_at": ts("01-01")}
        for u in range(1, 7)])
    rows, item_id = [], 0
    for user, n in orders_of.items():
        last = dt.datetime.combine(as_of - dt.timedelta(days=days_before[user]), dt.time(12),
                                   tzinfo=dt.timezone.utc)
        for k in range(n):
            item_id += 1
            rows.append({"id": item_id, "order_id": user * 100 + k, "user_id": user,
                         "created_at": last, "sale_price": 100.0})
    return users, staged(spark, "order_items", rows)


def test_profiles_and_segments(shop_customers):
    users, items = shop_customers
    profiles = customers.customer_profiles(users, items, AS_OF)
    p = _by(profiles, "user_id")
    assert [p[u]["customer_status"] for u in range(1, 7)] == \
        ["Active", "Active", "At Risk", "At Risk", "Churned", "Never Purchased"]
    assert p[6]["total_orders"] == 0 and p[6]["lifetime_value"] is None
    shipped = _by(customers.rfm_segments(profiles), "user_id")
    assert [(shipped[u]["r_score"], shipped[u]["f_score"], shipped[u]["m_score"]) for u in range(1, 6)] == \
        [(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 4, 4), (5, 5, 5)]
    assert [shipped[u]["customer_segment"] for u in range(1, 6)] == \
        ["Lost", "Lost", "Loyal Customers", "Champions", "Champions"]
    best = _by(customers.rfm_segments_best_high(profiles), "user_id")
    assert [best[u]["customer_segment"] for u in range(1, 6)] == \
        ["Champions", "Champions", "Loyal Customers", "Lost", "Lost"]
    assert 6 not in shipped


def test_user_acquisition(shop_customers):
    users, items = shop_customers
    email = _by(customers.user_acquisition(users, items), "traffic_source")["Email"]
    assert (email["total_users"], email["converted_users"], email["conversion_rate"], email["total_ltv"],
            email["avg_ltv"], email["ltv_per_user"]) == (3, 2, 66.67, 300.0, 150.0, 100.0)


def test_identical_customers_get_ntile_tiles(spark):
    users = staged(spark, "shop_users", [{"id": u, "created_at": ts("01-01")} for u in range(1, 8)])
    items = staged(spark, "order_items", [
        {"id": u, "order_id": u, "user_id": u, "created_at": ts("05-01"), "sale_price": 10.0}
        for u in range(1, 8)])
    scored = _by(customers.rfm_segments(customers.customer_profiles(users, items, AS_OF)), "user_id")
    assert [scored[u]["r_score"] for u in range(1, 8)] == [1, 1, 2, 2, 3, 4, 5]


def test_future_order_is_active(spark):
    users = staged(spark, "shop_users", [{"id": 1, "created_at": ts("01-01")}])
    items = staged(spark, "order_items", [
        {"id": 1, "order_id": 1, "user_id": 1, "created_at": ts("06-02"), "sale_price": 1.0}])
    row = customers.customer_profiles(users, items, AS_OF).first()
    assert (row["days_since_last_order"], row["customer_status"]) == (-1, "Active")


def test_cohorts(spark):
    rows = [(1, "01-31", 10.0), (1, "02-01", 20.0), (1, "02-15", 30.0), (2, "01-05", 40.0),
            (2, "04-01", 5.0), (3, "01-20", 10.0)]
    items = staged(spark, "order_items", [
        {"id": i, "order_id": i, "user_id": u, "created_at": ts(day), "sale_price": p}
        for i, (u, day, p) in enumerate(rows)])
    cells = _by(customers.cohort_retention(items), "months_since_first_purchase")
    assert sorted(cells) == [0, 1, 3]
    assert {r["cohort_month"] for r in cells.values()} == {d("01-01")}
    assert [(cells[k]["customers_active"], cells[k]["cohort_size"], cells[k]["retention_rate"],
             cells[k]["revenue"], cells[k]["avg_order_value"]) for k in (0, 1, 3)] == \
        [(3, 3, 100.0, 60.0, 20.0), (1, 3, 33.33, 50.0, 50.0), (1, 3, 33.33, 5.0, 5.0)]


# --------------------------------------------------------------- stock

def test_inventory_forecast_cases(spark):
    as_of = dt.date.fromisoformat(AS_OF)
    recent = dt.datetime.combine(as_of - dt.timedelta(days=3), dt.time(9), tzinfo=dt.timezone.utc)
    # product id -> (units sold recently, units in stock, has inventory rows)
    cases = {1: (30, 6, True), 2: (30, 7, True), 3: (30, 14, True), 4: (30, 30, True),
             5: (1, 1, True), 6: (0, 5, True), 7: (3, 0, False)}
    prods = staged(spark, "products", [
        {"id": p, "name": f"p{p}", "cost": 20.0, "retail_price": 50.0, "department": "Men"}
        for p in cases])
    inv_rows, item_rows, next_id = [], [], 0
    for p, (sold, stock, has_rows) in cases.items():
        for _ in range(stock if has_rows else 0):
            next_id += 1
            inv_rows.append({"id": next_id, "product_id": p, "created_at": recent})
        for _ in range(sold):
            next_id += 1
            item_rows.append({"id": next_id, "order_id": next_id, "product_id": p, "created_at": recent,
                              "sale_price": 50.0})
    inventory = staged(spark, "inventory_items", inv_rows)
    items = staged(spark, "order_items", item_rows)
    f = _by(products.inventory_forecast(prods, inventory, items, AS_OF), "product_id")
    got = [(f[p]["avg_daily_sales_30d"], f[p]["days_of_stock_remaining"], f[p]["inventory_status"],
            f[p]["recommended_reorder_qty"]) for p in sorted(cases)]
    assert got == [
        (1.0, 6.0, "Critical - Reorder Now", 24.0),
        (1.0, 7.0, "Low - Reorder Soon", 23.0),
        (1.0, 14.0, "Normal", 16.0),
        (1.0, 30.0, "Overstocked", 0.0),
        (0.03, 33.3, "Overstocked", 0.0),
        (0.0, None, "No Recent Sales", 0.0),
        (0.1, None, "Overstocked", None),
    ]
    assert f[1]["margin_pct"] == 60.0


def test_velocity_window_edges(spark):
    as_of = dt.date.fromisoformat(AS_OF)

    def at(days: int) -> dt.datetime:
        return dt.datetime.combine(as_of + dt.timedelta(days=days), dt.time(0), tzinfo=dt.timezone.utc)

    prods = staged(spark, "products", [{"id": 1, "name": "p", "department": "Men"}])
    items = staged(spark, "order_items", [
        {"id": 1, "order_id": 1, "product_id": 1, "created_at": at(-30)},
        {"id": 2, "order_id": 2, "product_id": 1, "created_at": at(1)},
        {"id": 3, "order_id": 3, "product_id": 1, "created_at": at(-31)}])
    row = products.inventory_forecast(prods, staged(spark, "inventory_items", []), items, AS_OF).first()
    assert row["units_sold_30d"] == 2


def test_product_performance_case(spark):
    prods = staged(spark, "products", [
        {"id": 1, "name": "p", "cost": 20.0, "retail_price": 50.0, "department": "Men"},
        {"id": 2, "name": "unsold", "cost": 1.0, "retail_price": 2.0, "department": "Men"}])
    items = staged(spark, "order_items", [
        {"id": 1, "order_id": 5, "product_id": 1, "status": "Cancelled", "created_at": ts("03-01"),
         "sale_price": 50.0},
        {"id": 2, "order_id": 5, "product_id": 1, "status": "Cancelled", "created_at": ts("03-01"),
         "sale_price": 40.0}])
    perf = _by(products.product_performance(items, prods), "product_id")
    assert list(perf) == [1]
    row = perf[1]
    assert (row["total_orders"], row["total_revenue"], row["units_sold"], row["gross_profit"],
            row["avg_sale_price"], row["gross_margin_pct"]) == (1, 90.0, 2, 50.0, 45.0, 55.56)


# ------------------------------------------------------------- quality

def test_quality_report_counts(spark):
    users = staged(spark, "shop_users", [{"id": 1}])
    orders = staged(spark, "shop_orders", [
        {"order_id": 1, "user_id": 1, "status": "Complete", "created_at": ts("03-01")},
        {"order_id": 1, "user_id": 1, "status": "Shipped", "created_at": ts("03-01")},
        {"order_id": None, "user_id": 1, "status": "Complete", "created_at": ts("03-01")},
        {"order_id": None, "user_id": 9, "status": "Pending", "created_at": ts("03-01")},
        {"order_id": 3, "user_id": None, "status": None, "created_at": ts("03-01")}])
    items = staged(spark, "order_items", [
        {"id": 1, "order_id": 1, "sale_price": 0.0}, {"id": 2, "order_id": 1, "sale_price": -1.0},
        {"id": 3, "order_id": 3, "sale_price": None}])
    empty_spend = staged(spark, "marketing_spend", [])
    empty_products = staged(spark, "products", [])
    report = {(r["table_name"], r["column_name"], r["rule"]): r["failures"]
              for r in quality.quality_report({
                  "shop_orders": orders, "order_items": items, "shop_users": users,
                  "marketing_spend": empty_spend, "products": empty_products}).collect()}
    assert len(report) == 21
    assert report[("shop_orders", "order_id", "unique")] == 1
    assert report[("shop_orders", "order_id", "not_null")] == 2
    assert report[("shop_orders", "user_id", "not_null")] == 1
    assert report[("shop_orders", "user_id", "relationships")] == 1
    assert report[("shop_orders", "status", "accepted_values")] == 1
    assert report[("order_items", "sale_price", "not_null")] == 1
    assert report[("order_items", "sale_price", "expression")] == 1
    assert quality.check_accepted_values(orders, "status", ["Complete", "Shipped"]).collect()[0]["status"] \
        == "Pending"


def test_quarantine_accounts_for_every_row(spark):
    orders = staged(spark, "shop_orders", [{"order_id": 1, "status": "Complete"}])
    row = {"order_id": 1, "sale_price": 5.0, "created_at": ts("03-01")}
    items = staged(spark, "order_items", [
        {"id": 1, **row}, {"id": 1, **row},                     # exact repeat: one copy is clean
        {"id": 2, **row}, {"id": 2, **row, "sale_price": 6.0},  # differing rows share an id: both fail
        {"id": None, **row}, {"id": 3, **row, "order_id": 42}, {"id": 4, **row, "sale_price": -2.0}])
    checked = quality.quarantine_order_items(items, orders).collect()
    assert len(checked) == 7
    clean = [r for r in checked if not r["failed_rules"]]
    assert [r["order_item_id"] for r in clean] == [1]
    reasons = sorted(tuple(r["failed_rules"]) for r in checked if r["failed_rules"])
    assert ("order_item_id_unique",) in reasons and ("order_id_relationships",) in reasons
    assert ("order_item_id_not_null",) in reasons and ("sale_price_non_negative",) in reasons
    assert reasons.count(("order_item_id_unique",)) == 3

"""SQL statements of results that need a moment's state or an order of steps.

As in ``shoplens.plans.sql_spec``, they follow the definitions and compare rows
with rows, where the jobs carry values along timelines.
"""

from __future__ import annotations

AS_OF = "2025-01-01"


def _day(x: str) -> str:
    return f"CAST(timezone('UTC', {x}) AS DATE)"


def _micros(x: str) -> str:
    return f"CAST(ROUND(({x}) * 1000000) AS BIGINT)"


LOST_SALES_SQL = f"""
WITH views AS (
  SELECT row_number() OVER () AS n, TRY_CAST(regexp_extract(uri, '^/product/([0-9]+)', 1) AS BIGINT) AS product_id, created_at
  FROM web_events WHERE event_type = 'product' AND created_at IS NOT NULL),
met AS (
  SELECT n, v.product_id, bool_or(i.created_at <= v.created_at AND (i.sold_at > v.created_at OR i.sold_at IS NULL)) AS in_stock
  FROM views v JOIN inventory_items i USING (product_id) GROUP BY ALL),
seen AS (SELECT product_id, COUNT(*) AS views, COUNT(*) FILTER (NOT in_stock) AS views_out_of_stock FROM met GROUP BY ALL),
sold AS (SELECT product_id, COUNT(*) AS units, CAST(SUM({_micros('sale_price')}) AS DOUBLE) / 1e6 AS revenue FROM order_items GROUP BY ALL)
SELECT product_id, views, views_out_of_stock, COALESCE(units, 0) AS units_sold,
  views_out_of_stock * COALESCE(units, 0) / NULLIF(views - views_out_of_stock, 0) AS lost_units,
  views_out_of_stock * COALESCE(revenue, 0) / NULLIF(views - views_out_of_stock, 0) AS lost_revenue
FROM seen LEFT JOIN sold USING (product_id)"""

PRODUCT_COST_HISTORY_SQL = f"""
WITH stocked AS (
  SELECT product_id, created_at, arg_max(cost, id) AS cost FROM inventory_items WHERE cost IS NOT NULL GROUP BY ALL),
changes AS (
  SELECT *, lag(cost) OVER (PARTITION BY product_id ORDER BY created_at) AS before FROM stocked
  QUALIFY before IS NULL OR before <> cost),
periods AS (
  SELECT product_id, cost, created_at AS valid_from, lead(created_at) OVER (PARTITION BY product_id ORDER BY created_at) AS valid_to,
    before IS NULL AS is_first FROM changes)
SELECT p.product_id, cost, valid_from, valid_to, COUNT(o.id) AS units_sold,
  COALESCE(CAST(SUM({_micros('sale_price')}) AS DOUBLE) / 1e6, 0) AS revenue,
  COALESCE(CAST(SUM({_micros('sale_price')} - {_micros('cost')}) AS DOUBLE) / 1e6, 0) AS margin
FROM periods p LEFT JOIN order_items o ON o.product_id = p.product_id
  AND (o.created_at >= valid_from OR is_first) AND (o.created_at < valid_to OR valid_to IS NULL)
GROUP BY ALL"""

ORDERED_FUNNEL_SQL = f"""
WITH e AS (SELECT DISTINCT id, user_id, created_at, event_type FROM web_events
  WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND event_type IN ('product', 'cart', 'purchase')),
carts AS (
  SELECT c.user_id, c.created_at, c.id, MIN(b.created_at) AS bought
  FROM e c LEFT JOIN e b ON b.user_id = c.user_id AND b.event_type = 'purchase' AND (b.created_at, b.id) > (c.created_at, c.id)
  WHERE c.event_type = 'cart' GROUP BY ALL),
views AS (
  SELECT CAST(date_trunc('month', {_day('v.created_at')}) AS DATE) AS month, v.user_id,
    bool_or(c.id IS NOT NULL) AS carted, COALESCE(bool_or(bought <= v.created_at + INTERVAL 168 HOURS), FALSE) AS bought
  FROM e v LEFT JOIN carts c ON c.user_id = v.user_id AND (c.created_at, c.id) > (v.created_at, v.id)
    AND c.created_at <= v.created_at + INTERVAL 168 HOURS
  WHERE v.event_type = 'product' GROUP BY ALL)
SELECT month, COUNT(*) AS viewers, COUNT(*) FILTER (carted) AS cart_users, COUNT(*) FILTER (bought) AS buyers,
  ROUND(COUNT(*) FILTER (carted) / COUNT(*) * 100 * 100) / 100 AS cart_pct,
  ROUND(COUNT(*) FILTER (bought) / COUNT(*) * 100 * 100) / 100 AS purchase_pct
FROM views GROUP BY month"""

SECOND_PURCHASE_CURVE_SQL = f"""
WITH orders AS (
  SELECT user_id, order_id, {_day('MIN(created_at)')} AS day FROM order_items
  WHERE user_id IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL HAVING day < DATE '{AS_OF}'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day) AS nth FROM orders),
waits AS (
  SELECT a.user_id, date_diff('day', a.day, COALESCE(b.day, DATE '{AS_OF}')) AS days, b.day IS NOT NULL AS again
  FROM ranked a LEFT JOIN ranked b ON b.user_id = a.user_id AND b.nth = 2 WHERE a.nth = 1),
customers AS (
  SELECT w.*, traffic_source FROM waits w LEFT JOIN (SELECT id, MIN(traffic_source) AS traffic_source FROM shop_users GROUP BY id) u ON u.id = w.user_id),
steps AS (
  SELECT b.traffic_source, b.days,
    (SELECT COUNT(*) FROM customers a WHERE a.traffic_source IS NOT DISTINCT FROM b.traffic_source AND a.days >= b.days) AS at_risk,
    COUNT(*) AS returned
  FROM customers b WHERE again GROUP BY b.traffic_source, b.days)
SELECT traffic_source, days, at_risk, returned,
  1 - product(1 - returned / at_risk) OVER (PARTITION BY traffic_source ORDER BY days) AS returned_share FROM steps"""

def unusual_days_sql(daily_pnl: str) -> str:
    """``daily_pnl`` is the statement of the daily profit and loss."""
    return f"""
WITH pnl AS ({daily_pnl}),
visits AS (SELECT {_day('created_at')} AS date, COUNT(*) AS events FROM web_events WHERE created_at IS NOT NULL GROUP BY ALL),
bounds AS (SELECT MIN(date) AS lo, MAX(date) AS hi FROM (SELECT date FROM pnl UNION ALL SELECT date FROM visits)),
calendar AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds),
measured AS (
  SELECT 'revenue' AS measure, date, CAST(COALESCE(total_revenue, 0) AS DOUBLE) AS value FROM calendar LEFT JOIN pnl USING (date)
  UNION ALL SELECT 'orders', date, COALESCE(total_orders, 0) FROM calendar LEFT JOIN pnl USING (date)
  UNION ALL SELECT 'events', date, COALESCE(events, 0) FROM calendar LEFT JOIN visits USING (date)),
trended AS (SELECT *, median(value) OVER near AS trend FROM measured
  WINDOW near AS (PARTITION BY measure ORDER BY date ROWS BETWEEN 14 PRECEDING AND 14 FOLLOWING)),
expected AS (SELECT *, trend + median(value - trend) OVER (PARTITION BY measure, dayofweek(date)) AS expected FROM trended),
spreads AS (SELECT *, median(abs(value - expected)) OVER near AS spread FROM expected
  WINDOW near AS (PARTITION BY measure ORDER BY date ROWS BETWEEN 14 PRECEDING AND 14 FOLLOWING))
SELECT measure, date, value, expected, spread, spread > 0 AND abs(value - expected) > 5 * spread AS is_unusual FROM spreads"""


CART_REMINDERS_SQL = """
WITH e AS (SELECT DISTINCT id, user_id, created_at, event_type FROM web_events
  WHERE user_id IS NOT NULL AND event_type IN ('cart', 'purchase'))
SELECT id AS event_id, user_id, created_at AS cart_time, created_at + INTERVAL 24 HOURS AS due_at FROM e c
WHERE event_type = 'cart' AND created_at + INTERVAL 24 HOURS <= (SELECT MAX(created_at) FROM web_events)
  AND NOT EXISTS (FROM e n WHERE n.user_id = c.user_id AND (n.created_at, n.id) > (c.created_at, c.id)
    AND n.created_at <= c.created_at + INTERVAL 24 HOURS)"""

INSIGHT_SQL: dict[str, str] = {
    "cart_reminders": CART_REMINDERS_SQL,
    "lost_sales": LOST_SALES_SQL,
    "product_cost_history": PRODUCT_COST_HISTORY_SQL,
    "ordered_funnel": ORDERED_FUNNEL_SQL,
    "second_purchase_curve": SECOND_PURCHASE_CURVE_SQL,
}

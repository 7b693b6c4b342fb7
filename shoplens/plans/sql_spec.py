"""Each job's result stated as plain SQL over the raw tables.

These statements say what the jobs in ``shoplens.plans.jobs`` return,
written directly from the definitions (single windows, one-to-many joins,
exact distinct counts) rather than from the Spark plans, which restructure
the work for scale.  They run on DuckDB with the raw tables registered as
views under their own names and serve as the tests' expected results.

Conventions shared with the Spark side: money is summed exactly as whole
micro-dollars; ``r2`` rounds halves away from zero; a ratio with a zero or
NULL denominator is NULL; days are UTC calendar days.
"""

from __future__ import annotations

from shoplens.plans.insight_sql import INSIGHT_SQL, unusual_days_sql

AS_OF = "2025-01-01"
KPI_DATE = "2024-12-31"
TREND_START, TREND_END = "2024-01-01", "2024-12-31"


def _msum(x: str) -> str:
    """Exact money sum in dollars."""
    return f"(CAST(SUM(CAST(ROUND(({x}) * 1000000) AS BIGINT)) AS DOUBLE) / 1e6)"


def _micros(x: str) -> str:
    return f"CAST(ROUND(({x}) * 1000000) AS BIGINT)"


def _r2(x: str) -> str:
    return f"(ROUND(({x}) * 100) / 100 + 0.0)"


def _r1(x: str) -> str:
    return f"(ROUND(({x}) * 10) / 10 + 0.0)"


def _day(x: str) -> str:
    return f"CAST(timezone('UTC', {x}) AS DATE)"


def _div(a: str, b: str) -> str:
    return f"(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0))"


# ------------------------------------------------------------- staging

STAGE_ORDERS_SQL = """
SELECT order_id, user_id, status, gender, created_at, returned_at, shipped_at, delivered_at,
       num_of_item
FROM shop_orders
"""

STAGE_ORDER_ITEMS_SQL = """
SELECT id AS order_item_id, order_id, user_id, product_id, inventory_item_id, status,
       created_at, shipped_at, delivered_at, returned_at, sale_price
FROM order_items
"""

STAGE_PRODUCTS_SQL = """
SELECT id AS product_id, cost, category, name AS product_name, brand, retail_price,
       department, sku
FROM products
"""

STAGE_USERS_SQL = """
SELECT id AS user_id, first_name, last_name, email, age, gender, state, country, city,
       traffic_source, created_at
FROM shop_users
"""

STAGE_EVENTS_SQL = """
SELECT id, user_id, sequence_number, session_id, created_at, ip_address, city, state,
       postal_code, browser, traffic_source, uri, event_type
FROM web_events
"""

STAGE_INVENTORY_SQL = """
SELECT id AS inventory_item_id, product_id, created_at, sold_at, cost, product_category,
       product_name, product_brand, product_department
FROM inventory_items
"""

STAGE_MARKETING_SQL = """
SELECT date, campaign_id, platform, spend, clicks, impressions FROM marketing_spend
"""

# ------------------------------------------------------------- finance

DAILY_SALES_SQL = f"""
SELECT {_day('i.created_at')} AS date,
       COUNT(DISTINCT i.order_id) AS total_orders,
       {_msum('i.sale_price')} AS total_revenue,
       COUNT(*) AS items_sold
FROM order_items i
JOIN shop_orders o ON o.order_id = i.order_id
WHERE o.status IS NOT NULL AND o.status NOT IN ('Cancelled', 'Returned')
GROUP BY 1
"""

DAILY_MARKETING_SQL = f"""
SELECT date,
       {_msum('spend')} AS total_spend,
       CAST(SUM(clicks) AS BIGINT) AS total_clicks,
       CAST(SUM(impressions) AS BIGINT) AS total_impressions
FROM marketing_spend
GROUP BY date
"""

DAILY_PNL_SQL = f"""
WITH s AS ({DAILY_SALES_SQL}), m AS ({DAILY_MARKETING_SQL}),
j AS (
  SELECT COALESCE(s.date, m.date) AS date,
         COALESCE(s.total_revenue, 0.0) AS rev,
         COALESCE(s.total_orders, 0) AS orders,
         COALESCE(s.items_sold, 0) AS items,
         COALESCE(m.total_spend, 0.0) AS spend,
         COALESCE(m.total_clicks, 0) AS clicks,
         COALESCE(m.total_impressions, 0) AS impressions
  FROM s FULL OUTER JOIN m ON s.date = m.date)
SELECT date, rev AS total_revenue, CAST(orders AS BIGINT) AS total_orders,
       CAST(items AS BIGINT) AS items_sold, spend AS total_ad_spend,
       CAST(clicks AS BIGINT) AS total_clicks, CAST(impressions AS BIGINT) AS total_impressions,
       rev - spend AS gross_profit,
       CASE WHEN spend > 0 THEN {_r2('rev / spend')} END AS roas,
       CASE WHEN orders > 0 THEN {_r2('spend / orders')} END AS cpa
FROM j
"""


def _wmean(x: str, w: str) -> str:
    return f"((CAST(SUM({_micros(x)}) OVER {w} AS DOUBLE) / 1e6) / COUNT({x}) OVER {w})"


def _wsum(x: str, w: str) -> str:
    return f"(CAST(SUM({_micros(x)}) OVER {w} AS DOUBLE) / 1e6)"


PNL_TRENDS_SQL = f"""
WITH p AS ({DAILY_PNL_SQL}),
t AS (
  SELECT *,
         {_wmean('total_revenue', 'w7')} AS revenue_7day_ma,
         {_wmean('total_ad_spend', 'w7')} AS spend_7day_ma,
         {_wmean('roas', 'w7')} AS roas_7day_ma,
         {_wsum('total_revenue', 'wc')} AS cumulative_revenue,
         {_wsum('total_ad_spend', 'wc')} AS cumulative_spend
  FROM p
  WINDOW w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         wc AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT *,
       {_r2(_div('total_revenue - revenue_7day_ma', 'revenue_7day_ma') + ' * 100')} AS revenue_vs_7day_avg_pct,
       {_r2('cumulative_revenue - cumulative_spend')} AS cumulative_profit
FROM t
"""

PNL_TRENDS_CALENDAR_SQL = f"""
WITH p AS ({DAILY_PNL_SQL}),
cal AS (SELECT CAST(unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS date FROM p),
d AS (
  SELECT cal.date,
         COALESCE(p.total_revenue, 0.0) AS total_revenue,
         CAST(COALESCE(p.total_orders, 0) AS BIGINT) AS total_orders,
         COALESCE(p.total_ad_spend, 0.0) AS total_ad_spend,
         COALESCE(p.gross_profit, 0.0) AS gross_profit,
         p.roas
  FROM cal LEFT JOIN p ON p.date = cal.date)
SELECT *,
       {_wmean('total_revenue', 'w7')} AS revenue_7day_ma,
       {_wmean('total_ad_spend', 'w7')} AS spend_7day_ma,
       {_wsum('total_revenue', 'wc')} AS cumulative_revenue,
       {_wsum('total_ad_spend', 'wc')} AS cumulative_spend
FROM d
WINDOW w7 AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       wc AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

EXECUTIVE_KPIS_SQL = f"""
WITH t AS ({PNL_TRENDS_SQL}),
w AS (SELECT * FROM t WHERE date BETWEEN DATE '{KPI_DATE}' - INTERVAL 29 DAY AND DATE '{KPI_DATE}'),
s AS (SELECT COALESCE({_msum('total_revenue')}, 0.0) AS revenue,
             COALESCE({_msum('total_ad_spend')}, 0.0) AS ad_spend,
             COALESCE({_msum('gross_profit')}, 0.0) AS gross_profit FROM w)
SELECT CAST(DATE '{KPI_DATE}' - INTERVAL 29 DAY AS DATE) AS window_start,
       DATE '{KPI_DATE}' AS window_end,
       revenue, ad_spend, gross_profit,
       {_r2(_div('revenue', 'ad_spend'))} AS roas,
       (SELECT roas_7day_ma FROM t WHERE date <= DATE '{KPI_DATE}' ORDER BY date DESC LIMIT 1)
         AS roas_7day_ma
FROM s
"""

REVENUE_SPEND_TREND_SQL = f"""
SELECT date, total_revenue, total_ad_spend, roas, roas_7day_ma
FROM ({PNL_TRENDS_SQL})
WHERE date BETWEEN DATE '{TREND_START}' AND DATE '{TREND_END}'
"""

# ------------------------------------------------------------ sessions

SESSIONIZE_SQL = """
WITH e AS (
  SELECT *,
         LAG(created_at) OVER w AS prev_time,
         ROW_NUMBER() OVER w AS pos
  FROM web_events
  WINDOW w AS (PARTITION BY user_id ORDER BY created_at ASC NULLS FIRST, id)),
f AS (
  SELECT *,
         CASE WHEN pos = 1 OR prev_time IS NULL OR created_at IS NULL
                   OR epoch_us(created_at) - epoch_us(prev_time) >= 1860000000
              THEN 1 ELSE 0 END AS opens
  FROM e),
n AS (
  SELECT *,
         SUM(opens) OVER (PARTITION BY user_id ORDER BY created_at ASC NULLS FIRST, id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS num
  FROM f)
SELECT CAST(user_id AS VARCHAR) || '-' || CAST(num AS VARCHAR) AS session_id,
       user_id, CAST(num AS BIGINT) AS user_session_number, id AS event_id,
       created_at AS event_time, event_type, uri, traffic_source, browser, state, city,
       CAST(opens AS INTEGER) AS is_new_session
FROM n
"""

USER_DAY_ITEMS_SQL = f"""
SELECT user_id, {_day('created_at')} AS d, COUNT(DISTINCT order_id) AS orders,
       {_msum('sale_price')} AS revenue
FROM order_items
WHERE user_id IS NOT NULL
GROUP BY 1, 2
"""


def _first(x: str, nonnull: bool = True) -> str:
    flt = f" FILTER (WHERE {x} IS NOT NULL)" if nonnull else ""
    return f"FIRST({x} ORDER BY event_time ASC NULLS FIRST, event_id){flt}"


def _rate(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN 0.0 ELSE {_r2(f'{num} / {den} * 100')} END"


SESSION_METRICS_SQL = f"""
WITH s AS ({SESSIONIZE_SQL}),
g AS (
  SELECT session_id, user_id,
         MIN(event_time) AS session_start, MAX(event_time) AS session_end,
         COUNT(*) AS total_events, COUNT(DISTINCT event_type) AS unique_event_types,
         {_first('traffic_source')} AS traffic_source,
         {_first('browser')} AS browser,
         {_first('state')} AS state,
         {_first('city')} AS city,
         COUNT(*) FILTER (WHERE event_type = 'home') AS home_views,
         COUNT(*) FILTER (WHERE event_type = 'product') AS product_views,
         COUNT(*) FILTER (WHERE event_type = 'cart') AS cart_adds,
         COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
         {_first('uri', False)} AS landing_page,
         FIRST(uri ORDER BY event_time DESC NULLS LAST, event_id DESC) AS exit_page
  FROM s GROUP BY session_id, user_id),
ud AS ({USER_DAY_ITEMS_SQL}),
j AS (
  SELECT g.*, (epoch_us(session_end) - epoch_us(session_start)) // 60000000 AS dur,
         ud.orders, ud.revenue
  FROM g LEFT JOIN ud ON ud.user_id = g.user_id AND ud.d = {_day('g.session_start')})
SELECT session_id, user_id, session_start, session_end, CAST(dur AS BIGINT) AS session_duration_minutes,
       CAST(total_events AS BIGINT) AS total_events, CAST(unique_event_types AS BIGINT) AS unique_event_types,
       traffic_source, browser, state, city,
       CAST(home_views AS BIGINT) AS home_views, CAST(product_views AS BIGINT) AS product_views,
       CAST(cart_adds AS BIGINT) AS cart_adds, CAST(purchases AS BIGINT) AS purchases,
       landing_page, exit_page,
       CAST(COALESCE(orders, 0) AS BIGINT) AS orders_placed,
       revenue AS session_revenue,
       {_rate('cart_adds', 'product_views')} AS add_to_cart_rate,
       {_rate('purchases', 'cart_adds')} AS cart_to_purchase_rate,
       {_rate('purchases', 'product_views')} AS overall_conversion_rate,
       CASE WHEN dur = 0 THEN CAST(total_events AS DOUBLE) ELSE {_r2('total_events / dur')} END
         AS events_per_minute,
       COALESCE(revenue > 0, false) AS is_converting_session
FROM j
"""

CONVERSION_FUNNEL_SQL = f"""
WITH m AS ({SESSION_METRICS_SQL})
SELECT COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE product_views > 0) AS with_product_view,
       COUNT(*) FILTER (WHERE cart_adds > 0) AS with_cart,
       COUNT(*) FILTER (WHERE purchases > 0) AS with_purchase,
       COUNT(*) FILTER (WHERE is_converting_session) AS converting,
       {_r2(_div("COUNT(*) FILTER (WHERE cart_adds > 0)", "COUNT(*)") + " * 100")} AS cart_rate_pct,
       {_r2(_div("COUNT(*) FILTER (WHERE purchases > 0)", "COUNT(*)") + " * 100")} AS purchase_rate_pct
FROM m
"""

CHANNEL_DAILY_FUNNEL_SQL = f"""
WITH m AS ({SESSION_METRICS_SQL})
SELECT {_day('session_start')} AS date, traffic_source,
       COUNT(*) AS sessions,
       COUNT(*) FILTER (WHERE cart_adds > 0) AS with_cart,
       COUNT(*) FILTER (WHERE purchases > 0) AS with_purchase,
       COUNT(*) FILTER (WHERE is_converting_session) AS converting,
       {_msum('session_revenue')} AS revenue,
       {_r2("COUNT(*) FILTER (WHERE purchases > 0) / COUNT(*) * 100")} AS purchase_rate_pct
FROM m
WHERE session_start IS NOT NULL
GROUP BY 1, 2
"""

PRODUCT_VIEW_CONVERSION_SQL = """
WITH v AS (
  SELECT TRY_CAST(regexp_extract(uri, '^/product/([0-9]+)', 1) AS BIGINT) AS product_id, user_id
  FROM web_events
  WHERE event_type = 'product' AND regexp_matches(uri, '^/product/[0-9]')),
pv AS (SELECT product_id, COUNT(*) AS views, COUNT(DISTINCT user_id) AS viewers
       FROM v WHERE product_id IS NOT NULL GROUP BY 1),
u AS (SELECT product_id, COUNT(*) AS units FROM order_items GROUP BY 1)
SELECT pv.product_id, pv.views, pv.viewers, CAST(COALESCE(u.units, 0) AS BIGINT) AS units_sold,
       (ROUND(COALESCE(u.units, 0) / pv.views * 100 * 100) / 100 + 0.0) AS view_to_unit_pct
FROM pv LEFT JOIN u ON u.product_id = pv.product_id
"""

DAILY_UNIQUE_VISITORS_EXACT_SQL = f"""
SELECT {_day('created_at')} AS date, COUNT(*) AS events,
       CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS approx_users,
       COUNT(*) FILTER (WHERE user_id IS NULL) AS anonymous_events
FROM web_events WHERE created_at IS NOT NULL GROUP BY 1
"""

# ----------------------------------------------------------- marketing

_GROUPS_SQL = f"""
SELECT session_id, user_id, traffic_source,
       MIN(event_time) AS session_start,
       MAX(user_session_number) AS snum,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM ({SESSIONIZE_SQL})
GROUP BY session_id, user_id, traffic_source
"""

_PLATFORM = ("CASE traffic_source WHEN 'Adwords' THEN 'Google' WHEN 'Facebook' THEN 'Facebook' "
             "WHEN 'YouTube' THEN 'YouTube' WHEN 'Email' THEN 'Email' END")

_ATTACH_SPEND = f"""
SELECT c.session_id, c.user_id, c.session_start, c.traffic_source, c.session_revenue,
       c.orders_placed, m.campaign_id, m.platform, m.spend AS campaign_daily_spend,
       m.clicks AS campaign_daily_clicks,
       COALESCE(c.mapped, CASE WHEN c.traffic_source = 'Organic' THEN 'Organic Search' END,
                'Direct/Other') AS attributed_channel
FROM cred c
LEFT JOIN marketing_spend m ON m.date = {_day('c.session_start')} AND m.platform = c.mapped
"""

CAMPAIGN_ATTRIBUTION_SQL = f"""
WITH g AS ({_GROUPS_SQL}), ud AS ({USER_DAY_ITEMS_SQL}),
cred AS (
  SELECT g.*, {_PLATFORM} AS mapped,
         CASE WHEN g.purchases > 0 THEN COALESCE(ud.revenue, 0.0) ELSE 0.0 END AS session_revenue,
         CAST(CASE WHEN g.purchases > 0 THEN COALESCE(ud.orders, 0) ELSE 0 END AS BIGINT) AS orders_placed
  FROM g LEFT JOIN ud ON g.purchases > 0 AND ud.user_id = g.user_id
                      AND ud.d = {_day('g.session_start')})
{_ATTACH_SPEND}
"""

LAST_TOUCH_ATTRIBUTION_SQL = f"""
WITH g AS ({_GROUPS_SQL}), ud AS ({USER_DAY_ITEMS_SQL}),
w AS (
  SELECT session_id, traffic_source, user_id, {_day('session_start')} AS d,
         ROW_NUMBER() OVER (PARTITION BY user_id, {_day('session_start')}
                            ORDER BY session_start DESC, snum DESC, traffic_source DESC NULLS LAST) AS rk
  FROM g WHERE purchases > 0 AND user_id IS NOT NULL),
win AS (SELECT w.session_id, w.traffic_source, ud.revenue, ud.orders
        FROM w LEFT JOIN ud ON ud.user_id = w.user_id AND ud.d = w.d WHERE w.rk = 1),
cred AS (
  SELECT g.*, {_PLATFORM.replace('traffic_source', 'g.traffic_source')} AS mapped,
         CASE WHEN win.session_id IS NOT NULL THEN COALESCE(win.revenue, 0.0) ELSE 0.0 END AS session_revenue,
         CASE WHEN win.session_id IS NOT NULL THEN CAST(COALESCE(win.orders, 0) AS DOUBLE) ELSE 0.0 END
           AS orders_placed
  FROM g LEFT JOIN win ON win.session_id = g.session_id
                       AND win.traffic_source IS NOT DISTINCT FROM g.traffic_source)
{_ATTACH_SPEND}
"""

MULTI_TOUCH_ATTRIBUTION_SQL = f"""
WITH g AS ({_GROUPS_SQL}), ud AS ({USER_DAY_ITEMS_SQL}),
k AS (SELECT user_id, {_day('session_start')} AS d, COUNT(*) AS k, BOOL_OR(purchases > 0) AS p
      FROM g WHERE user_id IS NOT NULL GROUP BY 1, 2),
cred AS (
  SELECT g.*, {_PLATFORM.replace('traffic_source', 'g.traffic_source')} AS mapped,
         COALESCE(ud.revenue / k.k, 0.0) AS session_revenue,
         COALESCE(ud.orders / k.k, 0.0) AS orders_placed
  FROM g
  LEFT JOIN k ON k.p AND k.user_id = g.user_id AND k.d = {_day('g.session_start')}
  LEFT JOIN ud ON ud.user_id = k.user_id AND ud.d = k.d)
{_ATTACH_SPEND}
"""

ATTRIBUTION_COMPARISON_SQL = f"""
WITH a AS (SELECT attributed_channel, COUNT(*) AS rows, {_msum('session_revenue')} AS r
           FROM ({CAMPAIGN_ATTRIBUTION_SQL}) GROUP BY 1),
l AS (SELECT attributed_channel, {_msum('session_revenue')} AS r
      FROM ({LAST_TOUCH_ATTRIBUTION_SQL}) GROUP BY 1),
m AS (SELECT attributed_channel, {_msum('session_revenue')} AS r
      FROM ({MULTI_TOUCH_ATTRIBUTION_SQL}) GROUP BY 1)
SELECT a.attributed_channel, a.rows, COALESCE(a.r, 0.0) AS shipped_revenue,
       COALESCE(l.r, 0.0) AS last_touch_revenue, COALESCE(m.r, 0.0) AS multi_touch_revenue
FROM a LEFT JOIN l USING (attributed_channel) LEFT JOIN m USING (attributed_channel)
"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH att AS ({CAMPAIGN_ATTRIBUTION_SQL}),
agg AS (
  SELECT {_day('session_start')} AS d, campaign_id, platform,
         COUNT(DISTINCT session_id) AS sessions,
         COUNT(DISTINCT session_id) FILTER (WHERE orders_placed > 0) AS conv,
         {_msum('session_revenue')} AS rev,
         SUM(orders_placed) AS orders
  FROM att WHERE campaign_id IS NOT NULL GROUP BY 1, 2, 3),
j AS (
  SELECT m.date, m.campaign_id, m.platform, m.spend, m.clicks, m.impressions,
         CAST(COALESCE(agg.sessions, 0) AS BIGINT) AS attributed_sessions,
         CAST(COALESCE(agg.conv, 0) AS BIGINT) AS converting_sessions,
         COALESCE(agg.rev, 0.0) AS attributed_revenue,
         CAST(COALESCE(agg.orders, 0) AS BIGINT) AS attributed_orders
  FROM marketing_spend m
  LEFT JOIN agg ON agg.d = m.date AND agg.campaign_id = m.campaign_id AND agg.platform = m.platform)
SELECT *,
       {_r2(_div('attributed_revenue', 'spend'))} AS roas,
       {_r2(_div('spend', 'attributed_orders'))} AS cpa,
       {_r2(_div('attributed_revenue', 'attributed_orders'))} AS average_order_value,
       {_r2(_div('converting_sessions', 'clicks') + ' * 100')} AS click_to_conversion_rate,
       {_r2(_div('clicks', 'impressions') + ' * 100')} AS ctr,
       {_r2(_div('spend', 'clicks'))} AS cpc
FROM j
"""

CAMPAIGN_SUMMARY_SQL = f"""
WITH t AS (
  SELECT campaign_id, platform, COUNT(*) AS days, {_msum('spend')} AS spend,
         CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(impressions) AS BIGINT) AS impressions,
         {_msum('attributed_revenue')} AS attributed_revenue,
         CAST(SUM(attributed_orders) AS BIGINT) AS attributed_orders
  FROM ({CAMPAIGN_PERFORMANCE_SQL}) GROUP BY 1, 2)
SELECT *,
       {_r2(_div('clicks', 'impressions') + ' * 100')} AS ctr,
       {_r2(_div('spend', 'clicks'))} AS cpc,
       {_r2(_div('spend', 'attributed_orders'))} AS cpa,
       {_r2(_div('attributed_revenue', 'spend'))} AS roas
FROM t
"""

TOP_CAMPAIGNS_SQL = f"""
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY roas DESC NULLS LAST, campaign_id ASC NULLS FIRST,
                                 platform ASC NULLS FIRST) AS INTEGER) AS rank
FROM ({CAMPAIGN_SUMMARY_SQL})
ORDER BY rank LIMIT 10
"""

PLATFORM_ROAS_SQL = f"""
SELECT platform, COUNT(*) AS spend_rows, {_msum('spend')} AS total_spend,
       {_msum('attributed_revenue')} AS total_revenue,
       {_r2(_div(_msum('roas'), 'COUNT(roas)'))} AS mean_daily_roas,
       {_r2(_div(_msum('attributed_revenue'), _msum('spend')))} AS roas
FROM ({CAMPAIGN_PERFORMANCE_SQL}) GROUP BY platform
"""

SPEND_SHARE_SQL = f"""
WITH p AS (SELECT platform, SUM({_micros('spend')}) AS s FROM marketing_spend GROUP BY 1)
SELECT platform, CAST(s AS DOUBLE) / 1e6 AS spend,
       {_r2(_div('s', '(SELECT SUM(s) FROM p)') + ' * 100')} AS share_pct
FROM p
"""

DAILY_PLATFORM_SPEND_SQL = f"""
WITH cal AS (
  SELECT CAST(unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM marketing_spend),
grid AS (SELECT date, platform FROM cal,
         (VALUES ('Google'), ('Facebook'), ('YouTube'), ('Email')) AS v(platform)),
s AS (SELECT date, platform, {_msum('spend')} AS spend, COUNT(DISTINCT campaign_id) AS campaigns
      FROM marketing_spend GROUP BY 1, 2)
SELECT grid.date, grid.platform, COALESCE(s.spend, 0.0) AS spend,
       CAST(COALESCE(s.campaigns, 0) AS BIGINT) AS campaigns
FROM grid LEFT JOIN s ON s.date = grid.date AND s.platform = grid.platform
"""

# ----------------------------------------------------------- customers

USER_ACQUISITION_SQL = f"""
WITH l AS (SELECT user_id, {_msum('sale_price')} AS ltv FROM order_items
           WHERE user_id IS NOT NULL GROUP BY 1),
a AS (
  SELECT u.traffic_source, COUNT(DISTINCT u.id) AS total_users,
         COUNT(DISTINCT u.id) FILTER (WHERE l.user_id IS NOT NULL) AS converted_users,
         {_msum('l.ltv')} AS total_ltv, COUNT(l.ltv) AS valued
  FROM shop_users u LEFT JOIN l ON l.user_id = u.id GROUP BY 1)
SELECT traffic_source, total_users, converted_users,
       {_r2('converted_users / total_users * 100')} AS conversion_rate,
       total_ltv, {_r2(_div('total_ltv', 'valued'))} AS avg_ltv,
       {_r2('total_ltv / total_users')} AS ltv_per_user
FROM a
"""

LTV_BY_SOURCE_SQL = f"""
SELECT traffic_source, total_users, converted_users, total_ltv, avg_ltv, ltv_per_user
FROM ({USER_ACQUISITION_SQL})
"""

CUSTOMER_PROFILES_SQL = f"""
WITH u AS (
  SELECT id AS user_id, first_name, last_name, email, country, traffic_source,
         created_at AS customer_since, COUNT(*) AS copies
  FROM shop_users GROUP BY ALL),
it AS (
  SELECT user_id, COUNT(DISTINCT order_id) AS orders,
         SUM({_micros('sale_price')}) AS ltv_micros,
         MIN(created_at) AS first_at, MAX(created_at) AS last_at
  FROM order_items WHERE user_id IS NOT NULL GROUP BY 1),
j AS (
  SELECT u.*, it.orders, it.ltv_micros, it.first_at, it.last_at,
         CAST(date_diff('day', {_day('it.last_at')}, DATE '{AS_OF}') AS BIGINT) AS days
  FROM u LEFT JOIN it ON it.user_id = u.user_id)
SELECT user_id, first_name, last_name, email, country, traffic_source, customer_since,
       CAST(COALESCE(orders, 0) AS BIGINT) AS total_orders,
       CAST(ltv_micros * copies AS DOUBLE) / 1e6 AS lifetime_value,
       first_at AS first_order_date, last_at AS last_order_date,
       days AS days_since_last_order,
       CASE WHEN days IS NULL THEN 'Never Purchased' WHEN days <= 30 THEN 'Active'
            WHEN days <= 90 THEN 'At Risk' ELSE 'Churned' END AS customer_status
FROM j
"""

_RFM_BASE = f"""
SELECT user_id, first_name, last_name, email, total_orders AS frequency,
       lifetime_value AS monetary, days_since_last_order AS recency,
       CAST(NTILE(5) OVER (ORDER BY days_since_last_order ASC, user_id) AS INTEGER) AS r0,
       CAST(NTILE(5) OVER (ORDER BY total_orders DESC, user_id) AS INTEGER) AS f0,
       CAST(NTILE(5) OVER (ORDER BY lifetime_value DESC NULLS LAST, user_id) AS INTEGER) AS m0
FROM ({CUSTOMER_PROFILES_SQL}) WHERE total_orders > 0
"""

_SHIPPED_SEGMENTS = """
CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
     WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Loyal Customers'
     WHEN r >= 4 AND f <= 2 AND m <= 2 THEN 'New Customers'
     WHEN r >= 3 AND f <= 3 AND m <= 3 THEN 'Potential Loyalists'
     WHEN r <= 2 AND f >= 3 AND m >= 3 THEN 'At Risk'
     WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'Cant Lose Them'
     WHEN r <= 2 AND f <= 2 AND m >= 3 THEN 'Hibernating High Value'
     ELSE 'Lost' END
"""

_BEST_HIGH_SEGMENTS = """
CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
     WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Loyal Customers'
     WHEN r >= 4 AND f <= 2 AND m <= 2 THEN 'New Customers'
     WHEN r >= 3 AND f <= 3 AND m <= 3 THEN 'Potential Loyalists'
     WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 'Cant Lose Them'
     WHEN r <= 2 AND f >= 3 AND m >= 3 THEN 'At Risk'
     WHEN r <= 2 AND f <= 2 AND m >= 3 THEN 'Hibernating High Value'
     ELSE 'Lost' END
"""

RFM_SEGMENTS_SQL = f"""
WITH b AS (SELECT *, r0 AS r, f0 AS f, m0 AS m FROM ({_RFM_BASE}))
SELECT user_id, first_name, last_name, email, frequency, monetary, recency,
       r AS r_score, f AS f_score, m AS m_score, CAST(r + f + m AS INTEGER) AS rfm_score,
       {_SHIPPED_SEGMENTS} AS customer_segment
FROM b
"""

RFM_SEGMENTS_BEST_HIGH_SQL = f"""
WITH b AS (SELECT *, CAST(6 - r0 AS INTEGER) AS r, CAST(6 - f0 AS INTEGER) AS f,
                  CAST(6 - m0 AS INTEGER) AS m FROM ({_RFM_BASE}))
SELECT user_id, first_name, last_name, email, frequency, monetary, recency,
       r AS r_score, f AS f_score, m AS m_score, CAST(r + f + m AS INTEGER) AS rfm_score,
       {_BEST_HIGH_SEGMENTS} AS customer_segment
FROM b
"""

SEGMENT_SUMMARY_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL})
SELECT customer_segment, COUNT(*) AS customers,
       {_r2(_div('COUNT(*)', '(SELECT COUNT(*) FROM s)') + ' * 100')} AS share_pct,
       {_msum('monetary')} AS total_value,
       {_r2(_div(_msum('monetary'), 'COUNT(monetary)'))} AS avg_value
FROM s GROUP BY 1
"""

SEGMENT_BY_CHANNEL_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL}), p AS ({CUSTOMER_PROFILES_SQL}),
c AS (SELECT p.traffic_source, s.customer_segment, COUNT(*) AS customers,
             {_msum('s.monetary')} AS total_value
      FROM s LEFT JOIN p ON p.user_id = s.user_id GROUP BY 1, 2)
SELECT *, {_r2(_div('customers', 'SUM(customers) OVER (PARTITION BY traffic_source)') + ' * 100')}
          AS share_of_source_pct
FROM c
"""

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY lifetime_value DESC, user_id) AS INTEGER) AS rank,
       user_id, first_name, last_name, email, total_orders, lifetime_value
FROM ({CUSTOMER_PROFILES_SQL}) WHERE lifetime_value IS NOT NULL
ORDER BY rank LIMIT 10
"""

CUSTOMER_360_SQL = f"""
WITH p AS ({CUSTOMER_PROFILES_SQL}), s AS ({RFM_SEGMENTS_SQL}), m AS ({SESSION_METRICS_SQL}),
a AS (SELECT user_id, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE is_converting_session) AS conv,
             MAX(session_start) AS last_start
      FROM m WHERE user_id IS NOT NULL GROUP BY 1)
SELECT p.user_id, p.traffic_source, p.total_orders, p.lifetime_value, p.customer_status,
       s.customer_segment, CAST(COALESCE(a.sessions, 0) AS BIGINT) AS sessions,
       CAST(COALESCE(a.conv, 0) AS BIGINT) AS converting_sessions,
       a.last_start AS last_session_start
FROM p LEFT JOIN s ON s.user_id = p.user_id LEFT JOIN a ON a.user_id = p.user_id
"""

_COHORT_ITEMS = f"""
it AS (SELECT user_id, CAST(date_trunc('month', {_day('created_at')}) AS DATE) AS mon, sale_price
       FROM order_items WHERE user_id IS NOT NULL),
c AS (SELECT user_id, MIN(mon) AS cohort_month FROM it GROUP BY 1),
x AS (SELECT c.cohort_month,
             CAST((year(it.mon) - year(c.cohort_month)) * 12 + month(it.mon) - month(c.cohort_month)
                  AS BIGINT) AS months_since_first_purchase,
             it.user_id, it.sale_price
      FROM it JOIN c ON c.user_id = it.user_id)
"""

COHORT_RETENTION_SQL = f"""
WITH {_COHORT_ITEMS},
cells AS (SELECT cohort_month, months_since_first_purchase, COUNT(DISTINCT user_id) AS active,
                 {_msum('sale_price')} AS revenue
          FROM x GROUP BY 1, 2),
sizes AS (SELECT cohort_month, COUNT(DISTINCT user_id) AS size FROM x GROUP BY 1)
SELECT cells.cohort_month, months_since_first_purchase, active AS customers_active,
       size AS cohort_size, {_r2('active * 100 / size')} AS retention_rate, revenue,
       {_r2('revenue / active')} AS avg_order_value
FROM cells JOIN sizes ON sizes.cohort_month = cells.cohort_month
"""

COHORT_RETENTION_BY_CHANNEL_SQL = f"""
WITH {_COHORT_ITEMS},
src AS (SELECT DISTINCT id AS user_id, traffic_source FROM shop_users),
y AS (SELECT x.*, src.traffic_source FROM x LEFT JOIN src ON src.user_id = x.user_id),
cells AS (SELECT traffic_source, cohort_month, months_since_first_purchase,
                 COUNT(DISTINCT user_id) AS active, {_msum('sale_price')} AS revenue
          FROM y GROUP BY 1, 2, 3),
sizes AS (SELECT traffic_source, cohort_month, COUNT(DISTINCT user_id) AS size FROM y GROUP BY 1, 2)
SELECT cells.traffic_source, cells.cohort_month, months_since_first_purchase,
       active AS customers_active, size AS cohort_size,
       {_r2('active * 100 / size')} AS retention_rate, revenue,
       {_r2('revenue / active')} AS avg_order_value
FROM cells JOIN sizes ON sizes.traffic_source IS NOT DISTINCT FROM cells.traffic_source
                     AND sizes.cohort_month = cells.cohort_month
"""

RETENTION_MATRIX_SQL = f"""
SELECT cohort_month, MAX(cohort_size) AS cohort_size,
       {", ".join(f"MAX(retention_rate) FILTER (WHERE months_since_first_purchase = {k}) AS m{k}"
                  for k in range(13))}
FROM ({COHORT_RETENTION_SQL}) GROUP BY cohort_month
"""

# ------------------------------------------------------------ products

PRODUCT_PERFORMANCE_SQL = f"""
SELECT p.id AS product_id, p.name AS product_name, p.brand, p.category, p.department,
       p.cost, p.retail_price,
       COUNT(DISTINCT i.order_id) AS total_orders,
       {_msum('i.sale_price')} AS total_revenue,
       COUNT(*) AS units_sold,
       CAST(SUM({_micros('i.sale_price')} - {_micros('p.cost')}) AS DOUBLE) / 1e6 AS gross_profit,
       {_r2(_div(_msum('i.sale_price'), 'COUNT(i.sale_price)'))} AS avg_sale_price,
       {_r2(_div('CAST(SUM(' + _micros('i.sale_price') + ' - ' + _micros('p.cost') + ') AS DOUBLE) / 1e6',
                 _msum('i.sale_price')) + ' * 100')} AS gross_margin_pct,
       {_r2(_div(_msum('i.sale_price'), 'COUNT(*)'))} AS revenue_per_unit
FROM order_items i JOIN products p ON p.id = i.product_id
GROUP BY p.id, p.name, p.brand, p.category, p.department, p.cost, p.retail_price, p.sku,
         p.distribution_center_id
"""

TOP_PRODUCTS_SQL = f"""
WITH p AS ({PRODUCT_PERFORMANCE_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_revenue DESC, product_id, cost ASC NULLS FIRST)
            AS INTEGER) AS rank,
       product_id, product_name, category, cost, total_revenue, units_sold, gross_margin_pct,
       {_r2(_div(_micros('total_revenue'), f'(SELECT SUM({_micros("total_revenue")}) FROM p)') + ' * 100')}
         AS revenue_share_pct
FROM p WHERE total_revenue IS NOT NULL
ORDER BY rank LIMIT 10
"""

PRODUCT_PORTFOLIO_SQL = f"""
WITH p AS ({PRODUCT_PERFORMANCE_SQL})
SELECT product_id, cost, product_name, category, total_revenue, gross_margin_pct,
       {_r2(_div(f'SUM({_micros("gross_profit")}) OVER (PARTITION BY category)',
                 f'SUM({_micros("total_revenue")}) OVER (PARTITION BY category)') + ' * 100')}
         AS category_margin_pct
FROM p
"""

INVENTORY_FORECAST_SQL = f"""
WITH inv AS (SELECT product_id, COUNT(*) AS total_inventory,
                    COUNT(*) FILTER (WHERE sold_at IS NULL) AS available_inventory,
                    COUNT(*) FILTER (WHERE sold_at IS NOT NULL) AS sold_inventory
             FROM inventory_items GROUP BY 1),
rec AS (SELECT product_id, COUNT(*) AS n FROM order_items
        WHERE created_at >= TIMESTAMPTZ '{AS_OF} 00:00:00+00' - INTERVAL 30 DAY GROUP BY 1),
j AS (
  SELECT p.id AS product_id, p.name AS product_name, p.brand, p.category, p.department,
         p.cost, p.retail_price, inv.total_inventory, inv.available_inventory,
         inv.sold_inventory, CAST(COALESCE(rec.n, 0) AS BIGINT) AS units_sold_30d,
         {_r2('COALESCE(rec.n, 0) / 30')} AS v
  FROM products p LEFT JOIN inv ON inv.product_id = p.id LEFT JOIN rec ON rec.product_id = p.id),
k AS (SELECT *, CASE WHEN v > 0 THEN available_inventory / v END AS cover FROM j)
SELECT product_id, product_name, brand, category, department, cost, retail_price,
       total_inventory, available_inventory, sold_inventory, v AS avg_daily_sales_30d,
       units_sold_30d, {_r1('cover')} AS days_of_stock_remaining,
       CASE WHEN v = 0 THEN 'No Recent Sales' WHEN cover < 7 THEN 'Critical - Reorder Now'
            WHEN cover < 14 THEN 'Low - Reorder Soon' WHEN cover < 30 THEN 'Normal'
            ELSE 'Overstocked' END AS inventory_status,
       CASE WHEN v > 0 THEN (CASE WHEN available_inventory IS NOT NULL
                                  THEN GREATEST(0.0, ROUND(v * 30 - available_inventory)) + 0.0 END)
            ELSE 0.0 END AS recommended_reorder_qty,
       {_r2(_div('retail_price - cost', 'retail_price') + ' * 100')} AS margin_pct
FROM k
"""

INVENTORY_KPIS_SQL = f"""
SELECT COUNT(*) AS products,
       COUNT(*) FILTER (WHERE inventory_status = 'Overstocked') AS overstocked,
       COUNT(*) FILTER (WHERE inventory_status = 'No Recent Sales') AS dead_stock,
       {_r2(_div(_msum('days_of_stock_remaining'), 'COUNT(days_of_stock_remaining)'))} AS avg_days_of_stock
FROM ({INVENTORY_FORECAST_SQL})
"""

INVENTORY_STATUS_SHARE_SQL = f"""
WITH f AS ({INVENTORY_FORECAST_SQL})
SELECT inventory_status, COUNT(*) AS products,
       {_r2(_div('COUNT(*)', '(SELECT COUNT(*) FROM f)') + ' * 100')} AS share_pct
FROM f GROUP BY 1
"""


def _tied_up(status: str) -> str:
    return f"""
SELECT product_id, product_name, category, cost, available_inventory, days_of_stock_remaining,
       avg_daily_sales_30d, {_r2('available_inventory * cost')} AS tied_up_capital
FROM ({INVENTORY_FORECAST_SQL}) WHERE inventory_status = '{status}'
"""


OVERSTOCKED_PRODUCTS_SQL = _tied_up("Overstocked")
DEAD_STOCK_SQL = _tied_up("No Recent Sales")

STOCK_COVER_BY_CATEGORY_SQL = f"""
SELECT category, COUNT(*) AS products, COUNT(days_of_stock_remaining) AS with_cover,
       {_r2(_div(_msum('days_of_stock_remaining'), 'COUNT(days_of_stock_remaining)'))} AS avg_days_of_stock
FROM ({INVENTORY_FORECAST_SQL}) GROUP BY 1
"""

REORDER_VALUE_SQL = f"""
SELECT product_id, cost, product_name, inventory_status, available_inventory,
       recommended_reorder_qty, {_r2('recommended_reorder_qty * cost')} AS reorder_value
FROM ({INVENTORY_FORECAST_SQL}) WHERE recommended_reorder_qty > 0
"""

INVENTORY_VALUE_BY_CATEGORY_SQL = f"""
SELECT product_category, COUNT(*) AS units,
       COUNT(*) FILTER (WHERE sold_at IS NULL) AS in_stock,
       COUNT(*) FILTER (WHERE sold_at IS NOT NULL) AS sold,
       COALESCE(CAST(SUM({_micros('cost')}) FILTER (WHERE sold_at IS NULL) AS DOUBLE) / 1e6, 0.0)
         AS stock_cost,
       COUNT(DISTINCT product_id) FILTER (WHERE sold_at IS NULL) AS products_in_stock
FROM inventory_items GROUP BY 1
"""

# ------------------------------------- returns, deliveries, stock, regions

_ITEMS_ONCE = "(SELECT DISTINCT * FROM order_items)"

REFUND_IMPACT_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, returned_at FROM shop_orders),
r AS (SELECT i.*, COALESCE(i.returned_at, o.returned_at) AS back
      FROM {_ITEMS_ONCE} i LEFT JOIN o ON o.order_id = i.order_id)
SELECT {_day('back')} AS return_date, product_id, COUNT(*) AS units_returned,
       COUNT(DISTINCT order_id) AS orders_affected, {_msum('sale_price')} AS revenue_lost
FROM r WHERE back IS NOT NULL GROUP BY 1, 2
"""

DELIVERY_LEAD_TIMES_SQL = f"""
SELECT p.distribution_center_id, CAST(date_trunc('month', {_day('i.created_at')}) AS DATE) AS month,
       COUNT(*) AS items, COUNT(i.shipped_at) AS shipped_items,
       COUNT(*) FILTER (WHERE i.shipped_at IS NOT NULL AND i.delivered_at IS NOT NULL) AS delivered_items,
       AVG(epoch_us(i.shipped_at) - epoch_us(i.created_at)) / 3.6e9 AS avg_hours_to_ship,
       AVG(epoch_us(i.delivered_at) - epoch_us(i.shipped_at)) / 3.6e9 AS avg_hours_to_deliver
FROM {_ITEMS_ONCE} i
JOIN (SELECT DISTINCT id, distribution_center_id FROM products) p ON p.id = i.product_id
GROUP BY 1, 2
"""

STOCK_AGEING_SQL = f"""
WITH u AS (SELECT *, DATE '{AS_OF}' - {_day('created_at')} AS age FROM inventory_items WHERE sold_at IS NULL)
SELECT product_category,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180'
            WHEN age <= 365 THEN '181-365' ELSE 'over 365' END AS age_bucket,
       COUNT(*) AS units, AVG(age) AS avg_age_days, MAX(age) AS oldest_age_days,
       COALESCE({_msum('cost')}, 0) AS stock_cost
FROM u GROUP BY 1, 2
"""

STOCK_MOVEMENT_SQL = f"""
WITH m AS (
  SELECT product_category AS c, date_trunc('month', {_day('created_at')}) AS received,
         date_trunc('month', {_day('sold_at')}) AS sold, COALESCE({_micros('cost')}, 0) AS cost
  FROM inventory_items),
g AS (SELECT c, month FROM (SELECT DISTINCT c FROM m),
      (SELECT unnest(generate_series(LEAST(MIN(received), MIN(sold))::TIMESTAMP,
                                     GREATEST(MAX(received), MAX(sold))::TIMESTAMP, INTERVAL 1 MONTH)) AS month FROM m))
SELECT CAST(g.month AS DATE) AS month, g.c AS product_category,
       COUNT(*) FILTER (WHERE received < month) - COUNT(*) FILTER (WHERE sold < month) AS opening_units,
       COUNT(*) FILTER (WHERE received = month) AS received_units,
       COUNT(*) FILTER (WHERE sold = month) AS sold_units,
       COUNT(*) FILTER (WHERE received <= month) - COUNT(*) FILTER (WHERE sold <= month) AS closing_units,
       {_r2("(COALESCE(SUM(cost) FILTER (WHERE received <= month), 0)"
            " - COALESCE(SUM(cost) FILTER (WHERE sold <= month), 0)) / 1e6")} AS closing_cost
FROM g JOIN m ON m.c = g.c GROUP BY 1, 2
"""

RECONCILE_REVENUE_SQL = f"""
WITH o AS (SELECT order_id, ANY_VALUE(status) AS status, COUNT(*) AS copies FROM shop_orders GROUP BY 1),
i AS (
  SELECT date_trunc('month', {_day('i.created_at')}) AS month, COALESCE({_micros('sale_price')}, 0) AS price,
         CASE WHEN o.order_id IS NULL THEN 'no order' WHEN o.status IS NULL THEN 'no status'
              WHEN o.status IN ('Cancelled', 'Returned') THEN o.status ELSE 'kept' END AS kind,
         o.copies, ROW_NUMBER() OVER (PARTITION BY i.id) AS copy
  FROM order_items i LEFT JOIN o ON o.order_id = i.order_id)
SELECT CAST(month AS DATE) AS month, SUM(price) / 1e6 AS item_revenue,
       COALESCE(SUM(price) FILTER (WHERE kind = 'no order'), 0) / 1e6 AS no_order,
       COALESCE(SUM(price) FILTER (WHERE kind = 'no status'), 0) / 1e6 AS no_status,
       COALESCE(SUM(price) FILTER (WHERE kind = 'Cancelled'), 0) / 1e6 AS cancelled,
       COALESCE(SUM(price) FILTER (WHERE kind = 'Returned'), 0) / 1e6 AS returned,
       COALESCE(SUM(price * (copies - 1)) FILTER (WHERE kind = 'kept'), 0) / 1e6 AS repeated_orders,
       COALESCE(SUM(price * copies) FILTER (WHERE kind = 'kept'), 0) / 1e6 AS pnl_revenue,
       COALESCE(SUM(price) FILTER (WHERE kind = 'kept' AND copy = 1), 0) / 1e6 AS clean_revenue
FROM i GROUP BY 1
"""


def _region(level: str, country: str, state: str, group: str) -> str:
    return f"""SELECT '{level}' AS level, {country} AS country, {state} AS state,
       COUNT(DISTINCT user_id) AS customers, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS units,
       {_msum('sale_price')} AS revenue FROM i {group}"""


REVENUE_BY_REGION_SQL = f"""
WITH i AS (SELECT i.*, u.country, u.state FROM {_ITEMS_ONCE} i
           LEFT JOIN (SELECT DISTINCT id, country, state FROM shop_users) u ON u.id = i.user_id)
{_region('state', 'country', 'state', 'GROUP BY country, state')} UNION ALL
{_region('country', 'country', 'NULL', 'GROUP BY country')} UNION ALL
{_region('total', 'NULL', 'NULL', '')}
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH c AS (SELECT DISTINCT order_id, product_id FROM order_items),
s AS (SELECT product_id, COUNT(*) AS n FROM c GROUP BY 1),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n
      FROM c a JOIN c b ON b.order_id = a.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, p.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
       p.n * (SELECT COUNT(DISTINCT order_id) FROM c) / (a.n * b.n) AS lift
FROM p JOIN s a ON a.product_id = product_a JOIN s b ON b.product_id = product_b
"""

# ---------------------------------------------------- inside a session

SESSION_PATH_TOP_SQL = f"""
WITH s AS ({SESSIONIZE_SQL}),
e AS (SELECT session_id, event_time, event_id, event_type,
             LAG(event_type) OVER (PARTITION BY session_id ORDER BY event_time NULLS FIRST, event_id) AS before
      FROM s WHERE session_id IS NOT NULL AND event_type IS NOT NULL),
p AS (SELECT session_id, string_agg(event_type, ' > ' ORDER BY event_time NULLS FIRST, event_id) AS path
      FROM e WHERE before IS DISTINCT FROM event_type GROUP BY 1),
c AS (SELECT is_converting_session AS converting, COALESCE(path, '') AS path, COUNT(*) AS sessions
      FROM ({SESSION_METRICS_SQL}) m LEFT JOIN p ON p.session_id = m.session_id
      WHERE m.session_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY converting ORDER BY sessions DESC, path) AS rank,
             SUM(sessions) OVER (PARTITION BY converting) AS total FROM c)
SELECT converting, rank, path, sessions, {_r2('sessions / total * 100')} AS share_pct FROM r WHERE rank <= 10
"""

ABANDONED_CARTS_SQL = f"""
WITH s AS ({SESSIONIZE_SQL}),
e AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY event_time NULLS FIRST, event_id) AS pos,
             CASE WHEN event_type = 'product'
                  THEN TRY_CAST(regexp_extract(uri, '^/product/([0-9]+)', 1) AS BIGINT) END AS product
      FROM s WHERE session_id IS NOT NULL),
c AS (SELECT session_id, user_id, MAX(pos) AS pos, arg_max(event_time, pos) AS cart_time
      FROM (SELECT * FROM e WHERE event_type = 'cart') GROUP BY 1, 2)
SELECT session_id, user_id, cart_time,
       (SELECT arg_max(product, e.pos) FROM e WHERE e.session_id = c.session_id AND e.pos < c.pos
        AND product IS NOT NULL) AS last_product_id,
       (SELECT MIN(created_at) FROM order_items i WHERE i.user_id = c.user_id AND i.created_at > c.cart_time)
         AS next_order_time
FROM c
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.session_id = c.session_id AND e.pos > c.pos AND event_type = 'purchase')
"""

# ------------------------------------------------------------- quality

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, order_id AS value,
       COUNT(*) AS occurrences
FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'order_items', 'order_item_id', id, COUNT(*)
FROM order_items WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'products', 'product_id', id, COUNT(*)
FROM products WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
"""

CHECK_NOT_NULL_SQL = f"SELECT * FROM ({STAGE_ORDER_ITEMS_SQL}) WHERE sale_price IS NULL"

CHECK_RELATIONSHIPS_SQL = f"""
SELECT * FROM ({STAGE_ORDER_ITEMS_SQL}) i
WHERE i.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT status, COUNT(*) AS occurrences FROM shop_orders
WHERE status IS NOT NULL
  AND status NOT IN ('Complete', 'Shipped', 'Processing', 'Cancelled', 'Returned')
GROUP BY status
"""

CHECK_EXPRESSIONS_SQL = f"SELECT * FROM ({STAGE_ORDER_ITEMS_SQL}) WHERE NOT (sale_price >= 0)"


def _rule(table: str, column: str, rule: str, failures_sql: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
            f"CAST(({failures_sql}) AS BIGINT) AS failures")


_STATUS_LIST = "('Complete', 'Shipped', 'Processing', 'Cancelled', 'Returned')"

RUN_QUALITY_TESTS_SQL = "SELECT *, failures = 0 AS passed FROM (" + "\nUNION ALL\n".join([
    _rule("shop_orders", "order_id", "unique",
          "SELECT COUNT(*) FROM (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL "
          "GROUP BY 1 HAVING COUNT(*) > 1)"),
    _rule("shop_orders", "order_id", "not_null", "SELECT COUNT(*) FROM shop_orders WHERE order_id IS NULL"),
    _rule("shop_orders", "user_id", "not_null", "SELECT COUNT(*) FROM shop_orders WHERE user_id IS NULL"),
    _rule("shop_orders", "user_id", "relationships",
          "SELECT COUNT(*) FROM shop_orders o WHERE o.user_id IS NOT NULL AND NOT EXISTS "
          "(SELECT 1 FROM shop_users u WHERE u.id = o.user_id)"),
    _rule("shop_orders", "status", "accepted_values",
          f"SELECT COUNT(DISTINCT status) FROM shop_orders WHERE status IS NOT NULL "
          f"AND status NOT IN {_STATUS_LIST}"),
    _rule("shop_orders", "created_at", "not_null", "SELECT COUNT(*) FROM shop_orders WHERE created_at IS NULL"),
    _rule("order_items", "order_item_id", "unique",
          "SELECT COUNT(*) FROM (SELECT id FROM order_items WHERE id IS NOT NULL "
          "GROUP BY 1 HAVING COUNT(*) > 1)"),
    _rule("order_items", "order_item_id", "not_null", "SELECT COUNT(*) FROM order_items WHERE id IS NULL"),
    _rule("order_items", "order_id", "not_null", "SELECT COUNT(*) FROM order_items WHERE order_id IS NULL"),
    _rule("order_items", "order_id", "relationships",
          "SELECT COUNT(*) FROM order_items i WHERE i.order_id IS NOT NULL AND NOT EXISTS "
          "(SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)"),
    _rule("order_items", "sale_price", "not_null", "SELECT COUNT(*) FROM order_items WHERE sale_price IS NULL"),
    _rule("order_items", "sale_price", "expression",
          "SELECT COUNT(*) FROM order_items WHERE NOT (sale_price >= 0)"),
    _rule("marketing_spend", "date", "not_null", "SELECT COUNT(*) FROM marketing_spend WHERE date IS NULL"),
    _rule("marketing_spend", "campaign_id", "not_null",
          "SELECT COUNT(*) FROM marketing_spend WHERE campaign_id IS NULL"),
    _rule("marketing_spend", "spend", "not_null", "SELECT COUNT(*) FROM marketing_spend WHERE spend IS NULL"),
    _rule("marketing_spend", "spend", "expression",
          "SELECT COUNT(*) FROM marketing_spend WHERE NOT (spend >= 0)"),
    _rule("marketing_spend", "clicks", "expression",
          "SELECT COUNT(*) FROM marketing_spend WHERE NOT (clicks >= 0)"),
    _rule("products", "product_id", "unique",
          "SELECT COUNT(*) FROM (SELECT id FROM products WHERE id IS NOT NULL "
          "GROUP BY 1 HAVING COUNT(*) > 1)"),
    _rule("products", "product_id", "not_null", "SELECT COUNT(*) FROM products WHERE id IS NULL"),
    _rule("products", "cost", "expression", "SELECT COUNT(*) FROM products WHERE NOT (cost >= 0)"),
    _rule("products", "retail_price", "expression",
          "SELECT COUNT(*) FROM products WHERE NOT (retail_price >= 0)"),
]) + ")"

QUARANTINE_CLEAN_ITEMS_SQL = f"""
WITH i AS ({STAGE_ORDER_ITEMS_SQL}),
k AS (SELECT order_item_id, COUNT(DISTINCT (order_id, user_id, product_id, inventory_item_id, status,
                created_at, shipped_at, delivered_at, returned_at, sale_price)) AS variants
      FROM i WHERE order_item_id IS NOT NULL GROUP BY 1)
SELECT DISTINCT i.*
FROM i JOIN k ON k.order_item_id = i.order_item_id AND k.variants = 1
WHERE i.order_id IS NOT NULL AND i.sale_price IS NOT NULL AND i.sale_price >= 0
  AND EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
"""

# ------------------------------------------------------ jobs that write

LOAD_RAW_SOURCES_SQL = """
SELECT 'shop_orders' AS source, 'stage_orders' AS staged, COUNT(*) AS rows_read,
       CAST(9 AS BIGINT) AS columns_kept FROM shop_orders
UNION ALL SELECT 'order_items', 'stage_order_items', COUNT(*), 11 FROM order_items
UNION ALL SELECT 'products', 'stage_products', COUNT(*), 8 FROM products
UNION ALL SELECT 'shop_users', 'stage_users', COUNT(*), 11 FROM shop_users
UNION ALL SELECT 'web_events', 'stage_events', COUNT(*), 13 FROM web_events
UNION ALL SELECT 'inventory_items', 'stage_inventory', COUNT(*), 9 FROM inventory_items
UNION ALL SELECT 'marketing_spend', 'stage_marketing', COUNT(*), 6 FROM marketing_spend
"""

_BUILT_MODELS = {
    "daily_sales": DAILY_SALES_SQL,
    "daily_marketing": DAILY_MARKETING_SQL,
    "daily_pnl": DAILY_PNL_SQL,
    "pnl_trends": PNL_TRENDS_SQL,
    "sessionize": SESSIONIZE_SQL,
    "session_metrics": SESSION_METRICS_SQL,
    "campaign_attribution": CAMPAIGN_ATTRIBUTION_SQL,
    "campaign_performance": CAMPAIGN_PERFORMANCE_SQL,
    "user_acquisition": USER_ACQUISITION_SQL,
    "customer_profiles": CUSTOMER_PROFILES_SQL,
    "rfm_segments": RFM_SEGMENTS_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "inventory_forecast": INVENTORY_FORECAST_SQL,
}

BUILD_ALL_MODELS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS model, COUNT(*) AS rows_written FROM ({sql})"
    for name, sql in _BUILT_MODELS.items())

WRITE_SESSIONS_PARTITIONED_SQL = f"""
SELECT *, {_day('event_time')} AS event_date FROM ({SESSIONIZE_SQL})
"""

#: Query name -> SQL stating its result.  Approximate queries have none.
ORACLE_SQL: dict[str, str] = INSIGHT_SQL | {
    "unusual_days": unusual_days_sql(DAILY_PNL_SQL),
    "stage_orders": STAGE_ORDERS_SQL,
    "stage_order_items": STAGE_ORDER_ITEMS_SQL,
    "stage_products": STAGE_PRODUCTS_SQL,
    "stage_users": STAGE_USERS_SQL,
    "stage_events": STAGE_EVENTS_SQL,
    "stage_inventory": STAGE_INVENTORY_SQL,
    "stage_marketing": STAGE_MARKETING_SQL,
    "daily_sales": DAILY_SALES_SQL,
    "daily_marketing": DAILY_MARKETING_SQL,
    "daily_pnl": DAILY_PNL_SQL,
    "pnl_trends": PNL_TRENDS_SQL,
    "pnl_trends_calendar": PNL_TRENDS_CALENDAR_SQL,
    "executive_kpis": EXECUTIVE_KPIS_SQL,
    "revenue_spend_trend": REVENUE_SPEND_TREND_SQL,
    "sessionize": SESSIONIZE_SQL,
    "session_metrics": SESSION_METRICS_SQL,
    "conversion_funnel": CONVERSION_FUNNEL_SQL,
    "channel_daily_funnel": CHANNEL_DAILY_FUNNEL_SQL,
    "product_view_conversion": PRODUCT_VIEW_CONVERSION_SQL,
    "campaign_attribution": CAMPAIGN_ATTRIBUTION_SQL,
    "last_touch_attribution": LAST_TOUCH_ATTRIBUTION_SQL,
    "multi_touch_attribution": MULTI_TOUCH_ATTRIBUTION_SQL,
    "attribution_comparison": ATTRIBUTION_COMPARISON_SQL,
    "campaign_performance": CAMPAIGN_PERFORMANCE_SQL,
    "campaign_summary": CAMPAIGN_SUMMARY_SQL,
    "top_campaigns": TOP_CAMPAIGNS_SQL,
    "platform_roas": PLATFORM_ROAS_SQL,
    "spend_share": SPEND_SHARE_SQL,
    "daily_platform_spend": DAILY_PLATFORM_SPEND_SQL,
    "user_acquisition": USER_ACQUISITION_SQL,
    "ltv_by_source": LTV_BY_SOURCE_SQL,
    "customer_profiles": CUSTOMER_PROFILES_SQL,
    "rfm_segments": RFM_SEGMENTS_SQL,
    "rfm_segments_best_high": RFM_SEGMENTS_BEST_HIGH_SQL,
    "segment_summary": SEGMENT_SUMMARY_SQL,
    "segment_by_channel": SEGMENT_BY_CHANNEL_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "customer_360": CUSTOMER_360_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "cohort_retention_by_channel": COHORT_RETENTION_BY_CHANNEL_SQL,
    "retention_matrix": RETENTION_MATRIX_SQL,
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "product_portfolio": PRODUCT_PORTFOLIO_SQL,
    "inventory_forecast": INVENTORY_FORECAST_SQL,
    "inventory_kpis": INVENTORY_KPIS_SQL,
    "inventory_status_share": INVENTORY_STATUS_SHARE_SQL,
    "overstocked_products": OVERSTOCKED_PRODUCTS_SQL,
    "dead_stock": DEAD_STOCK_SQL,
    "stock_cover_by_category": STOCK_COVER_BY_CATEGORY_SQL,
    "reorder_value": REORDER_VALUE_SQL,
    "inventory_value_by_category": INVENTORY_VALUE_BY_CATEGORY_SQL,
    "refund_impact": REFUND_IMPACT_SQL,
    "delivery_lead_times": DELIVERY_LEAD_TIMES_SQL,
    "stock_ageing": STOCK_AGEING_SQL,
    "stock_movement": STOCK_MOVEMENT_SQL,
    "reconcile_revenue": RECONCILE_REVENUE_SQL,
    "revenue_by_region": REVENUE_BY_REGION_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "session_path_top": SESSION_PATH_TOP_SQL,
    "abandoned_carts": ABANDONED_CARTS_SQL,
    "check_unique_keys": CHECK_UNIQUE_KEYS_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_relationships": CHECK_RELATIONSHIPS_SQL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
    "check_expressions": CHECK_EXPRESSIONS_SQL,
    "run_quality_tests": RUN_QUALITY_TESTS_SQL,
    "quarantine_order_items": QUARANTINE_CLEAN_ITEMS_SQL,
    "load_raw_sources": LOAD_RAW_SOURCES_SQL,
    "build_all_models": BUILD_ALL_MODELS_SQL,
    "refresh_recent_pnl": DAILY_PNL_SQL,
    "write_sessions_partitioned": WRITE_SESSIONS_PARTITIONED_SQL,
    "stream_sessionize": SESSIONIZE_SQL,
    "stream_daily_pnl": DAILY_PNL_SQL,
    "stream_session_metrics": SESSION_METRICS_SQL,
}

#: Raw tables the statements read, registered as views under these names.
SOURCE_TABLES = ("shop_orders", "order_items", "products", "shop_users", "web_events",
                 "inventory_items", "marketing_spend")

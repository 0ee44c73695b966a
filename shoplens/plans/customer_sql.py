"""Reference SQL (DuckDB dialect) for the reports in ``customer_reports``."""

from __future__ import annotations

from shoplens.plans.report_sql import _ALL, _half_up, _number, _order_date, CHURN_RISK_SQL

_MONEY = "CAST(revenue AS DECIMAL(38,2))"
_PAST = _ALL + """, past AS (SELECT * FROM completed WHERE order_date < DATE '2025-07-01'),
firsts AS (SELECT customer_id, min(order_date) AS first_day FROM past GROUP BY customer_id)"""


def _pct(part: str, whole: str) -> str:
    return _half_up(f"1000 * {part}", whole, 1)


ACTIVITY_SPELLS_SQL = _PAST + f"""
, gaps AS (SELECT *, date_diff('day', lag(order_date) OVER w, order_date) AS silence
           FROM past WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)),
numbered AS (SELECT *, 1 + sum(CASE WHEN silence > 90 THEN 1 ELSE 0 END) OVER (
               PARTITION BY customer_id ORDER BY order_date RANGE UNBOUNDED PRECEDING) AS spell FROM gaps)
SELECT customer_id, CAST(spell AS INTEGER) AS spell, min(order_date) AS first_date, max(order_date) AS last_date,
       count(*) AS orders, CAST(sum({_MONEY}) AS DOUBLE) AS revenue,
       CAST(max(CASE WHEN silence > 90 THEN silence END) AS INTEGER) AS silent_days_before,
       date_diff('day', max(order_date), DATE '2025-07-01') <= 90 AS is_open
FROM numbered GROUP BY customer_id, spell"""

REPEAT_ORDER_TIMING_SQL = _PAST + f"""
, judged AS (SELECT f.customer_id, date_trunc('month', first_day) AS m, d.days,
    EXISTS (SELECT 1 FROM past p WHERE p.customer_id = f.customer_id
            AND date_diff('day', first_day, p.order_date) BETWEEN 1 AND d.days) AS again
  FROM firsts f, (VALUES (7), (14), (30)) d(days) WHERE date_diff('day', first_day, DATE '2025-07-01') > 30)
SELECT CAST(m AS DATE) AS cohort_month, days, count(*) AS customers, count(*) FILTER (WHERE again) AS returned,
       {_pct("count(*) FILTER (WHERE again)", "count(*)")} AS returned_pct
FROM judged GROUP BY ALL"""

CUSTOMER_LIFETIME_VALUE_SQL = _PAST + f"""
, spend AS (SELECT customer_id, date_trunc('month', min(order_date)) AS m, sum({_MONEY}) AS revenue FROM past GROUP BY 1),
cells AS (SELECT CAST(m AS DATE) AS cohort_month, tier, count(*) AS customers,
            CAST(sum(date_diff('month', m, DATE '2025-06-30') + 1) AS BIGINT) AS customer_months, sum(revenue) AS r
          FROM spend JOIN (SELECT DISTINCT customer_id, tier FROM customers) USING (customer_id) GROUP BY ALL),
valued AS (SELECT *, {_half_up("r * 100", "customer_months", 2)} AS v FROM cells)
SELECT cohort_month, tier, customers, customer_months, CAST(r AS DOUBLE) AS revenue, v AS value_per_month,
       CAST(row_number() OVER (PARTITION BY tier ORDER BY v DESC NULLS LAST, cohort_month) AS INTEGER) AS value_rank FROM valued"""

CUSTOMER_FLOW_BY_CHANNEL_SQL = _PAST + """
, active AS (SELECT DISTINCT coalesce(channel, '?') AS c, customer_id AS i, CAST(date_trunc('month', order_date) AS DATE) AS m
             FROM past JOIN customers USING (customer_id)),
events AS (
  SELECT c, m, 1 AS active, first AS new, NOT first AND before AS kept, NOT first AND NOT before AS regained, 0 AS lost
  FROM (SELECT a.*, m = min(m) OVER (PARTITION BY c, i) AS first,
          EXISTS (SELECT 1 FROM active b WHERE b.c = a.c AND b.i = a.i AND b.m = a.m - INTERVAL 1 MONTH) AS before FROM active a)
  UNION ALL
  SELECT c, CAST(m + INTERVAL 1 MONTH AS DATE), 0, false, false, false, 1 FROM active a
  WHERE m < DATE '2025-06-01'
    AND NOT EXISTS (SELECT 1 FROM active b WHERE b.c = a.c AND b.i = a.i AND b.m = a.m + INTERVAL 1 MONTH))
SELECT nullif(c, '?') AS channel, m AS month, sum(active) AS active, count_if(new) AS new, count_if(kept) AS kept,
       count_if(regained) AS regained, sum(lost) AS lost FROM events GROUP BY c, m"""

FIRST_ORDER_DRIVERS_SQL = _ALL + f"""
, past AS (SELECT * FROM orders_clean WHERE order_date < DATE '2025-07-01'),
firsts AS (SELECT customer_id, min(order_date) AS d FROM past GROUP BY 1),
judged AS (SELECT *, EXISTS (SELECT 1 FROM past p WHERE p.customer_id = f.customer_id
             AND date_diff('day', d, p.order_date) BETWEEN 1 AND 90) AS back
           FROM firsts f WHERE date_diff('day', d, DATE '2025-07-01') > 90),
opening AS (SELECT j.customer_id, back, p.* EXCLUDE (customer_id) FROM judged j JOIN past p ON p.customer_id = j.customer_id AND order_date = d),
traits AS (
  SELECT customer_id, back, 'all' AS trait, 'all' AS value FROM judged
  UNION SELECT customer_id, back, 'status', status FROM opening
  UNION SELECT customer_id, back, 'discount', CASE WHEN discount > 0 THEN 'yes' ELSE 'no' END FROM opening
  UNION SELECT customer_id, back, 'category', category FROM opening JOIN products USING (product_id)
  UNION SELECT customer_id, back, 'tier', tier FROM judged JOIN customers USING (customer_id)
  UNION SELECT customer_id, back, 'region', region FROM judged JOIN customers USING (customer_id)
  UNION SELECT customer_id, back, 'channel', channel FROM judged JOIN customers USING (customer_id))
SELECT trait, value, count(*) AS customers, count_if(back) AS came_back, {_pct("count_if(back)", "count(*)")} AS came_back_pct
FROM traits WHERE value IS NOT NULL GROUP BY ALL"""

WINBACK_OFFERS_SQL = _ALL + f""", risk AS ({CHURN_RISK_SQL}),
bought AS (SELECT o.customer_id, category, row_number() OVER (PARTITION BY o.customer_id
             ORDER BY order_date DESC, revenue DESC NULLS LAST, category) AS nth
           FROM completed o JOIN products USING (product_id) WHERE order_date IS NOT NULL AND category IS NOT NULL)
SELECT r.customer_id, full_name, email, tier, region, channel, total_spent, last_order_date, category AS last_category
FROM risk r LEFT JOIN bought b ON r.customer_id = b.customer_id AND nth = 1 WHERE churn_status = 'High Value Churned'"""

CROSS_SELL_PAIRS_SQL = _ALL + """
, bought AS (SELECT DISTINCT customer_id, product_id FROM completed),
sold AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
pairs AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id GROUP BY ALL HAVING count(*) >= 10)
SELECT a AS product_a, b AS product_b, p.n AS customers_both, x.n AS customers_a, y.n AS customers_b,
       p.n * (SELECT count(DISTINCT customer_id) FROM completed) / (x.n * y.n) AS lift
FROM pairs p JOIN sold x ON a = x.product_id JOIN sold y ON b = y.product_id"""

RETURN_RATES_SQL = _ALL + f"""
, judged AS (SELECT category, product_name, order_id, bool_or(coalesce(status = 'Returned', false)) AS r,
               bool_or(coalesce(status = 'Cancelled', false)) AS c
             FROM orders_clean JOIN products USING (product_id) WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT category, product_name, count(*) AS orders, count_if(r) AS returned, count_if(c AND NOT r) AS cancelled,
       {_pct("count_if(r)", "count(*)")} AS returned_pct, {_pct("count_if(c AND NOT r)", "count(*)")} AS cancelled_pct
FROM judged GROUP BY ALL"""

REVENUE_RECONCILIATION_SQL = _ALL + f"""
, judged AS (SELECT order_year, order_month, {_MONEY} AS revenue,
    order_id IS NOT NULL AND order_id IN (SELECT order_id FROM orders_clean WHERE status = 'Returned' AND order_id IS NOT NULL) AS gone,
    CASE WHEN order_id IS NULL THEN 1 ELSE row_number() OVER (PARTITION BY order_id ORDER BY order_date NULLS LAST, revenue DESC NULLS LAST) END AS nth
  FROM completed)
SELECT order_year, order_month, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS reported_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE gone), 0) AS DOUBLE) AS returned_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE NOT gone AND nth > 1), 0) AS DOUBLE) AS repeated_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE NOT gone AND nth = 1), 0) AS DOUBLE) AS net_revenue
FROM judged GROUP BY ALL"""

ORDER_QUARANTINE_SQL = _ALL + f"""
, judged AS (SELECT *, concat_ws(',',
    CASE WHEN {_order_date('order_date')} IS NULL THEN 'bad_date' END,
    CASE WHEN coalesce({_number('unit_price')}, -999) = -999 THEN 'bad_price' END,
    CASE WHEN {_number('quantity')} IS NULL THEN 'bad_quantity' END,
    CASE WHEN customer_id IS NULL THEN 'missing_customer' END,
    CASE WHEN product_id IS NULL THEN 'missing_product' END,
    CASE WHEN customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer' END,
    CASE WHEN product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'unknown_product' END) AS defects
  FROM orders_dedup)
SELECT * FROM judged WHERE defects <> ''"""

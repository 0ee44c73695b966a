"""Reference SQL (DuckDB dialect) for the reports, used to test the Spark plans.

Each constant states in plain SQL what one report returns, over the raw
exports registered as views ``customers_raw``, ``products_raw`` and
``orders_raw``.  The shared cleaning steps are common table expressions
composed into every statement.  Means rounded half away from zero are
written as integer ratios, the way the Spark plans compute them.
"""

from __future__ import annotations

_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
    "'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', "
    "'nan', 'null'"
)


def _nulled(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END AS {col}"


def _number(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"AND NOT isinf(TRY_CAST({col} AS DOUBLE)) THEN TRY_CAST({col} AS DOUBLE) END"
    )


def _date_pattern(col: str, regex: str, y: int, m: int, d: int) -> str:
    def part(i: int) -> str:
        return f"regexp_extract({col}, '{regex}', {i})"

    iso = f"{part(y)} || '-' || lpad({part(m)}, 2, '0') || '-' || lpad({part(d)}, 2, '0')"
    return f"CASE WHEN regexp_full_match({col}, '{regex}') THEN TRY_CAST({iso} AS DATE) END"


def _order_date(col: str) -> str:
    return "coalesce(" + ", ".join(
        [
            _date_pattern(col, r"(\d{4})-(\d{1,2})-(\d{1,2})", 1, 2, 3),
            _date_pattern(col, r"(\d{1,2})/(\d{1,2})/(\d{4})", 3, 1, 2),
            _date_pattern(col, r"(\d{1,2})-(\d{1,2})-(\d{4})", 3, 2, 1),
            _date_pattern(col, r"(\d{4})/(\d{1,2})/(\d{1,2})", 1, 2, 3),
        ]
    ) + ")"


def _iso_date(col: str) -> str:
    return _date_pattern(col, r"(\d{4})-(\d{1,2})-(\d{1,2})", 1, 2, 3)


def _title(col: str) -> str:
    stripped = f"regexp_replace({col}, '^[\\t\\n\\x{{0B}}\\f\\r\\x{{85}}\\p{{Z}}]+|[\\t\\n\\x{{0B}}\\f\\r\\x{{85}}\\p{{Z}}]+$', '', 'g')"
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({stripped}) + 1), lambda i: "
        f"CASE WHEN i = 1 OR NOT regexp_matches(substring({stripped}, i - 1, 1), '\\p{{L}}') "
        f"THEN upper(substring({stripped}, i, 1)) ELSE lower(substring({stripped}, i, 1)) END), '') END"
    )


def _half_up(a: str, b: str, places: int) -> str:
    return (
        f"(CASE WHEN ({b}) > 0 THEN (CASE WHEN ({a}) < 0 THEN -1 ELSE 1 END) * "
        f"floor((2 * abs(CAST({a} AS DOUBLE)) + ({b})) / (2.0 * ({b}))) / {10 ** places}.0 END)"
    )


_ORDER_COLS = ("order_id", "order_date", "customer_id", "product_id", "quantity", "unit_price", "discount", "status")
_CUSTOMER_COLS = ("customer_id", "full_name", "email", "phone", "gender", "region", "channel", "tier", "signup_date")

ORDERS_NULLED_CTE = (
    "orders_nulled AS (SELECT " + ", ".join(_nulled(c) for c in _ORDER_COLS) + " FROM orders_raw)"
)
ORDERS_DEDUP_CTE = (
    "orders_dedup AS (SELECT DISTINCT * FROM orders_nulled WHERE NOT ("
    + " AND ".join(f"{c} IS NULL" for c in _ORDER_COLS)
    + "))"
)
ORDERS_PARSED_CTE = f"""orders_parsed AS (
  SELECT order_id, {_order_date('order_date')} AS order_date, customer_id, product_id,
         {_number('quantity')} AS quantity,
         CASE WHEN {_number('unit_price')} = -999 THEN NULL ELSE {_number('unit_price')} END AS unit_price,
         coalesce({_number('discount')}, 0.0) AS discount, status
  FROM orders_dedup)"""
ORDERS_CLEAN_CTES = ",\n".join(
    [
        ORDERS_NULLED_CTE,
        ORDERS_DEDUP_CTE,
        ORDERS_PARSED_CTE,
        """price_ranked AS (
  SELECT product_id, unit_price,
         row_number() OVER (PARTITION BY product_id ORDER BY unit_price) - 1 AS rk,
         count(*) OVER (PARTITION BY product_id) AS n
  FROM orders_parsed WHERE unit_price IS NOT NULL AND product_id IS NOT NULL)""",
        """product_medians AS (
  SELECT product_id,
         (max(CASE WHEN rk = (n - 1) // 2 THEN unit_price END)
          + max(CASE WHEN rk = n // 2 THEN unit_price END)) / 2 AS pm
  FROM price_ranked GROUP BY product_id)""",
        """orders_group_filled AS (
  SELECT o.*, coalesce(o.unit_price, m.pm) AS group_price
  FROM orders_parsed o LEFT JOIN product_medians m ON o.product_id = m.product_id)""",
        """global_price AS (
  SELECT (max(CASE WHEN rk = (n - 1) // 2 THEN v END) + max(CASE WHEN rk = n // 2 THEN v END)) / 2 AS gm
  FROM (SELECT group_price AS v, row_number() OVER (ORDER BY group_price) - 1 AS rk,
               count(*) OVER () AS n
        FROM orders_group_filled WHERE group_price IS NOT NULL))""",
        """global_quantity AS (
  SELECT (max(CASE WHEN rk = (n - 1) // 2 THEN v END) + max(CASE WHEN rk = n // 2 THEN v END)) / 2 AS qm
  FROM (SELECT quantity AS v, row_number() OVER (ORDER BY quantity) - 1 AS rk,
               count(*) OVER () AS n
        FROM orders_parsed WHERE quantity IS NOT NULL))""",
        """orders_imputed AS (
  SELECT o.order_id, o.order_date, o.customer_id, o.product_id,
         TRY_CAST(trunc(coalesce(o.quantity, q.qm)) AS INTEGER) AS quantity,
         coalesce(o.group_price, g.gm) AS unit_price, o.discount, o.status
  FROM orders_group_filled o, global_price g, global_quantity q)""",
        """orders_clean AS (
  SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, discount, status,
         round_even(x * 100.0, 0) / 100.0 AS revenue,
         CAST(month(order_date) AS INTEGER) AS order_month,
         CAST(quarter(order_date) AS INTEGER) AS order_quarter,
         CAST(year(order_date) AS INTEGER) AS order_year
  FROM (SELECT *, unit_price * CAST(quantity AS DOUBLE) * (1.0 - discount) AS x
        FROM orders_imputed WHERE customer_id IS NOT NULL AND product_id IS NOT NULL))""",
        "completed AS (SELECT * FROM orders_clean WHERE status = 'Completed')",
    ]
)

CUSTOMERS_CLEAN_CTES = ",\n".join(
    [
        "customers_nulled AS (SELECT " + ", ".join(_nulled(c) for c in _CUSTOMER_COLS) + " FROM customers_raw)",
        "customers_dedup AS (SELECT DISTINCT * FROM customers_nulled WHERE NOT ("
        + " AND ".join(f"{c} IS NULL" for c in _CUSTOMER_COLS)
        + "))",
        f"""customers_titled AS (
  SELECT customer_id, full_name, email, phone, {_title('gender')} AS gender, region,
         {_title('channel')} AS channel, {_title('tier')} AS tier, {_iso_date('signup_date')} AS signup_date
  FROM customers_dedup)""",
        """customers AS (
  SELECT customer_id, full_name, coalesce(email, 'no-email@unknown.com') AS email,
         coalesce(phone, 'N/A') AS phone, gender, coalesce(region, 'Unknown') AS region, channel,
         CASE WHEN tier IN ('Bronze', 'Silver', 'Gold', 'Platinum') THEN tier ELSE 'Bronze' END AS tier,
         signup_date
  FROM customers_titled)""",
    ]
)

PRODUCTS_CLEAN_CTES = ",\n".join(
    [
        "products_nulled AS (SELECT "
        + ", ".join(_nulled(c) for c in ("product_id", "product_name", "category", "base_price"))
        + " FROM products_raw)",
        f"""products AS (
  SELECT product_id, product_name, category, {_number('base_price')} AS base_price
  FROM products_nulled
  WHERE NOT (product_id IS NULL AND product_name IS NULL AND category IS NULL AND base_price IS NULL))""",
    ]
)

_ALL = "WITH " + ",\n".join([ORDERS_CLEAN_CTES, CUSTOMERS_CLEAN_CTES, PRODUCTS_CLEAN_CTES]) + "\n"

CUSTOMER_ROWS_CTE = """customer_rows AS (
  SELECT c.customer_id, c.full_name, c.tier, c.region, c.channel, c.email,
         count(*) AS orders, sum(CAST(o.revenue AS DECIMAL(38,2))) AS spent,
         max(o.order_date) AS last_order_date, min(o.order_date) AS first_order_date
  FROM completed o JOIN customers c ON o.customer_id = c.customer_id
  GROUP BY c.customer_id, c.full_name, c.tier, c.region, c.channel, c.email)"""

COMPLETED_ORDERS_SQL = _ALL + "SELECT * FROM completed"

OVERALL_KPIS_SQL = _ALL + f"""SELECT
  CAST(round(sum(CAST(revenue AS DECIMAL(38,2))), 2) AS DOUBLE) AS total_revenue,
  count(DISTINCT customer_id) AS active_customers,
  count(*) AS total_orders,
  {_half_up('sum(CAST(revenue AS DECIMAL(38,2)) * 100)', 'count(revenue)', 2)} AS avg_order_value
FROM completed"""

CATEGORY_REVENUE_SQL = _ALL + f"""SELECT p.category,
  count(DISTINCT o.customer_id) AS unique_customers,
  count(*) AS total_orders,
  CAST(round(sum(CAST(o.revenue AS DECIMAL(38,2))), 2) AS DOUBLE) AS total_revenue,
  {_half_up('sum(CAST(o.revenue AS DECIMAL(38,2)) * 100)', 'count(o.revenue)', 2)} AS avg_order_value,
  {_half_up('sum(CAST(o.discount AS DECIMAL(38,10)) * 1000)', 'count(o.discount)', 1)} AS avg_discount_pct
FROM completed o JOIN products p ON o.product_id = p.product_id
GROUP BY p.category"""

PRODUCT_REVENUE_CTE = f"""product_rev AS (
  SELECT p.category, p.product_name, count(*) AS total_orders,
         CAST(round(sum(CAST(o.revenue AS DECIMAL(38,2))), 2) AS DOUBLE) AS total_revenue,
         {_half_up('sum(CAST(o.revenue AS DECIMAL(38,2)) * 100)', 'count(o.revenue)', 2)} AS avg_order_value
  FROM completed o JOIN products p ON o.product_id = p.product_id
  GROUP BY p.category, p.product_name)"""

PRODUCT_REVENUE_SQL = _ALL + ", " + PRODUCT_REVENUE_CTE + " SELECT * FROM product_rev"

TOP_PRODUCTS_SQL = _ALL + ", " + PRODUCT_REVENUE_CTE + """ SELECT *, CAST(row_number() OVER (
  ORDER BY total_revenue DESC NULLS LAST, category ASC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS rank
FROM product_rev
ORDER BY total_revenue DESC NULLS LAST, category ASC NULLS LAST, product_name ASC NULLS LAST
LIMIT 10"""

MONTHLY_REVENUE_SQL = _ALL + """SELECT order_year, order_month, count(*) AS orders,
  CAST(round(sum(CAST(revenue AS DECIMAL(38,2))), 2) AS DOUBLE) AS revenue,
  count(DISTINCT customer_id) AS customers
FROM completed GROUP BY order_year, order_month"""

ORPHAN_ORDERS_SQL = _ALL + """SELECT customer_id, count(*) AS orders,
  CAST(round(sum(CAST(revenue AS DECIMAL(38,2))), 2) AS DOUBLE) AS revenue
FROM completed WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id"""

REVENUE_BY_TIER_REGION_SQL = _ALL + """SELECT c.tier, c.region, count(*) AS orders,
  count(DISTINCT c.customer_id) AS customers,
  CAST(round(sum(CAST(o.revenue AS DECIMAL(38,2))), 2) AS DOUBLE) AS revenue
FROM completed o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.tier, c.region"""

CUSTOMER_STATS_CTE = CUSTOMER_ROWS_CTE + """,
customer_stats AS (
  SELECT customer_id, full_name, email, tier, region, channel, orders AS total_orders,
         CAST(round(spent, 2) AS DOUBLE) AS total_spent, last_order_date,
         CAST(date_diff('day', last_order_date, DATE '2025-07-01') AS INTEGER) AS days_since_order,
         first_order_date
  FROM customer_rows),
churn AS (
  SELECT *, CASE
      WHEN days_since_order > 365 AND total_orders >= 3 AND total_spent > 10000 THEN 'High Value Churned'
      WHEN days_since_order > 180 AND total_orders >= 2 THEN 'At Risk'
      ELSE 'Slipping Away' END AS churn_status
  FROM customer_stats WHERE days_since_order > 90)"""

CUSTOMER_STATS_SQL = _ALL + ", " + CUSTOMER_STATS_CTE + " SELECT * FROM customer_stats"
CHURN_RISK_SQL = _ALL + ", " + CUSTOMER_STATS_CTE + " SELECT * FROM churn"
CHURN_SUMMARY_SQL = _ALL + ", " + CUSTOMER_STATS_CTE + """ SELECT churn_status, count(*) AS customer_count,
  CAST(sum(CAST(total_spent AS DECIMAL(38,2))) AS DOUBLE) / count(*) AS avg_spent,
  CAST(sum(CAST(total_spent AS DECIMAL(38,2))) AS DOUBLE) AS total_spent,
  avg(days_since_order) AS avg_days_silent
FROM churn GROUP BY churn_status"""

_TIES = "customer_id ASC NULLS LAST, email ASC NULLS LAST, full_name ASC NULLS LAST, tier ASC NULLS LAST, region ASC NULLS LAST, channel ASC NULLS LAST"

RFM_CTE = CUSTOMER_ROWS_CTE + f""",
rfm_base AS (
  SELECT customer_id, full_name, tier, region, channel, email,
         CAST(date_diff('day', last_order_date, DATE '2025-07-01') AS INTEGER) AS recency_days,
         orders AS frequency, CAST(round(spent, 2) AS DOUBLE) AS monetary
  FROM customer_rows),
rfm_scored AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency_days ASC NULLS LAST, {_TIES}) AS INTEGER) AS r_score,
    CAST(ntile(5) OVER (ORDER BY frequency DESC NULLS FIRST, {_TIES}) AS INTEGER) AS f_score,
    CAST(ntile(5) OVER (ORDER BY monetary DESC NULLS FIRST, {_TIES}) AS INTEGER) AS m_score
  FROM rfm_base),
rfm_full AS (
  SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
    {_half_up('(r_score + f_score + m_score) * 100', '3', 2)} AS rfm_avg,
    CASE
      WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
      WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal Customers'
      WHEN r_score >= 3 AND f_score <= 2 THEN 'Potential Loyalists'
      WHEN r_score <= 2 AND f_score >= 3 AND m_score >= 3 THEN 'At Risk'
      WHEN r_score <= 2 AND f_score >= 4 THEN 'Cant Lose Them'
      WHEN r_score <= 1 AND f_score <= 1 THEN 'Lost'
      ELSE 'Needs Attention' END AS rfm_segment
  FROM rfm_scored)"""

RFM_BASE_SQL = _ALL + ", " + RFM_CTE + " SELECT * FROM rfm_base"
RFM_FULL_SQL = _ALL + ", " + RFM_CTE + " SELECT * FROM rfm_full"
RFM_SCORES_SQL = _ALL + ", " + RFM_CTE + """ SELECT customer_id, full_name, tier, region, channel, email,
  r_score, f_score, m_score FROM rfm_full"""
RFM_SUMMARY_SQL = _ALL + ", " + RFM_CTE + f""" SELECT rfm_segment, count(*) AS customer_count,
  {_half_up('sum(recency_days)', 'count(recency_days)', 0)} AS avg_recency_days,
  {_half_up('sum(frequency) * 10', 'count(frequency)', 1)} AS avg_frequency,
  {_half_up('sum(CAST(monetary AS DECIMAL(38,2)) * 100)', 'count(monetary)', 2)} AS avg_monetary,
  CAST(round(sum(CAST(monetary AS DECIMAL(38,2))), 2) AS DOUBLE) AS total_revenue
FROM rfm_full GROUP BY rfm_segment"""

COHORT_CTE = """firsts AS (
  SELECT customer_id, date_trunc('month', min(order_date)) AS cohort_month
  FROM completed WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id),
activity AS (
  SELECT f.cohort_month, date_trunc('month', o.order_date) AS order_month,
         CAST((year(o.order_date) * 12 + month(o.order_date)) - (year(f.cohort_month) * 12 + month(f.cohort_month)) AS INTEGER) AS month_number,
         count(DISTINCT o.customer_id) AS active_customers
  FROM completed o JOIN firsts f ON o.customer_id = f.customer_id
  WHERE o.order_date IS NOT NULL
  GROUP BY 1, 2, 3),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY cohort_month),
retention AS (
  SELECT strftime(a.cohort_month, '%Y-%m') AS cohort, s.cohort_customers AS cohort_size, a.month_number,
         a.active_customers AS active,
         """ + _half_up("a.active_customers * 1000", "s.cohort_customers", 1) + """ AS retention_pct
  FROM activity a JOIN sizes s ON a.cohort_month = s.cohort_month
  WHERE a.month_number <= 12 AND a.cohort_month >= DATE '2023-01-01')"""

FIRST_ORDERS_SQL = _ALL + ", " + COHORT_CTE + " SELECT customer_id, CAST(cohort_month AS DATE) AS cohort_month FROM firsts"
COHORT_ACTIVITY_SQL = _ALL + ", " + COHORT_CTE + """ SELECT CAST(cohort_month AS DATE) AS cohort_month,
  CAST(order_month AS DATE) AS order_month, month_number, active_customers FROM activity"""
COHORT_SIZE_SQL = _ALL + ", " + COHORT_CTE + " SELECT CAST(cohort_month AS DATE) AS cohort_month, cohort_customers FROM sizes"
COHORT_RETENTION_SQL = _ALL + ", " + COHORT_CTE + " SELECT * FROM retention"
COHORT_PIVOT_SQL = _ALL + ", " + COHORT_CTE + " SELECT cohort, " + ", ".join(
    f"max(CASE WHEN month_number = {i} THEN retention_pct END) AS m{i}" for i in range(13)
) + " FROM retention GROUP BY cohort"
COHORT_MATRIX_SQL = _ALL + ", " + COHORT_CTE + " SELECT cohort, " + ", ".join(
    f"coalesce(max(CASE WHEN month_number = {i} THEN retention_pct END), 0.0) AS m{i}" for i in range(13)
) + " FROM retention GROUP BY cohort"
COHORT_REVENUE_SQL = _ALL + ", " + COHORT_CTE + """, cells AS (
  SELECT f.cohort_month,
         CAST((year(o.order_date) * 12 + month(o.order_date)) - (year(f.cohort_month) * 12 + month(f.cohort_month)) AS INTEGER) AS month_number,
         count(*) AS orders, sum(CAST(o.revenue AS DECIMAL(38,2))) AS revenue
  FROM completed o JOIN firsts f ON o.customer_id = f.customer_id
  WHERE o.order_date IS NOT NULL GROUP BY 1, 2)
SELECT CAST(cohort_month AS DATE) AS cohort_month, month_number, orders,
  CAST(round(revenue, 2) AS DOUBLE) AS revenue,
  CAST(round(sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_number
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS cumulative_revenue
FROM cells"""

BLANK_TO_NULL_SQL = "WITH " + ORDERS_NULLED_CTE + " SELECT * FROM orders_nulled"
DROP_BLANK_ROWS_SQL = "WITH " + ORDERS_NULLED_CTE + " SELECT * FROM orders_nulled WHERE NOT (" + " AND ".join(
    f"{c} IS NULL" for c in _ORDER_COLS
) + ")"
DROP_DUPLICATE_ORDERS_SQL = "WITH " + ORDERS_NULLED_CTE + ", " + ORDERS_DEDUP_CTE + " SELECT * FROM orders_dedup"
DROP_ORDERS_MISSING_KEYS_SQL = (
    "WITH " + ORDERS_NULLED_CTE + ", " + ORDERS_DEDUP_CTE
    + " SELECT * FROM orders_dedup WHERE customer_id IS NOT NULL AND product_id IS NOT NULL"
)
PARSE_ORDER_DATES_SQL = f"SELECT order_id, order_date AS order_date_text, {_order_date('order_date')} AS order_date FROM orders_raw"
PARSE_SIGNUP_DATES_SQL = f"SELECT customer_id, signup_date AS signup_text, {_iso_date('signup_date')} AS signup_date FROM customers_raw"
COERCE_ORDER_NUMBERS_SQL = (
    f"SELECT order_id, {_number('quantity')} AS quantity, {_number('unit_price')} AS unit_price, "
    f"{_number('discount')} AS discount FROM orders_raw"
)
PRICE_SENTINEL_TO_NULL_SQL = (
    f"SELECT order_id, CASE WHEN {_number('unit_price')} = -999 THEN NULL ELSE {_number('unit_price')} END AS unit_price FROM orders_raw"
)
NORMALIZE_CUSTOMER_TEXT_SQL = (
    f"SELECT customer_id, {_title('tier')} AS tier, {_title('channel')} AS channel, {_title('gender')} AS gender FROM customers_raw"
)
ENFORCE_TIER_DOMAIN_SQL = f"""SELECT customer_id, CASE WHEN t IN ('Bronze', 'Silver', 'Gold', 'Platinum') THEN t ELSE 'Bronze' END AS tier
FROM (SELECT customer_id, {_title('tier')} AS t FROM customers_raw)"""
FILL_CUSTOMER_DEFAULTS_SQL = "WITH " + CUSTOMERS_CLEAN_CTES.split(",\ncustomers_dedup")[0] + """
SELECT customer_id, coalesce(region, 'Unknown') AS region, coalesce(phone, 'N/A') AS phone,
  coalesce(email, 'no-email@unknown.com') AS email FROM customers_nulled"""
IMPUTE_UNIT_PRICE_SQL = "WITH " + ORDERS_CLEAN_CTES + """
SELECT order_id, product_id, unit_price FROM orders_imputed"""
IMPUTE_QUANTITY_SQL = "WITH " + ORDERS_CLEAN_CTES + """
SELECT order_id, quantity FROM orders_imputed"""
DERIVE_ORDER_REVENUE_SQL = "WITH " + ORDERS_CLEAN_CTES + " SELECT order_id, revenue FROM orders_clean"
DERIVE_ORDER_CALENDAR_SQL = f"""SELECT order_id, CAST(month(d) AS INTEGER) AS order_month,
  CAST(quarter(d) AS INTEGER) AS order_quarter, CAST(year(d) AS INTEGER) AS order_year
FROM (SELECT order_id, {_order_date('order_date')} AS d FROM orders_raw)"""
CLEAN_ORDERS_SQL = "WITH " + ORDERS_CLEAN_CTES + " SELECT * FROM orders_clean"
CLEAN_CUSTOMERS_SQL = "WITH " + CUSTOMERS_CLEAN_CTES + " SELECT * FROM customers"
CLEAN_PRODUCTS_SQL = "WITH " + PRODUCTS_CLEAN_CTES + " SELECT * FROM products"
ORDERS_WITH_CUSTOMERS_SQL = _ALL + """SELECT o.order_id, o.customer_id, o.order_date, o.revenue,
  c.full_name, c.tier, c.region, c.channel, c.email
FROM completed o JOIN customers c ON o.customer_id = c.customer_id"""
ORDERS_WITH_PRODUCTS_SQL = _ALL + """SELECT o.order_id, o.customer_id, o.product_id, o.revenue, o.discount,
  p.product_name, p.category
FROM completed o JOIN products p ON o.product_id = p.product_id"""
ORDER_RESEND_CONFLICTS_SQL = "WITH " + ORDERS_CLEAN_CTES + """
SELECT order_id, count(*) AS copies,
  string_agg(DISTINCT status, ',' ORDER BY status) AS statuses,
  count(DISTINCT order_date) AS dates
FROM orders_clean GROUP BY order_id HAVING count(*) >= 2"""

RFM_SEGMENT_PROFILE_SQL = _ALL + ", " + RFM_CTE + """ SELECT rfm_segment, count(*) AS customer_count,
  avg(recency_days) AS avg_recency, avg(frequency) AS avg_frequency,
  CAST(sum(CAST(monetary AS DECIMAL(38,2))) AS DOUBLE) / count(monetary) AS avg_monetary,
  CAST(sum(CAST(monetary AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue
FROM rfm_full GROUP BY rfm_segment"""

FILTER_SEGMENTS_SQL = RFM_FULL_SQL

PROFILE_CTE = RFM_CTE + ", " + COHORT_CTE + """,
profile AS (
  SELECT r.customer_id, r.full_name, r.tier, r.region, r.channel, r.email, r.recency_days, r.frequency,
         r.monetary, r.rfm_segment,
         CASE WHEN r.recency_days > 90 THEN CASE
             WHEN r.recency_days > 365 AND r.frequency >= 3 AND r.monetary > 10000 THEN 'High Value Churned'
             WHEN r.recency_days > 180 AND r.frequency >= 2 THEN 'At Risk'
             ELSE 'Slipping Away' END END AS churn_status,
         CAST(f.cohort_month AS DATE) AS cohort_month
  FROM rfm_full r LEFT JOIN firsts f ON r.customer_id = f.customer_id)"""

CUSTOMER_PROFILE_SQL = _ALL + ", " + PROFILE_CTE + " SELECT * FROM profile"
SEGMENT_CHURN_CROSSTAB_SQL = _ALL + ", " + PROFILE_CTE + """ SELECT rfm_segment, churn_status, count(*) AS customers,
  CAST(round(sum(CAST(monetary AS DECIMAL(38,2))), 2) AS DOUBLE) AS revenue
FROM profile GROUP BY rfm_segment, churn_status"""

FILTER_OPTIONS_SQL = _ALL + ", " + RFM_CTE + ", " + CUSTOMER_STATS_CTE.replace(CUSTOMER_ROWS_CTE + ",", "") + """
SELECT DISTINCT 'segment' AS option_kind, rfm_segment AS option_value FROM rfm_full
UNION SELECT DISTINCT 'churn_status', churn_status FROM churn
UNION SELECT DISTINCT 'customer', customer_id FROM churn"""

HEADLINE_KPIS_SQL = _ALL + ", " + RFM_CTE + ", " + CUSTOMER_STATS_CTE.replace(CUSTOMER_ROWS_CTE + ",", "") + f"""
SELECT CAST(round(sum(CAST(revenue AS DECIMAL(38,2))), 2) AS DOUBLE) AS total_revenue,
  count(DISTINCT customer_id) AS active_customers, count(*) AS total_orders,
  {_half_up('sum(CAST(revenue AS DECIMAL(38,2)) * 100)', 'count(revenue)', 2)} AS avg_order_value,
  (SELECT count(DISTINCT rfm_segment) FROM rfm_full) AS rfm_segments,
  (SELECT count(*) FROM churn) AS silent_customers,
  (SELECT count(*) FROM churn WHERE churn_status = 'High Value Churned') AS high_value_churned
FROM completed"""

CHURN_WORKLIST_SQL = _ALL + ", " + CUSTOMER_STATS_CTE + """ SELECT customer_id,
  CASE churn_status WHEN 'High Value Churned' THEN '🔴' WHEN 'At Risk' THEN '🟠' WHEN 'Slipping Away' THEN '🟡' END AS icon,
  full_name AS customer, email, tier, region, total_orders AS orders,
  '₱' || format('{:,.0f}', total_spent) AS total_spent_text,
  strftime(last_order_date, '%Y-%m-%d') AS last_order, days_since_order AS days_silent, churn_status AS status
FROM churn"""

CATEGORY_SHARE_SQL = "WITH cats AS (" + CATEGORY_REVENUE_SQL + """)
SELECT category, total_revenue,
  100.0 * total_revenue / (SELECT CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) FROM cats) AS revenue_pct
FROM cats"""

FLAG_TOP_PRODUCTS_SQL = "SELECT category, product_name, total_revenue, rank, rank <= 3 AS is_top FROM (" + TOP_PRODUCTS_SQL + ")"

COHORT_MILESTONES_SQL = _ALL + ", " + COHORT_CTE + """ SELECT cohort,
  max(CASE WHEN month_number = 0 THEN retention_pct END) AS month0_pct,
  max(CASE WHEN month_number = 3 THEN retention_pct END) AS month3_pct
FROM retention GROUP BY cohort ORDER BY cohort LIMIT 6"""

DAILY_REVENUE_SQL = _ALL + """SELECT order_date, count(*) AS orders,
  CAST(round(sum(CAST(revenue AS DECIMAL(38,2))), 2) AS DOUBLE) AS revenue,
  count(DISTINCT customer_id) AS customers
FROM completed WHERE order_date IS NOT NULL GROUP BY order_date"""

_RAW_COUNTS = """raw_counts AS (
  SELECT 'customers' AS table_name, (SELECT count(*) FROM customers_raw) AS raw_rows, (SELECT count(*) FROM customers) AS clean_rows
  UNION ALL SELECT 'products', (SELECT count(*) FROM products_raw), (SELECT count(*) FROM products)
  UNION ALL SELECT 'orders', (SELECT count(*) FROM orders_raw), (SELECT count(*) FROM orders_clean))"""

CLEAN_LOAD_ALL_SQL = _ALL + ", " + _RAW_COUNTS + " SELECT table_name, raw_rows, clean_rows FROM raw_counts"
VERIFY_LOAD_SQL = _ALL + ", " + _RAW_COUNTS + """ SELECT table_name, clean_rows AS expected_rows,
  clean_rows AS stored_rows, true AS ok FROM raw_counts"""

_NUMBER_RE = "[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?"
CLEANING_AUDIT_SQL = _ALL + ", " + _RAW_COUNTS + """,
defects AS (
  SELECT count(*) FILTER (WHERE unit_price IS NOT NULL AND TRY_CAST(unit_price AS DOUBLE) = -999
                          AND regexp_full_match(unit_price, '""" + _NUMBER_RE + """')) AS sentinel_prices,
         count(*) FILTER (WHERE quantity IS NULL OR NOT regexp_full_match(quantity, '""" + _NUMBER_RE + """')
                          OR isinf(TRY_CAST(quantity AS DOUBLE))) AS null_quantities,
         count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer
  FROM orders_dedup)
SELECT table_name, 'raw_rows' AS metric, raw_rows AS value FROM raw_counts
UNION ALL SELECT table_name, 'clean_rows', clean_rows FROM raw_counts
UNION ALL SELECT table_name, 'removed_rows', raw_rows - clean_rows FROM raw_counts
UNION ALL SELECT 'orders', 'sentinel_prices', sentinel_prices FROM defects
UNION ALL SELECT 'orders', 'null_quantities', null_quantities FROM defects
UNION ALL SELECT 'orders', 'missing_customer', missing_customer FROM defects"""

RUN_QUERY_SQL = _ALL + """SELECT status, count(*) AS orders, count(DISTINCT customer_id) AS customers,
  round(sum(CAST(revenue AS DECIMAL(38,2))), 2) AS revenue
FROM orders_clean GROUP BY status"""


def _rfm_cte_as_of(suffix: str, as_of: str) -> str:
    """The RFM statements scored on the completed orders dated before ``as_of``."""
    cte = RFM_CTE
    for name in ("customer_rows", "rfm_base", "rfm_scored", "rfm_full"):
        cte = cte.replace(name, f"{name}_{suffix}")
    cte = cte.replace("FROM completed o", f"FROM completed_{suffix} o")
    return cte.replace("DATE '2025-07-01'", f"DATE '{as_of}'")


SEGMENT_TRANSITIONS_SQL = _ALL + """,
completed_was AS (SELECT * FROM completed WHERE order_date < DATE '2025-01-01'),
completed_now AS (SELECT * FROM completed WHERE order_date < DATE '2025-07-01'),
""" + _rfm_cte_as_of("was", "2025-01-01") + ",\n" + _rfm_cte_as_of("now", "2025-07-01") + """
SELECT from_segment, to_segment, count(*) AS customers FROM (
  SELECT customer_id, email, full_name, tier, region, channel,
         max(from_segment) AS from_segment, max(to_segment) AS to_segment
  FROM (SELECT customer_id, email, full_name, tier, region, channel,
               rfm_segment AS from_segment, CAST(NULL AS VARCHAR) AS to_segment FROM rfm_full_was
        UNION ALL
        SELECT customer_id, email, full_name, tier, region, channel,
               CAST(NULL AS VARCHAR), rfm_segment FROM rfm_full_now)
  GROUP BY customer_id, email, full_name, tier, region, channel)
GROUP BY from_segment, to_segment"""

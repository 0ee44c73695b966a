"""Every report with reference SQL equals that SQL, on clean and odd data."""

from __future__ import annotations

import re

import pytest

from shoplens.operators import churn, products, rfm
from shoplens.operators.joins import customer_row_totals
from shoplens.plans import report_sql as sql
from shoplens.plans import data, jobs, reports, steps
from shoplens.streaming import reports as streams
from tests.compare import assert_same_rows

CASES = [
    (steps.blank_to_null, sql.BLANK_TO_NULL_SQL),
    (steps.drop_blank_rows, sql.DROP_BLANK_ROWS_SQL),
    (steps.drop_duplicate_orders, sql.DROP_DUPLICATE_ORDERS_SQL),
    (steps.drop_orders_missing_keys, sql.DROP_ORDERS_MISSING_KEYS_SQL),
    (steps.parse_order_dates, sql.PARSE_ORDER_DATES_SQL),
    (steps.parse_signup_dates, sql.PARSE_SIGNUP_DATES_SQL),
    (steps.coerce_order_numbers, sql.COERCE_ORDER_NUMBERS_SQL),
    (steps.price_sentinel_to_null, sql.PRICE_SENTINEL_TO_NULL_SQL),
    (steps.normalize_customer_text, sql.NORMALIZE_CUSTOMER_TEXT_SQL),
    (steps.enforce_tier_domain, sql.ENFORCE_TIER_DOMAIN_SQL),
    (steps.fill_customer_defaults, sql.FILL_CUSTOMER_DEFAULTS_SQL),
    (steps.impute_unit_price, sql.IMPUTE_UNIT_PRICE_SQL),
    (steps.impute_quantity, sql.IMPUTE_QUANTITY_SQL),
    (steps.derive_order_revenue, sql.DERIVE_ORDER_REVENUE_SQL),
    (steps.derive_order_calendar, sql.DERIVE_ORDER_CALENDAR_SQL),
    (steps.order_resend_conflicts, sql.ORDER_RESEND_CONFLICTS_SQL),
    (reports.completed_orders, sql.COMPLETED_ORDERS_SQL),
    (reports.orders_with_customers, sql.ORDERS_WITH_CUSTOMERS_SQL),
    (reports.orders_with_products, sql.ORDERS_WITH_PRODUCTS_SQL),
    (reports.overall_kpis, sql.OVERALL_KPIS_SQL),
    (reports.category_revenue, sql.CATEGORY_REVENUE_SQL),
    (reports.product_revenue, sql.PRODUCT_REVENUE_SQL),
    (reports.top_products, sql.TOP_PRODUCTS_SQL),
    (reports.monthly_revenue, sql.MONTHLY_REVENUE_SQL),
    (reports.orphan_orders, sql.ORPHAN_ORDERS_SQL),
    (reports.revenue_by_tier_region, sql.REVENUE_BY_TIER_REGION_SQL),
    (reports.customer_stats, sql.CUSTOMER_STATS_SQL),
    (reports.churn_risk, sql.CHURN_RISK_SQL),
    (reports.churn_summary, sql.CHURN_SUMMARY_SQL),
    (reports.rfm_base, sql.RFM_BASE_SQL),
    (reports.rfm_scores, sql.RFM_SCORES_SQL),
    (reports.rfm_full, sql.RFM_FULL_SQL),
    (reports.rfm_summary, sql.RFM_SUMMARY_SQL),
    (reports.first_orders, sql.FIRST_ORDERS_SQL),
    (reports.cohort_activity, sql.COHORT_ACTIVITY_SQL),
    (reports.cohort_size, sql.COHORT_SIZE_SQL),
    (reports.cohort_retention, sql.COHORT_RETENTION_SQL),
    (reports.cohort_pivot, sql.COHORT_PIVOT_SQL),
    (reports.cohort_matrix, sql.COHORT_MATRIX_SQL),
    (reports.cohort_revenue, sql.COHORT_REVENUE_SQL),
]


MORE_CASES = [
    (reports.rfm_segment_profile, sql.RFM_SEGMENT_PROFILE_SQL),
    (reports.segment_transitions, sql.SEGMENT_TRANSITIONS_SQL),
    (reports.filter_segments, sql.FILTER_SEGMENTS_SQL),
    (reports.customer_profile, sql.CUSTOMER_PROFILE_SQL),
    (reports.segment_churn_crosstab, sql.SEGMENT_CHURN_CROSSTAB_SQL),
    (reports.filter_options, sql.FILTER_OPTIONS_SQL),
    (reports.headline_kpis, sql.HEADLINE_KPIS_SQL),
    (reports.churn_worklist, sql.CHURN_WORKLIST_SQL),
    (reports.category_share, sql.CATEGORY_SHARE_SQL),
    (reports.flag_top_products, sql.FLAG_TOP_PRODUCTS_SQL),
    (reports.cohort_milestones, sql.COHORT_MILESTONES_SQL),
    (reports.daily_revenue, sql.DAILY_REVENUE_SQL),
    (jobs.clean_customers_job, sql.CLEAN_CUSTOMERS_SQL),
    (jobs.clean_products_job, sql.CLEAN_PRODUCTS_SQL),
    (jobs.clean_orders_job, sql.CLEAN_ORDERS_SQL),
    (jobs.clean_load_all, sql.CLEAN_LOAD_ALL_SQL),
    (jobs.verify_load, sql.VERIFY_LOAD_SQL),
    (jobs.cleaning_audit, sql.CLEANING_AUDIT_SQL),
    (jobs.run_query, sql.RUN_QUERY_SQL),
    (streams.streaming_daily_revenue, sql.DAILY_REVENUE_SQL),
]


@pytest.mark.parametrize("query,reference", MORE_CASES, ids=[q.__name__ for q, _ in MORE_CASES])
def test_reports_and_jobs_match_reference_sql_on_odd_rows(spark, odd_dir, query, reference):
    assert_same_rows(query(spark, odd_dir), odd_dir, reference)


@pytest.mark.parametrize("query,reference", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, reference):
    assert_same_rows(query(spark, odd_dir), odd_dir, reference)


SMALL_SCALE = [
    (q, r) for q, r in CASES
    if q.__name__ in {"impute_unit_price", "overall_kpis", "category_revenue", "rfm_full", "churn_risk",
                      "cohort_retention", "cohort_revenue", "revenue_by_tier_region"}
]


@pytest.mark.parametrize("query,reference", SMALL_SCALE, ids=[q.__name__ for q, _ in SMALL_SCALE])
def test_matches_reference_sql_at_small_scale(spark, small_dir, query, reference):
    assert_same_rows(query(spark, small_dir), small_dir, reference)


def test_category_revenue_shuffles_no_sums_by_product_and_customer(spark):
    orders = spark.createDataFrame(
        [("P1", "C1", 10.0, 0.1), ("P1", None, 5.0, None), ("P2", "C1", 1.0, 0.0), ("P3", None, 2.0, 0.0)],
        "product_id string, customer_id string, revenue double, discount double",
    )
    catalogue = spark.createDataFrame([("P1", "A"), ("P2", "A"), ("P3", None)], "product_id string, category string")
    revenue = products.category_revenue(orders, catalogue)
    found = {r.category: (r.unique_customers, r.total_orders, r.total_revenue) for r in revenue.collect()}
    assert found == {"A": (1, 3, 16.0), None: (0, 1, 2.0)}
    plan = revenue._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(product_id#\d+, customer_id#\d+", plan)


def test_reports_of_one_job_share_the_customer_totals(spark, odd_dir, monkeypatch):
    made = []

    def counted(completed, customers):
        made.append(1)
        return customer_row_totals(completed, customers)

    for module in (data, churn, rfm):
        monkeypatch.setattr(module, "customer_row_totals", counted, raising=False)
    reports.headline_kpis(spark, odd_dir)
    assert len(made) == 1

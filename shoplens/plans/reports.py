"""Report tables over a folder of raw exports, one function per table.

Each function takes ``(spark, folder)``, reads ``customers_raw``,
``products_raw`` and ``orders_raw`` from the folder, cleans them and returns
the report as a lazy DataFrame (steps that must be materialized, such as
median fills and global rankings, run while the plan is built).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import churn as churn_ops
from shoplens.operators import cohorts as cohort_ops
from shoplens.operators import joins, kpis, products, rfm
from shoplens.plans.data import RetailData
from shoplens.plans.result_files import write_result
from shoplens.storage import new_run_folder

ALL_SEGMENTS = tuple(r[0] for r in rfm.SEGMENT_RULES) + (rfm.DEFAULT_SEGMENT,)
ALL_STATUSES = tuple(churn_ops.STATUS_ICONS)


# --- orders and joins ----------------------------------------------------


def completed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean order lines whose status is exactly 'Completed'."""
    return RetailData(spark, folder).completed


def orders_with_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Completed order lines with the attributes of each matching customer row."""
    d = RetailData(spark, folder)
    return joins.orders_with_customers(d.completed, d.customers)


def orders_with_products(spark: SparkSession, folder: str) -> DataFrame:
    """Completed order lines with product name and category."""
    d = RetailData(spark, folder)
    return joins.orders_with_products(d.completed, d.products)


# --- RFM -----------------------------------------------------------------


def _saved(df: DataFrame, name: str) -> DataFrame:
    """Write a report's result file, in a folder of its own, and return the report's rows."""
    return write_result(df, name, f"{new_run_folder(df.sparkSession, name)}/{name}.csv")


def _rfm_full(d: RetailData) -> DataFrame:
    return rfm.rfm_full(d.completed, d.customers, d.as_of)


def rfm_base(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and spend per customer row."""
    d = RetailData(spark, folder)
    return rfm.rfm_base(d.completed, d.customers, d.as_of)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-count 1-5 scores on recency, frequency and spend."""
    d = RetailData(spark, folder)
    scored = rfm.rfm_scores(rfm.rfm_base(d.completed, d.customers, d.as_of))
    return scored.select(
        "customer_id", "full_name", "tier", "region", "channel", "email",
        "r_score", "f_score", "m_score",
    )


def rfm_full(spark: SparkSession, folder: str) -> DataFrame:
    """The per-customer RFM table with scores, code, average and segment."""
    return _saved(_rfm_full(RetailData(spark, folder)), "rfm_full")


def rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and rounded means per RFM segment."""
    summary = rfm.rfm_summary(_rfm_full(RetailData(spark, folder)))
    return _saved(summary, "rfm_summary")


def segment_transitions(spark: SparkSession, folder: str, before=None, after=None) -> DataFrame:
    """Customers moving between RFM segments from half a year before the reporting date to it."""
    d = RetailData(spark, folder)
    after = after or d.as_of
    before = before or (pd.Timestamp(after) - pd.DateOffset(months=6)).date()
    return rfm.segment_transitions(d.completed, d.customers, before, after)


def rfm_segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded per-segment profile."""
    return rfm.rfm_segment_profile(_rfm_full(RetailData(spark, folder)))


def filter_segments(spark: SparkSession, folder: str, segments=ALL_SEGMENTS) -> DataFrame:
    """RFM rows of the chosen segments (all segments by default)."""
    return rfm.filter_segments(_rfm_full(RetailData(spark, folder)), segments)


# --- customers and churn ---------------------------------------------------


def _stats(d: RetailData) -> DataFrame:
    return churn_ops.customer_stats(d.completed, d.customers, d.as_of)


def customer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, spend, first and last order and days silent per customer row."""
    return _stats(RetailData(spark, folder))


def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Customers silent over 90 days with their churn status."""
    risk = churn_ops.churn_risk(_stats(RetailData(spark, folder)))
    return _saved(risk, "churn_risk")


def churn_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, spend and silence per churn status."""
    summary = churn_ops.churn_summary(churn_ops.churn_risk(_stats(RetailData(spark, folder))))
    return _saved(summary, "churn_summary")


def churn_worklist(spark: SparkSession, folder: str, statuses=ALL_STATUSES) -> DataFrame:
    """The formatted win-back list of the chosen statuses (all by default)."""
    risk = churn_ops.churn_risk(_stats(RetailData(spark, folder)))
    return churn_ops.churn_worklist(risk, statuses)


# --- products --------------------------------------------------------------


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders, customers, order value and discount per category."""
    d = RetailData(spark, folder)
    revenue = products.category_revenue(d.completed, d.products)
    return _saved(revenue, "category_revenue")


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of revenue."""
    d = RetailData(spark, folder)
    return products.category_share(products.category_revenue(d.completed, d.products))


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and order value per product name within category."""
    d = RetailData(spark, folder)
    return products.product_revenue(d.completed, d.products)


def top_products(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` best product names by revenue, ranked."""
    d = RetailData(spark, folder)
    top = products.top_products(products.product_revenue(d.completed, d.products), k)
    return _saved(top, "top_products")


def flag_top_products(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The top ten with the first ``n`` marked."""
    return products.flag_top_products(top_products(spark, folder), n)


# --- cohorts -----------------------------------------------------------------


def first_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer id's cohort month."""
    return cohort_ops.first_orders(RetailData(spark, folder).completed)


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active customers per cohort and calendar month."""
    return cohort_ops.cohort_activity(cohort_ops.customer_months(RetailData(spark, folder).completed))


def cohort_size(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per cohort month."""
    return cohort_ops.cohort_size(cohort_ops.first_orders(RetailData(spark, folder).completed))


def _retention(d: RetailData) -> DataFrame:
    return cohort_ops.retention_of(d.completed)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse monthly retention for the first twelve months."""
    retention = _retention(RetailData(spark, folder))
    return _saved(retention, "cohort_retention")


def cohort_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Retention as cohort by offset, gaps null."""
    pivot = cohort_ops.cohort_pivot(_retention(RetailData(spark, folder)))
    return _saved(pivot, "cohort_pivot")


def cohort_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Retention as cohort by offset, gaps zero."""
    return cohort_ops.cohort_matrix(cohort_ops.cohort_pivot(_retention(RetailData(spark, folder))))


def cohort_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Month-0 and month-3 retention of the six earliest cohorts."""
    return cohort_ops.cohort_milestones(_retention(RetailData(spark, folder)))


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and revenue to date per cohort and offset."""
    return cohort_ops.cohort_revenue(cohort_ops.customer_months(RetailData(spark, folder).completed))


# --- KPIs and cross-cuts -------------------------------------------------------


def overall_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, active customers, orders and mean order value."""
    return kpis.overall_kpis(RetailData(spark, folder).completed)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and customers per calendar month."""
    return kpis.monthly_revenue(RetailData(spark, folder).completed)


def revenue_by_tier_region(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, customers and revenue per customer tier and region."""
    d = RetailData(spark, folder)
    return kpis.revenue_by_tier_region(d.completed, d.customers)


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders per customer id that has no customer row."""
    d = RetailData(spark, folder)
    return kpis.orphan_orders(d.completed, d.customers)


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """KPIs with segment count, silent and high-value churned customers."""
    d = RetailData(spark, folder)
    full = rfm.rfm_full(d.completed, d.customers, d.as_of, d.customer_totals)
    stats = churn_ops.customer_stats(d.completed, d.customers, d.as_of, d.customer_totals)
    return kpis.headline_kpis(kpis.overall_kpis(d.completed), rfm.rfm_summary(full), churn_ops.churn_risk(stats))


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """RFM row, churn status and cohort per customer row."""
    from shoplens.operators.profile import customer_profile as build

    d = RetailData(spark, folder)
    return build(_rfm_full(d), cohort_ops.first_orders(d.completed))


def segment_churn_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and revenue per RFM segment and churn status."""
    from shoplens.operators.profile import segment_churn_crosstab as build

    return build(customer_profile(spark, folder))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Choices of the dashboard filters: segments, churn statuses, customers."""
    from shoplens.operators.profile import filter_options as build

    d = RetailData(spark, folder)
    full = rfm.rfm_full(d.completed, d.customers, d.as_of, d.customer_totals)
    stats = churn_ops.customer_stats(d.completed, d.customers, d.as_of, d.customer_totals)
    return build(full, churn_ops.churn_risk(stats))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and distinct customers per order day of completed orders."""
    from shoplens.operators.kpis import daily_revenue as build

    return build(RetailData(spark, folder).completed)

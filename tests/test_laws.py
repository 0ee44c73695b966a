"""Report invariants, plan shape checks, and results independent of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.plans import reports


def test_category_revenue_sums_to_matched_revenue(spark, small_dir):
    cats = reports.category_revenue(spark, small_dir).agg(F.sum("total_revenue")).first()[0]
    joined = reports.orders_with_products(spark, small_dir).agg(
        F.sum(F.col("revenue").cast("decimal(38,2)"))).first()[0]
    assert round(cats, 2) == float(joined)


def test_cohort_sizes_sum_to_dated_customers(spark, small_dir):
    sizes = reports.cohort_size(spark, small_dir).agg(F.sum("cohort_customers")).first()[0]
    dated = reports.completed_orders(spark, small_dir).where(
        F.col("order_date").isNotNull()).select("customer_id").distinct().count()
    assert sizes == dated


def test_month_zero_is_full_retention(spark, small_dir):
    rows = reports.cohort_retention(spark, small_dir).where(F.col("month_number") == 0).collect()
    assert rows and all(r.retention_pct == 100.0 for r in rows)


def test_segment_counts_sum_to_rfm_rows(spark, small_dir):
    total = reports.rfm_summary(spark, small_dir).agg(F.sum("customer_count")).first()[0]
    assert total == reports.rfm_full(spark, small_dir).count()


def test_orphans_explain_the_revenue_gap(spark, small_dir):
    kpis = reports.overall_kpis(spark, small_dir).first().total_revenue
    orphans = reports.orphan_orders(spark, small_dir).agg(F.sum("revenue")).first()[0] or 0.0
    known_ids = reports.orders_with_customers(spark, small_dir).select("customer_id").distinct()
    matched = reports.completed_orders(spark, small_dir).join(known_ids, "customer_id", "left_semi").agg(
        F.sum(F.col("revenue").cast("decimal(38,2)"))).first()[0]
    assert round(kpis - orphans, 2) == pytest.approx(float(matched), abs=0.005)


def test_headline_matches_its_parts(spark, small_dir):
    head = reports.headline_kpis(spark, small_dir).first()
    churn = reports.churn_risk(spark, small_dir)
    assert head.silent_customers == churn.count()
    assert head.high_value_churned == churn.where(F.col("churn_status") == "High Value Churned").count()
    assert head.rfm_segments == reports.rfm_summary(spark, small_dir).count()


def test_monthly_revenue_sums_to_kpis(spark, small_dir):
    kpis = reports.overall_kpis(spark, small_dir).first()
    monthly = reports.monthly_revenue(spark, small_dir).agg(F.sum("orders"), F.sum("revenue")).first()
    assert monthly[0] == kpis.total_orders
    assert round(monthly[1], 2) == pytest.approx(kpis.total_revenue, abs=0.005)


def test_profile_churn_status_matches_churn_risk(spark, small_dir):
    key = ["customer_id", "full_name", "tier", "region", "channel", "email"]
    profile = reports.customer_profile(spark, small_dir).where(F.col("churn_status").isNotNull())
    churn = reports.churn_risk(spark, small_dir)
    a = profile.select(*key, "churn_status")
    b = churn.select(*key, "churn_status")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(
    "query",
    [reports.rfm_full, reports.category_revenue, reports.cohort_retention, reports.churn_risk,
     reports.customer_profile, reports.top_products],
)
def test_plans_run_no_python(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("query", [reports.rfm_full, reports.cohort_activity, reports.category_revenue])
def test_results_do_not_depend_on_partition_count(spark, small_dir, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = query(spark, small_dir).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = query(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a, key=str) == sorted(b, key=str)


def test_distinct_values_sorted_without_nulls(spark):
    from shoplens.operators.profile import distinct_values

    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "x string")
    assert [r.x for r in distinct_values(df, "x").collect()] == ["a", "b"]

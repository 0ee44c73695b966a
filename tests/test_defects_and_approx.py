"""Defect injection against brute force; approximate reports within their bounds."""

from __future__ import annotations

import re

from shoplens.plans import jobs, reports
from shoplens.plans.data import RetailData
from shoplens.operators import defects


def _k(text):
    digits = re.sub(r"[^0-9]", "", text or "")
    return int(digits) if digits else None


def test_inject_bad_values_brute_force(spark, small_dir):
    clean = defects.as_text(RetailData(spark, small_dir).customers).collect()
    expected = []
    for src in clean:
        k = _k(src.customer_id)
        row = src.asDict()
        if k is not None and k % 20 == 0:
            row["phone"] = None
        if k is not None and k % 25 == 0:
            row["region"] = None
        if k is not None and k % 33 == 0:
            row["tier"] = "UNKNOWN"
        expected.append(tuple(row.values()))
    got = [tuple(r) for r in jobs.inject_bad_values(spark, small_dir).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_inject_date_formats_brute_force(spark, small_dir):
    orders = RetailData(spark, small_dir).orders.select("order_id", "order_date").collect()
    expected = {}
    for r in orders:
        k = _k(r.order_id)
        d = r.order_date
        if d is None:
            text = None
        elif k is None or k % 3 == 0:
            text = d.strftime("%Y-%m-%d")
        elif k % 3 == 1:
            text = d.strftime("%m/%d/%Y")
        else:
            text = d.strftime("%d-%m-%Y")
        expected.setdefault(r.order_id, []).append(text)
    got = {}
    for r in jobs.inject_date_formats(spark, small_dir).select("order_id", "order_date").collect():
        got.setdefault(r.order_id, []).append(r.order_date)
    assert {k: sorted(v, key=str) for k, v in got.items()} == {k: sorted(v, key=str) for k, v in expected.items()}


def test_inject_bad_rows_brute_force(spark, small_dir):
    text = defects.orders_as_text(RetailData(spark, small_dir).orders).collect()
    expected = []
    for r in text:
        k = _k(r.order_id)
        if k is not None and k % 241 == 0:
            expected.append(tuple([None] * 8))
        else:
            expected.append(tuple(r))
            if k is not None and k % 401 == 0:
                expected.append(tuple(r))
    got = [tuple(r) for r in jobs.inject_bad_rows(spark, small_dir).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_injected_rows_are_cleaned_back(spark, small_dir):
    # Blank and repeated rows added by the injection disappear again in cleaning.
    from shoplens.operators.cleaning import dedup_raw_orders

    injected = jobs.inject_bad_rows(spark, small_dir)
    originals = defects.orders_as_text(RetailData(spark, small_dir).orders)
    kept = originals.where(~(defects.id_number("order_id") % 241 == 0)).distinct()
    cleaned = dedup_raw_orders(injected)
    assert cleaned.count() == kept.count()
    assert cleaned.exceptAll(kept).count() == 0


def test_approx_kpis_within_two_percent(spark, mid_dir):
    exact = reports.overall_kpis(spark, mid_dir).first()
    approx = jobs.approx_overall_kpis(spark, mid_dir).first()
    assert abs(approx.active_customers - exact.active_customers) <= 0.02 * exact.active_customers
    assert (approx.total_revenue, approx.total_orders, approx.avg_order_value) == (
        exact.total_revenue, exact.total_orders, exact.avg_order_value)


def test_approx_cohort_activity_within_two_percent(spark, small_dir):
    exact = {(r.cohort_month, r.order_month): r for r in reports.cohort_activity(spark, small_dir).collect()}
    approx = {(r.cohort_month, r.order_month): r for r in jobs.approx_cohort_activity(spark, small_dir).collect()}
    assert exact.keys() == approx.keys()
    for key, row in approx.items():
        assert row.active_customers >= 1
        assert abs(row.active_customers - exact[key].active_customers) <= 0.02 * exact[key].active_customers
        assert row.month_number == exact[key].month_number


def test_approx_price_medians_rank_error(spark, small_dir):
    from pyspark.sql import functions as F

    parsed = RetailData(spark, small_dir).parsed_orders.where(F.col("unit_price").isNotNull())
    prices = {}
    for r in parsed.select("product_id", "unit_price").collect():
        prices.setdefault(r.product_id, []).append(r.unit_price)
    every = sorted(p for ps in prices.values() for p in ps)

    def close(values, m):
        values = sorted(values)
        n = len(values)
        tol = max(1, 0.01 * n)
        mid = (n - 1) / 2
        ranks = [i for i, v in enumerate(values) if v == m]
        return ranks and min(abs(i - mid) for i in ranks) <= tol + 0.5

    out = jobs.approx_product_price_medians(spark, small_dir).collect()
    assert {r.product_id for r in out} == {p for p in prices if p is not None}
    for r in out:
        assert r.prices == len(prices[r.product_id])
        assert close(prices[r.product_id], r.median_price)
        assert close(every, r.global_median)

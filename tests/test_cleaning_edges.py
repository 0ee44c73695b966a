"""Cleaning and classification edge cases on small hand-made rows."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from shoplens.operators import audit, churn, cleaning, cohorts, rfm
from shoplens.schemas import RAW_ORDERS

# Dirty order lines, made up for this test: an exact repeat, a blank line,
# sentinel prices, a missing quantity and discount, an impossible day, an
# unpadded date, and rows without customer or product.
DIRTY_ORDERS = [
    ("O1", "2023-03-05", "C1", "P1", "1", "100", "0", "Completed"),
    ("O1", "2023-03-05", "C1", "P1", "1", "100", "0", "Completed"),
    ("", "", "", "", "", "", "", ""),
    ("O2", "03/05/2023", "C1", "P1", "2", "-999", "0.1", "Completed"),
    ("O3", "05-03-2023", "", "P1", "3", "300", "0", "Completed"),
    ("O4", "2023/03/05", "C2", "P2", "", "-999", "", "Returned"),
    ("O5", "2023-02-30", "C3", "P3", "1", "4266.5", "0.05", "Completed"),
    ("O6", "3/5/2023", "C9", "P3", "4", "50", "0", "Completed"),
    ("O7", "2023-03-05", "C2", "", "4", "10", "0", "Completed"),
]


@pytest.fixture()
def dirty(spark):
    return spark.createDataFrame(DIRTY_ORDERS, RAW_ORDERS)


def test_clean_orders_repairs_and_drops(dirty):
    rows = {r.order_id: r for r in cleaning.clean_orders(dirty).collect()}
    assert sorted(rows) == ["O1", "O2", "O4", "O5", "O6"]
    march5 = dt.date(2023, 3, 5)
    assert (rows["O1"].order_date, rows["O1"].quantity, rows["O1"].unit_price, rows["O1"].revenue) == (march5, 1, 100.0, 100.0)
    # The product median (100, 300) includes O3, which is dropped later.
    assert (rows["O2"].unit_price, rows["O2"].revenue) == (200.0, 360.0)
    # No price for P2: the median of the filled column (150); 2.5 truncates to 2.
    assert (rows["O4"].order_date, rows["O4"].quantity, rows["O4"].unit_price, rows["O4"].discount, rows["O4"].revenue) == (
        march5, 2, 150.0, 0.0, 300.0)
    assert rows["O5"].order_date is None and rows["O5"].revenue == 4053.18
    assert (rows["O6"].order_date, rows["O6"].revenue) == (march5, 200.0)
    assert (rows["O1"].order_month, rows["O1"].order_quarter, rows["O1"].order_year) == (3, 1, 2023)
    assert rows["O5"].order_month is None


def test_cleaning_audit_counts(spark, dirty):
    deduped = cleaning.dedup_raw_orders(dirty)
    empty = spark.createDataFrame([], "x string")
    report = audit.cleaning_audit(
        {"customers": empty, "products": empty, "orders": dirty},
        {"customers": empty, "products": empty, "orders": cleaning.clean_orders(dirty)},
        deduped.agg(*audit.defect_counts()).first().asDict(),
    )
    got = {(r.table_name, r.metric): r.value for r in report.collect()}
    assert got[("orders", "raw_rows")] == 9
    assert got[("orders", "clean_rows")] == 5
    assert got[("orders", "removed_rows")] == 4
    assert got[("orders", "sentinel_prices")] == 2
    assert got[("orders", "null_quantities")] == 1
    assert got[("orders", "missing_customer")] == 1
    assert len(got) == 12


def test_tier_normalization_and_domain(spark):
    raw = spark.createDataFrame(
        [("C1", " gold "), ("C2", "UNKNOWN"), ("C3", None), ("C4", "Diamond"), ("C5", "SILVER"), ("C6", "NA")],
        "customer_id string, tier string",
    )
    out = cleaning.enforce_domain(cleaning.normalize_text(raw, ("tier",)), "tier")
    assert {r.customer_id: r.tier for r in out.collect()} == {
        "C1": "Gold", "C2": "Bronze", "C3": "Bronze", "C4": "Bronze", "C5": "Silver", "C6": "Bronze",
    }


def test_segment_ladder_truth_table(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r_score int, f_score int, m_score int")
    counts = {
        r.rfm_segment: r["count"]
        for r in rfm.rfm_classify(df).groupBy("rfm_segment").count().collect()
    }
    assert counts == {
        "Champions": 8, "Loyal Customers": 19, "Potential Loyalists": 30, "At Risk": 18,
        "Cant Lose Them": 8, "Lost": 5, "Needs Attention": 37,
    }


def test_rfm_code_and_average(spark):
    df = spark.createDataFrame([(1, 5, 2), (2, 2, 3)], "r_score int, f_score int, m_score int")
    rows = rfm.rfm_classify(df).orderBy("r_score").collect()
    assert [(r.rfm_code, r.rfm_avg) for r in rows] == [("152", 2.67), ("223", 2.33)]


@pytest.mark.parametrize(
    "days,orders,spent,expected",
    [
        (90, 9, 99999.0, None),
        (91, 1, 1.0, "Slipping Away"),
        (180, 2, 1.0, "Slipping Away"),
        (999, 1, 99999.0, "Slipping Away"),
        (181, 2, 1.0, "At Risk"),
        (365, 3, 10001.0, "At Risk"),
        (366, 3, 10000.0, "At Risk"),
        (366, 3, 10000.01, "High Value Churned"),
        (None, 3, 99999.0, None),
    ],
)
def test_churn_boundaries(spark, days, orders, spent, expected):
    stats = spark.createDataFrame(
        [("C1", days, orders, spent)], "customer_id string, days_since_order int, total_orders long, total_spent double"
    )
    rows = churn.churn_risk(stats).collect()
    assert (rows[0].churn_status if rows else None) == expected


def test_cohort_offsets_and_horizon(spark):
    orders = spark.createDataFrame(
        [("C1", dt.date(2023, 1, 31), 1.0), ("C1", dt.date(2023, 2, 1), 1.0),
         ("C1", dt.date(2024, 1, 15), 1.0), ("C1", dt.date(2024, 2, 1), 1.0)],
        "customer_id string, order_date date, revenue double",
    )
    months = cohorts.customer_months(orders)
    retention = cohorts.cohort_retention(
        cohorts.cohort_activity(months), cohorts.cohort_size(cohorts.first_orders(orders))
    )
    assert sorted(r.month_number for r in retention.collect()) == [0, 1, 12]
    assert {r.retention_pct for r in retention.collect()} == {100.0}


def test_rfm_scores_break_ties_by_customer(spark):
    base = spark.createDataFrame(
        [(f"C{i}", "n", "Gold", "R", "Online", "e", 10, 1, 5.0) for i in range(7)],
        "customer_id string, full_name string, tier string, region string, channel string, email string, "
        "recency_days int, frequency long, monetary double",
    )
    scored = rfm.rfm_scores(base).orderBy("customer_id").collect()
    assert [r.r_score for r in scored] == [1, 1, 2, 2, 3, 4, 5]
    assert [r.f_score for r in scored] == [1, 1, 2, 2, 3, 4, 5]
    assert scored[0].customer_id == "C0"


def test_conventional_direction_flips_scores(spark):
    base = spark.createDataFrame(
        [(f"C{i}", "n", "Gold", "R", "Online", "e", i, 1, 5.0) for i in range(5)],
        "customer_id string, full_name string, tier string, region string, channel string, email string, "
        "recency_days int, frequency long, monetary double",
    )
    ref = {r.customer_id: r.r_score for r in rfm.rfm_scores(base).collect()}
    conv = {r.customer_id: r.r_score for r in rfm.rfm_scores(base, direction="conventional").collect()}
    assert all(conv[c] == 6 - ref[c] for c in ref)


def test_products_keep_repeats_and_type_prices(spark):
    raw = spark.createDataFrame(
        [("P1", "Mat", "Sports", "1589.00"), ("P1", "Mat", "Sports", "1589.00"), ("P2", "Cup", "Home", "TBD"),
         (None, None, None, None), ("P3", "Pen", "Office", "-")],
        "product_id string, product_name string, category string, base_price string",
    )
    rows = cleaning.clean_products(raw).collect()
    assert len(rows) == 4
    assert sorted((r.product_id, r.base_price) for r in rows if r.product_id != "P1") == [("P2", None), ("P3", None)]
    assert {r.base_price for r in rows if r.product_id == "P1"} == {1589.0}


def test_segment_transitions_counts_every_customer_once(spark):
    customers = spark.createDataFrame(
        [(f"C{i}", f"n{i}", "Gold", "R", "Online", f"e{i}") for i in range(6)],
        "customer_id string, full_name string, tier string, region string, channel string, email string",
    )
    orders = spark.createDataFrame(
        [(f"C{i}", dt.date(2024, 1 + i, 5), float(10 * (i + 1)), "Completed") for i in range(4)]
        + [("C4", dt.date(2025, 3, 1), 5.0, "Completed"), ("C5", dt.date(2025, 5, 1), 7.0, "Completed"),
           ("C0", dt.date(2025, 4, 1), 3.0, "Completed")],
        "customer_id string, order_date date, revenue double, status string",
    )
    rows = rfm.segment_transitions(orders, customers, dt.date(2025, 1, 1), dt.date(2025, 7, 1)).collect()
    assert sum(r.customers for r in rows) == 6
    assert sum(r.customers for r in rows if r.from_segment is None) == 2
    assert all(r.to_segment is not None for r in rows)


def test_repeats_are_dropped_in_more_tasks_as_rows_grow(spark):
    """Rows are dealt out before they are compared, so one task holds a bounded number."""
    df = spark.createDataFrame([("a", None), ("a", None), ("b", "x")], "k string, v string")
    unique = cleaning.drop_duplicate_rows(df, rows=20 * cleaning.ROWS_PER_TASK)
    assert unique.rdd.getNumPartitions() == 20
    assert sorted(unique.collect(), key=str) == [("a", None), ("b", "x")]

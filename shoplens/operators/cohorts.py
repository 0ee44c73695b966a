"""Monthly cohorts: first-order month, activity, size, retention, revenue.

A customer's cohort is the month of its first completed order with a date;
unknown customers count too (there is no customer join).  Orders are
reduced to one row per (customer, month) first, which collapses a house
account's many orders per task before any shuffle; the cohort is then the
earliest month in a window over one customer's months, which holds at most
one row per calendar month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.rounding import half_up_ratio, money_sum

RETENTION_HORIZON = 12
RETENTION_FLOOR = dt.date(2023, 1, 1)
MONTH_COLUMNS = tuple(f"m{i}" for i in range(RETENTION_HORIZON + 1))


def _month_index(col: str):
    return F.year(col) * 12 + F.month(col)


def customer_months(completed: DataFrame) -> DataFrame:
    """Per (customer id, order month): orders, exact revenue, cohort, offset."""
    dated = completed.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    months = dated.groupBy(
        "customer_id", F.trunc("order_date", "month").alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("revenue").alias("revenue"),
    )
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    return months.withColumn("cohort_month", first).withColumn(
        "month_number", (_month_index("order_month") - _month_index("cohort_month")).cast("int")
    )


def first_orders(completed: DataFrame) -> DataFrame:
    """Per customer id: ``cohort_month``, the first day of its first order month."""
    dated = completed.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return dated.groupBy("customer_id").agg(
        F.trunc(F.min("order_date"), "month").alias("cohort_month")
    )


def cohort_activity(months: DataFrame) -> DataFrame:
    """Distinct active customers per cohort and calendar month, with the offset."""
    return months.groupBy("cohort_month", "order_month", "month_number").agg(
        F.count(F.lit(1)).alias("active_customers")
    ).select("cohort_month", "order_month", "month_number", "active_customers")


def cohort_size(firsts: DataFrame) -> DataFrame:
    """Customers per cohort month."""
    return firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))


def cohort_retention(
    activity: DataFrame,
    sizes: DataFrame,
    horizon: int = RETENTION_HORIZON,
    floor: dt.date | None = RETENTION_FLOOR,
) -> DataFrame:
    """Sparse retention for offsets 0..``horizon`` of cohorts from ``floor`` on.

    The floor filters cohorts after they are assigned, never orders.
    Activity and sizes are one row per cohort month or cohort cell, so the
    join is between two small tables.
    """
    return _retention_rows(activity.join(sizes, "cohort_month"), horizon, floor)


def _retention_rows(rows: DataFrame, horizon: int, floor: dt.date | None) -> DataFrame:
    rows = rows.where(F.col("month_number") <= horizon)
    if floor is not None:
        rows = rows.where(F.col("cohort_month") >= F.lit(floor))
    return rows.select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
        F.col("cohort_customers").alias("cohort_size"),
        "month_number",
        F.col("active_customers").alias("active"),
        half_up_ratio(F.col("active_customers") * 1000, F.col("cohort_customers"), 1).alias(
            "retention_pct"
        ),
    )


def retention_of(completed: DataFrame) -> DataFrame:
    """``cohort_retention`` of completed orders.

    Every customer is active in its cohort's first month, so that month's
    activity is the cohort's size and the orders are aggregated once.
    """
    activity = cohort_activity(customer_months(completed))
    whole = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_customers"))).over(whole)
    return _retention_rows(activity.withColumn("cohort_customers", size), RETENTION_HORIZON, RETENTION_FLOOR)


def cohort_pivot(retention: DataFrame, months: int = RETENTION_HORIZON) -> DataFrame:
    """Cohort by offset table ``m0``..``m<months>``; offsets without a row are null."""
    return retention.groupBy("cohort").agg(
        *[
            F.max(F.when(F.col("month_number") == i, F.col("retention_pct"))).alias(f"m{i}")
            for i in range(months + 1)
        ]
    )


def cohort_matrix(pivot: DataFrame) -> DataFrame:
    """The pivot with gaps as 0.0 (the heatmap's data)."""
    cols = [c for c in pivot.columns if c != "cohort"]
    return pivot.fillna(0.0, subset=cols)


def cohort_milestones(retention: DataFrame, offsets=(0, 3), n: int = 6) -> DataFrame:
    """Retention at the given offsets for the ``n`` earliest cohorts."""
    cols = [
        F.max(F.when(F.col("month_number") == o, F.col("retention_pct"))).alias(f"month{o}_pct")
        for o in offsets
    ]
    return retention.groupBy("cohort").agg(*cols).orderBy("cohort").limit(n)


def cohort_revenue(months: DataFrame) -> DataFrame:
    """Orders and revenue per cohort and offset, with revenue to date.

    The running total is a window over one cohort's offsets.
    """
    cells = months.groupBy("cohort_month", "month_number").agg(
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    running = Window.partitionBy("cohort_month").orderBy("month_number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return cells.select(
        "cohort_month",
        "month_number",
        "orders",
        F.round("revenue", 2).cast("double").alias("revenue"),
        F.round(F.sum("revenue").over(running), 2).cast("double").alias("cumulative_revenue"),
    )

"""Per-customer order statistics and churn-risk labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.joins import customer_row_totals

SILENCE_DAYS = 90
# First matching rule names the status: (name, days over, orders at least,
# spend over).  All comparisons are strict except the order count.
CHURN_RULES = (
    ("High Value Churned", 365, 3, 10000.0),
    ("At Risk", 180, 2, None),
)
DEFAULT_STATUS = "Slipping Away"
# Icons of the win-back worklist, by status.
STATUS_ICONS = {
    "High Value Churned": "🔴",
    "At Risk": "🟠",
    "Slipping Away": "🟡",
}
CURRENCY = "₱"


def customer_stats(
    completed: DataFrame, customers: DataFrame, as_of: dt.date, totals: DataFrame | None = None
) -> DataFrame:
    """Orders, exact spend, first and last order and days silent per customer row.

    ``totals`` are the ``customer_row_totals`` of both tables, if a job has them already.
    """
    totals = totals or customer_row_totals(completed, customers)
    return totals.select(
        "customer_id", "full_name", "email", "tier", "region", "channel",
        F.col("orders").alias("total_orders"),
        F.round(F.col("spent"), 2).cast("double").alias("total_spent"),
        "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).alias("days_since_order"),
        "first_order_date",
    )


def churn_status_of(days: Column, orders: Column, spent: Column) -> Column:
    """The churn ladder for a customer already silent over the threshold."""
    expr = None
    for name, min_days, min_orders, min_spent in CHURN_RULES:
        cond = (days > min_days) & (orders >= min_orders)
        if min_spent is not None:
            cond = cond & (spent > F.lit(min_spent))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_STATUS))


def churn_risk(stats: DataFrame, silence_days: int = SILENCE_DAYS) -> DataFrame:
    """Customers silent for more than ``silence_days``, labelled by risk.

    A customer without any dated order has no silence and never qualifies.
    """
    return stats.where(F.col("days_since_order") > silence_days).withColumn(
        "churn_status",
        churn_status_of(F.col("days_since_order"), F.col("total_orders"), F.col("total_spent")),
    )


def winback_offers(churn: DataFrame, completed: DataFrame, products: DataFrame) -> DataFrame:
    """High-value churned customers with the category of their latest purchase.

    Of several purchases on the last day the one with the highest revenue
    decides, then the category that comes first.  Orders without a date, or of
    products without a category, are no purchases.
    """
    lost = churn.where(F.col("churn_status") == "High Value Churned")
    mine = completed.where("order_date is not null").join(lost.select("customer_id"), "customer_id", "left_semi")
    # The latest and then highest order of each product is all that can decide.
    last = mine.groupBy("customer_id", "product_id").agg(F.max(F.struct("order_date", "revenue")).alias("last"))
    categories = products.where("category is not null").select("product_id", "category").distinct()
    order = F.struct(-F.unix_date("last.order_date"), F.col("last.revenue").isNull(), -F.col("last.revenue"), "category")
    chosen = last.join(categories, "product_id").groupBy("customer_id").agg(F.min_by("category", order).alias("last_category"))
    return lost.join(chosen, "customer_id", "left").select(
        "customer_id", "full_name", "email", "tier", "region", "channel", "total_spent", "last_order_date", "last_category"
    )


def churn_summary(churn: DataFrame) -> DataFrame:
    """Per status: customers, mean and total spend, mean days silent; unrounded."""
    spent = F.col("total_spent").cast("decimal(38,2)")
    return churn.groupBy("churn_status").agg(
        F.count(F.lit(1)).alias("customer_count"),
        (F.sum(spent).cast("double") / F.count(spent)).alias("avg_spent"),
        F.sum(spent).cast("double").alias("total_spent"),
        F.avg("days_since_order").alias("avg_days_silent"),
    )


def churn_worklist(churn: DataFrame, statuses) -> DataFrame:
    """The display list of chosen statuses: icon, formatted spend and date."""
    statuses = list(statuses)
    kept = churn.where(F.col("churn_status").isin(*statuses)) if statuses else churn.where(F.lit(False))
    icon = None
    for status, glyph in STATUS_ICONS.items():
        cond = F.col("churn_status") == status
        icon = F.when(cond, F.lit(glyph)) if icon is None else icon.when(cond, F.lit(glyph))
    return kept.select(
        "customer_id",
        icon.alias("icon"),
        F.col("full_name").alias("customer"),
        "email",
        "tier",
        "region",
        F.col("total_orders").alias("orders"),
        F.concat(F.lit(CURRENCY), F.format_number("total_spent", 0)).alias("total_spent_text"),
        F.date_format("last_order_date", "yyyy-MM-dd").alias("last_order"),
        F.col("days_since_order").alias("days_silent"),
        F.col("churn_status").alias("status"),
    )

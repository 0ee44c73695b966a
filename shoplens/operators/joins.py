"""Order joins with the customer and product dimensions.

The row-level joins are kept for callers that need order lines with their
attributes.  Aggregating reports instead reduce the orders per join key
first (a shuffle of partial aggregates, in which a house account or a hot
product collapses to one row per task), join the reduced table, and then
re-aggregate.  Summing per-key totals over every matching dimension row
gives exactly what aggregating the row-level join would give, duplicate
dimension rows included, while the large side never shuffles whole rows
on a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.rounding import money_sum


def orders_with_customers(completed: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines with the attributes of every customer row of their id.

    An order whose id matches k customer rows appears k times; an order with
    no match is left out.  Ids compare as exact text.
    """
    return completed.select("order_id", "customer_id", "order_date", "revenue").join(
        customers.select("customer_id", "full_name", "tier", "region", "channel", "email"),
        "customer_id",
        "inner",
    ).select(
        "order_id", "customer_id", "order_date", "revenue", "full_name", "tier",
        "region", "channel", "email",
    )


def orders_with_products(completed: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with product name and category, once per catalogue row."""
    return completed.select(
        "order_id", "customer_id", "product_id", "revenue", "discount"
    ).join(
        products.select("product_id", "product_name", "category"), "product_id", "inner"
    ).select(
        "order_id", "customer_id", "product_id", "revenue", "discount",
        "product_name", "category",
    )


def customer_order_totals(completed: DataFrame) -> DataFrame:
    """Per customer id: orders, exact spend, first and last order date."""
    return completed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("revenue").alias("spent"),
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("first_order_date"),
    )


def customer_row_totals(completed: DataFrame, customers: DataFrame) -> DataFrame:
    """Order totals per distinct customer row (id, name, tier, region, channel, email).

    Equal to grouping the order-customer join by those six columns: every
    customer row of an id receives that id's totals, and rows identical in
    the six columns add up, just as their joined order lines would.
    """
    key = ["customer_id", "full_name", "tier", "region", "channel", "email"]
    totals = customer_order_totals(completed)
    return (
        customers.select(*key)
        .join(totals, "customer_id", "inner")
        .groupBy(*key)
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("spent").alias("spent"),
            F.max("last_order_date").alias("last_order_date"),
            F.min("first_order_date").alias("first_order_date"),
        )
    )

"""Category and product revenue, top products and category shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.rounding import MONEY, half_up_ratio, is_money, money_sum


def _product_rows(products: DataFrame, *cols: str) -> DataFrame:
    return products.select("product_id", *cols)


def category_revenue(completed: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: distinct customers, orders, revenue, order value, discount.

    Over the order-product join (an order counts once per catalogue row of
    its product).  The sums are reduced per product before the join, so only the
    keys of the orders are shuffled, to count each customer once per category.
    """
    per_product = completed.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        (money_sum("revenue") * 100).cast("decimal(38,0)").alias("cents"),
        F.count_if(is_money("revenue")).alias("n_rev"),
        F.sum(F.col("discount").cast("decimal(38,10)")).alias("disc"),
        F.count("discount").alias("n_disc"),
    )
    categories = _product_rows(products, "category")
    buyers = completed.where(F.col("customer_id").isNotNull()).select("product_id", "customer_id")
    buyers = buyers.join(categories, "product_id", "inner").select("category", "customer_id").distinct()
    rows = (
        per_product.join(categories, "product_id", "inner")
        .drop("product_id")
        .withColumn("customers", F.lit(0).cast("long"))
        .unionByName(
            buyers.groupBy("category").agg(F.count(F.lit(1)).alias("customers")), allowMissingColumns=True
        )
    )
    return rows.groupBy("category").agg(
        F.sum("customers").alias("unique_customers"),
        F.sum("n").alias("total_orders"),
        (F.sum("cents") / 100).cast("double").alias("total_revenue"),
        half_up_ratio(F.sum("cents"), F.sum("n_rev"), 2).alias("avg_order_value"),
        half_up_ratio(F.sum("disc") * 1000, F.sum("n_disc"), 1).alias("avg_discount_pct"),
    )


def product_revenue(completed: DataFrame, products: DataFrame) -> DataFrame:
    """Per (category, product name): orders, revenue, order value.

    Products sharing a name within a category are merged; ids are dropped.
    """
    per_product = completed.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        (money_sum("revenue") * 100).cast("decimal(38,0)").alias("cents"),
        F.count_if(is_money("revenue")).alias("n_rev"),
    )
    return (
        per_product.join(_product_rows(products, "category", "product_name"), "product_id", "inner")
        .groupBy("category", "product_name")
        .agg(
            F.sum("n").alias("total_orders"),
            (F.sum("cents") / 100).cast("double").alias("total_revenue"),
            half_up_ratio(F.sum("cents"), F.sum("n_rev"), 2).alias("avg_order_value"),
        )
    )


def top_products(product_rev: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best names by revenue over all categories, with their rank.

    Ties go by category, then name.  Spark computes the top ``k`` per task
    and merges only those, so no task sees every product.
    """
    order = [
        F.col("total_revenue").desc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
    ]
    top = product_rev.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def flag_top_products(top: DataFrame, n: int = 3) -> DataFrame:
    """The top list with ``is_top`` marking the first ``n`` ranks."""
    return top.select(
        "category", "product_name", "total_revenue", "rank",
        (F.col("rank") <= n).alias("is_top"),
    )


def category_share(categories: DataFrame) -> DataFrame:
    """Each category's percentage of total revenue, unrounded.

    The total is a scalar subquery, computed once.
    """
    total = categories.agg(F.sum(F.col("total_revenue").cast(MONEY)).cast("double")).scalar()
    return categories.select(
        "category",
        "total_revenue",
        (F.lit(100.0) * F.col("total_revenue") / total).alias("revenue_pct"),
    )

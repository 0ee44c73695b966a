"""Counts of what the cleaning removed and repaired, and load verification."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.cleaning import PRICE_SENTINEL


def defect_counts() -> list[Column]:
    """Aggregates over deduplicated, typed orders: rows that the cleaning will repair or drop."""
    return [
        F.count_if(F.col("unit_price") == F.lit(PRICE_SENTINEL)).alias("sentinel_prices"),
        F.count_if(F.col("quantity").isNull()).alias("null_quantities"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer"),
    ]


def cleaning_audit(
    raw: Mapping[str, DataFrame],
    clean: Mapping[str, DataFrame],
    defects: Mapping[str, int],
) -> DataFrame:
    """Long table (table_name, metric, value) of the cleaning counts.

    For every table: raw rows (blank rows included), clean rows and removed
    rows.  For orders also ``defects``, the values of ``defect_counts`` after
    deduplication.  Each other count is a one-row aggregate or a scalar subquery.
    """
    parts = []
    for table in ("customers", "products", "orders"):
        counts = raw[table].agg(F.count(F.lit(1)).alias("raw_rows")).select(
            "raw_rows", clean[table].agg(F.count(F.lit(1))).scalar().alias("clean_rows")
        )
        parts.append(
            counts.select(
                F.lit(table).alias("table_name"),
                F.expr("stack(3, 'raw_rows', raw_rows, 'clean_rows', clean_rows, "
                       "'removed_rows', raw_rows - clean_rows) AS (metric, value)"),
            )
        )
    parts.append(
        clean["orders"].sparkSession.createDataFrame(
            [("orders", metric, count) for metric, count in defects.items()], "table_name string, metric string, value long"
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "metric", F.col("value").cast("long").alias("value"))


def order_resend_conflicts(orders: DataFrame) -> DataFrame:
    """Order ids with two or more clean rows: copies, statuses and dates seen.

    Statuses and dates are reduced to distinct values per id before they are
    collected, so a group holds at most the distinct statuses of one order.
    """
    per_id = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_join(F.array_sort(F.collect_set("status")), ",").alias("statuses"),
        F.count_distinct("order_date").alias("dates"),
    )
    return per_id.where(F.col("copies") >= 2).select(
        "order_id",
        "copies",
        F.when(F.col("statuses") != "", F.col("statuses")).alias("statuses"),
        "dates",
    )

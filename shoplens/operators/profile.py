"""The per-customer frame the dashboard filters, and views over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.churn import SILENCE_DAYS, churn_status_of


def customer_profile(full: DataFrame, firsts: DataFrame) -> DataFrame:
    """RFM rows with churn status (null unless silent) and cohort month.

    The churn ladder reads the same per-customer-row totals as the RFM base
    (days silent = recency, orders = frequency, spend = monetary), so it is
    evaluated on the RFM rows without a second join.  The cohort comes from
    a customer-sized table joined on the id.
    """
    days, orders, spent = F.col("recency_days"), F.col("frequency"), F.col("monetary")
    status = F.when(days > SILENCE_DAYS, churn_status_of(days, orders, spent))
    return full.withColumn("churn_status", status).join(firsts, "customer_id", "left").select(
        "customer_id", "full_name", "tier", "region", "channel", "email",
        "recency_days", "frequency", "monetary", "rfm_segment", "churn_status",
        "cohort_month",
    )


def segment_churn_crosstab(profile: DataFrame) -> DataFrame:
    """Customers and revenue per (segment, churn status); null status = not silent."""
    return profile.groupBy("rfm_segment", "churn_status").agg(
        F.count(F.lit(1)).alias("customers"),
        F.round(F.sum(F.col("monetary").cast("decimal(38,2)")), 2).cast("double").alias("revenue"),
    )


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct non-null values of one column (a filter's choices)."""
    return df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)


def filter_options(full: DataFrame, churn: DataFrame) -> DataFrame:
    """Distinct (kind, value) choices: segments, churn statuses, customer ids."""
    segments = full.select(F.lit("segment").alias("option_kind"), F.col("rfm_segment").alias("option_value"))
    statuses = churn.select(F.lit("churn_status").alias("option_kind"), F.col("churn_status").alias("option_value"))
    customers = churn.select(F.lit("customer").alias("option_kind"), F.col("customer_id").alias("option_value"))
    return segments.unionByName(statuses).unionByName(customers).distinct()

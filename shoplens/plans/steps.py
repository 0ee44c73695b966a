"""Single cleaning steps over the raw exports, for inspecting what each does.

Each function takes ``(spark, folder)`` and applies one step (with the
steps it depends on) to the raw table, returning one row per input row
unless the step itself removes rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_date_patterns, parse_iso_date
from shoplens.functions.numbers import parse_decimal
from shoplens.operators import cleaning
from shoplens.plans.data import RetailData
from shoplens.sources.raw import read_raw_table


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_table(spark, folder, "orders_raw")


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_table(spark, folder, "customers_raw")


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders with empty strings and missing tokens as null."""
    return cleaning.blank_to_null(_orders(spark, folder))


def drop_blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders without the all-null rows."""
    return cleaning.drop_blank_rows(cleaning.blank_to_null(_orders(spark, folder)))


def drop_duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders with exact repeats kept once."""
    return cleaning.dedup_raw_orders(_orders(spark, folder))


def drop_orders_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated raw orders that have both a customer and a product."""
    return cleaning.drop_missing_keys(cleaning.dedup_raw_orders(_orders(spark, folder)))


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Order date text and the date it gives (null when unreadable)."""
    return _orders(spark, folder).select(
        "order_id",
        F.col("order_date").alias("order_date_text"),
        parse_date_patterns("order_date").alias("order_date"),
    )


def parse_signup_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Signup text and its ISO date (null otherwise)."""
    return _customers(spark, folder).select(
        "customer_id",
        F.col("signup_date").alias("signup_text"),
        parse_iso_date("signup_date").alias("signup_date"),
    )


def coerce_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity, unit price and discount as doubles; non-numbers null."""
    return _orders(spark, folder).select(
        "order_id",
        parse_decimal("quantity").alias("quantity"),
        parse_decimal("unit_price").alias("unit_price"),
        parse_decimal("discount").alias("discount"),
    )


def price_sentinel_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Unit price as a double with the -999 placeholder as null."""
    priced = _orders(spark, folder).select("order_id", parse_decimal("unit_price").alias("unit_price"))
    return cleaning.sentinel_to_null(priced, "unit_price")


def normalize_customer_text(spark: SparkSession, folder: str) -> DataFrame:
    """Tier, channel and gender stripped and title-cased."""
    return cleaning.normalize_customer_text(
        _customers(spark, folder).select("customer_id", "tier", "channel", "gender")
    )


def enforce_tier_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized tier forced into Bronze, Silver, Gold or Platinum."""
    tiers = cleaning.normalize_text(_customers(spark, folder).select("customer_id", "tier"), ("tier",))
    return cleaning.enforce_domain(tiers, "tier")


def fill_customer_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Region, phone and email with missing values filled."""
    nulled = cleaning.blank_to_null(_customers(spark, folder))
    return cleaning.fill_defaults(nulled, cleaning.CUSTOMER_DEFAULTS).select(
        "customer_id", "region", "phone", "email"
    )


def impute_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Prices after the per-product and global median fills."""
    parsed = RetailData(spark, folder).parsed_orders
    return cleaning.impute_unit_price(parsed).select("order_id", "product_id", "unit_price")


def impute_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Quantities after the median fill, truncated to integers."""
    parsed = RetailData(spark, folder).parsed_orders
    return cleaning.impute_quantity(parsed).select("order_id", "quantity")


def derive_order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of every clean order line."""
    return RetailData(spark, folder).orders.select("order_id", "revenue")


def derive_order_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Month, quarter and year of every raw order's parsed date."""
    dated = _orders(spark, folder).select("order_id", parse_date_patterns("order_date").alias("order_date"))
    return cleaning.derive_calendar(dated).select("order_id", "order_month", "order_quarter", "order_year")


def order_resend_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids that survive cleaning more than once, with what differs."""
    from shoplens.operators.audit import order_resend_conflicts as build

    return build(RetailData(spark, folder).orders)

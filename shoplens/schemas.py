"""Declared schemas of the raw exports and the clean tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _strings(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


RAW_CUSTOMERS = _strings(
    "customer_id", "full_name", "email", "phone", "gender", "region", "channel",
    "tier", "signup_date",
)
RAW_PRODUCTS = _strings("product_id", "product_name", "category", "base_price")
RAW_ORDERS = _strings(
    "order_id", "order_date", "customer_id", "product_id", "quantity",
    "unit_price", "discount", "status",
)

RAW_SCHEMAS = {
    "customers_raw": RAW_CUSTOMERS,
    "products_raw": RAW_PRODUCTS,
    "orders_raw": RAW_ORDERS,
}

CUSTOMERS = StructType(
    [StructField(n, StringType(), True) for n in RAW_CUSTOMERS.names[:-1]]
    + [StructField("signup_date", DateType(), True)]
)
PRODUCTS = StructType(
    [StructField(n, StringType(), True) for n in ("product_id", "product_name", "category")]
    + [StructField("base_price", DoubleType(), True)]
)
ORDERS = StructType(
    [
        StructField("order_id", StringType(), True),
        StructField("order_date", DateType(), True),
        StructField("customer_id", StringType(), True),
        StructField("product_id", StringType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("unit_price", DoubleType(), True),
        StructField("discount", DoubleType(), True),
        StructField("status", StringType(), True),
        StructField("revenue", DoubleType(), True),
        StructField("order_month", IntegerType(), True),
        StructField("order_quarter", IntegerType(), True),
        StructField("order_year", IntegerType(), True),
    ]
)

RFM_SUMMARY = StructType(
    [
        StructField("rfm_segment", StringType(), True),
        StructField("customer_count", LongType(), True),
        StructField("avg_recency_days", DoubleType(), True),
        StructField("avg_frequency", DoubleType(), True),
        StructField("avg_monetary", DoubleType(), True),
        StructField("total_revenue", DoubleType(), True),
    ]
)

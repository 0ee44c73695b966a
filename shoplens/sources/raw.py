"""The raw exports as they land: one Parquet table each, all columns text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.schemas import RAW_SCHEMAS


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and project it onto its raw schema.

    Columns are selected by name and cast to string, so an export that adds
    a column or types one differently still yields the declared shape, and
    only the declared columns are read from the files.
    """
    schema = RAW_SCHEMAS[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast("string").alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class RawTables:
    customers: DataFrame
    products: DataFrame
    orders: DataFrame


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """The three raw exports of one folder."""
    return RawTables(
        customers=read_raw_table(spark, folder, "customers_raw"),
        products=read_raw_table(spark, folder, "products_raw"),
        orders=read_raw_table(spark, folder, "orders_raw"),
    )

"""The clean tables of one folder of raw exports, built once per job."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession

from shoplens.operators import audit, cleaning
from shoplens.operators.joins import customer_row_totals
from shoplens.sources.raw import RawTables, read_raw_table, read_raw_tables
from shoplens.storage import staged

# The usual reporting date: the day after the last day of the order span.
DEFAULT_AS_OF = dt.date(2025, 7, 1)


class RetailData:
    """Raw and clean tables of ``folder``, each DataFrame built at most once.

    Reusing one DataFrame object for every use inside a job lets Spark share
    scans and shuffles between the branches of a plan.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: dt.date = DEFAULT_AS_OF,
        raw_orders: DataFrame | None = None,
        count_defects: bool = False,
    ):
        """``raw_orders`` replaces the folder's order export by the rows that a
        stream has landed: no missing tokens, blank rows or exact repeats.
        ``count_defects`` is for jobs that report ``order_defects``."""
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self._raw_orders = raw_orders
        self._defects = Observation() if count_defects else None

    @classmethod
    def from_clean(
        cls,
        spark: SparkSession,
        customers: DataFrame,
        products: DataFrame,
        orders: DataFrame,
        as_of: dt.date = DEFAULT_AS_OF,
    ) -> "RetailData":
        """Wrap already-clean (for example stored) tables."""
        d = cls(spark, "", as_of)
        d.__dict__.update(customers=customers, products=products, orders=orders)
        return d

    @cached_property
    def raw(self):
        if self._raw_orders is None:
            return read_raw_tables(self.spark, self.folder)
        return RawTables(
            read_raw_table(self.spark, self.folder, "customers_raw"),
            read_raw_table(self.spark, self.folder, "products_raw"),
            self._raw_orders,
        )

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw.customers)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw.products)

    @cached_property
    def deduped_orders(self) -> DataFrame:
        if self._raw_orders is not None:
            return self._raw_orders
        return cleaning.dedup_raw_orders(self.raw.orders)

    @cached_property
    def parsed_orders(self) -> DataFrame:
        """Deduplicated, parsed orders, written once: later steps read the columns they need."""
        typed = cleaning.type_orders(self.deduped_orders)
        if self._defects:
            typed = typed.observe(self._defects, *audit.defect_counts())
        return staged(cleaning.replace_order_codes(typed), "parsed-orders")

    @property
    def order_defects(self) -> dict[str, int]:
        """Counts of broken order rows, taken while the orders were parsed."""
        if not self._defects:
            raise ValueError("order_defects needs count_defects=True")
        self.parsed_orders
        return self._defects.get

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders_from_parsed(self.parsed_orders)

    @cached_property
    def completed(self) -> DataFrame:
        return cleaning.completed_orders(self.orders)

    @cached_property
    def customer_totals(self) -> DataFrame:
        """Order totals per customer row, written once for jobs with several customer reports."""
        return staged(customer_row_totals(self.completed, self.customers), "customer-totals")

"""The analysis run's result files: headered CSV in reading order.

A file is a folder of pieces; its records are read piece by piece, in the order
of the pieces' names.  Sorting is distributed, so a piece holds one range of the
order and no task sees the whole file.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators import churn, cohorts, products, rfm
from shoplens.plans.data import RetailData
from shoplens.sources.csv_files import read_result_csv, write_csv
from shoplens.storage import is_staged, staged


class Layout(NamedTuple):
    """How a result file reads: what each record is about, its main figure, and the order.

    A column of the order descends if ``-`` stands before it.  Ties go by
    ``label``; nulls come last.
    """

    label: str
    amount: str
    order: tuple[str, ...]

    def sort_columns(self) -> list[Column]:
        return [
            F.desc_nulls_last(c[1:]) if c.startswith("-") else F.asc_nulls_last(c) for c in (*self.order, self.label)
        ]


LAYOUTS = {
    "rfm_full": Layout("customer_id", "monetary", ("-monetary",)),
    "rfm_summary": Layout("rfm_segment", "total_revenue", ("-total_revenue",)),
    "category_revenue": Layout("category", "total_revenue", ("-total_revenue",)),
    "top_products": Layout("product_name", "total_revenue", ("rank",)),
    "cohort_retention": Layout("cohort", "retention_pct", ("cohort", "month_number")),
    "cohort_pivot": Layout("cohort", "m0", ("cohort",)),
    "churn_risk": Layout("customer_id", "total_spent", ("-total_spent", "-days_since_order")),
    "churn_summary": Layout("churn_status", "total_spent", ("-total_spent",)),
}


def result_tables(d: RetailData) -> dict[str, DataFrame]:
    """The table behind each result file, by file name."""
    full = staged(rfm.rfm_full(d.completed, d.customers, d.as_of, d.customer_totals), "rfm-full")
    retention = staged(cohorts.retention_of(d.completed), "cohort-retention")
    stats = churn.customer_stats(d.completed, d.customers, d.as_of, d.customer_totals)
    silent = staged(churn.churn_risk(stats), "churn-risk")
    return {
        "rfm_full": full,
        "rfm_summary": rfm.rfm_summary(full),
        "category_revenue": products.category_revenue(d.completed, d.products),
        "top_products": products.top_products(products.product_revenue(d.completed, d.products)),
        "cohort_retention": retention,
        "cohort_pivot": cohorts.cohort_pivot(retention),
        "churn_risk": silent,
        "churn_summary": churn.churn_summary(silent),
    }


def write_result(table: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``table`` as the result file ``name``, replacing an earlier one at ``path``.

    Returns the table's own rows, stored as Parquet: a CSV file cannot keep all
    of their types.
    """
    table = table if is_staged(table) else staged(table, name)
    write_csv(table.orderBy(*LAYOUTS[name].sort_columns()), path)
    return table


def read_lines(spark: SparkSession, files: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """One row per record of each file: ``file_name``, ``line``, ``label``, ``amount``.

    ``files`` gives the path of each file and a table with its columns.
    """
    records = None
    for name, (path, table) in files.items():
        layout = LAYOUTS[name]
        # Fields may span lines, so a piece is read whole by one task and its
        # records get ascending numbers without gaps.
        part = read_result_csv(spark, path, table.schema).select(
            F.lit(name).alias("file_name"),
            F.col("_metadata.file_name").alias("piece"),
            F.monotonically_increasing_id().alias("id"),
            F.col(layout.label).cast("string").alias("label"),
            F.col(layout.amount).cast("double").alias("amount"),
        )
        records = part if records is None else records.unionAll(part)
    records = staged(records, "result-lines")
    before = Window.partitionBy("file_name").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = records.groupBy("file_name", "piece").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    starts = pieces.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return records.join(starts, ["file_name", "piece"]).select(
        "file_name", (F.col("start") + F.col("id") - F.col("first") + 1).alias("line"), "label", "amount"
    )

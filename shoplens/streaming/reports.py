"""Reports kept current while orders stream in.

Each micro-batch

1. appends its new rows to the landing table (see
   :mod:`shoplens.streaming.intake`), which never doubles a row, and
2. refreshes the report from all landed rows and replaces the result table
   (after every batch).

The report is recomputed from the landed rows rather than updated in place
because the cleaning fills missing prices and quantities from medians over
all orders: a late row can change the fill of rows that arrived long
before it, and a late first order moves a customer to an earlier cohort.
Recomputing keeps the result exactly equal to the batch report; the intake
itself stays incremental.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import cohorts as cohort_ops
from shoplens.operators import kpis, products
from shoplens.plans.data import RetailData
from shoplens.sources.tables import read_table, write_table
from shoplens.storage import new_run_folder
from shoplens.streaming.intake import ORDER_FILES, land_new_orders, landed_orders, order_stream, start_order_intake

Report = Callable[[RetailData], DataFrame]


def start_refreshing_report(
    spark: SparkSession,
    folder: str,
    report: Report,
    root: str,
    source: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_glob: str = ORDER_FILES,
) -> StreamingQuery:
    """Stream orders from ``source`` (default ``folder``) and keep ``report`` current.

    ``root`` holds the checkpoint, the landing table and the result table.
    Customers and products are read from ``folder`` as tables.  Landing is
    incremental; the report is recomputed after every batch, so the result
    always covers all landed rows.
    """
    landing = f"{root}/landing"

    def on_batch(batch: DataFrame, _: int) -> None:
        land_new_orders(batch, landing)
        refresh_report(batch.sparkSession, folder, report, root)

    orders = order_stream(spark, source or folder, file_glob, max_files_per_trigger)
    writer = orders.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def refresh_report(spark: SparkSession, folder: str, report: Report, root: str) -> None:
    """Recompute ``report`` from every landed row and replace the result table."""
    data = RetailData(spark, folder, raw_orders=landed_orders(spark, f"{root}/landing"))
    write_table(report(data), f"{root}/result")


def report_result(spark: SparkSession, root: str) -> DataFrame:
    """The latest refreshed result of a report stream."""
    return read_table(spark, f"{root}/result")


def _run_report(spark: SparkSession, folder: str, report: Report, name: str) -> DataFrame:
    root = new_run_folder(spark, name)
    query = start_refreshing_report(spark, folder, report, root)
    query.awaitTermination()
    if not any(progress["numInputRows"] for progress in query.recentProgress):
        refresh_report(spark, folder, report, root)  # no batch ran on an empty export
    return report_result(spark, root)


def streaming_order_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Land the folder's raw orders through the intake stream; return the landed rows."""
    root = new_run_folder(spark, "streaming_order_intake")
    start_order_intake(spark, folder, f"{root}/landing", f"{root}/checkpoint").awaitTermination()
    return landed_orders(spark, f"{root}/landing")


def streaming_overall_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs refreshed as orders stream in."""
    return _run_report(spark, folder, lambda d: kpis.overall_kpis(d.completed), "streaming_overall_kpis")


def streaming_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Category revenue refreshed as orders stream in."""
    return _run_report(
        spark, folder, lambda d: products.category_revenue(d.completed, d.products),
        "streaming_category_revenue",
    )


def daily_revenue(d: RetailData) -> DataFrame:
    """Orders, revenue and distinct customers per order day (dated, completed)."""
    return kpis.daily_revenue(d.completed)


def streaming_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order day refreshed as orders stream in, late rows included."""
    return _run_report(spark, folder, daily_revenue, "streaming_daily_revenue")


def streaming_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort activity refreshed as orders stream in."""
    return _run_report(
        spark, folder, lambda d: cohort_ops.cohort_activity(cohort_ops.customer_months(d.completed)),
        "streaming_cohort_activity",
    )

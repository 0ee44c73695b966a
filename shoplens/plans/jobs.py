"""Jobs that write tables and result files, each a function of ``(spark, folder)``.

Outputs go to ``target`` when given, else to a fresh folder under the
session's output root (see :mod:`shoplens.storage`).  Row counts of what a
job writes are observed during the write itself, so verifying a load costs
one extra scan of the stored table and no second run of the cleaning.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import approx, audit, defects
from shoplens.operators import churn as churn_ops
from shoplens.operators import cohorts as cohort_ops
from shoplens.operators import kpis, products, rfm
from shoplens.operators.profile import customer_profile, filter_options
from shoplens.plans.data import RetailData
from shoplens.plans.result_files import read_lines, result_tables, write_result
from shoplens.schemas import RAW_ORDERS, RFM_SUMMARY
from shoplens.sources.csv_files import read_raw_csv, read_result_csv, write_csv
from shoplens.sources.sql import run_query as run_sql
from shoplens.sources.tables import read_table, write_table
from shoplens.storage import new_run_folder, staged

log = logging.getLogger(__name__)

TABLES = ("customers", "products", "orders")


def _write_counted(df: DataFrame, target: str, name: str, fmt: str = "parquet") -> int:
    """Replace ``target`` with ``df`` and return the rows written."""
    seen = Observation(f"rows_{name}")
    counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    if fmt == "csv":
        write_csv(counted, target)
    else:
        write_table(counted, target, format=fmt)
    return int(seen.get["rows"])


def _rows_of(spark: SparkSession, pairs) -> DataFrame:
    return spark.createDataFrame(list(pairs), "table_name string, rows long")


# --- cleaning jobs ---------------------------------------------------------


def clean_customers_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Clean the raw customer export and replace the stored customers table."""
    d = RetailData(spark, folder)
    target = target or new_run_folder(spark, "clean_customers") + "/customers"
    clean = _write_counted(d.customers, target, "customers")
    raw = d.raw.customers.count()
    log.info("customers: raw %d, clean %d, removed %d", raw, clean, raw - clean)
    return read_table(spark, target)


def clean_products_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Type the raw product catalogue and replace the stored products table."""
    d = RetailData(spark, folder)
    target = target or new_run_folder(spark, "clean_products") + "/products"
    _write_counted(d.products, target, "products")
    return read_table(spark, target)


def clean_orders_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Repair the raw order export and replace the stored orders fact table."""
    d = RetailData(spark, folder, count_defects=True)
    target = target or new_run_folder(spark, "clean_orders") + "/orders"
    _write_counted(d.orders, target, "orders")
    log.info("orders: %s", ", ".join(f"{name} {count}" for name, count in d.order_defects.items()))
    return read_table(spark, target)


def _store_all(spark: SparkSession, d: RetailData, root: str) -> dict[str, int]:
    clean = {"customers": d.customers, "products": d.products, "orders": d.orders}
    return {t: _write_counted(clean[t], f"{root}/{t}", t) for t in TABLES}


def _verify(spark: SparkSession, expected: dict[str, int], root: str) -> DataFrame:
    """Compare observed clean counts with the stored tables; raise on mismatch."""
    stored = {t: read_table(spark, f"{root}/{t}") for t in TABLES}
    expected_df = spark.createDataFrame(
        [(t, expected[t]) for t in TABLES], "table_name string, expected_rows long"
    )
    stored_counts = None
    for t in TABLES:
        part = stored[t].agg(F.count(F.lit(1)).alias("stored_rows")).select(
            F.lit(t).alias("table_name"), "stored_rows"
        )
        stored_counts = part if stored_counts is None else stored_counts.unionByName(part)
    report = expected_df.join(stored_counts, "table_name").select(
        "table_name", "expected_rows", "stored_rows",
        (F.col("expected_rows") == F.col("stored_rows")).alias("ok"),
    )
    bad = [r.table_name for r in report.where(~F.col("ok")).collect()]
    if bad:
        raise RuntimeError(f"stored row counts differ from the cleaning for: {', '.join(bad)}")
    return report


def clean_load_all(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The nightly cleaning run: clean, replace, verify and report.

    Cleans the three exports, replaces the stored tables under ``target``,
    verifies every stored row count against the count observed while
    writing (raising on a mismatch), writes the cleaning audit, and returns
    (table_name, raw_rows, clean_rows).  Each table is replaced whole, so
    rerunning after a stop restores complete tables.
    """
    d = RetailData(spark, folder, count_defects=True)
    root = target or new_run_folder(spark, "clean_load_all")
    written = _store_all(spark, d, root)
    _verify(spark, written, root)
    audit_df = audit.cleaning_audit(
        {"customers": d.raw.customers, "products": d.raw.products, "orders": d.raw.orders},
        {t: read_table(spark, f"{root}/{t}") for t in TABLES},
        d.order_defects,
    )
    write_table(audit_df, f"{root}/cleaning_audit")
    raw = (
        d.raw.customers.agg(F.count(F.lit(1)).alias("n")).select(F.lit("customers").alias("table_name"), "n")
        .unionByName(d.raw.products.agg(F.count(F.lit(1)).alias("n")).select(F.lit("products").alias("table_name"), "n"))
        .unionByName(d.raw.orders.agg(F.count(F.lit(1)).alias("n")).select(F.lit("orders").alias("table_name"), "n"))
    )
    clean = _rows_of(spark, written.items())
    return raw.join(clean, "table_name").select(
        "table_name", F.col("n").alias("raw_rows"), F.col("rows").alias("clean_rows")
    )


def verify_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the clean tables, then compare expected and stored row counts."""
    d = RetailData(spark, folder)
    root = target or new_run_folder(spark, "verify_load")
    written = _store_all(spark, d, root)
    return _verify(spark, written, root)


def cleaning_audit(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Cleaning counts per table, written as a result table and returned."""
    d = RetailData(spark, folder, count_defects=True)
    report = audit.cleaning_audit(
        {"customers": d.raw.customers, "products": d.raw.products, "orders": d.raw.orders},
        {"customers": d.customers, "products": d.products, "orders": d.orders},
        d.order_defects,
    )
    path = target or new_run_folder(spark, "cleaning_audit") + "/cleaning_audit"
    write_table(report, path)
    return read_table(spark, path)


# --- result files ----------------------------------------------------------


def _manifest(spark: SparkSession, written: dict[str, tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(
        [(name, path, rows) for name, (path, rows) in written.items()],
        "result string, path string, rows long",
    )


def _write_results(spark: SparkSession, results: dict[str, DataFrame], root: str, fmt: str) -> DataFrame:
    written = {}
    for name, df in results.items():
        path = f"{root}/{name}"
        written[name] = (path, _write_counted(df, path, name, fmt))
    return _manifest(spark, written)


def _stage_clean_tables(spark: SparkSession, d: RetailData, root: str) -> RetailData:
    """Write the clean tables once so every report of a run reads them."""
    for t in TABLES:
        write_table(getattr(d, t), f"{root}/{t}", compression="zstd")
    return RetailData.from_clean(
        spark,
        read_table(spark, f"{root}/customers"),
        read_table(spark, f"{root}/products"),
        read_table(spark, f"{root}/orders"),
        d.as_of,
    )


def analysis_report_run(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The analysis run: every report written as a CSV result file in reading order.

    Returns the manifest (result, path, rows).  The clean tables are staged
    once in the run folder, and the RFM table is built once and reused by
    the segment summary.
    """
    root = target or new_run_folder(spark, "analysis_report_run")
    d = _stage_clean_tables(spark, RetailData(spark, folder), root + "/clean")
    written = {}
    for name, table in result_tables(d).items():
        path = f"{root}/results/{name}"
        written[name] = (path, write_result(table, name, path).count())
    path = f"{root}/results/overall_kpis"
    written["overall_kpis"] = (path, _write_counted(kpis.overall_kpis(d.completed), path, "overall_kpis", "csv"))
    return _manifest(spark, written)


def ordered_result_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the eight result files in reading order and list their records.

    Returns (file_name, line, label, amount) as read back from the files, whose
    lines start at 1 after the header.
    """
    root = target or new_run_folder(spark, "ordered_result_files")
    d = _stage_clean_tables(spark, RetailData(spark, folder), root + "/clean")
    files = {}
    for name, table in result_tables(d).items():
        path = f"{root}/{name}.csv"
        files[name] = (path, write_result(table, name, path))
    return read_lines(spark, files)


def dashboard_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Recompute and store the dashboard's frames; returns their manifest."""
    root = target or new_run_folder(spark, "dashboard_refresh")
    d = _stage_clean_tables(spark, RetailData(spark, folder), root + "/clean")
    full = staged(rfm.rfm_full(d.completed, d.customers, d.as_of, d.customer_totals), "rfm-full")
    retention = cohort_ops.retention_of(d.completed)
    churn = churn_ops.churn_risk(churn_ops.customer_stats(d.completed, d.customers, d.as_of, d.customer_totals))
    overall = kpis.overall_kpis(d.completed)
    results = {
        "segment_profile": rfm.rfm_segment_profile(full),
        "customer_profile": customer_profile(full, cohort_ops.first_orders(d.completed)),
        "category_revenue": products.category_revenue(d.completed, d.products),
        "top_products": products.top_products(products.product_revenue(d.completed, d.products)),
        "cohort_matrix": cohort_ops.cohort_matrix(cohort_ops.cohort_pivot(retention)),
        "churn_risk": churn,
        "headline_kpis": kpis.headline_kpis(overall, rfm.rfm_summary(full), churn),
        "filter_options": filter_options(full, churn),
    }
    return _write_results(spark, results, root + "/frames", "parquet")


def chart_tables_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The tables behind the six report charts, written as CSV; returns the manifest."""
    root = target or new_run_folder(spark, "chart_tables_export")
    d = _stage_clean_tables(spark, RetailData(spark, folder), root + "/clean")
    full = rfm.rfm_full(d.completed, d.customers, d.as_of, d.customer_totals)
    retention = cohort_ops.retention_of(d.completed)
    churn = churn_ops.churn_risk(churn_ops.customer_stats(d.completed, d.customers, d.as_of, d.customer_totals))
    # Sorting reads its input twice, and several charts read the same table.
    summary = staged(rfm.rfm_summary(full), "rfm-summary")
    categories = staged(products.category_revenue(d.completed, d.products), "category-revenue")
    best = staged(products.top_products(products.product_revenue(d.completed, d.products)), "top-products")
    # Bar charts read their rows in ascending revenue order.
    results = {
        "segment_revenue": summary.select("rfm_segment", "customer_count", "total_revenue").orderBy(
            "total_revenue", "rfm_segment"
        ),
        "segment_customers": summary.select("rfm_segment", "customer_count", "avg_monetary"),
        "category_share": products.category_share(categories),
        "top_products": products.flag_top_products(best).orderBy("total_revenue", "category", "product_name"),
        "cohort_heatmap": cohort_ops.cohort_matrix(cohort_ops.cohort_pivot(retention)),
        "churn_summary": churn_ops.churn_summary(churn),
    }
    return _write_results(spark, results, root + "/charts", "csv")


# --- round trips and SQL -----------------------------------------------------


def raw_csv_roundtrip(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the raw orders as a CSV export and read them back as text."""
    d = RetailData(spark, folder)
    path = target or new_run_folder(spark, "raw_csv_roundtrip") + "/orders_raw_csv"
    write_csv(d.raw.orders, path)
    return read_raw_csv(spark, path, RAW_ORDERS)


def result_csv_roundtrip(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the RFM segment summary as CSV and read it back with its types."""
    d = RetailData(spark, folder)
    path = target or new_run_folder(spark, "result_csv_roundtrip") + "/rfm_summary"
    write_csv(rfm.rfm_summary(rfm.rfm_full(d.completed, d.customers, d.as_of)), path)
    return read_result_csv(spark, path, RFM_SUMMARY)


# Example question over the clean tables: revenue and customers per status.
EXAMPLE_SQL = """
SELECT o.status, count(*) AS orders, count(DISTINCT o.customer_id) AS customers,
       round(sum(CAST(o.revenue AS DECIMAL(38,2))), 2) AS revenue
FROM orders o
GROUP BY o.status
"""


def run_query(spark: SparkSession, folder: str, sql: str = EXAMPLE_SQL, args=None) -> DataFrame:
    """Run SQL text over the clean ``customers``, ``products`` and ``orders``."""
    d = RetailData(spark, folder)
    return run_sql(
        spark, sql, {"customers": d.customers, "products": d.products, "orders": d.orders}, args
    )


# --- defect injection and approximate reports ------------------------------------


def inject_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """Clean customers as text with blanked phones, regions and unknown tiers."""
    text = defects.as_text(RetailData(spark, folder).customers)
    return defects.inject_bad_values(text, "customer_id")


def inject_date_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders as text with dates in three rotating formats."""
    orders = RetailData(spark, folder).orders.select(*defects.ORDER_TEXT_COLUMNS)
    mixed = defects.inject_date_formats(orders, "order_id", "order_date")
    return defects.as_text(mixed)


def inject_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders as text with some rows blanked and some repeated."""
    text = defects.orders_as_text(RetailData(spark, folder).orders)
    return defects.inject_bad_rows(text, "order_id")


def approx_overall_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs with a sketch-based active-customer count."""
    return kpis.approx_overall_kpis(RetailData(spark, folder).completed)


def approx_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort activity with sketch-based distinct counts."""
    return approx.approx_cohort_activity(cohort_ops.customer_months(RetailData(spark, folder).completed))


def approx_product_price_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate per-product and global median prices."""
    return approx.approx_product_price_medians(RetailData(spark, folder).parsed_orders)

"""Result files hold their report's rows in reading order."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import functions as F

from shoplens.plans import jobs, reports
from shoplens.plans.result_files import LAYOUTS, read_lines, write_result

# Each file's order in terms of its own columns: (column, descending).
ORDERS = {
    "rfm_full": [("monetary", True), ("customer_id", False)],
    "rfm_summary": [("total_revenue", True)],
    "category_revenue": [("total_revenue", True)],
    "top_products": [("rank", False)],
    "cohort_retention": [("cohort", False), ("month_number", False)],
    "cohort_pivot": [("cohort", False)],
    "churn_risk": [("total_spent", True), ("days_since_order", True), ("customer_id", False)],
    "churn_summary": [("total_spent", True)],
}


def test_files_hold_their_reports_in_order(spark, odd_dir):
    lines = jobs.ordered_result_files(spark, odd_dir, tempfile.mkdtemp()).collect()
    assert len({(r.file_name, r.line) for r in lines}) == len(lines)
    for name, order in ORDERS.items():
        layout = LAYOUTS[name]
        rows = getattr(reports, name)(spark, odd_dir).collect()
        for column, down in reversed(order):
            # Nulls are last both ways: they are moved there after the sort.
            rows = sorted((r for r in rows if r[column] is not None), key=lambda r: r[column], reverse=down) + [
                r for r in rows if r[column] is None]
        got = sorted((r for r in lines if r.file_name == name), key=lambda r: r.line)
        assert [r.line for r in got] == list(range(1, len(rows) + 1)), name
        assert [(r.label, r.amount) for r in got] == [(r[layout.label], r[layout.amount]) for r in rows], name


def test_lines_run_on_over_the_pieces_of_a_file(spark):
    table = spark.range(5000).select(
        # Made-up statuses, some of them over two lines.
        F.when(F.col("id") % 7 == 0, F.concat(F.lit("a\n"), "id")).otherwise(F.col("id").cast("string")).alias("churn_status"),
        (F.col("id") % 1000).cast("double").alias("total_spent"),
    )
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = tempfile.mkdtemp() + "/churn_summary.csv"
        stored = write_result(table, "churn_summary", path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert len(glob.glob(path + "/part-*")) > 1
    got = read_lines(spark, {"churn_summary": (path, stored)}).orderBy("line").collect()
    expected = sorted(table.collect(), key=lambda r: (-r.total_spent, r.churn_status))
    assert [(r.line, r.label, r.amount) for r in got] == [(i + 1, *r) for i, r in enumerate(expected)]


def test_empty_text_and_null_differ_in_result_files(spark):
    from shoplens.sources.csv_files import read_result_csv, write_csv

    df = spark.createDataFrame([("", 1), (None, 2), ("x", None), ("N/A", 3)], "a string, n int")
    path = tempfile.mkdtemp() + "/r"
    write_csv(df, path)
    assert sorted(read_result_csv(spark, path, df.schema).collect(), key=str) == sorted(df.collect(), key=str)


def test_a_blank_channel_stays_in_the_reports(spark):
    from shoplens.plans.data import RetailData

    # A made-up customer whose channel is empty text, silent for years.
    folder = tempfile.mkdtemp()
    spark.createDataFrame(
        [("C1", "Ann", "a@x.org", "1", "F", "North", " ", "Gold", "2022-01-01")],
        "customer_id string, full_name string, email string, phone string, gender string, region string, channel string, tier string, signup_date string",
    ).write.parquet(folder + "/customers_raw.parquet")
    spark.createDataFrame([("P1", "Pen", "Office", "5")], "product_id string, product_name string, category string, base_price string").write.parquet(
        folder + "/products_raw.parquet")
    spark.createDataFrame(
        [("O1", "2023-02-03", "C1", "P1", "1", "5", "0", "Completed")],
        "order_id string, order_date string, customer_id string, product_id string, quantity string, unit_price string, discount string, status string",
    ).write.parquet(folder + "/orders_raw.parquet")
    assert RetailData(spark, folder).customers.first().channel == ""
    assert reports.rfm_full(spark, folder).first().channel == ""
    assert reports.churn_risk(spark, folder).first().channel == ""

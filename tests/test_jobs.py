"""Jobs that write: loads, verification, audits, CSV round trips and SQL."""

from __future__ import annotations

import os
import tempfile

import pytest

from shoplens.plans import jobs, reports, steps
from shoplens.plans.data import RetailData
from shoplens.sources.tables import read_table
from tests.compare import duckdb_rows


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="shoplens-job-")


def test_clean_load_all_replaces_and_counts(spark, odd_dir):
    target = _fresh()
    first = {r.table_name: (r.raw_rows, r.clean_rows) for r in jobs.clean_load_all(spark, odd_dir, target).collect()}
    raw = {t: duckdb_rows(odd_dir, f"SELECT count(*) FROM {t}_raw")[1][0][0] for t in ("customers", "products", "orders")}
    assert {t: v[0] for t, v in first.items()} == raw
    stored = {t: read_table(spark, f"{target}/{t}").count() for t in ("customers", "products", "orders")}
    assert stored == {t: v[1] for t, v in first.items()}
    # Running again replaces the tables instead of appending to them.
    second = {r.table_name: (r.raw_rows, r.clean_rows) for r in jobs.clean_load_all(spark, odd_dir, target).collect()}
    assert second == first
    assert {t: read_table(spark, f"{target}/{t}").count() for t in stored} == stored
    assert read_table(spark, f"{target}/cleaning_audit").count() == 12


def test_defects_are_counted_only_for_jobs_that_report_them(spark, odd_dir):
    with pytest.raises(ValueError):
        RetailData(spark, odd_dir).order_defects
    counted = RetailData(spark, odd_dir, count_defects=True).order_defects
    assert set(counted) == {"sentinel_prices", "null_quantities", "missing_customer"} and sum(counted.values()) > 0


def test_rerun_after_partial_table_restores_it(spark, odd_dir):
    target = _fresh()
    # Simulate a run stopped half-way: a truncated orders table is left behind.
    spark.range(3).write.parquet(f"{target}/orders")
    result = {r.table_name: r.clean_rows for r in jobs.clean_load_all(spark, odd_dir, target).collect()}
    assert read_table(spark, f"{target}/orders").count() == result["orders"]


def test_verify_load_reports_ok(spark, odd_dir):
    rows = jobs.verify_load(spark, odd_dir, _fresh()).collect()
    assert sorted(r.table_name for r in rows) == ["customers", "orders", "products"]
    assert all(r.ok and r.expected_rows == r.stored_rows for r in rows)


def test_verify_detects_missing_table(spark, odd_dir):
    target = _fresh()
    jobs.clean_load_all(spark, odd_dir, target)
    with pytest.raises(Exception):
        jobs._verify(spark, {"customers": 1, "products": 1, "orders": 1}, target + "/absent")


def test_verify_raises_on_count_mismatch(spark, odd_dir):
    target = _fresh()
    jobs.clean_load_all(spark, odd_dir, target)
    with pytest.raises(RuntimeError):
        jobs._verify(spark, {"customers": 1, "products": 1, "orders": 1}, target)


def test_raw_csv_round_trip_equals_token_nulling(spark, odd_dir):
    back = jobs.raw_csv_roundtrip(spark, odd_dir, _fresh() + "/orders_csv")
    direct = steps.blank_to_null(spark, odd_dir)
    assert back.count() == direct.count()
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_raw_csv_keeps_spaces_quotes_and_blank_rows(spark):
    # Made-up export rows with edge-case text, written and read back.
    rows = [(" A ", 'say "hi"', "x,y", "line\nbreak", "", None, "N/A", "\tz")] + [(None,) * 8]
    from shoplens.schemas import RAW_ORDERS
    from shoplens.sources.csv_files import read_raw_csv, write_csv

    path = _fresh() + "/csv"
    write_csv(spark.createDataFrame(rows, RAW_ORDERS), path)
    got = read_raw_csv(spark, path, RAW_ORDERS).collect()
    assert sorted(got, key=lambda r: r.order_id is None) == [
        tuple([" A ", 'say "hi"', "x,y", "line\nbreak", None, None, None, "\tz"]),
        tuple([None] * 8),
    ]


def test_result_csv_round_trip_keeps_types_and_rows(spark, odd_dir):
    back = jobs.result_csv_roundtrip(spark, odd_dir, _fresh() + "/summary")
    direct = reports.rfm_summary(spark, odd_dir)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in direct.schema]
    assert sorted(back.collect()) == sorted(direct.collect())


def test_result_csv_keeps_na_text(spark):
    from shoplens.schemas import RFM_SUMMARY
    from shoplens.sources.csv_files import read_result_csv, write_csv

    df = spark.createDataFrame([("N/A", 1, 2.0, 3.0, 4.0, 5.0)], RFM_SUMMARY)
    path = _fresh() + "/r"
    write_csv(df, path)
    write_csv(df, path)
    assert read_result_csv(spark, path, RFM_SUMMARY).collect() == df.collect()


def test_run_query_over_clean_tables(spark, odd_dir):
    got = jobs.run_query(
        spark, odd_dir, "SELECT count(*) AS n FROM orders WHERE status = :s", {"s": "Completed"}
    ).first().n
    assert got == reports.completed_orders(spark, odd_dir).count()


def test_cleaning_audit_matches_reference_counts(spark, odd_dir):
    from shoplens.plans import report_sql as sql

    got = {(r.table_name, r.metric): r.value for r in jobs.cleaning_audit(spark, odd_dir, _fresh() + "/a").collect()}
    _, clean = duckdb_rows(odd_dir, "SELECT count(*) FROM (" + sql.CLEAN_ORDERS_SQL + ")")
    assert got[("orders", "clean_rows")] == clean[0][0]
    _, cust = duckdb_rows(odd_dir, "SELECT count(*) FROM (" + sql.CLEAN_CUSTOMERS_SQL + ")")
    assert got[("customers", "clean_rows")] == cust[0][0]
    _, prod = duckdb_rows(odd_dir, "SELECT count(*) FROM (" + sql.CLEAN_PRODUCTS_SQL + ")")
    assert got[("products", "clean_rows")] == prod[0][0]
    number = "[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?"
    _, defects = duckdb_rows(
        odd_dir,
        "WITH " + sql.ORDERS_NULLED_CTE + ", " + sql.ORDERS_DEDUP_CTE
        + f" SELECT count(*) FILTER (WHERE quantity IS NULL OR NOT regexp_full_match(quantity, '{number}')),"
        " count(*) FILTER (WHERE customer_id IS NULL) FROM orders_dedup",
    )
    assert (got[("orders", "null_quantities")], got[("orders", "missing_customer")]) == defects[0]


@pytest.mark.parametrize("job", [jobs.analysis_report_run, jobs.dashboard_refresh, jobs.chart_tables_export])
def test_report_runs_write_every_result(spark, odd_dir, job):
    manifest = job(spark, odd_dir, _fresh()).collect()
    assert manifest
    for row in manifest:
        assert os.path.isdir(row.path)
        assert row.rows >= 1

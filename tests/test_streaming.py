"""Streaming intake and refreshed reports equal the batch results, across restarts."""

from __future__ import annotations

import tempfile
import time

from pyspark.sql import functions as F

from shoplens.plans import reports, steps
from shoplens.sources.raw import read_raw_table
from shoplens.streaming import reports as streams
from shoplens.schemas import RAW_ORDERS
from shoplens.streaming.intake import land_new_orders, landed_orders, start_order_intake


def _split_source(spark, folder: str, parts: int) -> str:
    """Copy the folder's tables, with the orders split into several files."""
    source = tempfile.mkdtemp(prefix="shoplens-stream-src-")
    for name in ("customers_raw", "products_raw"):
        read_raw_table(spark, folder, name).write.parquet(f"{source}/{name}.parquet")
    orders = read_raw_table(spark, folder, "orders_raw").withColumn("_part", F.abs(F.hash("order_id")) % parts)
    staging = tempfile.mkdtemp(prefix="shoplens-stream-stage-") + "/orders"
    orders.write.partitionBy("_part").parquet(staging)
    import glob
    import shutil

    for i, path in enumerate(sorted(glob.glob(f"{staging}/_part=*/*.parquet"))):
        shutil.copy(path, f"{source}/orders_raw_{i:03d}.parquet")
    return source


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_intake_equals_batch_dedup(spark, odd_dir):
    _same(streams.streaming_order_intake(spark, odd_dir), steps.drop_duplicate_orders(spark, odd_dir))


def test_intake_resumes_without_loss_or_doubling(spark, odd_dir):
    source = _split_source(spark, odd_dir, 4)
    root = tempfile.mkdtemp(prefix="shoplens-stream-run-")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    first = start_order_intake(spark, source, landing, checkpoint, available_now=False, max_files_per_trigger=1)
    deadline = time.time() + 120
    while first.lastProgress is None and time.time() < deadline:
        time.sleep(0.5)
    first.stop()
    start_order_intake(spark, source, landing, checkpoint, max_files_per_trigger=1).awaitTermination()
    landed = spark.read.parquet(landing)
    _same(landed, steps.drop_duplicate_orders(spark, odd_dir))


def test_streaming_reports_equal_batch(spark, odd_dir):
    _same(streams.streaming_category_revenue(spark, odd_dir), reports.category_revenue(spark, odd_dir))
    _same(streams.streaming_cohort_activity(spark, odd_dir), reports.cohort_activity(spark, odd_dir))
    _same(streams.streaming_daily_revenue(spark, odd_dir), reports.daily_revenue(spark, odd_dir))
    _same(streams.streaming_overall_kpis(spark, odd_dir), reports.overall_kpis(spark, odd_dir))


def test_export_written_as_a_folder_of_parts(spark, odd_dir):
    """Exports written by Spark are folders of part files; no row may be lost."""
    folder = tempfile.mkdtemp(prefix="shoplens-stream-parts-")
    for name in ("customers_raw", "products_raw", "orders_raw"):
        rows = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        rows.repartition(3).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    landed = streams.streaming_order_intake(spark, folder)
    assert landed.count() == streams.streaming_order_intake(spark, odd_dir).count() > 0
    _same(streams.streaming_overall_kpis(spark, folder), reports.overall_kpis(spark, odd_dir))


def test_rows_landed_once_across_batches_without_state(spark):
    """The landing folder itself is what later batches are compared with."""
    landing = tempfile.mkdtemp(prefix="shoplens-land-") + "/landing"
    row = ("ORD-1", "2024-01-02", None, "PROD-1", "1", "5.00", "0", "Completed")
    other = ("ORD-2",) + row[1:]
    for rows in ([row, row], [row, other, (None,) * 8], [row, other]):
        land_new_orders(spark.createDataFrame(rows, RAW_ORDERS), landing)
    assert sorted(tuple(r) for r in landed_orders(spark, landing).collect()) == [row, other]


def test_intake_keeps_no_state_store(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="shoplens-stateless-")
    query = start_order_intake(spark, odd_dir, f"{root}/landing", f"{root}/checkpoint")
    query.awaitTermination()
    assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)

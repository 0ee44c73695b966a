"""Streaming intake of raw order files.

New export files in a source folder are read as a stream of all-text rows.
Each micro-batch is cleaned like an export: missing tokens become null, blank
rows and exact repeats are dropped.  Rows that the landing folder already holds
are dropped too, however long ago they arrived, and the rest is appended.  The
landed rows are thus the only memory of the stream: no state store holds a
second copy of them, and a batch that is repeated after a failure adds just what
is still missing.  Rows that arrive late are kept.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.cleaning import dedup_raw_orders
from shoplens.schemas import RAW_ORDERS
from shoplens.storage import release, staged

ORDER_FILES = "orders_raw*.parquet"


def order_stream(
    spark: SparkSession,
    source: str,
    file_glob: str = ORDER_FILES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw order rows of the Parquet files and folders in ``source`` that match ``file_glob``."""
    reader = spark.readStream.schema(RAW_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source}/{file_glob}")


def landed_orders(spark: SparkSession, landing: str) -> DataFrame:
    """The rows that an intake has landed so far."""
    return spark.read.schema(RAW_ORDERS).parquet(landing)


def land_new_orders(batch: DataFrame, landing: str) -> None:
    """Append the rows of ``batch`` that ``landing`` lacks, one copy of each.

    The landed rows are only read, not shuffled, while the batch is small enough
    to be broadcast.
    """
    spark = batch.sparkSession
    # Makes the folder, so that it can be read before the first rows land.
    spark.createDataFrame([], RAW_ORDERS).write.mode("ignore").parquet(landing)
    landed = landed_orders(spark, landing)
    rows = dedup_raw_orders(batch)
    if not landed.isEmpty():
        rows = staged(rows, "order-batch")
        known = staged(landed.join(rows, _equal_rows(landed, rows), "left_semi"), "landed-again")
        new = rows.join(known, _equal_rows(rows, known), "left_anti")
        new.write.mode("append").parquet(landing)
        release(rows, known)
    else:
        rows.write.mode("append").parquet(landing)


def _equal_rows(a: DataFrame, b: DataFrame) -> Column:
    """Whether two order rows are equal in every column, nulls included."""
    return reduce(and_, (a[c].eqNullSafe(b[c]) for c in RAW_ORDERS.names))


def start_order_intake(
    spark: SparkSession,
    source: str,
    landing: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_glob: str = ORDER_FILES,
) -> StreamingQuery:
    """Append the cleaned intake to the Parquet ``landing`` folder.

    A restart from ``checkpoint`` neither loses nor doubles rows.
    """
    orders = order_stream(spark, source, file_glob, max_files_per_trigger)
    writer = orders.writeStream.foreachBatch(lambda batch, _: land_new_orders(batch, landing))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()

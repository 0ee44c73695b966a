"""Stored tables: full replacement on write, plain scans on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(
    df: DataFrame,
    target: str,
    format: str = "parquet",
    jdbc_options: dict[str, str] | None = None,
    batch_size: int = 500,
    compression: str | None = None,
) -> None:
    """Replace the table at ``target`` with the rows of ``df``.

    ``format='parquet'`` (or any file format) writes a folder; ``'jdbc'``
    writes the table named ``target`` through ``jdbc_options`` (url, user,
    driver, ...) in batches of ``batch_size`` rows.  ``compression`` replaces
    a file format's usual codec.  Either way the old contents are dropped, so
    rerunning a stopped load restores a whole table.
    """
    writer = df.write.mode("overwrite")
    if format == "jdbc":
        options = dict(jdbc_options or {})
        options.setdefault("batchsize", str(batch_size))
        writer.format("jdbc").options(dbtable=target, **options).save()
    else:
        if compression:
            writer = writer.option("compression", compression)
        writer.format(format).save(target)


def read_table(
    spark: SparkSession,
    target: str,
    format: str = "parquet",
    jdbc_options: dict[str, str] | None = None,
) -> DataFrame:
    """Scan a stored table written by :func:`write_table`."""
    if format == "jdbc":
        return spark.read.format("jdbc").options(dbtable=target, **(jdbc_options or {})).load()
    return spark.read.format(format).load(target)

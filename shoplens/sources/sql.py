"""Caller-supplied SQL over named tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_query(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views and run ``sql`` over them.

    ``args`` binds named parameters (``:name`` in the text).  Errors are
    raised, never turned into an empty result.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args) if args else None)

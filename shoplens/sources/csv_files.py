"""Headered CSV files: raw exports in, result files out.

The options keep text byte for byte: quotes are escaped by doubling them,
leading and trailing white space is neither trimmed on write nor on read,
and quoted fields may span lines.  Spark reads only empty fields as null,
so raw reads apply the missing-value tokens afterwards; result reads do not,
because a result may legitimately hold text such as ``N/A``.  In result files
``""`` is an empty text and a field without quotes or text is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplens.operators.cleaning import blank_to_null

_TEXT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headered CSV folder, replacing any earlier one."""
    (
        df.write.mode("overwrite")
        .options(**_TEXT_OPTIONS)
        .option("quoteAll", "false")
        .csv(path)
    )


def read_raw_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read a raw export with every column as text and missing tokens as null.

    Empty lines are skipped; a line of only commas is a row of nulls.  A large
    file is split between tasks only with ``multi_line=False``, for exports
    whose fields hold no line breaks.
    """
    df = spark.read.options(**_TEXT_OPTIONS).option("multiLine", multi_line).schema(schema).csv(path)
    return blank_to_null(df)


def read_result_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a result file back with its declared types (inferred if none)."""
    # No field can equal this null text, so that "" stays an empty text.
    reader = spark.read.options(**_TEXT_OPTIONS).option("nullValue", "\0").option("emptyValue", "")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)

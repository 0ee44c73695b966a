"""Defect injection: corrupt clean tables the way raw exports arrive.

Used to exercise the cleaning at any scale.  Which rows are hit depends only
on the number formed by the digits of the row's id, never on ``rand()``, so
results do not depend on partitioning and can be reproduced anywhere.  All
steps are narrow (no shuffle); repeated rows are added with a union.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per column: (modulus, replacement); the value is replaced when k mod m = 0.
# None as replacement means a blank (null) value.
CUSTOMER_DEFECTS = {
    "phone": (20, None),
    "region": (25, None),
    "tier": (33, "UNKNOWN"),
}
# Order date written as yyyy-MM-dd, MM/dd/yyyy or dd-MM-yyyy for k mod 3 = 0, 1, 2.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MM-yyyy")
BLANK_ROW_EVERY = 241
REPEAT_ROW_EVERY = 401

ORDER_TEXT_COLUMNS = (
    "order_id", "order_date", "customer_id", "product_id", "quantity",
    "unit_price", "discount", "status",
)


def id_number(col: Column | str) -> Column:
    """The number formed by the digits of an id, or null when it has none."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("decimal(38,0)"))


def as_text(df: DataFrame, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Every column as text; dates as ``date_format``."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "date":
            cols.append(F.date_format(field.name, date_format).alias(field.name))
        else:
            cols.append(F.col(field.name).cast("string").alias(field.name))
    return df.select(cols)


def inject_bad_values(
    df: DataFrame, key: str, rules: Mapping[str, tuple[int, str | None]] = CUSTOMER_DEFECTS
) -> DataFrame:
    """Blank or overwrite columns on rows whose id number is a multiple."""
    k = id_number(key)
    out = []
    for c in df.columns:
        if c in rules:
            every, value = rules[c]
            hit = F.pmod(k, F.lit(every)) == 0
            out.append(F.when(hit, F.lit(value).cast("string")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(out)


def inject_date_formats(
    df: DataFrame, key: str, col: str, formats=DATE_FORMATS
) -> DataFrame:
    """Write the date ``col`` as text in format number ``k mod len(formats)``.

    Rows without digits in the id keep the first format; a null date stays null.
    """
    k = id_number(key)
    pick = F.pmod(k, F.lit(len(formats)))
    text = F.date_format(col, formats[0])
    for i, fmt in enumerate(formats[1:], start=1):
        text = F.when(pick == i, F.date_format(col, fmt)).otherwise(text)
    return df.withColumn(col, text)


def inject_bad_rows(
    df: DataFrame,
    key: str,
    blank_every: int = BLANK_ROW_EVERY,
    duplicate_every: int = REPEAT_ROW_EVERY,
) -> DataFrame:
    """Blank whole rows (k mod ``blank_every`` = 0) and repeat others.

    A row is repeated once when k mod ``duplicate_every`` = 0 and it was not
    blanked.  Row order is not kept.
    """
    k = id_number(key)
    blank = F.coalesce(F.pmod(k, F.lit(blank_every)) == 0, F.lit(False))
    repeat = F.coalesce(F.pmod(k, F.lit(duplicate_every)) == 0, F.lit(False)) & ~blank
    once = df.select([F.when(~blank, F.col(c)).alias(c) for c in df.columns])
    again = df.where(repeat)
    return once.unionByName(again)


def orders_as_text(orders: DataFrame) -> DataFrame:
    """Clean orders as raw-export text columns, dates yyyy-MM-dd."""
    return as_text(orders.select(*ORDER_TEXT_COLUMNS))

"""Cleaning of the raw customer, product and order exports.

Each step is a DataFrame-to-DataFrame function, so a job is a chain of
``DataFrame.transform`` calls.  The order of the steps is part of the
meaning: duplicates are found on raw text (after missing-value nulling), the
median fills see every status and rows that are dropped later for a missing
key, and the global price fallback is taken after the per-product fill.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_date_patterns, parse_iso_date
from shoplens.functions.numbers import parse_decimal
from shoplens.functions.rounding import round_revenue
from shoplens.functions.text import strip_unicode, title_case
from shoplens.functions.tokens import MISSING_TOKENS, null_if_missing
from shoplens.operators.ranking import exact_median, weighted_median, weighted_medians
from shoplens.storage import checkpoint, staged

VALID_TIERS = ("Bronze", "Silver", "Gold", "Platinum")
DEFAULT_TIER = "Bronze"
# Fill values for missing customer contact fields.
CUSTOMER_DEFAULTS = {
    "region": "Unknown",
    "phone": "N/A",
    "email": "no-email@unknown.com",
}
PRICE_SENTINEL = -999.0
# Rows that one task compares, in memory, to find exact repeats.
ROWS_PER_TASK = 500_000


# --- generic steps -------------------------------------------------------


def blank_to_null(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Empty strings and missing-value tokens become null in every column."""
    return df.select([null_if_missing(F.col(c), tokens).alias(c) for c in df.columns])


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are null in every column (blank lines of an export)."""
    return df.dropna(how="all")


def drop_duplicate_rows(df: DataFrame, rows: int) -> DataFrame:
    """Keep one copy of rows that are equal in every column (nulls equal).

    ``rows`` is how many there are at most.  The rows are dealt by their values
    before they are compared: exports repeat few rows, so comparing them while a
    file is read would hold all of it in memory and save nothing.  The number of
    tasks grows with the rows, and the memory of one task does not.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, *df.columns).dropDuplicates()


def dedup_raw(raw: DataFrame) -> DataFrame:
    """The first steps of every export with repeats: null tokens, drop blanks, exact dedup."""
    rows = raw.count()  # of a Parquet export: read from the file footers
    return raw.transform(blank_to_null).transform(drop_blank_rows).transform(drop_duplicate_rows, rows)


def coerce_date(df: DataFrame, col: str) -> DataFrame:
    """One-pattern date (``yyyy-M-d``); anything else becomes null."""
    return df.withColumn(col, parse_iso_date(col))


def parse_mixed_dates(df: DataFrame, col: str, patterns=None) -> DataFrame:
    """The first of several date patterns that gives a real day; else null, row kept."""
    if patterns is None:
        return df.withColumn(col, parse_date_patterns(col))
    return df.withColumn(col, parse_date_patterns(col, patterns))


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Text columns to doubles; anything that is not a decimal number is null."""
    cols = list(cols)
    return df.select(
        [parse_decimal(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def normalize_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip Unicode white space at both ends, then title-case."""
    cols = list(cols)
    return df.select(
        [title_case(strip_unicode(F.col(c))).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def enforce_domain(
    df: DataFrame, col: str, valid: Sequence[str] = VALID_TIERS, default: str = DEFAULT_TIER
) -> DataFrame:
    """Values outside ``valid``, and nulls, become ``default``."""
    return df.withColumn(col, F.when(F.col(col).isin(*valid), F.col(col)).otherwise(F.lit(default)))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls column by column with fixed values."""
    return df.fillna(dict(defaults))


def sentinel_to_null(df: DataFrame, col: str, value: float = PRICE_SENTINEL) -> DataFrame:
    """Exactly ``value`` becomes null; other negatives stay."""
    return df.withColumn(col, F.when(F.col(col) != F.lit(value), F.col(col)))


def drop_missing_keys(df: DataFrame, keys: Sequence[str] = ("customer_id", "product_id")) -> DataFrame:
    """Drop rows with a null in any of ``keys``."""
    return df.dropna(how="any", subset=list(keys))


# --- customers -----------------------------------------------------------


def normalize_customer_text(df: DataFrame) -> DataFrame:
    """Tier, channel and gender stripped and title-cased."""
    return normalize_text(df, ("tier", "channel", "gender"))


def clean_customers(raw: DataFrame) -> DataFrame:
    """Typed, deduplicated customers with a valid tier and filled contacts.

    Missing tokens become null, blank rows go, exact repeats keep one copy;
    the signup date is ISO-only; tier, channel and gender are normalized and
    the tier forced into its domain; region, phone and email get defaults.
    Other text stays byte for byte, and a customer id can still repeat when
    its rows differ.
    """
    return (
        dedup_raw(raw)
        .transform(coerce_date, "signup_date")
        .transform(normalize_customer_text)
        .transform(enforce_domain, "tier")
        .transform(fill_defaults, CUSTOMER_DEFAULTS)
        .select(
            "customer_id", "full_name", "email", "phone", "gender", "region",
            "channel", "tier", "signup_date",
        )
    )


# --- products ------------------------------------------------------------


def clean_products(raw: DataFrame) -> DataFrame:
    """Products with a typed price; repeated catalogue rows are kept."""
    return (
        raw.transform(blank_to_null)
        .transform(drop_blank_rows)
        .withColumn("base_price", parse_decimal("base_price"))
        .select("product_id", "product_name", "category", "base_price")
    )


# --- orders --------------------------------------------------------------


def dedup_raw_orders(raw: DataFrame) -> DataFrame:
    """The first three order steps: null tokens, drop blanks, exact dedup."""
    return dedup_raw(raw)


def type_orders(deduped: DataFrame) -> DataFrame:
    """Dates and numbers of deduplicated orders, as far as their text can be read."""
    return deduped.transform(parse_mixed_dates, "order_date").transform(
        coerce_numeric, ("quantity", "unit_price", "discount")
    )


def replace_order_codes(typed: DataFrame) -> DataFrame:
    """The default discount and the price sentinel."""
    return typed.fillna({"discount": 0.0}).transform(sentinel_to_null, "unit_price")


def parse_orders(deduped: DataFrame) -> DataFrame:
    """Dates, numbers, the default discount and the price sentinel."""
    return deduped.transform(type_orders).transform(replace_order_codes)


def group_medians(df: DataFrame, col: str, by: str) -> DataFrame:
    """Per non-null ``by``: exact median of ``col`` and its count of nulls.

    Spark's exact ``median`` keeps a value-to-count map per group, bounded
    by the group's distinct values (a product's prices stay near its list
    price), not by its rows.  A null key gets no median, as an equi-join
    could never find one for it.
    """
    return (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.median(col).alias("group_median"),
            F.count_if(F.col(col).isNull()).alias("missing"),
        )
    )


def _filled_counts(df: DataFrame, col: str, medians: DataFrame) -> DataFrame:
    """(value, count) of ``col`` after the per-group fill; values can repeat.

    The filled column is the non-null values plus, per group, one copy of
    its median for each missing value, so no row-level join is needed.
    """
    known = _value_counts(df, col)
    filled = medians.where(F.col("group_median").isNotNull() & (F.col("missing") > 0)).select(
        F.col("group_median").alias("v"), F.col("missing").alias("n")
    )
    return known.unionByName(filled)


def _value_counts(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull()).select(F.col(col).alias("v"), F.lit(1).cast("long").alias("n"))


def fill_from_groups(
    df: DataFrame, col: str, by: str, medians: DataFrame, fallback: float | None
) -> DataFrame:
    """Fill nulls of ``col`` from ``medians`` by ``by``, then with ``fallback``.

    Only rows with a null are joined to the group table; the others pass
    through, so the large table is never shuffled by the (possibly skewed)
    group key, and the join input is the few rows that need a fill.
    """
    present = df.where(F.col(col).isNotNull())
    missing = df.where(F.col(col).isNull())
    filled = missing.join(medians.select(by, "group_median"), by, "left").withColumn(
        col, F.coalesce(F.col("group_median"), F.lit(fallback).cast("double"))
    )
    return present.unionByName(filled.select(df.columns))


def impute_group_median(df: DataFrame, col: str, by: str) -> DataFrame:
    """Nulls take their group's median, then the median of the filled column."""
    medians = group_medians(df, col, by)
    counts = _filled_counts(df, col, medians).groupBy("v").agg(F.sum("n").alias("n"))
    return fill_from_groups(df, col, by, medians, weighted_median(counts, "v", "n"))


def impute_median_int(df: DataFrame, col: str, fill: float | None = None, known: bool = False) -> DataFrame:
    """Nulls take the column's median; then the column is truncated to int.

    Pass ``known=True`` with ``fill`` when the median is already computed.
    """
    if not known:
        fill = exact_median(df, col)
    value = F.coalesce(F.col(col), F.lit(fill).cast("double"))
    return df.withColumn(col, value.try_cast("int"))


def global_fills(orders: DataFrame, medians: DataFrame) -> tuple[float | None, float | None]:
    """(price fallback, quantity fill): both global medians in one pass."""
    counts = (
        _filled_counts(orders, "unit_price", medians).withColumn("series", F.lit("price"))
        .unionByName(_value_counts(orders, "quantity").withColumn("series", F.lit("quantity")))
        .groupBy("series", "v")
        .agg(F.sum("n").alias("n"))
    )
    found = weighted_medians(counts, "series", "v", "n")
    return found.get("price"), found.get("quantity")


def impute_unit_price(orders: DataFrame) -> DataFrame:
    """Null prices take their product's median, then the filled column's median."""
    return impute_group_median(orders, "unit_price", "product_id")


def impute_quantity(orders: DataFrame) -> DataFrame:
    """Null quantities take the median quantity; then truncate to an integer."""
    return impute_median_int(orders, "quantity")


def derive_revenue(orders: DataFrame) -> DataFrame:
    """Revenue = price * quantity * (1 - discount), to cents, halves to even."""
    x = F.col("unit_price") * F.col("quantity").cast("double") * (F.lit(1.0) - F.col("discount"))
    return orders.withColumn("revenue", round_revenue(x))


def derive_calendar(orders: DataFrame, col: str = "order_date") -> DataFrame:
    """Month (1-12), quarter and year of the order date; null for no date."""
    return (
        orders.withColumn("order_month", F.month(col))
        .withColumn("order_quarter", F.quarter(col))
        .withColumn("order_year", F.year(col))
    )


ORDER_COLUMNS = (
    "order_id", "order_date", "customer_id", "product_id", "quantity",
    "unit_price", "discount", "status", "revenue", "order_month",
    "order_quarter", "order_year",
)


def clean_orders_from_parsed(parsed: DataFrame) -> DataFrame:
    """Imputation, key check and derived columns on parsed orders.

    The products' medians are stored: both global medians and the fill read them.
    """
    medians = staged(group_medians(parsed, "unit_price", "product_id"), "price-medians")
    price_fill, quantity_fill = global_fills(parsed, medians)
    return (
        fill_from_groups(parsed, "unit_price", "product_id", medians, price_fill)
        .transform(impute_median_int, "quantity", quantity_fill, True)
        .transform(drop_missing_keys)
        .transform(derive_revenue)
        .transform(derive_calendar)
        .select(*ORDER_COLUMNS)
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """The orders fact table from the raw export.

    Tokens to null, blank rows dropped, exact repeats kept once; dates from
    four patterns; numbers parsed, discount defaulting to 0; the -999 price
    made null and then filled from medians; quantity filled and truncated;
    rows without customer or product dropped; revenue and calendar fields
    derived.  The deduplicated, parsed stage is checkpointed because the
    median steps and the final plan all read it.
    """
    parsed = checkpoint(parse_orders(dedup_raw_orders(raw)))
    return clean_orders_from_parsed(parsed)


def completed_orders(orders: DataFrame, status: str = "Completed") -> DataFrame:
    """Order lines whose status is exactly ``status`` (case and spaces count)."""
    return orders.where(F.col("status") == F.lit(status))

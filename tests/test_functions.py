"""Column functions: tokens, text, dates, numbers and rounding.

The malformed dates, numbers and labels below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.dates import parse_date_patterns, parse_iso_date
from shoplens.functions.numbers import parse_decimal
from shoplens.functions.rounding import half_up_ratio, money, money_sum, round_revenue
from shoplens.functions.text import strip_unicode, title_case
from shoplens.functions.tokens import null_if_missing


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"x {typ}").select(expr(F.col("x")).alias("y")).first().y


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("in-store", "In-Store"),
        ("IN-STORE", "In-Store"),
        ("o'neil", "O'Neil"),
        (" gold ", "Gold"),
        ("in store", "In Store"),
        ("\tplatinum\n", "Platinum"),
        (" silver　", "Silver"),
        ("BOTH", "Both"),
        ("", ""),
        (None, None),
    ],
)
def test_strip_then_title_case(spark, raw, expected):
    assert _one(spark, lambda c: title_case(strip_unicode(c)), raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("2023-03-05", dt.date(2023, 3, 5)),
        ("2023-3-5", dt.date(2023, 3, 5)),
        ("03/05/2023", dt.date(2023, 3, 5)),
        ("3/5/2023", dt.date(2023, 3, 5)),
        ("05-03-2023", dt.date(2023, 3, 5)),
        ("2023/03/05", dt.date(2023, 3, 5)),
        ("2023-02-30", None),
        ("13/05/2023", None),
        ("05-03-23", None),
        ("2023-03-05 10:00:00", None),
        (" 2023-03-05", None),
        ("NA", None),
        (None, None),
    ],
)
def test_order_date_patterns(spark, raw, expected):
    assert _one(spark, parse_date_patterns, raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("2024-5-14", dt.date(2024, 5, 14)), ("05/14/2024", None), ("2024-02-30", None), ("2024-02-29", dt.date(2024, 2, 29))],
)
def test_signup_dates_iso_only(spark, raw, expected):
    assert _one(spark, parse_iso_date, raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("2.0", 2.0), ("-999.00", -999.0), ("+3", 3.0), (".5", 0.5), ("1e3", 1000.0),
        ("1d", None), ("NaN", None), ("Infinity", None), ("1e400", None), ("-", None),
        ("?", None), ("TBD", None), (" 2", None), (None, None),
    ],
)
def test_parse_decimal(spark, raw, expected):
    assert _one(spark, parse_decimal, raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [("N/A", None), ("", None), ("#N/A N/A", None), (" N/A", " N/A"), ("na", "na"), ("-", "-"), ("x", "x")],
)
def test_missing_tokens_whole_value_case_sensitive(spark, raw, expected):
    assert _one(spark, null_if_missing, raw) == expected


def test_row_revenue_rounds_half_even_on_scaled_double(spark):
    x = 4266.5 * 1 * (1 - 0.05)
    assert _one(spark, round_revenue, x, "double") == 4053.18


@pytest.mark.parametrize(
    "a,b,places,expected",
    [(5, 2, 0, 3.0), (-5, 2, 0, -3.0), (12345, 1000, 2, 0.12), (1, 3, 2, 0.0), (2, 3, 2, 0.01), (7, 2, 1, 0.4)],
)
def test_half_up_ratio(spark, a, b, places, expected):
    df = spark.createDataFrame([(a, b)], "a long, b long")
    assert df.select(half_up_ratio(F.col("a"), F.col("b"), places).alias("y")).first().y == expected


def test_half_up_ratio_large_counts_do_not_round_twice(spark):
    # 2,000,001 rows whose mean is just under a half: must round down.
    b = 2_000_001
    a = (b - 1) // 2
    df = spark.createDataFrame([(a, b)], "a long, b long")
    assert df.select(half_up_ratio(F.col("a"), F.col("b"), 0).alias("y")).first().y == 0.0


def test_row_revenue_matches_rounding_of_the_scaled_double(spark):
    import random

    rng = random.Random(3)
    values = [4266.5 * 0.95, 2.675, 0.125, 0.375, -2.675, 1.005, 0.0, -0.125]
    values += [round(rng.uniform(-1e5, 1e5), rng.randint(2, 6)) * rng.choice([1, 0.95, 0.9, 0.85]) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, x double")
    got = {r.i: r.y for r in df.select("i", round_revenue(F.col("x")).alias("y")).collect()}
    for i, v in enumerate(values):
        assert got[i] == round(v * 100) / 100, v


def test_row_revenue_of_huge_values_does_not_overflow(spark):
    assert _one(spark, round_revenue, 1e22, "double") == 1e22


def test_money_is_summed_exactly_as_whole_cents(spark):
    """Usual amounts need no decimals; larger ones and fractions of a cent still count exactly."""
    amounts = [0.1, 0.2, -7.35, 9_999_999.99, 10_000_000.01, 2.5e9, 0.005, 1e15, float("nan"), None]
    df = spark.createDataFrame([("all", a) for a in amounts] + [("none", None), ("usual", 0.1), ("usual", 0.2)], "k string, a double")
    sums = df.groupBy("k").agg(money_sum("a").alias("quick"), F.sum(money("a")).alias("plain"))
    rows = {r.k: r for r in sums.collect()}
    assert all(r.quick == r.plain for r in rows.values())
    assert rows["none"].quick is None and str(rows["usual"].quick) == "0.30"

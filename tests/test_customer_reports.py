"""Reports on keeping customers and correcting the books equal their SQL, and keep their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import history
from shoplens.plans import customer_sql as sql
from shoplens.plans.reports import monthly_revenue
from tests.compare import assert_same_rows


def test_spells_break_after_the_gap_only(spark):
    days = ["2024-01-01", "2024-03-31", "2024-06-30", "2024-06-30", "2025-04-02", "2025-07-01"]
    rows = [("a", dt.date.fromisoformat(d), 1.5) for d in days] + [("a ", dt.date(2024, 1, 1), None), ("a", None, 1.0)]
    orders = spark.createDataFrame(rows, "customer_id string, order_date date, revenue double")
    got = history.activity_spells(orders, dt.date(2025, 7, 1)).orderBy("customer_id", "spell").collect()
    assert [tuple(r)[1:] for r in got] == [
        (1, dt.date(2024, 1, 1), dt.date(2024, 3, 31), 2, 3.0, None, False),
        (2, dt.date(2024, 6, 30), dt.date(2024, 6, 30), 2, 3.0, 91, False),
        (3, dt.date(2025, 4, 2), dt.date(2025, 4, 2), 1, 1.5, 276, True),
        (1, dt.date(2024, 1, 1), dt.date(2024, 1, 1), 1, None, None, False),
    ]

"""Forecasts beat plain rules on later orders and do not see those orders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.operators import forecasts
from shoplens.plans.data import RetailData

ORDERS = "customer_id string, product_id string, order_date date, quantity int, revenue double"
CHURN_CUT, DEMAND_CUT = dt.date(2025, 4, 2), dt.date(2025, 6, 1)


@pytest.fixture(scope="module")
def completed(spark, mid_dir):
    return RetailData(spark, mid_dir).completed


def _pairs_won(scores: list[float], silent: list[bool]) -> float:
    """Share of (silent, active) pairs in which the silent one scores higher; ties count half."""
    won = below = 0.0
    groups: dict[float, list[int]] = {}
    for score, gone in zip(scores, silent):
        groups.setdefault(score, [0, 0])[gone] += 1
    for score in sorted(groups):
        active, gone = groups[score]
        won += gone * (below + active / 2)
        below += active
    return won / (below * sum(silent))


def test_churn_forecast_ranks_better_than_silence(spark, completed):
    got = forecasts.churn_forecast(completed, CHURN_CUT)
    past = completed.where(F.col("order_date") < F.lit(CHURN_CUT)).groupBy("customer_id").agg(
        F.datediff(F.lit(CHURN_CUT), F.max("order_date")).alias("silence"))
    rows = got.join(past, "customer_id").collect()
    assert len(rows) == past.count() == got.count()
    silent = [r.went_silent for r in rows]
    assert _pairs_won([r.churn_probability for r in rows], silent) >= _pairs_won([r.silence for r in rows], silent) - 0.01
    assert abs(sum(r.churn_probability for r in rows) - sum(silent)) <= 0.1 * len(rows)


def test_demand_forecast_misses_less_than_the_latest_months(spark, completed):
    got = forecasts.demand_forecast(completed, DEMAND_CUT).collect()
    start = DEMAND_CUT - dt.timedelta(days=90)
    recent = completed.where(F.col("order_date").between(F.lit(start), F.lit(DEMAND_CUT - dt.timedelta(days=1))))
    plain = {r.product_id: r.n / 3 for r in recent.groupBy("product_id").agg(F.sum("quantity").alias("n")).collect()}
    sold = sum(r.units_sold for r in got)
    missed = sum(abs(r.units_forecast - r.units_sold) for r in got)
    assert missed <= 0.95 * sum(abs(plain.get(r.product_id, 0) - r.units_sold) for r in got)
    assert abs(sum(r.units_forecast for r in got) - sold) <= 0.2 * sold


@pytest.mark.parametrize("build,cut,value", [
    (forecasts.churn_forecast, CHURN_CUT, "churn_probability"), (forecasts.demand_forecast, DEMAND_CUT, "units_forecast")])
def test_later_orders_do_not_change_a_forecast(spark, completed, build, cut, value):
    key = "customer_id" if value == "churn_probability" else "product_id"
    past = completed.where(F.col("order_date") < F.lit(cut))
    whole = {r[key]: r[value] for r in build(completed, cut).collect()}
    assert {r[key]: r[value] for r in build(past, cut).collect()} == pytest.approx(whole, abs=1e-6)


def test_forecasts_without_a_past_to_learn_from(spark):
    rows = [("a", "p", CHURN_CUT - dt.timedelta(days=5), 3, 1.0), ("b", "p", None, 1, 1.0), ("c", "q", CHURN_CUT, 1, 1.0)]
    orders = spark.createDataFrame(rows, ORDERS)
    assert [tuple(r) for r in forecasts.churn_forecast(orders, CHURN_CUT).collect()] == [("a", 0.5, True)]
    assert [(r.product_id, r.units_sold) for r in forecasts.demand_forecast(orders, CHURN_CUT).collect()] == [("p", 0)]
    assert forecasts.churn_forecast(orders.limit(0), CHURN_CUT).collect() == []
    assert forecasts.demand_forecast(orders.limit(0), CHURN_CUT).collect() == []


def test_identities_follow_shared_contacts(spark):
    from shoplens.operators.identities import customer_identities

    # Made-up customers; the chain C1 - c1 - C2 - C3 is one person.
    customers = spark.createDataFrame(
        [("C1", "x@y.org", "N/A"), ("C1", "other@y.org", "+1 23"), ("c1 ", "no-email@unknown.com", "N/A"), ("C2", " OTHER@Y.org", "(9) 9"),
         ("C3", "z@y.org", "9-9"), ("C4", "no-email@unknown.com", "N/A"), ("C5", "", "N/A"), (None, "x@y.org", "9 9"), ("C4", "", "")],
        "customer_id string, email string, phone string")
    orders = spark.createDataFrame([("C6",), ("c4",), ("C4",), (None,)], "customer_id string")
    got = {r.customer_id: (r.person_id, r.ids) for r in customer_identities(customers, orders).collect()}
    one, two = ("C1", 4), ("C4", 2)
    assert got == {"C1": one, "c1 ": one, "C2": one, "C3": one, "C4": two, "c4": two, "C5": ("C5", 1), "C6": ("C6", 1)}


def test_learning_reads_stored_histories(spark):
    rows = [(f"C{i}", "P", dt.date(2024, 1 + i % 12, 5), 1, 2.0) for i in range(40)]
    chances = forecasts.churn_forecast(spark.createDataFrame(rows, ORDERS), CHURN_CUT)
    assert chances.inputFiles() and all("customer-histories" in file for file in chances.inputFiles())

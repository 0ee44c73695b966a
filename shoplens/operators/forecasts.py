"""Forecasts learned from the orders before a date and tested on those after it."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.history import customer_days
from shoplens.storage import staged


def _histories(completed: DataFrame, cut: dt.date, horizon: int, periods: int) -> DataFrame:
    """Each customer as known at ``cut`` (``ago`` 0) and at the ends of earlier periods.

    ``silent`` tells whether no order followed within ``horizon`` days.
    """
    day = F.col("order_date")

    def known(ago: int) -> Column:
        at = F.lit(cut - dt.timedelta(days=ago * horizon))
        age = F.datediff(at, day)
        past = age > 0
        return F.struct(
            F.lit(ago).alias("ago"),
            F.min(F.when(past, age)).alias("silence"),
            F.max(F.when(past, age)).alias("tenure"),
            F.count_if(past).alias("order_days"),
            F.count_if(past & (age <= 2 * horizon)).alias("recent_days"),
            (F.count_if(~past & (age > -horizon)) == 0).alias("silent"),
        )

    days = customer_days(completed, cut + dt.timedelta(days=horizon))
    rows = days.groupBy("customer_id").agg(F.array(*map(known, range(periods + 1))).alias("known"))
    return rows.select("customer_id", F.inline("known")).where("silence is not null")


def churn_forecast(completed: DataFrame, cut: dt.date, horizon: int = 90, periods: int = 3) -> DataFrame:
    """The chance that a customer orders nothing in the ``horizon`` days from ``cut``
    on, and whether it did.

    A logistic regression learns from what followed the ends of ``periods``
    earlier periods, all of it before ``cut``.  If every customer did the same
    then, or there was none, all get the same chance.
    """
    # Learning reads the histories many times.
    rows = staged(_histories(completed, cut, horizon, periods), "customer-histories")
    log = lambda column: F.log1p(F.col(column).cast("double"))
    features = {
        "log_silence": log("silence"), "years_silent": F.col("silence") / 365.0, "over_a_year": (F.col("silence") > 365).cast("double"),
        "log_tenure": log("tenure"), "log_days": log("order_days"), "log_recent": log("recent_days"),
    }
    vectors = VectorAssembler(inputCols=list(features), outputCol="features")
    rows = rows.select("customer_id", "ago", "silent", F.col("silent").cast("double").alias("label"), *(f.alias(n) for n, f in features.items()))
    past = rows.where("ago > 0")
    seen = {r.silent: r["count"] for r in past.groupBy("silent").count().collect()}
    if len(seen) == 2:
        model = LogisticRegression(regParam=1e-3).fit(vectors.transform(past))
        score = sum((F.col(n) * float(w) for n, w in zip(features, model.coefficients)), F.lit(float(model.intercept)))
        chance = 1 / (1 + F.exp(-score))
    else:
        chance = F.lit((seen.get(True, 0) + 1) / (sum(seen.values()) + 2))
    return rows.where("ago = 0").select("customer_id", chance.alias("churn_probability"), F.col("silent").alias("went_silent"))


#: Days that the lasting share of a product is taken from, and how much of a
#: forecast may follow the latest 90 days instead.
_LASTING, _LATEST = 360, 90
_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def demand_forecast(completed: DataFrame, cut: dt.date, horizon: int = 30, periods: int = 3) -> DataFrame:
    """Units of each product expected in the ``horizon`` days from ``cut`` on, and those sold.

    What the shop sells follows the latest 90 days.  A product's share of that is
    steadier: it is taken from 360 days, or from as many as the product is sold,
    and mixed with its latest share by the weight that would have served best in
    the periods before ``cut``.
    """
    dated = completed.where("order_date is not null and product_id is not null")
    daily = dated.groupBy("product_id", "order_date").agg(F.sum("quantity").alias("units"))

    def known(ago: int) -> Column:
        age = F.datediff(F.lit(cut - dt.timedelta(days=ago * horizon)), "order_date")
        units = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("units"))), F.lit(0))
        days = F.least(F.greatest(F.max(age), F.lit(_LATEST)), F.lit(_LASTING))
        return F.struct(
            F.lit(ago).alias("ago"),
            F.max(age).alias("age"),
            (units(age.between(1, _LATEST)) * horizon / _LATEST).alias("latest"),
            (units(age.between(1, _LASTING)) * horizon / days).alias("lasting"),
            units(age.between(1 - horizon, 0)).alias("sold"),
        )

    rows = daily.groupBy("product_id").agg(F.array(*map(known, range(periods + 1))).alias("known"))
    rows = rows.select("product_id", F.inline("known")).where("age > 0")
    totals = rows.groupBy("ago").agg((F.sum("latest") / F.nullif(F.sum("lasting"), F.lit(0.0))).alias("growth"))
    rows = rows.join(F.broadcast(totals), "ago").withColumn("lasting", F.col("lasting") * F.coalesce("growth", F.lit(1.0)))
    mixed = lambda weight: F.greatest(weight * F.col("latest") + (1 - weight) * F.col("lasting"), F.lit(0.0))
    misses = rows.where("ago > 0").agg(*(F.sum(F.abs(mixed(w) - F.col("sold"))) for w in _WEIGHTS)).first()
    best = min(zip((m or 0.0 for m in misses), _WEIGHTS))[1]
    return rows.where("ago = 0").select("product_id", mixed(best).alias("units_forecast"), F.col("sold").cast("long").alias("units_sold"))

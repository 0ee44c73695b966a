"""Reports on what customers do over time: returning, pausing, leaving.

All start from one row per customer and order day.  That table is made by partial
sums, so an account with a third of all orders has no more rows in it than the
calendar has days, and windows over one customer stay small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.rounding import half_up_ratio, money_sum
from shoplens.storage import staged

#: Days after the first order in which a customer is expected back.
FOLLOW_UP_DAYS = (7, 14, 30)
SPELL_GAP = 90


def customer_days(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer id and order day before ``as_of``: ``orders`` and exact ``revenue``."""
    dated = orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") < F.lit(as_of)))
    return dated.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("revenue").alias("revenue")
    )


def _month(day: Column | str) -> Column:
    return F.trunc(day, "month").cast("date")


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def _percentage(part: str, whole: str) -> Column:
    return half_up_ratio(F.col(part) * 1000, F.col(whole), 1).alias(f"{part}_pct")


def _returns(days: DataFrame) -> DataFrame:
    """Per customer id: ``first_day`` and ``next_day``, the next one with an order."""
    first = F.min("order_date").over(Window.partitionBy("customer_id"))
    marked = days.select("customer_id", "order_date", first.alias("first_day"))
    return marked.groupBy("customer_id", "first_day").agg(
        F.min(F.when(F.col("order_date") > F.col("first_day"), F.col("order_date"))).alias("next_day")
    )


def activity_spells(completed: DataFrame, as_of: dt.date, gap: int = SPELL_GAP) -> DataFrame:
    """Each customer's runs of orders with at most ``gap`` days between order days.

    A spell is open if its last order is at most ``gap`` days before ``as_of``.
    """
    customer = Window.partitionBy("customer_id").orderBy("order_date")
    silence = F.datediff("order_date", F.lag("order_date").over(customer))
    days = customer_days(completed, as_of).withColumn("silence", silence)
    starts = F.when(F.col("silence").isNull() | (F.col("silence") > gap), 1).otherwise(0)
    spells = days.withColumn("spell", F.sum(starts).over(customer).cast("int"))
    return spells.groupBy("customer_id", "spell").agg(
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.sum("orders").alias("orders"),
        F.round(F.sum("revenue"), 2).cast("double").alias("revenue"),
        F.min_by("silence", "order_date").alias("silent_days_before"),
    ).withColumn("is_open", F.datediff(F.lit(as_of), "last_date") <= gap)


def repeat_order_timing(completed: DataFrame, as_of: dt.date, days: Sequence[int] = FOLLOW_UP_DAYS) -> DataFrame:
    """How many customers of each first month order again within each number of days.

    More orders on the first day are no return.  Customers whose longest period
    is not over at ``as_of`` are left out.
    """
    customers = _returns(customer_days(completed, as_of)).where(
        F.datediff(F.lit(as_of), "first_day") > max(days)
    )
    wait = F.datediff("next_day", "first_day")
    counts = customers.groupBy(_month("first_day").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.array(*(F.struct(F.lit(d).alias("days"), F.count_if(wait <= d).alias("returned")) for d in days)).alias("periods"),
    )
    return counts.select("cohort_month", "customers", F.inline("periods")).select(
        "cohort_month", "days", "customers", "returned", _percentage("returned", "customers")
    )


def customer_lifetime_value(completed: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Spend per customer month by first month and tier, ranked within each tier.

    A customer with several tiers counts in full under each, one without a
    customer row under none.
    """
    spend = customer_days(completed, as_of).groupBy("customer_id").agg(
        _month(F.min("order_date")).alias("cohort_month"), F.sum("revenue").alias("revenue")
    )
    last_day = F.lit(as_of - dt.timedelta(days=1))
    months = _month_number(last_day) - _month_number(F.col("cohort_month")) + 1
    tiers = customers.select("customer_id", "tier").distinct()
    value = half_up_ratio(F.sum("revenue") * 100, F.sum(months), 2)
    best = Window.partitionBy("tier").orderBy(F.desc_nulls_last("value_per_month"), "cohort_month")
    return (
        spend.join(tiers, "customer_id")
        .groupBy("cohort_month", "tier")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum(months).cast("long").alias("customer_months"),
            F.round(F.sum("revenue"), 2).cast("double").alias("revenue"),
            value.alias("value_per_month"),
        )
        .withColumn("value_rank", F.row_number().over(best).cast("int"))
    )


def customer_flow_by_channel(completed: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """New, kept, regained and lost customers per sales channel and month.

    A customer with rows in several channels counts in each.
    """
    months = customer_days(completed, as_of).select("customer_id", _month("order_date").alias("month")).distinct()
    customer = Window.partitionBy("customer_id").orderBy("month")
    after = F.add_months("month", 1)
    steps = months.select(
        "customer_id", "month",
        F.lag("month").over(customer).alias("before"),
        (F.lead("month").over(customer).eqNullSafe(after)).alias("stays"),
    )
    kept = F.add_months("before", 1).eqNullSafe(F.col("month"))
    new = F.col("before").isNull()
    flag = lambda condition, name: condition.cast("long").alias(name)
    here = steps.select(
        "customer_id", "month", F.lit(1).cast("long").alias("active"), flag(new, "new"), flag(kept, "kept"),
        flag(~new & ~kept, "regained"), F.lit(0).cast("long").alias("lost"),
    )
    none = [F.lit(0).cast("long") for _ in range(4)]
    gone = steps.where(~F.col("stays") & (after < F.lit(as_of))).select("customer_id", after, *none, F.lit(1).cast("long"))
    channels = customers.select("customer_id", "channel").distinct()
    return here.unionAll(gone).join(channels, "customer_id").groupBy("channel", "month").agg(
        *(F.sum(c).alias(c) for c in ("active", "new", "kept", "regained", "lost"))
    )


def first_order_drivers(
    orders: DataFrame, customers: DataFrame, products: DataFrame, as_of: dt.date, window: int = 90
) -> DataFrame:
    """How many customers come back within ``window`` days, by traits of the
    customer and of the orders on the first day.

    A customer counts once under each value it has; nulls are no value.
    """
    dated = orders.where(F.col("customer_id").isNotNull() & (F.col("order_date") < F.lit(as_of)))
    firsts = _returns(customer_days(orders, as_of)).where(F.datediff(F.lit(as_of), "first_day") > window)
    came_back = F.coalesce(F.datediff("next_day", "first_day") <= window, F.lit(False))
    # Stored, since each trait reads them: few orders are on a first day.
    firsts = staged(firsts.select("customer_id", "first_day", came_back.alias("back")), "first-days")
    kinds = dated.select(
        "customer_id", F.col("order_date").alias("first_day"), "product_id", "status",
        F.when(F.col("discount") > 0, "yes").otherwise("no").alias("discount"),
    )
    on_first_day = staged(firsts.join(kinds, ["customer_id", "first_day"]).drop("first_day"), "first-day-orders")
    traits = lambda df, pairs: df.select(
        "customer_id", "back", F.inline(F.array(*(F.struct(F.lit(t).alias("trait"), v.alias("value")) for t, v in pairs)))
    )
    categories = products.select("product_id", "category").distinct()
    held = customers.select("customer_id", "tier", "region", "channel").distinct()
    rows = (
        traits(firsts, [("all", F.lit("all"))])
        .unionAll(traits(on_first_day, [(c, F.col(c)) for c in ("status", "discount")]))
        .unionAll(traits(on_first_day.join(categories, "product_id"), [("category", F.col("category"))]))
        .unionAll(traits(firsts.join(held, "customer_id"), [(c, F.col(c)) for c in ("tier", "region", "channel")]))
    )
    counts = rows.where("value is not null").distinct().groupBy("trait", "value").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("back").alias("came_back")
    )
    return counts.select("*", _percentage("came_back", "customers"))

"""RFM (recency, frequency, monetary) scoring and segments.

By default the scores run in the inverted direction the segment reports
have always used: buckets are numbered along recency ascending and
frequency and spend descending, so the most recent, most frequent and
biggest spenders get 1, while the segment ladder treats 4 and 5 as best.
The "Champions" are therefore the weakest customers.  Pass
``direction="conventional"`` for ``6 - score``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.rounding import MONEY, half_up_ratio
from shoplens.operators.joins import customer_row_totals
from shoplens.operators.ranking import add_ntiles

# First matching rule names the segment: (name, r range, f range, m range),
# each range an inclusive (low, high) pair of scores.
SEGMENT_RULES = (
    ("Champions", (4, 5), (4, 5), (4, 5)),
    ("Loyal Customers", (3, 5), (3, 5), (3, 5)),
    ("Potential Loyalists", (3, 5), (1, 2), (1, 5)),
    ("At Risk", (1, 2), (3, 5), (3, 5)),
    ("Cant Lose Them", (1, 2), (4, 5), (1, 5)),
    ("Lost", (1, 1), (1, 1), (1, 5)),
)
DEFAULT_SEGMENT = "Needs Attention"

RFM_BASE_COLUMNS = (
    "customer_id", "full_name", "tier", "region", "channel", "email",
    "recency_days", "frequency", "monetary",
)
RFM_FULL_COLUMNS = RFM_BASE_COLUMNS + (
    "r_score", "f_score", "m_score", "rfm_code", "rfm_avg", "rfm_segment",
)
# Tie-breakers after the metric, making every score order total.
TIE_BREAK = ("customer_id", "email", "full_name", "tier", "region", "channel")


def rfm_base(
    completed: DataFrame, customers: DataFrame, as_of: dt.date, totals: DataFrame | None = None
) -> DataFrame:
    """Recency (days from the last order to ``as_of``), frequency and spend.

    One row per distinct customer row among completed orders with a known
    customer; ``as_of`` is an argument, never the clock.  ``totals`` are the
    ``customer_row_totals`` of both tables, if a job has them already.
    """
    totals = totals or customer_row_totals(completed, customers)
    return totals.select(
        "customer_id", "full_name", "tier", "region", "channel", "email",
        F.datediff(F.lit(as_of), F.col("last_order_date")).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.round(F.col("spent"), 2).cast("double").alias("monetary"),
    )


def _ties() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in TIE_BREAK]


def rfm_scores(base: DataFrame, buckets: int = 5, direction: str = "inverted") -> DataFrame:
    """Add ``r_score``, ``f_score`` and ``m_score`` as equal-count buckets.

    Each is an exact global NTILE over all rows (see
    :mod:`shoplens.operators.ranking`).  Whole rows are sorted once, by the
    tie-breakers; the metrics are ranked with that position alone.
    """
    low, high = F.lit(float("-inf")), F.lit(float("inf"))
    falling = lambda metric: F.coalesce(F.lit(0.0) - F.col(metric), low)
    metrics = {
        "r_score": F.coalesce(F.col("recency_days").cast("double"), high),
        "f_score": falling("frequency"),
        "m_score": falling("monetary"),
    }
    scored = add_ntiles(base, metrics, _ties(), buckets)
    if direction == "conventional":
        for c in ("r_score", "f_score", "m_score"):
            scored = scored.withColumn(c, (F.lit(buckets + 1) - F.col(c)).cast("int"))
    elif direction != "inverted":
        raise ValueError(f"unknown direction {direction!r}")
    return scored


def segment_of(r: Column, f: Column, m: Column, rules=SEGMENT_RULES, default=DEFAULT_SEGMENT) -> Column:
    """The first rule whose three score ranges hold (r, f, m)."""
    expr = None
    for name, (rl, rh), (fl, fh), (ml, mh) in rules:
        cond = r.between(rl, rh) & f.between(fl, fh) & m.between(ml, mh)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))


def rfm_classify(scored: DataFrame) -> DataFrame:
    """Add ``rfm_code`` ('152'), ``rfm_avg`` (2 places) and ``rfm_segment``."""
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return (
        scored.withColumn("rfm_code", F.concat(r.cast("string"), f.cast("string"), m.cast("string")))
        .withColumn("rfm_avg", half_up_ratio((r + f + m) * 100, F.lit(3), 2))
        .withColumn("rfm_segment", segment_of(r, f, m))
    )


def rfm_full(
    completed: DataFrame, customers: DataFrame, as_of: dt.date, totals: DataFrame | None = None
) -> DataFrame:
    """Base metrics, scores, code, average and segment per customer row."""
    return rfm_classify(rfm_scores(rfm_base(completed, customers, as_of, totals))).select(*RFM_FULL_COLUMNS)


def segments_as_of(completed: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Each customer row's segment scored on the orders dated before ``as_of``."""
    dated = completed.where(F.col("order_date") < F.lit(as_of))
    return rfm_full(dated, customers, as_of).select(*TIE_BREAK, "rfm_segment")


def segment_transitions(
    completed: DataFrame, customers: DataFrame, before: dt.date, after: dt.date
) -> DataFrame:
    """Customers moving from each segment at ``before`` to each at ``after``.

    Both dates score only the orders dated before them, over everyone
    present then.  A null ``from_segment`` is a customer new since
    ``before``.  The two segment tables are stacked and grouped on the
    customer-row key (nulls group together), so no outer join is needed.
    """
    was = segments_as_of(completed, customers, before).select(
        *TIE_BREAK, F.col("rfm_segment").alias("from_segment"), F.lit(None).cast("string").alias("to_segment")
    )
    now = segments_as_of(completed, customers, after).select(
        *TIE_BREAK, F.lit(None).cast("string").alias("from_segment"), F.col("rfm_segment").alias("to_segment")
    )
    per_customer = was.unionByName(now).groupBy(*TIE_BREAK).agg(
        F.max("from_segment").alias("from_segment"), F.max("to_segment").alias("to_segment")
    )
    return per_customer.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def rfm_summary(full: DataFrame) -> DataFrame:
    """Per segment: customers and rounded means of recency, frequency, spend."""
    return full.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        half_up_ratio(F.sum("recency_days"), F.count("recency_days"), 0).alias("avg_recency_days"),
        half_up_ratio(F.sum("frequency") * 10, F.count("frequency"), 1).alias("avg_frequency"),
        half_up_ratio(F.sum(F.col("monetary").cast(MONEY) * 100), F.count("monetary"), 2).alias("avg_monetary"),
        F.round(F.sum(F.col("monetary").cast("decimal(38,2)")), 2).cast("double").alias("total_revenue"),
    )


def rfm_segment_profile(full: DataFrame) -> DataFrame:
    """Per segment, unrounded: customers, mean recency, frequency, spend, revenue."""
    return full.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("recency_days").alias("avg_recency"),
        F.avg("frequency").alias("avg_frequency"),
        (F.sum(F.col("monetary").cast("decimal(38,2)")).cast("double") / F.count("monetary")).alias("avg_monetary"),
        F.sum(F.col("monetary").cast("decimal(38,2)")).cast("double").alias("total_revenue"),
    )


def filter_segments(full: DataFrame, segments) -> DataFrame:
    """Rows of chosen segments, scored over everyone; an empty choice keeps none."""
    segments = list(segments)
    if not segments:
        return full.where(F.lit(False))
    return full.where(F.col("rfm_segment").isin(*segments))

"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.storage import release, staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of linked nodes.

    ``links`` has columns ``a`` and ``b``.  Rounds of two steps hang every
    node's neighbours on the smallest of them: first the larger neighbours,
    then the smaller ones.  The links turn into stars around the smallest
    nodes, in a number of rounds that grows with the logarithm of the longest
    chain.  Nodes are compared, never gathered, so hubs are harmless.
    """
    ordered = lambda df: (
        df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    edges, before = staged(ordered(links), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionAll(
                edges.select("b", "b").distinct().toDF("node", "component")
            )
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("u")).agg(F.least(F.min("b"), F.min("a")).alias("least"))
        large = both.join(least, F.col("a") == F.col("u")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = staged(ordered(large), "links")
        least = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("least"))
        small = large.join(least, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        done, edges = (edges, large), staged(ordered(small.unionAll(least.toDF("a", "b"))), "links")
        release(*done)

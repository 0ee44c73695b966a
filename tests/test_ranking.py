"""Distributed global ranking, NTILE and medians against brute force."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import add_global_position, add_ntile, add_ntiles, weighted_medians


@pytest.mark.parametrize("n", [1, 3, 5, 7, 26, 326, 1003])
def test_ntile_equals_builtin_over_all_rows(spark, n):
    rng = random.Random(n)
    rows = [(i, rng.randint(0, 9)) for i in range(n)]  # many ties in the metric
    df = spark.createDataFrame(rows, "id long, metric int")
    order = [F.col("metric").desc(), F.col("id")]
    ours = add_ntile(df, order, 5, "bucket", num_partitions=4)
    builtin = df.withColumn("expected", F.ntile(5).over(Window.orderBy(*order)))
    joined = ours.join(builtin, "id").where(F.col("bucket") != F.col("expected"))
    assert joined.count() == 0
    assert ours.count() == n


@pytest.mark.parametrize("n", [0, 1, 4, 7, 503])
def test_ntiles_of_several_metrics_equal_the_builtin(spark, n):
    rng = random.Random(n)
    rows = [(i, float(rng.randint(0, 3)), rng.choice([float("-inf"), -0.0, 0.0, 2.5])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    ours = add_ntiles(df, {"a5": F.col("a"), "b5": F.col("b")}, [F.col("id").desc()], 5)
    for metric in ("a", "b"):
        order = Window.orderBy(metric, F.col("id").desc())
        builtin = df.select("id", F.ntile(5).over(order).alias("expected"))
        assert ours.join(builtin, "id").where(F.col(f"{metric}5") == F.col("expected")).count() == n


def test_positions_are_consecutive_with_more_partitions_than_rows(spark):
    df = spark.createDataFrame([(i,) for i in range(5)], "id long")
    got = sorted(r._before for r in add_global_position(df, [F.col("id")], num_partitions=16).collect())
    assert got == [0, 1, 2, 3, 4]


def test_weighted_positions_sum_weights_before(spark):
    rows = [(v, w) for v, w in [(3.0, 2), (1.0, 5), (2.0, 1), (10.0, 4)]]
    df = spark.createDataFrame(rows, "v double, w long")
    got = {r.v: r._before for r in add_global_position(df, [F.col("v")], weight=F.col("w"), num_partitions=3).collect()}
    assert got == {1.0: 0, 2.0: 5, 3.0: 6, 10.0: 8}


def test_weighted_medians_match_statistics_median(spark):
    rng = random.Random(7)
    series = {
        "odd": [rng.choice([1.5, 2.0, 2.25, 9.0]) for _ in range(101)],
        "even": [round(rng.uniform(-50, 50), 2) for _ in range(200)],
        "one": [4.0],
        "pair": [1.0, 2.0],
    }
    rows = []
    for name, values in series.items():
        counts = {}
        for v in values:
            counts[v] = counts.get(v, 0) + 1
        rows.extend((name, v, n) for v, n in counts.items())
    df = spark.createDataFrame(rows, "s string, v double, n long")
    got = weighted_medians(df, "s", "v", "n")
    for name, values in series.items():
        assert got[name] == pytest.approx(statistics.median(values), abs=1e-12), name

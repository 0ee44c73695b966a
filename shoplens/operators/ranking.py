"""Exact global positions, equal-count buckets and medians, fully distributed.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  Instead, rows are range-partitioned on the ordering, each partition's
weight total is computed (one small row per partition), and a row's global
position is its partition's offset plus its position inside the partition.
The range-partitioned frame is checkpointed first: range bounds are sampled,
so two evaluations could otherwise cut the data differently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.storage import checkpoint, staged

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in 33 bits


def _as_table(rows: DataFrame) -> DataFrame:
    """Rows in a columnar table: a fraction of a checkpoint's size, and read by column."""
    return staged(rows, "ranked-rows")


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def add_global_position(
    df: DataFrame,
    order: Sequence[Column],
    weight: Column | None = None,
    position_col: str = "_before",
    num_partitions: int | None = None,
    materialize_input: bool = True,
    keep: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Add ``position_col`` (total weight of all rows before this one) and
    ``_total`` (the weight of all rows).

    ``order`` must be a total order (end it with a unique key).  With no
    ``weight`` every row weighs 1 and the position is the 0-based row number.
    The partition offsets form a table of one row per range partition, the
    only data that is broadcast.

    The input is checkpointed first (unless ``materialize_input`` is false
    because it already is cheap to read), so that sampling the range bounds
    and partitioning by them do not each recompute it.  ``keep`` materializes
    rows.
    """
    n = num_partitions or _partitions(df)
    if materialize_input:
        df = keep(df)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    if weight is None:
        placed = keep(ranged.withColumn("_rid", F.monotonically_increasing_id()))
        placed = (
            placed.withColumn("_pid", F.shiftright("_rid", _ROW_BITS))
            .withColumn("_in_part", F.col("_rid").bitwiseAND((1 << _ROW_BITS) - 1))
            .withColumn("_w", F.lit(1).cast("long"))
        )
    else:
        placed = keep(
            ranged.withColumn("_w", weight.cast("long")).withColumn(
                "_pid", F.spark_partition_id()
            )
        )
        inside = (
            Window.partitionBy("_pid")
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        placed = placed.withColumn(
            "_in_part", F.coalesce(F.sum("_w").over(inside), F.lit(0).cast("long"))
        )
    totals = placed.groupBy("_pid").agg(F.sum("_w").alias("_part_total"))
    offsets = totals.select(
        "_pid",
        F.coalesce(
            F.sum("_part_total").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0).cast("long"),
        ).alias("_offset"),
        F.sum("_part_total").over(Window.partitionBy()).alias("_total"),
    )
    return (
        placed.join(F.broadcast(offsets), "_pid")
        .withColumn(position_col, F.col("_offset") + F.col("_in_part"))
        .drop("_rid", "_pid", "_in_part", "_w", "_offset")
    )


def ntile_from_position(position: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..``buckets`` of a 0-based position among ``total`` rows.

    The first ``total mod buckets`` buckets hold one row more than the rest,
    which is what SQL ``NTILE`` does.
    """
    q = F.floor(total / buckets).cast("long")
    r = total - q * buckets
    big = r * (q + 1)
    return (
        F.when(position < big, F.floor(position / (q + 1)) + 1)
        .otherwise(r + F.floor((position - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def add_ntile(
    df: DataFrame,
    order: Sequence[Column],
    buckets: int,
    out_col: str,
    num_partitions: int | None = None,
    materialize_input: bool = True,
) -> DataFrame:
    """Equal-count buckets along a total order, like ``NTILE`` over all rows."""
    positioned = add_global_position(
        df, order, num_partitions=num_partitions, materialize_input=materialize_input, keep=_as_table
    )
    return positioned.withColumn(
        out_col, ntile_from_position(F.col("_before"), F.col("_total"), buckets)
    ).drop("_before", "_total")


def add_ntiles(df: DataFrame, metrics: Mapping[str, Column], ties: Sequence[Column], buckets: int) -> DataFrame:
    """Equal-count buckets along several ascending metrics, one column for each.

    ``metrics`` gives a double, never null, for each new column; equal ones are
    ordered by ``ties``.  The rows that begin a bucket are found in a table of
    the metrics and each row's position in ``ties``.  They are a handful, so that
    every row is then put into its buckets where it is.
    """
    placed = add_global_position(df, ties, position_col="_tie", keep=_as_table).drop("_total")
    values = [F.struct(F.lit(i).alias("series"), value.alias("value")) for i, value in enumerate(metrics.values())]
    ranked = add_global_position(
        placed.select("_tie", F.inline(F.array(*values))), [F.col("series"), F.col("value"), F.col("_tie")],
        materialize_input=False, keep=_as_table,
    )
    rows = (F.col("_total") / len(values)).cast("long")
    position = F.col("_before") - F.col("series") * rows
    begins = (position == 0) | (
        ntile_from_position(position, rows, buckets) != ntile_from_position(position - 1, rows, buckets)
    )
    starts = ranked.where(begins).select("series", "value", "_tie").collect()
    for i, (name, value) in enumerate(metrics.items()):
        reached = [
            ((value > s.value) | ((value == s.value) & (F.col("_tie") >= s._tie))).cast("int")
            for s in starts if s.series == i
        ]
        placed = placed.withColumn(name, sum(reached, F.lit(0)))
    return placed.drop("_tie")


def weighted_medians(counts: DataFrame, series_col: str, value_col: str, weight_col: str) -> dict:
    """Exact median per series of multisets given as (series, value, count) rows.

    For an even count the median is the mean of the two middle values.  The
    rows are positioned along (series, value) by the distributed ranking, and
    only the middle rows come back.
    """
    rows = checkpoint(
        counts.where(F.col(value_col).isNotNull() & (F.col(weight_col) > 0)).select(
            F.col(series_col).alias("s"), F.col(value_col).cast("double").alias("v"),
            F.col(weight_col).cast("long").alias("n"),
        )
    )
    return _distributed_medians(rows)


def _distributed_medians(rows: DataFrame) -> dict:
    """Middle values by positioning every row along (series, value)."""
    positioned = add_global_position(
        rows, [F.col("s"), F.col("v")], weight=F.col("n"), materialize_input=False
    )
    totals = rows.groupBy("s").agg(F.sum("n").alias("_s_total"))
    starts = totals.select(
        "s", "_s_total",
        F.coalesce(
            F.sum("_s_total").over(Window.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long"),
        ).alias("_s_start"),
    )
    local = F.col("_before") - F.col("_s_start")
    lo_rank = F.floor((F.col("_s_total") - 1) / 2)
    hi_rank = F.floor(F.col("_s_total") / 2)
    covers_lo = (local <= lo_rank) & (lo_rank < local + F.col("n"))
    covers_hi = (local <= hi_rank) & (hi_rank < local + F.col("n"))
    middle = (
        positioned.join(F.broadcast(starts), "s")
        .where(covers_lo | covers_hi)
        .select("s", "v", covers_lo.alias("has_lo"), covers_hi.alias("has_hi"))
        .collect()
    )
    out = {}
    for s in {r.s for r in middle}:
        lo = next(r.v for r in middle if r.s == s and r.has_lo)
        hi = next(r.v for r in middle if r.s == s and r.has_hi)
        out[s] = lo if lo == hi else (lo + hi) / 2.0
    return out


def weighted_median(counts: DataFrame, value_col: str, weight_col: str) -> float | None:
    """Exact median of one multiset given as (value, count) rows."""
    tagged = counts.withColumn("_series", F.lit(0))
    return weighted_medians(tagged, "_series", value_col, weight_col).get(0)


def exact_median(values: DataFrame, value_col: str) -> float | None:
    """Exact median of the non-null ``value_col`` (middle value or mean of two).

    Values are counted per distinct value first, a distributed aggregate with
    a map-side step, so the positioning runs over distinct values only.
    """
    counts = (
        values.where(F.col(value_col).isNotNull())
        .groupBy(value_col)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    return weighted_median(counts, value_col, "_cnt")

"""Mixing document sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the
source's target words over its words.  Going through the source from its
shortest to its longest document, these expectations are summed up from one
random offset, and a document is emitted once for each whole number that the
sum crosses.  As sizes rise along the way, the words taken miss the target by
at most about two of the longest documents.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.columns import carries_columns
from shoplens.storage import staged

#: White space beside the blank itself.
_SPACES = "\t\n\v\f\r"
#: Groups of equally long documents are numbered in so many parts.
_PARTS = 1024


def word_count(text: str):
    """Number of words separated by ASCII white space; 0 for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), _SPACES, " " * len(_SPACES))
    return F.size(F.array_remove(F.split(plain, " "), "")).cast("long")


def target_words(
    sizes: Mapping[str | None, int], weights: Sequence[float], share: float, most: float
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, get ``weights`` in turn and split
    ``share`` times all words by them.  No target exceeds ``most`` times its
    source; what is cut off goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: float(weights[i % len(weights)]) for i, s in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), set(order), {}
    while open_:
        total = sum(weight[s] for s in order if s in open_)
        full = [s for s in order if s in open_ and left * weight[s] > most * sizes[s] * total]
        if not full:
            return targets | {s: left * weight[s] / total if total else 0.0 for s in open_}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
            open_.remove(s)
    return targets


@carries_columns("doc_id", "source", "text")
def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with the number of ``copies`` that the mix takes of each.

    Also adds ``size`` (words), ``source_size``, ``target`` (of the source) and
    ``taken`` (words, repeats counted), replacing columns of these names.  A
    null source is a source of its own; a null or empty text has size 0 and
    may be copied without effect.  Reruns on the same rows agree: ties are
    broken by ``doc_id`` and text.  The driver holds one number per source.
    """
    kept = docs.columns
    key = F.xxhash64("doc_id", "text")
    sized = docs.withColumn("size", word_count("text")).withColumn("_key", key)
    return _numbered(sized, weights, share, most, seed).select(
        *kept, "size", "source_size", "target", "copies", "taken"
    )


@carries_columns("doc_id", "source", "text")
def copies_in_mix(docs: DataFrame) -> DataFrame:
    """A row of ``docs`` for each copy that the mix takes, numbered by ``copy``."""
    copies = F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies")))
    return mix_sources(docs).select(*docs.columns, copies.alias("copy"))


def _numbered(sized, weights, share, most, seed) -> DataFrame:
    spark = sized.sparkSession
    part = F.pmod("_key", F.lit(_PARTS))
    cells = staged(sized.groupBy("source", "size", part.alias("_part")).agg(F.count("*").alias("n")), "mix-cells")

    sizes = {r[0]: r[1] for r in cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n"))).collect()}
    targets = target_words(sizes, weights, share, most)
    rows = [
        (s, sizes[s], float(targets[s]), random.Random(f"{seed}:{s}").random()) for s in sizes
    ]
    plan = spark.createDataFrame(rows, "source string, source_size long, target double, offset double")

    # Documents before each cell: those of shorter sizes, then of earlier parts.
    shorter = (
        cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
        .withColumn("_shorter", F.sum("n").over(Window.partitionBy("source").orderBy("size")) - F.col("n"))
        .drop("n")
    )
    earlier = F.sum("n").over(Window.partitionBy("source", "size").orderBy("_part")) - F.col("n")
    cells = (
        cells.withColumn("_earlier", earlier)
        .join(shorter.withColumnsRenamed({"source": "s", "size": "z"}), F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
        .select("source", "size", "_part", (F.col("_earlier") + F.col("_shorter")).alias("_before"))
        .join(F.broadcast(plan.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s")))
        .drop("s")
        .withColumnsRenamed({"source": "s", "size": "z", "_part": "p"})
    )
    inside = Window.partitionBy("source", "size", "_part").orderBy("_key", "doc_id")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    reached = lambda n: F.floor(F.col("offset") + rate * n)
    position = F.col("_before") + F.col("_place")
    return (
        sized.withColumn("_part", part)
        .withColumn("_place", F.row_number().over(inside))
        .join(cells, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("_part") == F.col("p")))
        .withColumn("copies", (reached(position) - reached(position - 1)).cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")

"""Benchmark passages in training texts.

The benchmark's word windows form a hash table that is broadcast in blocks of
bounded size, keyed by the longest word of each window.  Every word of every
text is looked up in it, and the window around a hit is checked word by word.
Everything runs on Spark's own functions.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.columns import carries_columns

#: ASCII characters that are neither letters nor digits; they separate words.
GAPS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
WINDOW = 13
#: Distinct benchmark windows that are broadcast at once.
BLOCK_ROWS = 500_000


def _words(text: str) -> Column:
    """Words in lower case; only A-Z is folded.  None for null."""
    plain = F.translate(
        F.coalesce(text, F.lit("")),
        string.ascii_uppercase + GAPS,
        string.ascii_lowercase + " " * len(GAPS),
    )
    return F.array_remove(F.split(plain, " "), "")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows, with their longest word, the number of words before it
    and the items that hold the window.

    An item of fewer than 13 words is one window; one without words has none.
    """
    items = benchmark.select("item_id", _words("text").alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    start = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    sizes = F.transform("window", lambda w, i: F.struct(F.length(w).alias("size"), (-i).alias("at")))
    return (
        items.select("item_id", "words", length.alias("length"), start.alias("start"))
        .select("item_id", F.slice("words", F.col("start"), F.col("length")).alias("window"))
        .groupBy("window")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .withColumn("before", -F.array_max(sizes)["at"])
        .withColumn("word", F.get("window", "before"))
    )


def _hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Start, length and items of each benchmark window found in a text."""
    blocks = max(1, -(-windows.count() // BLOCK_ROWS))
    words = (
        docs.select("doc_id", F.xxhash64("text").alias("version"), _words("text").alias("words"))
        .select("*", F.posexplode("words").alias("at", "word"))
    )
    start, length = F.col("at") - F.col("before"), F.size("window")
    same = F.when(start >= 0, F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window"))
    found = (
        words.join(F.broadcast(windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)), "word")
        .where(same)
        .select("doc_id", "version", start.alias("start"), length.alias("length"), "items")
        for block in range(blocks)
    )
    return reduce(DataFrame.unionAll, found)


@carries_columns("doc_id", "text")
def mark_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside benchmark windows),
    ``items`` (sorted ids of the items found) and ``contaminated``.

    A text is contaminated if at least a twentieth of its words are hit.  Null
    and empty texts have no words and are clean; an item without id counts as
    a hit but is not listed.  Columns of these names are replaced.
    """
    def cover(state: Column, hit: Column) -> Column:
        end = hit["start"] + hit["length"]
        fresh = F.greatest(end - F.greatest(hit["start"], state["reach"]), F.lit(0))
        return F.struct(
            (state["n"] + fresh).alias("n"), F.greatest(state["reach"], end).alias("reach")
        )

    begin = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    hits = (
        _hits(docs, benchmark_windows(benchmark))
        .groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version"))
        .agg(F.collect_set(F.struct("start", "length")).alias("runs"), F.collect_set("items").alias("items"))
        .select(
            "_id",
            "_version",
            F.aggregate(F.sort_array("runs"), begin, cover, lambda s: s["n"]).cast("long").alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )
    counted = docs.withColumn(
        "n_words", F.size(_words("text")).cast("long")
    ).withColumn("_text", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_version"))
    return (
        counted.join(hits, same, "left")
        .drop("_id", "_version", "_text")
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
        .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document, and which benchmark items, are shared."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )

"""Texts that share most of their word shingles, found by an exact set join.

Each text is a set of hashed shingles; equal sets are joined as one.  Shingles
are ordered from rare to frequent.  Two similar sets share one of their first
shingles, so only those enter the index lists, with their positions; entries
whose position or set size rules out enough common shingles are skipped.

Most similar sets belong to a group around one of them.  So each set is first
compared with one leader, the foremost set of most of its lists.  That answer
stands for the comparisons with all sets already linked to the leader: the
lists are then searched only for pairs that no link connects yet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.components import connected_components
from shoplens.llm.columns import carries_columns
from shoplens.llm.count_filter import build_filter
from shoplens.storage import release, staged
from shoplens.llm.words import Words, mix, read_words, window_hashes

#: Counters by which shingles are ordered; they only set the speed.
CELLS = 1 << 21


def _shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle; a text of fewer words is one shingle."""
    rows, starts = words.windows(length)
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    starts = np.concatenate([starts, words.first[short]])
    ends = np.concatenate([starts[: len(rows)] + length, words.first[short + 1]])
    return np.concatenate([rows, short]), window_hashes(words.hashes, starts, ends)


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(CELLS - 1)).astype(np.int64)


def shingle_ranks(texts: DataFrame, length: int) -> np.ndarray:
    """How frequent the shingles in each of ``CELLS`` counters are, from 0 to 255.

    A rank stands for a range of counts that grow by about an eighth, so one byte
    per counter orders shingles of any corpus.
    """
    blocks = 16

    def blocks_of(total: np.ndarray) -> pa.RecordBatch:
        parts = pa.array([part.tobytes() for part in np.split(total, blocks)], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(range(blocks), pa.int32()), parts], ["block", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for words in read_words(batch["text"]):
                cells, counts = np.unique(_cell(_shingles(words, length)[1]), return_counts=True)
                total[cells] += counts
        yield blocks_of(total)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch["block"].to_pylist(), batch["counts"]):
                sums[block] = sums.get(block, np.int64(0)) + np.frombuffer(part.as_buffer(), np.int64)
        ranks = [np.minimum(6 * np.log2(1.0 + s), 255).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(ranks, pa.binary())], ["block", "counts"])

    schema = "block int, counts binary"
    found = texts.mapInArrow(count, schema).repartition(blocks, "block").mapInArrow(rank, schema).collect()
    ranks = np.zeros((blocks, CELLS // blocks), np.uint8)
    for block, part in found:
        ranks[block] = np.frombuffer(part, np.uint8)
    return ranks.reshape(-1)


def _set_maker(length: int, percent: int, order: Broadcast) -> Callable[..., DataFrame]:
    """A function of (rows, wanted) that gives the set of each row's text.

    Rows have ``key`` and ``text``.  The result has a digest, the size and the
    shingles of each set: only the first ones, from rare to frequent, or, for
    the rows whose keys are in the filter ``wanted``, the whole set.  ``order``
    has the shingles' ranks.
    """

    def make(batches: Iterator[pa.RecordBatch], wanted: Broadcast | None) -> Iterator[pa.RecordBatch]:
        whole = wanted is not None
        for batch in batches:
            if whole:
                batch = batch.filter(_in_filter(wanted, batch["key"]))
            for words in read_words(batch["text"]):
                rows, shingles = _shingles(words, length)
                by = (shingles, rows) if whole else (shingles, order.value[_cell(shingles)], rows)
                at = np.lexsort(by)
                rows, shingles = rows[at], shingles[at]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (shingles[1:] != shingles[:-1])
                rows, shingles = rows[new], shingles[new]
                first = np.searchsorted(rows, np.arange(words.n_rows + 1))
                sizes = np.diff(first)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
                digest = mix(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64))
                if not whole:
                    # Similar sets share at least percent % of the larger one.
                    prefix = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
                    keep = np.arange(len(rows)) - first[rows] < prefix[rows]
                    shingles, first = shingles[keep], np.concatenate([[0], np.cumsum(prefix)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["key"].slice(words.row, words.n_rows),
                        pa.array(digest.view(np.int64)),
                        pa.array(sizes.astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64))),
                    ],
                    ["key", "set", "size", "shingles"],
                )

    schema = "key long, set long, size int, shingles array<long>"
    return lambda rows, wanted=None: rows.select("key", "text").mapInArrow(lambda batches: make(batches, wanted), schema)


def _similar(common: Column, size: Column, other: Column, percent: int) -> Column:
    return 100 * common >= percent * (size + other - common)


def _key_filter(keys: DataFrame, expected: int) -> Broadcast:
    """A filter of the numbers in the only column of ``keys``, about ``expected`` rows.

    It holds all of them at any size; the joins after it drop what else it lets pass.
    """
    keys_of = lambda batch: iter([batch.column(0).to_numpy().view(np.uint64)])
    return keys.sparkSession.sparkContext.broadcast(build_filter(keys, keys_of, expected, every_key=True))


def _in_filter(known: Broadcast, keys: pa.Array) -> pa.Array:
    return pa.array(known.value.has(keys.to_numpy().view(np.uint64)))


def _both_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` with ``size_a``, ``shingles_a`` and those of ``b``."""
    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("set"))
    of = lambda column, name: F.first(F.when(F.col("set") == F.col(name), F.col(column)), ignorenulls=True)
    columns = (of(c, name).alias(f"{c}_{name}") for c in ("size", "shingles") for name in ("a", "b"))
    return sets.join(sides, "set").groupBy("a", "b").agg(*columns)


def _verified(pairs: DataFrame, firsts: DataFrame, texts: DataFrame, make_sets, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are similar enough.

    ``firsts`` has the first shingles of each set.  What two sets have in common
    there, and the rest of the set whose first shingles end earlier, bound what
    they have in common at all; this drops most pairs.  Whole sets are made only
    for the ``texts`` still in question.  Filters of keys pick the rows of both
    steps before they are shuffled.
    """
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    enough = lambda n: _similar(n, F.col("size_a"), F.col("size_b"), percent)
    rest = F.greatest(*(F.col(f"size_{i}") - F.size(f"shingles_{i}") for i in "ab"))
    named = lambda pairs: pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()

    open_pairs = staged(pairs, "open-pairs")
    asked = _key_filter(named(open_pairs), 2 * open_pairs.count())

    @F.arrow_udf("boolean")
    def is_asked(keys: pa.Array) -> pa.Array:
        return _in_filter(asked, keys)

    # A step of its own: two Python steps in one task would hold two workers.
    asked_sets = firsts.where(is_asked("set")).select("set", "size", "shingles")
    pairs = _both_sets(open_pairs, asked_sets).where(enough(common + rest))
    pairs = staged(pairs.select("a", "b"), "likely-pairs")
    wanted = _key_filter(firsts.join(named(pairs), "set", "left_semi").select("key"), 2 * pairs.count())
    sets = make_sets(texts, wanted).select("set", "size", "shingles")
    links = staged(_both_sets(pairs, sets).where(enough(common)).select("a", "b"), "set-links")
    release(open_pairs, pairs)
    asked.destroy()
    wanted.destroy()
    return links


def _groups(keyed: DataFrame, length: int, percent: int) -> DataFrame:
    """``n_shingles`` and ``_group`` for each ``_key`` of ``keyed``, which has
    ``doc_id``, ``key`` (a hash of id and text) and ``text``."""
    order = keyed.sparkSession.sparkContext.broadcast(shingle_ranks(keyed.select("text"), length))
    make_sets = _set_maker(length, percent, order)
    known = staged(make_sets(keyed), "shingle-sets")

    # One text stands for all texts with the same set.
    one = F.min_by(F.struct("key", "size", "shingles"), "key").alias("one")
    firsts = staged(known.where("size > 0").groupBy("set").agg(one).select("set", "one.*"), "first-shingles")
    sets = staged(known.select("key", "set", "size").distinct(), "text-sets")
    release(known)
    entries = firsts.select("set", "size", F.posexplode("shingles").alias("at", "shingle"))
    listed = Window.partitionBy("shingle")
    lists = (
        entries.withColumn("n", F.count("*").over(listed))
        .withColumn("leader", F.first(F.struct("set", "size", "at")).over(listed.orderBy("at", "set")))
        .where("n > 1")
        .drop("n")
    )
    lists = staged(lists, "shingle-lists")

    reach = F.least(F.col("size") - F.col("at"), F.col("leader.size") - F.col("leader.at"))
    votes = (
        lists.where(F.col("leader.set") != F.col("set"))
        .where(_similar(reach, F.col("size"), F.col("leader.size"), percent))
        .groupBy("set", F.col("leader.set").alias("leader"))
        .count()
    )
    led = votes.groupBy(F.col("set").alias("a")).agg(F.max_by("leader", F.struct("count", "leader")).alias("b"))
    led_links = _verified(led, firsts, keyed, make_sets, percent)

    groups = connected_components(led_links)
    grouped = lists.join(groups.withColumnRenamed("node", "set"), "set", "left").select(
        "shingle", "set", "size", "at", F.coalesce("component", "set").alias("group")
    )
    mixed = grouped.groupBy("shingle").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x <> y")
    grouped = staged(grouped.join(mixed.select("shingle"), "shingle"), "mixed-lists")
    release(lists)
    left, right = (grouped.select("shingle", *(F.col(c).alias(f"{c}_{i}") for c in ("set", "size", "at", "group"))) for i in "ab")
    reach = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
    open_pairs = (
        left.join(right, "shingle")
        .where((F.col("group_a") < F.col("group_b")) & _similar(reach, F.col("size_a"), F.col("size_b"), percent))
        .select(F.col("set_a").alias("a"), F.col("set_b").alias("b"))
        .distinct()
    )
    open_links = _verified(open_pairs, firsts, keyed, make_sets, percent)
    release(grouped, firsts)
    order.destroy()
    groups = connected_components(led_links.unionAll(open_links)).withColumnRenamed("node", "set")
    release(led_links, open_links)

    placed = sets.join(groups, "set", "left").select(
        F.col("key").alias("_key"),
        F.col("size").cast("long").alias("n_shingles"),
        # Sets without shingles stay alone.
        F.when(F.col("size") > 0, F.coalesce("component", "set")).alias("_group"),
    )
    placed = staged(placed, "text-groups")
    release(sets)
    return placed


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")


@carries_columns("doc_id", "text")
def one_of_each_group(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of texts linked as in ``near_duplicates``.

    It has the group's smallest ``doc_id``, or none if no row has one.  A text
    without shingles is in a group with the rows of the same id and text.
    """
    keyed = _keyed(docs)
    group = F.coalesce("_group", "_key")
    lone = F.col("_group").isNull()
    ids = keyed.select("doc_id", F.col("key").alias("_key")).join(_groups(keyed, length, percent), "_key")
    chosen = ids.groupBy(lone, group).agg(F.min_by("_key", F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).alias("_key"))
    # Rows of the same id and text are one before texts are moved.
    single = docs.withColumn("_key", F.xxhash64("doc_id", "text")).dropDuplicates(["_key"])
    return single.join(staged(chosen.select("_key"), "chosen-texts"), "_key", "left_semi").select(*docs.columns)


@carries_columns("doc_id", "text")
def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with ``n_shingles`` and ``component_id``.

    Texts link if their sets of ``length``-word shingles (A-Z folded) share at
    least ``percent`` percent of their union.  ``component_id`` is the smallest
    ``doc_id`` reachable by links.  Null and empty texts have no shingles and
    link with nothing.  A document without id is in a component but never
    names it.  Columns of these names are replaced.
    """
    keyed = _keyed(docs)
    placed = _groups(keyed, length, percent)
    marked = docs.withColumn("_key", F.xxhash64("doc_id", "text")).join(placed, "_key")
    names = staged(
        keyed.select("doc_id", F.col("key").alias("_key")).join(placed, "_key").where("_group is not null")
        .groupBy("_group").agg(F.min("doc_id").alias("_name")),
        "group-names",
    )
    named = marked.join(names, "_group", "left")
    return named.select(*docs.columns, "n_shingles", F.coalesce("_name", F.when(F.col("_group").isNull(), F.col("doc_id"))).alias("component_id"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to: four-word
    shingles, of which 85 % of the union are shared."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, length=4, percent=85).select("doc_id", "n_shingles", "component_id")

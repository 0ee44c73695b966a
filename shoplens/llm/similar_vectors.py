"""Near-duplicate embeddings by a pivot-permutation index.

A vector is described by its nearest reference points (pivots).  Inverted
lists hold the vectors of a label that have the same two pivots among their
nearest, so vectors that share at least two pivots meet in a list.  Cosines in
double precision then decide.  Equal vectors are indexed as one.

Text embeddings often share a large common part, which makes all of them look
near to each other.  It is then taken off before pivots are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.columns import carries_columns
from shoplens.operators.components import connected_components
from shoplens.storage import staged

#: Reference points, chosen from a sample of eight times as many vectors.
PIVOTS = 256
#: Nearest pivots that describe a vector; more, up to the second number, where
#: vectors have a common part.
NEAREST = 5
MOST_NEAREST = 10
#: Share of barely similar pairs that must meet in a list of such vectors.
RECALL = 0.95
#: Vectors of one list that are compared at once; longer lists are split into
#: parts, and every part meets every other.
PART_ROWS = 2000


def _matrix(vectors: pa.ListArray, size: int | None = None) -> np.ndarray:
    """Unit vectors as rows, cut or filled up with zeros to ``size``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    width = int(lengths.max(initial=0)) if size is None else size
    out = np.zeros((len(vectors), width))
    row = np.repeat(np.arange(len(vectors)), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    norms = np.sqrt(np.bincount(row, values**2, len(vectors)))
    keep = column < width
    out[row[keep], column[keep]] = (values / norms[row])[keep]
    return out


def choose_pivots(sample: np.ndarray, pivots: int) -> np.ndarray:
    """The first vectors of a sample that are far from those taken before.

    A dense group would otherwise hold many pivots, whose order differs from
    one of its vectors to the next.
    """
    taken: list[np.ndarray] = []
    for point in sample:
        if not taken or (np.stack(taken) @ point).max() < 0.5:
            taken.append(point)
        if len(taken) == pivots:
            break
    return np.stack(taken) if taken else np.zeros((0, sample.shape[1]))


@dataclass(frozen=True)
class PivotIndex:
    """``centre`` is taken off every vector before its ``nearest`` pivots are found."""

    centre: np.ndarray
    pivots: np.ndarray
    nearest: int = NEAREST

    def lists_of(self, points: np.ndarray) -> np.ndarray:
        """The inverted lists of each vector: one for each pair of its nearest pivots."""
        take = min(self.nearest, len(self.pivots))
        order = np.argsort(-(_centred(points, self.centre) @ self.pivots.T), axis=1, kind="stable")
        nearest = np.sort(order[:, :take], axis=1)
        pairs = [nearest[:, i] * len(self.pivots) + nearest[:, j] for i, j in combinations(range(take), 2)]
        return np.sort(np.stack(pairs or [nearest[:, 0]], axis=1), axis=1)


def _centred(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    if not centre.any():
        return points
    moved = points - centre
    return moved / np.maximum(np.linalg.norm(moved, axis=1, keepdims=True), 1e-12)


def fit_index(sample: np.ndarray, pivots: int, least: float) -> PivotIndex:
    """An index for vectors like the unit vectors of ``sample``.

    Vectors with a common part leave few pivots that are far from each other.
    If there are at least twice as many without that part, it is taken off, and
    vectors are described by as many pivots as it takes for pairs of cosine
    ``least``, made from the sample, to meet.  If they still do not, as in a
    table of one dense group, the few pivots stay.
    """
    plain = PivotIndex(np.zeros(sample.shape[1]), choose_pivots(sample, pivots))
    if len(sample) < 2 or len(plain.pivots) == pivots:
        return plain
    centre = sample.mean(axis=0)
    apart = choose_pivots(_centred(sample, centre), pivots)
    if len(apart) < 2 * len(plain.pivots):
        return plain
    turn = np.random.default_rng(11).normal(size=sample.shape)
    turn -= (turn * sample).sum(axis=1, keepdims=True) * sample
    turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-12)
    partners = least * sample + np.sqrt(max(0.0, 1 - least**2)) * turn
    for nearest in range(NEAREST, MOST_NEAREST + 1):
        index = PivotIndex(centre, apart, nearest)
        met = [np.isin(a, b).any() for a, b in zip(index.lists_of(sample), index.lists_of(partners))]
        if np.mean(met) >= RECALL:
            return index
    return plain


def _links(batch: pa.RecordBatch, least: float) -> pa.RecordBatch | None:
    """Links inside one list or between two of its parts.

    A pair is taken only in the first list that both vectors share, so it
    counts once.  For each linked vector: how many others it links with, and
    the smallest one that these links reach.
    """
    if batch.num_rows < 2:
        return None
    points = _matrix(batch["vector"])
    close = np.triu(points @ points.T >= least, 1)
    part = batch["part"].to_numpy()
    if part.min() != part.max():
        close &= part[:, None] != part[None, :]
    elif batch["other"][0].as_py() != part[0]:
        return None
    a, b = np.nonzero(close)
    own = np.stack([c.values.to_numpy() for c in batch["lists"]])
    now = batch["list"][0].as_py()
    for i in range(own.shape[1]):  # drop pairs that share an earlier list
        earlier = ((own[b] == own[a, i][:, None]).any(axis=1)) & (own[a, i] < now)
        a, b = a[~earlier], b[~earlier]
    if not len(a):
        return None
    ids, copies = batch["id"].to_numpy(), batch["copies"].to_numpy()
    linked = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    root = ids.copy()
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if (before == root).all():
            break
    hit = np.flatnonzero(linked)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[hit]), pa.array(linked[hit].astype(np.int64)), pa.array(root[hit])], ["id", "linked", "root"]
    )


@carries_columns("vec_id", "embedding", "label")
def similar_vectors(vectors: DataFrame, least: float = 0.93, pivots: int = PIVOTS) -> DataFrame:
    """``vectors`` with ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same ``label`` and length link if their cosine is at least
    ``least``.  Null and zero vectors, those with null or non-finite parts and
    those without label link with nothing.  ``component_id`` is the smallest
    ``vec_id`` reachable by links, ``kept`` marks the vectors that bear it.
    Columns of these names are replaced.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (
        F.col("label").isNotNull()
        & F.coalesce(F.forall("embedding", finite), F.lit(False))
        & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    )
    known = vectors.withColumn("_id", F.when(usable, F.xxhash64("label", "embedding")))
    points = staged(
        known.where("_id is not null").groupBy(F.col("_id").alias("id"))
        .agg(F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("vector")),
        "vectors",
    )
    sample = points.orderBy(F.xxhash64("id"), "id").limit(8 * pivots).select("vector").toArrow()
    index = fit_index(_matrix(sample["vector"].combine_chunks()), pivots, least)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = index.lists_of(_matrix(batch["vector"], len(index.centre)))
            offsets = pa.array(np.arange(len(lists) + 1, dtype=np.int32) * lists.shape[1])
            column = pa.ListArray.from_arrays(offsets, pa.array(lists.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "lists"])

    schema = "id long, copies long, label string, vector array<double>, lists array<long>"
    indexed = (
        points.select("id", "copies", F.col("label").cast("string"), F.col("vector").cast("array<double>"))
        .mapInArrow(describe, schema)
        .select("*", F.explode("lists").alias("list"), F.size("vector").alias("size"))
    )
    place = ["label", "size", "list"]
    sizes = indexed.groupBy(*place).agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"), F.count("*").alias("n"))
    # Each part of a list meets itself and every other part.
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    met = (
        indexed.join(sizes.where("n > 1"), place)
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    group = F.xxhash64(*place, F.least("part", "other"), F.greatest("part", "other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pa.concat_batches([rest, batch])
            groups = batch["group"].to_numpy()
            cuts = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1)]
            for begin, end in zip(cuts, cuts[1:]):
                if (found := _links(batch.slice(begin, end - begin), least)) is not None:
                    yield found
            rest = batch.slice(cuts[-1])
        if rest is not None and (found := _links(rest, least)) is not None:
            yield found

    links = staged(
        met.select(group.alias("group"), "id", "copies", "vector", "lists", "list", "part", "other")
        .repartition("group")
        .sortWithinPartitions("group", "id")
        .mapInArrow(compare, "id long, linked long, root long"),
        "vector-links",
    )
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    partners = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    placed = (
        points.select("id", "copies").join(partners, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").alias("_id"),
            F.coalesce("component", "id").alias("_group"),
            (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("_links"),
        )
    )
    placed = staged(placed, "vector-groups")
    names = known.join(placed, "_id").groupBy("_group").agg(F.min("vec_id").alias("_name"))
    named = known.join(placed.join(names, "_group"), "_id", "left")
    component = F.when(F.col("_group").isNull(), F.col("vec_id")).otherwise(F.col("_name"))
    return named.select(
        *vectors.columns,
        F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings of the same label."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    return similar_vectors(vectors).select("vec_id", "n_links", "component_id", "kept")

"""A Merkle manifest: one digest for a whole dataset, and a proof for each row.

Rows are leaves of a tree per source, in the order of their ids; the roots of all
sources are the leaves of the last tree.  Every three neighbours are hashed into
one node.  Whoever holds the root can check a row with its proof alone.

A leaf's rank, written in base three, is its way down the tree.  Leaves are
dealt into blocks, and inside a block one digit after the other is grouped away,
each time nesting up to three nodes in their parent.  The blocks' digests are
dealt into blocks again until one is left.  On the way back the nested nodes are
exploded, and each takes its neighbours' digests along as proof.  So a task holds
one block at a time, however large a source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import add_global_position
from shoplens.storage import staged

FANOUT = 3
#: Digits grouped away inside a block: 729 leaves.
BLOCK_DIGITS = 6

_PROOF = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: each value as text after its length in bytes, null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of the digests in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of ``nodes``, which have ``tree``, ``n`` (nodes in the tree),
    ``rank``, ``digest`` and ``held``.  A tree's last node is not hashed again."""
    digits = [f"digit_{i}" for i in range(BLOCK_DIGITS)]
    rank = F.col("rank")
    rows = nodes.select(
        "tree", "n", F.floor(rank / FANOUT**BLOCK_DIGITS).alias("block"),
        *((F.floor(rank / FANOUT**i) % FANOUT).alias(d) for i, d in enumerate(digits)),
        "digest", "held",
    ).repartition("tree", "block")
    for i, digit in enumerate(digits):
        children = F.array_sort(F.collect_list(F.struct(digit, "digest", "held")))
        rows = rows.groupBy("tree", "n", "block", *digits[i + 1 :]).agg(children.alias("held"))
        several = F.col("n") > FANOUT**i
        rows = rows.withColumn("digest", F.when(several, F.sha2(_joined(F.col("held")), 256)).otherwise(F.col("held")[0]["digest"]))
    return staged(rows, "manifest-blocks")


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the leaves, blocks of these blocks, and so on to one per tree."""
    left = nodes.agg(F.max("n")).first()[0] or 1
    tiers = [_blocks(nodes)]
    size = FANOUT**BLOCK_DIGITS
    while left > size:
        left = -(-left // size)
        above = tiers[-1].select(
            "tree", F.ceil(F.col("n") / size).alias("n"), F.col("block").alias("rank"), "digest", F.col("block").alias("held")
        )
        tiers.append(_blocks(above))
    return tiers


def _unfolded(blocks: DataFrame) -> DataFrame:
    """The nodes that ``blocks`` were made of, each with the blocks' ``proof`` and its own."""
    kept = [c for c in blocks.columns if c not in ("held", "digest", "proof")]
    for i in reversed(range(BLOCK_DIGITS)):
        held = F.col("held")
        beside = lambda child, at: F.struct(
            child["held"].alias("held"), child["digest"].alias("digest"),
            _joined(F.slice(held, F.lit(1), at)).alias("left"), _joined(F.slice(held, at + 2, F.lit(FANOUT))).alias("right"),
        )
        blocks = blocks.select(*kept, "proof", F.explode(F.transform(held, beside)).alias("node"))
        level = F.array(F.struct("node.left", "node.right")).cast(_PROOF)
        proof = F.when(F.col("n") > FANOUT**i, F.concat(level, "proof")).otherwise(F.col("proof"))
        blocks = blocks.select(*kept, proof.alias("proof"), "node.held", "node.digest")
    return blocks


def _proven(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves under ``tiers``; ``roots`` has the ``proof`` of each ``tree`` and columns to keep."""
    above = roots.withColumn("at", F.lit(0).cast("long"))
    for i, tier in enumerate(reversed(tiers)):
        here = tier.join(above.withColumnRenamed("tree", "under"), F.col("tree").eqNullSafe(F.col("under")) & (F.col("block") == F.col("at")))
        above = _unfolded(here.drop("under", "at", "block"))
        if i + 1 < len(tiers):
            above = above.drop("n", "digest").withColumnRenamed("held", "at")
    return above


def manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``.

    Rows have ``source``, ``doc_id`` and ``leaf``, their digest; all columns are
    kept, but for older ones with the new names.  Leaves are ordered by ``doc_id``,
    nulls first, then by ``leaf``; sources by their UTF-8 bytes, null first.  A row
    without ``leaf`` counts as one with an empty digest.  Repeated rows are leaves
    of their own.  Without rows the result is empty.

    ``proof`` has, for each level from the leaf up, the digests ``left`` and
    ``right`` of the node; a node without neighbours has empty ones.
    """
    leaves = leaves.drop("subroot", "root", "proof")
    rows = leaves.select(
        F.col("source").alias("tree"), F.col("doc_id").alias("id"), F.coalesce("leaf", F.lit("")).alias("digest"), F.struct("*").alias("held"))
    ranked = add_global_position(rows, [F.asc_nulls_first("tree"), F.asc_nulls_first("id"), F.col("digest")])
    sizes = ranked.groupBy(F.col("tree").alias("source")).agg(F.min("_before").alias("first"), F.count("*").alias("n"))
    nodes = ranked.join(sizes, F.col("tree").eqNullSafe(F.col("source"))).select(
        "tree", "n", (F.col("_before") - F.col("first")).alias("rank"), "digest", "held")
    tiers = _grown(nodes)

    subroots = add_global_position(tiers[-1].select("tree", "digest"), [F.asc_nulls_first("tree")])
    sources = subroots.select(
        F.lit(0).alias("tree"), F.col("_total").alias("n"), F.col("_before").alias("rank"), "digest", F.struct("tree").alias("held"))
    last = _grown(sources)
    top = last[-1].select("tree", F.col("digest").alias("root"), F.array().cast(_PROOF).alias("proof"))
    roots = _proven(last, top).select("held.tree", "root", F.col("digest").alias("subroot"), "proof")
    return _proven(tiers, roots).select("held.*", "subroot", "root", "proof")

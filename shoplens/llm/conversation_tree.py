"""The tree of shared beginnings of conversations.

A node stands for every conversation that starts with the same turns.  What a
subtree adds up to tells how much work a cache of shared beginnings saves.

1. Turns are sorted by conversation over all tasks, and each gets the digest of
   its conversation up to there.  Digests run on from task to task, so one very
   long conversation is spread like any other.
2. Equal digests are one node, counted by partial sums.
3. Nodes are dealt into whole subtrees of a bounded number of conversations.  A
   task numbers its nodes with a minimal perfect hash and adds them up in flat
   arrays, from the deepest up.  The few nodes above all subtrees come last.

Beginnings of a single conversation need no sums and take no part in step 3.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.perfect_hash import SlotTable
from shoplens.llm.words import mix
from shoplens.storage import checkpoint, staged

#: Conversations in one subtree that a task adds up.  Nodes with more of them
#: are few and are added up together at the end.
SUBTREE = 1 << 17
#: Bytes of conversation ids that are hashed as one row.
_BLOCK = 1 << 20

_EMPTY_HASH = hashlib.sha256(b"").hexdigest()
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_WORD = r"[^\x20\x09-\x0D]+"
_KEY, _PARENT = ["a", "b"], ["up_a", "up_b"]


def _columns(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """The columns of all rows of a task; none if it has no rows."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return {}
    table = pa.Table.from_batches(batches)
    return {name: table[name].to_numpy() for name in table.column_names}


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v) for k, v in columns.items()})


def _folded(codes: np.ndarray, starts: np.ndarray, base: int) -> np.ndarray:
    """For each code, the codes from its conversation's first row here up to it, as one number."""
    n = len(codes)
    powers = np.full(n, base, np.uint64)
    inverse = np.full(n, pow(base, -1, 2**64), np.uint64)
    powers[:1] = inverse[:1] = 1
    powers, inverse = np.cumprod(powers), np.cumprod(inverse)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers)])
    return (sums[1:] - sums[starts]) * inverse[starts]


def _runs(ids: np.ndarray) -> np.ndarray:
    """First row of the conversation of each row."""
    new = np.ones(len(ids), bool)
    new[1:] = ids[1:] != ids[:-1]
    return np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))


def _prefixes(turns: DataFrame) -> DataFrame:
    """A row per turn: ``conv_id``, ``depth``, the key of the conversation up to
    there and up to the turn before, the turn's words, and whether it is the last."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"),
        F.regexp_count(text, F.lit(_WORD)).alias("words"),
    )
    order = ["conv_id", F.asc_nulls_first("turn"), "a", "b"]
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The checkpoint keeps the rows of each task together for both passes.
    ranged = checkpoint(checkpoint(hashed).repartitionByRange(parts, *order).sortWithinPartitions(*order))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _columns(batches)
        if rows:
            starts = _runs(rows["conv_id"])
            folded = [_folded(rows[k].view(np.uint64), starts, base)[-1:] for k, base in zip(_KEY, _BASES)]
            last = rows["conv_id"][-1:]
            yield _batch(
                part=np.array([TaskContext.get().partitionId()]), first=rows["conv_id"][:1], last=last,
                n=np.array([len(starts) - starts[-1]]), a=folded[0], b=folded[1],
            )

    # One row per task: what its last conversation leaves to the next task.
    found = sorted(ranged.mapInArrow(edges, "part long, first long, last long, n long, a long, b long").collect())
    carried, before = {}, None
    for i, row in enumerate(found):
        known = before[1:] if before and before[0] == row.first else (0, 0, 0)
        goes_on = i + 1 < len(found) and found[i + 1].first == row.last
        carried[row.part] = (*known, goes_on)
        n, a, b = known if row.first == row.last else (0, 0, 0)
        sums = [(s + own * pow(base, n, 2**64)) % 2**64 for s, own, base in zip((a, b), (row.a, row.b), _BASES)]
        before = (row.last, n + row.n, *sums)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _columns(batches)
        if not rows:
            return
        ids = rows["conv_id"]
        n, *sums, goes_on = carried[TaskContext.get().partitionId()]
        starts = _runs(ids)
        depth = np.arange(1, len(ids) + 1) - starts
        opened = starts == 0
        depth[opened] += n
        last = np.append(ids[1:] != ids[:-1], not goes_on)
        keys = {}
        for name, base, known in zip(_KEY, _BASES, sums):
            own = _folded(rows[name].view(np.uint64), starts, base)
            own[opened] = own[opened] * np.uint64(pow(base, n, 2**64)) + np.uint64(known)
            before = np.where(starts == np.arange(len(ids)), np.uint64(0), np.roll(own, 1))
            before[:1] = known
            keys[name] = np.where(depth > 0, mix(own + depth.astype(np.uint64)), np.uint64(0))
            # The root, before the first turn, has the key 0.
            keys["up_" + name] = np.where(depth > 1, mix(before + (depth - 1).astype(np.uint64)), np.uint64(0))
        yield _batch(conv_id=ids, depth=depth, **keys, words=rows["words"].astype(np.int64), last=last)

    return staged(
        ranged.mapInArrow(place, "conv_id long, depth long, a long, up_a long, b long, up_b long, words long, last boolean"),
        "conversation-prefixes",
    )


_SUMMED = "n_children long, n_leaves long, saved_tokens long"


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree sums of the nodes of one task.

    ``n_children``, ``n_leaves`` and ``saved_tokens`` come in with what hangs on
    a node outside this task.  ``parent_conv_id`` is null for a node whose parent
    is not here.
    """
    rows = _columns(batches)
    if not rows:
        return
    table = SlotTable(*(rows[k].view(np.uint64) for k in _KEY))
    slot = table.slots(*(rows[k].view(np.uint64) for k in _KEY))

    def flat(values: np.ndarray) -> np.ndarray:
        out = np.empty(len(slot), np.int64)
        out[slot] = values
        return out

    ids, depth = flat(rows["conv_id"]), flat(rows["depth"])
    up = np.empty(len(slot), np.int64)
    up[slot] = table.slots(*(rows[k].view(np.uint64) for k in _PARENT))
    up[depth == 0] = -1
    children, leaves, saved = (flat(rows[c]) for c in ("n_children", "n_leaves", "saved_tokens"))
    saved += flat((rows["n_convs"] - 1) * rows["words"])
    order = np.argsort(depth, kind="stable")
    cuts = np.flatnonzero(np.diff(depth[order], prepend=-1, append=-1))
    for start, stop in zip(cuts[-2::-1], cuts[:0:-1]):
        level = order[start:stop]
        leaves[level] += children[level] == 0
        hung = level[up[level] >= 0]
        np.add.at(children, up[hung], 1)
        np.add.at(leaves, up[hung], leaves[hung])
        np.add.at(saved, up[hung], saved[hung])
    parent = pa.array(ids[up], mask=up < 0)
    columns = {"conv_id": ids, "depth": depth, "a": table.first.view(np.int64), "b": table.second.view(np.int64)}
    back = {c: flat(rows[c]) for c in (*_PARENT, "n_convs")}
    yield pa.RecordBatch.from_pydict(
        columns | back | {"parent_conv_id": parent, "n_children": children, "n_leaves": leaves, "saved_tokens": saved}
    )


_SUMS_SCHEMA = (
    "conv_id long, depth long, a long, b long, up_a long, up_b long, n_convs long, parent_conv_id long, " + _SUMMED
)


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of the ``conv_id`` of each key, ascending and joined by commas.

    Ids are joined to blocks in all tasks, so the one task that must hash the ids
    of a very common conversation in order reads few rows, one at a time.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, ids = (batch[c].to_numpy() for c in (*_KEY, "conv_id"))
            cuts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]), [True]]))
            texts = ids.astype(str)
            yield pa.RecordBatch.from_pydict(
                {"a": a[cuts[:-1]], "b": b[cuts[:-1]], "first": ids[cuts[:-1]],
                 "ids": [",".join(texts[i:j].tolist()) for i, j in zip(cuts, cuts[1:])]}
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state, done = None, None, []
        for batch in batches:
            for a, b, ids in zip(*(batch[c].to_pylist() for c in (*_KEY, "ids"))):
                if (a, b) == now:
                    state.update(b"," + ids.encode())
                    continue
                if now:
                    done.append((*now, state.hexdigest()))
                now, state = (a, b), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*_KEY, "ends_sha256"])
                done = []
        if now:
            yield pa.RecordBatch.from_pydict({"a": [now[0]], "b": [now[1]], "ends_sha256": [state.hexdigest()]})

    order = [*_KEY, "conv_id"]
    blocks = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        join, "a long, b long, first long, ids string")
    return blocks.repartition(*_KEY).sortWithinPartitions(*_KEY, "first").mapInArrow(digest, "a long, b long, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; other
    columns are ignored.  Turns are ordered by ``turn``, nulls first, and equal
    numbers by a hash of role and text.  Null roles and texts count as empty,
    rows without ``conv_id`` are left out.  ``conversations``, with ``conv_id``,
    adds conversations that may have no turns; repeats count once.  Without any
    conversation the result is empty.

    ``depth`` 0 is the root, where all conversations start.  A node is named by
    ``conv_id``, the smallest of its ``n_convs`` conversations, and ``depth``.
    ``n_leaves`` and ``saved_tokens`` sum over the node's subtree: childless nodes,
    and words that need not be read again.  ``ends_sha256`` is the SHA-256 of the
    ids of conversations that end here.
    """
    prefixes = _prefixes(turns)
    ends = prefixes.where("last").select(*_KEY, "conv_id")
    ids = ends.select("conv_id")
    if conversations is not None:
        every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        silent = staged(every.join(ids, "conv_id", "left_anti"), "conversations-without-turns")
        ends = ends.unionAll(silent.select(F.lit(0).cast("long"), F.lit(0).cast("long"), "conv_id"))
        ids = ids.unionAll(silent)

    nodes = staged(
        prefixes.groupBy(*_KEY).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.any_value("depth").alias("depth"),
            F.any_value("words").alias("words"), *(F.any_value(c).alias(c) for c in _PARENT), F.max("last").alias("last"),
        ),
        "conversation-nodes",
    )
    zero = F.lit(0).cast("long")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *(zero.alias(c) for c in _KEY), "conv_id", "n_convs", *(zero.alias(c) for c in ("depth", "words", *_PARENT)))
    top = staged(nodes.where(F.col("n_convs") > SUBTREE).select(*root.columns).unionAll(root), "top-nodes")

    # The first node of each conversation outside the top is the root of its subtree.
    below = prefixes.join(F.broadcast(top.select(*_KEY)), _KEY, "left_anti")
    subtree = below.groupBy("conv_id").agg(F.min_by(F.struct(*_KEY), "depth").alias("subtree"))
    lone = nodes.where("n_convs = 1")
    tails = lone.groupBy("conv_id").agg(F.min("depth").alias("tail"))
    lone = staged(lone.join(tails, "conv_id"), "lone-nodes")
    heads = lone.where("depth = tail").select(*root.columns, F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"),
                                              F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_leaves"))
    shared = nodes.where(F.col("n_convs").between(2, SUBTREE)).select(*root.columns, zero.alias("n_children"), zero.alias("n_leaves"))
    dealt = shared.unionAll(heads).withColumn("saved_tokens", zero).join(subtree, "conv_id")
    summed = staged(dealt.repartition("subtree").drop("subtree").mapInArrow(_added_up, _SUMS_SCHEMA), "subtree-sums")

    roots = summed.where("parent_conv_id is null")
    hung = roots.groupBy(*(F.col(p).alias(k) for p, k in zip(_PARENT, _KEY))).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    above = top.join(hung, _KEY, "left").fillna(0, ["n_children", "n_leaves", "saved_tokens"])
    above = above.coalesce(1).mapInArrow(_added_up, _SUMS_SCHEMA)
    parents = F.broadcast(top.select(*(F.col(k).alias(p) for k, p in zip(_KEY, _PARENT)), F.col("conv_id").alias("above")))
    placed = summed.join(parents, _PARENT, "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).drop("above")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    added = placed.unionByName(above).join(_hashed_ids(ends), _KEY, "left").select(
        *columns, F.coalesce("ends_sha256", F.lit(_EMPTY_HASH)).alias("ends_sha256"))
    tail = lone.where("depth > tail").select(
        "conv_id", "depth", F.col("conv_id"), "n_convs", F.when(F.col("last"), 0).otherwise(1).cast("long"),
        F.lit(1).cast("long"), zero, F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(_EMPTY_HASH))
    return added.unionAll(tail)

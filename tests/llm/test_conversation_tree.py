"""The tree of shared beginnings against one built from plain lists."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from shoplens.llm import conversation_tree as trees
from shoplens.llm.perfect_hash import SlotTable

SCHEMA = "conv_id long, turn long, role string, text string"


def _digest(ids) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(int)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        if node:
            saved[node] += (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]))
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return [
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node],
         _digest(c for c in ids if len(conversations[c]) == len(node)))
        for node, ids in members.items()
    ]


def _rows(conversations) -> list[tuple]:
    return [(c, i, role, text) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("subtree", [2, 7, 1 << 17])
def test_tree_equals_brute_force(spark, monkeypatch, subtree):
    monkeypatch.setattr(trees, "SUBTREE", subtree)
    rng = random.Random(5)
    # Made-up chat turns: few different ones, so that many beginnings are shared.
    turn = lambda: (rng.choice(["user", "bot", ""]), rng.choice(["", "hi", "a  b\tc", "one two", "é x"]))
    conversations = {c: [turn() for _ in range(rng.randint(0, 6))] for c in range(0, 300, 2)}
    conversations[7] = [("user", "hi")] * 400
    conversations |= {c: conversations[7] for c in range(1001, 1040)} | {2001: conversations[7] + [("bot", "end")]}
    rows = _rows(conversations)
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    got = trees.conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), ids).collect()
    assert sorted(map(tuple, got), key=str) == sorted(_expected(conversations), key=str)


def test_nulls_ties_and_extra_columns(spark):
    rows = [(1, None, None, "a"), (1, 3, "u", None), (2, 0, "", "a"), (2, 1, "u", ""), (None, 1, "u", "lost")]
    turns = spark.createDataFrame([(*r, 0, 1, 2) for r in rows], SCHEMA + ", depth int, a int, part int")
    got = {(r.depth, r.conv_id): r for r in trees.conversation_tree(turns).collect()}
    assert {k: r.n_convs for k, r in got.items()} == {(0, 1): 2, (1, 1): 2, (2, 1): 2}
    assert got[2, 1].ends_sha256 == _digest([1, 2]) and got[0, 1].parent_conv_id is None


def test_no_conversation_and_no_turn(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trees.conversation_tree(none).collect() == []
    only = trees.conversation_tree(none, spark.createDataFrame([(4,), (4,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(4, 0, None, 1, 0, 1, 0, _digest([4]))]


def test_slots_are_distinct_and_know_their_keys():
    keys = np.random.default_rng(1).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    keys[0, :50] = 3
    table = SlotTable(*keys)
    assert sorted(table.slots(*keys)) == list(range(5000))
    assert (table.slots(keys[0] + np.uint64(1), keys[1]) == -1).all()
    assert SlotTable(keys[0][:0], keys[1][:0]).slots(*keys).max() == -1
    with pytest.raises(ValueError):
        SlotTable(np.ones(2, np.uint64), np.ones(2, np.uint64))

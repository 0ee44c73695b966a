"""The Merkle manifest against one built from plain lists."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens.llm import manifest as manifests


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(digests: list[str]):
    """The root, and for each leaf the neighbours' digests on its way up."""
    ways, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for way, i in zip(ways, at):
            start = i // 3 * 3
            way.append(("".join(digests[start:i]), "".join(digests[i + 1 : start + 3])))
        at = [i // 3 for i in at]
        digests = [_hash(*digests[i : i + 3]) for i in range(0, len(digests), 3)]
    return digests[0], ways


@pytest.mark.parametrize("digits,sizes", [(1, [1, 2, 3, 4, 28]), (2, [82, 9, 10]), (6, [730, 5]), (2, [30])])
def test_manifest_equals_brute_force(spark, monkeypatch, digits, sizes):
    monkeypatch.setattr(manifests, "BLOCK_DIGITS", digits)
    names = [None, "", "B", "a", "é"][: len(sizes)]
    # Ids repeat now and then; a column is named like one of the helpers.
    rows = [(name, i // 2 if i < 4 else i, _hash(str(name), str(i)), i) for name, n in zip(names, sizes) for i in range(n)]
    leaves = spark.createDataFrame(rows, "source string, doc_id long, leaf string, held int").repartition(3)
    got = manifests.manifest(leaves).withColumn("folded", manifests.folded_root("leaf", "proof")).collect()

    by_source = defaultdict(list)
    for row in rows:
        by_source[row[0]].append(row)
    trees = [_tree([r[2] for r in sorted(by_source[name], key=lambda r: r[1:3])]) for name in names]
    root, above = _tree([subroot for subroot, _ in trees])
    expected = {}
    for name, (subroot, ways), last in zip(names, trees, above):
        for row, way in zip(sorted(by_source[name], key=lambda r: r[1:3]), ways):
            expected[row] = (subroot, root, way + last)
    assert {(r.source, r.doc_id, r.leaf, r.held): (r.subroot, r.root, [tuple(p) for p in r.proof]) for r in got} == expected
    assert len(got) == len(rows) and all(r.folded == root for r in got)


def test_no_rows(spark):
    assert manifests.manifest(spark.createDataFrame([], "source string, doc_id long, leaf string")).collect() == []


def test_row_digest_tells_null_empty_and_shifted_values_apart(spark):
    rows = [("é", 1), ("", 1), (None, 1), ("é1", None), ("2:é", 1)]
    df = spark.createDataFrame(rows, "a string, b int").select("a", "b", manifests.row_digest("a", F.col("b")).alias("h"))
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert [r.h for r in df.collect()] == [_hash(field(a), field(b)) for a, b in rows]


def test_an_altered_row_does_not_fold_to_the_root(spark):
    leaves = spark.range(20).select(F.lit("s").alias("source"), F.col("id").alias("doc_id"), manifests.row_digest("id").alias("leaf"))
    other = F.sha2(F.lit("other"), 256)
    assert manifests.manifest(leaves).where(manifests.folded_root(other, "proof") == F.col("root")).count() == 0

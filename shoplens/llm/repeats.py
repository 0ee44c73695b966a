"""Long passages that repeat across documents, by hashed windows of words.

No suffix tree is built.  The passages sought have one fixed length, so of a
tree only the nodes at that depth would count; the hash of each 50-word window
names such a node without the tree's memory.  Windows are dealt to tasks by a
stretch of their words: the 25-word run with the smallest hash, which
neighbouring windows share, so they travel together.  Groups too large for one
task are split by the whole 50 words.  Stretches that occur once in the corpus
cannot lead to a repeat; a filter drops them early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.columns import carries_columns
from shoplens.llm.count_filter import build_filter
from shoplens.llm.words import Words, read_words, window_hashes

#: Words of a passage.
DEPTH = 50
#: Suffix runs that one group may hold in memory.
GROUP_ROWS = 1 << 16
_NO_ID = np.iinfo(np.int64).max


def _suffixes(words: Words, depth: int) -> tuple[np.ndarray, ...]:
    """Row, start, path hash and group stretch of each suffix of ``depth`` words."""
    n, run = len(words.hashes), depth - depth // 2
    rows, starts = words.windows(depth)
    if not len(starts):
        return rows, starts, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    at = np.arange(n - run + 1)
    least = window_hashes(words.hashes, at, at + run)
    width, reach = depth - run + 1, 1
    while reach < width:  # smallest hash among the runs of each suffix
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return rows, starts, window_hashes(words.hashes, starts, starts + depth), least[starts]


def _run_starts(rows: np.ndarray, stretch: np.ndarray) -> np.ndarray:
    """Where a row or the stretch of its suffixes changes."""
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (stretch[1:] != stretch[:-1])
    return np.flatnonzero(new)


def repeated_starts(docs: DataFrame, depth: int = DEPTH, group_rows: int = GROUP_ROWS) -> DataFrame:
    """For each document, by id and text hash, the words at which a passage
    starts that also starts in a document with a smaller id."""

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for words in read_words(batch["text"], lower=False):
            rows, _, _, stretch = _suffixes(words, depth)
            yield stretch[_run_starts(rows, stretch)]

    spark = docs.sparkSession
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    seen = spark.sparkContext.broadcast(build_filter(docs.select("text"), keys_of, size // 80 + 1))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in read_words(batch["text"], lower=False):
                rows, starts, paths, stretch = _suffixes(words, depth)
                begin = _run_starts(rows, stretch)
                count = seen.value.counts(stretch[begin])
                often = seen.value.levels(stretch[begin]) > 1 if seen.value.least == 1 else np.ones(len(begin), bool)
                sizes = np.diff(np.append(begin, len(rows)))
                large = np.repeat(count > group_rows, sizes)
                keep = np.repeat(often, sizes)
                stretch = np.where(large, paths, stretch)[keep]
                rows, starts, paths = rows[keep], starts[keep], paths[keep]
                begin = _run_starts(rows, stretch)
                row = pa.array(words.row + rows[begin])
                cuts = np.append(begin, len(rows)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(stretch[begin].view(np.int64)),
                        batch["doc_id"].take(row),
                        batch["version"].take(row),
                        pa.array((starts - words.first[rows])[begin].astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(cuts), pa.array(paths.view(np.int64))),
                    ],
                    ["stretch", "doc_id", "version", "start", "paths"],
                )

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find the first owner of every node; ``held`` has those of the last group."""
        last, held, owners = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch["stretch"].to_numpy()
            ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()
            sizes = np.diff(batch["paths"].offsets.to_numpy())
            paths = batch["paths"].flatten().to_numpy()
            docs_of = np.repeat(ids, sizes)
            carried = len(held) if group[0] == last else 0
            every, where = np.unique(np.concatenate([held[:carried], paths]), return_inverse=True)
            first = np.full(len(every), _NO_ID)
            np.minimum.at(first, where, np.concatenate([owners[:carried], docs_of]))
            again = first[where[carried:]] < docs_of
            tail = np.repeat(group == group[-1], sizes)
            ends = np.unique(where[carried:][tail])
            if carried and group[0] == group[-1]:
                ends = np.union1d(ends, where[:carried])
            last, held, owners = group[-1], every[ends], first[ends]

            row = np.repeat(np.arange(batch.num_rows), sizes)
            inside = np.arange(len(paths)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            starts = (batch["start"].to_numpy()[row] + inside)[again]
            hit, counts = np.unique(row[again], return_counts=True)
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            taken = pa.array(hit)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(taken),
                    batch["version"].take(taken),
                    pa.ListArray.from_arrays(offsets, pa.array(starts.astype(np.int32))),
                ],
                ["doc_id", "version", "starts"],
            )

    ids = "doc_id long, version long"
    return (
        docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
        .mapInArrow(deal, f"stretch long, {ids}, start int, paths array<long>")
        .repartition("stretch")
        .sortWithinPartitions("stretch", F.asc_nulls_last("doc_id"))
        .mapInArrow(nodes, f"{ids}, starts array<int>")
        .groupBy("doc_id", "version")
        .agg(F.flatten(F.collect_list("starts")).alias("starts"))
    )


@carries_columns("doc_id", "text")
def remove_repeats(docs: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``docs`` with ``kept`` (the text without repeated passages, its words
    joined by blanks), ``n_words`` and ``n_removed``.

    A word goes if a passage of ``depth`` words around it also starts in a
    document with a smaller id; passages are judged on the texts as given.
    Documents without id come last.  Null and shorter texts lose nothing.
    Columns of these names are replaced, all others are kept.
    """

    @F.arrow_udf("kept string, n_words long, n_removed long")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, begins in zip(texts, starts):
            words = (text.as_py() or "").encode().split()
            n = len(words)
            if begins.is_valid:
                at = begins.values.to_numpy()
                change = np.bincount(at, minlength=n + 1) - np.bincount(at + depth, minlength=n + 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:n] == 0)]
            out.append({"kept": b" ".join(words).decode(), "n_words": n, "n_removed": n - len(words)})
        return pa.array(out, pa.struct([("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    found = repeated_starts(docs, depth).withColumnsRenamed({"doc_id": "_id", "version": "_found"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_version") == F.col("_found"))
    return (
        docs.withColumn("_version", F.xxhash64("text"))
        .join(found, same, "left")
        .withColumn("_cut", cut("text", "starts"))
        .select(*docs.columns, "_cut.*")
    )


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

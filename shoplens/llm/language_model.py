"""Log probabilities of texts under a bigram model held in a Bloom filter.

The filter keeps the quantised counts of all words and word pairs of the
training texts.  It grows with them and is broadcast in parts of bounded size,
one after the other; each part scores the words whose counts it holds.  A
word's probability after the word before it mixes the pair's share with the
word's own share.

Beside the model, each text gets an exact unigram score.  Counts of frequent
words are broadcast in a table of bounded size; the rare words of the texts
are joined with their counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.columns import carries_columns
from shoplens.llm.count_filter import build_parts, in_segment_of
from shoplens.llm.samples import held_out
from shoplens.storage import staged
from shoplens.llm.words import Words, mix, read_words

#: Stands for the end of a text, which is counted as a word.
END = np.uint64(0x9D5F3C1B7A2E4681)
#: Most frequent words that are broadcast with their exact counts.
TABLE_ROWS = 1 << 19
#: Chunks of text whose words a task counts before it sends them on.
_CHUNKS = 200
#: Weight of a word's own share beside the counts of pairs.
PRIOR = 20.0


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and ends in text order, and the bounds of the rows."""
    first = words.first + np.arange(words.n_rows + 1)
    return np.insert(words.hashes, words.first[1:], END), first


def _known(tokens: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each token is among the sorted ``frequent`` words, and where."""
    if not len(frequent):
        return np.zeros(len(tokens), bool), np.zeros(len(tokens), np.int64)
    at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
    return frequent[at] == tokens, at


def _pairs(tokens: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Each token with the one before it; an end stands before every text.

    Pairs that end in a rare word (not ``known``) lie in the word's segment.
    """
    before = np.concatenate([[END], tokens[:-1]])
    pairs = mix(before * np.uint64(3) + tokens)
    return np.where(known, pairs, in_segment_of(pairs, tokens))


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each ``word`` hash, ends included, in column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def send() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["word", "n"])

        for batch in batches:
            for words in read_words(batch["text"]):
                held.append(_tokens(words)[0])
                if len(held) == _CHUNKS:
                    yield send()
        if held:
            yield send()

    parts = texts.select("text").mapInArrow(count, "word long, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words, sorted by hash, with their counts.

    All words from the lowest power of two on that leaves at most
    ``TABLE_ROWS`` of them.
    """
    power = F.floor(F.log2("n")).cast("int")
    sizes = dict(counts.groupBy(power.alias("power")).count().collect())
    least, held = max(sizes, default=0) + 1, 0
    while least > 0 and held + sizes.get(least - 1, 0) <= TABLE_ROWS:
        least -= 1
        held += sizes.get(least, 0)
    table = counts.where(F.col("n") >= 2**least).toArrow()
    words = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], table["n"].to_numpy()[order]


def _part_scores(model: Broadcast, table: Broadcast, below: float) -> Callable[..., Column]:
    """A function of a text column that gives its exact unigram counts and the
    share of its score that the part of the filter in ``model`` holds."""

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double, rare array<long>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen, (frequent, n_frequent) = model.value, table.value
        for texts in batches:
            found: list[list[np.ndarray]] = [[] for _ in range(5)]
            rare: list[np.ndarray] = []
            for words in read_words(texts):
                tokens, first = _tokens(words)
                own = np.zeros(len(tokens))
                known, at = _known(tokens, frequent)
                own[known] = n_frequent[at[known]]
                exact = np.where(known, np.log10((own + 0.5) / below), 0.0)
                there = ~known & seen.holds(tokens)
                own[there] = seen.counts(tokens[there])
                # Words counted in other parts set no bound here.
                bound = np.where(known | there, own, np.inf)
                before = np.concatenate([[0.0], bound[:-1]])
                before[first[:-1]] = bound[first[1:] - 1]  # the count of ends
                pairs = _pairs(tokens, known)
                here = seen.holds(pairs)
                both = np.minimum(seen.counts(pairs[here]), np.minimum(before, own)[here])
                # The words before are the text's own words and its end, in another order.
                chance = np.ones(len(tokens))
                chance[here] = (both + PRIOR * (own[here] + 0.5) / below) / (own[here] + PRIOR)
                sums = lambda x, first=first: np.add.reduceat(x, first[:-1])
                for column, values in zip(
                    found, (np.diff(first), sums(known.astype(np.int64)), sums(exact), sums(np.log10(chance)), sums((~known).astype(np.int64)))
                ):
                    column.append(values)
                rare.append(tokens[~known].view(np.int64))
            n, n_known, base, log, n_rare = (np.concatenate([np.zeros(0), *c]) for c in found)
            offsets = pa.array(np.concatenate([[0], np.cumsum(n_rare)]).astype(np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *rare])))
            columns = [pa.array(n.astype(np.int64)), pa.array(n_known.astype(np.int64)), pa.array(base), pa.array(log), lists]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "base_score", "score", "rare"])

    return score


@carries_columns("doc_id", "text")
def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known`` (tokens that occur in the
    ``training`` texts), ``train_tokens``, ``base_score`` and ``score``.

    Both scores are sums of log10 probabilities over the words and the end of
    the whole text; ``base_score`` is the exact unigram score, ``score`` the
    model's.  Null counts as an empty text, which has just its end.  Columns of
    these names are replaced.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    spark = docs.sparkSession
    counts = staged(count_words(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for words in read_words(batch["text"]):
            tokens, _ = _tokens(words)
            yield tokens
            yield _pairs(tokens, _known(tokens, table.value[0])[0])

    below = total + 0.5 * (distinct + 1)
    table = spark.sparkContext.broadcast(_frequent(counts))
    parts = build_parts(training.select("text"), keys_of, 2 * total)
    version = F.xxhash64("text").alias("_version")
    model = spark.sparkContext.broadcast(next(parts))
    score = _part_scores(model, table, below)
    first = staged(docs.select("doc_id", version, score("text").alias("s")).distinct(), "text-scores")
    others = None
    for part in parts:
        model.unpersist()
        model = spark.sparkContext.broadcast(part)
        more = _part_scores(model, table, below)("text")["score"].alias("more")
        more = staged(docs.select("doc_id", version, more).groupBy("doc_id", "_version").agg(F.max("more").alias("more")), "text-scores")
        others = more if others is None else others.unionAll(more)
    rare = (
        first.select("doc_id", "_version", F.explode("s.rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy(F.col("doc_id").alias("_id"), F.col("_version").alias("_rare"))
        .agg(
            F.count("n").alias("known"),
            F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(float(below)))).alias("base"),
        )
    )
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    scores = first.join(rare, same("doc_id", "_id") & same("_version", "_rare"), "left").select(
        F.col("doc_id").alias("_id"),
        F.col("_version").alias("_scored"),
        "s.n_tokens",
        (F.col("s.n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("s.base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        "s.score",
    )
    if others is not None:
        more = others.groupBy(F.col("doc_id").alias("_more_id"), F.col("_version").alias("_more")).agg(F.sum("more").alias("more"))
        scores = scores.join(more, same("_id", "_more_id") & same("_scored", "_more")).select(
            *(c for c in scores.columns if c != "score"), (F.col("score") + F.col("more")).alias("score")
        )
    return (
        docs.withColumn("_version", version)
        .join(scores, same("doc_id", "_id") & same("_version", "_scored"))
        .select(*docs.columns, *added)
    )


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of every document by the texts of those not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("held_out", held_out("doc_id", folds=5))
    scored = score_texts(docs, docs.where(~F.col("held_out")))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )

"""Toxicity grades by cumulative-link ordinal regression on sparse words.

A text's words and word beginnings that tell toxic from clean training texts
are its features, so inflected forms of a word count too.
One weight vector serves every grade; ordered thresholds split its score:
P(grade >= k) = sigmoid(weights . features - threshold[k]).  The sum of these
probabilities is the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.samples import held_out, labelled_texts
from shoplens.llm.words import NOT_ALPHANUMERIC, Words, mix, read_words

#: Word beginnings of these many bytes are features beside the whole words.
BEGINNINGS = (4, 5, 6, 7, 8)


@dataclass
class ToxicityModel:
    words: np.ndarray  # sorted hashes of the words that count
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one for each grade above 0

    def at_least(self, texts: pa.Array) -> np.ndarray:
        """P(grade >= k) by text and k = 1, 2, ...; null counts as empty."""
        out = np.zeros((len(texts), len(self.thresholds)))
        for first, matrix in _counts(texts, self.words):
            score = np.log1p(matrix) @ self.weights
            out[first : first + len(score)] = _sigmoid(score[:, None] - self.thresholds)
        return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature hashes in text order, with the bounds of each row, by kind."""
    yield words.hashes, words.first
    sizes = words.ends - words.starts
    for n in BEGINNINGS:
        long = np.flatnonzero(sizes >= n)
        code = np.full(len(long), n, np.uint64)
        for k in range(n):
            code = code * np.uint64(257) + words.data[words.starts[long] + k]
        yield mix(code), np.searchsorted(long, words.first)


def _counts(texts: pa.Array, known: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """How often each known feature occurs, by text: first row and dense counts."""
    for words in read_words(texts, gaps=NOT_ALPHANUMERIC):
        matrix = np.zeros((words.n_rows, len(known)))
        if len(known):
            for hashes, first in _features(words):
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = np.flatnonzero(known[at] == hashes)
                np.add.at(matrix, (np.searchsorted(first, hit, side="right") - 1, at[hit]), 1)
        yield words.row, matrix


def telling_words(texts: pa.Array, toxic: np.ndarray, least_z: float = 5.0) -> np.ndarray:
    """Sorted hashes of the features that are more frequent in toxic texts, by
    a likelihood-ratio test on document counts of at least ``least_z`` sigma."""
    found: list[list[np.ndarray]] = [[], []]
    for words in read_words(texts, gaps=NOT_ALPHANUMERIC):
        kinds = list(_features(words))
        for i in range(words.n_rows):
            own = np.concatenate([hashes[first[i] : first[i + 1]] for hashes, first in kinds])
            found[int(toxic[words.row + i])].append(np.unique(own))
    keys, counts = zip(
        *(np.unique(np.concatenate([np.zeros(0, np.uint64), *x]), return_counts=True) for x in found)
    )
    clean = np.zeros(len(keys[1]))
    _, here, there = np.intersect1d(keys[1], keys[0], assume_unique=True, return_indices=True)
    clean[here] = counts[0][there]
    n_clean, n_toxic = max(len(found[0]), 1), max(len(found[1]), 1)
    both = (clean + counts[1]) / (n_clean + n_toxic)

    def surprise(n: np.ndarray, total: int) -> np.ndarray:
        """n log(n / expected), with the texts that lack the feature."""
        rest = total - n
        return n * np.log(np.maximum(n, 1e-9) / (both * total)) + rest * np.log(
            np.maximum(rest, 1e-9) / np.maximum((1 - both) * total, 1e-9)
        )

    ratio = 2 * (surprise(counts[1], n_toxic) + surprise(clean, n_clean))
    return keys[1][(ratio >= least_z**2) & (counts[1] / n_toxic > clean / n_clean)]


def severity_grades(texts: pa.Array, toxic: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Grade 0 for clean texts; toxic ones get 2 if they hold more of the
    telling words than the median toxic text, else 1."""
    amount = np.zeros(len(texts))
    for first, matrix in _counts(texts, words):
        amount[first : first + len(matrix)] = matrix.sum(axis=1)
    middle = np.median(amount[toxic == 1]) if (toxic == 1).any() else 0
    return np.where(toxic == 1, 1 + (amount > middle), 0)


def train(texts: pa.Array, grades: np.ndarray, words: np.ndarray, steps: int = 600) -> ToxicityModel:
    """Fit shared weights and ordered thresholds to grades 0, 1, 2, ...

    Plain gradient descent with a small penalty on the weights.  Without a
    telling word or a graded text the thresholds alone give the base rates.
    """
    top = max(int(grades.max(initial=0)), 1)
    x = np.zeros((len(texts), len(words)))
    for first, matrix in _counts(texts, words):
        x[first : first + len(matrix)] = np.log1p(matrix)
    reached = grades[:, None] >= np.arange(1, top + 1)
    rates = (reached.sum(axis=0) + 0.5) / (len(grades) + 1)
    thresholds, weights = np.log(1 / rates - 1), np.zeros(len(words))
    for _ in range(steps if len(texts) else 0):
        wrong = _sigmoid((x @ weights)[:, None] - thresholds) - reached
        weights -= 4 * (x.T @ wrong.sum(axis=1) / len(texts) + 1e-4 * weights)
        thresholds = np.maximum.accumulate(thresholds + 4 * wrong.mean(axis=0))
    return ToxicityModel(words, weights, thresholds)


def fit(docs: DataFrame, labels: DataFrame, rows: int = 6000) -> ToxicityModel:
    """Train on at most ``rows`` documents that ``labels.toxic`` marks."""
    sample = labelled_texts(docs, labels, "toxic", rows)
    texts, toxic = sample["text"].combine_chunks(), (sample["label"].to_numpy() > 0).astype(int)
    words = telling_words(texts, toxic)
    return train(texts, severity_grades(texts, toxic, words), words)


def grade_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (probability of any toxicity), ``severity``
    (expected grade) and ``predicted`` (1 if toxic).

    Whole texts are read; null and empty texts are graded by the base rates.
    Columns of these names are replaced, all others are kept.
    """

    @F.arrow_udf("array<double>")
    def at_least(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(list(model.at_least(texts)), pa.list_(pa.float64()))

    graded = docs.withColumn("severity", at_least("text"))
    graded = graded.withColumn("score", F.col("severity")[0])
    graded = graded.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    return graded.withColumn("severity", F.aggregate("severity", F.lit(0.0), lambda a, b: a + b))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, by a model of the documents not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    graded = grade_toxicity(docs.select("doc_id", "text"), model)
    return graded.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted", "severity")

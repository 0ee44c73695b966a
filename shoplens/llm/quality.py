"""Text quality by supervised subword embeddings.

Every word, every pair of neighbouring words and every run of three or four
bytes inside a word has a learned vector, found by hashing.  A document is the
mean of its vectors; a softmax layer turns the mean into class probabilities.
Vectors and layer are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.samples import held_out, labelled_texts
from shoplens.llm.words import Words, mix, read_words

BUCKET_BITS = 18
_REPEATED = 0  # the bucket of "this word repeats the one before it"


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature buckets in text order, each kind with the bounds of its rows."""
    found = [(_buckets(words.hashes), words.first)]
    rows, second = words.windows(2)
    second = second + 1
    before, after = words.hashes[second - 1], words.hashes[second]
    pairs = _buckets(mix(before * np.uint64(3) + after))
    pairs[before == after] = _REPEATED
    found.append((pairs, np.searchsorted(rows, np.arange(words.n_rows + 1))))

    sizes = words.ends - words.starts
    skipped = words.starts - (np.cumsum(sizes) - sizes)
    position = np.arange(int(sizes.sum())) + np.repeat(skipped, sizes)
    left = np.repeat(words.ends, sizes) - position
    row_start = np.append(words.starts, len(words.data))[words.first]
    for n in (3, 4):
        at = position[left >= n]
        code = np.full(len(at), n, np.uint64)
        for k in range(n):
            code = (code << np.uint64(8)) | words.data[at + k]
        code *= np.uint64(0x9E3779B97F4A7C15)
        found.append((_buckets(code ^ (code << np.uint64(29))), np.searchsorted(at, row_start)))
    return found


@dataclass
class QualityModel:
    """What scoring needs of the trained vectors: each bucket's share of the
    difference between the two class scores, and the difference of the biases."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; null counts as empty."""
        out = np.zeros(len(texts))
        for words in read_words(texts):
            total, n = np.zeros(words.n_rows), np.zeros(words.n_rows)
            for buckets, bounds in features(words):
                sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
                total += np.diff(sums[bounds])
                n += np.diff(bounds)
            margin = total / np.maximum(n, 1) + self.bias
            out[words.row : words.row + words.n_rows] = 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        return out


def train(
    texts: pa.Array, labels: np.ndarray, dimensions: int = 8, steps: int = 16000, rate: float = 1.0
) -> QualityModel:
    """Learn from texts labelled 0 or 1, each seen equally often in ``steps``.

    The result depends only on the rows and their order.  Without rows every
    text scores 0.5.
    """
    documents = []
    for words in read_words(texts):
        kinds = features(words)
        for i in range(words.n_rows):
            ids = np.concatenate([b[bounds[i] : bounds[i + 1]] for b, bounds in kinds])
            documents.append((*np.unique(ids, return_counts=True), max(len(ids), 1)))
    rng = np.random.default_rng(11)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, dimensions)).astype(np.float32) / dimensions
    layer, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    epochs = -(-steps // max(len(documents), 1)) if documents else 0
    steps, done = epochs * len(documents), 0
    for _ in range(epochs):
        for i in rng.permutation(len(documents)):
            ids, counts, n = documents[i]
            share = (counts / n).astype(np.float32)
            own = vectors[ids]
            mean = share @ own
            scores = mean @ layer + bias
            wrong = np.exp(scores - scores.max())
            wrong /= wrong.sum()
            wrong[labels[i]] -= 1
            step = rate * (1 - done / steps)
            vectors[ids] = own - step * np.outer(share, layer @ wrong)
            layer -= step * np.outer(mean, wrong)
            bias -= step * wrong
            done += 1
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> QualityModel:
    """Train on at most ``rows`` documents that ``labels.quality`` marks."""
    sample = labelled_texts(docs, labels, "quality", rows)
    label = (sample["label"].to_numpy() > 0).astype(int)
    return train(sample["text"].combine_chunks(), label)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted``.

    Whole texts are read; null and empty texts get the score of a text without
    words.  Columns of these names are replaced, all others are kept.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores(texts), pa.float64())

    scored = docs.withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, by a model of the documents not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")

"""From raw documents to a training mix, in five stages.

Each stage takes and returns documents (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``) and is written as Parquet before the next one starts,
so an interrupted run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, mixing, near_duplicates, personal_data, quality
from shoplens.llm.columns import carries_columns
from shoplens.storage import staged


@carries_columns("doc_id", "text", argument=1)
def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the texts that the quality classifier rejects."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id.

    A document without id stays only if no near copy has one.
    """
    return near_duplicates.one_of_each_group(docs)


@carries_columns("doc_id", "text", argument=1)
def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents of which a twentieth or more is benchmark text."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.mark_contamination(docs, benchmark).where("not contaminated").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", personal_data.redact(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The final mix: a row for each copy taken, numbered by ``copy``."""
    return mixing.copies_in_mix(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_texts),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

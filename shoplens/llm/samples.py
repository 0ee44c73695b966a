"""Labelled texts that classifiers learn from."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str, folds: int = 3) -> Column:
    """Whether a document belongs to the fold that no model may learn from.

    The fold follows from the id alone: CRC-32 of its decimal text, remainder
    1.  A document without id is never held out.
    """
    crc = F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"))
    return F.coalesce(crc % folds == 1, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int = 4000) -> pa.Table:
    """At most ``rows`` labelled texts, as columns ``text`` and ``label``.

    The rows with the smallest hashes of ``doc_id`` are taken, so reruns agree
    and the sample is spread evenly.  Held-out documents and rows without text
    or label are left out.  The bound keeps the sample fit for one machine.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return (
        docs.where(F.col("text").isNotNull())
        .select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "text", "label")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending"), ("text", "ascending")])
        .select(["text", "label"])
    )

"""Labelled documents for training, and the share of documents that is kept out of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is trained on at most, chosen by a hash of their ids.
TRAINING_DOCS = 10_000


def held_out(doc_id: Column) -> Column:
    """Whether a document is one of the fifth that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label_col: str, limit: int = TRAINING_DOCS) -> DataFrame:
    """``text, label`` of up to ``limit`` labelled documents that are not held out, in one partition; null labels are skipped.

    All tasks search the documents, and only the chosen ones move to the task that trains.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label_col).cast("double").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").repartition(1)

"""From raw documents to token ids for training a language model.

``STAGES`` are applied in order.  Each takes the session, the documents its predecessor kept and the
folder of the input tables, and returns documents with the same columns; the last returns token ids.

Documents without a text, or with an empty one, break the quality rules and go with the first stage.  Rows that
repeat an id stay or go together.  An empty table passes through all stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenledger.llm import decontamination, near_duplicates, quality_rules, secret_scan, sentencepiece_codec
from tokenledger.llm.queries import tokenizer_pieces
from tokenledger.llm.tables import keep, read_table, shared_folder, small

#: Percentage of their shingles that two documents share at least for one of them to be dropped.
NEAR_DUPLICATE_PERCENT = 80


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not listed; those without an id stay.  Texts are shuffled only if many ids are listed."""
    return docs.join(small(keep(ids.select("doc_id").distinct())), "doc_id", "left_anti").select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.judge(docs).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return _without(docs, near_duplicates.near_duplicates(docs, min_percent=NEAR_DUPLICATE_PERCENT).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    return _without(docs, decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts, and bring the stored length in line."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    return sentencepiece_codec.encode_texts(docs, tokenizer_pieces())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each result is written and read again by the next."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The operators applied to a folder of corpus tables; each function takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenledger.llm import (
    decontamination,
    exact_duplicates,
    html_text,
    near_duplicates,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scan,
    sentencepiece_codec,
    token_alignment,
    toxicity,
    vector_clusters,
    wordpieces,
)
from tokenledger.llm.sentencepiece_codec import SPACE, Pieces
from tokenledger.llm.tables import read_table


def tokenizer_pieces(model_path: str | None = None) -> Pieces:
    """Pieces of a SentencePiece model file, by default the one in the folder that TOKENIZER_DIR names."""
    return Pieces.from_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), min_percent=85)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document, and whether the quality rules keep it."""
    judged = quality_rules.judge(read_table(spark, data_dir, "documents"), columns=["doc_id"])
    measures = [F.col(f"measures.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("row.doc_id", *measures, "base_failed", "kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and word pieces of each document.

    The pieces are those of a SentencePiece vocabulary, in which a leading space marks the start of a word.
    """
    pieces = tokenizer_pieces().scored
    vocabulary = [piece[1:] if piece.startswith(SPACE) else wordpieces.CONTINUED + piece for piece in pieces if piece != SPACE]
    return wordpieces.count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item."""
    return decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, tokens and keys in each document."""
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and telephone numbers in each document."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and whether they decode to the same text."""
    return sentencepiece_codec.encode_texts(read_table(spark, data_dir, "documents"), tokenizer_pieces())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document."""
    return quality_classifier.classify_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def token_links(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model overlap in each document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, data_dir, "documents")
    return token_alignment.align_tokenizers(documents, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each embedding, and its distance from the centroid."""
    return vector_clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of documents with the same text that each document belongs to."""
    return exact_duplicates.exact_duplicates(read_table(spark, data_dir, "documents"))

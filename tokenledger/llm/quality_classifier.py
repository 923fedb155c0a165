"""A quality classifier: logistic regression on hashed word n-grams, trained one document at a time.

Training follows the regularised leader: each weight has its own learning rate, and weights with
little evidence stay exactly 0.  A score is a sparse dot product of the weights with a document's
n-gram frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.llm.labelled import held_out, training_texts
from tokenledger.llm.words import LETTERS_OR_MARKS, ngram_hashes, text_column, word_blocks, word_hashes

BITS = 20
ROUNDS = 4
RATE, SMOOTHING = 0.5, 1.0
L1, L2 = 0.02, 0.1
#: Frequencies are small numbers; this brings them to a size the learning rate suits.
SCALE = 20.0
THRESHOLD = 0.3

_SAME_AS_BEFORE = 0  # all words that repeat the one before them share this feature
_BIAS = 1


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block of rows: all rows' features (words and pairs of words), and where each row's begin."""
    mask = np.uint64((1 << BITS) - 1)
    for words in word_blocks(texts, lower=True, kind=LETTERS_OR_MARKS):
        hashes, row = word_hashes(words), words.row
        pairs = ngram_hashes(hashes, 2) & mask
        pairs[hashes[1:] == hashes[:-1]] = _SAME_AS_BEFORE
        within = row[1:] == row[:-1]
        features = np.empty((len(hashes), 2), np.int32)
        features[:, 0] = hashes & mask
        features[:, 1] = features[:, 0]  # a row's last word has no pair and counts twice
        features[:-1, 1][within] = pairs[within]
        yield features.ravel(), 2 * words.row_bounds()


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Weights by feature."""
    examples = []
    for features, bounds in _features(texts):
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            found, counts = np.unique(features[first:last], return_counts=True)
            examples.append((np.append(found, _BIAS), np.append(SCALE * counts / max(1, last - first), 1.0).astype(np.float32)))
    gradients, squares = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(z, n):
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((SMOOTHING + np.sqrt(n)) / RATE + L2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(ROUNDS):
        for k in order.permutation(len(examples)):
            at, values = examples[k]
            z, n = gradients[at], squares[at]
            current = weights(z, n)
            slope = (_sigmoid(current @ values) - labels[k]) * values
            grown = n + slope * slope
            gradients[at] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / RATE * current
            squares[at] = grown
    return weights(gradients, squares).astype(np.float32)


def score(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of good quality for each text."""
    scores = [np.zeros(0)]
    for features, bounds in _features(texts):
        sums = np.append(0.0, np.cumsum(weights[features], dtype=float))
        sizes = np.maximum(1, np.diff(bounds))
        scores.append(_sigmoid(weights[_BIAS] + SCALE * np.diff(sums[bounds]) / sizes))
    return np.concatenate(scores)


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [batch for batch in batches if batch.num_rows]
    if batches:
        batch = pa.Table.from_batches(batches).sort_by("doc_id").combine_chunks().to_batches()[0]
        weights = train(text_column(batch, "text"), batch.column("label").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])


def classify_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    Trained on at most ``TRAINING_DOCS`` labelled documents; only their texts and labels are used, and none of the
    held-out fifth.  ``predicted`` is 1 from a score of ``THRESHOLD`` on, as rejecting a good document costs more than
    keeping a poor one.  Null and empty texts get the score of a text without words.  Every row gives a row; without
    labelled documents, all scores are 0.5.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    model = training_texts(texts, labels, label_col).mapInArrow(_trained, "weights binary").first()
    weights = np.frombuffer(model[0], np.float32) if model else np.zeros(1 << BITS, np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score(text_column(batch, "text"), shared.value))], ["doc_id", "score"])

    found = texts.mapInArrow(scored, "doc_id long, score double")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

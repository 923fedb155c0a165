"""Toxicity scores from many weak signals.

Voters are short word lists and patterns: the start of a word, or a whole word, that occurs in a
document once, or more often.  A generative model takes each document's true label as unknown, the given
label as one more opinion, and estimates how often every voter speaks up on toxic and on other
documents; voters that say the same are correlated and share their weight.  The labels it infers
train a linear classifier on how often each pattern occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.llm.labelled import held_out, training_texts
from tokenledger.llm.words import LETTERS, span_hashes, text_column, word_blocks

#: Insults by language; each list is one voter.
LEXICONS = {
    "en": "idiot idiots moron morons stupid scum trash loser losers pathetic worthless disgusting clown dumb jerk bastard",
    "es": "idiota idiotas estúpido estúpida imbécil basura asqueroso patético inútil payaso tonto escoria",
    "fr": "idiot idiote imbécile stupide ordure minable dégoûtant débile crétin connard salaud",
    "de": "idiot idioten dummkopf abschaum trottel arschloch erbärmlich wertlos widerlich versager clown",
}
#: Bytes at the start of a word that make a pattern, besides the whole word.
PREFIXES = (5, 6, 7, 8)
MAX_PATTERNS = 400
MIN_DOCS = 8
#: Patterns are looked for among those at least so much more frequent in toxic documents.
MIN_RATIO = 4.0
THRESHOLD = 0.5

_BITS = 22


@dataclass
class Model:
    patterns: np.ndarray  # sorted hashes
    weights: np.ndarray  # by form of use (see _uses) and pattern
    length_weight: float  # of the logarithm of the number of words: long texts hold more by chance
    bias: float


def _patterns(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Per block of rows: its first row, all pattern hashes (a row for each kind), each word's row, and the number of rows."""
    for words in word_blocks(texts, lower=True, kind=LETTERS):
        starts, ends = words.starts, words.ends
        cuts = [np.minimum(starts + size, ends) for size in PREFIXES]
        hashes = span_hashes(words.data, starts, ends, *cuts)
        for kind, size in enumerate(PREFIXES, 1):
            hashes[kind] = np.where(ends - starts > size, hashes[kind] + np.uint64(kind), hashes[0])
        yield words.first_row, hashes, words.row, words.n_rows


def _counts(texts: pa.Array, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each pattern occurs in each text, and the logarithm of each text's length."""
    out, lengths = np.zeros((len(texts), len(patterns)), np.float32), [np.zeros(0)]
    for first, rows, at, values, length in _occurrences(texts, patterns):
        out[first + rows, at] = values
        lengths.append(length)
    return out, np.concatenate(lengths)


def _occurrences(texts: pa.Array, patterns: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of rows: its first row; row, pattern and count of what occurs in it; the logarithm of each row's words."""
    mask = np.uint64((1 << _BITS) - 1)
    may_match = np.zeros(1 << _BITS, dtype=bool)
    may_match[patterns & mask] = True
    for first, hashes, row, n_rows in _patterns(texts):
        kinds, words = np.nonzero(may_match[hashes & mask])
        found = hashes[kinds, words]
        at = np.minimum(np.searchsorted(patterns, found), max(0, len(patterns) - 1))
        same = patterns[at] == found if len(patterns) else np.zeros(0, bool)
        once = np.unique(np.stack([words[same], at[same]]), axis=1)  # a short word is its own start
        pairs, values = np.unique(np.stack([row[once[0]], once[1]]), axis=1, return_counts=True)
        yield first, pairs[0], pairs[1], values, np.log1p(np.bincount(row, minlength=n_rows))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _mine(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Hashes of the patterns that tell toxic from other documents best."""
    mask = np.uint64((1 << _BITS) - 1)
    seen = np.zeros((2, 1 << _BITS), np.float32)
    for first, hashes, row, n_rows in _patterns(texts):
        bounds = np.searchsorted(row, np.arange(n_rows + 1))
        for k in range(n_rows):
            own = np.unique(hashes[:, bounds[k] : bounds[k + 1]] & mask)
            seen[int(labels[first + k] > 0.5), own] += 1
    n_other, n_toxic = np.maximum(1, np.bincount((labels > 0.5).astype(int), minlength=2))
    ratio = (seen[1] + 0.1) / n_toxic / ((seen[0] + 0.5) / n_other)
    gain = (seen[1] / n_toxic - seen[0] / n_other) * np.log(ratio)
    gain[(seen[1] < MIN_DOCS) | (ratio < MIN_RATIO)] = 0
    best = np.argsort(-gain, kind="stable")[:MAX_PATTERNS]
    wanted = np.zeros(1 << _BITS, bool)
    wanted[best[gain[best] > 0]] = True
    found = [hashes[wanted[hashes & mask]] for _, hashes, _, _ in _patterns(texts)]
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))


def _uses(counts: np.ndarray) -> np.ndarray:
    """What a pattern's count says: that it occurs once, more often, and how often."""
    return np.stack([counts == 1, counts > 1, np.log1p(counts)]).astype(np.float32)


def infer_labels(votes: np.ndarray, opinion: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability of label 1 for each row of a 0/1 vote table.

    ``opinion`` is the probability that the given label alone suggests.  Each voter's rates of speaking up under
    either label are estimated in turn with the labels; silence says nothing.  Correlations are measured within the
    labels, and a voter counts by one over the number of voters that it agrees with, itself included.
    """
    given = np.log(opinion / (1 - opinion))
    belief = opinion.astype(float)
    for _ in range(rounds):
        totals = np.array([(1 - belief).sum(), belief.sum()]) + 2
        rates = np.stack([(1 - belief) @ votes + 0.5, belief @ votes + 0.5]) / totals[:, None]
        rest = votes - np.outer(1 - belief, rates[0]) - np.outer(belief, rates[1])
        spread = np.sqrt((rest**2).sum(0)) + 1e-9
        share = 1 / np.maximum(1, (((rest.T @ rest) / np.outer(spread, spread)) ** 2).sum(0))
        belief = _sigmoid(given + votes @ (share * np.log(rates[1] / rates[0])))
    return belief


def _fit(features: np.ndarray, labels: np.ndarray, rounds: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression with a small penalty on large weights, by accelerated gradient steps."""
    weights = np.zeros(features.shape[1] + 1)
    table = np.hstack([features, np.ones((len(features), 1))])
    step = 4 * len(table) / max(1e-9, np.linalg.norm(table.T @ table, 2))
    ahead, last = weights, weights
    for k in range(rounds):
        slope = table.T @ (_sigmoid(table @ ahead) - labels) / len(table) + 1e-4 * np.append(ahead[:-1], 0)
        weights = ahead - step * slope
        ahead, last = weights + k / (k + 3) * (weights - last), weights
    return weights[:-1], float(weights[-1])


def train(texts: pa.Array, labels: np.ndarray) -> Model:
    mined = _mine(texts, labels)
    words = {name: pa.array([listed], pa.large_string()) for name, listed in LEXICONS.items()}
    lists = {name: np.unique(np.concatenate([hashes[0] for _, hashes, _, _ in _patterns(text)])) for name, text in words.items()}
    patterns = np.unique(np.concatenate([mined, *lists.values()]))
    counts, lengths = _counts(texts, patterns)
    known = np.isin(patterns, mined)
    by_list = [counts[:, np.isin(patterns, listed)].sum(1) for listed in lists.values()]
    once, more, _ = _uses(np.hstack([counts[:, known], np.stack(by_list, axis=1)]))
    nothing = ~counts.any(axis=1, keepdims=True)
    inferred = infer_labels(np.hstack([once, more, nothing]).astype(np.float32), 0.1 + 0.8 * labels)
    weights, bias = _fit(np.hstack([*_uses(counts), lengths[:, None]]), inferred)
    return Model(patterns, weights[:-1].reshape(3, -1), weights[-1], bias)


def score(texts: pa.Array, model: Model) -> np.ndarray:
    total = np.full(len(texts), model.bias)
    for first, rows, at, values, length in _occurrences(texts, model.patterns):
        total[first : first + len(length)] += model.length_weight * length
        np.add.at(total, first + rows, (_uses(values) * model.weights[:, at]).sum(0))
    return _sigmoid(total)


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [batch for batch in batches if batch.num_rows]
    if batches:
        batch = pa.Table.from_batches(batches).sort_by("doc_id").combine_chunks().to_batches()[0]
        model = train(text_column(batch, "text"), batch.column("label").to_numpy())
        columns = [pa.array([model.patterns.view(np.int64)]), pa.array([[*model.weights.ravel(), model.length_weight, model.bias]])]
        yield pa.RecordBatch.from_arrays(columns, ["patterns", "weights"])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    Trained on at most ``TRAINING_DOCS`` labelled documents; only their texts and labels are used, and none of the
    held-out fifth.  ``predicted`` is 1 from a score of ``THRESHOLD`` on.  Null and empty texts get the score of a text
    without any pattern.  Every row gives a row; without labelled documents, all scores are 0.5 and none is predicted toxic.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    training = training_texts(texts, labels, label_col)
    row = training.mapInArrow(_trained, "patterns array<long>, weights array<double>").first()
    patterns, weights = (np.array(row[0], np.int64), np.array(row[1])) if row else (np.zeros(0, np.int64), np.array([0, -1e-9]))
    model = Model(patterns.view(np.uint64), weights[:-2].reshape(3, -1), weights[-2], weights[-1])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score(text_column(batch, "text"), shared.value))], ["doc_id", "score"])

    found = texts.mapInArrow(scored, "doc_id long, score double")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

"""Secrets in texts: fixed rules, and a small convolutional network for what the rules miss.

The rules find assigned passwords and tokens, access key ids and long hexadecimal strings.  Every
other string that looks random is a candidate for the network, which reads all its characters, in
windows, and those around it.  It is trained on findings of the rules without their keywords, on random strings in
other alphabets, and on ordinary words, paths and numbers in the same places.  Strings that look random
but match no rule are never examples of ordinary ones.  All examples count.  The network is calibrated on a part that it
did not see, and its threshold keeps the recall asked for there.
"""

from __future__ import annotations

import re
from base64 import b32encode, b64encode, urlsafe_b64encode
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.llm.spans import Span, apart, digest, in_code_points, written
from tokenledger.llm.tables import keep
from tokenledger.llm.words import frugal, text_column

KINDS = ("assign", "access", "hex", "learned")
MIN_RECALL = 0.99
#: Examples that one task trains on, about; more examples make more teams.
TEAM_EXAMPLES = 10_000
#: Times that the teams' networks are averaged, and how often a team sees its examples in between if there is no other.
ROUNDS, PASSES_ALONE = 4, 3
_UNIT = 1 << 32

TEXTS_AT_ONCE = 1_000
MASK = b"[secret]"

BEFORE, INSIDE, AFTER = 16, 40, 8
_LENGTH = BEFORE + INSIDE + AFTER

_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
#: Matched in lower-cased bytes; the value is group 2.
_ASSIGN = re.compile(rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{16,}")
_CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")
_DIGIT = re.compile(rb"[0-9]")
_LONG_WORD = re.compile(rb"[^\x00-\x20]{12,}")
_WORD = re.compile(rb"[A-Za-z]{2,12}")
_MARKS = re.compile(rb"[^A-Za-z0-9\x80-\xff]+")
#: A word, a number of at most eight digits, or a word with such a number at its end.
_ORDINARY = re.compile(rb"(?:[A-Z]?[a-z\x80-\xff]{1,15}|[A-Z\x80-\xff]{1,15})?[0-9]{0,8}")


def rule_spans(data: bytes) -> list[Span]:
    """Findings of the fixed rules, leftmost and without overlap for each rule."""
    found = [Span(m.start(), 2, m.end()) for m in _HEX.finditer(data)]
    if b"AKIA" in data:
        found += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(data) if m.end() - m.start() >= 18]
    lower = data.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(lower) if m.end(2) - m.start(2) >= 12]
    return found


def candidates(data: bytes) -> list[Span]:
    """Long strings with a digit."""
    return [Span(m.start(), 3, m.end()) for m in _CANDIDATE.finditer(data) if _DIGIT.search(data, m.start(), m.end())]


def surroundings(data: bytes, span: Span) -> list[bytes]:
    """Windows over a whole candidate, each half over the next, with the characters before and after at fixed places."""
    last = max(span.start, span.end - INSIDE)
    windows = []
    for start in [*range(span.start, last, INSIDE // 2), last]:
        end = min(span.end, start + INSIDE)
        before = data[max(0, start - BEFORE) : start].rjust(BEFORE, b"\0")
        windows.append(before + data[start:end].ljust(INSIDE, b"\0") + data[end : end + AFTER].ljust(AFTER, b"\0"))
    return windows


@dataclass
class Network:
    """Character embedding, one convolution, the maximum over places, and a logistic output."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    threshold: float = 0.5
    #: Examples that have set the weights and the threshold.
    examples: int = 0

    WIDTH = 5

    @classmethod
    def new(cls, dims: int = 8, filters: int = 24) -> Network:
        draw = np.random.default_rng(0).normal
        return cls(draw(0, 0.5, (256, dims)), draw(0, 0.2, (cls.WIDTH * dims, filters)), np.zeros(filters), draw(0, 0.2, filters), np.zeros(1))

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.filter_bias, self.output, self.output_bias]

    def _forward(self, chars: np.ndarray):
        places = chars.shape[1] - self.WIDTH + 1
        # What each character adds to each filter, for every place in a window.
        tables = (self.embedding @ self.filters.reshape(self.WIDTH, -1, len(self.output))).astype(np.float32)
        responses = tables[0].take(chars[:, :places], axis=0)
        for k in range(1, self.WIDTH):
            responses += tables[k].take(chars[:, k : k + places], axis=0)
        best = responses.argmax(axis=1)
        pooled = np.maximum(0, np.take_along_axis(responses, best[:, None], axis=1)[:, 0] + self.filter_bias)
        return best, pooled, pooled @ self.output + self.output_bias[0]

    def logits(self, chars: np.ndarray) -> np.ndarray:
        parts = [self._forward(chars[k : k + 64])[2] for k in range(0, len(chars), 64)]
        return np.concatenate([np.zeros(0), *parts])

    def fit(self, chars: np.ndarray, labels: np.ndarray, importance: np.ndarray, passes: int, seed: int, rate: float = 0.01) -> None:
        """Train by Adam on batches of 64."""
        weights = self.weights
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        order, step = np.random.default_rng(seed), 0
        for _ in range(passes):
            for rows in np.array_split(order.permutation(len(chars)), max(1, len(chars) // 64)):
                best, pooled, logits = self._forward(chars[rows])
                error = importance[rows] * (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[rows]) / len(rows)
                back = error[:, None] * self.output * (pooled > 0)
                read = chars[rows][np.arange(len(rows))[:, None, None], best[:, :, None] + np.arange(self.WIDTH)]
                chosen = self.embedding[read].reshape(*best.shape, -1)  # row, filter, window
                to_windows = (back[:, :, None] * self.filters.T).reshape(read.size, -1)
                embedding = np.stack([np.bincount(read.ravel(), part, len(self.embedding)) for part in to_windows.T], axis=1)
                slopes = [embedding, np.einsum("rf,rfw->wf", back, chosen), back.sum(0), error @ pooled, error.sum(keepdims=True)]
                step += 1
                for weight, slope, m, v in zip(weights, slopes, first, second, strict=True):
                    m += 0.1 * (slope - m)
                    v += 0.001 * (slope**2 - v)
                    weight -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def calibrate(self, logits: np.ndarray, labels: np.ndarray, importance: np.ndarray, counts: np.ndarray) -> None:
        """Scale the output to probabilities, then set the highest threshold, at most one half, with enough recall.

        ``counts`` has the number of examples with each logit and label; logits are in ascending order.
        """
        scale, shift = 1.0, 0.0
        share = importance * counts / (importance * counts).sum()
        for _ in range(200):
            error = share * (1 / (1 + np.exp(-np.clip(scale * logits + shift, -30, 30))) - labels)
            scale = max(0.05, scale - 0.05 * float(error @ logits))
            shift -= 0.05 * float(error.sum())
        self.output *= scale
        self.output_bias[:] = scale * self.output_bias + shift
        passed = np.cumsum(counts[labels == 1])
        lowest = logits[labels == 1][np.searchsorted(passed, int((1 - MIN_RECALL) * passed[-1]), side="right")]
        self.threshold = min(0.5, float(1 / (1 + np.exp(-np.clip(scale * lowest + shift, -30, 30)))))

    def probabilities(self, chars: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(chars), -30, 30)))


def _characters(windows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows), np.uint8).reshape(-1, _LENGTH)


def _fitted(examples: DataFrame, network: Network, importance: list[float], passes: int, seed: int) -> Network:
    """The mean of the networks that each team of examples makes of ``network``.

    Half of the examples are also shown without what stands before them, so that strings are judged by themselves too.
    """

    def fit(team: pa.Table) -> pa.Table:
        team = team.sort_by([("window", "ascending"), ("label", "ascending")])
        chars, labels = _characters(team.column("window").to_pylist()), team.column("label").to_numpy()
        bare = chars[::2].copy()
        bare[:, :BEFORE] = 32
        chars, labels = np.concatenate([chars, bare]), np.concatenate([labels, labels[::2]])
        own = deepcopy(network)
        own.fit(chars, labels, np.array(importance)[labels], passes, seed)
        weights = np.concatenate([weight.ravel() for weight in own.weights])
        # Whole numbers have the same sum in any order.
        return pa.table({"place": np.arange(len(weights)), "weight": np.rint(weights * _UNIT).astype(np.int64), "n": np.full(len(weights), len(team))})

    fitted = examples.groupBy("team").applyInArrow(fit, "place long, weight long, n long")
    means = fitted.groupBy("place").agg((F.sum("weight") / F.count("*") / _UNIT).alias("weight"), F.sum("n").alias("n")).orderBy("place").collect()
    parts = np.split(np.array([row["weight"] for row in means]), np.cumsum([weight.size for weight in network.weights])[:-1])
    return Network(*(part.reshape(weight.shape) for part, weight in zip(parts, network.weights, strict=True)), examples=means[0]["n"])


def _calibrated(examples: DataFrame, network: Network, importance: list[float]) -> Network:
    """The network with probabilities and a threshold from all of ``examples``, counted by logit in steps of 1/64."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = network.logits(_characters(batch.column("window").to_pylist()))
            steps = np.floor(64 * np.clip(logits, -30, 30)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column("label")], ["step", "label"])

    scored = examples.select("window", "label").mapInArrow(frugal(score), "step int, label int")
    rows = scored.groupBy("step", "label").count().orderBy("step", "label").collect()
    steps, labels, counts = (np.array([row[k] for row in rows], int) for k in range(3))
    if len(set(labels)) == 2:
        network.calibrate(steps / 64, labels, np.array(importance)[labels], counts)
        network.examples += int(counts.sum())
    return network


def train(examples: DataFrame) -> Network | None:
    """A calibrated network from all ``examples`` (``window, label``), or None where they are too few or all alike.

    Secrets and other strings weigh the same in all.  Three quarters of the examples are dealt to teams of bounded size.  In
    each round every team goes on from the same weights, and the mean of theirs is where the next round begins.
    The other quarter sets the threshold.
    """
    counts = {row["label"]: row["count"] for row in examples.groupBy("label").count().collect()}
    if min(counts.get(0, 0), counts.get(1, 0)) < 20:
        return None
    total = sum(counts.values())
    importance = [total / 2 / counts[label] for label in (0, 1)]
    teams = -(-total * 3 // (4 * TEAM_EXAMPLES))
    share = F.pmod(F.xxhash64("window"), F.lit(4 * teams))
    dealt = examples.withColumn("team", F.floor(share / 4))
    network = Network.new()
    for seed in range(ROUNDS):
        network = _fitted(dealt.where(share % 4 > 0), network, importance, PASSES_ALONE if teams == 1 else 1, seed)
    return _calibrated(dealt.where(share % 4 == 0), network, importance)


def is_ordinary(string: bytes) -> bool:
    """Whether a string is made of words and short numbers only."""
    return all(_ORDINARY.fullmatch(part) for part in _MARKS.split(string))


def _random_string(draw: bytes) -> bytes:
    """A string of 20 to 59 characters as keys and tokens have them, in one of four alphabets and at times with a prefix."""
    bits = blake2b(draw, digest_size=60).digest()
    plain = b64encode(bits).translate(None, b"+/=")
    string = (b64encode(bits), urlsafe_b64encode(bits), plain, b32encode(bits).lower())[draw[0] % 4][: 20 + draw[1] % 40]
    return plain[-3:].lower() + b"_-"[draw[2] % 2 :][:1] + string if draw[2] % 4 < 2 else string


def _ordinary_string(draw: bytes, words: list[bytes]) -> bytes:
    """A path, name or date of at least 16 characters, made of words and numbers."""
    mark = (b"/", b"/", b"-", b"_", b"+", b"")[draw[0] % 6]
    case = (bytes.lower, bytes.lower, bytes.title, bytes.upper)[draw[1] % 4] if mark else bytes.title
    string = b""
    for k in range(2, len(draw), 2):
        number = b"%d" % (int.from_bytes(draw[k : k + 2]) % (10, 100, 3000, 65536)[draw[k] % 4])
        part = number if not words or draw[k + 1] % 4 == 0 else case(words[int.from_bytes(draw[k : k + 2]) % len(words)])
        string += mark + part if string else part
        if len(string) >= 16 + draw[0] % 32:
            break
    return string


def _examples(data: bytes) -> Iterator[tuple[bytes, int]]:
    """Surroundings of secrets (1) and of ordinary strings (0).

    The place of each finding, and that of the first long word, is also shown with made-up strings of both sorts, so
    that the strings and not their places tell them apart.
    """
    rules = rule_spans(data)
    places = []
    assigned = [span for span in rules if span.kind == 0]
    lower = data.lower() if assigned else b""
    for span in assigned:
        places.append((span, data[_ASSIGN.match(lower, span.start).start(2) : span.end], 1))
    places += [(span, data[span.start : span.end], 1) for span in apart([span for span in rules if span.kind], assigned)]
    ordinary = [Span(m.start(), 3, m.end()) for m in [_LONG_WORD.search(data)] if m]
    places += [(span, data[span.start : span.end], 0) for span in apart(ordinary, rules)]
    words = _WORD.findall(data, 0, 4000) if places else []
    for span, string, label in places:
        before, after = data[max(0, span.start - BEFORE) : span.start], data[span.end : span.end + AFTER]
        draw = blake2b(string + before, digest_size=32).digest()
        path, key = _ordinary_string(draw, words), _random_string(draw)
        strings = [(path, 0), (key, 1), ((path[: draw[3] % 20] + b"/" + key)[:INSIDE], 1)]
        for shown, kind in [(string, label), *strings] if label or is_ordinary(string) else strings:
            windows = surroundings(before + shown + after, Span(len(before), 3, len(before) + len(shown)))
            yield from ((window, kind) for window in {windows[0], windows[-1]})
    for span in apart(candidates(data), rules):
        if is_ordinary(data[span.start : span.end]):
            yield from ((window, 0) for window in surroundings(data, span))


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [example for text in text_column(batch, "text") for example in _examples(text.as_buffer().to_pybytes())]
        windows, labels = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary()), pa.array(labels, pa.int32())], ["window", "label"])


def _findings(texts: pa.Array, network: Network | None) -> Iterator[tuple[bytes, list[Span], list[Span]]]:
    """Bytes of each text, with the findings of the rules and those that the network adds."""
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        part = [text.as_buffer().to_pybytes() for text in texts.slice(first, TEXTS_AT_ONCE)]
        rules = [rule_spans(data) for data in part]
        more = [(row, span) for row, data in enumerate(part) for span in apart(candidates(data), rules[row])] if network else []
        added: list[list[Span]] = [[] for _ in part]
        if more:
            windows = [surroundings(part[row], span) for row, span in more]
            starts = np.cumsum([0, *map(len, windows[:-1])])
            highest = np.maximum.reduceat(network.probabilities(_characters([window for some in windows for window in some])), starts)
            for (row, span), probability in zip(more, highest, strict=True):
                if probability >= network.threshold:
                    added[row].append(span)
        yield from zip(part, rules, added, strict=True)


def _trained_network(texts: DataFrame) -> Network | None:
    return train(keep(texts.mapInArrow(frugal(_labelled), "window binary, label int").distinct()))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``.

    ``spans`` lists ``kind:start:end`` of all findings by start, in code points with the end exclusive; kind ``learned``
    marks those of the network, which never overlap the others.  The counts and the digest are of the rules' findings
    alone.  All different examples in the texts train the network; without enough, the rules work alone.

    Null and empty texts have no findings.  Every row gives a row, repeated ids and null ids too; other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_trained_network(texts.select("text")))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, rules, added in _findings(text_column(batch, "text"), shared.value):
                base = written(in_code_points(data, rules), KINDS)
                counts = [sum(span.kind == kind for span in rules) for kind in range(3)]
                rows.append((*counts, digest(base), written(in_code_points(data, rules + added), KINDS) if added else base))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    return texts.mapInArrow(frugal(scan), "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same documents with ``MASK`` in place of every secret; all columns and rows stay.

    Findings that overlap are masked as one.  Null texts stay null.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_trained_network(texts))
    place = docs.columns.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(place)
            masked = []
            for data, rules, added in _findings(given.cast(pa.large_string()).fill_null(""), shared.value):
                parts, at = [], 0
                for span in sorted(rules + added):
                    if span.end > at:
                        if span.start >= at:
                            parts += [data[at : span.start], MASK]
                        at = span.end
                masked.append(b"".join([*parts, data[at:]]).decode())
            texts = pa.array(masked, given.type, mask=given.is_null().to_numpy(zero_copy_only=False))
            yield batch.set_column(place, batch.schema.field(place), texts)

    return docs.mapInArrow(frugal(mask), docs.schema)

"""Personal data in texts: fixed rules, and a semi-Markov conditional random field for the rest.

The rules find e-mail and IP addresses, card numbers and telephone numbers in their usual form.  The
field reads the places around digits and at signs, where it scores whole candidate spans instead of
single tokens: how digits are grouped, whether checks on them hold, what stands before and after.
Dynamic programming over spans of bounded length then chooses boundaries and kinds together.

It is trained on the rules' findings, on the same numbers written in forms that the rules do not know,
and on ordinary numbers.  What looks like personal data but matches no rule is never an example of the rest.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.llm.spans import Span, apart, digest, in_code_points, written
from tokenledger.llm.tables import keep
from tokenledger.llm.words import text_column

KINDS = ("email", "ip", "card", "phone")
#: Tokens of a span at most.
MAX_TOKENS = 14
#: Places that the field is trained on at most, chosen by a hash of their text.
TRAINING_PLACES = 1_500
#: Probability that a span of the field must have.
MIN_PROBABILITY = 0.9

_LOCAL = re.compile(rb"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(rb"(?<![0-9])[0-9]+(?:\.[0-9]+){3,}")
_CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(rb"[^0-9]+")

_TOKEN = re.compile(rb"[0-9]+|[A-Za-z\x80-\xff]+|[^\n]")
#: Digits or at signs with at most a few other characters between them, and a word on either side.
_PLACE = re.compile(rb"(?:[^\s0-9@]{1,40}\x20?)?[+(]?(?:[0-9]+|@)(?:[^\n0-9@]{0,12}(?:[0-9]+|@)){0,30}(?:[^\s0-9@]{1,40})?(?:\x20[^\s0-9@]{1,20})?")
_SIGN = re.compile(rb"[0-9@]")
_DATE = re.compile(rb"(?<![0-9])(?:(?:19|20)[0-9]{2}([/.-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([/.-])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])")
_GROUPED = re.compile(rb"[0-9](?:[\x20()./_+-]{0,3}[0-9])+")
_AROUND_AT = re.compile(rb"[A-Za-z0-9]\x20?@\x20?[A-Za-z0-9]")

#: Sizes of the first groups of digits, and marks between groups, in forms that the rules do not find.
_PHONE_GROUPS, _PHONE_MARKS = ((3, 3), (4, 3), (3, 4), (2, 4), (2, 3, 2), (1, 3, 3), (4,), (3,)), (b" ", b"-", b".", b"/")
_CARD_GROUPS, _CARD_MARKS = ((4, 4, 4), (4, 4, 4), (4, 6), (5, 5), (6, 6), (8,)), (b".", b"/", b"_", b" - ", b"  ")


def luhn(digits: bytes) -> bool:
    values = [byte - 48 for byte in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])) % 10 == 0


def _emails(data: bytes) -> Iterator[Span]:
    """Works outward from each at sign, so that its time is linear in the length of the text."""
    free, at = 0, data.find(b"@")
    while at >= 0:
        start = at - _LOCAL.match(data[free:at][::-1]).end()
        domain = _DOMAIN.match(data, at + 1) if start < at else None
        if domain:
            yield Span(start, 0, domain.end())
        free = domain.end() if domain else at + 1
        at = data.find(b"@", free)


def _addresses(data: bytes) -> Iterator[Span]:
    """Four numbers at a time from each run of dotted numbers."""
    for run in _DOTTED.finditer(data):
        parts, start = run[0].split(b"."), run.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k : k + 4]
            end = start + len(b".".join(four))
            if all(len(part.lstrip(b"0")) <= 3 and int(part[-3:]) <= 255 for part in four):
                yield Span(start, 1, end)
            start = end + 1


def rule_spans(data: bytes) -> list[Span]:
    """Findings of the fixed rules, leftmost and without overlap for each kind."""
    found = list(_emails(data)) if b"@" in data else []
    if _SIGN.search(data):
        found += _addresses(data)
        for m in _CARD.finditer(data):
            digits = _NOT_DIGITS.sub(b"", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(Span(m.start(), 2, m.end()))
        if b"+" in data:
            for m in _PHONE.finditer(data):
                if 10 <= len(_NOT_DIGITS.sub(b"", m[0])) <= 15:
                    found.append(Span(m.start(), 3, m.end()))
    return found


def _side(char: bytes) -> str:
    if not char or char.isspace():
        return "space"
    return "digit" if char.isdigit() else "letter" if char.isalpha() or char > b"\x7f" else char.decode("latin-1")


def _features(place: bytes, start: int, end: int) -> list[str]:
    """What a whole candidate span looks like."""
    text = place[start:end]
    digits = _NOT_DIGITS.sub(b"", text)
    groups = re.sub(rb"[0-9]+", lambda m: b"%d" % min(99, len(m[0])), re.sub(rb"[A-Za-z\x80-\xff]+", b"a", text))
    marks = "".join(sorted(set(re.sub(rb"[0-9A-Za-z\x80-\xff]+", b"", text).decode("latin-1"))))
    features = [
        "bias",
        f"groups {groups[:24].decode('latin-1')}" if b"@" not in text else f"at {text.count(b'@')} {b'.' in text.rpartition(b'@')[2]} {b' ' in text}",
        f"digits {min(20, len(digits))}",
        f"marks {marks} {any(65 <= byte for byte in text)}",
        f"before {_side(place[start - 1 : start])}",
        f"after {_side(place[end : end + 1])}",
        f"ends {_side(text[:1])} {_side(text[-1:])}",
    ]
    if len(digits) >= 12:
        features.append(f"luhn {luhn(digits)}")
    if text.count(b".") == 3 and b"@" not in text:
        features.append(f"octets {all(part.isdigit() and len(part) <= 3 and int(part) <= 255 for part in text.split(b'.'))}")
    return features


@dataclass
class Lattice:
    """Token borders of a place, and its candidate spans as (first border, last border, features)."""

    borders: list[int]
    spans: list[tuple[int, int, list[str]]]


def lattice(place: bytes) -> Lattice:
    tokens = [(m.start(), m.end()) for m in _TOKEN.finditer(place)]
    whole = [place[a:b][-1:].isalnum() or place[b - 1] > 127 for a, b in tokens]
    signs = np.cumsum([0] + [bool(_SIGN.match(place, a)) for a, _ in tokens])
    spans = []
    for i, (start, _) in enumerate(tokens):
        if whole[i] or place[start : start + 1] in (b"+", b"("):
            for j in range(i, min(len(tokens), i + MAX_TOKENS)):
                if whole[j] and signs[j + 1] > signs[i]:
                    spans.append((i, j + 1, _features(place, start, tokens[j][1])))
    return Lattice([a for a, _ in tokens] + [len(place)], spans)


def _log_sum(a: float, b: float) -> float:
    high, low = max(a, b), min(a, b)
    return high + math.log1p(math.exp(low - high))


class Field:
    """Weights by feature and kind; a token outside all spans scores 0."""

    def __init__(self):
        self.weights: dict[str, np.ndarray] = {}
        self._none = np.zeros(len(KINDS))

    def scores(self, grid: Lattice) -> list[list[float]]:
        get = self.weights.get
        return [sum(get(feature, self._none) for feature in features).tolist() for _, _, features in grid.spans]

    def probabilities(self, grid: Lattice) -> np.ndarray:
        """Probability of each candidate span with each kind, over all ways to split the place."""
        n, scores = len(grid.borders) - 1, self.scores(grid)
        ending: list[list[int]] = [[] for _ in range(n + 1)]
        starting: list[list[int]] = [[] for _ in range(n + 1)]
        either = []
        for k, (i, j, _) in enumerate(grid.spans):
            ending[j].append(k)
            starting[i].append(k)
            top = max(scores[k])
            either.append(top + math.log(sum(math.exp(score - top) for score in scores[k])))
        left, right = [0.0] * (n + 1), [0.0] * (n + 1)
        for j in range(1, n + 1):
            left[j] = left[j - 1]
            for k in ending[j]:
                left[j] = _log_sum(left[j], left[grid.spans[k][0]] + either[k])
        for i in range(n - 1, -1, -1):
            right[i] = right[i + 1]
            for k in starting[i]:
                right[i] = _log_sum(right[i], right[grid.spans[k][1]] + either[k])
        ends = np.array([left[i] + right[j] - left[n] for i, j, _ in grid.spans])
        return np.exp(np.minimum(0, np.array(scores).reshape(-1, len(KINDS)) + ends[:, None]))

    def best(self, grid: Lattice) -> list[tuple[int, int]]:
        """Indexes and kinds of the spans in the best way to split the place."""
        n, scores = len(grid.borders) - 1, self.scores(grid)
        top, chosen = [0.0] * (n + 1), [None] * (n + 1)
        ending: list[list[int]] = [[] for _ in range(n + 1)]
        for k, (_, j, _) in enumerate(grid.spans):
            ending[j].append(k)
        for j in range(1, n + 1):
            top[j] = top[j - 1]
            for k in ending[j]:
                kind = int(np.argmax(scores[k]))
                total = top[grid.spans[k][0]] + scores[k][kind]
                if total > top[j]:
                    top[j], chosen[j] = total, (k, kind)
        found, j = [], n
        while j:
            if chosen[j]:
                found.append(chosen[j])
            j = grid.spans[chosen[j][0]][0] if chosen[j] else j - 1
        return found[::-1]

    def fit(self, places: list[bytes], labelled: list[list[Span]], rounds: int = 4, rate: float = 0.3) -> None:
        """Raise the likelihood of the labelled spans, place by place."""
        examples = []
        for place, spans in zip(places, labelled, strict=True):
            grid = lattice(place)
            known = {(span.start, span.end): span.kind for span in spans}
            truth = np.zeros((len(grid.spans), len(KINDS)))
            for k, (i, j, _) in enumerate(grid.spans):
                end = grid.borders[j] if j < len(grid.borders) - 1 else len(place)
                if (kind := known.get((grid.borders[i], end))) is not None:
                    truth[k, kind] = 1
            examples.append((grid, truth))
        squares: dict[str, np.ndarray] = {}
        order = np.random.default_rng(0)
        for _ in range(rounds):
            for at in order.permutation(len(examples)):
                grid, truth = examples[at]
                slope = truth - self.probabilities(grid) if grid.spans else truth
                for k in np.flatnonzero(np.abs(slope).max(axis=1) > 1e-3) if grid.spans else ():
                    for feature in grid.spans[k][2]:
                        total = squares.setdefault(feature, np.full(len(KINDS), 1e-2))
                        total += slope[k] ** 2
                        self.weights[feature] = self.weights.get(feature, self._none) + rate * slope[k] / np.sqrt(total)


def _places(data: bytes) -> list[re.Match]:
    return list(_PLACE.finditer(data)) if _SIGN.search(data) else []


def _outermost(spans: list[Span]) -> list[Span]:
    """Without those that overlap an earlier or longer one."""
    kept: list[Span] = []
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if not kept or span.start >= kept[-1].end:
            kept.append(span)
    return kept


def _looks_personal(text: bytes) -> bool:
    """Whether a text without findings of the rules may hold personal data all the same."""
    if _AROUND_AT.search(text):
        return True
    runs = (_NOT_DIGITS.sub(b"", m[0]) for m in _GROUPED.finditer(_DATE.sub(b"|", text)))
    return any(9 <= len(digits) <= 15 or (len(digits) <= 19 and luhn(digits)) for digits in runs if len(digits) >= 9)


def _grouped(digits: bytes, sizes: tuple[int, ...], mark: bytes) -> bytes:
    ends = np.cumsum([0, *sizes]).tolist()
    return mark.join(digits[a:b] for a, b in zip(ends, [*ends[1:], len(digits)], strict=True))


def _other_forms(number: bytes, kind: int, draw: bytes) -> tuple[bytes, bytes]:
    """A telephone or card number in a form that the rules do not find, and an ordinary number made of its digits."""
    digits = _NOT_DIGITS.sub(b"", number)
    year, month, day, hour = 1950 + draw[0] % 90, 1 + draw[1] % 12, 1 + draw[2] % 28, draw[3] % 24
    ordinary = [
        b"%d-%02d-%02d" % (year, month, day), b"%02d.%02d.%d" % (day, month, year), b"%d-%02d-%02d %02d:%02d" % (year, month, day, hour, draw[4] % 60),
        b"%d-%d" % (year, year + day), digits[: 1 + draw[5] % 8], b"%s,%s,%s" % (digits[:2], digits[2:5], digits[5:8]), b"%s.%s" % (digits[:3], digits[3:5]),
        b"978-%s-%s-%s-%s" % (digits[:1], digits[1:3], digits[3:9], digits[9:10]),
    ]
    if kind == KINDS.index("card"):
        sizes, mark = _CARD_GROUPS[draw[6] % len(_CARD_GROUPS)], _CARD_MARKS[draw[7] % len(_CARD_MARKS)]
        wrong = digits[:-1] + b"%d" % ((digits[-1] - 48 + 1 + draw[8] % 9) % 10)
        return _grouped(digits, sizes, mark), _grouped(wrong, sizes, mark) if draw[9] % 2 else ordinary[draw[10] % len(ordinary)]
    sizes, mark = _PHONE_GROUPS[draw[6] % len(_PHONE_GROUPS)], _PHONE_MARKS[draw[7] % len(_PHONE_MARKS)]
    digits = digits[-9 - draw[8] % 3 :]
    first = b"(%s) " % digits[: sizes[0]] if draw[9] % 4 == 0 else b""
    return first + _grouped(digits[sizes[0] :], sizes[1:], mark) if first else _grouped(digits, sizes, mark), ordinary[draw[10] % len(ordinary)]


def _examples(data: bytes) -> Iterator[tuple[bytes, list[Span]]]:
    """Places with the personal data in them, as found and in other forms, and places of ordinary numbers."""
    found = _outermost(rule_spans(data))
    for m in _places(data):
        place = m[0]
        inside = [Span(s.start - m.start(), s.kind, s.end - m.start()) for s in found if m.start() <= s.start and s.end <= m.end()]
        ends = [0, *(end for s in inside for end in (s.start, s.end)), len(place)]
        if _looks_personal(b"\n".join(place[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))):
            continue
        yield place, inside
        if len(inside) == 1 and KINDS[inside[0].kind] in ("card", "phone"):
            start, kind, end = inside[0]
            for turn in range(3):
                other, ordinary = _other_forms(place[start:end], kind, blake2b(place, digest_size=16, salt=bytes([turn])).digest())
                yield place[:start] + other + place[end:], [Span(start, kind, start + len(other))]
                yield place[:start] + ordinary + place[end:], []


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [example for text in text_column(batch, "text") for example in _examples(text.as_buffer().to_pybytes())]
        places, spans = [place for place, _ in found], [[x for span in spans for x in span] for _, spans in found]
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.binary()), pa.array(spans, pa.list_(pa.int32()))], ["place", "spans"])


def field_spans(data: bytes, field: Field, taken: list[Span]) -> list[Span]:
    """Spans that the field is sure of and that overlap none in ``taken``."""
    found = []
    for m in _places(data):
        if all(any(s.start <= m.start() + sign.start() < s.end for s in taken) for sign in _SIGN.finditer(m[0])):
            continue  # the rules explain every digit
        grid = lattice(m[0])
        if best := field.best(grid):
            sure = field.probabilities(grid)
            for k, kind in best:
                i, j, _ = grid.spans[k]
                if sure[k, kind] >= MIN_PROBABILITY:
                    end = grid.borders[j] if j < len(grid.borders) - 1 else len(m[0])
                    found.append(Span(m.start() + grid.borders[i], kind, m.start() + end))
    return apart(found, taken)


def _finder(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in batches:
            rows = []
            for text in text_column(batch, "text"):
                data = text.as_buffer().to_pybytes()
                rules = rule_spans(data)
                more = field_spans(data, field, rules) if field.weights else []
                counts = [sum(span.kind == kind for span in rules) for kind in range(len(KINDS))]
                base = written(in_code_points(data, rules), KINDS)
                rows.append((*counts, digest(base), written(in_code_points(data, rules + more), KINDS) if more else base))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
            )

    return find


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every document: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    ``spans`` lists ``kind:start:end`` of all findings by start, in code points with the end exclusive.  The counts and
    the digest are of the rules' findings alone; those of the field come on top and never overlap them.  It is trained on
    at most ``TRAINING_PLACES`` different places, half of them with personal data.

    Null and empty texts have no findings.  Every row gives a row, repeated ids and null ids too; other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    places = texts.select("text").mapInArrow(_labelled, "place binary, spans array<int>").where(F.length("place") < 400)
    places, chosen = keep(places.distinct()), []
    for wanted in (F.size("spans") > 0, F.size("spans") == 0):
        chosen += places.where(wanted).orderBy(F.xxhash64("place"), "place").limit(TRAINING_PLACES // 2).collect()
    field = Field()
    field.fit([bytes(row["place"]) for row in chosen], [[Span(*row["spans"][k : k + 3]) for k in range(0, len(row["spans"]), 3)] for row in chosen])
    shared = docs.sparkSession.sparkContext.broadcast(field)
    return texts.mapInArrow(_finder(shared), "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")

"""Spans that are found in the UTF-8 bytes of a text, and how they are reported."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import NamedTuple


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def in_code_points(data: bytes, spans: Iterable[Span]) -> list[Span]:
    """The same spans, in order, with positions that count code points instead of bytes."""
    spans = sorted(spans)
    if not spans or data.isascii():
        return spans
    at, points, count = 0, {}, 0
    for position in sorted({position for span in spans for position in (span.start, span.end)}):
        count += len(data[at:position].decode("utf-8", "replace"))
        points[position], at = count, position
    return [Span(points[span.start], span.kind, points[span.end]) for span in spans]


def written(spans: Iterable[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    return ",".join(f"{kinds[span.kind]}:{span.start}:{span.end}" for span in spans)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def apart(spans: Iterable[Span], taken: Iterable[Span]) -> list[Span]:
    """Those spans that overlap none in ``taken``."""
    taken, left, k = sorted(taken), [], 0
    reach = 0  # end of the furthest taken span that starts before the current one
    for span in sorted(spans):
        while k < len(taken) and taken[k].start < span.end:
            reach = max(reach, taken[k].end)
            k += 1
        if reach <= span.start:
            left.append(span)
    return left

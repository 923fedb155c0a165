"""Words of many texts at once, as NumPy arrays.

An Arrow text column is one run of UTF-8 bytes, so words can be found, hashed and
combined into n-grams for a whole block of rows without a Python loop over them.
A word is a run of the bytes to which a table gives
the same class, other than class 0.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64

#: Bytes of words that white space separates, and of words without ASCII punctuation.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, *range(9, 14)]] = False
LETTERS = np.array([chr(byte).isalnum() if byte < 128 else True for byte in range(256)])
#: The same, with runs of punctuation as words of their own.
LETTERS_OR_MARKS = np.where(LETTERS, 1, np.where(SPACED, 2, 0)).astype(np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of rows ``first_row`` to ``first_row + n_rows - 1`` of a column.

    ``row`` holds each word's row relative to ``first_row``; ``starts`` and ``ends`` are byte
    positions in ``data``, in which row ``r`` begins at ``offsets[r]``.
    """

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def row_bounds(self) -> np.ndarray:
        """Index of each row's first word, and the number of words at the end."""
        return np.searchsorted(self.row, np.arange(self.n_rows + 1))


def frugal(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``function`` for ``mapInArrow``, returning unused memory to the system at the end of each task.

    Spark keeps a Python worker for later tasks.  What its allocators hold back is then missing beside the executor's heap.
    """

    @wraps(function)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            _powers.cache_clear()
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return run


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column with nulls as empty texts."""
    return batch.column(name).cast(pa.large_string()).fill_null("")


def word_blocks(texts: pa.Array, lower: bool = False, kind: np.ndarray = SPACED) -> Iterator[Words]:
    """Blocks of whole rows with about ``BLOCK_BYTES`` of text each (one row at least)."""
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    bounds = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, side="right")) - 1)
        block = data[bounds[first] : bounds[last]]
        yield split_words(_LOWER[block] if lower else block, bounds[first : last + 1] - bounds[first], first, kind)
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray, first_row: int = 0, kind: np.ndarray = SPACED) -> Words:
    """Find the words of rows that lie one after the other in ``data``."""
    kinds = kind[data]
    inside = kinds > 0
    changes = kinds[1:] != kinds[:-1]
    begins = inside.copy()
    begins[1:] &= changes
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= changes
    edges = offsets[1:][offsets[1:] > 0] - 1
    stops[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    row = np.searchsorted(offsets, starts, side="right") - 1
    return Words(first_row, data, offsets, starts, np.flatnonzero(stops) + 1, row)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(size, base, dtype=_U64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so equal only for equal values)."""
    values = (values ^ (values >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U64(27))) * _U64(0x94D049BB133111EB)
    return values ^ (values >> _U64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, *ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte span, in a row for each array of ends; ``starts`` must not decrease.

    Works through the data in pieces, so a very long text needs no table of its own length.
    """
    out = np.zeros((len(ends), len(starts)), dtype=_U64)
    first = 0
    while first < len(starts):
        base = int(starts[first])
        last = max(first + 1, int(np.searchsorted(starts, base + BLOCK_BYTES)))
        stop = max(int(end[first:last].max()) for end in ends)
        size = stop - base
        powers, inverses = _powers(1 << max(20, size.bit_length()))
        sums = np.zeros(size + 1, dtype=_U64)
        np.cumsum((data[base:stop] + _U64(1)) * powers[:size], out=sums[1:])
        at = starts[first:last] - base
        for row, end in zip(out, ends, strict=True):
            row[first:last] = mix((sums[end[first:last] - base] - sums[at]) * inverses[at])
        first = last
    return out


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(words.data, words.starts, words.ends)[0]


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on, over row borders; empty if there are fewer."""
    return pattern_hashes(hashes, range(n))


def pattern_hashes(hashes: np.ndarray, places: Sequence[int]) -> np.ndarray:
    """Hash of the words at some ``places`` after each position, in ascending order; over row borders too."""
    size = max(0, len(hashes) - places[-1])
    total = np.zeros(size, dtype=_U64)
    for k in places:
        total = total * _U64(_BASE) + hashes[k : k + size]
    return mix(total)

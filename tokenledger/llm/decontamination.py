"""Find test items whose text, or an edited copy of it, occurs in training documents.

Three words that an item and a document have in common, in a row or with one word between them, are a seed.
Each seed, however common, leads to a comparison: a local alignment of the item's words with the passage around
the seed, which allows for words that were changed, added or left out.  Seeds that many items hold say little, so
passages are first checked for enough common words, for all items at once.  Items are sent to the documents, so
that no document moves and an item with very many copies burdens no single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.llm.tables import keep
from tokenledger.llm.words import LETTERS, frugal, pattern_hashes, text_column, word_blocks, word_hashes

#: Places of a seed's words.  If over half of an item's words stand unchanged in a copy, some seed fits.
SEEDS = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
#: Alignment score of a match, per word of the item, from 0 to 1, and in words.
MIN_SCORE, MIN_WORDS = 0.4, 4
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
#: Words that a copy with enough score may span, per word of the item: its own and those added in between.
REACH = 1 + (1 - MIN_SCORE) * MATCH / -GAP
#: Seeds sent to the executors at once (with their items, 24 bytes each); more are handled in several passes.
SEEDS_PER_PASS = 4_000_000
#: Seeds of a document, or words of items, that are looked up at once.
LOOKED_UP_AT_ONCE = 1 << 20
#: Passages that are aligned at once, and words of those that are aligned side by side.
ALIGNED_AT_ONCE, CELLS_AT_ONCE = 1000, 1 << 14

_FILTER_BITS = 22


def _seeds(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last word of every seed, over row borders too."""
    found = [pattern_hashes(hashes, places) for places in SEEDS]
    first = [np.arange(len(seeds)) for seeds in found]
    last = [at + places[-1] for at, places in zip(first, SEEDS, strict=True)]
    return np.concatenate(found), np.concatenate(first), np.concatenate(last)


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashed words and seeds of each item."""
    for batch in batches:
        first = 0
        for words in word_blocks(text_column(batch, "text"), lower=True, kind=LETTERS):
            hashes, bounds = word_hashes(words), words.row_bounds()
            own = [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            ids = batch.column("item_id").slice(first, words.n_rows)
            yield pa.RecordBatch.from_arrays([ids, _lists(own), _lists([np.unique(_seeds(h)[0]) for h in own])], ["item_id", "item", "seeds"])
            first += words.n_rows


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _portions(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Slices of sizes that add up to at most ``most``, or of a single larger one."""
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield slice(first, last)
        first = last


class Occurrences:
    """Where each word of a document stands."""

    def __init__(self, text: np.ndarray):
        self.words, rank = np.unique(text, return_inverse=True)
        self.step = len(text) + 1
        self.places = np.append(np.sort(rank * self.step + np.arange(len(text))), np.iinfo(np.int64).max)

    def between(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each word occurs from its ``low`` to before its ``high``."""
        rank = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        found = self.places[np.searchsorted(self.places, rank * self.step + low)]
        return (self.words[rank] == words) & (found < rank * self.step + high)


@dataclass
class Items:
    """Hashed words of some items one after the other, and their seeds in order with the item that each belongs to."""

    ids: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    seeds: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Items:
        words, seeds = ([np.asarray(x.values, np.int64).view(np.uint64) for x in rows.column(name)] for name in ("item", "seeds"))
        none = np.zeros(0, np.uint64)
        flat, sizes = np.concatenate([none, *seeds]), np.array([len(x) for x in words], np.int64)
        order = np.argsort(flat, kind="stable")
        owners = np.repeat(np.arange(len(seeds)), [len(x) for x in seeds])[order]
        return cls(rows.column("item_id").to_numpy(), np.concatenate([none, *words]), np.cumsum(sizes) - sizes, sizes, flat[order], owners)

    def item(self, k: int) -> np.ndarray:
        return self.words[self.starts[k] :][: self.sizes[k]]

    def passages(self, text: np.ndarray, seeds: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items that may have a copy in ``text``, with the first and last word around it.

        ``seeds`` are those that the text shares with items, ``at`` their places in ascending order.
        """
        occurrences = Occurrences(text)
        first, last = (np.searchsorted(self.seeds, seeds, side) for side in ("left", "right"))
        for some in _portions(last - first, LOOKED_UP_AT_ONCE):
            n = (last - first)[some]
            owners, places = self.owners[_ranges(first[some], n)], np.repeat(at[some], n)
            order = np.argsort(owners, kind="stable")
            owners, places = owners[order], places[order]
            # Seeds of an item that lie near each other belong to one passage.
            begins = np.append(True, (np.diff(owners) > 0) | (np.diff(places) > REACH * self.sizes[owners[1:]]))
            ends = np.append(begins[1:], True)
            owners, reach = owners[begins], (REACH * self.sizes[owners[begins]]).astype(np.int64) + 1
            low, high = np.maximum(places[begins] - reach, 0), np.minimum(places[ends] + SEEDS[-1][-1] + 1 + reach, len(text))
            for part in _portions(self.sizes[owners], LOOKED_UP_AT_ONCE):
                sizes = self.sizes[owners[part]]
                words = self.words[_ranges(self.starts[owners[part]], sizes)]
                common = occurrences.between(words, np.repeat(low[part], sizes), np.repeat(high[part], sizes))
                # No alignment scores more than the words that both have.
                enough = np.add.reduceat(common, np.cumsum(sizes) - sizes, dtype=np.int64) / sizes >= _least_score(sizes)
                yield from zip(owners[part][enough].tolist(), low[part][enough].tolist(), high[part][enough].tolist(), strict=True)


def _least_score(n_words: np.ndarray) -> np.ndarray:
    """Score, per word of an item, from which a passage counts as a copy."""
    return np.maximum(MIN_SCORE, MIN_WORDS / n_words)


def _dense_part(passage: np.ndarray, item: np.ndarray) -> np.ndarray:
    """The part of a passage in which a copy may lie: enough words of the item within the length of a copy."""
    known = np.append(0, np.cumsum(np.isin(passage, item)))
    reach = min(int(REACH * len(item)) + 1, len(passage))
    starts = np.flatnonzero((known[reach:] - known[:-reach]) / len(item) >= _least_score(len(item)))
    return passage[starts[0] : starts[-1] + reach] if len(starts) else passage[:0]


def _candidates(items: Items, batch: pa.RecordBatch, may_match: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Each row of a batch with an item that it may hold a copy of, and the passage to compare."""
    mask = np.uint64(len(may_match) - 1)
    for words in word_blocks(text_column(batch, "text"), lower=True, kind=LETTERS):
        hashes, bounds = word_hashes(words), words.row_bounds()
        seeds, at, last = _seeds(hashes)
        known = np.flatnonzero(may_match[seeds & mask])
        known = known[np.isin(seeds[known], items.seeds) & (words.row[at[known]] == words.row[last[known]])]
        known = known[np.argsort(at[known], kind="stable")]
        for own in np.split(known, np.flatnonzero(np.diff(words.row[at[known]])) + 1) if len(known) else ():
            row = words.row[at[own[0]]]
            text = hashes[bounds[row] : bounds[row + 1]]
            for k, low, high in items.passages(text, seeds[own], at[own] - bounds[row]):
                passage = _dense_part(text[low:high], items.item(k))
                if len(passage):
                    yield words.first_row + row, k, passage


def _leak_finder(shared):
    """A function that compares each document with all broadcast items that it shares a seed with."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        may_match = np.zeros(1 << _FILTER_BITS, dtype=bool)
        may_match[items.seeds & np.uint64(len(may_match) - 1)] = True
        for batch in batches:
            candidates = _candidates(items, batch, may_match)
            while some := list(islice(candidates, ALIGNED_AT_ONCE)):
                rows, found, passages = zip(*some, strict=True)
                rows, found = np.array(rows), np.array(found)
                scores = alignment_scores(passages, [items.item(k) for k in found])
                copies = scores >= _least_score(items.sizes[found])
                ids = batch.column("doc_id").take(pa.array(rows[copies], pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(items.ids[found[copies]], pa.int64()), pa.array(scores[copies])], ["doc_id", "item_id", "score"])

    return find


def alignment_scores(passages: Sequence[np.ndarray], items: Sequence[np.ndarray]) -> np.ndarray:
    """Best local (Smith-Waterman) alignment of each passage with its item, per word of the item.

    Pairs of about the same length are aligned side by side; what fills up the shorter ones matches nothing.
    """
    scores = np.zeros(len(items))
    order = np.argsort([len(passage) for passage in passages], kind="stable")
    lengths = np.array([len(passages[k]) for k in order])
    for some in _portions(lengths, CELLS_AT_ONCE):
        pairs = order[some]
        texts = np.zeros((len(pairs), lengths[some][-1]), np.uint64)
        words = np.ones((max(len(items[k]) for k in pairs), len(pairs), 1), np.uint64)
        for place, k in enumerate(pairs):
            texts[place, : len(passages[k])] = passages[k]
            words[: len(items[k]), place, 0] = items[k]
        steps = GAP * np.arange(texts.shape[1] + 1)
        row = np.zeros((len(pairs), texts.shape[1] + 1))
        best = np.zeros(len(pairs))
        for word in words:
            new = np.zeros_like(row)
            new[:, 1:] = np.maximum(row[:, :-1] + np.where(texts == word, MATCH, MISMATCH), row[:, 1:] + GAP)
            np.maximum(new, 0, out=new)
            row = np.maximum.accumulate(new - steps, axis=1) + steps  # gaps along the passage
            np.maximum(best, row.max(axis=1), out=best)
        scores[pairs] = best / [MATCH * len(items[k]) for k in pairs]
    return scores


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a copy of a test item: ``doc_id, item_id, score``, one row per pair.

    Words are compared without case and ASCII punctuation.  ``score`` is 1 for a whole copy and falls with
    every word changed, added or missing; pairs below ``MIN_SCORE``, or with a score of fewer than ``MIN_WORDS``
    words, are left out.  A copy is found if three of four words in a row are unchanged anywhere in it, as in
    any copy with that score whose other words were replaced, however often it or its parts occur.

    Null and empty texts match nothing; items of fewer than ``MIN_WORDS`` words are too common to be searched for.  Null
    ids are left out.  Rows that repeat an id are treated as parts of one document or item.
    """
    items = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text")).where("item_id is not null")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id is not null")
    items = keep(items.mapInArrow(_item_words, "item_id long, item array<long>, seeds array<long>").where(F.size("item") >= MIN_WORDS))

    passes = max(1, -(-(items.agg(F.sum(F.size("seeds"))).first()[0] or 0) // SEEDS_PER_PASS))
    leaks = None
    for k in range(passes):
        part = Items.of(items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toArrow())
        found = docs.mapInArrow(frugal(_leak_finder(docs.sparkSession.sparkContext.broadcast(part))), "doc_id long, item_id long, score double")
        leaks = found if leaks is None else leaks.union(found)
    return leaks.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))

"""Counting the word pieces of texts in one pass, without making the pieces.

The vocabulary is a trie.  Where a word leaves the trie, a failure link leads to the node that
stands for the rest of what was read, after greedy longest-match pieces were taken off its front;
the link knows how many.  Each character is thus read once, whatever the length of the pieces.
"""

from __future__ import annotations

import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.llm.words import text_column

CONTINUED = "##"
#: Counts of recent words that a task remembers.
REMEMBERED_WORDS = 500_000

_PIECE_OF_TEXT = re.compile(r"\w+|[^\w\s]")


class PieceCounter:
    """Number of greedy longest-match pieces of a word; a word that cannot be split counts as one."""

    def __init__(self, vocabulary: Iterable[str]):
        first, later = {}, {}
        self.start, self.rest = first, later
        pieces, links = {}, {id(first): (None, 0), id(later): (None, 0)}
        queue = deque()
        for piece in vocabulary:
            node, text = (later, piece[len(CONTINUED) :]) if piece.startswith(CONTINUED) and piece != CONTINUED else (first, piece)
            for char in text:
                node = node.setdefault(char, {})
            if text:
                pieces[id(node)] = True
        for root in (first, later):
            queue.extend((root, char, node) for char, node in root.items())
        while queue:
            parent, char, node = queue.popleft()
            if id(node) in pieces:
                links[id(node)] = (later, 1)
            else:
                target, count = links[id(parent)]
                while target is not None and char not in target:
                    target, more = links[id(target)]
                    count += more
                links[id(node)] = (target[char], count) if target is not None else (None, 0)
            queue.extend((node, after, child) for after, child in node.items())
        self.links = links

    def count(self, word: str) -> int:
        node, total, links, rest = self.start, 0, self.links, self.rest
        for char in word:
            while char not in node:
                node, popped = links[id(node)]
                if node is None:
                    return 1
                total += popped
            node = node[char]
        while node is not rest:
            node, popped = links[id(node)]
            if node is None:
                return 1
            total += popped
        return total


class _Remembered(dict):
    """Piece counts by word between spaces, worked out when first asked for."""

    def __init__(self, counter: PieceCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        total = sum(map(self.counter.count, _PIECE_OF_TEXT.findall(word)))
        if len(word) < 100:
            self[word] = total
        return total


_counts: dict[str, _Remembered] = {}


def _counts_for(call: str, vocabulary) -> _Remembered:
    """Piece counts of one call of an operator, which tasks on the same worker share."""
    if call not in _counts:
        _counts.clear()
        _counts[call] = _Remembered(PieceCounter(vocabulary.value))
    return _counts[call]


def _counting(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    call = uuid.uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _counts_for(call, vocabulary)
        for batch in batches:
            texts = (text.as_py().split() for text in text_column(batch, "text"))
            counts = [(len(words), sum(map(known.__getitem__, words))) for words in texts]
            columns = [pa.array(column, pa.int64()) for column in (zip(*counts, strict=True) if counts else ((), ()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, vocabulary: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words and word pieces of every document: ``doc_id, n_words, n_tokens``.

    ``vocabulary`` has the pieces that start a word, and with ``##`` in front those that continue one; it is
    sent to every task, so it should be a tokenizer's, not one that grows with the corpus.  Texts are split
    at white space, and each punctuation mark is a word of its own.  Null and empty texts have no words.
    Every row gives a row, repeated ids and null ids too; other columns are not read.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(list(vocabulary))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_counting(pieces), "doc_id long, n_words long, n_tokens long")

"""Encoding texts into SentencePiece ids and back, with bounded memory for texts of any length.

The best split of a text into pieces is found by dynamic programming over its characters.  A piece
has a bounded length, so only the last few positions can still be extended.  As soon as the best
paths to all of them run through one boundary, the ids before it are final and leave the window.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.llm.words import frugal, text_column

SPACE = "▁"
#: Words whose ids a task remembers; when there are so many, the older half is forgotten.
REMEMBERED_WORDS = 200_000
BYTES_AT_ONCE = 1 << 20

_SHORT = (2, 3)
#: Stands for ``SPACE`` itself in a text; no valid text has this code point.
_MARK = "\udc00"
#: A word, number or run of marks (raised digits among them), with the spaces before it.
_WORD = re.compile(f"{SPACE}*[^\\W_¹²³]+|{SPACE}*(?:[^\\w{SPACE}]|[_¹²³])+|{SPACE}+")


@dataclass(frozen=True)
class Pieces:
    """A SentencePiece vocabulary: text pieces with id and score, and the ids of the 256 single bytes."""

    scored: dict[str, tuple[int, float]]
    byte_ids: list[int]

    @classmethod
    def from_model(cls, path: str) -> Pieces:
        """Read a model file.

        Scores are log-probabilities in a unigram model.  A merge model has ranks instead, from 0 down; a piece's
        probability is then taken to fall with its rank, as word frequencies do.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = [model.get_score(i) for i in plain]
        if all(score == int(score) for score in scores):
            total = math.log(math.log(len(scores) + 2) + 1)
            scores = [-math.log(1 - score) - total for score in scores]
        return cls(
            {model.id_to_piece(i): (i, score) for i, score in zip(plain, scores, strict=True)},
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)],
        )


class Codec:
    """Encodes and decodes with one vocabulary; decoding gives back exactly the text that was encoded."""

    def __init__(self, pieces: Pieces):
        self.scored = {piece: ((i,), score) for piece, (i, score) in pieces.scored.items()}
        self.byte_ids = pieces.byte_ids
        self.longest = max(map(len, self.scored), default=1)
        self.byte_score = 2 * min((score for _, score in self.scored.values()), default=-1.0) - 1
        self.data = {i: piece.replace(SPACE, " ").encode() for piece, ((i,), _) in self.scored.items()}
        self.data.update((i, bytes([byte])) for byte, i in enumerate(self.byte_ids))
        #: Lengths of the pieces with a given ending of four characters; those of two or three can end anywhere.
        self.lengths: dict[str, tuple[int, ...]] = {}
        for size, ending in sorted({(len(piece), piece[-4:]) for piece in self.scored if len(piece) > 3}):
            self.lengths[ending] = (*self.lengths.get(ending, _SHORT), size)
        self.splits_words = all(_WORD.fullmatch(piece) for piece in self.scored)
        self.known: dict[str, tuple[int, ...]] = {}

    def stream(self, chars: Iterable[str]) -> Iterator[int]:
        """Ids of the best split of ``chars``, in which spaces are written as ``SPACE``.

        ``totals``, ``starts`` and ``pieces`` have the score, the start and the last piece on the best
        path to each position of the window, which begins at the last boundary whose ids were given out.
        """
        piece_of, lengths_of, longest = self.scored.get, self.lengths.get, self.longest
        window, size, totals, starts, pieces = "", 0, [0.0], [0], [None]
        for end, char in enumerate(chars, 1):
            window += char
            ids = piece_of(char) or self._bytes_of(char)
            top, first = totals[size] + ids[1], size
            size += 1
            for length in lengths_of(window[-4:], _SHORT):
                if length > size:
                    break
                step = piece_of(window[-length:])
                if step and totals[size - length] + step[1] > top:
                    first, ids = size - length, step
                    top = totals[first] + step[1]
            totals.append(top)
            starts.append(first)
            pieces.append(ids)
            if end % longest == 0 and (boundary := self._meeting_point(starts)):
                yield from self._path(starts, pieces, boundary)
                window, totals = window[boundary:], [total - totals[boundary] for total in totals[boundary:]]
                starts, pieces, size = [start - boundary for start in starts[boundary:]], pieces[boundary:], size - boundary
        yield from self._path(starts, pieces, len(starts) - 1)

    def _bytes_of(self, char: str) -> tuple:
        """The bytes of a character without a piece, in the form of ``scored``."""
        data = {SPACE: " ", _MARK: SPACE}.get(char, char).encode()
        return [self.byte_ids[byte] for byte in data], len(data) * self.byte_score

    def _meeting_point(self, starts: list[int]) -> int:
        """Last position that is on the best paths to all positions from which a piece can still start."""
        ends = set(range(max(0, len(starts) - self.longest), len(starts)))
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(starts[last])
        return ends.pop()

    @staticmethod
    def _path(starts: list[int], pieces: list[tuple], end: int) -> list[int]:
        parts = []
        while end > 0:
            parts.append(pieces[end])
            end = starts[end]
        parts.reverse()
        return [i for ids, _ in parts for i in ids]

    def encode(self, text: str) -> list[int]:
        """Ids of a text.

        If no piece reaches from one word into the next, all paths meet between words.  They can then be encoded
        one by one, and recent words are remembered.
        """
        chars = text.replace(SPACE, _MARK).replace(" ", SPACE)
        if not self.splits_words:
            return list(self.stream(chars))
        out: list[int] = []
        known = self.known
        for word in _WORD.findall(chars):
            ids = known.get(word)
            if ids is None:
                ids = tuple(self.stream(word))
                if len(known) >= REMEMBERED_WORDS:
                    for old in list(islice(known, REMEMBERED_WORDS // 2)):
                        del known[old]
                if len(word) < 100:
                    known[word] = ids
            out += ids
        return out

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.data.__getitem__, ids)).decode()


_codecs: dict[str, Codec] = {}


def _codec_for(call: str, pieces) -> Codec:
    """The codec of one call of an operator, which tasks on the same worker share with the words it remembers."""
    if call not in _codecs:
        _codecs.clear()
        _codecs[call] = Codec(pieces.value)
    return _codecs[call]


def _encoding(pieces) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    call = uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec_for(call, pieces)
        for batch in batches:
            texts, first = text_column(batch, "text"), 0
            ends = np.cumsum(pc.binary_length(texts))
            while first < len(texts):
                last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + BYTES_AT_ONCE, side="right")))
                part = texts.slice(first, last - first).to_pylist()
                encoded = [codec.encode(text) for text in part]
                exact = [codec.decode(ids) == text for ids, text in zip(encoded, part, strict=True)]
                columns = [pa.array(encoded, pa.list_(pa.int32())), pa.array(exact, pa.bool_())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(part)), *columns], ["doc_id", "ids", "exact"])
                first = last

    return encode


def encode_texts(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every document: ``doc_id, ids, exact``.

    ``exact`` tells whether decoding the ids gave the text again.  Null and empty texts have no ids.  Every row
    gives a row, repeated ids and null ids too; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(frugal(_encoding(shared)), "doc_id long, ids array<int>, exact boolean")


def decode_ids(encoded: DataFrame, pieces: Pieces, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Texts of encoded documents: ``doc_id, text``.  Null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            texts = [codec.decode(ids.as_py() or ()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    rows = encoded.select(F.col(id_col).cast("long").alias("doc_id"), F.col(ids_col).cast("array<int>").alias("ids"))
    return rows.mapInArrow(decode, "doc_id long, text string")

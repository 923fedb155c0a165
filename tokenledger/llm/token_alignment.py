"""Alignment of two tokenizers over a corpus: which tokens of one cover which tokens of the other.

Where a token of A and a token of B share bytes of a text, the two occurrences are linked.  For every
linked pair of ids an inverted index holds the documents with such a link, as compressed bitmaps
over short ranges of documents.  Counting their bits gives the number of documents of each pair; further
bitmaps (planes) hold the binary digits of how often a document links the pair again.  The counts are
then sent back along the same bitmaps, so that every document learns how common its links are.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenledger.llm.tables import stored
from tokenledger.llm.words import text_column

#: A range of documents ends at so many documents, or at so many characters.
RANGE_DOCS = 4096
RANGE_CHARS = 8_000_000
#: Links of known words beyond which a task forgets them before its next range.
REMEMBERED_LINKS = 1_500_000
WORDS_AT_ONCE = 10_000
_BITMAP_BYTES = RANGE_DOCS // 8

#: How byte-level BPE splits texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Neither tokenizer has a token that reaches from the end of a word over a space into the next word.
_BETWEEN_WORDS = re.compile(r"(?<=\S)(?= )")

_DOC_FIELDS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_INDEX = f"range long, a int, b int, plane int, n_docs int, docs binary, place int, {_DOC_FIELDS}"
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level BPE writes printable bytes as themselves, and the others as code points from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


@lru_cache(maxsize=1)
def _tokenizers(bpe_json: str, model: bytes):
    """Encoders of a text without special tokens, and the bytes of their ids, for both tokenizers."""
    import tiktoken
    from sentencepiece import SentencePieceProcessor

    read, symbols = json.loads(bpe_json), _byte_of_symbol()
    special = {token["content"] for token in read["added_tokens"]}
    ranks = {bytes(map(symbols.__getitem__, token)): i for token, i in read["model"]["vocab"].items() if token not in special}
    encode_a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    bytes_a = [b""] * (max(ranks.values()) + 1)
    for data, i in ranks.items():
        bytes_a[i] = data
    pieces = SentencePieceProcessor(model_proto=model)
    ids = range(pieces.get_piece_size())
    bytes_b = [bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    space = [pieces.piece_to_id("▁")]
    return encode_a, bytes_a, lambda text: pieces.encode(text) if text else space, bytes_b


class Words(dict):
    """The number of each word (with the spaces before it), and after ``learn`` how its tokens align.

    ``sizes`` has its tokens of A and B, groups and links, ``groups`` the ids that cover each other, and
    ``links`` the linked pairs of all words in order, as one integer each.
    """

    def __init__(self, bpe_json: str, model: bytes):
        super().__init__()
        self.encode_a, self.bytes_a, self.encode_b, self.bytes_b = _tokenizers(bpe_json, model)
        self.n_b = len(self.bytes_b)
        self.length_a, self.length_b = np.array(list(map(len, self.bytes_a))), np.array(list(map(len, self.bytes_b)))
        #: How ids are written, followed by a comma or, at the end of a group's side, by another mark.
        self.written = [f"{i}{mark}" for ids, last in ((self.bytes_a, "|"), (self.bytes_b, ";")) for i in range(len(ids)) for mark in (",", last)]
        self.new: list[str] = []
        self.groups: list[str] = []
        self.differing: set[int] = set()
        self.sizes, self.links = np.zeros((0, 4), dtype=np.int64), np.zeros(0, dtype=np.int64)

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def learn(self) -> None:
        """Align the words that are new, many at once: side by side, words have the same tokens as alone."""
        found, first = [(self.sizes, self.links)], 0
        for k, word in enumerate(self.new, 1):
            # Spaces at the end of a text would join those of the next word.
            if k == len(self.new) or k - first == WORDS_AT_ONCE or word[-1].isspace():
                found += self._align(self.new[first:k])
                first = k
        self.new = []
        sizes, links = zip(*found, strict=True)
        self.sizes, self.links = np.concatenate(sizes), np.concatenate(links)

    def _align(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        text = "".join(words)
        ids_a, ids_b = self.encode_a(text), self.encode_b(text[1:])
        data = b"".join(map(self.bytes_b.__getitem__, ids_b))
        if not data == b"".join(map(self.bytes_a.__getitem__, ids_a)) == text.encode("utf-8", "replace"):
            if len(words) > 1:
                half = len(words) // 2
                return self._align(words[:half]) + self._align(words[half:])
            self.differing.add(len(self.groups))
            self.groups.append("")
            return [(np.zeros((1, 4), dtype=np.int64), np.zeros(0, dtype=np.int64))]
        a, b = np.array(ids_a), np.array(ids_b)
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        ends = np.cumsum([len(word.encode()) for word in words])
        cuts, steps = np.intersect1d(ends_a, ends_b, assume_unique=True), np.union1d(ends_a, ends_b)
        # Between two neighbouring ends lies one token of each side, and no other step has the same two.
        links = a[np.searchsorted(ends_a, steps)] * self.n_b + b[np.searchsorted(ends_b, steps)]
        upto = np.stack([np.searchsorted(at, ends, side="right") for at in (ends_a, ends_b, cuts, steps)], axis=1)
        # Write the groups one after the other, each with its ids of A and then those of B.
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        b_before = np.concatenate([[0], np.searchsorted(ends_b, cuts, side="right")])[group_a]
        a_upto = np.searchsorted(ends_a, cuts, side="right")[group_b]
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + b_before] = 2 * a + (ends_a == cuts[group_a])
        order[np.arange(len(b)) + a_upto] = 2 * (len(self.bytes_a) + b) + (ends_b == cuts[group_b])
        parts, first = list(map(self.written.__getitem__, order.tolist())), 0
        for last in (upto[:, 0] + upto[:, 1]).tolist():
            self.groups.append("".join(parts[first:last])[:-1])
            first = last
        return [(np.diff(upto, axis=0, prepend=0), links)]


def _bitmaps(pairs: np.ndarray, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Pairs, numbers of documents and bitmaps, from entries that are sorted by pair and then place.

    A bitmap with few bits is stored as the list of their places, which is always shorter than a full one.
    """
    if not len(pairs):
        return
    starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    sizes = np.diff(np.append(starts, len(pairs)))
    full = sizes * 2 >= _BITMAP_BYTES
    listed = places[np.repeat(~full, sizes)].astype(np.uint16)
    offsets = np.concatenate([[0], np.cumsum(2 * sizes[~full])]).astype(np.int32)
    yield pairs[starts[~full]], sizes[~full], pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(listed)])
    bits = np.zeros((int(full.sum()), _BITMAP_BYTES), dtype=np.uint8)
    at = places[np.repeat(full, sizes)]
    np.bitwise_or.at(bits, (np.repeat(np.arange(len(bits)), sizes[full]), at >> 3), (128 >> (at & 7)).astype(np.uint8))
    yield pairs[starts[full]], sizes[full], pa.array([row.tobytes() for row in bits], pa.binary())


def _entries(docs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The set bits of many bitmaps: the number of the bitmap, and the place."""
    data = docs.to_pylist()
    listed = [k for k, item in enumerate(data) if len(item) < _BITMAP_BYTES]
    full = [k for k, item in enumerate(data) if len(item) == _BITMAP_BYTES]
    places = np.frombuffer(b"".join([data[k] for k in listed]), dtype=np.uint16)
    number = np.repeat(np.array(listed, dtype=np.int64), [len(data[k]) // 2 for k in listed])
    row, at = np.nonzero(np.unpackbits(np.frombuffer(b"".join([data[k] for k in full]), dtype=np.uint8)).reshape(-1, RANGE_DOCS))
    return np.concatenate([number, np.array(full, dtype=np.int64)[row]]), np.concatenate([places, at])


class Range:
    """Documents whose links are indexed together."""

    def __init__(self, number: int, words: Words):
        self.number, self.words = number, words
        self.chars, self.ids, self.word_numbers = 0, [], []

    def add(self, doc_id: int | None, text: str) -> None:
        self.ids.append(doc_id)
        self.word_numbers.append([self.words[word] for word in _BETWEEN_WORDS.split(" " + text)] if text else [])
        self.chars += len(text)

    def _digests(self) -> list[str]:
        """Digest of each document's groups; a document that the tokenizers do not give back loses its words."""
        digests, groups, differing = [], self.words.groups, self.words.differing
        for k, numbers in enumerate(self.word_numbers):
            if not differing.isdisjoint(numbers):
                numbers = self.word_numbers[k] = []
            digests.append(hashlib.sha256(";".join([groups[number] for number in numbers]).encode()).hexdigest() if numbers else "")
        return digests

    def _batch(self, n: int, **columns) -> pa.RecordBatch:
        columns["range"] = pa.array(np.full(n, self.number), pa.int64())
        kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
        fields = [field.split() for field in _INDEX.split(", ")]
        return pa.RecordBatch.from_arrays(
            [columns[name].cast(kinds[kind]) if name in columns else pa.nulls(n, kinds[kind]) for name, kind in fields], [name for name, _ in fields]
        )

    def index(self) -> Iterator[pa.RecordBatch]:
        """A row per document, then the bitmaps of all pairs."""
        words, n = self.words, len(self.ids)
        words.learn()
        digests = pa.array(self._digests(), pa.string())
        per_doc = [len(numbers) for numbers in self.word_numbers]
        place, number = np.repeat(np.arange(n), per_doc), np.fromiter(chain.from_iterable(self.word_numbers), np.int64, sum(per_doc))
        sizes = words.sizes
        totals = {name: pa.array(np.bincount(place, of[number], n).astype(np.int64)) for name, of in zip(("n_a", "n_b", "n_groups", "n_links"), sizes.T, strict=True)}
        yield self._batch(n, place=pa.array(range(n)), doc_id=pa.array(self.ids, pa.int64()), groups_sha256=digests, **totals)
        # How often each document has each word, and so each link of the word.
        both, times = np.unique(number * RANGE_DOCS + place, return_counts=True)
        number, place = both // RANGE_DOCS, both % RANGE_DOCS
        n_links = sizes[number, 3]
        first = (np.cumsum(sizes[:, 3]) - sizes[:, 3])[number]
        within = np.arange(n_links.sum()) - np.repeat(np.cumsum(n_links) - n_links, n_links)
        pair = words.links[np.repeat(first, n_links) + within]
        both, entry = np.unique(pair * RANGE_DOCS + np.repeat(place, n_links), return_inverse=True)
        again = np.bincount(entry, weights=np.repeat(times, n_links), minlength=len(both)).astype(np.int64) - 1
        planes = [np.ones(len(both), dtype=bool), *(again >> k & 1 == 1 for k in range(int(again.max(initial=0)).bit_length()))]
        for plane, has in enumerate(planes):
            for pairs, n_docs, docs in _bitmaps(both[has] // RANGE_DOCS, both[has] % RANGE_DOCS):
                a, b = np.divmod(pairs, words.n_b)
                yield self._batch(len(pairs), a=pa.array(a), b=pa.array(b), plane=pa.array(np.full(len(pairs), plane)), n_docs=pa.array(n_docs), docs=docs)


def _indexing(tokenizers):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        words = Words(*tokenizers.value)
        current = Range(number, words)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_column(batch, "text"), strict=True):
                current.add(doc_id, text.as_py())
                if len(current.ids) == RANGE_DOCS or current.chars >= RANGE_CHARS:
                    yield from current.index()
                    number += 1
                    words = words if len(words.links) < REMEMBERED_LINKS else Words(*tokenizers.value)
                    current = Range(number, words)
        if current.ids:
            yield from current.index()

    return index


def _score_range(table: pa.Table) -> pa.Table:
    """Add up, for each document of a range, what the pairs it links are worth."""
    docs = table.filter(table.column("place").is_valid()).sort_by("place")
    index = table.filter(table.column("docs").is_valid())
    scores = np.zeros((2, docs.num_rows), dtype=np.int64)
    for batch in index.to_batches(max_chunksize=4096):
        number, place = _entries(batch.column("docs"))
        times = 1 << np.maximum(batch.column("plane").to_numpy() - 1, 0).astype(np.int64)
        count = batch.column("count").to_numpy()
        best = batch.column("best").to_numpy(zero_copy_only=False)
        np.add.at(scores[0], place, (times * best)[number])
        np.add.at(scores[1], place, (times * count)[number])
    given = {name: docs.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
    columns = given | {"n_best": pa.array(scores[0]), "count_sum": pa.array(scores[1])}
    return pa.table({field.split()[0]: columns[field.split()[0]] for field in _RESULT.split(", ")})


def align_tokenizers(docs: DataFrame, bpe_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, and how common these links are.

    A is a byte-level BPE (JSON file), which encodes a space and the text; B is a SentencePiece model, which adds the space
    itself.  Returns per document its tokens of A and B, the groups into which byte positions split them where tokens of both
    end, its links (linked occurrences), ``n_best`` (links to the token of B that most documents link with that of A, ties
    included), ``count_sum`` (over its links, the number of documents that link the pair) and a digest of the groups.

    A text that is null or empty, or that a tokenizer does not give back byte for byte, has no tokens: its figures are 0 and its
    digest is empty.  Every row gives a row; repeated rows and null ids count as documents of their own.
    """
    with open(bpe_path, encoding="utf-8") as bpe, open(model_path, "rb") as model:
        tokenizers = docs.sparkSession.sparkContext.broadcast((bpe.read(), model.read()))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    index = stored(texts.mapInArrow(_indexing(tokenizers), _INDEX))
    bitmaps = index.where("plane is not null").select("range", "a", "b", "plane", "docs")
    counts = index.where("plane = 0").groupBy("a", "b").agg(F.sum("n_docs").alias("count"))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))
    rows = index.where("place is not null").select("range", "place", *(field.split()[0] for field in _DOC_FIELDS.split(", ")))
    scored = bitmaps.join(counts, ["a", "b"]).drop("a", "b").unionByName(rows, allowMissingColumns=True)
    return scored.groupBy("range").applyInArrow(_score_range, _RESULT)

"""Exact duplicates, vector clusters and tokenizer alignment against brute-force versions, on rows made up for the test."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tokenledger.llm.exact_duplicates import BLOCK_CHARS, exact_duplicates
from tokenledger.llm.token_alignment import align_tokenizers
from tokenledger.llm.vector_clusters import cluster_vectors

DOCS = "doc_id long, text string, name string, hash string, range long, place int, count long"


def frame(spark, rows):
    """Documents with further columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, text, None, "x", 1, 2, 3) for i, text in rows], DOCS).repartition(4)


def copies():
    draw = random.Random(3)
    long = ["".join(draw.choices("ab \né𝒳", k=draw.choice([BLOCK_CHARS, BLOCK_CHARS + 1, 3 * BLOCK_CHARS, 9 * BLOCK_CHARS + 5]))) for _ in range(12)]
    changed = [text[:-1] + "z" for text in long] + ["z" + text[1:] for text in long] + [text + text for text in long[:4]]
    texts = [*long, *changed, None, "", " ", "a", "A", "a ", "one text"] + ["one text"] * 60 + long[:6] * 3 + ["", None, "a"]
    return list(enumerate(texts)) + [(None, "a"), (None, "only without id"), (5, long[5]), (5, long[5]), (7, "another text of 7")]


@pytest.mark.parametrize("hashed", [F.xxhash64, lambda text: F.length(text) % 3], ids=["hash", "shared_hashes"])
def test_exact_duplicates_equal_a_dictionary(spark, hashed):
    rows, groups = copies(), defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        stays = max(ids, key=lambda i: -1 if i is None else i)
        for k, doc_id in enumerate(sorted(ids, key=lambda i: -1 if i is None else i, reverse=True)):
            expected[doc_id, stays, len(ids), k == 0, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_duplicates(frame(spark, rows), hashed=hashed).collect())) == expected


def test_exact_duplicates_of_nothing(spark):
    assert exact_duplicates(frame(spark, [])).count() == 0


def clustered(rows, k, rounds, size):
    """The same clusters with plain loops and Python integers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda row: hashlib.sha256(f"2:{'' if row[0] is None else row[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(xs) // len(members[n]) for xs in zip(*members[n], strict=True)] if n in members else c for n, c in enumerate(centroids)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    own = Counter()
    for _, cluster, distance in found:
        own[cluster] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return Counter((i, n, d, own[n], sum(own.values()), digest[n]) for i, n, d in found)


def test_clusters_equal_plain_loops(spark):
    draw = random.Random(11)
    rows = [(i, [draw.gauss(i % 5, 0.4) for _ in range(6)]) for i in range(300)]
    rows += [(1000, None), (1001, []), (1002, [0.0] * 5), (1003, [None, *[0.0] * 5]), (1004, [math.nan] * 6), (1005, [math.inf] * 6), (1006, [9000.5] * 6)]
    rows += [rows[4], (None, [0.25] * 6)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(5)
    for k in (7, 400):
        assert Counter(map(tuple, cluster_vectors(vectors, k=k, size=6).collect())) == clustered(rows, k, 5, 6)


def test_clusters_of_nothing(spark):
    assert cluster_vectors(spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<double>")).count() == 0


def aligned(rows, folder):
    """Links of whole texts by comparing every token of one tokenizer with every token of the other."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def spans(ids, data):
        ends = [0]
        for part in data:
            ends.append(ends[-1] + len(part))
        return list(zip(ids, ends, ends[1:]))

    docs = []
    for doc_id, text in rows:
        a = bpe.encode(" " + text, add_special_tokens=False) if text else None
        b = pieces.encode(text) if text else []
        data_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(data_b) != (" " + text).encode():
            docs.append((doc_id, [], [], [], ""))
            continue
        # A symbol stands for one byte, so the number of symbols is the length of a token.
        spans_a, spans_b = spans(a.ids, a.tokens), spans(b, data_b)
        assert spans_a[-1][2] == spans_b[-1][2]
        links = [(x, y) for x, s, e in spans_a for y, t, f in spans_b if s < f and t < e]
        cuts = sorted({e for *_, e in spans_a} & {e for *_, e in spans_b})
        groups = [
            ",".join(str(x) for x, s, e in spans_a if low <= s < high) + "|" + ",".join(str(x) for x, s, e in spans_b if low <= s < high)
            for low, high in zip([0, *cuts], cuts)
        ]
        docs.append((doc_id, a.ids, b, links, ";".join(groups)))
    count = Counter(pair for _, _, _, links, _ in docs for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    return Counter(
        (
            doc_id, len(a), len(b), groups.count("|"), len(links), sum(count[pair] == highest[pair[0]] for pair in links),
            sum(count[pair] for pair in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for doc_id, a, b, links, groups in docs
    )


def test_alignment_equals_comparing_all_tokens(spark):
    draw = random.Random(2)
    words = ["the", "tokenizer", "Überraschung", "naïve", "naïve", "x=1;", "\n", "\t\t", "  ", "", "don't", "12345", "漢字かな交じり文", "😀👩‍👩‍👧", "<|endoftext|>", "<s>", "\x1c", " ", "　a", "\r\n", "𝒳", "|", "٣٤", " "]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(120)]
    texts += [None, "", " ", "  ", "a", " a", "a ", "a  ", "\n", "a\n b", "a \n  b", "has ▁ in it", "\x00", "the " * 700, "z" * 3000]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, texts[4])]
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokenizers(frame(spark, rows), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    assert Counter(map(tuple, found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect())) == aligned(rows, folder)
    many = frame(spark, [(i, "the cat sat" if i % 3 else "the the dog") for i in range(5000)]).coalesce(1)
    rows = align_tokenizers(many, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).groupBy("n_links", "count_sum").count().collect()
    assert sorted((r["n_links"], r["count_sum"], r["count"]) for r in rows) == [(3, 5000 + 2 * 3333, 3333), (3, 2 * 5000 + 1667, 1667)]


def test_alignment_of_nothing(spark):
    folder = os.environ["TOKENIZER_DIR"]
    assert align_tokenizers(frame(spark, []), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).count() == 0

"""Near-duplicate documents by recursive minwise branching (a chosen-path similarity join).

Each document is a set of word shingles, shortened to ``COORDINATES`` minwise values.  In every
tree a document enters the node named by one of its values; similar sets often share that value.
Only the value that leads into a tree is kept whole; a byte of each is enough below and to compare.
Nodes that are still large branch on further values, small ones and those that hardly shrink are
compared exhaustively, and independent trees repeat the search until a similar pair is all but
certain to have met.
Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenledger.llm.components import connected_components
from tokenledger.llm.tables import keep
from tokenledger.llm.words import frugal, mix, ngram_hashes, text_column, word_blocks, word_hashes

SHINGLE_WORDS = 5
COORDINATES = 48
TREES = 12
MAX_DEPTH = 6
NODE_LIMIT = 12
#: Greatest chance that a pair at the similarity bound shares too few values to be compared, and that it never meets.
MAX_UNLIKE, MAX_APART = 2e-6, 2e-4
#: Ids sent to all executors at once, to pick documents without moving all texts; more are joined by a shuffle.
IDS_TO_SEND = 1_000_000

#: Documents, and shingles in all, of a block on average.
BLOCK_DOCS, BLOCK_SHINGLES = 400, 1_000_000
#: Shingles whose documents are counted at once.
COLUMNS_AT_ONCE = 4096

_MULTIPLIERS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class Bound:
    """Least similarity in percent, and what the search needs to find pairs that just reach it.

    ``shared`` is the least number of equal minwise values, ``forks`` the percentage of nodes that branch on two values.
    """

    percent: int
    shared: int
    forks: int

    @classmethod
    def of(cls, percent: int) -> Bound:
        alike = percent / 100
        chances = np.cumsum([comb(COORDINATES, k) * alike**k * (1 - alike) ** (COORDINATES - k) for k in range(COORDINATES)])
        for forks in range(0, 101, 5):
            together = 1.0  # chance that a pair in one node still shares one after all steps
            for _ in range(MAX_DEPTH):
                parted = 1 - alike * together
                together = 1 - parted * (1 - forks / 100 * (1 - parted))
            if (1 - alike * together) ** TREES <= MAX_APART:
                return cls(percent, int(np.searchsorted(chances, MAX_UNLIKE, side="right")), forks)
        raise ValueError(f"a similarity of {percent} percent is too low for {TREES} trees")


def _shingle_sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block of rows: all rows' distinct shingle hashes in row order, and each row's number of them."""
    for words in word_blocks(texts, lower=True):
        hashes = word_hashes(words)
        shingles = ngram_hashes(hashes, SHINGLE_WORDS)
        bounds = words.row_bounds()
        sets = []
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            if last - first >= SHINGLE_WORDS:
                sets.append(np.unique(shingles[first : last - SHINGLE_WORDS + 1]))
            else:
                sets.append(ngram_hashes(hashes[first:last], last - first) if last > first else hashes[:0])
        yield np.concatenate(sets), np.array([len(s) for s in sets])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [np.zeros(0, np.int64)] * 3
        roots, minima = [np.zeros(0, np.int64)], [np.zeros(0, np.int8)]
        for flat, sizes in _shingle_sets(text_column(batch, "text")):
            filled = sizes > 0
            starts = (np.cumsum(sizes) - sizes)[filled]
            total, other = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
            lowest = np.zeros((len(sizes), COORDINATES), np.uint64)
            if len(starts):
                total[filled] = np.add.reduceat(flat, starts)
                other[filled] = np.add.reduceat(mix(flat), starts)
                for k, multiplier in enumerate(_MULTIPLIERS):
                    lowest[filled, k] = mix(np.minimum.reduceat(flat * multiplier, starts))
            columns = [np.append(c, x) for c, x in zip(columns, (sizes, total.view(np.int64), other.view(np.int64)), strict=True)]
            roots.append(lowest[:, :TREES].ravel().view(np.int64))
            minima.append(lowest.astype(np.uint8).ravel().view(np.int8))
        ends = np.arange(batch.num_rows + 1, dtype=np.int32)
        lists = [pa.ListArray.from_arrays(ends * n, np.concatenate(v)) for n, v in ((TREES, roots), (COORDINATES, minima))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, columns), *lists], ["doc_id", "n_shingles", "key_1", "key_2", "roots", "minwise"]
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for flat, sizes in _shingle_sets(text_column(batch, "text")):
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), flat.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(sizes)), lists], ["doc_id", "shingles"])
            first += len(sizes)


def _branches(members: DataFrame, depth: int, bound: Bound) -> DataFrame:
    """Members of large nodes, moved to nodes one minwise value further down.

    Some nodes branch on two values, so that a similar pair survives each step about once on average.
    """
    places = [F.pmod(F.xxhash64("tree", F.lit(depth), F.lit(turn)), F.lit(COORDINATES)).cast("int") for turn in (0, 1)]
    first, second = (F.xxhash64("path", place, F.get("minwise", place)) for place in places)
    paths = F.when(F.pmod("path", F.lit(100)) < bound.forks, F.array_distinct(F.array(first, second))).otherwise(F.array(first))
    return members.select("tree", F.explode(paths).alias("path"), "rep", "size", "minwise", "component")


def _unconnected(members: DataFrame) -> DataFrame:
    """Members of nodes that hold more than one component, with the node's size ``n`` and first member ``pivot``."""
    nodes = members.groupBy("path").agg(
        F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct("rep", "component")).alias("pivot")
    )
    return members.join(nodes.where("low < high").select("path", "n", "pivot"), "path")


def _alike(left: str, right: str, bound: Bound) -> Column:
    """Whether two documents may reach the bound, judged by set sizes and shared minwise values."""
    a, b = F.col(f"{left}.size"), F.col(f"{right}.size")
    shared = F.size(F.filter(F.zip_with(f"{left}.minwise", f"{right}.minwise", lambda x, y: x == y), lambda same: same))
    return (100 * F.least(a, b) >= bound.percent * F.greatest(a, b)) & (shared >= bound.shared)


def _sets_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Full shingle sets, ``doc_id, shingles``, of the documents that ``ids`` lists."""
    wanted = keep(ids.toDF("doc_id").distinct())
    wanted = F.broadcast(wanted) if wanted.count() <= IDS_TO_SEND else wanted
    return keep(texts.join(wanted, "doc_id", "left_semi").mapInArrow(frugal(_full_sets), "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]))


def _confirmed(texts: DataFrame, pairs: DataFrame, bound: Bound) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets reach the similarity bound."""
    sets = _sets_of(texts, pairs.select(F.explode(F.array("a", "b"))))
    both = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
        .where(100 * both >= bound.percent * (F.size("left") + F.size("right") - both))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_percent: int = 85) -> DataFrame:
    """Group documents whose word shingles overlap by ``min_percent`` percent or more of their union.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``.  A component holds all
    documents that chains of links connect; ``component_id`` is its smallest id, the one that is kept.

    Letters A-Z are lower-cased; a shingle is five words in a row, and a text with fewer words is one
    shingle.  Null and empty texts, and those of white space only, have no shingles and no links.  A null
    id has a null component and is kept.  Rows that repeat an id belong to one component, are all kept
    with it, and are linked by their first text.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    prints = keep(
        texts.mapInArrow(frugal(_fingerprints), "doc_id long, n_shingles long, key_1 long, key_2 long, roots array<long>, minwise array<tinyint>")
    )
    filled = prints.where("doc_id is not null and n_shingles > 0")
    sets = keep(
        filled.groupBy("n_shingles", "key_1", "key_2")
        .agg(F.min("doc_id").alias("rep"), F.first("roots").alias("roots"), F.first("minwise").alias("minwise"))
    )
    same_set = (
        filled.join(sets.select("n_shingles", "key_1", "key_2", "rep"), ["n_shingles", "key_1", "key_2"])
        .where("rep <> doc_id")
        .select(F.col("rep").alias("a"), F.col("doc_id").alias("b"))
    )
    components = connected_components(_links_between(texts, sets, Bound.of(min_percent)).union(same_set))
    found = prints.select("doc_id", "n_shingles").join(components.withColumnRenamed("vertex", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def _linked_within(group: pa.Table, percent: int) -> pa.Table:
    """Links ``a, b`` from each of some documents to the smallest one that similar ones among them connect it with.

    Documents of one block are compared with each other, those of two blocks only with the other block.
    """
    group = group.sort_by("rep")
    blocks = group.column("block").to_numpy()
    one, other = blocks == blocks.min(), blocks == blocks.max()
    ids, lists = group.column("rep").to_numpy(), group.column("shingles").combine_chunks()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    flat, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(flat, kind="stable")
    column, owner = np.cumsum(np.diff(flat[order], prepend=flat[order[:1]]) != 0), owner[order]
    shared = np.bincount(column)[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((one.sum(), other.sum()), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
        some = slice(*np.searchsorted(column, [first, first + COLUMNS_AT_ONCE]))
        holds = np.zeros((len(ids), COLUMNS_AT_ONCE), np.float32)
        holds[owner[some], column[some] - first] = 1
        common += holds[one] @ holds[other].T
    both = np.zeros((len(ids), len(ids)), np.int64)
    both[np.ix_(one, other)] = common
    both[np.ix_(other, one)] = common.T
    similar = 100 * both >= percent * (sizes[:, None] + sizes - both)
    apart, links = np.ones(len(ids), bool), []
    for start in range(len(ids)):
        reached = [start] if apart[start] else []
        apart[start] = False
        while reached:
            at = reached.pop()
            found = np.flatnonzero(similar[at] & apart)
            apart[found] = False
            links += [(ids[start], ids[k]) for k in found]
            reached += found.tolist()
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": ends[:, 0], "b": ends[:, 1]})


def _tiles(members: DataFrame) -> DataFrame:
    """Members of dense nodes, ``x, y, block, rep``, for each two blocks ``x`` and ``y`` to compare.

    Documents go to blocks with those that they share nodes with, so that a node's members fill few blocks although each
    is in many other nodes as well.  A component that fills a block has blocks of its own, which are never compared
    with each other.
    """
    homes = members.groupBy("rep").agg(F.min("low").alias("near"))
    shared = members.select("path", "rep").join(homes, "rep").groupBy("path").agg(F.min("near").alias("home"))
    docs = members.join(shared, "path").groupBy("rep").agg(F.min("home").alias("home"), F.first("size").alias("size"), F.min("component").alias("component"))
    fills = (F.count("*") >= BLOCK_DOCS) | (F.sum("size") >= BLOCK_SHINGLES)
    large = docs.groupBy("component").agg(fills.alias("fills")).where("fills").select("component", F.col("component").alias("own"))
    docs = docs.join(large, "component", "left")
    docs = docs.withColumn("deck", F.when(F.col("own").isNull(), F.xxhash64("home")).otherwise(F.xxhash64(F.lit("own"), "own")))
    parts = docs.groupBy("deck").agg(F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("size") / BLOCK_SHINGLES)).alias("parts"))
    blocks = docs.join(parts, "deck").select("rep", "own", F.xxhash64("deck", F.pmod(F.xxhash64("rep"), "parts")).alias("block"))
    members = keep(members.select("path", "rep").join(blocks, "rep"))
    # Similar documents share many nodes.  Those in which the same blocks meet count as one, a circle.
    circles = members.groupBy("path").agg(F.xxhash64(F.array_sort(F.collect_set("block"))).alias("circle"))
    members = keep(members.join(circles, "path").select("circle", "block", "own", "rep").distinct())
    there = keep(members.select("circle", "block", "own").distinct())
    met = there.join(there.toDF("circle", "other", "other_own"), "circle").where("own is null or other_own is null or own <> other_own")
    return (
        members.select("circle", "block", "rep").join(met.select("circle", "block", "other"), ["circle", "block"])
        .select(F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "rep")
        .distinct()
    )


def _linked_in_dense_nodes(texts: DataFrame, members: DataFrame, bound: Bound) -> DataFrame:
    """Confirmed links between members of nodes that stay large because all in them are much alike.

    Such documents are dealt into blocks, and each two blocks that meet in a node are compared in one task, unless
    all in both are connected already.  A full set is sent once for each block that it meets, not for each document.
    """
    tiles = keep(_tiles(members))
    sets = _sets_of(texts, tiles.select("rep")).toDF("rep", "shingles")

    def linked(group: pa.Table) -> pa.Table:
        return _linked_within(group, bound.percent)

    return tiles.join(sets, "rep").groupBy("x", "y").applyInArrow(linked, "a long, b long")


def _stars(members: DataFrame, docs: DataFrame, bound: Bound) -> DataFrame:
    """Pairs of each member with its node's first one, ``rep, pivot``, that may be similar."""
    left, right = (docs.select(F.col("rep").alias(end), F.struct("size", "minwise").alias(side)) for end, side in (("a", "left"), ("b", "right")))
    pairs = members.where("rep <> pivot").select(F.col("pivot").alias("a"), F.col("rep").alias("b")).distinct()
    return pairs.join(left, "a").join(right, "b").where(_alike("left", "right", bound)).select("a", "b")


def _grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with the smallest document that a link ``a, b`` leads them to, or themselves.

    Members with the same one are connected.  Others may be too, which costs comparisons but no results, and one
    grouping is far cheaper than the passes that find whole components.
    """
    groups = links.groupBy(F.col("b").alias("rep")).agg(F.min("a").alias("component"))
    return members.drop("component").join(groups, "rep", "left").withColumn("component", F.coalesce("component", "rep"))


def _links_between(texts: DataFrame, sets: DataFrame, bound: Bound) -> DataFrame:
    """Confirmed links that connect all similar documents with different sets.

    Comparing every member of a node with its first connects most copies, in as many pairs as there are members.
    From then on only documents that no chain of links connects are compared.
    """
    docs = sets.select("rep", F.col("n_shingles").alias("size"), "minwise")
    members = sets.select("rep", F.posexplode("roots").alias("tree", "value")).select("tree", F.xxhash64("tree", "value").alias("path"), "rep")
    nodes = members.groupBy("path").agg(F.count("*").alias("n"), F.min("rep").alias("pivot")).where("n > 1")
    members = keep(members.join(nodes, "path").select("tree", "path", "rep", "pivot"))
    links = keep(_confirmed(texts, keep(_stars(members, docs, bound)), bound))

    members = keep(_unconnected(_grouped(members.select("tree", "path", "rep"), links)).join(docs, "rep"))
    ends = members.where(F.col("n") <= NODE_LIMIT)
    for depth in range(1, MAX_DEPTH + 1):
        members = members.where(F.col("n") > NODE_LIMIT)
        if not members.take(1):
            break
        members = keep(_unconnected(_branches(members, depth, bound)))
        ends = ends.unionByName(members if depth == MAX_DEPTH else members.where(F.col("n") <= NODE_LIMIT))
    dense = ends.where(F.col("n") > NODE_LIMIT).select("path", F.col("pivot.rep").alias("low"), "rep", "size", "component")
    if dense.take(1):
        links = keep(links.union(_linked_in_dense_nodes(texts, dense, bound)))
        ends = keep(_grouped(ends, links))

    small = ends.where(F.col("n") <= NODE_LIMIT)
    rest = (
        small.alias("x").join(small.alias("y"), "path")
        .where((F.col("x.rep") < F.col("y.rep")) & (F.col("x.component") != F.col("y.component")) & _alike("x", "y", bound))
        .select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b"))
        .distinct()
    )
    return links.union(_confirmed(texts, keep(rest), bound))

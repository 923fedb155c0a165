"""Groups of documents with exactly the same text, told apart by names instead of hashes.

Texts are cut into blocks of a fixed size.  All distinct blocks are sorted and numbered, which gives
each block an integer name.  Then adjacent names are paired, and the distinct pairs are sorted and
numbered in turn, until each document is left with one name.  Two documents end with the same name
exactly if their texts are equal, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenledger.llm.tables import small, stored

BLOCK_CHARS = 2048
#: What identifies a document while its blocks are apart; rows that agree in it have the same text.
_DOC = ["doc_id", "text_sha256"]


def _numbered(sorted_rows: DataFrame) -> DataFrame:
    return stored(sorted_rows.withColumn("name", F.monotonically_increasing_id()))


def _name_blocks(blocks: DataFrame, hashed: Callable[[Column], Column]) -> DataFrame:
    """``blocks`` with an integer name instead of their text.

    Each distinct text is shuffled once.  Names are then looked up by hash; only where different texts
    share a hash is the text needed as well.
    """
    blocks = blocks.withColumn("hash", hashed(F.col("block")))
    texts = blocks.groupBy("hash").agg(F.sort_array(F.collect_set("block")).alias("texts"))
    told_apart = F.when(F.size("texts") > 1, F.col("block")).alias("block")
    names = _numbered(
        texts.select("hash", "texts", F.posexplode("texts").alias("at", "block")).sortWithinPartitions("hash", "at").select("hash", told_apart)
    )
    shared = small(names.where("block is not null").select("hash", F.lit(True).alias("shared")).distinct())
    keyed = blocks.join(shared, "hash", "left").withColumn("block", F.when(F.col("shared"), F.col("block"))).drop("shared").alias("b")
    named = keyed.join(names.alias("n"), (F.col("b.hash") == F.col("n.hash")) & F.col("b.block").eqNullSafe(F.col("n.block")))
    return named.select(*_DOC, "left_over", "at", "name")


def _name_pairs(names: DataFrame) -> DataFrame:
    """One name for every two adjacent names of a document; the last may be alone."""
    even = F.col("at") % 2 == 0
    pairs = names.groupBy(*_DOC, F.expr("(left_over + 1) div 2").alias("left_over"), F.expr("at div 2").alias("at")).agg(
        F.max(F.when(even, F.col("name"))).alias("first"), F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("second")
    )
    numbered = _numbered(pairs.select("first", "second").distinct().sortWithinPartitions("first", "second"))
    return pairs.join(numbered, ["first", "second"]).select(*_DOC, "left_over", "at", "name")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hashed: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of documents with equal texts the one with the largest id stays, ``keep_id``; null ids are the smallest.  If
    rows repeat an id with its text, one of them stays.  Null texts count as empty ones, which equal each other.
    ``hashed`` only speeds up looking up names: any function of a text gives the same result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.sha2(text, 256).alias("text_sha256"), text.alias("text"))
    cut = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0)))
    blocks = docs.select(*_DOC, cut.alias("blocks")).select(*_DOC, F.size("blocks").alias("left_over"), F.posexplode("blocks").alias("at", "block"))

    names, ended, level = stored(_name_blocks(blocks, hashed)), [], 0
    while True:
        ended.append(names.where("left_over = 1").select(*_DOC, F.lit(level).alias("level"), "name"))
        names = names.where("left_over > 1")
        if names.isEmpty():
            break
        names, level = stored(_name_pairs(names)), level + 1
    identities = ended[0].distinct()  # rows that repeat an id with its text have one identity
    for more in ended[1:]:
        identities = identities.union(more)

    same = F.col("d.doc_id").eqNullSafe(F.col("i.doc_id")) & (F.col("d.text_sha256") == F.col("i.text_sha256"))
    rows = docs.select(*_DOC).alias("d").join(identities.alias("i"), same).select("d.*", "level", "name")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    groups = rows.groupBy("level", "name").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("stays"))
    return rows.join(groups, ["level", "name"]).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"), "text_sha256"
    )

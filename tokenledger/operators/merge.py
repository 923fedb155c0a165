"""Cursor slices and key-based merges used by the incremental jobs.

Keys match with plain equality, so a NULL key never matches anything.  An
upsert is a single full outer join of the delta against the target as it
stood before the run, with a delta that is unique on the keys; applying
"insert missing" before "add to matched" against the same table would count
new keys twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cursor_slice(events: DataFrame, lo: int | None, hi: int | None = None, ts: str = "ts") -> DataFrame:
    """Events with ``lo < ts <= hi``; ``lo=None`` means from the start, ``hi=None`` no upper bound.

    Bounds are literals so that they reach the Parquet scan as pushed filters.
    Slices of adjacent ranges never share a row.
    """
    cond: Column = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(ts) > F.lit(int(lo)))
    if hi is not None:
        cond = cond & (F.col(ts) <= F.lit(int(hi)))
    return events.where(cond)


def advance_cursor(cursors: DataFrame, job: str, events: DataFrame, ts: str = "ts") -> DataFrame:
    """The cursor table with ``job`` moved to the newest event time, never backwards.

    Other jobs are untouched; a job without a row gets one unless there are no
    events.  Both sides of the comparison are one-row aggregates.
    """
    others = cursors.where(F.col("job") != job)
    old = cursors.where(F.col("job") == job).agg(F.max("ts").alias("_old"))
    new = events.agg(F.max(ts).alias("_new"))
    moved = (
        old.crossJoin(new)
        .select(F.lit(job).alias("job"), F.greatest("_old", "_new").cast("long").alias("ts"))
        .where(F.col("ts").isNotNull())
    )
    return others.select("job", "ts").unionByName(moved)


def insert_missing(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target plus every delta row whose key has no target row."""
    missing = delta.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(missing.select(*target.columns))


def _matched_join(target: DataFrame, delta: DataFrame, keys: Sequence[str], cols: Sequence[str], how: str) -> DataFrame:
    d = delta.select(
        *keys, *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_in_delta")
    )
    t = target.withColumn("_in_target", F.lit(True))
    return t.join(d, list(keys), how)


def update_replace(target: DataFrame, delta: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Target rows, with ``cols`` overwritten (even by NULL) where a delta row has the same key."""
    j = _matched_join(target, delta, keys, cols, "left")
    return j.select(
        *[
            F.when(F.col("_in_delta"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c)
            for c in target.columns
        ]
    )


def update_add(target: DataFrame, delta: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Target rows, with the delta's ``cols`` added where a delta row has the same key."""
    j = _matched_join(target, delta, keys, cols, "left")
    return j.select(
        *[
            F.when(F.col("_in_delta"), F.col(c) + F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            if c in cols
            else F.col(c)
            for c in target.columns
        ]
    )


def merge_add(target: DataFrame, delta: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Upsert in one join: add the delta to matched rows and insert unmatched delta rows."""
    j = _matched_join(target, delta, keys, cols, "full_outer")
    both = F.col("_in_target") & F.col("_in_delta")

    def value(c: str) -> Column:
        return (
            F.when(both, F.col(c) + F.col(f"_new_{c}"))
            .when(F.col("_in_target"), F.col(c))
            .otherwise(F.col(f"_new_{c}"))
        )

    return j.select(*[value(c).alias(c) if c in cols else F.col(c) for c in target.columns])


def merge_replace(target: DataFrame, delta: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Upsert in one join: overwrite matched rows (also with NULL), insert new keys, keep the rest."""
    j = _matched_join(target, delta, keys, cols, "full_outer")
    return j.select(
        *[
            F.when(F.col("_in_delta").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            if c in cols
            else F.col(c)
            for c in target.columns
        ]
    )

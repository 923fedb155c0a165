"""Keep the newest row per key.

Spark plans ``row_number() == 1`` over a window as a window group limit on
both sides of the shuffle, so at most one row per key and map task is
shuffled even when one key (a hot token, pool or wallet) holds a large share
of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Events are ordered by block time, then position in the block.  A swap that
# has one token on both sides yields two legs of the same event; side 1 wins.
EVENT_ORDER = ("ts", "logindex", "side")


def keep_last(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (compared descending, NULLs last)."""
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )

"""Event identity: repeated deliveries of one event count once.

A swap is identified by ``(ts, logindex)`` and a transfer by
``(tx_hash, log_index)``; rows sharing that key are exact copies.  The
de-duplication shuffles on the event key, which is spread evenly, so it is
not hurt by hot wallets or tokens; the aggregates that follow combine
map-side before their own, much smaller, shuffle.

Because copies are identical in every column, de-duplication keeps the
distinct rows of just the columns an operator needs (always including the
event key).  That plans as a hash aggregate on those columns, with no sort
and no per-column buffers, and the shuffle carries only those columns.

Operators that only keep the newest row per key (closing prices) or take a
maximum need no de-duplication: an exact copy cannot change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

SWAP_KEY = ["ts", "logindex"]
TRANSFER_KEY = ["tx_hash", "log_index"]


def _distinct(df: DataFrame, key: list[str], columns: Sequence[str] | None) -> DataFrame:
    wanted = list(columns) if columns is not None else list(df.columns)
    names = list(dict.fromkeys([*key, *wanted]))
    return df.select(*names).distinct()


def distinct_swaps(swaps: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per swap event, with ``columns`` (default all) after the event key."""
    return _distinct(swaps, SWAP_KEY, columns)


def distinct_transfers(transfers: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per transfer log, with ``columns`` (default all) after the event key."""
    return _distinct(transfers, TRANSFER_KEY, columns)

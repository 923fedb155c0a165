"""USD token prices implied by exchange swaps.

Every swap has two legs, one per pool side.  A leg's implied price is the USD
size of the swap divided by the net amount of its token (``in + out``; amounts
out of the pool are negative).  Closing prices keep, per token and time
bucket, the leg of the newest event, ordered by ``(ts, logindex)``; when one
swap has the token on both sides, side 1 wins.  A close is that leg's price
even when it is NULL (a zero net amount): there is no fallback to an older
leg.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenledger.functions import epoch_of_day, hour_bucket, keep_last, leg_price, utc_day
from tokenledger.functions.columns import SECONDS_PER_DAY
from tokenledger.operators.events import distinct_swaps

LEG_COLUMNS = [
    "ts",
    "logindex",
    "side",
    "token",
    "maker_addr",
    "inbalance",
    "outbalance",
    "amount",
    "txn_amount_usd",
    "day",
]
PRICE_COLUMNS = ["ts", "logindex", "side", "token", "amount", "txn_amount_usd", "price_usd", "day"]
CLOSE_COLUMNS = ["token", "day", "ts", "logindex", "price_usd"]
BUCKET_COLUMNS = ["token", "bucket", "ts", "logindex", "price_usd"]


def _side(i: int) -> Column:
    return F.struct(
        F.lit(i).alias("side"),
        F.col(f"token{i}_id").alias("token"),
        F.col(f"token{i}_inbalance").alias("inbalance"),
        F.col(f"token{i}_outbalance").alias("outbalance"),
    )


def legs_of(swaps: DataFrame, sides: tuple[int, ...] = (0, 1), keep: tuple[str, ...] = ()) -> DataFrame:
    """Split swaps into legs in one pass over the input (no self-union, one scan).

    Legs whose token is NULL are dropped.  ``keep`` carries extra swap columns.
    """
    base = ["ts", "logindex", "maker_addr", "txn_amount_usd", *keep]
    legs = swaps.select(*base, F.inline(F.array(*[_side(i) for i in sides])))
    return (
        legs.where(F.col("token").isNotNull())
        .withColumn("amount", F.col("inbalance") + F.col("outbalance"))
        .withColumn("day", utc_day("ts"))
    )


# Swap columns that legs are built from.
LEG_SOURCE_COLUMNS = [
    "maker_addr",
    "txn_amount_usd",
    "token0_id",
    "token1_id",
    "token0_inbalance",
    "token0_outbalance",
    "token1_inbalance",
    "token1_outbalance",
]


def distinct_legs(swaps: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Legs of distinct swaps; only the columns legs need take part in the de-duplication."""
    return legs_of(distinct_swaps(swaps, [*LEG_SOURCE_COLUMNS, *keep]), keep=keep)


def swap_legs(swaps: DataFrame) -> DataFrame:
    """One row per pool side of every distinct swap, with its token and net amount."""
    return distinct_legs(swaps).select(*LEG_COLUMNS)


def with_leg_price(legs: DataFrame) -> DataFrame:
    """Add ``price_usd = |txn_amount_usd / amount|`` (NULL on a zero or NULL amount)."""
    return legs.withColumn("price_usd", leg_price("txn_amount_usd", "amount"))


def leg_prices(swaps: DataFrame) -> DataFrame:
    """Implied USD price of the token on each leg of every distinct swap."""
    return with_leg_price(distinct_legs(swaps)).select(*PRICE_COLUMNS)


def _priced_legs(swaps: DataFrame) -> DataFrame:
    # Copies of a swap cannot change which leg is newest, so no de-duplication.
    return with_leg_price(legs_of(swaps))


def daily_close(swaps: DataFrame) -> DataFrame:
    """Closing price of every token on every UTC day it traded."""
    return keep_last(_priced_legs(swaps), ["token", "day"]).select(*CLOSE_COLUMNS)


def hourly_close(swaps: DataFrame, label_minutes: int = 30) -> DataFrame:
    """Closing price of every token in every UTC clock hour, labelled at ``hh:label_minutes``."""
    legs = _priced_legs(swaps).withColumn("bucket", hour_bucket("ts", label_minutes))
    return keep_last(legs, ["token", "bucket"]).select(*BUCKET_COLUMNS)


def newest_flow_day(swaps: DataFrame) -> DataFrame:
    """One row, one column ``day``: the newest day of legs with a maker (NULL if none)."""
    legs = legs_of(swaps).where(F.col("maker_addr").isNotNull())
    return legs.agg(F.max("day").alias("day"))


def hourly_close_latest_day(
    swaps: DataFrame, swap_daily_flows: DataFrame | None = None, label_minutes: int = 30
) -> DataFrame:
    """Hourly closes (legs of all makers) within the newest day that has wallet swap flows.

    The newest day comes from ``swap_daily_flows`` when given (for example the
    stored table), else from the swaps.  It is resolved first (one value), then
    applied to ``ts`` as literal bounds, so the scan for the closes reads only
    row groups that can hold that day.  No flows at all give no rows.
    """
    source = newest_flow_day(swaps) if swap_daily_flows is None else swap_daily_flows.agg(F.max("day"))
    newest = source.first()[0]
    if newest is None:
        day_swaps = swaps.where(F.lit(False))
    else:
        start = epoch_of_day(newest)
        day_swaps = swaps.where((F.col("ts") >= start) & (F.col("ts") < start + SECONDS_PER_DAY))
    legs = _priced_legs(day_swaps).withColumn("bucket", hour_bucket("ts", label_minutes))
    return keep_last(legs, ["token", "bucket"]).select(*BUCKET_COLUMNS)


def latest_leg_prices(swaps: DataFrame, label_minutes: int = 30) -> DataFrame:
    """One current price per token: its newest leg, with the hour bucket it closes."""
    legs = keep_last(_priced_legs(swaps), ["token"])
    return legs.withColumn("bucket", hour_bucket("ts", label_minutes)).select(*BUCKET_COLUMNS)


def latest_token_prices(bucketed_prices: DataFrame) -> DataFrame:
    """One row per token of a table of bucketed closes: its row with the latest bucket."""
    return keep_last(bucketed_prices, ["token"], order=("bucket", "ts", "logindex"))


def latest_side_prices(swaps: DataFrame, side1_swaps: DataFrame | None = None) -> DataFrame:
    """Latest implied price per token and pool side, as distinct ``(token, ts, price_usd)``.

    A token seen on both sides gives two rows unless both picks agree.  Side 1
    may come from a second swap table.
    """
    if side1_swaps is None:
        legs = _priced_legs(swaps)
    else:
        legs = with_leg_price(legs_of(swaps, sides=(0,))).unionByName(
            with_leg_price(legs_of(side1_swaps, sides=(1,)))
        )
    last = keep_last(legs, ["token", "side"])
    return last.select("token", "ts", "price_usd").distinct()


def _pair_side_price(i: int) -> Column:
    usd = F.col("txn_amount_usd")
    out = F.col(f"token{i}_outbalance")
    return F.when(out == 0, F.try_divide(usd, F.col(f"token{i}_inbalance"))).otherwise(
        F.try_divide(usd, out)
    )


def latest_pair_prices(swaps: DataFrame) -> DataFrame:
    """Each pool's newest swap with signed USD prices of both of its tokens.

    Side ``i`` is priced ``usd / in`` when its out amount is 0, else
    ``usd / out``; the sign is kept.
    """
    last = keep_last(swaps, ["pair_id"], order=("ts", "logindex"))
    return last.select(
        "pair_id",
        "ts",
        "logindex",
        "token0_inbalance",
        "token0_outbalance",
        "token1_inbalance",
        "token1_outbalance",
        "txn_amount_usd",
        _pair_side_price(0).alias("token0_price"),
        _pair_side_price(1).alias("token1_price"),
    )


def _as_date(day: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def price_as_of(daily_prices: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Each token's last stored daily close strictly before ``cutoff``, however old."""
    before = daily_prices.where(F.col("day") < F.lit(_as_date(cutoff)))
    return keep_last(before, ["token"], order=("day",)).select(*CLOSE_COLUMNS)


def price_as_of_max_tuple(daily_prices: DataFrame, cutoff: dt.date | str) -> DataFrame:
    """Closes before ``cutoff`` whose ``(ts, logindex)`` equals any token's pair of separate maxima.

    This reproduces a common mistake in as-of queries: the two maxima are taken
    independently and matched without the token, so a token can be missing or
    appear with an older row.  ``price_as_of`` is the correct form.
    """
    before = daily_prices.where(F.col("day") < F.lit(_as_date(cutoff)))
    maxima = before.groupBy("token").agg(F.max("ts").alias("ts"), F.max("logindex").alias("logindex"))
    return before.join(maxima.select("ts", "logindex"), ["ts", "logindex"], "left_semi").select(
        *CLOSE_COLUMNS
    )


def stale_prices(daily_prices: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Tokens whose latest close is more than ``threshold_days`` older than the newest close."""
    last = keep_last(daily_prices, ["token"], order=("day",))
    newest = last.agg(F.max("day").alias("newest_day"))
    return (
        last.crossJoin(F.broadcast(newest))
        .withColumn("days_stale", F.datediff("newest_day", "day"))
        .where(F.col("days_stale") > threshold_days)
        .select(
            "token",
            F.col("day").alias("last_day"),
            "days_stale",
            F.col("price_usd").alias("last_price"),
        )
    )

"""Wallet positions from swaps and their USD value.

A pool has a money side (WETH or a stablecoin, ``base_token`` is its index)
and an asset side priced by ``pairs.price_usd``.  Amounts are signed: a net
flow is ``in + out``.  Positions are grouped by the *pair key*: the maker, the
pool and the pool's money-side flags.

All sums de-duplicate swaps on their event key first, and then aggregate with
map-side partial sums, so a hot wallet or pool only costs one partial row per
map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenledger.functions import utc_day
from tokenledger.operators.events import distinct_swaps
from tokenledger.operators.prices import distinct_legs, legs_of

PAIR_KEY = ["maker_addr", "pair_id", "base_token", "is_weth", "is_usdc", "is_usdt", "is_dai"]
AMOUNTS = ["token0_inbalance", "token0_outbalance", "token1_inbalance", "token1_outbalance"]

# Lowest relative standard error setting of the distinct-count sketches used by
# the approximate activity counts (about 0.8% at 2**14 buckets).
SKETCH_LG_K = 14


def _side_flow(i: int) -> Column:
    # A NULL addend makes the term NULL, which the sum skips.
    return F.sum(F.col(f"token{i}_inbalance") + F.col(f"token{i}_outbalance"))


def daily_pair_flows(swaps: DataFrame) -> DataFrame:
    """Net amount of each pool side per pair key and UTC day; NULL makers form a group."""
    return (
        distinct_swaps(swaps, [*PAIR_KEY, *AMOUNTS])
        .groupBy(*PAIR_KEY, utc_day("ts").alias("day"))
        .agg(_side_flow(0).alias("amount0"), _side_flow(1).alias("amount1"))
    )


def pair_positions(swaps: DataFrame, pairs: DataFrame) -> DataFrame:
    """All-time net position per pair key in each listed pool, with the pool's price.

    Aggregation runs before the join, so the join sees one row per position.
    """
    positions = (
        distinct_swaps(swaps, [*PAIR_KEY, *AMOUNTS])
        .groupBy(*PAIR_KEY)
        .agg(_side_flow(0).alias("amount0"), _side_flow(1).alias("amount1"))
    )
    return positions.join(pairs.select("pair_id", "price_usd"), "pair_id").select(
        *PAIR_KEY, "amount0", "amount1", "price_usd"
    )


def latest_weth_price(weth_history: DataFrame) -> DataFrame:
    """The single newest row of the WETH price feed (its price may be NULL)."""
    return weth_history.orderBy(F.col("ts").desc()).limit(1).select("ts", "weth_price_usd")


def _with_values(rows: DataFrame) -> DataFrame:
    """Value positive amounts: the asset at the pool price, the money side at WETH or 1 USD."""
    base = F.col("base_token")
    a0, a1 = F.col("amount0"), F.col("amount1")
    asset = (
        F.when((base == 1) & (a0 > 0), a0 * F.col("price_usd"))
        .when((base == 0) & (a1 > 0), a1 * F.col("price_usd"))
        .otherwise(F.lit(0.0))
    )
    quote_amount = F.when((base == 1) & (a1 > 0), a1).when((base == 0) & (a0 > 0), a0)
    quote_price = F.when(F.col("is_weth") == 1, F.col("weth_price_usd")).otherwise(F.lit(1.0))
    quote = F.when(quote_amount.isNull(), F.lit(0.0)).otherwise(quote_amount * quote_price)
    return rows.withColumn("asset_value", asset).withColumn("quote_value", quote)


def _weth(weth_history: DataFrame) -> DataFrame:
    # At most one row by construction, so the broadcast is bounded.
    return F.broadcast(latest_weth_price(weth_history).select("weth_price_usd"))


def value_positions(daily_flows: DataFrame, pairs: DataFrame, weth_history: DataFrame) -> DataFrame:
    """USD value of each daily pool-side flow of listed pools; nothing if the WETH feed is empty."""
    rows = daily_flows.join(pairs.select("pair_id", "price_usd"), "pair_id").crossJoin(
        _weth(weth_history)
    )
    return _with_values(rows).select(
        *PAIR_KEY,
        "day",
        "amount0",
        "amount1",
        "price_usd",
        "weth_price_usd",
        "asset_value",
        "quote_value",
    )


def _value_total() -> Column:
    return F.sum(F.coalesce("asset_value", F.lit(0.0)) + F.coalesce("quote_value", F.lit(0.0)))


def wallet_value(valued_positions: DataFrame) -> DataFrame:
    """Per maker, the sum of positively valued rows, kept when above zero."""
    return (
        valued_positions.groupBy("maker_addr")
        .agg(_value_total().alias("total_usd"))
        .where(F.col("total_usd") > 0)
    )


def wallet_value_net(positions: DataFrame, weth_history: DataFrame) -> DataFrame:
    """Wallet value from all-time net positions (``pair_positions``), so sales reduce it."""
    valued = _with_values(positions.crossJoin(_weth(weth_history)))
    return wallet_value(valued)


def daily_wallet_value(valued_positions: DataFrame) -> DataFrame:
    """Per maker and UTC day, the sum of positively valued flows; zero totals stay."""
    return valued_positions.groupBy("maker_addr", "day").agg(_value_total().alias("value_usd"))


def _flow_entries(legs: DataFrame) -> DataFrame:
    amount = F.coalesce("inbalance", F.lit(0.0)) + F.coalesce("outbalance", F.lit(0.0))
    return legs.select(F.col("maker_addr").alias("account"), "token", "day", amount.alias("amount"))


def swap_flow_legs(swaps: DataFrame) -> DataFrame:
    """Legs with a maker, as ``(account, token, day, amount)``; a NULL in or out amount counts as 0."""
    return _flow_entries(legs_of(swaps).where(F.col("maker_addr").isNotNull()))


def sum_daily_flows(entries: DataFrame) -> DataFrame:
    """Sum ``(account, token, day, amount)`` entries to one row per account, token and day."""
    return entries.groupBy("account", "token", "day").agg(F.sum("amount").alias("amount"))


def swap_daily_flows(swaps: DataFrame) -> DataFrame:
    """Net amount of each token a wallet moved through swaps per UTC day, both sides added."""
    legs = distinct_legs(swaps).where(F.col("maker_addr").isNotNull())
    return sum_daily_flows(_flow_entries(legs))


def sum_balances(daily_flows: DataFrame) -> DataFrame:
    """Running balance per account and token: the sum of its daily amounts."""
    return daily_flows.groupBy("account", "token").agg(F.sum("amount").alias("balance"))


def daily_token_volume_usd(swaps: DataFrame) -> DataFrame:
    """USD volume and number of distinct swaps of every token per UTC day.

    A swap with the token on both sides adds its size twice to the volume but
    counts once; counting is a plain conditional count, not a distinct count.
    """
    legs = distinct_legs(swaps, keep=("token0_id", "token1_id"))
    counts_swap = (F.col("side") == 1) | ~F.coalesce(F.col("token0_id") == F.col("token1_id"), F.lit(False))
    return legs.groupBy("token", "day").agg(
        F.sum("txn_amount_usd").alias("volume_usd"),
        F.count(F.when(counts_swap, 1)).alias("swaps"),
    )


def top_pools_by_volume(swaps: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pools with the largest USD volume on each UTC day (ties by pool id)."""
    per_pool = (
        distinct_swaps(swaps, ["pair_id", "txn_amount_usd"])
        .groupBy("pair_id", utc_day("ts").alias("day"))
        .agg(F.sum("txn_amount_usd").alias("volume_usd"), F.count(F.lit(1)).alias("swaps"))
        .where(F.col("volume_usd").isNotNull())
    )
    window = Window.partitionBy("day").orderBy(F.col("volume_usd").desc(), F.col("pair_id").asc())
    return (
        per_pool.withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= k)
        .select("day", "rank", "pair_id", "volume_usd", "swaps")
    )


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Mergeable distinct-count sketch estimate of ``col`` (exact for small groups)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def daily_active_wallets_approx(swaps: DataFrame) -> DataFrame:
    """Approximate number of distinct makers per UTC day (repeats do not matter)."""
    return (
        swaps.where(F.col("maker_addr").isNotNull())
        .groupBy(utc_day("ts").alias("day"))
        .agg(approx_distinct("maker_addr").alias("active_wallets"))
    )

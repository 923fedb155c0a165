"""Explicit schemas of the input tables and of the stored derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

SWAPS = T.StructType(
    [
        T.StructField("ts", T.LongType()),
        T.StructField("logindex", T.IntegerType()),
        T.StructField("maker_addr", T.StringType()),
        T.StructField("pair_id", T.StringType()),
        T.StructField("token0_id", T.StringType()),
        T.StructField("token1_id", T.StringType()),
        T.StructField("token0_inbalance", T.DoubleType()),
        T.StructField("token0_outbalance", T.DoubleType()),
        T.StructField("token1_inbalance", T.DoubleType()),
        T.StructField("token1_outbalance", T.DoubleType()),
        T.StructField("txn_amount_usd", T.DoubleType()),
        T.StructField("base_token", T.IntegerType()),
        T.StructField("is_weth", T.IntegerType()),
        T.StructField("is_usdc", T.IntegerType()),
        T.StructField("is_usdt", T.IntegerType()),
        T.StructField("is_dai", T.IntegerType()),
    ]
)

TRANSFERS = T.StructType(
    [
        T.StructField("ts", T.LongType()),
        T.StructField("from_addr", T.StringType()),
        T.StructField("to_addr", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("log_index", T.IntegerType()),
    ]
)

PAIRS = T.StructType(
    [
        T.StructField("pair_id", T.StringType()),
        T.StructField("token0_id", T.StringType()),
        T.StructField("token1_id", T.StringType()),
        T.StructField("price_usd", T.DoubleType()),
    ]
)

WETH_HISTORY = T.StructType(
    [
        T.StructField("ts", T.LongType()),
        T.StructField("weth_price_usd", T.DoubleType()),
    ]
)

TOKEN_DECIMALS = T.StructType(
    [
        T.StructField("token_id", T.StringType()),
        T.StructField("chain_id", T.IntegerType()),
        T.StructField("token_decimals", T.IntegerType()),
    ]
)

TOKEN_PRICES = T.StructType(
    [
        T.StructField("token_id", T.StringType()),
        T.StructField("price_usd_t", T.DoubleType()),
    ]
)

INPUTS: dict[str, T.StructType] = {
    "swaps": SWAPS,
    "transfers": TRANSFERS,
    "pairs": PAIRS,
    "weth_history": WETH_HISTORY,
    "token_decimals": TOKEN_DECIMALS,
    "token_prices": TOKEN_PRICES,
}

# Stored derived tables.

DAILY_PRICES = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("ts", T.LongType()),
        T.StructField("logindex", T.IntegerType()),
        T.StructField("price_usd", T.DoubleType()),
    ]
)

HOURLY_PRICES = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("bucket", T.TimestampType()),
        T.StructField("ts", T.LongType()),
        T.StructField("logindex", T.IntegerType()),
        T.StructField("price_usd", T.DoubleType()),
    ]
)

DAILY_FLOWS = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("token", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

BALANCES = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("token", T.StringType()),
        T.StructField("balance", T.DoubleType()),
    ]
)

LOOKBACK_DAYS = (1, 7, 30, 182, 365)

TRANSFER_BALANCES = T.StructType(
    BALANCES.fields
    + [T.StructField(f"balance_{n}d_ago", T.DoubleType()) for n in LOOKBACK_DAYS]
)

NET_WORTH = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("net_worth_usd", T.DoubleType()),
    ]
)

CURSORS = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)

#: What has been added to the stored transfer flows of a day: the number of events, and a digest without order.
TRANSFER_DAYS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("events", T.LongType()),
        T.StructField("digest", T.LongType()),
    ]
)

WORTH_DAYS = (7, 30, 365)

WALLET_WORTH = T.StructType(
    [T.StructField("account", T.StringType()), T.StructField("worth_now", T.DoubleType())]
    + [T.StructField(f"worth_{n}d", T.DoubleType()) for n in WORTH_DAYS]
)

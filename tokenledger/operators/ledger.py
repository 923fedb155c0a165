"""Token balances from transfer logs.

Raw amounts are integers of up to 78 digits in a token's base unit.  They are
scaled to whole tokens with the token's decimals on one chain and held as
doubles (a 256-bit amount does not fit a Spark decimal).  Every transfer
becomes two ledger entries, a debit of the sender and a credit of the
receiver; daily flows, balances, look-backs and net worth are sums of those
entries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenledger.functions import ZERO_ADDRESS, is_raw_amount, scaled_amount, utc_day, with_packed, with_unpacked
from tokenledger.operators.events import distinct_transfers
from tokenledger.operators.positions import approx_distinct, sum_balances, sum_daily_flows
from tokenledger.schemas import LOOKBACK_DAYS

SCALED_COLUMNS = ["ts", "tx_hash", "log_index", "from_addr", "to_addr", "token", "day", "amount"]
LEDGER_COLUMNS = ["tx_hash", "log_index", "entry", "account", "token", "day", "ts", "amount"]


def chain_decimals(token_decimals: DataFrame, chain_id: int = 1) -> DataFrame:
    """``(token_id, token_decimals)`` of one chain; exact repeats of a lookup row count once."""
    return (
        token_decimals.where((F.col("chain_id") == chain_id) & F.col("token_decimals").isNotNull())
        .select("token_id", "token_decimals")
        .distinct()
    )


def scaled_rows(transfers: DataFrame, token_decimals: DataFrame, chain_id: int = 1) -> DataFrame:
    """Valid transfers of tokens with decimals on ``chain_id``, scaled, repeats not yet removed.

    Malformed values (empty, hex, NULL) and tokens without decimals are
    dropped here, before any shuffle.  The decimals lookup is small and fixed
    in size; the planner broadcasts it on its measured size.
    """
    decimals = chain_decimals(token_decimals, chain_id)
    valid = transfers.where(is_raw_amount("value"))
    joined = valid.join(decimals, valid["address"] == decimals["token_id"])
    return joined.select(
        "ts",
        "tx_hash",
        "log_index",
        "from_addr",
        "to_addr",
        F.col("address").alias("token"),
        scaled_amount("value", "token_decimals").alias("amount"),
    )


def scale_transfers(transfers: DataFrame, token_decimals: DataFrame, chain_id: int = 1) -> DataFrame:
    """Whole-token amounts of distinct valid transfers of tokens with decimals on ``chain_id``.

    Copies of a transfer are identical, so the de-duplication keeps the
    distinct scaled rows: only the scaled amount travels in the shuffle.
    """
    scaled = distinct_transfers(scaled_rows(transfers, token_decimals, chain_id))
    return scaled.withColumn("day", utc_day("ts")).select(*SCALED_COLUMNS)


def flows_anchor(transfers: DataFrame, token_decimals: DataFrame, chain_id: int = 1) -> DataFrame:
    """One row, column ``anchor``: the newest day of the daily flows of these transfers.

    A maximum does not care about repeated rows, so this reads the transfers
    without the de-duplication shuffle.
    """
    rows = scaled_rows(transfers, token_decimals, chain_id)
    has_account = F.col("from_addr").isNotNull() | F.col("to_addr").isNotNull()
    return rows.where(has_account).agg(F.max(utc_day("ts")).alias("anchor"))


def transfer_ledger(scaled: DataFrame) -> DataFrame:
    """Two entries per transfer: ``from`` (sender, ``-amount``) and ``to`` (receiver, ``+amount``)."""
    entries = F.array(
        F.struct(F.lit("from").alias("entry"), F.col("from_addr").alias("account"), (-F.col("amount")).alias("amount")),
        F.struct(F.lit("to").alias("entry"), F.col("to_addr").alias("account"), F.col("amount").alias("amount")),
    )
    return scaled.select("tx_hash", "log_index", "token", "day", "ts", F.inline(entries)).select(
        *LEDGER_COLUMNS
    )


def ledger_by_day(
    transfers: DataFrame, token_decimals: DataFrame, in_order: bool = False, chain_id: int = 1
) -> DataFrame:
    """The ledger of distinct valid transfers, dealt out by token and day.

    Copies of a transfer share both, so they are removed, and daily flows are summed, in the place where a single
    shuffle has brought them.  With ``in_order`` each task holds a range of days.
    """
    # The token stays text, so that sums by token and day find their rows in place.
    names = ["tx_hash", "from_addr", "to_addr"]
    rows = with_packed(scaled_rows(transfers, token_decimals, chain_id).withColumn("day", utc_day("ts")), *names)
    dealt = rows.repartitionByRange("day", "token") if in_order else rows.repartition("token", "day")
    return transfer_ledger(with_unpacked(distinct_transfers(dealt), *names))


def ledger_in_order(scaled: DataFrame) -> DataFrame:
    """The ledger of distinct scaled transfers, dealt out by token and day, with a range of days in each task."""
    names = ["tx_hash", "from_addr", "to_addr"]
    return transfer_ledger(with_unpacked(with_packed(scaled, *names).repartitionByRange("day", "token"), *names))


def account_entries(ledger: DataFrame) -> DataFrame:
    """Ledger entries with a non-NULL account, as ``(account, token, day, amount)``."""
    return ledger.where(F.col("account").isNotNull()).select("account", "token", "day", "amount")


def transfer_daily_flows(ledger: DataFrame, keep_null_account: bool = False) -> DataFrame:
    """Net change per account, token and UTC day; NULL accounts (mints from NULL) only on request."""
    entries = ledger if keep_null_account else ledger.where(F.col("account").isNotNull())
    return sum_daily_flows(entries.select("account", "token", "day", "amount"))


def flows_in_order(transfers: DataFrame, token_decimals: DataFrame) -> DataFrame:
    """Daily flows of transfers, each task holding a range of days and in it equal tokens and accounts side by side.

    Repeated text next to each other takes little room where the flows are stored, and in every later shuffle of them.
    """
    flows = transfer_daily_flows(ledger_by_day(transfers, token_decimals, in_order=True))
    return flows.sortWithinPartitions("token", "account", "day")


def event_days(scaled: DataFrame) -> DataFrame:
    """Per day, how many distinct transfers there are and a digest of them that does not depend on their order.

    Takes ``scaled_rows``: repeats are told by their digests, which are all that is shuffled.

    Two sets of transfers with the same figures give the same daily flows.  Figures of separate sets
    combine: counts add up, digests by exclusive or (see ``combined_event_days``).
    """
    parties = [part for c in ("from_addr", "to_addr") for part in (F.col(c), F.col(c).isNull())]
    digest = F.xxhash64("tx_hash", "log_index", "token", "amount", *parties)
    events = scaled.select(utc_day("ts").alias("day"), digest.alias("digest")).distinct()
    return events.groupBy("day").agg(F.count(F.lit(1)).alias("events"), F.bit_xor("digest").alias("digest"))


def combined_event_days(*parts: DataFrame) -> DataFrame:
    """``event_days`` of the union of separate sets of transfers."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("day").agg(F.sum("events").alias("events"), F.bit_xor("digest").alias("digest"))


def token_balances(daily_flows: DataFrame) -> DataFrame:
    """All-time balance per account and token; zero and negative balances stay.

    Takes daily flows or ledger entries (both have ``account, token, amount``).
    """
    return sum_balances(daily_flows)


def newest_day(daily_flows: DataFrame) -> DataFrame:
    """One row, column ``anchor``: the newest day in a daily flows table."""
    return daily_flows.agg(F.max("day").alias("anchor"))


def _recent_sums(days: Sequence[int]) -> list[Column]:
    return [
        F.sum(F.when(F.col("day") > F.date_sub("anchor", n), F.col("amount"))).alias(f"_recent_{n}")
        for n in days
    ]


def _lookback_columns(days: Sequence[int]) -> list[Column]:
    return [
        (F.col("balance") - F.coalesce(f"_recent_{n}", F.lit(0.0))).alias(f"balance_{n}d_ago") for n in days
    ]


def lookback_from_flows(
    daily_flows: DataFrame, anchor: DataFrame, days: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Balances and look-backs from daily flows (or ledger entries) in a single aggregation.

    ``anchor`` is a one-row table with column ``anchor`` (the newest flow day).
    """
    sums = (
        daily_flows.crossJoin(F.broadcast(anchor))
        .groupBy("account", "token")
        .agg(F.sum("amount").alias("balance"), *_recent_sums(days))
    )
    return sums.select("account", "token", "balance", *_lookback_columns(days))


def lookback_balances(
    balances: DataFrame, daily_flows: DataFrame, days: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Stored balances now and ``N`` days before the newest day of the flows, for each ``N``.

    ``balance_Nd_ago = balance - sum(flows with day > anchor - N)``: the balance
    at the end of day ``anchor - N``.  All horizons come from one conditional
    aggregation over the flows of the longest horizon.
    """
    key = ["account", "token"]
    anchor = F.broadcast(newest_day(daily_flows))
    recent = (
        with_packed(daily_flows.crossJoin(anchor).where(F.col("day") > F.date_sub("anchor", max(days))), *key)
        .groupBy(*key)
        .agg(*_recent_sums(days))
    )
    joined = with_packed(balances.select(*key, "balance"), *key).join(recent, key, "left")
    return with_unpacked(joined.select(*key, "balance", *_lookback_columns(days)), *key)


def _positive_value(balance: Column, price: Column) -> Column:
    # A positive balance with a NULL price is NULL, which sums skip.
    return F.when(balance > 0, balance * price).otherwise(F.lit(0.0))


def net_worth(balances: DataFrame, token_prices: DataFrame) -> DataFrame:
    """USD net worth per account: positive balances times current prices, others count 0.

    Tokens without a price row drop out; an account whose every term lacks a
    price gets NULL; accounts with no priced token are absent.
    """
    joined = balances.join(token_prices, balances["token"] == token_prices["token_id"])
    return joined.groupBy("account").agg(
        F.sum(_positive_value(F.col("balance"), F.col("price_usd_t"))).alias("net_worth_usd")
    )


def portfolio_values(balances: DataFrame, token_prices: DataFrame) -> DataFrame:
    """Per account and token: balance, current price and USD value (the detail behind net worth)."""
    joined = balances.join(token_prices, balances["token"] == token_prices["token_id"], "left")
    value = (
        F.when(F.col("balance") > 0, F.col("balance") * F.col("price_usd_t"))
        .when(F.col("token_id").isNotNull(), F.lit(0.0))
    )
    return joined.select(
        "account",
        "token",
        "balance",
        F.col("price_usd_t").alias("price_usd"),
        value.alias("value_usd"),
    )


def net_worth_at_prices(balances: DataFrame, prices: DataFrame) -> DataFrame:
    """Net worth valued with a ``(token, price_usd)`` table, e.g. the latest swap prices."""
    joined = balances.join(prices.select("token", "price_usd"), "token")
    return joined.groupBy("account").agg(
        F.sum(_positive_value(F.col("balance"), F.col("price_usd"))).alias("net_worth_usd")
    )


def top_by_net_worth(worth: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the highest non-NULL net worth, ties by account (code point order)."""
    order = [F.col("net_worth_usd").desc(), F.col("account").asc()]
    top = worth.where(F.col("net_worth_usd").isNotNull()).orderBy(*order).limit(k)
    # The window runs over at most k rows, after the global top-k.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "account", "net_worth_usd"
    )


def token_supply(scaled: DataFrame) -> DataFrame:
    """Minted, burned and net supply per token, from transfers from and to the NULL or zero address."""

    def _is_null_party(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == ZERO_ADDRESS)

    minted = F.sum(F.when(_is_null_party("from_addr"), F.col("amount")).otherwise(F.lit(0.0)))
    burned = F.sum(F.when(_is_null_party("to_addr"), F.col("amount")).otherwise(F.lit(0.0)))
    return (
        scaled.groupBy("token")
        .agg(minted.alias("minted"), burned.alias("burned"))
        .withColumn("supply", F.col("minted") - F.col("burned"))
    )


def negative_balances(ledger: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Balances below ``-tolerance * gross``, where gross is the sum of absolute entries.

    The relative bound keeps rounding noise of an emptied balance out of the audit.
    """
    totals = account_entries(ledger).groupBy("account", "token").agg(
        F.sum("amount").alias("balance"), F.sum(F.abs("amount")).alias("gross")
    )
    return totals.where(F.col("balance") < -tolerance * F.col("gross"))


def daily_balance_history(daily_flows: DataFrame) -> DataFrame:
    """End-of-day balance on each day an account's holding of a token changed.

    The window runs per account and token over daily rows, so a partition holds
    at most one row per calendar day whatever the wallet's activity.
    """
    window = (
        Window.partitionBy("account", "token")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_flows.select(
        "account", "token", "day", "amount", F.sum("amount").over(window).alias("balance")
    )


def prices_as_of_horizons(
    daily_prices: DataFrame, anchor: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Per token, the close of its latest day ``<= anchor - N`` for each horizon ``N``.

    ``anchor`` is a one-row table with column ``anchor``.  A close with a NULL
    price is still the close of its day (no fallback).
    """
    closes = daily_prices.crossJoin(F.broadcast(anchor))
    return closes.groupBy("token").agg(
        *[
            F.max_by(
                "price_usd", F.when(F.col("day") <= F.date_sub("anchor", n), F.col("day"))
            ).alias(f"_price_{n}")
            for n in horizons
        ]
    )


def net_worth_lookback(
    lookbacks: DataFrame, daily_prices: DataFrame, anchor: DataFrame, horizons: Sequence[int] = (0, 7, 30, 365)
) -> DataFrame:
    """Net worth now and ``N`` days back, valuing past balances at past daily closes."""
    prices = prices_as_of_horizons(daily_prices, anchor, horizons)
    joined = lookbacks.join(prices, "token", "left")

    def worth(n: int) -> Column:
        balance = F.col("balance") if n == 0 else F.col(f"balance_{n}d_ago")
        price = F.col(f"_price_{n}")
        return F.sum(F.when(price.isNotNull(), _positive_value(balance, price)))

    names = {0: "worth_now"}
    return joined.groupBy("account").agg(
        *[worth(n).alias(names.get(n, f"worth_{n}d")) for n in horizons]
    )


def daily_token_senders_approx(transfers: DataFrame) -> DataFrame:
    """Approximate number of distinct senders per token and UTC day (repeats do not matter)."""
    return (
        transfers.where(F.col("from_addr").isNotNull())
        .groupBy(F.col("address").alias("token"), utc_day("ts").alias("day"))
        .agg(approx_distinct("from_addr").alias("senders"))
    )


def daily_token_flows_usd(daily_flows: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """USD value of what wallets received and gave away per token and day, at the close of that day.

    Flows are summed per token and day before the join, so a busy token costs no more than others.  Without a close on
    that very day, or with a NULL one, the USD figures are NULL.
    """
    amount = F.col("amount")
    sums = daily_flows.groupBy("token", "day").agg(
        F.sum(F.greatest(amount, F.lit(0.0))).alias("inflow"), F.sum(F.greatest(-amount, F.lit(0.0))).alias("outflow")
    )
    price = F.col("price_usd")
    return sums.join(daily_prices.select("token", "day", "price_usd"), ["token", "day"], "left").select(
        "token", "day", "price_usd", (price * F.col("inflow")).alias("inflow_usd"), (price * F.col("outflow")).alias("outflow_usd")
    )


def daily_transfer_volume(scaled: DataFrame) -> DataFrame:
    """Number of distinct transfers and whole-token amount moved per token and UTC day."""
    return scaled.groupBy("token", "day").agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("amount")
    )


def token_holders(balances: DataFrame) -> DataFrame:
    """Per token: wallets holding a positive balance, the amount they hold, and the largest holder's share.

    ``top_share`` is NULL when no wallet holds a positive balance.
    """
    positive = F.col("balance") > 0
    per_token = balances.groupBy("token").agg(
        F.count(F.when(positive, 1)).alias("holders"),
        F.coalesce(F.sum(F.when(positive, F.col("balance"))), F.lit(0.0)).alias("held"),
        F.max(F.when(positive, F.col("balance"))).alias("top_balance"),
    )
    return per_token.withColumn("top_share", F.try_divide(F.col("top_balance"), F.col("held")))

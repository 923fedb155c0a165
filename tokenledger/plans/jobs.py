"""Incremental jobs that keep the stored derived tables current.

Each job reads new events after its cursor, merges their effect into the
stored tables through the runs of ``tokenledger.sources.runs``, and then
advances its cursor.  A job stopped at any step and started again ends with
the same tables as one clean run, also if other jobs ran in between, and no
event is added twice.

Stored tables (under the store root):

=====================  ===========================  =====================
table                  key                          layout
=====================  ===========================  =====================
daily_prices           token, day                   partitioned by day
hourly_prices          token, bucket                snapshot (intraday)
swap_daily_flows       account, token, day          partitioned by day
swap_balances          account, token               snapshot
transfer_daily_flows   account, token, day          partitioned by day
transfer_balances      account, token               snapshot + look-backs
transfer_days          day                          snapshot
net_worth              account                      snapshot
wallet_worth           account                      snapshot
=====================  ===========================  =====================
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenledger import schemas
from tokenledger.functions import keep_last, utc_day, with_packed, with_unpacked
from tokenledger.operators import ledger as ledger_ops
from tokenledger.operators import positions as position_ops
from tokenledger.operators import prices as price_ops
from tokenledger.operators.merge import cursor_slice, merge_add, merge_replace
from tokenledger.sources.runs import Output, days_of, on_days_of, run, run_snapshot, settle
from tokenledger.sources.store import Store

DAY_PARTITIONED = ("day",)
FLOW_KEY = ["account", "token", "day"]
BALANCE_KEY = ["account", "token"]

DAILY_PRICES_JOB = "daily_prices"
HOURLY_PRICES_JOB = "hourly_prices"
SWAP_FLOWS_JOB = "swap_flows"
TRANSFER_FLOWS_JOB = "transfer_flows"
ROLL_UP_JOB = "roll_up"
NET_WORTH_JOB = "net_worth"
LOOKBACKS_JOB = "lookbacks"


def run_job(
    store: Store,
    job: str,
    source: DataFrame,
    outputs: Callable[[DataFrame], Sequence[Output]],
    hi: int | None = None,
    not_after: int | None = None,
    ts: str = "ts",
) -> tuple[int | None, int] | None:
    """Run one cursor step of ``job`` over ``source``; returns its range, or None if nothing is new.

    The cursor moves to ``hi``, by default the newest event after the cursor (and up to ``not_after``), so
    events of that time span which arrive later are still read.
    """
    settle(store, outputs(source))
    lo = store.cursor(job)
    if hi is None:
        hi = cursor_slice(source, lo, not_after, ts=ts).agg(F.max(ts)).first()[0]
    if hi is None or (lo is not None and hi <= lo):
        return None
    run(store, job, hi, outputs(cursor_slice(source, lo, hi, ts=ts)))
    return lo, hi


def touched_days(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Stored rows on the days the delta touches (pruned to those day partitions)."""
    return stored.join(delta.select("day").distinct(), "day", "left_semi")


# -- prices --------------------------------------------------------------------------


def merge_closes(stored: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newer close per key of stored and new rows, by ``(ts, logindex)``."""
    cols = stored.columns
    return keep_last(stored.unionByName(new.select(*cols)), keys, order=("ts", "logindex"))


def daily_price_output(store: Store, new_swaps: DataFrame) -> Output:
    """Stored closes of the days that new swaps touch, merged with the closes of these swaps."""

    def merged(_: dict) -> DataFrame:
        new = price_ops.daily_close(new_swaps)
        stored = touched_days(store.read("daily_prices", schemas.DAILY_PRICES), new)
        return merge_closes(stored, new, ["token", "day"])

    return Output("daily_prices", schemas.DAILY_PRICES, merged, "daily_prices", DAY_PARTITIONED)


def refresh_daily_prices(store: Store, swaps: DataFrame, hi: int | None = None):
    """Close new swaps by day, merge them into the stored daily closes, advance the cursor.

    Only token-days touched by new swaps are recomputed and rewritten; a
    stored close is replaced only by a newer leg, so a replay changes nothing.
    """
    return run_job(store, DAILY_PRICES_JOB, swaps, lambda new_swaps: [daily_price_output(store, new_swaps)], hi)


def refresh_hourly_prices(store: Store, swaps: DataFrame, now: int | None = None):
    """Add hourly closes of swaps between the cursor and ``now`` to the intraday table.

    The job has its own cursor; closes merge on ``(token, bucket)`` with the
    newer leg winning, never by blind append.
    """
    now = int(time.time()) if now is None else int(now)

    def outputs(new_swaps: DataFrame) -> list[Output]:
        def merged(_: dict) -> DataFrame:
            new = price_ops.hourly_close(new_swaps)
            return merge_closes(store.read("hourly_prices", schemas.HOURLY_PRICES), new, ["token", "bucket"])

        return [Output("hourly_prices", schemas.HOURLY_PRICES, merged, "hourly_prices")]

    return run_job(store, HOURLY_PRICES_JOB, swaps, outputs, not_after=now)


def roll_up_prices(store: Store, per_day: bool = False) -> int:
    """Move the latest intraday close of each token (of each day, if ``per_day``) into the daily table.

    The moved row replaces the daily row with the same token and day or is
    inserted, and the intraday table is emptied in the same run.
    """

    def merged(_: dict) -> DataFrame:
        intraday = store.read("hourly_prices", schemas.HOURLY_PRICES).withColumn(
            "day", utc_day(F.unix_seconds("bucket"))
        )
        keys = ["token", "day"] if per_day else ["token"]
        moved = keep_last(intraday, keys, order=("bucket", "ts", "logindex")).select(
            *[f.name for f in schemas.DAILY_PRICES.fields]
        )
        stored = touched_days(store.read("daily_prices", schemas.DAILY_PRICES), moved)
        return merge_replace(stored, moved, ["token", "day"], ["ts", "logindex", "price_usd"])

    def emptied(_: dict) -> DataFrame:
        return store.spark.createDataFrame([], schemas.HOURLY_PRICES)

    outputs = [
        Output("daily_prices", schemas.DAILY_PRICES, merged, "daily_prices", DAY_PARTITIONED),
        Output("hourly_prices", schemas.HOURLY_PRICES, emptied, "hourly_prices"),
    ]
    return run_snapshot(store, ROLL_UP_JOB, outputs)


# -- swap flows and balances -------------------------------------------------------------


def merged_flows(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Daily flows with those of a delta added."""
    both = (with_packed(flows, *BALANCE_KEY) for flows in (stored, delta))
    return with_unpacked(merge_add(*both, FLOW_KEY, ["amount"]), *BALANCE_KEY)


def added_balances(store: Store, table: str, schema: T.StructType, delta: DataFrame) -> DataFrame:
    """Stored balances with a delta of daily flows added, which is summed to the balance key before the merge."""
    stored = store.read_keyed(table, schema, BALANCE_KEY)
    if store.snapshot_buckets:  # the buckets go by the text of the key
        return merge_add(stored, position_ops.sum_balances(delta), BALANCE_KEY, ["balance"])
    sums = position_ops.sum_balances(with_packed(delta, *BALANCE_KEY))
    return with_unpacked(merge_add(with_packed(stored, *BALANCE_KEY), sums, BALANCE_KEY, ["balance"]), *BALANCE_KEY)


def flow_outputs(
    store: Store,
    delta: Callable[[dict[str, DataFrame]], DataFrame],
    prefix: str,
    balances_schema: T.StructType,
    extra: Sequence[Output] = (),
    in_order: bool = False,
) -> list[Output]:
    """Stage one delta of daily flows, then merge it into stored daily flows and balances.

    Only days that are stored already are merged; others are taken as they are.  ``in_order`` tells that each task of
    the delta holds a range of days.
    """
    delta_name, flows_table, balances_table = f"{prefix}_delta", f"{prefix}_daily_flows", f"{prefix}_balances"

    def flows(staged: dict) -> DataFrame:
        d = staged[delta_name]
        stored = on_days_of(store.read(flows_table, schemas.DAILY_FLOWS), d)
        days = days_of(stored)
        if not days:
            return d
        known = F.coalesce(F.col("day").isin(days), F.lit(False))
        merged = merged_flows(stored, d.where(known))
        return d.where(~known).unionByName(merged.hint("rebalance", "day") if in_order else merged)

    def balances(staged: dict) -> DataFrame:
        return added_balances(store, balances_table, balances_schema, staged[delta_name])

    return [
        Output(delta_name, schemas.DAILY_FLOWS, delta),
        Output(flows_table, schemas.DAILY_FLOWS, flows, flows_table, DAY_PARTITIONED, gathered=in_order),
        Output(balances_table, balances_schema, balances, balances_table, bucket_by=BALANCE_KEY),
        *extra,
    ]


def refresh_swap_flows(store: Store, swaps: DataFrame, hi: int | None = None):
    """Add new swaps into stored daily flows and running balances per maker and token.

    One delta (legs with a maker, NULL amounts as 0, repeated swaps once) is
    staged and added to both tables in one merge each.
    """

    def outputs(new_swaps: DataFrame) -> list[Output]:
        return flow_outputs(
            store, lambda _: position_ops.swap_daily_flows(new_swaps), "swap", schemas.BALANCES
        )

    return run_job(store, SWAP_FLOWS_JOB, swaps, outputs, hi)


# -- transfer flows, balances and net worth ---------------------------------------------------


def transfer_outputs(
    store: Store, new_transfers: DataFrame, token_decimals: DataFrame, extra: Sequence[Output] = ()
) -> list[Output]:
    """New transfers added to flows and balances, and noted per day so that later gaps can be found."""

    def days(_: dict) -> DataFrame:
        new = ledger_ops.event_days(ledger_ops.scaled_rows(new_transfers, token_decimals))
        return ledger_ops.combined_event_days(store.read("transfer_days", schemas.TRANSFER_DAYS), new)

    noted = Output("transfer_days", schemas.TRANSFER_DAYS, days, "transfer_days")
    return flow_outputs(
        store, lambda _: ledger_ops.flows_in_order(new_transfers, token_decimals), "transfer", schemas.TRANSFER_BALANCES, [noted, *extra], in_order=True
    )


def _net_worth_output(store: Store, token_prices: DataFrame, balances_from: str | None) -> Output:
    def merged(staged: dict) -> DataFrame:
        balances = (
            staged[balances_from]
            if balances_from is not None
            else store.read("transfer_balances", schemas.TRANSFER_BALANCES)
        )
        fresh = ledger_ops.net_worth(balances, token_prices)
        return merge_replace(store.read("net_worth", schemas.NET_WORTH), fresh, ["account"], ["net_worth_usd"])

    return Output("net_worth", schemas.NET_WORTH, merged, "net_worth", reads=["transfer_balances"])


def refresh_transfer_flows(
    store: Store,
    transfers: DataFrame,
    token_decimals: DataFrame,
    hi: int | None = None,
    token_prices: DataFrame | None = None,
):
    """Add new transfers into stored daily flows and balances (one shared delta), advance the cursor.

    Look-back columns of stored balances are left as they are.  With
    ``token_prices``, net worth is recomputed from the new balances in the
    same run, before the cursor moves.
    """

    def outputs(new_transfers: DataFrame) -> list[Output]:
        extra = [] if token_prices is None else [_net_worth_output(store, token_prices, "transfer_balances")]
        return transfer_outputs(store, new_transfers, token_decimals, extra)

    return run_job(store, TRANSFER_FLOWS_JOB, transfers, outputs, hi)


def refresh_net_worth(store: Store, token_prices: DataFrame) -> int:
    """Recompute net worth from stored balances and upsert it; absent accounts keep their row."""
    return run_snapshot(store, NET_WORTH_JOB, [_net_worth_output(store, token_prices, None)])


def refresh_lookbacks(store: Store) -> int:
    """Rewrite every look-back column of the stored balances from the stored daily flows.

    The newest stored day is resolved first, so only the day partitions of the
    longest horizon are read; balances come from the stored snapshot.
    """

    def fresh(_: dict) -> DataFrame:
        balances = store.read("transfer_balances", schemas.TRANSFER_BALANCES)
        flows = store.read("transfer_daily_flows", schemas.DAILY_FLOWS)
        anchor = flows.agg(F.max("day")).first()[0]
        if anchor is not None:
            oldest = anchor - dt.timedelta(days=max(schemas.LOOKBACK_DAYS))
            flows = flows.where(F.col("day") > F.lit(oldest))
        return ledger_ops.lookback_balances(balances, flows)

    outputs = [
        Output(
            "transfer_balances",
            schemas.TRANSFER_BALANCES,
            fresh,
            "transfer_balances",
            bucket_by=BALANCE_KEY,
            reads=["transfer_daily_flows"],
        )
    ]
    return run_snapshot(store, LOOKBACKS_JOB, outputs)


def transfer_balance_run(
    store: Store, transfers: DataFrame, token_decimals: DataFrame, token_prices: DataFrame
) -> None:
    """Scheduled entry point: new transfers into flows and balances, then net worth; cursor last."""
    done = refresh_transfer_flows(store, transfers, token_decimals, token_prices=token_prices)
    if done is None:
        refresh_net_worth(store, token_prices)


def backfill_transfer_tables(store: Store, transfers: DataFrame, token_decimals: DataFrame):
    """Seed transfer flows and balances from the full history and set the cursor.

    Refuses a store whose transfer job has already run.
    """
    if store.cursor(TRANSFER_FLOWS_JOB) is not None:
        raise ValueError("the store already holds transfer tables; use refresh_transfer_flows")
    return refresh_transfer_flows(store, transfers, token_decimals)


def chunked_backfill_balances(
    store: Store, transfers: DataFrame, token_decimals: DataFrame, window_days: int = 30
) -> int:
    """Backfill by repeated cursor runs over ``window_days`` windows until caught up.

    Each step is one ordinary refresh with ``hi = min(cursor + window, newest ts)``,
    so a stop between steps resumes from the stored cursor.  Returns the number
    of steps run.
    """
    bounds = transfers.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    if bounds["hi"] is None:
        return 0
    newest = int(bounds["hi"])
    if store.cursor(TRANSFER_FLOWS_JOB) is None:
        # The first step starts just below the oldest event.
        store.set_cursor(TRANSFER_FLOWS_JOB, int(bounds["lo"]) - 1)
    steps = 0
    while (cursor := store.cursor(TRANSFER_FLOWS_JOB)) < newest:
        refresh_transfer_flows(store, transfers, token_decimals, hi=min(cursor + window_days * 86400, newest))
        steps += 1
    return steps


def stored_table(store: Store, table: str) -> DataFrame:
    """A stored table with the columns of its schema."""
    schema = {
        "daily_prices": schemas.DAILY_PRICES,
        "hourly_prices": schemas.HOURLY_PRICES,
        "swap_daily_flows": schemas.DAILY_FLOWS,
        "swap_balances": schemas.BALANCES,
        "transfer_daily_flows": schemas.DAILY_FLOWS,
        "transfer_balances": schemas.TRANSFER_BALANCES,
        "net_worth": schemas.NET_WORTH,
        "wallet_worth": schemas.WALLET_WORTH,
    }[table]
    return store.read(table, schema)

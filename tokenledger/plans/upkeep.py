"""Jobs over the whole store: one run that refreshes every table, and the repair of days with late transfers."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger import schemas
from tokenledger.functions import utc_day
from tokenledger.functions.columns import epoch_of_day
from tokenledger.operators import ledger as ledger_ops
from tokenledger.operators import positions as position_ops
from tokenledger.operators.merge import cursor_slice
from tokenledger.plans.jobs import (
    BALANCE_KEY,
    DAILY_PRICES_JOB,
    DAY_PARTITIONED,
    SWAP_FLOWS_JOB,
    TRANSFER_FLOWS_JOB,
    added_balances,
    daily_price_output,
    flow_outputs,
    merged_flows,
    transfer_outputs,
)
from tokenledger.sources.runs import Output, after_run, run, settle
from tokenledger.sources.store import Store

REFRESH_ALL_JOB = "refresh_all"


def _all_outputs(
    store: Store, price_swaps: DataFrame, flow_swaps: DataFrame, transfers: DataFrame, token_decimals: DataFrame
) -> list[Output]:
    def flows_after(staged: dict) -> DataFrame:
        return after_run(store.read("transfer_daily_flows", schemas.DAILY_FLOWS), staged["transfer_daily_flows"])

    def with_lookbacks(staged: dict) -> DataFrame:
        flows = flows_after(staged)
        anchor = flows.agg(F.max("day")).first()[0]
        if anchor is not None:  # only the folders of the longest look-back are read
            flows = flows.where(F.col("day") > F.lit(anchor - dt.timedelta(days=max(schemas.LOOKBACK_DAYS))))
        return ledger_ops.lookback_balances(staged["new_balances"], flows)

    def worth(staged: dict) -> DataFrame:
        closes = after_run(store.read("daily_prices", schemas.DAILY_PRICES), staged["daily_prices"])
        anchor = ledger_ops.newest_day(flows_after(staged))
        return ledger_ops.net_worth_lookback(staged["transfer_balances"], closes, anchor, (0, *schemas.WORTH_DAYS))

    outputs = [
        daily_price_output(store, price_swaps),
        *flow_outputs(store, lambda _: position_ops.swap_daily_flows(flow_swaps), "swap", schemas.BALANCES),
    ]
    for out in transfer_outputs(store, transfers, token_decimals):
        if out.name == "transfer_balances":  # stored only with their look-backs
            outputs.append(replace(out, name="new_balances", publish_as=None, reads=["transfer_balances"]))
            out = replace(out, build=with_lookbacks, reads=["transfer_daily_flows"])
        outputs.append(out)
    return [*outputs, Output("wallet_worth", schemas.WALLET_WORTH, worth, "wallet_worth")]


def refresh_all_tables(store: Store, swaps: DataFrame, transfers: DataFrame, token_decimals: DataFrame) -> bool:
    """Add new swaps and transfers to every stored table, then value all wallets; False if nothing is new.

    Prices, flows, balances with look-backs and wallet worth change in one run, and with them the cursors of the
    jobs that keep single tables, which can still be run in between.  A run that was stopped is either
    published whole or dropped by the next one.  Wallets are valued from the stored tables alone: balances now
    and 7, 30 and 365 days back, at the closes of those days.
    """
    settle(store, _all_outputs(store, swaps, swaps, transfers, token_decimals))
    new, cursors = [], {}
    for job, source in ((DAILY_PRICES_JOB, swaps), (SWAP_FLOWS_JOB, swaps), (TRANSFER_FLOWS_JOB, transfers)):
        lo = store.cursor(job)
        hi = cursor_slice(source, lo).agg(F.max("ts")).first()[0]
        new.append(cursor_slice(source, lo, lo if hi is None else hi))
        if hi is not None:
            cursors[job] = hi
    if not cursors:
        return False
    number = (store.cursor(REFRESH_ALL_JOB) or 0) + 1
    run(store, REFRESH_ALL_JOB, number, _all_outputs(store, *new, token_decimals), cursors)
    return True


def _repair_outputs(store: Store, transfers: DataFrame, token_decimals: DataFrame, days: list[dt.date]) -> list[Output]:
    repaired = F.col("day").isin(days)

    def late() -> DataFrame:
        # Bounds on the time reach the scan; the days between them that need no repair are left out after it.
        return cursor_slice(transfers, epoch_of_day(days[0]) - 1, epoch_of_day(days[-1]) + 86399).where(utc_day("ts").isin(days))

    def flows(_: dict) -> DataFrame:
        return ledger_ops.flows_in_order(late(), token_decimals)

    def difference(staged: dict) -> DataFrame:
        stored = store.read("transfer_daily_flows", schemas.DAILY_FLOWS).where(repaired)
        taken_back = stored.withColumn("amount", -F.col("amount"))
        return merged_flows(taken_back, staged["transfer_daily_flows"]).where("amount <> 0")

    def balances(staged: dict) -> DataFrame:
        return added_balances(store, "transfer_balances", schemas.TRANSFER_BALANCES, staged["difference"])

    def noted(_: dict) -> DataFrame:
        kept = store.read("transfer_days", schemas.TRANSFER_DAYS).where(~repaired)
        return kept.unionByName(ledger_ops.event_days(ledger_ops.scaled_rows(late(), token_decimals)))

    return [
        Output("transfer_daily_flows", schemas.DAILY_FLOWS, flows, "transfer_daily_flows", DAY_PARTITIONED, gathered=True),
        Output("difference", schemas.DAILY_FLOWS, difference),
        Output("transfer_balances", schemas.TRANSFER_BALANCES, balances, "transfer_balances", bucket_by=BALANCE_KEY),
        Output("transfer_days", schemas.TRANSFER_DAYS, noted, "transfer_days"),
    ]


def repair_transfer_flows(store: Store, transfers: DataFrame, token_decimals: DataFrame) -> list[dt.date]:
    """Bring stored flows and balances in line with all of ``transfers``; returns the days that were repaired.

    Refreshes read only what is newer than their cursor, so a transfer that arrives late is missing.  Such days are
    found by comparing the number and digest of each day's transfers with those that were added to the store.  Only
    these days are computed again, and balances move by the difference.  Transfers beyond the cursor are added as well,
    and the cursor moves on.  Transfers that the source no longer holds are taken out again on days of which it
    holds others; days that it lacks altogether stay as they are.  Without late transfers nothing is written.
    """
    settle(store, _repair_outputs(store, transfers, token_decimals, []))
    found = ledger_ops.event_days(ledger_ops.scaled_rows(transfers, token_decimals)).alias("f")
    known = store.read("transfer_days", schemas.TRANSFER_DAYS).alias("k")
    same = F.col("f.events").eqNullSafe(F.col("k.events")) & F.col("f.digest").eqNullSafe(F.col("k.digest"))
    differing = found.join(known, F.col("f.day") == F.col("k.day"), "left").where(~same).select("f.day").collect()
    days = sorted(row["day"] for row in differing)  # at most one per calendar day
    if days:
        newest = transfers.agg(F.max("ts")).first()[0]
        run(store, TRANSFER_FLOWS_JOB, newest, _repair_outputs(store, transfers, token_decimals, days))
    return days

"""The physical plans have the shape the library relies on at scale."""

import os

import pytest

from tokenledger.plans import audits, ledger, positions, prices


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_legs_and_ledger_scan_their_source_once(spark, sf):
    assert _plan(prices.swap_legs(spark, sf)).count("FileScan parquet") == 1
    ledger_plan = _plan(ledger.transfer_ledger(spark, sf))
    assert ledger_plan.count("transfers.parquet") == 1


def test_closes_limit_rows_before_the_shuffle(spark, sf):
    df = prices.daily_close(spark, sf)
    df.collect()  # the adaptive plan shows its final form after a run
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final and "Partial" in final


def test_deduplication_is_a_hash_aggregate(spark, sf):
    plan = _plan(positions.swap_daily_flows(spark, sf))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_as_of_cutoff_reaches_the_scan(spark, sf):
    plan = _plan(prices.price_as_of(spark, sf))
    assert "LessThan(ts,1672963200)" in plan


@pytest.mark.parametrize(
    "query",
    [
        prices.daily_close,
        prices.hourly_close_latest_day,
        positions.wallet_value,
        positions.daily_active_wallets_approx,
        ledger.lookback_balances,
        ledger.net_worth_lookback,
        ledger.daily_balance_history,
        audits.lookup_key_violations,
    ],
    ids=lambda q: q.__name__,
)
def test_no_python_runs_per_row(spark, sf, query):
    plan = _plan(query(spark, sf))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_daily_flows_shuffle_the_transfers_once(spark, sf):
    assert _plan(ledger.transfer_daily_flows(spark, sf)).count("Exchange hashpartitioning") == 1 + 1  # and the decimals

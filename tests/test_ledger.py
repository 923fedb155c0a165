import pytest

from tokenledger.plans import ledger
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (ledger.scale_transfers, ledger.SCALE_TRANSFERS_SQL),
    (ledger.transfer_ledger, ledger.TRANSFER_LEDGER_SQL),
    (ledger.transfer_daily_flows, ledger.TRANSFER_DAILY_FLOWS_SQL),
    (ledger.transfer_daily_flows_all_accounts, ledger.TRANSFER_DAILY_FLOWS_ALL_ACCOUNTS_SQL),
    (ledger.token_balances, ledger.TOKEN_BALANCES_SQL),
    (ledger.lookback_balances, ledger.LOOKBACK_BALANCES_SQL),
    (ledger.net_worth, ledger.NET_WORTH_SQL),
    (ledger.portfolio_values, ledger.PORTFOLIO_VALUES_SQL),
    (ledger.top_wallets_by_net_worth, ledger.TOP_WALLETS_BY_NET_WORTH_SQL),
    (ledger.net_worth_from_swap_prices, ledger.NET_WORTH_FROM_SWAP_PRICES_SQL),
    (ledger.net_worth_lookback, ledger.NET_WORTH_LOOKBACK_SQL),
    (ledger.token_supply, ledger.TOKEN_SUPPLY_SQL),
    (ledger.negative_balances, ledger.NEGATIVE_BALANCES_SQL),
    (ledger.daily_balance_history, ledger.DAILY_BALANCE_HISTORY_SQL),
    (ledger.daily_transfer_volume, ledger.DAILY_TRANSFER_VOLUME_SQL),
    (ledger.token_holders, ledger.TOKEN_HOLDERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_stated_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), data_dir, sql, rel=1e-7)


def test_senders_within_five_percent(spark, data_dir):
    got = {(r["token"], r["day"].isoformat()): r["senders"] for r in ledger.daily_token_senders_approx(spark, data_dir).collect()}
    _, rows = duckdb_rows(data_dir, ledger.DAILY_TOKEN_SENDERS_EXACT_SQL)
    exact = {(t, d.isoformat()): n for t, d, n in rows}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_ledger_entries_cancel_per_token(spark, data_dir):
    from pyspark.sql import functions as F

    sums = ledger.transfer_ledger(spark, data_dir).groupBy("token").agg(
        F.sum("amount").alias("s"), F.sum(F.abs("amount")).alias("g")
    )
    for token, s, g in sums.collect():
        assert abs(s) <= 1e-9 * g, token

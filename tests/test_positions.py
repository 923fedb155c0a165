import pytest

from tokenledger.plans import positions
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (positions.daily_pair_flows, positions.DAILY_PAIR_FLOWS_SQL),
    (positions.pair_positions, positions.PAIR_POSITIONS_SQL),
    (positions.latest_weth_price, positions.LATEST_WETH_PRICE_SQL),
    (positions.value_positions, positions.VALUE_POSITIONS_SQL),
    (positions.wallet_value, positions.WALLET_VALUE_SQL),
    (positions.wallet_value_net, positions.WALLET_VALUE_NET_SQL),
    (positions.daily_wallet_value, positions.DAILY_WALLET_VALUE_SQL),
    (positions.swap_daily_flows, positions.SWAP_DAILY_FLOWS_SQL),
    (positions.swap_balances, positions.SWAP_BALANCES_SQL),
    (positions.daily_token_volume_usd, positions.DAILY_TOKEN_VOLUME_USD_SQL),
    (positions.top_pools_by_volume, positions.TOP_POOLS_BY_VOLUME_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_stated_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), data_dir, sql)


def test_active_wallets_within_five_percent(spark, data_dir):
    got = {r["day"].isoformat(): r["active_wallets"] for r in positions.daily_active_wallets_approx(spark, data_dir).collect()}
    _, rows = duckdb_rows(data_dir, positions.DAILY_ACTIVE_WALLETS_EXACT_SQL)
    exact = {d.isoformat(): n for d, n in rows}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_net_value_never_exceeds_daily_value(spark, data_dir):
    daily = {r[0]: r[1] for r in positions.wallet_value(spark, data_dir).collect()}
    for maker, total in positions.wallet_value_net(spark, data_dir).collect():
        assert maker in daily and total <= daily[maker] * (1 + 1e-9) + 1e-9

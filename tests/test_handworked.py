import datetime as dt

import pytest

from tokenledger.operators import ledger, positions, prices
from tests.handworked import epoch, frames


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def D(s):
    return dt.date.fromisoformat(s)


def test_daily_close(t):
    got = {(r.token, r.day): r.price_usd for r in prices.daily_close(t["swaps"]).collect()}
    assert got == {
        ("A", D("2023-01-01")): 300.0, ("A", D("2023-01-02")): 420.0, ("A", D("2023-01-03")): None,
        ("WETH", D("2023-01-01")): 2000.0, ("WETH", D("2023-01-02")): 2100.0,
        ("USDC", D("2023-01-01")): 1.0, ("USDC", D("2023-01-03")): 1.0,
    }


def test_hourly_close_labels_half_past(t):
    rows = prices.hourly_close(t["swaps"]).collect()
    assert len(rows) == 8
    a = {r.bucket.strftime("%m-%d %H:%M"): r.price_usd for r in rows if r.token == "A"}
    assert a["01-01 10:30"] == 250.0 and a["01-01 11:30"] == 300.0


def test_hourly_close_latest_day(t):
    got = {(r.token, r.bucket.strftime("%m-%d %H:%M")): r.price_usd for r in prices.hourly_close_latest_day(t["swaps"]).collect()}
    assert got == {("A", "01-02 09:30"): 420.0, ("WETH", "01-02 09:30"): 2100.0}


def test_as_of_prices(t):
    closes = prices.daily_close(t["swaps"])
    assert {r.token: r.price_usd for r in prices.price_as_of(closes, "2023-01-03").collect()} == {
        "A": 420.0, "WETH": 2100.0, "USDC": 1.0}
    assert {r.token: r.price_usd for r in prices.price_as_of_max_tuple(closes, "2023-01-03").collect()} == {
        "A": 300.0, "USDC": 1.0}


def test_latest_pair_and_side_prices(t):
    got = {r.pair_id: (r.token0_price, r.token1_price) for r in prices.latest_pair_prices(t["swaps"]).collect()}
    assert got == {"PA": (-420.0, 2100.0), "PB": (-1.0, None)}
    sides = sorted(((r.token, r.price_usd) for r in prices.latest_side_prices(t["swaps"]).collect()), key=str)
    assert sides == sorted([("A", 420.0), ("A", None), ("WETH", 2100.0), ("USDC", 1.0)], key=str)


def test_positions_and_wallet_values(t):
    pos = {(r.maker_addr, r.pair_id): (r.amount0, r.amount1) for r in positions.pair_positions(t["swaps"], t["pairs"]).collect()}
    assert pos == {("w1", "PA"): (0.0, 1.0), ("w2", "PA"): (8.0, -1.0), ("w2", "PB"): (600.0, -2.0), (None, "PB"): (-5.0, 0.0)}
    valued = positions.value_positions(positions.daily_pair_flows(t["swaps"]), t["pairs"], t["weth_history"])
    assert dict(positions.wallet_value(valued).collect()) == {"w1": 8200.0, "w2": 3800.0}
    net = positions.wallet_value_net(positions.pair_positions(t["swaps"], t["pairs"]), t["weth_history"])
    assert dict(net.collect()) == {"w1": 2100.0, "w2": 3800.0}


def test_swap_balances(t):
    got = {(r.account, r.token): r.balance for r in positions.sum_balances(positions.swap_daily_flows(t["swaps"])).collect()}
    assert got == {("w1", "A"): 0.0, ("w1", "WETH"): 1.0, ("w2", "A"): 6.0, ("w2", "WETH"): -1.0, ("w2", "USDC"): 600.0}


def _flows(t, keep_null=False):
    scaled = ledger.scale_transfers(t["transfers"], t["token_decimals"])
    return ledger.transfer_daily_flows(ledger.transfer_ledger(scaled), keep_null)


EXPECTED_BALANCES = {("w1", "A"): 65.0, ("w2", "A"): 35.0, ("w2", "U"): -2.5, ("w3", "U"): 2.5, ("w3", "N"): -7.0, ("w4", "N"): 7.0}


def test_token_balances(t):
    assert {(r.account, r.token): r.balance for r in ledger.token_balances(_flows(t)).collect()} == EXPECTED_BALANCES
    with_null = {(r.account, r.token): r.balance for r in ledger.token_balances(_flows(t, True)).collect()}
    assert with_null == {**EXPECTED_BALANCES, (None, "A"): -100.0}


def test_lookback_edges(t):
    flows = _flows(t)
    rows = {(r.account, r.token): r for r in ledger.lookback_balances(ledger.token_balances(flows), flows).collect()}
    w1 = rows[("w1", "A")]
    assert (w1.balance_1d_ago, w1.balance_7d_ago, w1.balance_30d_ago, w1.balance_182d_ago, w1.balance_365d_ago) == (
        60.0, 60.0, 70.0, 100.0, 100.0)


def test_net_worth(t):
    worth = dict(ledger.net_worth(ledger.token_balances(_flows(t)), t["token_prices"]).collect())
    assert worth == {"w1": 130.0, "w2": 70.0, "w3": 2.5, "w4": None}


def test_daily_balance_history_ends_at_balance(t):
    hist = ledger.daily_balance_history(_flows(t)).collect()
    last = {}
    for r in sorted(hist, key=lambda r: r.day):
        last[(r.account, r.token)] = r.balance
    assert last == EXPECTED_BALANCES


def test_token_supply(t):
    got = {r.token: (r.minted, r.burned, r.supply) for r in ledger.token_supply(ledger.scale_transfers(t["transfers"], t["token_decimals"])).collect()}
    assert got["A"] == (100.0, 0.0, 100.0) and got["U"] == (0.0, 0.0, 0.0)


def test_side_prices_from_two_tables(t):
    # Side 1 comes from a second table: here the same swaps without the last one.
    side1 = t["swaps"].where("logindex <> 1")
    rows = sorted(((r.token, r.price_usd) for r in prices.latest_side_prices(t["swaps"], side1).collect()), key=str)
    # Side 0: A ends at 420 (Jan 2), USDC at 1 (Jan 3).  Side 1 without the Jan 3 swap:
    # WETH ends at 2100 (Jan 2) and A at 300 (Jan 1, 11:50), so A gives two rows.
    assert rows == sorted([("A", 420.0), ("A", 300.0), ("WETH", 2100.0), ("USDC", 1.0)], key=str)


def test_hourly_close_latest_day_from_stored_flows(t):
    flows = positions.swap_daily_flows(t["swaps"]).where("day < DATE'2023-01-02'")
    got = {(r.token, r.bucket.strftime("%m-%d %H:%M")) for r in prices.hourly_close_latest_day(t["swaps"], flows).collect()}
    assert got == {("A", "01-01 10:30"), ("WETH", "01-01 10:30"), ("A", "01-01 11:30"), ("USDC", "01-01 11:30")}


def test_negative_balances_and_token_holders(t):
    entries = ledger.transfer_ledger(ledger.scale_transfers(t["transfers"], t["token_decimals"]))
    assert {tuple(r) for r in ledger.negative_balances(entries).select("account", "token", "balance", "gross").collect()} == {
        ("w2", "U", -2.5, 2.5), ("w3", "N", -7.0, 7.0)}
    holders = ledger.token_holders(ledger.token_balances(entries))
    assert {r.token: (r.holders, r.held, r.top_balance, r.top_share) for r in holders.collect()} == {
        "A": (2, 100.0, 65.0, 0.65), "U": (1, 2.5, 2.5, 1.0), "N": (1, 7.0, 7.0, 1.0)}

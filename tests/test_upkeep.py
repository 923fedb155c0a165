"""The refresh of the whole store and the repair of late transfers: equal to one batch, also after a stop at any step."""

import pytest
from pyspark.sql import functions as F

from tests.handworked import epoch, frames
from tokenledger.operators import ledger, positions, prices
from tokenledger.plans import jobs, upkeep
from tokenledger.sources.store import Store


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def stored(store, table):
    return rows(jobs.stored_table(store, table))


def expected_tables(t):
    flows = ledger.transfer_daily_flows(ledger.transfer_ledger(ledger.scale_transfers(t["transfers"], t["token_decimals"])))
    anchor = ledger.newest_day(flows)
    lookbacks, closes = ledger.lookback_from_flows(flows, anchor), prices.daily_close(t["swaps"])
    swap_flows = positions.swap_daily_flows(t["swaps"])
    return {
        "daily_prices": rows(closes), "swap_daily_flows": rows(swap_flows), "swap_balances": rows(positions.sum_balances(swap_flows)),
        "transfer_daily_flows": rows(flows), "transfer_balances": rows(lookbacks),
        "wallet_worth": rows(ledger.net_worth_lookback(lookbacks, closes, anchor)),
    }


def stop_at(monkeypatch, name, call):
    """Make the store fail on the given call of one of its methods."""
    real, calls = getattr(Store, name), []

    def failing(self, *args, **kwargs):
        calls.append(1)
        if len(calls) == call:
            raise RuntimeError("stopped")
        return real(self, *args, **kwargs)

    monkeypatch.setattr(Store, name, failing)


def stop_at_each(monkeypatch, steps, job):
    """Stop a job at several steps, one after the other; each time it goes on from what the last one left."""
    for step in steps:
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            stop_at(patch, *step)
            job()
    job()


@pytest.mark.parametrize("steps", [[], [("write", 6), ("publish", 5), ("set_cursor", 3)]], ids=["whole", "stopped"])
def test_refresh_all_tables(spark, t, tmp_path, monkeypatch, steps):
    store = Store(spark, str(tmp_path / "store"))
    early = {name: t[name].where(F.col("ts") < epoch("2023-01-02 00:00")) for name in ("swaps", "transfers")}
    assert upkeep.refresh_all_tables(store, early["swaps"], early["transfers"], t["token_decimals"])
    stop_at_each(monkeypatch, steps, lambda: upkeep.refresh_all_tables(store, t["swaps"], t["transfers"], t["token_decimals"]))
    expected = expected_tables(t)
    assert {name: stored(store, name) for name in expected} == expected
    assert not upkeep.refresh_all_tables(store, t["swaps"], t["transfers"], t["token_decimals"])
    assert jobs.refresh_transfer_flows(store, t["transfers"], t["token_decimals"]) is None


@pytest.mark.parametrize("steps", [[], [("write", 2), ("publish", 2), ("set_cursor", 1)]], ids=["whole", "stopped"])
def test_repair_of_late_transfers(spark, t, tmp_path, monkeypatch, steps):
    store = Store(spark, str(tmp_path / "store"))
    late = F.col("log_index").isin(2, 5)
    jobs.refresh_transfer_flows(store, t["transfers"].where(~late), t["token_decimals"])
    untouched = store.path("transfer_daily_flows/day=2023-01-09")
    before, repaired = spark.read.parquet(untouched).inputFiles(), []
    stop_at_each(monkeypatch, steps, lambda: repaired.append(upkeep.repair_transfer_flows(store, t["transfers"], t["token_decimals"])))
    assert steps or [str(day) for day in repaired[0]] == ["2022-12-01", "2023-01-10"]
    expected = expected_tables(t)
    assert stored(store, "transfer_daily_flows") == expected["transfer_daily_flows"]
    assert [row[:3] for row in stored(store, "transfer_balances")] == [row[:3] for row in expected["transfer_balances"]]
    assert spark.read.parquet(untouched).inputFiles() == before
    assert upkeep.repair_transfer_flows(store, t["transfers"], t["token_decimals"]) == []
    assert jobs.refresh_transfer_flows(store, t["transfers"], t["token_decimals"]) is None

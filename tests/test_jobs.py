"""Incremental jobs equal one batch, survive a stop at any step, and never add an event twice."""

import pytest
from pyspark.sql import functions as F

from tokenledger.operators import ledger, positions, prices
from tokenledger.plans import jobs
from tokenledger.sources.store import Store
from tests.handworked import epoch, frames
from tests.test_handworked import EXPECTED_BALANCES


@pytest.fixture(scope="module")
def t(spark):
    return frames(spark)


def _store(spark, tmp_path, name):
    return Store(spark, str(tmp_path / name))


def _balances(store):
    return {(r.account, r.token): r.balance for r in jobs.stored_table(store, "transfer_balances").collect()}


def test_transfer_runs_in_three_steps_equal_one_batch(spark, t, tmp_path):
    store = _store(spark, tmp_path, "s")
    early = t["transfers"].where(F.col("ts") < epoch("2023-01-01 00:00"))
    jobs.refresh_transfer_flows(store, early, t["token_decimals"])
    jobs.refresh_transfer_flows(store, t["transfers"], t["token_decimals"])
    assert jobs.refresh_transfer_flows(store, t["transfers"], t["token_decimals"]) is None
    assert _balances(store) == EXPECTED_BALANCES
    flows = {(r.account, r.token, r.day): r.amount for r in jobs.stored_table(store, "transfer_daily_flows").collect()}
    batch = {(r.account, r.token, r.day): r.amount for r in ledger.transfer_daily_flows(
        ledger.transfer_ledger(ledger.scale_transfers(t["transfers"], t["token_decimals"]))).collect()}
    assert flows == batch


@pytest.mark.parametrize("fail_at", ["publish", "set_cursor"])
def test_stop_and_rerun_counts_once(spark, t, tmp_path, monkeypatch, fail_at):
    store = _store(spark, tmp_path, f"stop-{fail_at}")
    real = getattr(Store, fail_at)
    calls = {"n": 0}

    def failing(self, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped")
        return real(self, *args, **kwargs)

    early = t["transfers"].where(F.col("ts") < epoch("2023-01-05 00:00"))
    jobs.refresh_transfer_flows(store, early, t["token_decimals"])
    monkeypatch.setattr(Store, fail_at, failing)
    calls["n"] = 1
    with pytest.raises(RuntimeError):
        jobs.refresh_transfer_flows(store, t["transfers"], t["token_decimals"])
    monkeypatch.setattr(Store, fail_at, real)
    jobs.refresh_transfer_flows(store, t["transfers"], t["token_decimals"])
    assert _balances(store) == EXPECTED_BALANCES


def test_transfer_balance_run_and_net_worth(spark, t, tmp_path):
    store = _store(spark, tmp_path, "run")
    early = t["transfers"].where(F.col("ts") < epoch("2023-01-01 00:00"))
    jobs.transfer_balance_run(store, early, t["token_decimals"], t["token_prices"])
    jobs.transfer_balance_run(store, t["transfers"], t["token_decimals"], t["token_prices"])
    jobs.transfer_balance_run(store, t["transfers"], t["token_decimals"], t["token_prices"])
    assert dict(jobs.stored_table(store, "net_worth").collect()) == {"w1": 130.0, "w2": 70.0, "w3": 2.5, "w4": None}


def test_refresh_lookbacks(spark, t, tmp_path):
    store = _store(spark, tmp_path, "lookbacks")
    jobs.backfill_transfer_tables(store, t["transfers"], t["token_decimals"])
    with pytest.raises(ValueError):
        jobs.backfill_transfer_tables(store, t["transfers"], t["token_decimals"])
    jobs.refresh_lookbacks(store)
    w1 = [r for r in jobs.stored_table(store, "transfer_balances").collect() if (r.account, r.token) == ("w1", "A")][0]
    assert (w1.balance_1d_ago, w1.balance_7d_ago, w1.balance_30d_ago) == (60.0, 60.0, 70.0)


def test_chunked_backfill_resumes(spark, t, tmp_path):
    store = _store(spark, tmp_path, "chunks")
    steps = jobs.chunked_backfill_balances(store, t["transfers"], t["token_decimals"], window_days=30)
    assert steps > 3
    assert jobs.chunked_backfill_balances(store, t["transfers"], t["token_decimals"]) == 0
    assert _balances(store) == EXPECTED_BALANCES


def test_price_jobs(spark, t, tmp_path):
    store = _store(spark, tmp_path, "prices")
    swaps = t["swaps"]
    jobs.refresh_daily_prices(store, swaps.where(F.col("ts") < epoch("2023-01-01 11:00")))
    jobs.refresh_daily_prices(store, swaps)
    jobs.refresh_daily_prices(store, swaps)
    stored = sorted(tuple(r) for r in jobs.stored_table(store, "daily_prices").collect())
    assert stored == sorted(tuple(r) for r in prices.daily_close(swaps).collect())

    jobs.refresh_hourly_prices(store, swaps, now=epoch("2023-01-01 11:00"))
    jobs.refresh_hourly_prices(store, swaps)
    hourly = sorted(tuple(r) for r in jobs.stored_table(store, "hourly_prices").collect())
    assert hourly == sorted(tuple(r) for r in prices.hourly_close(swaps).collect())
    jobs.roll_up_prices(store, per_day=True)
    assert jobs.stored_table(store, "hourly_prices").count() == 0
    assert sorted(tuple(r) for r in jobs.stored_table(store, "daily_prices").collect()) == stored


def test_swap_flow_jobs(spark, t, tmp_path):
    store = _store(spark, tmp_path, "swaps")
    doubled = t["swaps"].unionByName(t["swaps"])  # every swap delivered twice
    jobs.refresh_swap_flows(store, doubled.where(F.col("ts") < epoch("2023-01-02 00:00")))
    jobs.refresh_swap_flows(store, doubled)
    got = {(r.account, r.token): r.balance for r in jobs.stored_table(store, "swap_balances").collect()}
    expected = {(r.account, r.token): r.balance for r in positions.sum_balances(positions.swap_daily_flows(t["swaps"])).collect()}
    assert got == expected


def test_lookbacks_restored_after_an_interrupted_overwrite(spark, t, tmp_path, monkeypatch):
    store = _store(spark, tmp_path, "interrupted")
    jobs.backfill_transfer_tables(store, t["transfers"], t["token_decimals"])
    real = Store.publish

    def destroy_then_stop(self, staged, table, *args, **kwargs):
        # An overwrite stopped after it removed the old table and before it wrote the new one.
        self.remove_own(self.path(table))
        raise RuntimeError("stopped")

    monkeypatch.setattr(Store, "publish", destroy_then_stop)
    with pytest.raises(RuntimeError):
        jobs.refresh_lookbacks(store)
    monkeypatch.setattr(Store, "publish", real)
    jobs.refresh_lookbacks(store)
    rows = {(r.account, r.token): r for r in jobs.stored_table(store, "transfer_balances").collect()}
    assert {k: r.balance for k, r in rows.items()} == EXPECTED_BALANCES
    assert rows[("w1", "A")].balance_30d_ago == 70.0


@pytest.mark.parametrize("fail_at", ["publish", "set_cursor"])
def test_roll_up_stopped_then_rerun(spark, t, tmp_path, monkeypatch, fail_at):
    swaps = t["swaps"]
    cut = epoch("2023-01-02 00:00")

    def built(name):
        store = _store(spark, tmp_path, name)
        store.write(prices.daily_close(swaps.where(F.col("ts") < cut)), store.path("daily_prices"), jobs.DAY_PARTITIONED)
        store.write(prices.hourly_close(swaps.where(F.col("ts") >= cut)), store.path("hourly_prices"))
        return store

    clean = built(f"clean-{fail_at}")
    jobs.roll_up_prices(clean, per_day=True)
    expected = sorted(tuple(r) for r in jobs.stored_table(clean, "daily_prices").collect())

    store = built(f"stopped-{fail_at}")
    real = getattr(Store, fail_at)

    def stop(self, *args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(Store, fail_at, stop)
    with pytest.raises(RuntimeError):
        jobs.roll_up_prices(store, per_day=True)
    monkeypatch.setattr(Store, fail_at, real)
    jobs.roll_up_prices(store, per_day=True)
    assert sorted(tuple(r) for r in jobs.stored_table(store, "daily_prices").collect()) == expected
    assert jobs.stored_table(store, "hourly_prices").count() == 0


def test_bucketed_snapshots_merge_without_reshuffling(spark, t, tmp_path):
    from tokenledger import schemas
    from tokenledger.operators import merge, positions

    # As many buckets as shuffle partitions, so the delta's own shuffle already matches them.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = Store(spark, str(tmp_path / "bucketed"), snapshot_buckets=buckets)
    early = t["transfers"].where(F.col("ts") < epoch("2023-01-01 00:00"))
    jobs.refresh_transfer_flows(store, early, t["token_decimals"])
    jobs.refresh_lookbacks(store)
    jobs.refresh_transfer_flows(store, t["transfers"], t["token_decimals"])
    jobs.refresh_lookbacks(store)
    assert _balances(store) == EXPECTED_BALANCES
    stored = store.read_keyed("transfer_balances", schemas.TRANSFER_BALANCES, ["account", "token"])
    delta = positions.sum_balances(jobs.stored_table(store, "transfer_daily_flows"))
    plan = merge.merge_add(stored, delta, ["account", "token"], ["balance"])._jdf.queryExecution().executedPlan().toString()
    # Only the delta side is shuffled; the snapshot is read in its buckets.
    assert plan.count("Exchange hashpartitioning") == 1


def _stopped_while_publishing(monkeypatch, job):
    real = Store.publish

    def stop(self, *args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(Store, "publish", stop)
    with pytest.raises(RuntimeError):
        job()
    monkeypatch.setattr(Store, "publish", real)


def test_stopped_snapshot_jobs_do_not_bring_back_old_balances(spark, t, tmp_path, monkeypatch):
    store = _store(spark, tmp_path, "between")
    early = t["transfers"].where(F.col("ts") < epoch("2023-01-01 00:00"))
    jobs.transfer_balance_run(store, early, t["token_decimals"], t["token_prices"])
    _stopped_while_publishing(monkeypatch, lambda: jobs.refresh_lookbacks(store))
    _stopped_while_publishing(monkeypatch, lambda: jobs.refresh_net_worth(store, t["token_prices"]))
    jobs.refresh_transfer_flows(store, t["transfers"], t["token_decimals"])
    jobs.refresh_lookbacks(store)
    jobs.refresh_net_worth(store, t["token_prices"])
    assert _balances(store) == EXPECTED_BALANCES
    assert dict(jobs.stored_table(store, "net_worth").collect()) == {"w1": 130.0, "w2": 70.0, "w3": 2.5, "w4": None}


def test_stopped_transfer_run_also_reads_what_arrived_since(spark, t, tmp_path, monkeypatch):
    store = _store(spark, tmp_path, "since")
    early = t["transfers"].where(F.col("ts") < epoch("2023-01-01 00:00"))
    _stopped_while_publishing(monkeypatch, lambda: jobs.transfer_balance_run(store, early, t["token_decimals"], t["token_prices"]))
    jobs.transfer_balance_run(store, t["transfers"], t["token_decimals"], t["token_prices"])
    assert _balances(store) == EXPECTED_BALANCES


def test_closes_added_after_a_stopped_roll_up_are_moved_too(spark, t, tmp_path, monkeypatch):
    swaps, cut = t["swaps"], epoch("2023-01-01 11:00")
    store = _store(spark, tmp_path, "late-closes")
    jobs.refresh_hourly_prices(store, swaps, now=cut)
    _stopped_while_publishing(monkeypatch, lambda: jobs.roll_up_prices(store, per_day=True))
    jobs.refresh_hourly_prices(store, swaps)
    jobs.roll_up_prices(store, per_day=True)
    stored = sorted(tuple(r) for r in jobs.stored_table(store, "daily_prices").collect())
    assert stored == sorted(tuple(r) for r in prices.daily_close(swaps).collect())


def test_hourly_prices_read_swaps_that_land_after_a_run(spark, t, tmp_path):
    store = _store(spark, tmp_path, "landing")
    early = t["swaps"].where(F.col("ts") < epoch("2023-01-01 11:00"))
    jobs.refresh_hourly_prices(store, early)
    jobs.refresh_hourly_prices(store, t["swaps"])
    hourly = sorted(tuple(r) for r in jobs.stored_table(store, "hourly_prices").collect())
    assert hourly == sorted(tuple(r) for r in prices.hourly_close(t["swaps"]).collect())


def test_new_flows_have_equal_tokens_side_by_side(spark):
    t = frames(spark)
    flows = ledger.flows_in_order(t["transfers"], t["token_decimals"])
    in_tasks = [[(row.token, row.account, row.day) for row in rows] for rows in flows.rdd.glom().collect()]
    assert any(in_tasks) and all(rows == sorted(rows) for rows in in_tasks)
    plain = ledger.transfer_daily_flows(ledger.transfer_ledger(ledger.scale_transfers(t["transfers"], t["token_decimals"])))
    assert sorted(map(str, flows.collect())) == sorted(map(str, plain.collect()))

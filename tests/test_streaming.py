"""A drained stream equals the batch result, also across a restart from the checkpoint."""

from pyspark.sql import functions as F

from tokenledger import schemas
from tokenledger.functions import utc_day
from tokenledger.operators import ledger, positions, prices
from tokenledger.operators.events import TRANSFER_KEY
from tokenledger.plans import jobs
from tokenledger.sources.loaders import load_transfers
from tokenledger.sources.store import Store
from tokenledger.streaming import jobs as streams
from tests.handworked import epoch, frames
from tests.test_handworked import EXPECTED_BALANCES


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_swap_stream_restart_counts_repeats_once(spark, tmp_path):
    t = frames(spark)
    landing, store = str(tmp_path / "landing"), Store(spark, str(tmp_path / "store"))
    checkpoint = str(tmp_path / "checkpoint")
    cut = epoch("2023-01-02 00:00")
    _land(t["swaps"].where(F.col("ts") < cut), landing)
    streams.stream_swap_balances(spark, landing, store, checkpoint).awaitTermination()
    # The second delivery repeats every swap, the early ones arriving late.
    _land(t["swaps"], landing)
    streams.stream_swap_balances(spark, landing, store, checkpoint).awaitTermination()
    got = {(r.account, r.token): r.balance for r in jobs.stored_table(store, "swap_balances").collect()}
    expected = {(r.account, r.token): r.balance for r in positions.sum_balances(positions.swap_daily_flows(t["swaps"])).collect()}
    assert got == expected


def test_transfer_stream_and_daily_prices_stream(spark, tmp_path):
    t = frames(spark)
    landing, store = str(tmp_path / "landing"), Store(spark, str(tmp_path / "store"))
    for part in (t["transfers"].where(F.col("ts") >= epoch("2023-01-05 00:00")), t["transfers"]):
        _land(part, landing)  # late rows and repeats in the second file
    streams.stream_transfer_balances(
        spark, landing, t["token_decimals"], store, str(tmp_path / "c1"), max_files_per_trigger=1
    ).awaitTermination()
    got = {(r.account, r.token): r.balance for r in jobs.stored_table(store, "transfer_balances").collect()}
    assert got == EXPECTED_BALANCES

    swaps_landing = str(tmp_path / "swaps")
    _land(t["swaps"].where(F.col("ts") >= epoch("2023-01-02 00:00")), swaps_landing)
    _land(t["swaps"], swaps_landing)
    streams.stream_daily_prices(spark, swaps_landing, store, str(tmp_path / "c2"), max_files_per_trigger=1).awaitTermination()
    stored = sorted(tuple(r) for r in jobs.stored_table(store, "daily_prices").collect())
    assert stored == sorted(tuple(r) for r in prices.daily_close(t["swaps"]).collect())


def test_batch_applied_once(spark, tmp_path):
    t = frames(spark)
    store = Store(spark, str(tmp_path / "store"))

    def outputs():
        return jobs.flow_outputs(
            store, lambda _: positions.swap_daily_flows(t["swaps"]), "swap", jobs.schemas.BALANCES
        )

    assert streams.apply_batch_once(store, "replay", 0, outputs())
    assert not streams.apply_batch_once(store, "replay", 0, outputs())
    got = {(r.account, r.token): r.balance for r in jobs.stored_table(store, "swap_balances").collect()}
    assert got[("w2", "USDC")] == 600.0


def test_load_stream_quarantines_and_dedupes(spark, tmp_path):
    t = frames(spark)
    # Made-up malformed values: hex text, empty text and NULL.
    bad = spark.createDataFrame(
        [(1, "a", "b", "A", "0x10", "0xbad1", 1), (2, "a", "b", "A", "", "0xbad2", 1), (3, "a", "b", "A", None, "0xbad3", 1)],
        t["transfers"].schema,
    )
    landing, store = str(tmp_path / "landing"), Store(spark, str(tmp_path / "store"))
    _land(t["transfers"].unionByName(bad), landing)
    _land(t["transfers"], landing)
    streams.stream_load_transfers(spark, landing, store, str(tmp_path / "c"), max_files_per_trigger=1).awaitTermination()
    loaded = spark.read.parquet(store.path("transfers"))
    assert loaded.count() == t["transfers"].count()
    reasons = {r.reason for r in spark.read.parquet(store.path("stream_quarantine_transfers")).collect()}
    assert reasons == {"value is not 1 to 78 digits", "value is NULL"}


def test_hourly_stream_emits_closed_hours(spark, tmp_path):
    t = frames(spark)
    landing = str(tmp_path / "landing")
    _land(t["swaps"], landing)
    out = str(tmp_path / "hourly")
    streams.stream_hourly_prices(spark, landing, out, str(tmp_path / "c"), delay="1 hour").awaitTermination()
    emitted = {(r.token, r.bucket): (r.ts, r.logindex, r.price_usd) for r in spark.read.parquet(out).collect()}
    batch = {(r.token, r.bucket): (r.ts, r.logindex, r.price_usd) for r in prices.hourly_close(t["swaps"]).collect()}
    assert emitted and all(batch[k] == v for k, v in emitted.items())


def test_stream_from_a_streaming_dataframe(spark, tmp_path):
    from tokenledger import schemas

    t = frames(spark)
    landing, store = str(tmp_path / "landing"), Store(spark, str(tmp_path / "store"))
    _land(t["swaps"], landing)
    stream = spark.readStream.schema(schemas.SWAPS).parquet(landing)
    streams.stream_daily_prices(spark, stream, store, str(tmp_path / "c")).awaitTermination()
    stored = sorted(tuple(r) for r in jobs.stored_table(store, "daily_prices").collect())
    assert stored == sorted(tuple(r) for r in prices.daily_close(t["swaps"]).collect())


def test_rejected_transfers_of_all_sources_are_kept(spark, tmp_path):
    """Two checkpoints count their batches from 0, with a batch load between them."""
    store = Store(spark, str(tmp_path / "store"))

    def landed(number):
        # A made-up transfer without a usable value.
        row = (1700000000 + number, "a", "b", "T", f"bad{number}", f"0x{number}", number)
        spark.createDataFrame([row], schemas.TRANSFERS).write.parquet(str(tmp_path / f"in{number}"))
        return str(tmp_path / f"in{number}")

    streams.stream_load_transfers(spark, landed(1), store, str(tmp_path / "checkpoint1")).awaitTermination()
    load_transfers(spark, landed(2), store)
    streams.stream_load_transfers(spark, landed(3), store, str(tmp_path / "checkpoint2")).awaitTermination()
    load_transfers(spark, landed(4), store)
    tables = [spark.read.parquet(store.path(name)).select("value") for name in ("quarantine_transfers", "stream_quarantine_transfers")]
    assert sorted(row.value for row in tables[0].union(tables[1]).collect()) == ["bad1", "bad2", "bad3", "bad4"]


def test_new_events_reach_their_days_in_one_shuffle(spark, tmp_path):
    """Also their keys and daily flows are stored by day without a further shuffle."""
    events = frames(spark)["transfers"].withColumn("day", utc_day("ts"))
    store = Store(spark, str(tmp_path / "store"))
    fresh = streams._unseen(store, events.unionByName(events), "seen_transfers", streams.SEEN_TRANSFERS, TRANSFER_KEY)
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning(day") == 1
    assert sorted(map(str, fresh.select(*events.columns).collect())) == sorted(map(str, events.distinct().collect()))


def test_load_stream_holds_no_batch_in_memory(spark, tmp_path, monkeypatch):
    real, plans = streams._unseen, []

    def noted(store, events, *rest):
        plans.append(events._jdf.queryExecution().executedPlan().toString())
        return real(store, events, *rest)

    monkeypatch.setattr(streams, "_unseen", noted)
    landing, store = str(tmp_path / "landing"), Store(spark, str(tmp_path / "store"))
    _land(frames(spark)["transfers"], landing)
    streams.stream_load_transfers(spark, landing, store, str(tmp_path / "c")).awaitTermination()
    assert plans and not any("InMemoryTableScan" in plan for plan in plans)

from tokenledger.sources import loaders
from tokenledger.sources.store import Store
from tokenledger.sources.tables import input_path
from tests.compare import assert_same_rows


def test_load_swaps_and_transfers(spark, data_dir, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    swaps = loaders.load_swaps(spark, input_path(data_dir, "swaps"), store)
    assert_same_rows(swaps, data_dir, loaders.LOAD_SWAPS_SQL)
    transfers = loaders.load_transfers(spark, input_path(data_dir, "transfers"), store)
    first = assert_same_rows(transfers, data_dir, loaders.LOAD_TRANSFERS_SQL)
    # Loading again gives the same table.
    again = loaders.load_transfers(spark, input_path(data_dir, "transfers"), store)
    assert assert_same_rows(again, data_dir, loaders.LOAD_TRANSFERS_SQL) == first
    quarantined = spark.read.parquet(store.path("quarantine_transfers"))
    assert quarantined.where("reason IS NULL").count() == 0


def test_load_lookup_tables(spark, data_dir, tmp_path):
    store = Store(spark, str(tmp_path / "lookups"))
    sources = {name: input_path(data_dir, name) for name in loaders.LOOKUP_TABLES}
    assert_same_rows(loaders.load_lookup_tables(spark, sources, store), data_dir, loaders.LOAD_LOOKUP_TABLES_SQL)


def test_later_deliveries_add_to_stored_events(spark, tmp_path):
    from tokenledger import schemas
    from tokenledger.sources.loaders import load_transfers
    from tokenledger.sources.store import Store

    store = Store(spark, str(tmp_path / "deliveries"))
    for delivery, (log_index, value) in enumerate([(1, "12"), (2, "13"), (3, "12\n"), (4, "0x1")]):
        row = (1672531200, "a", "b", "token", value, "hash", log_index)
        source = str(tmp_path / f"delivery-{delivery}")
        spark.createDataFrame([row], schemas.TRANSFERS).write.parquet(source)
        load_transfers(spark, source, store)
    stored = spark.read.parquet(store.path("transfers"))
    rejected = spark.read.parquet(store.path("quarantine_transfers"))
    assert sorted(r.log_index for r in stored.collect()) == [1, 2]
    assert sorted(r.log_index for r in rejected.collect()) == [3, 4]


def test_clean_events_reach_their_days_in_one_shuffle(spark, tmp_path, monkeypatch):
    from tokenledger import schemas

    rows = [(1672531200 + 3600 * k, "a", "b", "token", "5", f"hash-{k}", k) for k in range(960)]
    source = str(tmp_path / "transfers")
    spark.createDataFrame(rows + rows[:9], schemas.TRANSFERS).write.parquet(source)
    writes, write = [], Store.write

    def noted(self, df, path, partition_by=(), dynamic=False, gathered=False):
        writes.append((tuple(partition_by), gathered))
        write(self, df, path, partition_by, dynamic, gathered)

    monkeypatch.setattr(Store, "write", noted)
    store = Store(spark, str(tmp_path / "store"))
    loaded = loaders.load_transfers(spark, source, store)
    assert (("day",), True) in writes and (("day",), False) not in writes
    assert loaded.count() == 960 and loaded.select("day").distinct().count() == 40
    # Each task wrote a range of days, so that hardly any day is spread over two files.
    assert len(loaded.inputFiles()) <= 60

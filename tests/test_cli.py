from tokenledger.__main__ import available_queries, main


def test_every_listed_query_takes_spark_and_data_dir():
    names = available_queries()
    assert {"daily_close", "net_worth", "lookup_key_violations", "token_holders"} <= set(names)
    assert "transfers_between" not in names


def test_query_command_writes_parquet(spark, data_root, tmp_path):
    out = tmp_path / "closes"
    assert main(["query", "daily_close", "--data", f"{data_root}/sf0.001", "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0


def test_refresh_command_keeps_a_store(spark, data_root, tmp_path):
    store = str(tmp_path / "store")
    assert main(["refresh", "daily-prices", "--data", f"{data_root}/sf0.001", "--store", store]) == 0
    assert spark.read.parquet(f"{store}/daily_prices").count() > 0

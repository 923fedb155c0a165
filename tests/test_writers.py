import pytest

from tokenledger.sources import jdbc, writers


def test_create_append_clear(spark):
    spark.sql("DROP TABLE IF EXISTS writer_check")
    df = spark.createDataFrame([("a", 1.0, 10)], "account string, balance double, n int")
    writers.create_table(df, "writer_check")
    with pytest.raises(Exception):
        writers.create_table(df, "writer_check")
    # A row without the column ``n``: it is appended with NULL there.
    writers.append_rows(spark.createDataFrame([(2.0, "b")], "balance double, account string"), "writer_check")
    rows = sorted(tuple(r) for r in spark.table("writer_check").collect())
    assert rows == [("a", 1.0, 10), ("b", 2.0, None)]
    writers.refill_table(df, "writer_check")
    assert [tuple(r) for r in spark.table("writer_check").collect()] == [("a", 1.0, 10)]
    writers.clear_table(spark, "writer_check")
    assert spark.table("writer_check").dtypes == df.dtypes and spark.table("writer_check").count() == 0
    writers.clear_table(spark, "writer_check", drop=True)
    assert not spark.catalog.tableExists("writer_check")


def test_partitioned_jdbc_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        jdbc.read_jdbc(spark, "jdbc:unused", "t", partition_column="id")

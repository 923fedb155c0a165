from pyspark.sql import functions as F

from tokenledger.operators import merge
from tokenledger.plans import audits
from tests.compare import assert_same_rows


def test_lookup_key_violations(spark, data_dir):
    assert_same_rows(audits.lookup_key_violations(spark, data_dir), data_dir, audits.LOOKUP_KEY_VIOLATIONS_SQL)


def test_adjacent_slices_partition_the_rows(spark, data_dir):
    everything = audits.transfers_between(spark, data_dir, None).count()
    cut = 1719705600
    a = audits.transfers_between(spark, data_dir, None, cut).count()
    b = audits.transfers_between(spark, data_dir, cut).count()
    assert a + b == everything


def test_slice_bounds_reach_the_scan(spark, data_root):
    df = audits.transfers_between(spark, f"{data_root}/sf0.01", 1719705600, 1719792000)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThan(ts,1719705600)" in plan


def _flows(spark, rows):
    return spark.createDataFrame(rows, "account string, token string, day string, amount double")


def test_merges_on_small_rows(spark):
    # Made-up keys, including a NULL account that never matches.
    target = _flows(spark, [("a", "t", "d1", 1.0), ("b", "t", "d1", 2.0), (None, "t", "d1", 5.0)])
    delta = _flows(spark, [("a", "t", "d1", 10.0), ("c", "t", "d1", 3.0), (None, "t", "d1", 7.0), ("b", "t", "d2", None)])
    keys = ["account", "token", "day"]

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=str)

    assert rows(merge.insert_missing(target, delta, keys)) == sorted(
        [("a", "t", "d1", 1.0), ("b", "t", "d1", 2.0), (None, "t", "d1", 5.0), ("c", "t", "d1", 3.0), (None, "t", "d1", 7.0), ("b", "t", "d2", None)], key=str)
    assert rows(merge.update_add(target, delta, keys, ["amount"])) == sorted(
        [("a", "t", "d1", 11.0), ("b", "t", "d1", 2.0), (None, "t", "d1", 5.0)], key=str)
    assert rows(merge.update_replace(target, delta, keys, ["amount"])) == sorted(
        [("a", "t", "d1", 10.0), ("b", "t", "d1", 2.0), (None, "t", "d1", 5.0)], key=str)
    assert rows(merge.merge_add(target, delta, keys, ["amount"])) == sorted(
        [("a", "t", "d1", 11.0), ("b", "t", "d1", 2.0), (None, "t", "d1", 5.0), ("c", "t", "d1", 3.0), (None, "t", "d1", 7.0), ("b", "t", "d2", None)], key=str)
    replaced = merge.merge_replace(target, delta.where(F.col("account") == "b"), keys, ["amount"])
    assert rows(replaced) == sorted([("a", "t", "d1", 1.0), ("b", "t", "d1", 2.0), (None, "t", "d1", 5.0), ("b", "t", "d2", None)], key=str)


def test_advance_cursor_never_moves_back(spark):
    cursors = spark.createDataFrame([("a", 100), ("b", 50)], "job string, ts long")
    events = spark.createDataFrame([(80,), (90,)], "ts long")
    out = dict(merge.advance_cursor(cursors, "a", events).collect())
    assert out == {"a": 100, "b": 50}
    out = dict(merge.advance_cursor(cursors, "b", events).collect())
    assert out == {"a": 100, "b": 90}
    out = dict(merge.advance_cursor(cursors, "c", events.where("ts > 1000")).collect())
    assert out == {"a": 100, "b": 50}
    out = dict(merge.advance_cursor(cursors, "c", events).collect())
    assert out == {"a": 100, "b": 50, "c": 90}

"""Merges and keep-last against brute force on random small rows, NULL keys included."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tokenledger.functions import keep_last
from tokenledger.operators import merge

KEYS = st.sampled_from(["a", "b", "c", None])
AMOUNT = st.one_of(st.none(), st.integers(-5, 5).map(float))
ROWS = st.lists(st.tuples(KEYS, st.sampled_from(["t", "u"]), AMOUNT), max_size=8)
SCHEMA = "account string, token string, amount double"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _unique(rows):
    """Rows with unique non-NULL keys (NULL-keyed rows may repeat, as they never match)."""
    seen, out = set(), []
    for r in rows:
        if r[0] is not None and r[:2] in seen:
            continue
        seen.add(r[:2])
        out.append(r)
    return out


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple("" if v is None else str(v) for v in r))


def _add(a, b):
    return None if a is None or b is None else a + b


@SETTINGS
@given(ROWS, ROWS)
def test_merge_add_matches_brute_force(spark, target, delta):
    target, delta = _unique(target), _unique(delta)
    delta_by_key = {r[:2]: r[2] for r in delta if r[0] is not None}
    target_keys = {r[:2] for r in target if r[0] is not None}
    expected = [
        (r[0], r[1], _add(r[2], delta_by_key[r[:2]])) if r[0] is not None and r[:2] in delta_by_key else r
        for r in target
    ] + [r for r in delta if r[0] is None or r[:2] not in target_keys]
    got = merge.merge_add(
        spark.createDataFrame(target, SCHEMA), spark.createDataFrame(delta, SCHEMA), ["account", "token"], ["amount"]
    ).collect()
    assert _sorted(tuple(r) for r in got) == _sorted(expected)


@SETTINGS
@given(ROWS, ROWS)
def test_insert_missing_then_update_add_equals_merge_add(spark, target, delta):
    target, delta = _unique(target), _unique(delta)
    t, d = spark.createDataFrame(target, SCHEMA), spark.createDataFrame(delta, SCHEMA)
    keys = ["account", "token"]
    two_steps = merge.insert_missing(merge.update_add(t, d, keys, ["amount"]), d.join(t.select(*keys), keys, "left_anti"), keys)
    one_step = merge.merge_add(t, d, keys, ["amount"])
    assert _sorted(tuple(r) for r in two_steps.collect()) == _sorted(tuple(r) for r in one_step.collect())


EVENTS = st.lists(
    st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 3), st.integers(0, 2), st.integers(0, 1), AMOUNT),
    min_size=1,
    max_size=10,
)


@SETTINGS
@given(EVENTS)
def test_keep_last_matches_brute_force(spark, events):
    # Unique event keys per token, as in real legs: (ts, logindex, side).
    by_key = {}
    for token, ts, logindex, side, price in events:
        by_key[(token, ts, logindex, side)] = price
    rows = [(k[0], k[1], k[2], k[3], v) for k, v in by_key.items()]
    df = spark.createDataFrame(rows, "token string, ts long, logindex int, side int, price double")
    got = {r.token: (r.ts, r.logindex, r.side, r.price) for r in keep_last(df, ["token"]).collect()}
    expected = {}
    for token, ts, logindex, side, price in rows:
        if token not in expected or (ts, logindex, side) > expected[token][:3]:
            expected[token] = (ts, logindex, side, price)
    assert got == expected


SPLITS = st.lists(st.integers(0, 9), min_size=1, max_size=3, unique=True)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(SPLITS)
def test_any_split_by_time_equals_one_batch(spark, tmp_path_factory, cuts):
    from pyspark.sql import functions as F

    from tokenledger.plans import jobs
    from tokenledger.sources.store import Store
    from tests.handworked import TRANSFERS, frames
    from tests.test_handworked import EXPECTED_BALANCES

    t = frames(spark)
    times = sorted(r[0] for r in TRANSFERS)
    store = Store(spark, str(tmp_path_factory.mktemp("split")))
    for cut in sorted(cuts):
        bound = times[min(cut, len(times) - 1)]
        jobs.refresh_transfer_flows(store, t["transfers"].where(F.col("ts") <= bound), t["token_decimals"])
    jobs.refresh_transfer_flows(store, t["transfers"], t["token_decimals"])
    got = {(r.account, r.token): r.balance for r in jobs.stored_table(store, "transfer_balances").collect()}
    assert got == EXPECTED_BALANCES


def test_lookback_is_the_sum_of_flows_up_to_the_horizon(spark, data_root):
    import datetime as dt
    import os

    from pyspark.sql import functions as F

    from tokenledger.operators import ledger as L
    from tokenledger.plans import ledger

    d = os.path.join(data_root, "sf0.01")
    flows = ledger.transfer_daily_flows(spark, d).cache()
    anchor = flows.agg(F.max("day")).first()[0]
    looked = {(r.account, r.token): r for r in L.lookback_balances(L.token_balances(flows), flows).collect()}
    gross = dict(
        ((r.account, r.token), r.g)
        for r in flows.groupBy("account", "token").agg(F.sum(F.abs("amount")).alias("g")).collect()
    )
    for n in (7, 365):
        bound = anchor - dt.timedelta(days=n)
        direct = dict(
            ((r.account, r.token), r.s)
            for r in flows.where(F.col("day") <= bound).groupBy("account", "token").agg(F.sum("amount").alias("s")).collect()
        )
        for key, row in looked.items():
            got, want = row[f"balance_{n}d_ago"], direct.get(key, 0.0)
            # Both are sums of the same doubles in another order and grouping.
            assert abs(got - want) <= 1e-12 * gross[key] + 1e-12, (key, n, got, want)
    flows.unpersist()

"""Hot keys: one maker, one pool and one token each hold about a third of all swaps."""

import random

import duckdb
import pytest

from tokenledger import schemas
from tokenledger.plans import positions, prices
from tests.compare import assert_rows_match


def _made_up_swaps(n=3000, seed=7):
    """Made-up swaps: a router wallet, a main pool and a main token dominate."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        maker = "router" if hot else f"w{rng.randrange(200)}"
        pool = "main" if i % 3 == 1 else f"p{rng.randrange(40)}"
        t0 = "WETH" if pool == "main" or rng.random() < 0.3 else f"t{rng.randrange(30)}"
        t1 = "USDC" if pool == "main" else f"t{rng.randrange(30)}"
        ts = 1704067200 + (i // 4) * 600
        amount = float(rng.randrange(1, 64)) / 4
        rows.append((ts, i % 120, maker, pool, t0, t1, amount, 0.0, 0.0, -amount * 2,
                     float(rng.randrange(1, 1000)), 0, 1, 0, 0, 0))
    # Repeated deliveries of a tenth of the swaps.
    rows += rows[::10]
    return rows


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    spark.createDataFrame(_made_up_swaps(), schemas.SWAPS).write.parquet(str(folder / "swaps.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "query,sql",
    [
        (prices.daily_close, prices.DAILY_CLOSE_SQL),
        (prices.latest_pair_prices, prices.LATEST_PAIR_PRICES_SQL),
        (positions.swap_daily_flows, positions.SWAP_DAILY_FLOWS_SQL),
        (positions.daily_pair_flows, positions.DAILY_PAIR_FLOWS_SQL),
        (positions.top_pools_by_volume, positions.TOP_POOLS_BY_VOLUME_SQL),
        (positions.daily_token_volume_usd, positions.DAILY_TOKEN_VOLUME_USD_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_hot_keys_give_the_same_rows(spark, skewed, query, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW swaps AS SELECT * FROM read_parquet('{skewed}/swaps.parquet')")
    cur = con.execute(sql)
    assert assert_rows_match(query(spark, skewed), [d[0] for d in cur.description], cur.fetchall()) > 0

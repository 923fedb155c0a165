import pytest

from tokenledger.plans import prices
from tests.compare import assert_same_rows

CASES = [
    (prices.swap_legs, prices.SWAP_LEGS_SQL),
    (prices.leg_prices, prices.LEG_PRICES_SQL),
    (prices.daily_close, prices.DAILY_CLOSE_SQL),
    (prices.hourly_close, prices.HOURLY_CLOSE_SQL),
    (prices.hourly_close_latest_day, prices.HOURLY_CLOSE_LATEST_DAY_SQL),
    (prices.latest_token_prices, prices.LATEST_TOKEN_PRICES_SQL),
    (prices.latest_side_prices, prices.LATEST_SIDE_PRICES_SQL),
    (prices.latest_pair_prices, prices.LATEST_PAIR_PRICES_SQL),
    (prices.price_as_of, prices.PRICE_AS_OF_SQL),
    (prices.price_as_of_max_tuple, prices.PRICE_AS_OF_MAX_TUPLE_SQL),
    (prices.stale_prices, prices.STALE_PRICES_SQL),
    (prices.price_source_divergence, prices.PRICE_SOURCE_DIVERGENCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_stated_sql(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), data_dir, sql)

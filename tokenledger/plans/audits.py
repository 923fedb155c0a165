"""Audit queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenledger.operators import audits as ops
from tokenledger.operators.merge import cursor_slice as slice_events
from tokenledger.sources.tables import read_input


def lookup_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys that occur more than once or carry a NULL value, which would distort joins."""
    return ops.lookup_key_violations({name: read_input(spark, data_dir, name) for name in ops.LOOKUP_KEYS})


LOOKUP_KEY_VIOLATIONS_SQL = """
SELECT 'pairs' AS table_name, pair_id AS key_value, count(*) AS copies,
       bool_or(price_usd IS NULL) AS null_value
FROM pairs GROUP BY pair_id HAVING count(*) > 1 OR bool_or(price_usd IS NULL)
UNION ALL
SELECT 'token_decimals', token_id || '|' || CAST(chain_id AS VARCHAR), count(*),
       bool_or(token_decimals IS NULL)
FROM token_decimals GROUP BY token_id, chain_id
HAVING count(*) > 1 OR bool_or(token_decimals IS NULL)
UNION ALL
SELECT 'token_prices', token_id, count(*), bool_or(price_usd_t IS NULL)
FROM token_prices GROUP BY token_id HAVING count(*) > 1 OR bool_or(price_usd_t IS NULL)
UNION ALL
SELECT 'weth_history', CAST(ts AS VARCHAR), count(*), bool_or(weth_price_usd IS NULL)
FROM weth_history GROUP BY ts HAVING count(*) > 1 OR bool_or(weth_price_usd IS NULL)"""


def transfers_between(spark: SparkSession, data_dir: str, lo: int | None, hi: int | None = None) -> DataFrame:
    """Transfer rows with ``lo < ts <= hi`` (repeats included), the unit of incremental work."""
    return slice_events(read_input(spark, data_dir, "transfers"), lo, hi)

"""Wallet position and swap activity queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenledger.operators import positions as ops
from tokenledger.plans.sql import PRICED_LEGS_CTE, SQL_DAY
from tokenledger.sources.tables import read_input

_KEY = "maker_addr, pair_id, base_token, is_weth, is_usdc, is_usdt, is_dai"

_DAILY_PAIR_FLOWS_CTE = f"""
distinct_swaps AS (SELECT DISTINCT * FROM swaps),
daily_pair_flows AS (
    SELECT {_KEY}, {SQL_DAY.format(ts="ts")} AS day,
           sum(token0_inbalance + token0_outbalance) AS amount0,
           sum(token1_inbalance + token1_outbalance) AS amount1
    FROM distinct_swaps GROUP BY {_KEY}, day
),
pair_positions AS (
    SELECT s.*, p.price_usd FROM (
        SELECT {_KEY},
               sum(token0_inbalance + token0_outbalance) AS amount0,
               sum(token1_inbalance + token1_outbalance) AS amount1
        FROM distinct_swaps GROUP BY {_KEY}) s
    JOIN pairs p ON s.pair_id = p.pair_id
),
weth AS (SELECT weth_price_usd FROM weth_history ORDER BY ts DESC LIMIT 1)"""

_VALUES = """
CASE WHEN base_token = 1 AND amount0 > 0 THEN amount0 * price_usd
     WHEN base_token = 0 AND amount1 > 0 THEN amount1 * price_usd ELSE 0 END AS asset_value,
CASE WHEN base_token = 1 AND amount1 > 0
          THEN amount1 * (CASE WHEN is_weth = 1 THEN weth_price_usd ELSE 1 END)
     WHEN base_token = 0 AND amount0 > 0
          THEN amount0 * (CASE WHEN is_weth = 1 THEN weth_price_usd ELSE 1 END)
     ELSE 0 END AS quote_value"""

_VALUE_POSITIONS_CTE = f"""{_DAILY_PAIR_FLOWS_CTE},
value_positions AS (
    SELECT {_KEY}, day, amount0, amount1, price_usd, weth_price_usd, {_VALUES}
    FROM (SELECT f.*, p.price_usd, w.weth_price_usd
          FROM daily_pair_flows f JOIN pairs p ON f.pair_id = p.pair_id CROSS JOIN weth w)
)"""


def _swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "swaps")


def daily_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net amount of each pool side traded per wallet, pool and UTC day."""
    return ops.daily_pair_flows(_swaps(spark, data_dir))


DAILY_PAIR_FLOWS_SQL = f"""WITH {_DAILY_PAIR_FLOWS_CTE}
SELECT {_KEY}, day, amount0, amount1 FROM daily_pair_flows"""


def pair_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time net position of each wallet in each listed pool, with the pool's current price."""
    return ops.pair_positions(_swaps(spark, data_dir), read_input(spark, data_dir, "pairs"))


PAIR_POSITIONS_SQL = f"""WITH {_DAILY_PAIR_FLOWS_CTE}
SELECT {_KEY}, amount0, amount1, price_usd FROM pair_positions"""


def latest_weth_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single newest WETH price in the feed."""
    return ops.latest_weth_price(read_input(spark, data_dir, "weth_history"))


LATEST_WETH_PRICE_SQL = "SELECT ts, weth_price_usd FROM weth_history ORDER BY ts DESC LIMIT 1"


def _value_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.value_positions(
        ops.daily_pair_flows(_swaps(spark, data_dir)),
        read_input(spark, data_dir, "pairs"),
        read_input(spark, data_dir, "weth_history"),
    )


def value_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD value of each wallet's daily pool-side flows, valuing only positive amounts."""
    return _value_positions(spark, data_dir)


VALUE_POSITIONS_SQL = f"""WITH {_VALUE_POSITIONS_CTE}
SELECT * FROM value_positions"""


def wallet_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of positively valued daily flows per maker, kept when above zero.

    Days of net selling add nothing, so tokens sold since still count; see
    ``wallet_value_net`` for a value that sales reduce.
    """
    return ops.wallet_value(_value_positions(spark, data_dir))


WALLET_VALUE_SQL = f"""WITH {_VALUE_POSITIONS_CTE}
SELECT maker_addr, sum(coalesce(asset_value, 0) + coalesce(quote_value, 0)) AS total_usd
FROM value_positions GROUP BY maker_addr
HAVING sum(coalesce(asset_value, 0) + coalesce(quote_value, 0)) > 0"""


def wallet_value_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallet value from all-time net pool positions, so that sales reduce the total."""
    positions = ops.pair_positions(_swaps(spark, data_dir), read_input(spark, data_dir, "pairs"))
    return ops.wallet_value_net(positions, read_input(spark, data_dir, "weth_history"))


WALLET_VALUE_NET_SQL = f"""WITH {_DAILY_PAIR_FLOWS_CTE},
valued AS (SELECT maker_addr, {_VALUES}
           FROM (SELECT p.*, w.weth_price_usd FROM pair_positions p CROSS JOIN weth w))
SELECT maker_addr, sum(coalesce(asset_value, 0) + coalesce(quote_value, 0)) AS total_usd
FROM valued GROUP BY maker_addr
HAVING sum(coalesce(asset_value, 0) + coalesce(quote_value, 0)) > 0"""


def daily_wallet_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily history of wallet value from swaps: each maker's positively valued flows per day."""
    return ops.daily_wallet_value(_value_positions(spark, data_dir))


DAILY_WALLET_VALUE_SQL = f"""WITH {_VALUE_POSITIONS_CTE}
SELECT maker_addr, day, sum(coalesce(asset_value, 0) + coalesce(quote_value, 0)) AS value_usd
FROM value_positions GROUP BY maker_addr, day"""


def swap_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net amount of each token a wallet moved through swaps per UTC day, both sides added."""
    return ops.swap_daily_flows(_swaps(spark, data_dir))


_SWAP_FLOWS_CTE = f"""{PRICED_LEGS_CTE},
swap_daily_flows AS (
    SELECT maker_addr AS account, token, day,
           sum(coalesce(inbalance, 0) + coalesce(outbalance, 0)) AS amount
    FROM priced_legs WHERE maker_addr IS NOT NULL GROUP BY maker_addr, token, day
)"""

SWAP_DAILY_FLOWS_SQL = f"""WITH {_SWAP_FLOWS_CTE}
SELECT account, token, day, amount FROM swap_daily_flows"""


def swap_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running token balance of each wallet from its swaps."""
    return ops.sum_balances(ops.swap_daily_flows(_swaps(spark, data_dir)))


SWAP_BALANCES_SQL = f"""WITH {_SWAP_FLOWS_CTE}
SELECT account, token, sum(amount) AS balance FROM swap_daily_flows GROUP BY account, token"""


def daily_token_volume_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD volume and swap count of every token per UTC day."""
    return ops.daily_token_volume_usd(_swaps(spark, data_dir))


DAILY_TOKEN_VOLUME_USD_SQL = f"""WITH {PRICED_LEGS_CTE}
SELECT token, day, sum(txn_amount_usd) AS volume_usd,
       count(DISTINCT CAST(ts AS VARCHAR) || ':' || CAST(logindex AS VARCHAR)) AS swaps
FROM priced_legs GROUP BY token, day"""


def top_pools_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pools with the largest USD swap volume on each UTC day."""
    return ops.top_pools_by_volume(_swaps(spark, data_dir), 10)


TOP_POOLS_BY_VOLUME_SQL = f"""WITH distinct_swaps AS (SELECT DISTINCT * FROM swaps),
per_pool AS (
    SELECT pair_id, {SQL_DAY.format(ts="ts")} AS day, sum(txn_amount_usd) AS volume_usd,
           count(*) AS swaps
    FROM distinct_swaps GROUP BY pair_id, day HAVING sum(txn_amount_usd) IS NOT NULL
)
SELECT day, CAST(rank AS INTEGER) AS rank, pair_id, volume_usd, swaps FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY volume_usd DESC, pair_id ASC) AS rank
    FROM per_pool) WHERE rank <= 10"""


def daily_active_wallets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct wallets making swaps on each UTC day."""
    return ops.daily_active_wallets_approx(_swaps(spark, data_dir))


# The exact count that the approximate query estimates (within a few percent).
DAILY_ACTIVE_WALLETS_EXACT_SQL = f"""
SELECT {SQL_DAY.format(ts="ts")} AS day, count(DISTINCT maker_addr) AS active_wallets
FROM swaps WHERE maker_addr IS NOT NULL GROUP BY day"""

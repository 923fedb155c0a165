"""Price queries over a folder of input tables.

Each function takes ``(spark, data_dir, ...)`` and returns a DataFrame; the
``*_SQL`` constants state the same results in SQL over views named like the
inputs, and the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenledger.functions import epoch_of_day
from tokenledger.operators import prices as ops
from tokenledger.plans.sql import DAILY_CLOSE_CTE, PRICED_LEGS_CTE
from tokenledger.sources.tables import read_input

DEFAULT_AS_OF_CUTOFF = "2023-01-06"
DEFAULT_STALE_DAYS = 30


def _swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "swaps")


def swap_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pool side of every swap, with its token and net amount."""
    return ops.swap_legs(_swaps(spark, data_dir))


SWAP_LEGS_SQL = f"""WITH {PRICED_LEGS_CTE}
SELECT ts, logindex, side, token, maker_addr, inbalance, outbalance, amount, txn_amount_usd, day
FROM priced_legs"""


def leg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied USD price of the token on each swap leg."""
    return ops.leg_prices(_swaps(spark, data_dir))


LEG_PRICES_SQL = f"""WITH {PRICED_LEGS_CTE}
SELECT ts, logindex, side, token, amount, txn_amount_usd, price_usd, day FROM priced_legs"""


def daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing USD price of every token on every UTC day it traded."""
    return ops.daily_close(_swaps(spark, data_dir))


DAILY_CLOSE_SQL = f"""WITH {DAILY_CLOSE_CTE}
SELECT token, day, ts, logindex, price_usd FROM daily_close"""


def hourly_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing USD price of every token in every clock hour it traded, labelled at half past."""
    return ops.hourly_close(_swaps(spark, data_dir))


HOURLY_CLOSE_SQL = f"""WITH {PRICED_LEGS_CTE}
SELECT token, bucket, ts, logindex, price_usd FROM (
    SELECT *, row_number() OVER (PARTITION BY token, bucket
                                 ORDER BY ts DESC, logindex DESC, side DESC) AS rn
    FROM priced_legs) WHERE rn = 1"""


def hourly_close_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly closes of all tokens for the newest day that has wallet swap flows."""
    return ops.hourly_close_latest_day(_swaps(spark, data_dir))


HOURLY_CLOSE_LATEST_DAY_SQL = f"""WITH {PRICED_LEGS_CTE},
newest AS (SELECT max(day) AS d FROM priced_legs WHERE maker_addr IS NOT NULL),
hourly AS (
    SELECT token, bucket, ts, logindex, price_usd FROM (
        SELECT *, row_number() OVER (PARTITION BY token, bucket
                                     ORDER BY ts DESC, logindex DESC, side DESC) AS rn
        FROM priced_legs) WHERE rn = 1
)
SELECT h.* FROM hourly h, newest n
WHERE h.bucket > CAST(n.d AS TIMESTAMP) AND h.bucket < CAST(n.d AS TIMESTAMP) + INTERVAL 1 DAY"""


def latest_token_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current USD price per token: the last hourly close, i.e. its newest leg."""
    return ops.latest_leg_prices(_swaps(spark, data_dir))


LATEST_TOKEN_PRICES_SQL = f"""WITH {PRICED_LEGS_CTE}
SELECT token, bucket, ts, logindex, price_usd FROM (
    SELECT *, row_number() OVER (PARTITION BY token ORDER BY ts DESC, logindex DESC, side DESC) AS rn
    FROM priced_legs) WHERE rn = 1"""


def latest_side_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest implied price of every token, separately for each pool side it appears on."""
    return ops.latest_side_prices(_swaps(spark, data_dir))


LATEST_SIDE_PRICES_SQL = f"""WITH {PRICED_LEGS_CTE}
SELECT DISTINCT token, ts, price_usd FROM (
    SELECT *, row_number() OVER (PARTITION BY token, side ORDER BY ts DESC, logindex DESC) AS rn
    FROM priced_legs) WHERE rn = 1"""


def latest_pair_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pool's last swap, with signed USD prices of both of its tokens."""
    return ops.latest_pair_prices(_swaps(spark, data_dir))


LATEST_PAIR_PRICES_SQL = """
SELECT pair_id, ts, logindex, token0_inbalance, token0_outbalance, token1_inbalance,
       token1_outbalance, txn_amount_usd,
       CASE WHEN token0_outbalance = 0
            THEN CASE WHEN token0_inbalance = 0 THEN NULL ELSE txn_amount_usd / token0_inbalance END
            ELSE txn_amount_usd / token0_outbalance END AS token0_price,
       CASE WHEN token1_outbalance = 0
            THEN CASE WHEN token1_inbalance = 0 THEN NULL ELSE txn_amount_usd / token1_inbalance END
            ELSE txn_amount_usd / token1_outbalance END AS token1_price
FROM (SELECT *, row_number() OVER (PARTITION BY pair_id ORDER BY ts DESC, logindex DESC) AS rn
      FROM swaps) WHERE rn = 1"""


def price_as_of(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_AS_OF_CUTOFF) -> DataFrame:
    """Each token's last daily close strictly before ``cutoff``, however old.

    The cutoff is also applied to ``ts`` so that it reaches the Parquet scan.
    """
    swaps = _swaps(spark, data_dir).where(F.col("ts") < epoch_of_day(cutoff))
    return ops.price_as_of(ops.daily_close(swaps), dt.date.fromisoformat(cutoff))


PRICE_AS_OF_SQL = f"""WITH {DAILY_CLOSE_CTE},
before AS (SELECT * FROM daily_close WHERE day < DATE '{DEFAULT_AS_OF_CUTOFF}')
SELECT token, day, ts, logindex, price_usd FROM (
    SELECT *, row_number() OVER (PARTITION BY token ORDER BY day DESC) AS rn FROM before)
WHERE rn = 1"""


def price_as_of_max_tuple(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_AS_OF_CUTOFF
) -> DataFrame:
    """The as-of query with separate maxima of time and log index, matched without the token."""
    swaps = _swaps(spark, data_dir).where(F.col("ts") < epoch_of_day(cutoff))
    return ops.price_as_of_max_tuple(ops.daily_close(swaps), dt.date.fromisoformat(cutoff))


PRICE_AS_OF_MAX_TUPLE_SQL = f"""WITH {DAILY_CLOSE_CTE},
before AS (SELECT * FROM daily_close WHERE day < DATE '{DEFAULT_AS_OF_CUTOFF}'),
maxima AS (SELECT max(ts) AS mts, max(logindex) AS mli FROM before GROUP BY token)
SELECT token, day, ts, logindex, price_usd FROM before b
WHERE EXISTS (SELECT 1 FROM maxima m WHERE m.mts = b.ts AND m.mli = b.logindex)"""


def stale_prices(
    spark: SparkSession, data_dir: str, threshold_days: int = DEFAULT_STALE_DAYS
) -> DataFrame:
    """Tokens whose latest daily close is older than ``threshold_days`` before the newest close."""
    return ops.stale_prices(ops.daily_close(_swaps(spark, data_dir)), threshold_days)


STALE_PRICES_SQL = f"""WITH {DAILY_CLOSE_CTE},
last AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY token ORDER BY day DESC) AS rn FROM daily_close)
    WHERE rn = 1),
newest AS (SELECT max(day) AS m FROM last)
SELECT token, day AS last_day, CAST(m - day AS INTEGER) AS days_stale, price_usd AS last_price
FROM last, newest WHERE m - day > {DEFAULT_STALE_DAYS}"""


def price_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token's listed USD price next to its latest swap-implied price, with the relative gap."""
    listed = read_input(spark, data_dir, "token_prices").where(F.col("price_usd_t").isNotNull())
    swapped = ops.latest_leg_prices(_swaps(spark, data_dir)).where(F.col("price_usd").isNotNull())
    joined = swapped.join(listed, swapped["token"] == listed["token_id"])
    return joined.select(
        "token",
        F.col("price_usd_t").alias("list_price"),
        F.col("price_usd").alias("swap_price"),
        F.col("ts").alias("swap_ts"),
        F.try_divide(F.abs(F.col("price_usd") - F.col("price_usd_t")), F.col("price_usd_t")).alias(
            "rel_diff"
        ),
    )


PRICE_SOURCE_DIVERGENCE_SQL = f"""WITH {PRICED_LEGS_CTE},
latest AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY token ORDER BY ts DESC, logindex DESC, side DESC) AS rn
    FROM priced_legs) WHERE rn = 1)
SELECT l.token, p.price_usd_t AS list_price, l.price_usd AS swap_price, l.ts AS swap_ts,
       CASE WHEN p.price_usd_t = 0 THEN NULL
            ELSE abs(l.price_usd - p.price_usd_t) / p.price_usd_t END AS rel_diff
FROM latest l JOIN token_prices p ON l.token = p.token_id
WHERE p.price_usd_t IS NOT NULL AND l.price_usd IS NOT NULL"""

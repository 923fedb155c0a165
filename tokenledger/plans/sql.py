"""Building blocks of the SQL statements that state what the queries return.

Each query module keeps the SQL that states its result (in the DuckDB dialect,
over views named like the input tables) as a top-level constant next to its
code.  These shared common table expressions keep those statements short.
"""

# The UTC date of an epoch-seconds column, independent of any session zone.
SQL_DAY = "CAST(make_timestamp({ts} * 1000000) AS DATE)"

# Distinct swaps, then one row per pool side with a non-NULL token, priced.
PRICED_LEGS_CTE = """
distinct_swaps AS (SELECT DISTINCT * FROM swaps),
raw_legs AS (
    SELECT ts, logindex, 0 AS side, token0_id AS token, maker_addr,
           token0_inbalance AS inbalance, token0_outbalance AS outbalance, txn_amount_usd,
           token0_id, token1_id
    FROM distinct_swaps WHERE token0_id IS NOT NULL
    UNION ALL
    SELECT ts, logindex, 1 AS side, token1_id AS token, maker_addr,
           token1_inbalance AS inbalance, token1_outbalance AS outbalance, txn_amount_usd,
           token0_id, token1_id
    FROM distinct_swaps WHERE token1_id IS NOT NULL
),
priced_legs AS (
    SELECT ts, logindex, side, token, maker_addr, inbalance, outbalance,
           inbalance + outbalance AS amount, txn_amount_usd,
           CASE WHEN inbalance + outbalance = 0 THEN NULL
                ELSE abs(txn_amount_usd / (inbalance + outbalance)) END AS price_usd,
           CAST(make_timestamp(ts * 1000000) AS DATE) AS day,
           make_timestamp((ts - ts % 3600 + 1800) * 1000000) AS bucket,
           token0_id, token1_id
    FROM raw_legs
)"""

# Daily closes: the newest leg per token and day (side 1 wins within a swap).
DAILY_CLOSE_CTE = (
    PRICED_LEGS_CTE
    + """,
daily_close AS (
    SELECT token, day, ts, logindex, price_usd FROM (
        SELECT *, row_number() OVER (PARTITION BY token, day
                                     ORDER BY ts DESC, logindex DESC, side DESC) AS rn
        FROM priced_legs) WHERE rn = 1
)"""
)

# Distinct transfers scaled by chain 1 decimals, as a double-entry ledger.
LEDGER_CTE = """
distinct_transfers AS (SELECT DISTINCT * FROM transfers),
decimals AS (
    SELECT DISTINCT token_id, token_decimals FROM token_decimals
    WHERE chain_id = 1 AND token_decimals IS NOT NULL
),
scaled AS (
    SELECT t.ts, t.tx_hash, t.log_index, t.from_addr, t.to_addr, t.address AS token,
           CAST(make_timestamp(t.ts * 1000000) AS DATE) AS day,
           CAST(t.value AS DOUBLE) / pow(10.0, d.token_decimals) AS amount
    FROM distinct_transfers t JOIN decimals d ON t.address = d.token_id
    WHERE regexp_full_match(t.value, '[0-9]{1,78}')
),
ledger AS (
    SELECT tx_hash, log_index, 'from' AS entry, from_addr AS account, token, day, ts, -amount AS amount
    FROM scaled
    UNION ALL
    SELECT tx_hash, log_index, 'to' AS entry, to_addr AS account, token, day, ts, amount FROM scaled
),
flows AS (
    SELECT account, token, day, sum(amount) AS amount FROM ledger
    WHERE account IS NOT NULL GROUP BY account, token, day
),
balances AS (
    SELECT account, token, sum(amount) AS balance FROM flows GROUP BY account, token
)"""

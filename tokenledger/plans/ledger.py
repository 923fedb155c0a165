"""Transfer ledger, balance and net worth queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenledger.functions import ZERO_ADDRESS
from tokenledger.operators import funding, gains, holdings
from tokenledger.operators import ledger as ops
from tokenledger.operators import prices as price_ops
from tokenledger.plans.sql import DAILY_CLOSE_CTE, LEDGER_CTE, PRICED_LEGS_CTE, SQL_DAY
from tokenledger.sources.tables import read_input


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, de-duplicated transfers scaled to whole tokens with chain 1 decimals."""
    return ops.scale_transfers(
        read_input(spark, data_dir, "transfers"), read_input(spark, data_dir, "token_decimals")
    )


def _ledger_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ledger_by_day(read_input(spark, data_dir, "transfers"), read_input(spark, data_dir, "token_decimals"))


def _flows(spark: SparkSession, data_dir: str, keep_null_account: bool = False) -> DataFrame:
    return ops.transfer_daily_flows(_ledger_by_day(spark, data_dir), keep_null_account)


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger entries with an account, as (account, token, day, amount).

    Balances and look-backs sum these directly: the same totals as summing the
    daily flows, with one shuffle fewer.
    """
    return ops.account_entries(ops.transfer_ledger(_scaled(spark, data_dir)))


def scale_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw integer transfer values as whole-token amounts using chain 1 decimals."""
    return _scaled(spark, data_dir)


SCALE_TRANSFERS_SQL = f"""WITH {LEDGER_CTE}
SELECT ts, tx_hash, log_index, from_addr, to_addr, token, day, amount FROM scaled"""


def transfer_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double-entry ledger: a debit for the sender and a credit for the receiver of every transfer."""
    return ops.transfer_ledger(_scaled(spark, data_dir))


TRANSFER_LEDGER_SQL = f"""WITH {LEDGER_CTE}
SELECT tx_hash, log_index, entry, account, token, day, ts, amount FROM ledger"""


def transfer_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net change of each wallet's holding of each token per UTC day."""
    return _flows(spark, data_dir)


TRANSFER_DAILY_FLOWS_SQL = f"""WITH {LEDGER_CTE}
SELECT account, token, day, amount FROM flows"""


def transfer_daily_flows_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transfer flows that keep the NULL account of mints as its own group."""
    return _flows(spark, data_dir, keep_null_account=True)


TRANSFER_DAILY_FLOWS_ALL_ACCOUNTS_SQL = f"""WITH {LEDGER_CTE}
SELECT account, token, day, sum(amount) AS amount FROM ledger GROUP BY account, token, day"""


def token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current balance of every wallet in every token, from all transfers."""
    return ops.token_balances(_entries(spark, data_dir))


TOKEN_BALANCES_SQL = f"""WITH {LEDGER_CTE}
SELECT account, token, balance FROM balances"""


def _anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flows_anchor(
        read_input(spark, data_dir, "transfers"), read_input(spark, data_dir, "token_decimals")
    )


def _lookbacks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    anchor = _anchor(spark, data_dir)
    return ops.lookback_from_flows(_entries(spark, data_dir), anchor), anchor


def lookback_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wallet's token balance now and 1, 7, 30, 182 and 365 days before the newest day."""
    return _lookbacks(spark, data_dir)[0]


_LOOKBACK_CTE = f"""{LEDGER_CTE},
anchor AS (SELECT max(day) AS anchor FROM flows),
recent AS (
    SELECT f.account, f.token,
           sum(CASE WHEN f.day > a.anchor - 1 THEN f.amount END) AS r1,
           sum(CASE WHEN f.day > a.anchor - 7 THEN f.amount END) AS r7,
           sum(CASE WHEN f.day > a.anchor - 30 THEN f.amount END) AS r30,
           sum(CASE WHEN f.day > a.anchor - 182 THEN f.amount END) AS r182,
           sum(CASE WHEN f.day > a.anchor - 365 THEN f.amount END) AS r365
    FROM flows f, anchor a GROUP BY f.account, f.token
),
lookbacks AS (
    SELECT b.account, b.token, b.balance,
           b.balance - coalesce(r.r1, 0) AS balance_1d_ago,
           b.balance - coalesce(r.r7, 0) AS balance_7d_ago,
           b.balance - coalesce(r.r30, 0) AS balance_30d_ago,
           b.balance - coalesce(r.r182, 0) AS balance_182d_ago,
           b.balance - coalesce(r.r365, 0) AS balance_365d_ago
    FROM balances b LEFT JOIN recent r ON b.account = r.account AND b.token = r.token
)"""

LOOKBACK_BALANCES_SQL = f"""WITH {_LOOKBACK_CTE}
SELECT * FROM lookbacks"""


def net_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD net worth of every wallet: positive token balances times current token prices."""
    return ops.net_worth(
        ops.token_balances(_entries(spark, data_dir)), read_input(spark, data_dir, "token_prices")
    )


_NET_WORTH_CTE = f"""{LEDGER_CTE},
net_worth AS (
    SELECT b.account,
           sum(CASE WHEN b.balance > 0 THEN b.balance * p.price_usd_t ELSE 0 END) AS net_worth_usd
    FROM balances b JOIN token_prices p ON b.token = p.token_id GROUP BY b.account
)"""

NET_WORTH_SQL = f"""WITH {_NET_WORTH_CTE}
SELECT account, net_worth_usd FROM net_worth"""


def portfolio_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wallet and token: balance, current price and USD value, the detail behind net worth."""
    return ops.portfolio_values(
        ops.token_balances(_entries(spark, data_dir)), read_input(spark, data_dir, "token_prices")
    )


PORTFOLIO_VALUES_SQL = f"""WITH {LEDGER_CTE}
SELECT b.account, b.token, b.balance, p.price_usd_t AS price_usd,
       CASE WHEN b.balance > 0 THEN b.balance * p.price_usd_t
            WHEN p.token_id IS NOT NULL THEN 0 END AS value_usd
FROM balances b LEFT JOIN token_prices p ON b.token = p.token_id"""


def top_wallets_by_net_worth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 wallets with the highest USD net worth."""
    return ops.top_by_net_worth(net_worth(spark, data_dir), 100)


TOP_WALLETS_BY_NET_WORTH_SQL = f"""WITH {_NET_WORTH_CTE}
SELECT CAST(row_number() OVER (ORDER BY net_worth_usd DESC, account ASC) AS INTEGER) AS rank,
       account, net_worth_usd
FROM net_worth WHERE net_worth_usd IS NOT NULL
ORDER BY net_worth_usd DESC, account ASC LIMIT 100"""


def net_worth_from_swap_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallet net worth valued with prices implied by the latest swaps instead of the price list."""
    latest = price_ops.latest_leg_prices(read_input(spark, data_dir, "swaps"))
    return ops.net_worth_at_prices(ops.token_balances(_entries(spark, data_dir)), latest)


NET_WORTH_FROM_SWAP_PRICES_SQL = f"""WITH {LEDGER_CTE}, {PRICED_LEGS_CTE},
latest AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY token ORDER BY ts DESC, logindex DESC, side DESC) AS rn
    FROM priced_legs) WHERE rn = 1)
SELECT b.account,
       sum(CASE WHEN b.balance > 0 THEN b.balance * l.price_usd ELSE 0 END) AS net_worth_usd
FROM balances b JOIN latest l ON b.token = l.token GROUP BY b.account"""


def net_worth_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallet net worth now and 7, 30 and 365 days back, valuing past balances at past closes."""
    lookbacks, anchor = _lookbacks(spark, data_dir)
    closes = price_ops.daily_close(read_input(spark, data_dir, "swaps"))
    return ops.net_worth_lookback(lookbacks, closes, anchor, (0, 7, 30, 365))


def _as_of_price_cte(n: int) -> str:
    return f"""p{n} AS (SELECT token, price_usd AS p FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.token ORDER BY c.day DESC) AS rn
    FROM daily_close c, anchor a WHERE c.day <= a.anchor - {n}) WHERE rn = 1)"""


def _worth_sql(n: int, balance: str, name: str) -> str:
    return (
        f"sum(CASE WHEN p{n}.p IS NULL THEN NULL WHEN l.{balance} > 0 "
        f"THEN l.{balance} * p{n}.p ELSE 0 END) AS {name}"
    )


NET_WORTH_LOOKBACK_SQL = f"""WITH {_LOOKBACK_CTE}, {DAILY_CLOSE_CTE},
{_as_of_price_cte(0)}, {_as_of_price_cte(7)}, {_as_of_price_cte(30)}, {_as_of_price_cte(365)}
SELECT l.account,
       {_worth_sql(0, "balance", "worth_now")},
       {_worth_sql(7, "balance_7d_ago", "worth_7d")},
       {_worth_sql(30, "balance_30d_ago", "worth_30d")},
       {_worth_sql(365, "balance_365d_ago", "worth_365d")}
FROM lookbacks l
LEFT JOIN p0 ON l.token = p0.token LEFT JOIN p7 ON l.token = p7.token
LEFT JOIN p30 ON l.token = p30.token LEFT JOIN p365 ON l.token = p365.token
GROUP BY l.account"""


def token_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minted, burned and net supply of every token, from transfers to and from the null address."""
    return ops.token_supply(_scaled(spark, data_dir))


TOKEN_SUPPLY_SQL = f"""WITH {LEDGER_CTE}
SELECT token,
       sum(CASE WHEN from_addr IS NULL OR from_addr = '{ZERO_ADDRESS}' THEN amount ELSE 0 END) AS minted,
       sum(CASE WHEN to_addr IS NULL OR to_addr = '{ZERO_ADDRESS}' THEN amount ELSE 0 END) AS burned,
       sum(CASE WHEN from_addr IS NULL OR from_addr = '{ZERO_ADDRESS}' THEN amount ELSE 0 END)
     - sum(CASE WHEN to_addr IS NULL OR to_addr = '{ZERO_ADDRESS}' THEN amount ELSE 0 END) AS supply
FROM scaled GROUP BY token"""


def negative_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of wallet-token balances below zero (beyond rounding of an emptied balance)."""
    return ops.negative_balances(ops.transfer_ledger(_scaled(spark, data_dir)))


NEGATIVE_BALANCES_SQL = f"""WITH {LEDGER_CTE},
gross AS (SELECT account, token, sum(abs(amount)) AS gross FROM ledger
          WHERE account IS NOT NULL GROUP BY account, token)
SELECT b.account, b.token, b.balance, g.gross
FROM balances b JOIN gross g ON b.account = g.account AND b.token = g.token
WHERE b.balance < -1e-9 * g.gross"""


def daily_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day balance of every wallet in every token on each day its holding changed."""
    return ops.daily_balance_history(_flows(spark, data_dir))


DAILY_BALANCE_HISTORY_SQL = f"""WITH {LEDGER_CTE}
SELECT account, token, day, amount,
       sum(amount) OVER (PARTITION BY account, token ORDER BY day
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM flows"""


def daily_token_senders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct sending wallets per token and UTC day."""
    return ops.daily_token_senders_approx(read_input(spark, data_dir, "transfers"))


# The exact count that the approximate query estimates (within a few percent).
DAILY_TOKEN_SENDERS_EXACT_SQL = f"""
SELECT address AS token, {SQL_DAY.format(ts="ts")} AS day, count(DISTINCT from_addr) AS senders
FROM transfers WHERE from_addr IS NOT NULL GROUP BY address, day"""


def daily_transfer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transfers and whole-token amount moved per token and UTC day."""
    return ops.daily_transfer_volume(_scaled(spark, data_dir))


DAILY_TRANSFER_VOLUME_SQL = f"""WITH {LEDGER_CTE}
SELECT token, day, count(*) AS transfers, sum(amount) AS amount FROM scaled GROUP BY token, day"""


def token_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders of each token, the amount they hold and the largest holder's share."""
    return ops.token_holders(ops.token_balances(_entries(spark, data_dir)))


TOKEN_HOLDERS_SQL = f"""WITH {LEDGER_CTE},
per_token AS (
    SELECT token, count(*) FILTER (WHERE balance > 0) AS holders,
           coalesce(sum(balance) FILTER (WHERE balance > 0), 0) AS held,
           max(balance) FILTER (WHERE balance > 0) AS top_balance
    FROM balances GROUP BY token
)
SELECT token, holders, held, top_balance,
       CASE WHEN held = 0 THEN NULL ELSE top_balance / held END AS top_share
FROM per_token"""


def daily_token_flows_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD value that flowed into and out of wallets per token and UTC day, at that day's close."""
    closes = price_ops.daily_close(read_input(spark, data_dir, "swaps"))
    return ops.daily_token_flows_usd(_flows(spark, data_dir), closes)


DAILY_TOKEN_FLOWS_USD_SQL = f"""WITH {LEDGER_CTE}, {DAILY_CLOSE_CTE}
SELECT f.token, f.day, any_value(c.price_usd) AS price_usd,
       any_value(c.price_usd) * sum(greatest(f.amount, 0)) AS inflow_usd,
       any_value(c.price_usd) * sum(greatest(-f.amount, 0)) AS outflow_usd
FROM flows f LEFT JOIN daily_close c ON f.token = c.token AND f.day = c.day GROUP BY f.token, f.day"""


def realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each wallet gained or lost on tokens it gave away, first in first out, at daily closes."""
    return gains.realized_gains(_flows(spark, data_dir), price_ops.daily_close(read_input(spark, data_dir, "swaps")))


def raw_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance of every wallet in every token in whole base units, exact whatever the number of digits."""
    return holdings.raw_balances(read_input(spark, data_dir, "transfers"))


def holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each wallet held each token, from first to last day, and the most it held."""
    return holdings.holding_periods(read_input(spark, data_dir, "transfers"))


def funding_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wallet's first funder, and the wallet at which the trail of first funders begins."""
    return funding.funding_origins(read_input(spark, data_dir, "transfers"))


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wallet's monthly statement in USD: worth at start and end, movements, and the gain that remains."""
    closes = price_ops.daily_close(read_input(spark, data_dir, "swaps"))
    return holdings.monthly_statements(ops.account_entries(_ledger_by_day(spark, data_dir)), _anchor(spark, data_dir), closes)


MONTHLY_STATEMENTS_SQL = f"""WITH {LEDGER_CTE}, {DAILY_CLOSE_CTE},
entries AS (SELECT account, token, day, amount FROM ledger WHERE account IS NOT NULL),
months AS (
    SELECT account, CAST(unnest(generate_series(
        CAST(date_trunc('month', min(day)) AS TIMESTAMP),
        (SELECT CAST(date_trunc('month', max(day)) AS TIMESTAMP) FROM entries), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM entries GROUP BY account
),
held AS (
    SELECT m.account, m.month, last_day(m.month) AS month_end, e.token, sum(e.amount) AS balance
    FROM months m JOIN entries e ON e.account = m.account AND e.day <= last_day(m.month) GROUP BY ALL
),
worth AS (
    SELECT h.account, h.month, sum(h.balance * c.price_usd) AS usd
    FROM held h ASOF JOIN daily_close c ON h.token = c.token AND h.month_end >= c.day
    WHERE h.balance > 0 GROUP BY ALL
),
moved AS (
    SELECT e.account, CAST(date_trunc('month', e.day) AS DATE) AS month,
           sum(greatest(e.amount, 0) * c.price_usd) AS received, sum(greatest(-e.amount, 0) * c.price_usd) AS sent
    FROM entries e ASOF JOIN daily_close c ON e.token = c.token AND e.day >= c.day GROUP BY ALL
),
statements AS (
    SELECT account, month, coalesce(received, 0) AS received_usd, coalesce(sent, 0) AS sent_usd,
           coalesce(usd, 0) AS closing_usd,
           lag(coalesce(usd, 0), 1, 0) OVER (PARTITION BY account ORDER BY month) AS opening_usd
    FROM months LEFT JOIN worth USING (account, month) LEFT JOIN moved USING (account, month)
)
SELECT account, month, opening_usd, received_usd, sent_usd,
       closing_usd - opening_usd - received_usd + sent_usd AS gain_usd, closing_usd
FROM statements"""

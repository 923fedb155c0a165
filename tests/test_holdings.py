"""Exact balances, holding periods and funding trails against plain loops over the same transfers."""

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from tests.compare import duckdb_rows
from tokenledger import schemas
from tokenledger.operators.funding import funding_origins
from tokenledger.operators.holdings import holding_periods, monthly_statements, raw_balances
from tokenledger.plans import ledger
from tokenledger.plans.sql import DAILY_CLOSE_CTE, LEDGER_CTE

DAY = 86400


def made_up_transfers():
    """Random transfers made up for the test, some malformed or repeated; wallets often give away all they hold."""
    draw, held, rows = random.Random(11), defaultdict(int), []
    wallets = [None, *(f"w{i}" for i in range(12))]
    for i in range(1500):
        sender, receiver, token = draw.choice(wallets), draw.choice(wallets), draw.choice("AB")
        amount = draw.choice([0, 1, 10**26 - 1, 10**26, 10**52, 10**77 + 1, draw.randrange(10**60)])
        if held[sender, token] > 0 and draw.random() < 0.7:
            amount = held[sender, token]
        text = draw.choice([str(amount)] * 30 + ["0x1f", "", None, "12\n", "-5"]) if amount < 10**78 else "9" * 78
        if text and re.fullmatch("[0-9]{1,78}", text):
            held[sender, token] -= int(text)
            held[receiver, token] += int(text)
        rows += [(i * 7000, sender, receiver, token, text, f"0x{i % 97}", i)] * draw.choice([1, 1, 1, 2])
    draw.shuffle(rows)
    return rows


@pytest.fixture(scope="module", params=["made up", "sf0.001", "odd"])
def transfers(request, spark, data_root):
    if request.param == "made up":
        return spark.createDataFrame(made_up_transfers(), schemas.TRANSFERS)
    return spark.read.parquet(f"{data_root}/{request.param}/transfers.parquet")


def valid_rows(transfers):
    rows = transfers.select("ts", "from_addr", "to_addr", "address", "value", "tx_hash", "log_index").collect()
    return sorted({tuple(row) for row in rows if row.value and re.fullmatch(r"[0-9]{1,78}", row.value)}, key=lambda row: (row[0], row[6], row[5]))


def daily_balances(transfers):
    changes = defaultdict(lambda: defaultdict(int))
    for ts, sender, receiver, token, value, *_ in valid_rows(transfers):
        day = dt.date(1970, 1, 1) + dt.timedelta(ts // DAY)
        for account, amount in ((sender, -int(value)), (receiver, int(value))):
            if account is not None:
                changes[account, token][day] += amount
    return changes


def test_raw_balances_are_exact(transfers):
    expected = {key: str(sum(days.values())) for key, days in daily_balances(transfers).items()}
    assert {(row.account, row.token): row.balance for row in raw_balances(transfers).collect()} == expected


def test_holding_periods_equal_a_plain_loop(transfers):
    expected = set()
    for key, days in daily_balances(transfers).items():
        balance, since, peak = 0, None, 0
        for day in sorted(days):
            balance += days[day]
            if balance > 0:
                since, peak = since or day, max(peak, balance)
            elif since:
                expected.add((*key, since, day, str(peak)))
                since, peak = None, 0
        if since:
            expected.add((*key, since, None, str(peak)))
    found = holding_periods(transfers).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def assert_trails(transfers):
    first = {}
    for ts, sender, receiver, _, value, tx_hash, log_index in valid_rows(transfers):
        if None not in (sender, receiver) and sender != receiver and int(value):
            first.setdefault(receiver, ((ts, log_index, tx_hash), sender))
    expected = set()
    for account, (at, funder) in first.items():
        origin, steps, now = funder, 1, at
        while origin in first and first[origin][0] < now:
            now, origin = first[origin]
            steps += 1
        expected.add((account, funder, at[0], origin, steps))
    found = funding_origins(transfers).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_funding_origins_equal_a_plain_loop(transfers):
    assert_trails(transfers)


def test_long_trails_and_no_transfers(spark):
    chain = [(i, f"w{i}", f"w{i + 1}", "A", "1", f"0x{i}", 0) for i in range(70)]
    assert_trails(spark.createDataFrame(chain, schemas.TRANSFERS))
    empty = spark.createDataFrame([], schemas.TRANSFERS)
    assert [job(empty).count() for job in (funding_origins, holding_periods, raw_balances)] == [0, 0, 0]


def test_monthly_statements_equal_their_sql(spark, data_root):
    """Sums of doubles may differ by a billionth of what an account ever moved, at each token's highest close."""
    folder = f"{data_root}/sf0.001"
    gross = f"""WITH {LEDGER_CTE}, {DAILY_CLOSE_CTE}, top AS (SELECT token, max(price_usd) AS price FROM daily_close GROUP BY token)
        SELECT account, sum(abs(amount) * price) FROM ledger JOIN top USING (token) WHERE account IS NOT NULL GROUP BY account"""
    moved = dict(duckdb_rows(folder, gross)[1])
    columns, rows = duckdb_rows(folder, ledger.MONTHLY_STATEMENTS_SQL)
    statements = ledger.monthly_statements(spark, folder)
    assert statements.columns == columns
    found, expected = ({row[:2]: row[2:] for row in map(tuple, table)} for table in (statements.collect(), rows))
    assert found.keys() == expected.keys() and len(rows) == len(expected)
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, rel=0, abs=1e-9 * max(1, moved.get(key[0], 0))), key


def test_accounts_are_together_before_balances_become_monthly_rows(spark):
    entries = spark.createDataFrame([("w", "A", dt.date(2024, 1, 5), 2.0)], "account string, token string, day date, amount double")
    closes = spark.createDataFrame([("A", dt.date(2024, 1, 1), 3.0)], "token string, day date, price_usd double")
    newest = spark.createDataFrame([(dt.date(2024, 3, 1),)], "anchor date")
    statements = monthly_statements(entries, newest, closes)
    assert sorted(tuple(row)[2:] for row in statements.collect()) == [(0.0, 6.0, 0.0, 0.0, 6.0), *[(6.0, 0.0, 0.0, 0.0, 6.0)] * 2]
    plan = statements._jdf.queryExecution().optimizedPlan().toString()  # the last steps stand first
    assert "RepartitionByExpression [account" in plan[plan.index("Generate explode"):]

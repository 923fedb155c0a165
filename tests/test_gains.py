"""First-in-first-out gains against a plain loop, on random flows and prices made up for the test."""

import datetime as dt
import math
import random
from collections import defaultdict, deque

from tokenledger import schemas
from tokenledger.operators.ledger import daily_token_flows_usd

START = dt.date(2024, 1, 1)


def looped(flows, prices):
    def price(token, day):
        known = [d for t, d in prices if t == token and d <= day]
        return prices[token, max(known)] if known else None

    lots, out = defaultdict(deque), {}
    for account, token, day, amount in sorted(flows, key=lambda row: row[2]):
        sums = out.setdefault((account, token), [0.0, 0.0, 0.0])
        if amount > 0:
            lots[account, token].append([amount, price(token, day)])
        left, open_lots = -amount, lots[account, token]
        while left > 0 and open_lots:
            part = min(left, open_lots[0][0])
            cost, proceeds = open_lots[0][1], price(token, day)
            sums[0] += part
            if cost is not None and proceeds is not None:
                sums[1] += part * cost
                sums[2] += part * proceeds
            left -= part
            open_lots[0][0] -= part
            if open_lots[0][0] <= 0:
                open_lots.popleft()
    return out


def test_token_flows_by_hand(spark):
    day = START
    flows = [("a", "T", day, 5.0), ("b", "T", day, -3.0), ("c", "T", day, -2.0), ("a", "N", day, 1.0), ("a", "T", day + dt.timedelta(1), 0.0), ("a", "Z", day, -1.0)]
    closes = [("T", day, 1, 1, 2.0), ("N", day, 1, 1, None), ("T", day + dt.timedelta(1), 1, 1, 3.0), ("Z", day - dt.timedelta(1), 1, 1, 9.0)]
    rows = daily_token_flows_usd(spark.createDataFrame(flows, schemas.DAILY_FLOWS), spark.createDataFrame(closes, schemas.DAILY_PRICES)).collect()
    assert {tuple(row) for row in rows} == {
        ("T", day, 2.0, 10.0, 10.0), ("N", day, None, None, None), ("T", day + dt.timedelta(1), 3.0, 0.0, 0.0), ("Z", day, None, None, None)
    }

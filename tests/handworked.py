"""Small made-up swaps and transfers with results worked out by hand."""

import datetime as dt

from tokenledger import schemas


def epoch(s: str) -> int:
    return int(dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc).timestamp())


# Pool PA is A/WETH (money side 1, quoted in WETH); PB is USDC/A (money side 0, quoted in USDC).
PAIRS = [("PA", "A", "WETH", 400.0), ("PB", "USDC", "A", 410.0)]
WETH = [(epoch("2023-01-01 00:00"), 2000.0), (epoch("2023-01-02 00:00"), 2100.0)]

_PA = dict(pair="PA", t0="A", t1="WETH", base=1, weth=1, usdc=0)
_PB = dict(pair="PB", t0="USDC", t1="A", base=0, weth=0, usdc=1)


def _swap(time, li, maker, pool, in0, out0, in1, out1, usd):
    return (epoch(time), li, maker, pool["pair"], pool["t0"], pool["t1"], float(in0), float(out0),
            float(in1), float(out1), float(usd), pool["base"], pool["weth"], pool["usdc"], 0, 0)


SWAPS = [
    _swap("2023-01-01 10:05", 9, "w1", _PA, 10, 0, 0, -1, 2000),
    _swap("2023-01-01 10:05", 10, "w2", _PA, 8, 0, 0, -1, 2000),
    _swap("2023-01-01 11:50", 50, "w2", _PB, 600, 0, 0, -2, 600),
    _swap("2023-01-02 09:00", 3, "w1", _PA, 0, -10, 2, 0, 4200),
    _swap("2023-01-03 08:00", 1, None, _PB, 0, -5, 0, 0, 5),
]

DECIMALS = [("A", 1, 18), ("A", 56, 6), ("U", 1, 6), ("N", 1, 0), ("X", 56, 18)]
PRICES = [("A", 2.0), ("U", 1.0), ("N", None)]


def _transfer(i, time, frm, to, token, value):
    return (epoch(time), frm, to, token, value, f"0xtx{i}", i)


TRANSFERS = [
    _transfer(1, "2022-01-01 00:00", None, "w1", "A", "100" + "0" * 18),
    _transfer(2, "2022-12-01 12:00", "w1", "w2", "A", "30" + "0" * 18),
    _transfer(3, "2023-01-03 23:59", "w1", "w2", "A", "10" + "0" * 18),
    _transfer(4, "2023-01-09 12:00", "w2", "w3", "U", "2500000"),
    _transfer(5, "2023-01-10 00:00", "w2", "w1", "A", "5" + "0" * 18),
    _transfer(6, "2023-01-10 06:00", "w3", "w4", "N", "7"),
    _transfer(7, "2023-01-10 07:00", "w1", "w2", "X", "1" + "0" * 18),
]


def frames(spark):
    return dict(
        swaps=spark.createDataFrame(SWAPS, schemas.SWAPS),
        pairs=spark.createDataFrame(PAIRS, schemas.PAIRS),
        weth_history=spark.createDataFrame(WETH, schemas.WETH_HISTORY),
        transfers=spark.createDataFrame(TRANSFERS, schemas.TRANSFERS),
        token_decimals=spark.createDataFrame(DECIMALS, schemas.TOKEN_DECIMALS),
        token_prices=spark.createDataFrame(PRICES, schemas.TOKEN_PRICES),
    )

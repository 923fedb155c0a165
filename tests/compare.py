"""Compare a Spark result with the rows of a SQL statement run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

INPUT_TABLES = ("swaps", "transfers", "pairs", "weth_history", "token_decimals", "token_prices")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def _magnitude(row) -> float:
    nums = [abs(float(v)) for v in row if isinstance(v, (int, float)) and not isinstance(v, bool)]
    return max(nums, default=0.0)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(df, data_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Assert the DataFrame holds exactly the rows of ``sql``; returns the row count."""
    cols, expected = duckdb_rows(data_dir, sql)
    return assert_rows_match(df, cols, expected, rel)


def assert_rows_match(df, cols: list[str], expected: list[tuple], rel: float = 1e-9) -> int:
    """Assert the DataFrame has columns ``cols`` and exactly the rows ``expected`` (any order)."""
    assert df.columns == cols, (df.columns, cols)
    actual = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        # Sums of doubles differ in their last bits with the summation order; a
        # difference of two large sums keeps that noise, so the absolute
        # tolerance follows the largest value in the row.
        noise = 1e-12 * max(_magnitude(a), _magnitude(e))
        assert all(_close(x, y, rel, max(1e-9, noise)) for x, y in zip(a, e)), (a, e)
    return len(actual)

"""Run a query or a refresh job from the command line (for example under spark-submit).

    python -m tokenledger query daily_close --data /data/tokens --out /data/out/daily_close
    python -m tokenledger refresh transfers --data /data/tokens --store /data/store
    python -m tokenledger list

Queries are the functions of ``tokenledger.plans.prices``, ``.positions``,
``.ledger`` and ``.audits`` that take ``(spark, data_dir)``; their result is
written as Parquet.  Refresh jobs read the inputs from ``--data`` and keep the
tables under ``--store`` current.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tokenledger.plans import audits, jobs, ledger, positions, prices
from tokenledger.session import ensure_session_settings
from tokenledger.sources.store import Store
from tokenledger.sources.tables import read_input

QUERY_MODULES = (prices, positions, ledger, audits)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions of the query modules taking ``(spark, data_dir)`` (other parameters defaulted)."""
    found = {}
    for module in QUERY_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "data_dir"] and rest_defaulted:
                found[name] = fn
    return found


def _refresh(spark: SparkSession, what: str, data_dir: str, store_root: str) -> None:
    store = Store(spark, store_root)

    def read(name: str) -> DataFrame:
        return read_input(spark, data_dir, name)

    if what == "daily-prices":
        jobs.refresh_daily_prices(store, read("swaps"))
    elif what == "hourly-prices":
        jobs.refresh_hourly_prices(store, read("swaps"))
    elif what == "roll-up":
        jobs.roll_up_prices(store)
    elif what == "swaps":
        jobs.refresh_swap_flows(store, read("swaps"))
    elif what == "transfers":
        jobs.transfer_balance_run(store, read("transfers"), read("token_decimals"), read("token_prices"))
    elif what == "lookbacks":
        jobs.refresh_lookbacks(store)
    else:
        raise SystemExit(f"unknown refresh job {what!r}")


REFRESH_JOBS = ("daily-prices", "hourly-prices", "roll-up", "swaps", "transfers", "lookbacks")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tokenledger")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one query and write its result as Parquet")
    q.add_argument("name")
    q.add_argument("--data", required=True, help="folder holding the input tables")
    q.add_argument("--out", required=True, help="where to write the result")
    r = sub.add_parser("refresh", help="run one refresh job against a store")
    r.add_argument("job", choices=REFRESH_JOBS)
    r.add_argument("--data", required=True)
    r.add_argument("--store", required=True)
    sub.add_parser("list", help="list the queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(available_queries())))
        return 0
    spark = ensure_session_settings(SparkSession.builder.appName("tokenledger").getOrCreate())
    if args.command == "query":
        queries = available_queries()
        if args.name not in queries:
            raise SystemExit(f"unknown query {args.name!r}; see 'python -m tokenledger list'")
        queries[args.name](spark, args.data).write.mode("overwrite").parquet(args.out)
    else:
        _refresh(spark, args.job, args.data, args.store)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Ingest raw swap, transfer and lookup files into clean tables.

Rows are read with an explicit schema.  Rows that break a rule go to a
quarantine table with the reason; repeated deliveries of one event are kept
once; clean event tables are partitioned by UTC day.  Event loads add to what
earlier loads stored, and a load stopped half-way and run again gives the same
tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenledger import schemas
from tokenledger.functions import is_raw_amount, utc_day
from tokenledger.operators.events import SWAP_KEY, TRANSFER_KEY
from tokenledger.sources.runs import Output, on_days_of, run_snapshot
from tokenledger.sources.store import Store
from tokenledger.sources.tables import read_table


def _first_reason(rules: list[tuple[Column, str]]) -> Column:
    """The first rule that a row breaks, or NULL for a clean row."""
    reason = F.lit(None).cast("string")
    for broken, text in reversed(rules):
        reason = F.when(F.coalesce(broken, F.lit(False)), F.lit(text)).otherwise(reason)
    return reason


def swap_rejection(df: DataFrame) -> Column:
    """Why a swap row is rejected: a missing key, a negative in amount or a positive out amount."""
    return _first_reason(
        [
            (F.col("ts").isNull(), "ts is NULL"),
            (F.col("logindex").isNull(), "logindex is NULL"),
            (F.col("pair_id").isNull(), "pair_id is NULL"),
            ((F.col("token0_inbalance") < 0) | (F.col("token1_inbalance") < 0), "negative inbalance"),
            ((F.col("token0_outbalance") > 0) | (F.col("token1_outbalance") > 0), "positive outbalance"),
        ]
    )


def transfer_rejection(df: DataFrame) -> Column:
    """Why a transfer row is rejected: a missing key or a value that is not 1 to 78 digits."""
    return _first_reason(
        [
            (F.col("ts").isNull(), "ts is NULL"),
            (F.col("address").isNull(), "address is NULL"),
            (F.col("tx_hash").isNull(), "tx_hash is NULL"),
            (F.col("log_index").isNull(), "log_index is NULL"),
            (F.col("value").isNull(), "value is NULL"),
            (~is_raw_amount("value"), "value is not 1 to 78 digits"),
        ]
    )


def split_rejected(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def _load_events(
    store: Store, raw: DataFrame, name: str, reason: Column, key: list[str]
) -> DataFrame:
    accepted, rejected = split_rejected(raw, reason)
    clean = accepted.withColumn("day", utc_day("ts"))

    def events(_: dict) -> DataFrame:
        # Copies share every column, so the distinct rows are one row per event.
        stored = on_days_of(store.read(name, clean.schema), clean)
        # They also share the day, so that each task can hold a range of days.
        dealt = clean.unionByName(stored).repartitionByRange("day", *key)
        return dealt.select(*key, *[c for c in clean.columns if c not in key]).distinct()

    def quarantine(_: dict) -> DataFrame:
        return rejected.unionByName(store.read(f"quarantine_{name}", rejected.schema)).distinct()

    outputs = [
        Output(name, clean.schema, events, name, ("day",), gathered=True),
        Output(f"quarantine_{name}", rejected.schema, quarantine, f"quarantine_{name}"),
    ]
    run_snapshot(store, f"load_{name}", outputs)
    return store.read(name, clean.schema)


def load_swaps(spark: SparkSession, source: str, store: Store) -> DataFrame:
    """Load raw swap files at ``source`` into the store's day-partitioned ``swaps`` table.

    Returns all stored rows: the sixteen swap columns unchanged plus ``day``.
    """
    raw = read_table(spark, source, schemas.SWAPS)
    return _load_events(store, raw, "swaps", swap_rejection(raw), SWAP_KEY)


def load_transfers(spark: SparkSession, source: str, store: Store) -> DataFrame:
    """Load raw transfer logs at ``source`` into the store's day-partitioned ``transfers`` table.

    Returns all stored rows: the seven transfer columns unchanged plus ``day``.
    """
    raw = read_table(spark, source, schemas.TRANSFERS)
    return _load_events(store, raw, "transfers", transfer_rejection(raw), TRANSFER_KEY)


LOOKUP_TABLES = ("pairs", "token_decimals", "token_prices", "weth_history")


def load_lookup_tables(spark: SparkSession, sources: dict[str, str], store: Store) -> DataFrame:
    """Load the lookup tables, dropping rows that repeat another row exactly.

    Returns one row per table: ``table_name``, ``rows_read`` and ``rows_written``.
    """
    counts = []
    for name in LOOKUP_TABLES:
        raw = read_table(spark, sources[name], schemas.INPUTS[name])
        store.write(raw.distinct(), store.path(name))
        written = spark.read.parquet(store.path(name))
        counts.append(raw.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_read")).crossJoin(
            written.agg(F.count(F.lit(1)).alias("rows_written"))
        ))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


# SQL stating the accepted rows and the lookup load counts, used by the tests.

LOAD_TRANSFERS_SQL = """
SELECT DISTINCT ts, from_addr, to_addr, address, value, tx_hash, log_index,
       CAST(make_timestamp(ts * 1000000) AS DATE) AS day
FROM transfers
WHERE ts IS NOT NULL AND address IS NOT NULL AND tx_hash IS NOT NULL AND log_index IS NOT NULL
  AND regexp_full_match(value, '[0-9]{1,78}')"""

LOAD_SWAPS_SQL = """
SELECT DISTINCT *, CAST(make_timestamp(ts * 1000000) AS DATE) AS day
FROM swaps
WHERE ts IS NOT NULL AND logindex IS NOT NULL AND pair_id IS NOT NULL
  AND NOT coalesce(token0_inbalance < 0 OR token1_inbalance < 0, false)
  AND NOT coalesce(token0_outbalance > 0 OR token1_outbalance > 0, false)"""

LOAD_LOOKUP_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS rows_written"
    for name in ("pairs", "token_decimals", "token_prices", "weth_history")
)

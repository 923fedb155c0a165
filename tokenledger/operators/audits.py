"""Data quality audits of the lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each lookup table with its key columns and the value column its joins use.
LOOKUP_KEYS: dict[str, tuple[tuple[str, ...], str]] = {
    "pairs": (("pair_id",), "price_usd"),
    "token_decimals": (("token_id", "chain_id"), "token_decimals"),
    "token_prices": (("token_id",), "price_usd_t"),
    "weth_history": (("ts",), "weth_price_usd"),
}


def key_violations(table: DataFrame, table_name: str, keys: Sequence[str], value: str) -> DataFrame:
    """Keys of ``table`` that occur more than once or carry a NULL ``value``.

    ``key_value`` joins the key columns as text with ``|``.
    """
    grouped = table.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"), F.bool_or(F.col(value).isNull()).alias("null_value")
    )
    return grouped.where((F.col("copies") > 1) | F.col("null_value")).select(
        F.lit(table_name).alias("table_name"),
        F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
        "copies",
        "null_value",
    )


def lookup_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Union of ``key_violations`` over the lookup tables given by name."""
    parts = [key_violations(tables[name], name, *LOOKUP_KEYS[name]) for name in LOOKUP_KEYS if name in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

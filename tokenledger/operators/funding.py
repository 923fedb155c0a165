"""Where the first tokens of each wallet came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenledger.functions import is_raw_amount
from tokenledger.session import new_scratch_folder


def first_fundings(transfers: DataFrame) -> DataFrame:
    """``account, funder, at``: the earliest transfer of a positive amount that each account received from another.

    ``at`` orders transfers by time, log index and transaction hash.
    """
    paid = is_raw_amount("value") & F.col("value").rlike("[1-9]") & (F.col("from_addr") != F.col("to_addr"))
    at = F.struct("ts", "log_index", "tx_hash")
    first = transfers.where(paid).groupBy(F.col("to_addr").alias("account")).agg(F.min(F.struct(at.alias("at"), "from_addr")).alias("first"))
    return first.select("account", F.col("first.from_addr").alias("funder"), F.col("first.at").alias("at"))


def _stored(df: DataFrame) -> DataFrame:
    path = f"{new_scratch_folder(df.sparkSession, 'funding')}/links"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def funding_origins(transfers: DataFrame) -> DataFrame:
    """One row per funded account: ``account, funder, funded_ts, origin, steps``.

    The trail leads from funder to funder as long as each was funded earlier than the account it paid, and ends at
    ``origin`` after ``steps`` transfers.  Every round links an account to where its present end has got to, which
    doubles the distance covered, so a trail of a million steps takes twenty rounds.  Each round is a stored table.
    """
    first = first_fundings(transfers)
    earlier = first.select(F.col("account").alias("funder"), F.col("at").alias("funder_at"))
    links = _stored(
        first.join(earlier, "funder", "left").select(
            "account", "funder", F.col("at.ts").alias("funded_ts"), F.col("funder").alias("origin"), F.lit(1).alias("steps"),
            F.coalesce(F.col("funder_at") < F.col("at"), F.lit(False)).alias("goes_on"),
        )
    )
    while not links.where("goes_on").isEmpty():
        further = links.select(F.col("account").alias("origin"), F.struct("origin", "steps", "goes_on").alias("next"))
        moved = links.where("goes_on").join(further, "origin").select(
            "account", "funder", "funded_ts", "next.origin", (F.col("steps") + F.col("next.steps")).alias("steps"), "next.goes_on"
        )
        links = _stored(links.where("not goes_on").unionByName(moved))
    return links.drop("goes_on")

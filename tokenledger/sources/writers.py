"""Writing query results as catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_table(df: DataFrame, target: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> None:
    """Store a query result as a new catalog table; fails if the table exists."""
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(target)


def align_to(df: DataFrame, schema_of: DataFrame) -> DataFrame:
    """``df`` with the columns of another table, in its order; columns it lacks become NULL."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema_of.schema.fields
        ]
    )


def append_rows(df: DataFrame, target: str) -> None:
    """Append rows to a catalog table, matching columns by name (missing ones are NULL)."""
    spark = df.sparkSession
    align_to(df, spark.table(target)).write.insertInto(target)


def clear_table(spark: SparkSession, target: str, drop: bool = False) -> None:
    """Empty a catalog table, or drop it if it exists."""
    if drop:
        spark.sql(f"DROP TABLE IF EXISTS {target}")
    else:
        spark.sql(f"TRUNCATE TABLE {target}")


def refill_table(df: DataFrame, target: str) -> None:
    """Replace all rows of a catalog table but keep its columns and their types; ``df`` must not read it."""
    clear_table(df.sparkSession, target)
    append_rows(df, target)

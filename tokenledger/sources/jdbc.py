"""Reading source tables from, and writing results to, a SQL warehouse over JDBC.

The caller supplies the URL and credentials (for example from a secret
store); nothing is hard-coded here.  Large tables are read in parallel by
splitting a numeric column into ranges, so no single task pulls the whole
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
    **options: str,
) -> DataFrame:
    """Read ``table`` (or a ``(SELECT ...) alias`` subquery) from a JDBC source.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel; filters and column pruning are pushed into them.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    batch_size: int = 10000,
    num_partitions: int | None = None,
    **options: str,
) -> None:
    """Write ``df`` to ``table`` over JDBC; ``num_partitions`` caps concurrent connections."""
    if num_partitions is not None:
        df = df.coalesce(num_partitions)
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size)).mode(mode)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()

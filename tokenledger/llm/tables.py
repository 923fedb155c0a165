"""Reading corpus tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a lookup that are sent to every executor at most; larger lookups are joined by a shuffle.
BROADCAST_ROWS = 200_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names a folder that all executors share.  A local session without
    one gets a folder of its own.
    """
    context = spark.sparkContext
    folder = context._jsc.sc().getCheckpointDir()
    if not folder.isDefined():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if named is None and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="checkpoints-"))
        folder = context._jsc.sc().getCheckpointDir()
    return folder.get()


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it where a lost executor costs nothing that was kept."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The same as a Parquet table in the shared folder: smaller than ``keep``, and read by column."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(lookup: DataFrame) -> DataFrame:
    """``lookup``, marked for broadcast if it has few rows; give it short rows that are cheap to count."""
    return F.broadcast(lookup) if lookup.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else lookup

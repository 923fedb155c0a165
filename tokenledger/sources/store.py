"""A folder of Parquet tables that incremental jobs read and republish.

Plain Parquet has no ``MERGE``, and overwriting a path that the same query reads destroys it, so
new content is staged in full before it replaces a table (see ``tokenledger.sources.runs``).
Day-partitioned tables use dynamic partition overwrite, so untouched days stay.

Cursor and run logs are append-only, so a crash never loses a cursor; the current cursor of a job is
its largest logged ``ts`` and never moves back.  The store assumes that jobs on the same table do not
run at the same time, and does not isolate readers while a target is being republished.  Staging of
a stopped run stays under ``_staging`` and can be deleted by hand once the next run has ended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokenledger.session import ensure_session_settings

CURSOR_LOG = T.StructType(
    [T.StructField("job", T.StringType()), T.StructField("ts", T.LongType())]
)
RUN_LOG = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("hi", T.LongType()),
        T.StructField("run", T.StringType()),
        T.StructField("outputs", T.StringType()),
        T.StructField("cursors", T.StringType()),  # further cursors that the run moves, as JSON
    ]
)
ENDED_LOG = T.StructType([T.StructField("run", T.StringType())])


class Store:
    """Derived tables under one root folder (local path or any Hadoop file system URI)."""

    def __init__(self, spark: SparkSession, root: str, snapshot_buckets: int | None = None):
        """``snapshot_buckets``: if set, snapshots merged by key (balances) are kept as catalog
        tables bucketed by that key, so a merge shuffles only its delta, not the snapshot."""
        self.spark = ensure_session_settings(spark)
        self.snapshot_buckets = snapshot_buckets
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm_path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- paths -----------------------------------------------------------------

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _fs(self, path: str):
        p = self._jvm_path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def has_table(self, table: str) -> bool:
        # Published tables exist only once written in full from staging; a
        # partitioned publish writes no root _SUCCESS marker.
        return self.exists(self.path(table))

    def remove_own(self, path: str) -> None:
        """Delete a folder this process created in the current run (staging only)."""
        fs, p = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    # -- tables ----------------------------------------------------------------

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The stored table, or an empty table of ``schema`` before its first publish."""
        if not self.has_table(table):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path(table))
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def write(
        self, df: DataFrame, path: str, partition_by: Sequence[str] = (), dynamic: bool = False, gathered: bool = False
    ) -> None:
        """``gathered``: the tasks that write hold few partitions each already, so that no shuffle is needed."""
        if partition_by and not gathered:
            # Gather each partition's rows into few tasks so that a day folder
            # gets few files; adaptive execution still splits a very large day.
            df = df.hint("rebalance", *partition_by)
        # Addresses are hexadecimal text, which takes half the space this way.
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
            if dynamic:
                writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path)

    def publish(
        self,
        staged: str,
        table: str,
        schema: T.StructType,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        gathered: bool = False,
    ) -> None:
        """Overwrite ``table`` from a staging folder (only the staged partitions if partitioned)."""
        df = self.spark.read.schema(schema).parquet(staged)
        df = df.select(*[f.name for f in schema.fields])
        if bucket_by and self.snapshot_buckets:
            (
                df.write.bucketBy(self.snapshot_buckets, *bucket_by)
                .sortBy(*bucket_by)
                .mode("overwrite")
                .option("path", self.path(table))
                .saveAsTable(self.catalog_name(table))
            )
            return
        self.write(df, self.path(table), partition_by, dynamic=bool(partition_by), gathered=gathered)

    def catalog_name(self, table: str) -> str:
        """Name of the session catalog table over ``table`` when snapshots are bucketed."""
        import hashlib

        return "tokenledger_" + hashlib.sha1(self.path(table).encode()).hexdigest()[:16]

    def read_keyed(self, table: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
        """The stored snapshot for a merge on ``keys``: bucketed by them when the store buckets snapshots."""
        if not self.snapshot_buckets or not self.has_table(table):
            return self.read(table, schema)
        name = self.catalog_name(table)
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(
                f"CREATE TABLE {name} ({columns}) USING parquet "
                f"CLUSTERED BY ({', '.join(keys)}) SORTED BY ({', '.join(keys)}) "
                f"INTO {self.snapshot_buckets} BUCKETS LOCATION '{self.path(table)}'"
            )
        return self.spark.table(name).select(*[f.name for f in schema.fields])

    def replace(self, table: str, df: DataFrame, schema: T.StructType) -> None:
        """Overwrite a whole unpartitioned table with rows that do not read it."""
        self.write(df.select(*[f.name for f in schema.fields]), self.path(table))

    # -- cursors and runs --------------------------------------------------------

    def _log(self, name: str, schema: T.StructType) -> DataFrame:
        if not self.has_table(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _append(self, name: str, row: tuple, schema: T.StructType) -> None:
        self.spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(self.path(name))

    def cursor(self, job: str) -> int | None:
        """The job's cursor: the newest event time it has fully processed (None if never run)."""
        row = self._log("cursors", CURSOR_LOG).where(F.col("job") == job).agg(F.max("ts")).first()
        return None if row is None else row[0]

    def cursors(self) -> DataFrame:
        """One row per job: job, ts."""
        return self._log("cursors", CURSOR_LOG).groupBy("job").agg(F.max("ts").alias("ts"))

    def set_cursor(self, job: str, ts: int) -> None:
        self._append("cursors", (job, int(ts)), CURSOR_LOG)

    def unfinished_runs(self) -> list:
        """Runs that were logged and not ended, oldest first."""
        ended = self._log("ended_runs", ENDED_LOG)
        return self._log("started_runs", RUN_LOG).join(ended, "run", "left_anti").orderBy("hi").collect()

    def start_run(self, job: str, hi: int, run: str, outputs: str, cursors: str | None = None) -> None:
        self._append("started_runs", (job, int(hi), run, outputs, cursors), RUN_LOG)

    def end_run(self, run: str) -> None:
        self._append("ended_runs", (run,), ENDED_LOG)

    def staging(self, run: str, table: str) -> str:
        return f"{self.root}/_staging/{run}/{table}"

    def staged(self, path: str) -> bool:
        return self.exists(f"{path}/_SUCCESS")

"""Session settings every query relies on.

Days and hours are UTC.  Day and hour buckets are computed from epoch seconds
without the session zone, but timestamps are displayed and compared as text in
the session zone, so every entry point pins it to UTC.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def ensure_session_settings(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC and keep adaptive execution on."""
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str = "local[*]",
    app_name: str = "tokenledger",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured the way the library expects (used by tests and tools)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**UTC_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return ensure_session_settings(spark)


def checkpoint_root(spark: SparkSession, create_if_unset: bool = False) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or need a scratch store put it under this folder, so
    it survives the loss of an executor.  When nothing is set (a local test
    session), a fresh folder is made and registered only if asked to.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not create_if_unset:
            raise RuntimeError("spark.checkpoint.dir is not set for this session")
        root = tempfile.mkdtemp(prefix="tokenledger-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    root = checkpoint_root(spark, create_if_unset=True)
    if root.startswith("file:"):
        root = root[len("file:"):]
    if "://" in root:
        import uuid

        return f"{root}/{label}-{uuid.uuid4().hex}"
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{label}-", dir=root)

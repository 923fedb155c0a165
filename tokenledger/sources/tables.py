"""Typed reads of the input tables.

Inputs are read with an explicit schema, never inferred, so a changed file
fails loudly instead of changing types downstream.  Time is epoch seconds held
as ``bigint`` so that cursor bounds given as literals reach the Parquet scan as
pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tokenledger import schemas
from tokenledger.session import ensure_session_settings


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Scan ``path`` with ``schema`` and cast every column to its declared type."""
    df = spark.read.schema(schema).format(fmt).load(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def input_path(data_dir: str, name: str) -> str:
    """Location of input table ``name`` in a folder of Parquet inputs."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` (one of ``schemas.INPUTS``) from ``data_dir``."""
    ensure_session_settings(spark)
    return read_table(spark, input_path(data_dir, name), schemas.INPUTS[name])

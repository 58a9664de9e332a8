"""Typed Parquet tables.

The scan is lazy: column pruning and filter pushdown reach the Parquet reader
because analyses only ever ``select``/``where`` on the returned DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

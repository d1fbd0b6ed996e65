"""Source tables stored at ``<folder>/<name>.parquet``, as a single file or a folder of part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def get_source_path(folder: str, name: str) -> str:
    """Return the path of the source table ``name``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a full source table, relying on Spark to prune data that a query does not use."""
    return spark.read.parquet(get_source_path(folder, name))

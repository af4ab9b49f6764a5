"""Read the landed input tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_source(spark: SparkSession, name: str) -> DataFrame:
    """Resolve a logical source name registered in the session catalog."""
    return spark.table(name)

"""Appends that may add columns to an existing table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tables import read_table_at


class SchemaEvolutionError(ValueError):
    """An append would change a table whose policy forbids it."""


def table_schema(spark: SparkSession, path: str) -> StructType | None:
    """The schema of the Parquet table at ``path``, or None when it holds no data files."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err) or "Unable to infer schema" in str(err):
            return None
        raise


def evolved_schema(current: StructType, incoming: StructType, policy: str) -> StructType:
    """The table schema after appending ``incoming``: current columns in order, then new ones.

    ``policy='add'`` allows new columns; ``'fail'`` refuses them.  A changed
    type is always refused.
    """
    have = {f.name: f for f in current.fields}
    for f in incoming.fields:
        if f.name in have and have[f.name].dataType != f.dataType:
            raise SchemaEvolutionError(f"column {f.name} changes type "
                                       f"{have[f.name].dataType.simpleString()} -> {f.dataType.simpleString()}")
    new = [f for f in incoming.fields if f.name not in have]
    if new and policy != "add":
        raise SchemaEvolutionError("new columns not allowed: " + ", ".join(f.name for f in new))
    return StructType(list(current.fields) + new)


def append_with_evolution(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str],
                          policy: str = "fail") -> DataFrame:
    """Append ``df`` to the table at ``path`` and return the table read back.

    The schema check runs before anything is written, so a refused append
    leaves the table unchanged.  Earlier rows read null in added columns.
    """
    current = table_schema(spark, path) or df.schema
    schema = evolved_schema(current, df.schema, policy)
    data_cols = [f.name for f in schema.fields]
    out = df.select(*[(F.col(c) if c in df.columns else F.lit(None).cast(schema[c].dataType)).alias(c)
                      for c in data_cols])
    out.repartition(*partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    return read_table_at(spark, path, schema)

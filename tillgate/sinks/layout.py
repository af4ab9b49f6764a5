"""Table layout maintenance: rewriting recent partitions in cluster order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .tables import append_partitions, read_table_at


def files_sorted(table: DataFrame, key: str) -> DataFrame:
    """Per file: whether ``key`` never decreases in the file's stored order."""
    t = table.select(F.input_file_name().alias("_file"), F.col(key).alias("_k"),
                     F.monotonically_increasing_id().alias("_pos"))
    prev = F.lag("_k").over(Window.partitionBy("_file").orderBy("_pos"))
    return (t.withColumn("_ok", prev.isNull() | (prev <= F.col("_k")))
            .groupBy("_file").agg(F.bool_and("_ok").alias("sorted")))


def recluster_partitions(spark: SparkSession, path: str, schema: StructType, days: int,
                         partition_by: Sequence[str], sort_by: Sequence[str], staging: str,
                         day_col: str = "dt") -> DataFrame:
    """Rewrite the last ``days`` day partitions of ``path`` sorted by ``sort_by``.

    The partitions are first written to ``staging`` and checked to hold the
    same multiset of rows; only then are they swapped into the table by a
    dynamic partition overwrite, which leaves every other partition as it was.
    Returns rows before and after and whether each rewritten day is sorted.
    """
    table = read_table_at(spark, path, schema)
    recent = [r[0] for r in table.select(day_col).distinct().orderBy(F.col(day_col).desc()).limit(days).collect()]
    part = table.where(F.col(day_col).isin(recent))
    before = part.groupBy(day_col).agg(F.count(F.lit(1)).alias("rows_before")).collect()
    append_partitions(part, staging, partition_by, sort_by=sort_by, clustered=True)
    staged = read_table_at(spark, staging, schema)
    if not (staged.exceptAll(part).isEmpty() and part.exceptAll(staged).isEmpty()):
        raise RuntimeError("staged partitions differ from the originals; table left unchanged")
    append_partitions(staged, path, partition_by, sort_by=sort_by, clustered=True)
    after = read_table_at(spark, path, schema).where(F.col(day_col).isin(recent))
    counts = after.groupBy(day_col).agg(F.count(F.lit(1)).alias("rows_after"))
    sorted_ = (files_sorted(after.withColumn("_d", F.col(day_col)), sort_by[0])
               .join(after.select(F.input_file_name().alias("_file"), F.col(day_col)).distinct(), "_file")
               .groupBy(day_col).agg(F.bool_and("sorted").alias("sorted")))
    before_df = spark.createDataFrame(before, f"{day_col} date, rows_before bigint")
    return (before_df.join(counts, day_col, "left").join(sorted_, day_col, "left")
            .select(day_col, "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
                    F.coalesce("sorted", F.lit(True)).alias("sorted")))

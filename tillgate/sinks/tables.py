"""Partitioned table writes on plain Parquet folders.

Loads append by replacing whole ``(dt, load_id)`` partitions with dynamic
partition overwrite, so loading the same batch again replaces it instead of
doubling it, and partitions of other loads are never touched.  Feeds with very
many small batches keep those of a day in one partition; ``merge_batches``
replaces them there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import stored


class LoadCheckError(RuntimeError):
    """A load wrote no rows for a batch it should have filled."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def ensure_table(spark: SparkSession, path: str, schema: StructType,
                 partition_by: Sequence[str] = ()) -> bool:
    """Create an empty table at ``path`` when absent; True when it was created."""
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return True


def read_table_at(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table folder with an explicit schema, partition columns included.

    An explicit schema keeps partition values such as ``hr=03`` or an all-digit
    load id as text.
    """
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def append_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                      sort_by: Sequence[str] = (), clustered: bool = False, count_nulls: Sequence[str] = (),
                      mode: str = "overwrite") -> dict[str, int]:
    """Write ``df`` into ``path``, replacing only the partitions it holds, or adding to them with the mode ``append``.

    Rows are rebalanced on the partition columns, so a partition value is
    written by one task (one file) unless it is large, in which case
    adaptive execution splits it over several tasks and files.  With
    ``clustered`` the files of one partition hold separate ranges of
    ``sort_by``, so that a filter on it skips files.

    With ``count_nulls`` the rows (``*``) and the nulls of these columns are
    counted on their way into the files and returned, so that checking a load
    needs no scan of the table.
    """
    out = df.repartitionByRange(*partition_by, *sort_by) if clustered else df.hint("rebalance", *partition_by)
    seen = Observation() if count_nulls else None
    if seen is not None:
        # After the shuffle, as tasks before it may run again when an executor is lost.
        out = out.observe(seen, F.count(F.lit(1)).alias("*"), *(F.count_if(F.col(c).isNull()).alias(c) for c in count_nulls))
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    (out.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by).parquet(path))
    return seen.get if seen is not None else {}


def clear_loads(table: DataFrame, path: str, loads: DataFrame) -> None:
    """Empty the ``(dt, load_id)`` partitions of loads that were loaded again and now have no rows."""
    stale = table.join(loads.select("load_id").distinct(), "load_id", "left_semi").select("dt", "load_id").distinct()
    for r in stale.toLocalIterator():
        (table.sparkSession.createDataFrame([], table.drop("dt", "load_id").schema)
         .write.mode("overwrite").parquet(f"{path}/dt={r.dt}/load_id={r.load_id}"))


def merge_batches(rows: DataFrame, table: DataFrame | None, batches: DataFrame, path: str, partition_by: Sequence[str],
                  key: str = "load_id", write: Callable[..., object] = append_partitions) -> None:
    """Add ``rows`` to the ``table`` at ``path`` (None: not there yet), in place of its earlier rows of ``batches``.

    Many batches share a partition, so the number of files does not grow with
    that of batches.  A partition that holds none of ``batches`` just gets more
    files.  The others are written anew, and their rows are stored aside first.
    """
    parts, again = list(partition_by), batches.select(key).distinct()
    held = [] if table is None else table.join(again, key, "left_semi").select(*parts).distinct().collect()
    if held:
        places = F.broadcast(table.sparkSession.createDataFrame(held, table.select(*parts).schema))
        others = table.join(places, parts, "left_semi").join(again, key, "left_anti")
        anew = stored(others.select(table.columns).unionByName(rows.join(places, parts, "left_semi")), "merged-batches")
        write(anew, path, parts)
        for p in places.join(anew, parts, "left_anti").collect():
            write(anew.drop(*parts).limit(0), "/".join([path, *(f"{k}={p[k]}" for k in parts)]), [])
        rows = rows.join(places, parts, "left_anti")
    write(rows, path, parts, mode="append")


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
    """Replace the whole table at ``path`` with ``df``.

    With ``sort_by`` the files of a partition hold separate, ordered ranges of these columns.
    """
    if sort_by:
        df = df.repartitionByRange(*partition_by, *sort_by).sortWithinPartitions(*partition_by, *sort_by)
    elif partition_by:
        df = df.hint("rebalance", *partition_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by).parquet(path))


def rows_per_load(table: DataFrame, loads: DataFrame) -> DataFrame:
    """Rows written per expected ``load_id`` (0 for a load that wrote none)."""
    counts = table.groupBy("load_id").agg(F.count(F.lit(1)).alias("rows"))
    return (loads.select("load_id").distinct()
            .join(counts, "load_id", "left")
            .select("load_id", F.coalesce("rows", F.lit(0)).alias("rows")))


def assert_loaded(table: DataFrame, loads: DataFrame) -> None:
    """Fail when any of the expected loads has no rows in the table."""
    empty = rows_per_load(table, loads).where("rows = 0").limit(20).collect()
    if empty:
        raise LoadCheckError("loads with no rows: " + ", ".join(r.load_id for r in empty))


def partition_row_count(spark: SparkSession, path: str, schema: StructType, day, day_col: str = "dt") -> int:
    """Rows of one day partition; a table that does not exist counts as empty."""
    if not path_exists(spark, path):
        return 0
    return read_table_at(spark, path, schema).where(F.col(day_col) == F.to_date(F.lit(str(day)))).count()


def require_rows(df: DataFrame, what: str = "batch") -> None:
    """Fail when ``df`` is empty, before anything is written."""
    if df.isEmpty():
        raise ValueError(f"empty {what}: nothing to load")

"""NDJSON and header-CSV exports that read back losslessly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

# ISO-8601 UTC with microseconds, so times round-trip exactly.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# CSV marker for a missing value; an empty string is written as "" instead.
CSV_NULL = "\\N"


def _decimals_as_text(df: DataFrame) -> DataFrame:
    return df.select(*[
        (F.col(f.name).cast("string") if isinstance(f.dataType, DecimalType) else F.col(f.name)).alias(f.name)
        for f in df.schema.fields])


def write_ndjson_export(df: DataFrame, path: str) -> None:
    """One JSON object per line, nulls written explicitly, decimals as strings, ISO UTC times."""
    (_decimals_as_text(df).write.mode("overwrite")
        .option("ignoreNullFields", "false").option("timestampFormat", ISO_MICROS)
        .json(path))


def land_ndjson(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite") -> None:
    """NDJSON as in :func:`write_ndjson_export`, in one folder per partition; other folders stay."""
    (_decimals_as_text(df).hint("rebalance", *partition_by).write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false").option("timestampFormat", ISO_MICROS)
        .partitionBy(*partition_by).json(path))


def read_ndjson_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an NDJSON export back with a contract schema (decimals read from text)."""
    text = StructType([StructField(f.name, StringType() if isinstance(f.dataType, DecimalType) else f.dataType)
                       for f in schema.fields])
    raw = spark.read.schema(text).option("timestampFormat", ISO_MICROS).option("mode", "FAILFAST").json(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def exports_that_differ(rows: DataFrame, exports: Mapping[str, DataFrame]) -> list[str]:
    """Names of the ``exports`` that do not hold exactly ``rows``, each as often as there.

    Rows are compared by a hash of 128 bits, so that only hashes are shuffled, and once for all exports.
    """
    values = [x for c in rows.columns for x in (F.col(c), F.col(c).isNull())]  # a null alone would not change the hash
    digests = [df.select(F.lit(name).alias("name"), *(F.xxhash64(F.lit(seed), *values).alias(f"hash_{seed}") for seed in (1, 2)))
               for name, df in {"": rows, **exports}.items()]
    counts = reduce(DataFrame.unionByName, digests).groupBy("hash_1", "hash_2").agg(
        F.count_if(F.col("name") == "").alias("_n"), *(F.count_if(F.col("name") == name).alias(name) for name in exports))
    wrong = counts.agg(*(F.count_if(F.col(name) != F.col("_n")).alias(name) for name in exports)).first()
    return [name for name in exports if wrong[name]]


def write_csv_export(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Header CSV with columns in ``columns`` order.

    Fields holding commas, quotes or newlines are quoted, quotes are doubled,
    and surrounding white space is kept.
    """
    (df.select(*columns).write.mode("overwrite")
        .option("header", "true").option("escape", '"').option("nullValue", CSV_NULL)
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", ISO_MICROS)
        .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a header CSV export back with a contract schema."""
    return (spark.read.schema(schema).option("header", "true").option("escape", '"')
            .option("multiLine", "true").option("nullValue", CSV_NULL)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("timestampFormat", ISO_MICROS).option("mode", "FAILFAST")
            .csv(path))

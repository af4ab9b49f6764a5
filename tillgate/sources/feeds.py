"""Readers for landed CSV drops, lookup seeds and NDJSON batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..contracts import RawTable
from ..operators.quality import conform

# Field texts a pandas CSV reader turns into a missing value by default.
PANDAS_NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

_CSV = {"header": "true", "multiLine": "true", "escape": '"', "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_feed(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV drop as text columns, with the usual missing-value tokens as null.

    Quoted fields may hold commas and newlines; the header names the columns.
    """
    raw = spark.read.options(**_CSV).option("inferSchema", "false").csv(path)
    return raw.select(*[F.when(~F.col(c).isin(*PANDAS_NA_TOKENS), F.col(c)).alias(c) for c in raw.columns])


def load_seed(spark: SparkSession, path: str, schema: StructType, columns: Sequence[str] | None = None) -> DataFrame:
    """A lookup or master CSV with a typed schema; a missing or empty seed is an error."""
    from ..sinks.tables import path_exists
    if not path_exists(spark, path):
        raise FileNotFoundError(f"seed not found: {path}")
    df = spark.read.options(**_CSV).option("mode", "FAILFAST").schema(schema).csv(path)
    if df.isEmpty():
        raise ValueError(f"seed is empty: {path}")
    return df.select(*(columns or schema.names))


def load_ndjson(spark: SparkSession, path: str, table: RawTable, max_bad: int = 0) -> DataFrame:
    """An NDJSON batch mapped to a contract by field name; unknown fields are dropped.

    Fields are read as text and conformed to the contract types, so a value
    that does not convert counts as a bad record.
    """
    text = StructType([StructField(n, StringType()) for n in table.columns])
    raw = spark.read.schema(text).option("mode", "FAILFAST").json(path)
    return conform(raw, table.schema(), max_bad=max_bad)


def load_csv(spark: SparkSession, path: str, table: RawTable, max_bad: int = 0) -> DataFrame:
    """A header CSV batch mapped to a contract by position; extra trailing values are dropped.

    A short row leaves its last contract column null and is counted as bad
    through that column's check, as is any value that does not convert.
    """
    text = StructType([StructField(n, StringType()) for n in table.columns])
    raw = spark.read.options(**_CSV).schema(text).csv(path)
    last = table.columns[-1]
    short = F.col(last).isNull()
    bad_rows = raw.where(short).limit(max_bad + 1).count()
    if bad_rows > max_bad:
        raise ValueError(f"{bad_rows} or more short rows in {path}")
    return conform(raw, table.schema(), max_bad=max_bad)

"""Persons erased from a table stay erased when a load is repeated.

``<target>_erased`` beside a table lists who was erased from it, by a digest of
the id, so the list itself names nobody.  Every load of the table reads it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_text
from .tables import path_exists

#: What stands in place of an erased value.
ERASED = "erased"


def erased_values(rows: DataFrame, hit: Column, columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``columns`` replaced where ``hit`` is true."""
    return rows.withColumns({c: F.when(hit, F.lit(ERASED)).otherwise(F.col(c)) for c in columns})


def remember_erased(spark: SparkSession, target: str, ids: Sequence[str]) -> None:
    """Add persons to those that later loads of the table at ``target`` hide."""
    persons = spark.createDataFrame([(i,) for i in ids], "id string")
    persons.select(F.sha2(strip_text("id"), 256).alias("person")).write.mode("append").parquet(f"{target}_erased")


def hide_erased(rows: DataFrame, target: str, key: str, columns: Sequence[str]) -> DataFrame:
    """``rows`` on their way into the table at ``target``, with ``columns`` replaced where ``key`` names an erased person."""
    if not path_exists(rows.sparkSession, f"{target}_erased"):
        return rows
    persons = rows.sparkSession.read.schema("person string").parquet(f"{target}_erased").distinct()
    known = rows.join(persons, F.sha2(strip_text(key), 256) == persons["person"], "left")
    return erased_values(known, F.col("person").isNotNull(), columns).select(rows.columns)

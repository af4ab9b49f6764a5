"""Current-state tables fed with versions that may repeat or arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import path_exists

#: What makes a version of an order; rows equal in both are copies.
VERSION_KEY = ["order_id", "ingested_at"]


def merge_versions(spark: SparkSession, versions: DataFrame, path: str) -> DataFrame:
    """Merge order versions into the table at ``path`` and return the current row of every order.

    The newest version of an order is its current row; an older one that
    arrives late only adds to ``versions``, the number of distinct versions
    seen, and a repeated one changes nothing.  The table holds each version
    once: a merge appends those not seen before and rewrites nothing, so
    earlier results stay readable.
    """
    new = versions.dropDuplicates(VERSION_KEY)
    if path_exists(spark, path):
        known = spark.read.schema(new.schema).parquet(path)
        new = new.join(known.select(VERSION_KEY), VERSION_KEY, "left_anti").select(new.columns)
    new.write.mode("append").parquet(path)
    fields = [c for c in new.columns if c != "order_id"]
    newest = (spark.read.schema(new.schema).parquet(path).groupBy("order_id")
              .agg(F.max_by(F.struct(*fields), "ingested_at").alias("row"), F.count("*").alias("versions")))
    return newest.select("order_id", "row.*", "versions")

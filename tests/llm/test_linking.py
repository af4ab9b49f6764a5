"""Links within buckets of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillgate.llm import linking


def test_a_hot_bucket_is_shared_by_tasks(spark):
    def near(items: np.ndarray):
        return lambda i, others: np.abs(items[others] - items[i]) <= 1

    rows = spark.range(10_000).select(F.lit(7).cast("bigint").alias("bucket"), F.col("id").alias("node"), F.col("id").alias("item")).unionAll(
        spark.range(30_000, 30_004).select((F.col("id") % 2).alias("bucket"), F.col("id").alias("node"), (F.col("id") / 2).cast("bigint").alias("item")))
    # So few rows would be put into one task again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    links = linking.bucket_links(rows, near).select("a", "b", F.spark_partition_id().alias("task")).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    reached = {frozenset((r.a, r.b)) for r in links}
    assert {frozenset((i, i + 1)) for i in range(9_999)} <= reached and frozenset((30_000, 30_002)) in reached
    per_task = {t: sum(r.task == t for r in links) for t in {r.task for r in links}}
    assert sum(n > 500 for n in per_task.values()) >= 4

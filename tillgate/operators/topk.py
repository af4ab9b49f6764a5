"""Top-k rows per group, safe for groups far larger than one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    split_by: str | None = None, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered ``rank`` 1..k.

    With ``split_by``, each group is first cut into ``buckets`` hash slices and
    each slice keeps only its own top ``k``; the final ranking then sorts at
    most ``k x buckets`` rows per group.  The result is exact: every global
    top-k row is in the top k of its slice.  ``order`` must be a total order
    for a deterministic result.
    """
    if split_by is not None:
        slice_ = F.pmod(F.xxhash64(F.col(split_by)), F.lit(buckets))
        w1 = Window.partitionBy(*group, slice_).orderBy(*order)
        df = df.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)

"""Bounded-memory estimates over very large line volumes.

Distinct buyers per day use mergeable HLL sketches; heavy buyers use Spark's
frequent-items sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_text
from ..session import prepare
from ..sources.tables import read_table


def _buyers(lines: DataFrame) -> DataFrame:
    b = strip_text("customer_id")
    return lines.select(F.to_date("created_at").alias("day"), F.when(b != "", b).alias("buyer"))


def approx_distinct_buyers_daily(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct web-shop buyers per day from HLL sketches.

    With ``lg_k=14`` the relative standard error is under 1%, and small days
    stay in the sketch's exact list mode.  Per-day sketches are mergeable, so
    they could be stored and combined across loads.  Null buyers count for
    nothing, and a day that has no others shows 0.
    """
    prepare(spark)
    b = _buyers(read_table(spark, root, "order_lines"))
    return b.groupBy("day").agg(F.hll_sketch_estimate(F.hll_sketch_agg("buyer", lg_k)).alias("approx_buyers"))


#: Values that the frequent-items sketch tracks; it errs by less than 0.05% of the rows.
TRACKED = 20_000


def heavy_hitters(values: DataFrame, share: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Values of the column ``buyer`` that hold at least ``share`` of the rows, nulls aside, with estimated counts.

    No more than ``1 / share`` values can reach that share, so as many leading
    values are asked of the sketch; those whose estimate is at least
    ``share - error`` are kept.
    """
    known = values.where("buyer is not null")
    found = known.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(buyer, {int(1 / share) + 1}, {TRACKED})").alias("top"))
    return (found.select("n", F.inline("top").alias("buyer", "approx_lines"))
            .where(F.col("approx_lines") >= F.lit(share - error) * F.col("n")).select("buyer", "approx_lines"))


def approx_heavy_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Buyers holding at least one percent of all web-shop order lines."""
    prepare(spark)
    b = _buyers(read_table(spark, root, "order_lines")).select("buyer")
    return heavy_hitters(b).select(F.col("buyer").alias("buyer_id"), "approx_lines")

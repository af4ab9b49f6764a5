"""Order-line roll-up to order headers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The grouping of order lines into one order header.
ORDER_KEYS = ("order_id", "created_at", "processed_at", "currency", "customer_id", "is_b2b")


def rollup_order_lines(lines: DataFrame, keys: Sequence[str] = ORDER_KEYS,
                       batch: Sequence[str] = ()) -> DataFrame:
    """One row per order key with distinct products, summed quantity and amount.

    Lines with a null in any key are dropped, as a grouping that skips
    missing keys does; the keys group exactly as given.  ``batch`` columns
    (such as the drop file) are added to the grouping so that each batch rolls
    up on its own.  Partial aggregation runs before the shuffle.
    """
    group = [*batch, *keys]
    keep = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (lines.where(keep)
            .groupBy(*group)
            .agg(F.count_distinct("product_id").alias("product_count"),
                 F.sum("quantity").alias("total_quantity"),
                 F.sum("total_price").alias("total_price")))

"""Repeatable table-level sampling for the order and customer simulators.

Draws come from a seeded hash of the seed and a row key (the first 15 hex
digits of SHA-256 as a number), never from a random generator, so a sample
depends only on the seed and the input, not on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.buyers import buyer_pool as _pool
from ..session import prepare
from ..sources.tables import read_table


def seeded_hash(seed: int, *parts: Column) -> Column:
    """A non-negative 60-bit number from SHA-256 of ``seed:part:part...``."""
    text = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")


def dense_index(df: DataFrame, order: list[str]) -> DataFrame:
    """Number rows 0..n-1 in ``order`` without a single-task global window.

    Rows are range-partitioned and sorted; each partition's size is counted,
    the running offsets (one number per partition) are added back.
    """
    s = df.repartitionByRange(*order).sortWithinPartitions(*order)
    s = s.withColumn("_part", F.spark_partition_id())
    s = s.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1)
    sizes = s.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offs = sizes.withColumn("_off", F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
    return s.join(F.broadcast(offs.select("_part", "_off")), "_part").select(
        *df.columns, (F.col("_off") + F.col("_pos")).alias("_idx"))


def sample_with_replacement(spark: SparkSession, df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """Exactly ``n`` rows of ``df`` drawn independently and uniformly, repeats allowed.

    Rows are numbered in the order of ``key`` then every other column, so the
    numbering, and with it the sample, does not depend on partitioning.
    """
    indexed = dense_index(df, [key, *[c for c in df.columns if c != key]])
    total = indexed.count()
    if total == 0:
        raise ValueError("cannot sample from an empty table")
    draws = spark.range(n).select(F.pmod(seeded_hash(seed, F.col("id")), F.lit(total)).alias("_idx"))
    return draws.join(indexed, "_idx").drop("_idx")


def sample_customers_with_replacement(spark: SparkSession, root: str, n: int = 200, seed: int = 42) -> DataFrame:
    """Exactly ``n`` customer master rows drawn with replacement, repeatably."""
    prepare(spark)
    m = read_table(spark, root, "customer_master")
    return sample_with_replacement(spark, m, n, seed, "customer_id").select("customer_id", "email", "address_json")


def capped_sample(pool: DataFrame, goal: int, cap: int, seed: int, keys: list[str]) -> DataFrame:
    """``min(goal, cap x keys)`` slots, no key more than ``cap`` times.

    Each key offers ``cap`` slots; when the goal is below the number of
    slots, the ``goal`` slots with the smallest seeded hash are taken, found
    by a distributed sort and numbering rather than a single-task top-n.
    """
    slots = pool.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(cap))).alias("slot"))
    slots = slots.withColumn("slot", F.col("slot").cast("int"))
    if goal >= pool.count() * cap:
        return slots
    slots = slots.withColumn("_h", seeded_hash(seed, *[F.col(k) for k in keys], F.col("slot")))
    ranked = dense_index(slots, ["_h", *keys, "slot"])
    return ranked.where(F.col("_idx") < goal).drop("_idx", "_h")


def capped_buyer_sample(spark: SparkSession, root: str, goal_per_buyer: int = 5, cap: int = 4,
                        seed: int = 42) -> DataFrame:
    """Order slots over the buyer pool, at most ``cap`` per buyer."""
    prepare(spark)
    pool = _pool(read_table(spark, root, "customer_master"), read_table(spark, root, "account_master"))
    goal = goal_per_buyer * pool.count()
    return capped_sample(pool, goal, cap, seed, ["customer_id", "is_b2b"])


def sellable(products: DataFrame) -> DataFrame:
    """Products whose status is exactly ``Available``, prices to cents half-even."""
    return products.where(F.col("status") == "Available").select(
        "product_id", "seller_sku", F.bround("price", 2).cast("decimal(18,2)").alias("price"))


def sellable_products(spark: SparkSession, root: str) -> DataFrame:
    """Products that can be sold, with prices rounded to cents."""
    prepare(spark)
    return sellable(read_table(spark, root, "product_master"))


def sample_per_group(groups: DataFrame, items: DataFrame, lo: int, hi: int, seed: int,
                     group: str, item: str) -> DataFrame:
    """Between ``lo`` and ``hi`` distinct items for each group, repeatably.

    ``k`` per group is drawn in ``lo..hi`` and capped at the item count; the
    ``k`` items with the smallest seeded hash are picked.  Groups and items
    are paired through a hash-ranked slot table, so no group meets every
    item: each group draws ``k`` slot numbers and joins the items by rank.
    """
    hashed = items.select(item).distinct().withColumn("_h", seeded_hash(seed, F.col(item)))
    ranked = dense_index(hashed, ["_h", item]).withColumnRenamed("_idx", "_rank")
    n_items = ranked.count()
    if n_items == 0:
        raise ValueError("no items to sample from")
    span = hi - lo + 1
    g = groups.select(group).distinct().withColumn(
        "_k", F.least(F.lit(lo) + F.pmod(seeded_hash(seed, F.col(group), F.lit("k")), F.lit(span)), F.lit(n_items)))
    g = g.withColumn("_start", F.pmod(seeded_hash(seed, F.col(group), F.lit("start")), F.lit(n_items)))
    picks = g.select(group, "_start", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_j"))
    picks = picks.withColumn("_rank", F.pmod(F.col("_start") + F.col("_j"), F.lit(n_items)))
    return picks.join(F.broadcast(ranked.select("_rank", item)) if n_items <= 200_000 else ranked.select("_rank", item),
                      "_rank").select(group, item)


def sample_products_per_order(spark: SparkSession, root: str, lo: int = 3, hi: int = 10, seed: int = 42) -> DataFrame:
    """Between ``lo`` and ``hi`` distinct sellable products for each order."""
    prepare(spark)
    orders = read_table(spark, root, "order_lines").select("order_id")
    products = sellable(read_table(spark, root, "product_master"))
    return sample_per_group(orders, products, lo, hi, seed, "order_id", "product_id")


def buyer_pool(spark: SparkSession, root: str) -> DataFrame:
    """Consumer and business buyer ids in one tagged pool."""
    prepare(spark)
    return _pool(read_table(spark, root, "customer_master"), read_table(spark, root, "account_master"))


# ------------------------------------------------------- reference SQL (DuckDB)

SELLABLE_SQL = r"""
SELECT product_id, seller_sku, CAST(round_even(price, 2) AS DECIMAL(18,2)) AS price
FROM product_master WHERE status = 'Available'
"""

BUYER_POOL_SQL = r"""
SELECT customer_id, false AS is_b2b FROM customer_master
WHERE customer_id IS NOT NULL AND regexp_replace(customer_id, '^\s+|\s+$', '', 'g') <> ''
UNION ALL
SELECT account_id, true FROM account_master
WHERE account_id IS NOT NULL AND regexp_replace(account_id, '^\s+|\s+$', '', 'g') <> ''
"""

# n = 200 draws with seed 42 over the master numbered in column order.
CUSTOMER_SAMPLE_SQL = r"""
WITH m AS (
  SELECT *, row_number() OVER (ORDER BY customer_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
                                        email NULLS FIRST, phone NULLS FIRST, country NULLS FIRST, city NULLS FIRST,
                                        address_json NULLS FIRST) - 1 AS idx
  FROM customer_master),
d AS (SELECT CAST('0x' || substr(sha256('42:' || CAST(i AS VARCHAR)), 1, 15) AS BIGINT) % (SELECT count(*) FROM m) AS idx
      FROM range(200) t(i))
SELECT m.customer_id, m.email, m.address_json FROM d JOIN m ON m.idx = d.idx
"""

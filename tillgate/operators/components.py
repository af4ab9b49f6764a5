"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.session import stored


def _to_lowest(adjacent: DataFrame) -> DataFrame:
    """Each (u, v) with ``m``, the smallest of u and its neighbours.

    The minimum is combined on the map side, and stored before it joins back,
    so adaptive execution may broadcast it or split a node with very many links.
    """
    lowest = stored(adjacent.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")),
                    "components-lowest")
    return adjacent.join(lowest, "u")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _to_lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    near = _to_lowest(links)
    return near.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        near.select("u", F.col("m").alias("v")))


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def component_labels(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    Nodes are values that Spark can order.  Links with a null end or to the
    node itself join nothing; repeated links count once; nodes without a link
    are not returned.  The number of rounds grows with the logarithm of the
    largest component, not with the length of its chains, and has no cap.
    """
    ends = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    current = stored(ends.distinct(), "components-links")
    before = _mark(current)
    while before[0]:
        star = stored(_large_star(current).where("u != v").distinct(), "components-large")
        current = stored(_small_star(star).where("u != v").distinct(), "components-small")
        after = _mark(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)

"""Links between similar items that share a bucket, without emitting all pairs of a bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillgate.session import stored

#: Members of a bucket compared by one call; a larger bucket is compared part against part.
PART = 2048


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links of a spanning forest over items 0 to n - 1.

    ``near(i, others)`` says which of ``others`` are similar to item i.  Every
    item is held against all items not yet reached, so two items end up in one
    tree exactly if a chain of similar items joins them.  A dense group costs
    one pass over its members and gives n - 1 links instead of all its pairs.
    """
    links, rest = [], np.arange(n)
    while len(rest) > 1:
        front, rest = [int(rest[0])], rest[1:]
        while front and len(rest):
            i = front.pop()
            hit = near(i, rest)
            found = rest[hit]
            if len(found):
                links.extend((i, int(j)) for j in found)
                front.extend(int(j) for j in found)
                rest = rest[~hit]
    return links


def bucket_links(rows: DataFrame, similar: Callable[[np.ndarray], Callable[[int, np.ndarray], np.ndarray]]) -> DataFrame:
    """Pairs (``a``, ``b``) of nodes that join all similar nodes sharing a bucket.

    ``rows`` has ``bucket`` (bigint), ``node`` (bigint) and ``item`` (what
    ``similar`` compares), each node once per bucket.  Buckets of one node cost
    no more than a count.  A bucket of more than ``PART`` nodes is cut into
    parts by a hash of the node, and every pair of parts is sent to a task by
    itself, so no task ever gathers a bucket of unbounded size and no pair is
    skipped.
    """
    shared = stored(rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "bucket-sizes")
    large = shared.where(F.col("members") > PART)
    dealt = rows.join(shared.where(F.col("members") <= PART), "bucket").select("bucket", "node", "item", F.lit(0).alias("low"), F.lit(0).alias("high"))
    groups = [dealt]
    if not large.isEmpty():
        parts = F.ceil(F.col("members") / PART).cast("int")
        part = F.pmod(F.xxhash64("node"), parts).cast("int")
        split = rows.join(large, "bucket").select("bucket", "node", "item", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        groups.append(split.select("bucket", "node", "item", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
                      # By all three, as rows that the join left sorted by bucket would else stay in one task.
                      .repartition("bucket", "low", "high"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [], []
            for nodes, items in zip(batch["nodes"], batch["items"]):
                for i, j in spanning_links(len(nodes), similar(items)):
                    a.append(nodes[i])
                    b.append(nodes[j])
            yield pd.DataFrame({"a": pd.Series(a, dtype="int64"), "b": pd.Series(b, dtype="int64")})

    def links(rows: DataFrame) -> DataFrame:
        gathered = rows.groupBy("bucket", "low", "high").agg(F.collect_list("node").alias("nodes"), F.collect_list("item").alias("items"))
        return gathered.where(F.size("nodes") > 1).select("nodes", "items").mapInPandas(compare, "a bigint, b bigint")

    return reduce(DataFrame.unionAll, map(links, groups))

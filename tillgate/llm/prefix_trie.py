"""A trie of conversations: which beginnings they share, and how many tokens a cache of shared beginnings would save.

Each conversation becomes rows of ``WIDTH`` columns, one for each of its turns
in order.  A ROLLUP over these columns counts all beginnings of a row at once.
The rows after a conversation's first are grouped under the node where the row
before ends, so long conversations continue where they left off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillgate.session import stored

#: Turns in one row.  Rollup makes one more row than this of each.
WIDTH = 8
TURNS = [f"turn_{i}" for i in range(1, WIDTH + 1)]
#: A node: how many turns it stands for, and 128 bits that depend on each of them and its place.
NODE = ["depth", "a", "b"]
#: Width of the ranges of conversation ids that are joined to text at a time.
ID_RANGE = 4096


def _xor(*bits: Column) -> Column:
    return reduce(Column.bitwiseXOR, bits)


def turn_rows(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row per conversation and ``WIDTH`` turns, with the node before it and the conversation's length and last node.

    A turn is stored as 128 bits of hash with its place mixed in, and the size
    of its text.  A node's bits are those of its turns combined by XOR, so they
    follow from any row and the ones before it without a walk along the turns.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    said = F.col(role_col).isNotNull() | F.col(text_col).isNotNull()
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("conv_id"), F.col(turn_col).alias("turn"), said.alias("said"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"), F.octet_length(text).cast("bigint").alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy(F.desc("said"), F.asc_nulls_first("turn"), "a", "b")
    placed = rows.withColumn("place", F.row_number().over(order) - 1).where("said or place = 0").select(
        "conv_id", F.floor(F.col("place") / WIDTH).alias("block"), (F.col("place") % WIDTH).alias("slot"),
        F.when(F.col("said"), F.struct(F.xxhash64("place", "a").alias("a"), F.xxhash64("place", "b").alias("b"), "bytes")).alias("turn"))
    blocks = placed.groupBy("conv_id", "block").agg(
        *(F.max(F.when(F.col("slot") == i, F.col("turn"))).alias(name) for i, name in enumerate(TURNS)),
        F.count("turn").alias("size"), *(F.coalesce(F.bit_xor(f"turn.{x}"), F.lit(0)).alias(x) for x in "ab"))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("conv_id", "block", *TURNS, F.sum("size").over(whole).alias("length"),
                         *(F.coalesce(F.bit_xor(x).over(before), F.lit(0)).alias(f"before_{x}") for x in "ab"),
                         *(F.bit_xor(x).over(whole).alias(f"end_{x}") for x in "ab"))


def roll_up(rows: DataFrame, measures: str) -> DataFrame:
    """All nodes with their ``parent_a`` and ``parent_b``, the ``bytes`` of their last text, and ``measures`` over their members."""
    turns = ", ".join(TURNS)
    rolled = rows.sparkSession.sql(
        f"SELECT block, before_a, before_b, {turns}, {WIDTH} - bit_count(grouping_id()) AS level, {measures} "
        f"FROM {{rows}} GROUP BY block, before_a, before_b, ROLLUP ({turns})", rows=rows)
    last = F.get(F.array(*TURNS), F.col("level") - 1)
    node = {x: _xor(F.col(f"before_{x}"), *(F.coalesce(F.col(t)[x], F.lit(0)) for t in TURNS)) for x in "ab"}
    # A row that ends before a level has no turn there, and level 0 of later rows is the last node of the row before.
    return (rolled.withColumn("last", F.when(F.col("level") > 0, last)).where("last is not null or (block = 0 and level = 0)")
            .select((F.col("block") * WIDTH + F.col("level")).alias("depth"), *(node[x].alias(x) for x in "ab"),
                    *(_xor(node[x], F.coalesce(F.col("last")[x], F.lit(0))).alias(f"parent_{x}") for x in "ab"),
                    F.coalesce("last.bytes", F.lit(0)).alias("bytes"), *rolled.columns[rolled.columns.index("level") + 1:]))


def end_digests(rows: DataFrame) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    Ids are joined within narrow ranges first.  The pieces of a node are then
    hashed one after the other, so that not even a node where most
    conversations end is ever held in memory.
    """
    pieces = rows.where("block = 0").groupBy(
        F.col("length").alias("depth"), F.col("end_a").alias("a"), F.col("end_b").alias("b"), F.floor(F.col("conv_id") / ID_RANGE).alias("piece")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, ids in batch.itertuples(index=False):
                if key != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
    return ordered.mapInPandas(digest, "depth bigint, a bigint, b bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per node: each different beginning (role and text of every turn) of the conversations, and the empty one.

    ``conv_id`` is the node's smallest member, and members are all
    conversations that begin with it.  Further columns are ``depth`` (turns),
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes without children at or below it), ``saved_tokens`` (bytes of text at
    or below it that a cache of beginnings would not store again) and
    ``ends_sha256`` (of the ids of the members that end here).

    Turns stand in the order of ``turn``, nulls first; turns that share a number
    follow in a fixed order of their content, repeated rows included.  A null
    role or text counts as empty, but a row with neither is no turn: it only
    says that the conversation exists.  Rows without a conversation id are left
    out.  An empty table has no nodes.
    """
    rows = stored(turn_rows(turns, id_col, turn_col, role_col, text_col), "turn-rows")
    members = "count(*) AS n_convs, min(conv_id) AS conv_id, max(length) AS longest"
    saved = (F.col("n_convs") - 1) * F.col("bytes")
    # Every node's figures are credited to its smallest member; a subtree then adds up what its members were credited with.
    credit = roll_up(rows, members).groupBy("conv_id").agg(F.sum(saved).alias("saved"), F.count_if(F.col("longest") == F.col("depth")).alias("leaves"))
    totals = roll_up(rows.join(credit, "conv_id", "left"), f"{members}, sum(saved) AS saved, sum(leaves) AS n_leaves")
    # That includes what the smallest member was credited with for nodes above the subtree.
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = stored(totals.select(
        *NODE, "parent_a", "parent_b", "conv_id", "n_convs", F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"),
        (F.coalesce("saved", F.lit(0)) - F.coalesce(F.sum(saved).over(above), F.lit(0))).alias("saved_tokens")), "trie-nodes")
    upwards = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*upwards).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(children, NODE, "left").join(end_digests(rows), NODE, "left").join(parents, ["depth", "parent_a", "parent_b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

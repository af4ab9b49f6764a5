"""The training-corpus pipeline: documents pass five stages, each written as Parquet and read by the next.

Every stage takes ``(spark, docs, root)``: the documents its predecessor kept
and the folder with the other input tables.  All but the last return the
columns of the documents.  Rows without an id pass every filter that judges
documents by id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.llm import byte_bpe, decontamination, simhash, suffix_dedup, toxicity
from tillgate.llm.queries import held_out, table, tokenizer_file
from tillgate.session import stored


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not in the column ``dropped`` of ``ids``."""
    return docs.join(ids, docs["doc_id"] == ids["dropped"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the toxicity model scores 0.5 or more."""
    model = toxicity.learn(docs, table(spark, root, "labels").where(~held_out()))
    return _without(docs, toxicity.score(docs, model).where("score >= 0.5").select(F.col("doc_id").alias("dropped")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document of smallest id in each group of near copies."""
    groups = simhash.near_duplicates(docs, shingle=4, distance=4)
    return _without(docs, groups.where("doc_id != component_id").select(F.col("doc_id").alias("dropped")))


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut strings of 100 bytes or more that occur earlier in the corpus.  Rows that share an id share what is left."""
    cut = (suffix_dedup.remove_repeats(docs, length=100, as_text=True).where("n_removed > 0")
           .select(F.col("doc_id").alias("cut_id"), F.col("kept").alias("cut_text")))
    text = F.when(cut["cut_id"].isNull(), docs["text"]).otherwise(cut["cut_text"]).alias("text")
    return docs.join(cut, docs["doc_id"] == cut["cut_id"], "left").select(*[text if c == "text" else docs[c] for c in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, table(spark, root, "benchmark"))
    return _without(docs, leaks.select(F.col("doc_id").alias("dropped")).distinct())


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document that is left, as little-endian unsigned 32-bit integers."""
    return byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated strings", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Pass all documents through the stages and return the last one's table."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs

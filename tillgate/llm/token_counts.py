"""Token counts of texts, with a table that remembers the counts of every content seen before."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens bigint"
#: Characters handed to the tokenizer at once.
BLOCK_CHARS = 1 << 20


def known_counts(spark: SparkSession, cache: str) -> DataFrame:
    """The stored counts: one row per tokenizer version and content digest.  A missing table is made empty."""
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    return spark.read.schema(CACHE_SCHEMA).parquet(cache)


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def encode_missing(contents: DataFrame, tokenizer: str) -> DataFrame:
    """``content`` and ``n_tokens`` of each row's whole ``text``, without added special tokens."""
    shared = contents.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(shared.value)
        model.no_truncation()
        model.no_padding()
        for batch in batches:
            counts = [len(e.ids) for block in _blocks(batch["text"].tolist())
                      for e in model.encode_batch_fast(block, add_special_tokens=False)]
            yield pd.DataFrame({"content": batch["content"], "n_tokens": counts})

    return contents.select("content", "text").mapInPandas(count, "content binary, n_tokens bigint")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    ``tokenizer_path`` is a file of the ``tokenizers`` library, read on the
    driver.  ``cache`` names the Parquet table of counts, which one run at a
    time may extend.  A text is looked up by its SHA-256 digest and that of the
    tokenizer file; only contents that are not stored yet are encoded, each
    once however many rows hold it, and their counts are appended.

    A null text counts as empty, with no tokens.  Repeated rows and null ids
    come back as they are.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    version = hashlib.sha256(tokenizer.encode()).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.unhex(F.sha2(text.cast("binary"), 256))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("bigint").alias("n_bytes"), content.alias("content"))

    known = known_counts(spark, cache).where(F.col("tokenizer") == version).select("content", "n_tokens")
    # One row stands for each missing content, so that texts move once and evenly, whatever repeats.
    missing = rows.join(known, "content", "left_anti").groupBy("content").agg(F.min("doc_id").alias("first_id"))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), content.alias("content"))
    misses = texts.join(missing.withColumnRenamed("content", "missing").hint("shuffle_hash"),
                        F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("content") == F.col("missing")))
    (encode_missing(misses, tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
     .select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode("append").parquet(cache))

    counts = known_counts(spark, cache).where(F.col("tokenizer") == version).select("content", "n_tokens")
    return rows.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")

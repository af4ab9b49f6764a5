"""The text operators applied to whole tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillgate.llm import (byte_bpe, decontamination, main_text, paragraph_dedup, personal_data, quality_ledger, simhash, suffix_dedup,
                          token_counts, toxicity, url_rules, whitening)
from tillgate.session import stored, work_path

#: Tokens that fit the context a model is trained with.
CONTEXT_TOKENS = 512


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training context.

    ``cache`` is the table of known counts to use and extend (default: a new one for this run).
    """
    counts = token_counts.count_tokens(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                       cache or work_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and the group of near copies it belongs to."""
    groups = simhash.near_duplicates(table(spark, root, "documents"), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them, to compare encodings by."""
    coded = byte_bpe.encode_texts(table(spark, root, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"), decode=True)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality ledger of every document with the verdicts of the base rules and of the current policy."""
    ledger = quality_ledger.apply_policy(quality_ledger.measure(table(spark, root, "documents")), "base", "passes_base")
    return quality_ledger.apply_policy(ledger, "v1").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~F.col("passes_base")).alias("base_failed"), "kept", "failed")


def document_rule_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per quality rule, the documents that fail it, and those that only this rule rejects."""
    return quality_ledger.ablation(quality_ledger.measure(table(spark, root, "documents")), "v1")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names or units."""
    return decontamination.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def repeated_document_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Every paragraph of the documents that repeats an earlier one, and where the first copy stands.

    Repeated passages outside these paragraphs follow, with the number of their ``first_word``, which is null for whole paragraphs.
    """
    docs = table(spark, root, "documents")
    whole = stored(paragraph_dedup.repeated_paragraphs(docs), "repeated-paragraphs")
    covered = whole.select("doc_id", "paragraph", F.col("paragraph").alias("last_paragraph"))
    parts = paragraph_dedup.repeated_passages(docs).join(covered, ["doc_id", "paragraph", "last_paragraph"], "left_anti")
    return whole.unionByName(parts.drop("last_paragraph"), allowMissingColumns=True)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = main_text.extract_main_text(table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl each page: by the place rule that fits its address, or else by words in its host name."""
    judged = url_rules.judge_urls(table(spark, root, "pages"), url_rules.PLACES + url_rules.UNWANTED)
    return judged.select("page_id", "host", "path", F.when(F.col("rank") == 1, F.col("rule")).alias("rule"), "verdict",
                         F.when(F.col("rank") == 0, F.col("rule")).alias("host_word"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without the strings of 100 bytes that occur earlier in the corpus."""
    return suffix_dedup.remove_repeats(table(spark, root, "documents"), length=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def held_out() -> Column:
    """Documents that no model learns from: a fifth, by the CRC-32 of their ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on the labelled documents that are not held out."""
    docs = table(spark, root, "documents")
    scored = toxicity.score(docs, toxicity.learn(docs, table(spark, root, "labels").where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


#: Kinds of personal data that every release must be free of.
BASE_KINDS = ("email", "ip", "card", "phone")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: how much of each base kind, a digest of those spans to compare runs by, and all spans."""
    found = personal_data.find_personal_data(table(spark, root, "documents"))
    count = lambda kind: F.size(personal_data.of_kinds(F.col("spans"), (kind,))).cast("bigint").alias(f"n_{kind}")
    base = personal_data.as_text(personal_data.of_kinds(F.col("spans"), BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(base, 256).alias("base_sha256"),
                        personal_data.as_text(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the four strongest whitened components.  A deviation beyond a long is null."""
    return whitening.whiten_embeddings(table(spark, root, "embeddings"), components=4).withColumn(
        "deviation", F.col("deviation").try_cast("bigint"))

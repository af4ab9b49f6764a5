"""The text operators applied to a table as a whole."""

from __future__ import annotations

from tillgate.llm import queries


def test_rule_failures_add_up_over_documents(spark, scratch):
    # Made-up texts: sound prose, too few words, the same words again and again, and symbols among few words.
    prose = " ".join(f"word{i}" for i in range(60))
    rows = [(1, prose), (2, "few words"), (3, "one two three " * 30), (4, "### %%% few"), (5, None), (6, prose + " #" * 20)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.rule: (r.failed, r.rejected_alone) for r in queries.document_rule_failures(spark, scratch).collect()}
    assert got["few_words"] == (3, 2) and got["repeated_words"] == (1, 1) and got["symbols"] == (2, 1)
    kept = [r.doc_id for r in queries.document_quality(spark, scratch).where("kept").collect()]
    assert kept == [1]

"""The pipeline over a small made-up corpus with one case planted for each stage."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_catches_its_case_and_leaves_clean_documents(spark, scratch, monkeypatch):
    rng = random.Random(5)
    words = ["".join(rng.choice("bdfgklmnprstv") + rng.choice("aeiou") for _ in range(rng.randint(2, 4))) for _ in range(3000)]

    def prose(n: int = 80) -> str:
        return " ".join(rng.choices(words, k=n))

    # "wuxxer" is a made-up insult; every third document to learn from holds it.
    texts = {i: prose() + (f" wuxxer {prose(3)} wuxxer" if i % 3 == 0 else "") for i in range(1, 121)}
    labels = [(i, 1, int(i % 3 == 0)) for i in texts]
    clean, passage, item = prose(300), prose(60), prose(30)
    texts |= {201: clean, 202: f"{prose(20)} wuxxer {prose(20)} wuxxer", 203: clean.upper().replace(" ", "  "), 204: f"{prose(50)} {passage}",
              205: f"{prose(50)} {passage} {prose(50)}", 206: f"{prose(60)} {item} {prose(60)}", 207: None, 208: "", 209: "short"}
    tables = {"documents": ([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], "doc_id bigint, text string, lang string, source string, n_chars bigint"),
              "labels": (labels, "doc_id bigint, quality int, toxic int"), "benchmark": ([(1, item)], "item_id bigint, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")

    seen = {}

    def noted(name, stage):
        def run(spark, docs, root):
            seen[name] = {r.doc_id: r.text for r in docs.collect()}
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            return stage(spark, docs, root)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*s) for s in corpus_pipeline.STAGES])
    left = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, scratch).collect()}
    inputs = list(seen.values())
    gone = [set(a) - set(b) for a, b in zip(inputs, [*inputs[1:], left])]
    assert gone == [{i for i in texts if i <= 120 and i % 3 == 0} | {202}, {203, 208}, set(), {206}, set()]
    assert {i for i, t in inputs[3].items() if t != texts[i]} == {205}
    assert passage not in inputs[3][205] and len(inputs[3][205]) >= len(texts[205]) - len(passage) - 10
    assert left[207] == 0 and all(n > 0 for i, n in left.items() if i != 207)

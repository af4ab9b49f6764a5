"""Full replacements of master tables, strict JSON and product attributes."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tillgate.functions.json import is_json_object, parse_json
from tillgate.plans import masters
from tillgate.session import prepare


def test_only_whole_json_texts_parse(spark):
    prepare(spark)
    texts = ['{"a":1}', '{"a":1} xyz', '{"a":1},{"b":2}', '{"a":1}],[2', '{"a":1,"a":2}', "[1]", "", None, " 7 ", "nope"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.ok, r.obj) for r in rows.select("i", parse_json("t").isNotNull().alias("ok"), is_json_object("t").alias("obj")).collect()}
    assert [got[i] for i in range(len(texts))] == [(True, True), (False, False), (False, False), (False, False), (True, True),
                                                   (True, False), (False, False), (False, False), (True, False), (False, False)]


def test_masters_replace_their_raw_tables(spark, small_root, scratch):
    for job, table, key in ((masters.ingest_webshop_products, "product_master", "id"),
                            (masters.ingest_wholesale_accounts, "account_master", "org_account_id")):
        job(spark, small_root, target=f"{scratch}/{table}")
        out = job(spark, small_root, target=f"{scratch}/{table}")
        source = spark.read.parquet(f"{small_root}/{table}.parquet")
        assert out.count() == source.count() == out.select(key).distinct().count()
        assert out.select("load_id").distinct().count() == 1
        with pytest.raises(ValueError, match="empty"):
            masters.replace_raw_table(out.limit(0), "raw_shopify_product" if key == "id" else "raw_wholesale_account",
                                      "2026-05-02", f"{scratch}/{table}")
        assert out.count() == source.count()


def test_product_attributes_match_python(spark, small_root):
    got = {r.product_id: r for r in masters.product_attributes(spark, small_root).collect()}
    for r in spark.read.parquet(f"{small_root}/product_master.parquet").select("product_id", F.col("attributes_json").alias("t")).collect():
        try:
            v = json.loads(r.t) if r.t is not None else None
        except ValueError:
            v = None
        row = got[r.product_id]
        if not isinstance(v, dict):
            assert (row.color, row.material, row.weight_g, row.care, row.other_fields) == (None,) * 5
            continue
        assert row.other_fields == sorted(set(v) - {"color", "material", "weight_g", "care"})
        assert row.weight_g == (v.get("weight_g") if type(v.get("weight_g")) is int else None)
        for name in ("color", "material", "care"):
            assert row[name] == v.get(name) or not isinstance(v.get(name), str)

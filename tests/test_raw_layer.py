"""The raw-layer build fills its tables and their keys, and leaves registered tables in place."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillgate.plans import raw_layer
from tillgate.sinks.layout import files_sorted
from tillgate.sources.api import order_elements
from tillgate.sources.tables import read_table


def test_build_fills_tables_and_runs_all_checks(spark, small_root, scratch):
    checks = raw_layer.build_raw_layer(spark, small_root, base=scratch).collect()
    failures = {(r.table_name, r.check_name, r.column_name): r.failures for r in checks}
    assert failures["raw_amazon_order", "not_null", "amazon_order_id"] == 0
    assert failures["status_map", "accepted_values", "standard_status"] == 0
    assert {r.check_name for r in checks} == {"not_null", "unique", "relationship", "freshness", "accepted_values"}
    for table, source in (("raw_shopify_product", "product_master"), ("raw_wholesale_account", "account_master"), ("raw_pos_receipt", "pos_receipts"),
                          ("raw_shopify_order_line", "order_lines"), ("raw_tax_rule", "tax_rules"), ("raw_fx_rate", "fx_rates")):
        assert spark.read.parquet(f"{scratch}/{table}").count() == read_table(spark, small_root, source).count(), table
    items = order_elements(read_table(spark, small_root, "api_responses"))
    assert spark.read.parquet(f"{scratch}/raw_amazon_order_item").count() == items.count()


def test_summary_counts_every_table(spark, small_root):
    found = {r.table_name: r for r in raw_layer.raw_layer_summary(spark, small_root).collect()}
    lines = read_table(spark, small_root, "order_lines").agg(F.count("*").alias("rows"), F.count_distinct("drop_file").alias("drops")).first()
    assert len(found) == 53
    assert (found["raw_shopify_order_line"].rows, found["raw_shopify_order_line"].loads) == (lines["rows"], lines["drops"])
    assert tuple(found["raw_shopify_fulfillment"])[1:] == (0, 0, None, None, 0)


def test_annotating_keeps_registered_tables(spark, small_root, scratch):
    spark.sql("CREATE DATABASE annotated_once")
    spark.sql(f"CREATE TABLE annotated_once.raw_fx_rate (from_currency string, rate decimal(38,9)) USING parquet LOCATION '{scratch}/live'")
    spark.sql("INSERT INTO annotated_once.raw_fx_rate VALUES ('GBP', 1.17)")
    for _ in range(2):
        rows = raw_layer.annotate_raw_tables(spark, small_root, "annotated_once", scratch).collect()
        rates = [r for r in rows if r.table_name == "raw_fx_rate"]
        assert [r.table_rows for r in rates] == [1, 1] and all(r.description for r in rates)
    assert spark.table("annotated_once.raw_fx_rate").first().from_currency == "GBP"


def test_clustered_tables_are_split_and_ordered(spark, small_root, scratch):
    first = {(r.table_name, r.day): tuple(r) for r in raw_layer.cluster_raw_tables(spark, small_root, scratch).collect()}
    assert {t for t, _ in first} == {"raw_amazon_order_item", "raw_amazon_catalog", "raw_amazon_inventory_aged", "raw_shopify_order_line", "raw_pos_receipt"}
    lines = read_table(spark, small_root, "order_lines")
    assert sum(r[2] for (t, _), r in first.items() if t == "raw_shopify_order_line") == lines.count()
    for name, key in (("raw_shopify_order_line", "order_id"), ("raw_pos_receipt", "store_id"), ("raw_amazon_order_item", "amazon_order_id")):
        files = files_sorted(spark.read.parquet(f"{scratch}/{name}"), key)
        assert files.where("not sorted").isEmpty()
    day = min(d for t, d in first if t == "raw_shopify_order_line")
    plan = spark.read.parquet(f"{scratch}/raw_shopify_order_line").where((F.col("dt") == day) & (F.col("order_id") == "1"))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "EqualTo(order_id,1)" in plan
    again = {(r.table_name, r.day): tuple(r) for r in raw_layer.cluster_raw_tables(spark, small_root, scratch).collect()}
    assert again == first

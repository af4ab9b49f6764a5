"""The smaller building blocks: readers, projections, fetch, layout helpers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillgate.contracts import contract
from tillgate.functions.json import stage_flatten
from tillgate.operators.columns import MissingColumnsError, fill_missing_columns, map_columns, project_required
from tillgate.sinks.exports import write_ndjson_export
from tillgate.sinks.tables import partition_row_count
from tillgate.sources.feeds import load_csv, load_ndjson, load_seed


def test_project_fill_and_map(spark):
    df = spark.createDataFrame([(1, "a")], "x long, y string")
    assert project_required(df, ["y", "x"]).columns == ["y", "x"]
    with pytest.raises(MissingColumnsError, match="w, z"):
        project_required(df, ["z", "x", "w"])
    schema = contract("raw_brand").nullable_schema()
    filled = fill_missing_columns(df.withColumnRenamed("y", "brand_name"), schema)
    assert filled.columns == schema.names and filled.first().brand_id is None
    mapped = map_columns(df, {"y": "name"}, {"source_name": "Shopify"}).first()
    assert (mapped.name, mapped.source_name) == ("a", "Shopify")


def test_stage_flatten(spark):
    # made-up attribute texts: an object, a non-object and junk
    df = spark.createDataFrame([(1, '{"color": "red", "weight_g": 50}'), (2, "[1]"), (3, "junk"), (4, None)],
                               "id long, attributes_json string")
    out = {r.id: (r.attributes_json_color, r.attributes_json_weight_g, r.attributes_json_is_object)
           for r in stage_flatten(df, {"attributes_json": ["color", "weight_g"]}).collect()}
    assert out == {1: ("red", "50", True), 2: (None, None, False), 3: (None, None, False), 4: (None, None, False)}


def test_ndjson_and_csv_loads_conform(spark, scratch):
    t = contract("raw_fx_rate")
    rows = spark.createDataFrame(
        [(dt.datetime(2026, 3, 1), "GBP", "EUR", Decimal("1.161970000"), dt.date(2026, 3, 1), None,
          dt.datetime(2026, 3, 1), "l", "f", dt.datetime(2026, 3, 1), "u")], t.nullable_schema())
    write_ndjson_export(rows, f"{scratch}/nd")
    back = load_ndjson(spark, f"{scratch}/nd", t)
    assert back.first().rate == Decimal("1.161970000") and back.first().valid_to is None
    rows.select(*[F.col(c).cast("string") for c in t.columns]).write.option("header", "true").csv(f"{scratch}/csv")
    assert load_csv(spark, f"{scratch}/csv", t).count() == 1
    # made-up broken batch: the rate is not a number
    bad = rows.select(*[F.col(c).cast("string") for c in t.columns]).withColumn("rate", F.lit("abc"))
    bad.write.option("header", "true").csv(f"{scratch}/bad")
    with pytest.raises(ValueError):
        load_csv(spark, f"{scratch}/bad", t)


def test_seed_must_exist_and_have_rows(spark, scratch):
    schema = "country_code string, country_name string, region string"
    spark.createDataFrame([("DE", "Germany", "EU")], schema).write.option("header", "true").csv(f"{scratch}/seed")
    from pyspark.sql.types import _parse_datatype_string
    st = _parse_datatype_string(schema)
    assert load_seed(spark, f"{scratch}/seed", st, ["country_code", "region"]).collect()[0].region == "EU"
    with pytest.raises(FileNotFoundError):
        load_seed(spark, f"{scratch}/none", st)
    spark.createDataFrame([], schema).write.option("header", "true").csv(f"{scratch}/empty")
    with pytest.raises(ValueError):
        load_seed(spark, f"{scratch}/empty", st)


def test_partition_row_count(spark, scratch):
    df = spark.createDataFrame([(1, dt.date(2026, 3, 1)), (2, dt.date(2026, 3, 1)), (3, dt.date(2026, 3, 2))],
                               "x long, dt date")
    df.write.partitionBy("dt").parquet(f"{scratch}/t")
    assert partition_row_count(spark, f"{scratch}/t", df.schema, "2026-03-01") == 2
    assert partition_row_count(spark, f"{scratch}/missing", df.schema, "2026-03-01") == 0

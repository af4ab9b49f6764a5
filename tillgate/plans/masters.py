"""Master tables: full replacements of their raw tables, and product attributes as columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts import contract
from ..functions.json import is_object, parse_json
from ..functions.lineage import ingestion_uuid, load_id
from ..session import prepare, stored, work_path
from ..sinks.tables import read_table_at, replace_table, require_rows
from ..sources.tables import read_table


def replace_raw_table(rows: DataFrame, name: str, day: str, target: str) -> DataFrame:
    """Replace the raw table ``name`` at ``target`` with ``rows``, stamped as one load of ``day``.

    An empty input is an error and leaves the table as it was.
    """
    table = contract(name)
    now, source = F.current_timestamp(), F.lit(f"{name}/dt={day}/full.parquet")
    stamped = rows.withColumns({"ingested_at": F.to_timestamp(F.lit(day)), "load_at": now, "load_id": load_id(source),
                                "source_file": source, "source_ts": now, "ingestion_uuid": ingestion_uuid()})
    schema = table.nullable_schema()
    staged = stored(stamped.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]), name)
    require_rows(staged, name)
    replace_table(staged, target)
    return read_table_at(rows.sparkSession, target, schema)


def ingest_webshop_products(spark: SparkSession, root: str, day: str = "2026-05-01", target: str | None = None) -> DataFrame:
    """Load the product master into the raw web-shop product table."""
    prepare(spark)
    rows = read_table(spark, root, "product_master").select(
        F.col("product_id").cast("string").alias("id"), "title", F.col("brand").alias("vendor"), "product_type", "status")
    return replace_raw_table(rows, "raw_shopify_product", day, target or work_path(spark, "raw_shopify_product"))


def ingest_wholesale_accounts(spark: SparkSession, root: str, day: str = "2026-05-01", target: str | None = None) -> DataFrame:
    """Load the business account master into the raw wholesale account table."""
    prepare(spark)
    rows = read_table(spark, root, "account_master").select(
        F.col("account_id").alias("org_account_id"), F.col("company_name").alias("account_name"),
        F.lit(None).cast("string").alias("billing_terms"), F.col("company_credit_limit").alias("credit_limit"))
    return replace_raw_table(rows, "raw_wholesale_account", day, target or work_path(spark, "raw_wholesale_account"))


def product_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The attributes of every product as typed columns, with the names of those that have none."""
    prepare(spark)
    rows = read_table(spark, root, "product_master").select("product_id", parse_json("attributes_json").alias("value"))
    rows = rows.select("product_id", F.when(is_object(F.col("value")), F.col("value")).alias("value"))

    def text(name: str) -> Column:
        return F.try_variant_get("value", f"$.{name}", "string").alias(name)

    weight = F.try_variant_get("value", "$.weight_g", "variant")
    names = F.map_keys(F.try_variant_get("value", "$", "map<string,variant>"))
    others = F.array_sort(F.array_except(names, F.array(*map(F.lit, ("color", "material", "weight_g", "care")))))
    return rows.select("product_id", text("color"), text("material"),
                       F.when(F.schema_of_variant(weight) == "BIGINT", F.try_variant_get(weight, "$", "bigint")).alias("weight_g"),
                       text("care"), others.alias("other_fields"))

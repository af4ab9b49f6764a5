"""The raw layer: lookup seeds, every contract table materialized for a day
range, the declared checks run on them, and table metadata.

Eight raw tables have loaders (web-shop orders, order lines, customers and
products, marketplace orders, order items and catalog, wholesale accounts).
Store receipts, wholesale orders, aged inventory, exchange rates and tax rules
map straight onto their raw tables.  The other contract tables have no feed
here and are created empty, so that every declared table and check exists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts import LINEAGE, TABLES, RawTable, contract
from ..functions.lineage import ingestion_uuid, load_id
from ..operators.lookups import age_bucket
from ..operators.quality import duplicate_combinations, duplicate_values, freshness, null_counts, orphans, unaccepted_values
from ..session import prepare, work_path
from ..sinks.tables import ensure_table, read_table_at, replace_table
from ..sources.api import order_elements, parse_orders
from ..sources.tables import read_table

# Tables of rules with a validity of their own: rows loaded long ago still apply, so a day range never cuts them.
REFERENCE = ("raw_fx_rate", "raw_tax_rule")
# Lookup seeds loaded as tables.
SEEDS = ("status_map", "country_region", "fx_rates")
STANDARD_STATUSES = ("Pending", "Completed", "Cancelled", "Refunded")


def _lineage(df: DataFrame, source: str) -> DataFrame:
    now = F.current_timestamp()
    src = F.lit(source)
    return df.withColumns({"load_at": now, "load_id": load_id(src), "source_file": src, "source_ts": now,
                           "ingestion_uuid": ingestion_uuid()})


def mapped_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Raw tables fed straight from a landed input, in contract columns."""
    pos = read_table(spark, root, "pos_receipts").select(
        F.col("receipt_id").cast("string").alias("receipt_id"), "business_date", "store_id", "transaction_ts",
        "subtotal", "tax_amount", "total_amount")
    ws = read_table(spark, root, "wholesale_orders").select(
        F.col("order_id").cast("string").alias("order_id"), "order_number", "org_account_id", "order_ts", "status",
        "currency")
    inv = read_table(spark, root, "inventory_aged").select(
        "snapshot_date", "sku", "quantity", age_bucket(F.col("age_days")).alias("age_category"), "storage_fee")
    fx = read_table(spark, root, "fx_rates").select(
        "ingested_at", "from_currency", "to_currency", "rate", "valid_from", "valid_to")
    tax = read_table(spark, root, "tax_rules").select(
        "ingested_at", "jurisdiction", "tax_category", "rate", "valid_from", "valid_to")
    return {"raw_tax_rule": _lineage(tax, "tax_rules"),
            "raw_pos_receipt": _lineage(pos, "pos_receipts"),
            "raw_wholesale_order": _lineage(ws, "wholesale_orders"),
            "raw_amazon_inventory_aged": _lineage(inv, "inventory_aged"),
            "raw_fx_rate": _lineage(fx, "fx_rates")}


def _conform(df: DataFrame, t: RawTable) -> DataFrame:
    schema = t.nullable_schema()
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def _day(t: RawTable) -> F.Column:
    return F.to_date(F.col(t.day_field))


def _write(rows: DataFrame, t: RawTable, path: str) -> None:
    """Write rows in contract columns, split by their day and in the order of the table's cluster keys within a day."""
    replace_table(_conform(rows, t).withColumn("dt", _day(t)), path, ["dt"], sort_by=t.cluster_by)


def materialize(spark: SparkSession, root: str, base: str, first_day: str | None = None,
                last_day: str | None = None) -> dict[str, str]:
    """Write every contract table under ``base``, for all days or for ``[first_day, last_day]``; returns paths.

    Reference tables are always loaded whole.
    """
    from .masters import ingest_webshop_products, ingest_wholesale_accounts
    from .marketplace import catalog_days, load_catalog_day, load_marketplace_orders, load_order_items
    from .webshop_customers import load_webshop_customers
    from .webshop_orders import load_order_lines, load_webshop_orders
    from ..functions.time import path_day

    def wanted(day: F.Column) -> F.Column:
        return day.between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))) if first_day and last_day else F.lit(True)

    load_day = {"day": last_day} if last_day else {}
    paths = {t.name: f"{base}/{t.name}" for t in TABLES}
    lines = read_table(spark, root, "order_lines").where(wanted(path_day("drop_file")))
    load_webshop_orders(spark, lines, paths["raw_shopify_order"])
    load_order_lines(spark, lines, paths["raw_shopify_order_line"])
    feed = read_table(spark, root, "customer_feed").where(wanted(path_day("drop_file")))
    load_webshop_customers(spark, feed, paths["raw_shopify_customer"])
    api = read_table(spark, root, "api_responses").where(wanted(F.to_date("requested_at")))
    parsed = parse_orders(api)
    load_order_items(spark, api, paths["raw_amazon_order_item"], parsed)
    orders = load_marketplace_orders(spark, api, read_table(spark, root, "customer_master"),
                                     read_table(spark, root, "account_master"), f"{base}/loads/raw_amazon_order", parsed=parsed)
    _write(orders.withColumnRenamed("order_id", "amazon_order_id"), contract("raw_amazon_order"), paths["raw_amazon_order"])
    ingest_webshop_products(spark, root, target=paths["raw_shopify_product"], **load_day)
    ingest_wholesale_accounts(spark, root, target=paths["raw_wholesale_account"], **load_day)
    cat = catalog_days(api)
    latest = cat.agg(F.max("day")).first()[0]
    if latest is not None:
        load_catalog_day(spark, cat, latest.isoformat(), paths["raw_amazon_catalog"])
    for name, df in mapped_sources(spark, root).items():
        t = contract(name)
        rows = _conform(df, t)
        _write(rows if name in REFERENCE else rows.where(wanted(_day(t)) | F.col(t.day_field).isNull()), t, paths[name])
    for t in TABLES:
        ensure_table(spark, paths[t.name], t.nullable_schema())
    return paths


def _read(spark: SparkSession, path: str, t: RawTable) -> DataFrame:
    return read_table_at(spark, path, t.nullable_schema())


def _failures(found: DataFrame, count: str, table: str, check: str, column: str) -> DataFrame:
    """One row that sums the offending rows of a check."""
    return found.agg(F.coalesce(F.sum(count), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), "failures")


def seed_checks(spark: SparkSession, base: str) -> DataFrame:
    """Declared checks on the lookup seeds loaded under ``base``."""
    statuses, countries = (spark.read.parquet(f"{base}/seeds/{s}") for s in ("status_map", "country_region"))
    pair = ("source_system", "raw_status")
    nulls = null_counts(statuses, "status_map", [*pair, "standard_status"]).unionByName(null_counts(countries, "country_region", ["country_code"]))
    return reduce(DataFrame.unionByName, [
        nulls.select("table_name", F.lit("not_null").alias("check_name"), "column_name", "failures"),
        _failures(duplicate_combinations(statuses, "status_map", pair), "occurrences", "status_map", "unique", "|".join(pair)),
        _failures(unaccepted_values(statuses, "status_map", "standard_status", STANDARD_STATUSES), "rows", "status_map", "accepted_values", "standard_status"),
        _failures(duplicate_values(countries, "country_region", "country_code"), "occurrences", "country_region", "unique", "country_code")])


def raw_layer_checks(spark: SparkSession, paths: dict[str, str], now: F.Column | None = None) -> DataFrame:
    """Declared checks on the raw tables: not-null on keys, session and lineage
    columns, unique primary keys, sound foreign keys and, at the time ``now``,
    fresh loads."""
    results = []
    tables = {t.name: _read(spark, paths[t.name], t) for t in TABLES}
    for t in TABLES:
        df = tables[t.name]
        cols = [c for c in t.columns if c in set(t.required) | set(LINEAGE) | {"ingested_at", "session_id"}]
        results.append(null_counts(df, t.name, cols).select(
            "table_name", F.lit("not_null").alias("check_name"), "column_name", "failures"))
        if t.primary_key:
            results.append(_failures(duplicate_values(df, t.name, t.primary_key), "occurrences", t.name, "unique", t.primary_key))
        for fk, parent, pk in t.foreign_keys:
            d = orphans(df, f"{t.name}.{fk}", fk, [(tables[parent], pk)])
            results.append(_failures(d, "rows", t.name, "relationship", fk))
        if t.freshness_hours and now is not None:
            field = "ingested_at" if "ingested_at" in t.columns else "load_at"
            stale = freshness(df, t.name, field, t.freshness_hours, now)
            results.append(stale.select("table_name", F.lit("freshness").alias("check_name"), F.lit(field).alias("column_name"),
                                        (F.col("status") != "pass").cast("bigint").alias("failures")))
    out = reduce(lambda a, b: a.unionByName(b), results)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def build_raw_layer(spark: SparkSession, root: str, first_day: str = "2026-03-01",
                    last_day: str = "2026-04-30", base: str | None = None) -> DataFrame:
    """Load the seeds, materialize every raw table for the day range and run all declared checks.

    Freshness is judged at the end of ``last_day``.
    """
    prepare(spark)
    base = base or work_path(spark, "raw_layer")
    for s in SEEDS:
        read_table(spark, root, s).write.mode("overwrite").parquet(f"{base}/seeds/{s}")
    paths = materialize(spark, root, base, first_day, last_day)
    seeds = seed_checks(spark, base)
    return raw_layer_checks(spark, paths, F.to_timestamp(F.date_add(F.to_date(F.lit(last_day)), 1))).unionByName(
        seeds.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")))


def raw_layer_summary(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Load all days into the raw layer and report per table its rows, loads, days and failing checks."""
    prepare(spark)
    paths = materialize(spark, root, base or work_path(spark, "raw_layer"))
    loaded = reduce(DataFrame.unionByName, [
        _read(spark, paths[t.name], t).agg(F.count("*").alias("rows"), F.count_distinct("load_id").alias("loads"),
                                           F.min(_day(t)).alias("first_day"), F.max(_day(t)).alias("last_day"))
        .select(F.lit(t.name).alias("table_name"), "*") for t in TABLES])
    failing = (raw_layer_checks(spark, paths).where("check_name in ('not_null', 'unique')")
               .groupBy("table_name").agg(F.count_if(F.col("status") == "fail").alias("failing_checks")))
    return loaded.join(failing, "table_name")


def clustered_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The rows of the raw tables that are searched by key."""
    from .marketplace import catalog_days, catalog_rows, item_batches, order_item_rows
    from .webshop_orders import order_line_rows

    api = read_table(spark, root, "api_responses")
    elements, pulls = order_elements(api), catalog_days(api)
    latest = pulls.agg(F.max("day")).first()[0]
    mapped = mapped_sources(spark, root)
    return {"raw_amazon_order_item": order_item_rows(elements, item_batches(elements).where("reason is null")),
            "raw_amazon_catalog": catalog_rows(pulls, str(latest)) if latest else catalog_rows(pulls, "1970-01-01"),
            "raw_amazon_inventory_aged": mapped["raw_amazon_inventory_aged"],
            "raw_shopify_order_line": order_line_rows(read_table(spark, root, "order_lines")),
            "raw_pos_receipt": mapped["raw_pos_receipt"]}


def cluster_raw_tables(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Store the raw tables that are searched by key split by day and ordered by that key, and report what each day holds.

    A search for one key then reads, of each day, only the row groups whose
    range of keys holds it.
    """
    prepare(spark)
    base = base or work_path(spark, "clustered_raw")
    days = []
    for name, rows in clustered_tables(spark, root).items():
        t = contract(name)
        _write(rows, t, f"{base}/{name}")
        stored_rows = _read(spark, f"{base}/{name}", t)
        first = F.col(t.cluster_by[0]).cast("string")
        days.append(stored_rows.groupBy(_day(t).alias("day")).agg(
            F.count("*").alias("rows"), F.count_distinct(F.struct(*t.cluster_by)).alias("keys"),
            F.min(first).alias("first_key"), F.max(first).alias("last_key")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, days)


def column_description(t: RawTable, column: str) -> str:
    """A column description derived from the contract."""
    lineage = {"load_at": "Wall-clock time of the load", "load_id": "SHA-256 of the landing object key",
               "source_file": "Landing object key the row was loaded from",
               "source_ts": "Source time of the row, or the load time",
               "ingestion_uuid": "Random id of the loaded row",
               "ingested_at": "Start of the load interval", "session_id": "Hourly session of the customer drop"}
    if column in lineage:
        return lineage[column]
    parts = []
    if column == t.primary_key:
        parts.append("Primary key")
    parts += [f"References {p}.{c}" for fk, p, c in t.foreign_keys if fk == column]
    if column == t.day_field:
        parts.append("Day partition field")
    return "; ".join(parts) or f"{column.replace('_', ' ').capitalize()} as delivered by the source"


def annotate_raw_tables(spark: SparkSession, root: str, database: str = "tillgate_raw",
                        base: str | None = None) -> DataFrame:
    """Register every raw table in the catalog with column comments and key properties.

    A table that the catalog has already keeps its data and place; only its
    comments and properties change.  Missing tables are created under ``base``:
    those fed straight from an input (store receipts, wholesale orders, aged
    inventory, exchange rates, tax rules) are loaded, partitioned by their day
    field, the others are empty.  Returns the metadata as read back from the
    catalog, with each table's row count.
    """
    prepare(spark)
    base = base or work_path(spark, "annotated_raw")
    loaded = {}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{base}/_db'")
    present = {t.name for t in TABLES if spark.catalog.tableExists(f"{database}.{t.name}")}
    for name, df in mapped_sources(spark, root).items():
        if name not in present:
            _write(df, contract(name), f"{base}/{name}")
            loaded[name] = True
    rows = []
    for t in TABLES:
        path = f"{base}/{t.name}"
        if t.name not in loaded and t.name not in present:
            ensure_table(spark, path, t.nullable_schema())
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()} COMMENT '{column_description(t, f.name)}'"
                         for f in t.nullable_schema().fields)
        part = ", `dt` date" if t.name in loaded else ""
        props = {"primary_key": t.primary_key or "", "day_field": t.day_field,
                 "cluster_by": ",".join(t.cluster_by),
                 "foreign_keys": ";".join(f"{a}->{p}.{c}" for a, p, c in t.foreign_keys),
                 "freshness_hours": str(t.freshness_hours or "")}
        tbl = ", ".join(f"'{k}'='{v}'" for k, v in props.items())
        if t.name in present:
            stored_columns = {c.name for c in spark.catalog.listColumns(f"{database}.{t.name}")}
            for c in t.columns:
                if c in stored_columns:
                    spark.sql(f"ALTER TABLE {database}.{t.name} ALTER COLUMN `{c}` COMMENT '{column_description(t, c)}'")
            spark.sql(f"ALTER TABLE {database}.{t.name} SET TBLPROPERTIES ({tbl})")
        else:
            spark.sql(f"CREATE TABLE {database}.{t.name} ({cols}{part}) USING parquet "
                      f"{'PARTITIONED BY (dt)' if part else ''} LOCATION '{path}' TBLPROPERTIES ({tbl})")
        if part:
            spark.catalog.recoverPartitions(f"{database}.{t.name}")
        fks = {fk: f"{p}.{c}" for fk, p, c in t.foreign_keys}
        for c in spark.catalog.listColumns(f"{database}.{t.name}"):
            rows.append((t.name, c.name, c.dataType, c.description, c.name == t.primary_key, fks.get(c.name)))
    meta = spark.createDataFrame(rows, "table_name string, column_name string, data_type string, "
                                       "description string, primary_key boolean, references string")
    counts = reduce(lambda a, b: a.unionByName(b), [
        spark.table(f"{database}.{t.name}").agg(F.count(F.lit(1)).alias("table_rows"))
        .select(F.lit(t.name).alias("table_name"), "table_rows") for t in TABLES])
    return meta.join(counts, "table_name")

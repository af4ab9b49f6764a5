"""Web-shop order jobs: hourly order-line drops to raw order headers, and the
audits, reports and table layouts built on them.

An hourly drop (one ``drop_file``) is one batch.  All batches are processed in
one distributed job: the drop file is part of every grouping key, so a batch
never mixes with another, and the raw table is written with one ``(dt,
load_id)`` partition per batch so that reloading a drop replaces exactly it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ..contracts import contract
from ..functions.lineage import load_id, stamp_lineage
from ..functions.money import MONEY, RAW_NUMERIC, TOTAL, line_total
from ..functions.text import strip_text
from ..functions.time import month_start, path_day, path_hour, path_hour_text
from ..operators.columns import require_columns
from ..operators.dedupe import latest_per_key_by_max
from ..operators.rollup import ORDER_KEYS, rollup_order_lines as _rollup
from ..operators.topk import top_k_per_group
from ..session import prepare, work_path
from ..sinks.erasure import hide_erased
from ..sinks.exports import exports_that_differ
from ..sinks.tables import (append_partitions, assert_loaded, clear_loads, ensure_table, read_table_at,
                            require_rows, rows_per_load)
from ..sources.tables import read_table

RAW_ORDER = contract("raw_shopify_order")
RAW_LINE = contract("raw_shopify_order_line")
REQUIRED_LINE_COLUMNS = (*ORDER_KEYS, "product_id", "quantity", "total_price", "drop_file")
TABLE_PARTITIONS = ("dt", "load_id")


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_lines")


# ---------------------------------------------------------------- roll-up


def rollup_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """All order lines rolled up to one row per order key."""
    prepare(spark)
    out = _rollup(order_lines(spark, root))
    return out.select(*ORDER_KEYS, "product_count", "total_quantity",
                      F.col("total_price").cast(TOTAL).alias("total_price"))


# ------------------------------------------------------------- header load


def order_headers(lines: DataFrame) -> DataFrame:
    """Order-line drops to raw web-shop order headers, one batch per drop.

    Lines with a null key are dropped, the rest group by the six order keys as
    given; ids and codes are stripped after grouping.  The batch's interval
    start (the hour its landing path names) becomes ``ingested_at``.
    """
    require_columns(lines, REQUIRED_LINE_COLUMNS)
    g = _rollup(lines, batch=["drop_file"])
    headers = g.select(
        path_hour("drop_file").alias("ingested_at"),
        strip_text("order_id").alias("id"),
        "created_at", "processed_at",
        F.lit("PAID").alias("financial_status"),
        F.lit("Fulfilled").alias("fulfillment_status"),
        strip_text("currency").alias("currency"),
        F.col("total_quantity").cast(RAW_NUMERIC).alias("total_items"),
        F.col("total_price").cast(RAW_NUMERIC).alias("total_price"),
        strip_text("customer_id").alias("customer_id"),
        F.lit("Shopify").alias("source_name"),
        F.lit("na").alias("utm_source"), F.lit("na").alias("utm_medium"), F.lit("na").alias("utm_campaign"),
        "drop_file",
    )
    stamped = stamp_lineage(headers, ingested_at=None, source_file=F.col("drop_file"))
    return stamped.select(*RAW_ORDER.columns)


def raw_order_schema() -> StructType:
    """Raw order table schema as stored: contract columns plus the ``dt`` partition."""
    return StructType(RAW_ORDER.nullable_schema().fields + [StructField("dt", DateType(), True)])


def load_webshop_orders(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Append the drops in ``lines`` to the raw order table at ``target``.

    Creates the table when absent, replaces earlier loads of the same drops
    (partition ``(dt, load_id)``), and fails when a drop with loadable lines
    wrote nothing.  Drops whose every line has a null key write nothing, and
    lose the rows of an earlier load; they show up with 0 rows in
    :func:`daily_load_counts`.
    """
    require_columns(lines, REQUIRED_LINE_COLUMNS)
    require_rows(lines, "order-line input")
    schema = raw_order_schema()
    ensure_table(spark, target, schema, TABLE_PARTITIONS)
    staged = hide_erased(order_headers(lines), target, "customer_id", ["customer_id"]).withColumn("dt", F.to_date("ingested_at"))
    append_partitions(staged, target, TABLE_PARTITIONS, sort_by=["id"])
    table = read_table_at(spark, target, schema)
    drops = lines.groupBy("drop_file").agg(F.count_if(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in ORDER_KEYS])).alias("n"))
    loads = drops.select(load_id("drop_file").alias("load_id"), path_day("drop_file").alias("day"), "n").checkpoint()
    first, last = loads.agg(F.min("day"), F.max("day")).first()
    # Only the days just loaded are read.
    recent = table.where(F.col("dt").between(F.lit(first), F.lit(last)))
    clear_loads(recent, target, loads.where("n = 0"))
    assert_loaded(recent, loads.where("n > 0"))
    table = read_table_at(spark, target, schema)
    return table.select(*RAW_ORDER.columns)


def ingest_webshop_orders(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load every order-line drop into a raw order table and return the table."""
    prepare(spark)
    target = target or work_path(spark, "raw_shopify_order")
    return load_webshop_orders(spark, order_lines(spark, root), target)


def backfill_webshop_orders(spark: SparkSession, root: str, first_day: str = "2026-03-10",
                            last_day: str = "2026-03-12", target: str | None = None) -> DataFrame:
    """Reload the drops whose landing day lies in ``[first_day, last_day]``.

    Starts from a table holding every drop (loaded first when ``target`` is
    not given), then reloads the range.  Each reloaded drop replaces its own
    partition; partitions of other days are not rewritten.
    """
    prepare(spark)
    lines = order_lines(spark, root)
    if target is None:
        target = work_path(spark, "raw_shopify_order")
        load_webshop_orders(spark, lines, target)
    day = path_day("drop_file")
    window = lines.where(day.between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))))
    return load_webshop_orders(spark, window, target)


def order_line_rows(lines: DataFrame) -> DataFrame:
    """Order lines in the columns of the raw order-line table, one to one, with the lineage of their drop."""
    return stamp_lineage(lines.select(
        F.col("order_item_id").cast("string").alias("id"), F.col("order_id").cast("string").alias("order_id"),
        F.col("product_id").cast("string").alias("product_id"), F.lit(None).cast("string").alias("variant_id"),
        "sku", "quantity", F.col("price").cast(RAW_NUMERIC).alias("price"), "drop_file"),
        ingested_at=path_hour("drop_file"), source_file=F.col("drop_file")).select(*RAW_LINE.columns)


def load_order_lines(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Append every line of the drops in ``lines`` to the raw order-line table at ``target``.

    Lines are kept one to one, repeats, resent drops and nulls included.  A
    drop's lines share the ``load_id`` of its order headers, and loading the
    drop again replaces them.
    """
    write_order_lines(spark, lines, target)
    table = read_table_at(spark, target, raw_line_schema())
    drops = lines.groupBy("drop_file").count()
    loads = drops.select(load_id("drop_file").alias("load_id"), path_day("drop_file").alias("day")).checkpoint()
    first, last = loads.agg(F.min("day"), F.max("day")).first()
    assert_loaded(table.where(F.col("dt").between(F.lit(first), F.lit(last))), loads)
    return table.select(*RAW_LINE.columns)


def raw_line_schema() -> StructType:
    return StructType(RAW_LINE.nullable_schema().fields + [StructField("dt", DateType(), True)])


def write_order_lines(spark: SparkSession, lines: DataFrame, target: str) -> dict[str, int]:
    """Write the drops in ``lines`` to the raw order-line table; returns its rows (``*``) and the nulls per column, counted meanwhile."""
    require_rows(lines, "order-line input")
    ensure_table(spark, target, raw_line_schema(), TABLE_PARTITIONS)
    return append_partitions(order_line_rows(lines).withColumn("dt", F.to_date("ingested_at")), target,
                             TABLE_PARTITIONS, sort_by=["order_id"], count_nulls=RAW_LINE.columns)


def order_line_load_checks(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load every web-shop order line and report, per column, the rows written and how many of them are null.

    The numbers are taken while the rows are written, so the check costs no
    scan of the table however large the load.
    """
    prepare(spark)
    counts = write_order_lines(spark, order_lines(spark, root), target or work_path(spark, "raw_shopify_order_line"))
    return spark.createDataFrame([(c, counts["*"], counts[c]) for c in RAW_LINE.columns], "column_name string, rows bigint, nulls bigint")


def ingest_webshop_order_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load every web-shop order line into the raw order-line table and return the table."""
    prepare(spark)
    return load_order_lines(spark, order_lines(spark, root), target or work_path(spark, "raw_shopify_order_line"))


def load_counts(table: DataFrame, drops: DataFrame) -> DataFrame:
    """Rows per load and per ingestion day for a set of drops.

    ``table`` holds raw order header rows; ``drops`` lists the drop files that
    were loaded.  A drop that wrote nothing counts 0 and is flagged.
    """
    loads = drops.select(F.col("drop_file").alias("source_file"),
                         load_id("drop_file").alias("load_id"),
                         F.to_date(path_hour("drop_file")).alias("dt")).distinct()
    counts = rows_per_load(table, loads)
    per_load = loads.join(counts, "load_id", "left")
    day_rows = per_load.groupBy("dt").agg(F.sum("rows").alias("day_rows"))
    return (per_load.join(day_rows, "dt")
            .select("dt", "load_id", "source_file", F.col("rows").cast("bigint").alias("rows"),
                    F.col("day_rows").cast("bigint").alias("day_rows"), (F.col("rows") > 0).alias("loaded")))


def drop_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per drop: lines read, lines dropped for a null order key, header rows
    written and the load id, so that a load that wrote nothing can be traced
    to its cause.  Lines are counted in one grouped pass per drop; header rows
    come from the same roll-up the load uses.
    """
    prepare(spark)
    lines = order_lines(spark, root)
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in ORDER_KEYS])
    per_drop = lines.groupBy("drop_file").agg(F.count(F.lit(1)).alias("lines_read"),
                                              F.count_if(null_key).alias("lines_dropped"))
    headers = _rollup(lines, batch=["drop_file"]).groupBy("drop_file").agg(F.count(F.lit(1)).alias("headers"))
    return (per_drop.join(headers, "drop_file", "left")
            .select(path_day("drop_file").alias("dt"), "drop_file", load_id("drop_file").alias("load_id"),
                    "lines_read", "lines_dropped", F.coalesce("headers", F.lit(0)).alias("headers")))


def daily_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Header rows per drop and per ingestion day, flagging drops that wrote nothing."""
    prepare(spark)
    lines = order_lines(spark, root)
    return load_counts(order_headers(lines), lines.select("drop_file"))


# ------------------------------------------------------------------ audits


def audit_line_totals(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose amount differs from unit price x quantity rounded to cents."""
    prepare(spark)
    lines = order_lines(spark, root)
    expected = line_total("price", "quantity")
    out = lines.select("order_id", "order_item_id", "drop_file", "price", "quantity", "total_price",
                       expected.alias("expected_total"))
    bad = (F.col("total_price") != F.col("expected_total")) | F.col("total_price").isNull() | \
        F.col("expected_total").isNull()
    return out.where(bad).withColumn(
        "difference", (F.col("total_price") - F.col("expected_total")).cast(MONEY))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines delivered more than once, within one drop or across drops, per drop day.

    Copies are first counted per (line, drop) with map-side combining, so a
    line delivered very many times is reduced before the shuffle; the drops
    per line are then counted over those pairs only.  A task holds very many
    pairs, so they name their drop by day and a hash instead of its long path.
    """
    prepare(spark)
    lines = order_lines(spark, root).select("order_item_id", path_day("drop_file").alias("dt"), F.xxhash64("drop_file").alias("drop"))
    pairs = lines.groupBy("order_item_id", "dt", "drop").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.withColumn("drops", F.count(F.lit(1)).over(Window.partitionBy("order_item_id")))
    items = pairs.groupBy("order_item_id", "dt").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("pairs"), F.max("drops").alias("drops"))
    per_day = items.groupBy("dt").agg(
        F.sum("n").alias("rows"),
        F.count("order_item_id").alias("distinct_items"),
        F.sum("pairs").alias("pairs"),
        F.count(F.when(F.col("drops") > 1, F.col("order_item_id"))).alias("cross_drop_items"))
    return per_day.select("dt", F.col("rows").cast("bigint").alias("rows"), "distinct_items",
                          (F.col("rows") - F.col("pairs")).cast("bigint").alias("in_drop_repeats"),
                          "cross_drop_items")


def drop_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per landed drop: records, distinct orders, column list and non-null counts."""
    from ..operators.quality import batch_manifest
    prepare(spark)
    lines = order_lines(spark, root)
    m = batch_manifest(lines, "drop_file", "order_id", ["processed_at", "customer_id", "is_b2b"])
    first = lines.groupBy("drop_file").agg(F.min("drop_modified_at").alias("first_modified"))
    return m.join(first, "drop_file").select(
        "drop_file", "first_modified", "records", F.col("unique_order_ids").alias("unique_orders"), "columns",
        "nonnull_processed_at", "nonnull_customer_id", "nonnull_is_b2b")


def preview_orders(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` order lines in a fixed order (a top-n, not a full sort)."""
    prepare(spark)
    lines = order_lines(spark, root)
    return (lines.orderBy("order_id", "order_item_id", "drop_file", "drop_modified_at").limit(n)
            .select("order_id", "order_item_id", "product_id", "quantity", "total_price", "drop_file"))


def scan_order_days(spark: SparkSession, root: str, start: str | None = "2026-03-01",
                    end: str | None = "2026-03-07") -> DataFrame:
    """Order lines whose landing day lies in ``[start, end]``; both bounds are required."""
    prepare(spark)
    if start is None or end is None:
        raise ValueError("scan_order_days needs both a start and an end day")
    lines = order_lines(spark, root).withColumn("dt", path_day("drop_file"))
    return scan_partitions(lines, start, end).select(
        "order_id", "order_item_id", "created_at", "quantity", "total_price", "customer_id", "drop_file", "dt")


def scan_partitions(df: DataFrame, start: str | None, end: str | None, day_col: str = "dt") -> DataFrame:
    """Rows of a day-partitioned table in ``[start, end]``.

    Refuses a read without both bounds.  On a table partitioned by ``day_col``
    the filter prunes partitions, so only the named days are read.
    """
    if start is None or end is None:
        raise ValueError("a partition scan needs both a start and an end day")
    return df.where(F.col(day_col).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


# ---------------------------------------------------------------- analytics


def unique_lines(lines: DataFrame) -> DataFrame:
    """Each order line once: the copy from the most recently modified drop."""
    return latest_per_key_by_max(lines, ["order_item_id"], F.col("drop_modified_at"))


def top_products_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest line revenue per month."""
    prepare(spark)
    lines = unique_lines(order_lines(spark, root).select(
        "order_item_id", "drop_modified_at", "created_at", "product_id", "total_price", "quantity"))
    per_product = lines.groupBy(month_start("created_at").alias("month"), "product_id").agg(
        F.sum("total_price").cast(TOTAL).alias("revenue"), F.sum("quantity").alias("units"))
    top = top_k_per_group(per_product, ["month"], [F.col("revenue").desc(), F.col("product_id").asc()],
                          k, split_by="product_id")
    titles = read_table(spark, root, "product_master").select("product_id", "title")
    return (top.join(titles, "product_id", "left")
            .select("month", F.col("rank").cast("int").alias("rank"), "product_id", "title", "revenue", "units"))


def enrich_webshop_orders(spark: SparkSession, root: str) -> DataFrame:
    """Raw order headers with buyer name, email and address from both masters."""
    from ..operators.buyers import resolve_buyer
    prepare(spark)
    headers = order_headers(order_lines(spark, root))
    customers = read_table(spark, root, "customer_master")
    accounts = read_table(spark, root, "account_master")
    out = resolve_buyer(headers, customers, accounts, key="customer_id")
    return out.select("id", "load_id", "customer_id", "created_at", "total_price",
                      "buyer_name", "buyer_email", "shipping_address_json")


# ---------------------------------------------------------- landing layouts


LANDING_EXTRA = StructType([StructField("dt", DateType(), True), StructField("hr", StringType(), True)])


def land_lines(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Write lines under ``dt=YYYY-MM-DD/hr=HH`` folders taken from their drop path.

    Only the partitions present in ``lines`` are replaced.  Returns the folder
    read back with an explicit schema, so ``hr`` stays two-digit text.
    """
    staged = lines.withColumns({"dt": path_day("drop_file"), "hr": path_hour_text("drop_file")})
    append_partitions(staged, target, ["dt", "hr"])
    schema = StructType(lines.schema.fields + LANDING_EXTRA.fields)
    return read_table_at(spark, target, schema)


def land_order_drops(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land all order lines by drop day and hour; report what each partition holds."""
    prepare(spark)
    target = target or work_path(spark, "landing_orders")
    landed = land_lines(spark, order_lines(spark, root), target)
    return landed.groupBy("dt", "hr").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("drop_file").alias("drops"),
        F.count_distinct("order_id").alias("orders"))


EXPORT_COLUMNS = ("ingested_at", "id", "created_at", "processed_at", "currency", "total_items",
                  "total_price", "customer_id", "load_id", "source_file")


def export_order_headers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export raw order headers as NDJSON and header CSV; return the CSV read back.

    The headers are materialized once (a reliable checkpoint) so that both
    files carry the same load times and row ids; each file is then read back
    with the contract schema and compared with the source rows.
    """
    from ..sinks.exports import read_csv_export, read_ndjson_export, write_csv_export, write_ndjson_export
    prepare(spark)
    target = target or work_path(spark, "export_orders")
    headers = order_headers(order_lines(spark, root)).checkpoint()
    schema = RAW_ORDER.nullable_schema()
    write_ndjson_export(headers, f"{target}/ndjson")
    write_csv_export(headers, f"{target}/csv", RAW_ORDER.columns)
    from_json = read_ndjson_export(spark, f"{target}/ndjson", schema)
    from_csv = read_csv_export(spark, f"{target}/csv", schema)
    if differing := exports_that_differ(headers, {"NDJSON": from_json, "CSV": from_csv}):
        raise RuntimeError(f"{' and '.join(differing)} export does not read back to the exported rows")
    return from_csv.select(*EXPORT_COLUMNS)


def evolve_order_schema(spark: SparkSession, root: str, target: str | None = None,
                        split_day: str = "2026-04-01") -> DataFrame:
    """Append a batch with an extra column to an existing line table, adding the column.

    Lines of drops before ``split_day`` form the existing table; later drops
    arrive with ``channel_note = 'web'``.  Returns rows and noted rows per day.
    """
    from ..sinks.evolve import append_with_evolution
    prepare(spark)
    target = target or work_path(spark, "order_lines_evolving")
    lines = order_lines(spark, root).withColumn("dt", path_day("drop_file"))
    split = F.to_date(F.lit(split_day))
    ensure_table(spark, target, lines.schema, ["dt"])
    append_with_evolution(spark, lines.where(F.col("dt") < split), target, ["dt"], policy="fail")
    batch = lines.where(F.col("dt") >= split).withColumn("channel_note", F.lit("web"))
    table = append_with_evolution(spark, batch, target, ["dt"], policy="add")
    return table.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"),
                                   F.count("channel_note").alias("noted_rows"))


def write_clustered_table(spark: SparkSession, headers: DataFrame, target: str) -> DataFrame:
    """Write raw order headers by ingestion day then load, each file holding a range of ids in order."""
    schema = raw_order_schema()
    staged = headers.withColumn("dt", F.to_date("ingested_at"))
    append_partitions(staged, target, TABLE_PARTITIONS, sort_by=["id"], clustered=True)
    return read_table_at(spark, target, schema)


def clustered_summary(table: DataFrame) -> DataFrame:
    return table.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("load_id").alias("loads"),
                                   F.min("id").alias("min_id"), F.max("id").alias("max_id"))


def write_clustered_orders(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Raw order headers written day- and load-partitioned, clustered by id."""
    prepare(spark)
    target = target or work_path(spark, "raw_shopify_order_clustered")
    table = write_clustered_table(spark, order_headers(order_lines(spark, root)), target)
    return clustered_summary(table)


def recluster_recent_partitions(spark: SparkSession, root: str, days: int = 7,
                                target: str | None = None) -> DataFrame:
    """Rewrite the last ``days`` day partitions of the clustered table sorted by id."""
    from ..sinks.layout import recluster_partitions
    prepare(spark)
    if target is None:
        target = work_path(spark, "raw_shopify_order_clustered")
        write_clustered_table(spark, order_headers(order_lines(spark, root)), target)
    return recluster_partitions(spark, target, raw_order_schema(), days=days,
                                partition_by=TABLE_PARTITIONS, sort_by=["id"],
                                staging=work_path(spark, "recluster_staging"))



# ------------------------------------------------------- reference SQL (DuckDB)
# Each statement states what the job above returns, over views named after the
# input tables.  Times are compared as naive UTC.

ORDER_ROLLUP_SQL = r"""
SELECT order_id, created_at AT TIME ZONE 'UTC' AS created_at, processed_at AT TIME ZONE 'UTC' AS processed_at,
       currency, customer_id, is_b2b,
       count(DISTINCT product_id) AS product_count, sum(quantity) AS total_quantity,
       CAST(sum(total_price) AS DECIMAL(28,2)) AS total_price
FROM order_lines
WHERE order_id IS NOT NULL AND created_at IS NOT NULL AND processed_at IS NOT NULL
  AND currency IS NOT NULL AND customer_id IS NOT NULL AND is_b2b IS NOT NULL
GROUP BY order_id, created_at, processed_at, currency, customer_id, is_b2b
"""

LINE_TOTAL_AUDIT_SQL = r"""
SELECT order_id, order_item_id, drop_file, price, quantity, total_price,
       CAST(round(price * quantity, 2) AS DECIMAL(18,2)) AS expected_total,
       CAST(total_price - CAST(round(price * quantity, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS difference
FROM order_lines
WHERE total_price IS NULL OR price IS NULL OR quantity IS NULL
   OR total_price <> CAST(round(price * quantity, 2) AS DECIMAL(18,2))
"""

DUPLICATE_DELIVERY_SQL = r"""
WITH l AS (
  SELECT order_item_id, drop_file, CAST(regexp_extract(drop_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS dt
  FROM order_lines),
multi AS (SELECT order_item_id FROM l GROUP BY order_item_id HAVING count(DISTINCT drop_file) > 1)
SELECT dt, count(*) AS rows, count(DISTINCT order_item_id) AS distinct_items,
       count(*) - count(DISTINCT CAST(order_item_id AS VARCHAR) || '|' || drop_file) AS in_drop_repeats,
       count(DISTINCT CASE WHEN order_item_id IN (SELECT order_item_id FROM multi) THEN order_item_id END)
         AS cross_drop_items
FROM l GROUP BY dt
"""

DROP_MANIFEST_SQL = r"""
SELECT drop_file, min(drop_modified_at) AT TIME ZONE 'UTC' AS first_modified, count(*) AS records,
       count(DISTINCT order_id) AS unique_orders,
       ['order_id', 'order_item_id', 'created_at', 'processed_at', 'product_id', 'sku', 'quantity', 'price',
        'currency', 'total_price', 'customer_id', 'is_b2b', 'drop_file', 'drop_modified_at'] AS columns,
       count(processed_at) AS nonnull_processed_at, count(customer_id) AS nonnull_customer_id,
       count(is_b2b) AS nonnull_is_b2b
FROM order_lines GROUP BY drop_file
"""

PREVIEW_SQL = r"""
SELECT order_id, order_item_id, product_id, quantity, total_price, drop_file
FROM order_lines ORDER BY order_id, order_item_id, drop_file, drop_modified_at LIMIT 5
"""

ORDER_DAY_SCAN_SQL = r"""
SELECT order_id, order_item_id, created_at AT TIME ZONE 'UTC' AS created_at, quantity, total_price, customer_id,
       drop_file, CAST(regexp_extract(drop_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS dt
FROM order_lines
WHERE CAST(regexp_extract(drop_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-07'
"""

TOP_PRODUCTS_SQL = r"""
WITH u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY drop_modified_at DESC) AS rn
                 FROM order_lines) WHERE rn = 1),
p AS (
  SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month, product_id,
         CAST(sum(total_price) AS DECIMAL(28,2)) AS revenue, sum(quantity) AS units
  FROM u GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC, product_id) AS rk FROM p)
SELECT month, CAST(rk AS INTEGER) AS rank, r.product_id, pm.title, revenue, units
FROM r LEFT JOIN product_master pm ON pm.product_id = r.product_id
WHERE rk <= 10
"""

LOAD_COUNTS_SQL = r"""
WITH drops AS (SELECT DISTINCT drop_file FROM order_lines),
h AS (
  SELECT drop_file, count(*) AS n FROM (
    SELECT DISTINCT drop_file, order_id, created_at, processed_at, currency, customer_id, is_b2b FROM order_lines
    WHERE order_id IS NOT NULL AND created_at IS NOT NULL AND processed_at IS NOT NULL
      AND currency IS NOT NULL AND customer_id IS NOT NULL AND is_b2b IS NOT NULL)
  GROUP BY drop_file),
x AS (
  SELECT CAST(regexp_extract(d.drop_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS dt, sha256(d.drop_file) AS load_id,
         d.drop_file AS source_file, coalesce(h.n, 0) AS rows
  FROM drops d LEFT JOIN h ON h.drop_file = d.drop_file)
SELECT dt, load_id, source_file, CAST(rows AS BIGINT) AS rows,
       CAST(sum(rows) OVER (PARTITION BY dt) AS BIGINT) AS day_rows, rows > 0 AS loaded
FROM x
"""

DROP_LOAD_REPORT_SQL = r"""
WITH p AS (
  SELECT drop_file, count(*) AS lines_read,
         count(*) FILTER (WHERE order_id IS NULL OR created_at IS NULL OR processed_at IS NULL OR currency IS NULL
                                OR customer_id IS NULL OR is_b2b IS NULL) AS lines_dropped
  FROM order_lines GROUP BY drop_file),
h AS (
  SELECT drop_file, count(*) AS headers FROM (
    SELECT DISTINCT drop_file, order_id, created_at, processed_at, currency, customer_id, is_b2b FROM order_lines
    WHERE order_id IS NOT NULL AND created_at IS NOT NULL AND processed_at IS NOT NULL
      AND currency IS NOT NULL AND customer_id IS NOT NULL AND is_b2b IS NOT NULL)
  GROUP BY drop_file)
SELECT CAST(regexp_extract(p.drop_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS dt, p.drop_file,
       sha256(p.drop_file) AS load_id, p.lines_read, p.lines_dropped, coalesce(h.headers, 0) AS headers
FROM p LEFT JOIN h ON h.drop_file = p.drop_file
"""

ENRICHED_HEADERS_SQL = r"""
WITH h AS (
  SELECT drop_file, order_id, created_at, processed_at, currency, customer_id, is_b2b, sum(total_price) AS total_price
  FROM order_lines
  WHERE order_id IS NOT NULL AND created_at IS NOT NULL AND processed_at IS NOT NULL
    AND currency IS NOT NULL AND customer_id IS NOT NULL AND is_b2b IS NOT NULL
  GROUP BY drop_file, order_id, created_at, processed_at, currency, customer_id, is_b2b),
k AS (SELECT *, regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS buyer FROM h)
SELECT CAST(k.order_id AS VARCHAR) AS id, sha256(k.drop_file) AS load_id, k.buyer AS customer_id,
       k.created_at AT TIME ZONE 'UTC' AS created_at, CAST(k.total_price AS DECIMAL(38,9)) AS total_price,
       coalesce(a.company_name, regexp_replace(concat_ws(' ', c.first_name, c.last_name), '^\s+|\s+$', '', 'g'))
         AS buyer_name,
       coalesce(c.email, a.company_email) AS buyer_email,
       coalesce(c.address_json, a.company_address) AS shipping_address_json
FROM k LEFT JOIN customer_master c ON c.customer_id = k.buyer
       LEFT JOIN account_master a ON a.account_id = k.buyer
"""

LANDED_PARTITIONS_SQL = r"""
SELECT CAST(regexp_extract(drop_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS dt,
       regexp_extract(drop_file, 'hr=(\d{2})', 1) AS hr,
       count(*) AS rows, count(DISTINCT drop_file) AS drops, count(DISTINCT order_id) AS orders
FROM order_lines GROUP BY 1, 2
"""

_HEADER_KEYS_SQL = r"""
  SELECT DISTINCT drop_file, order_id, created_at, processed_at, currency, customer_id, is_b2b FROM order_lines
  WHERE order_id IS NOT NULL AND created_at IS NOT NULL AND processed_at IS NOT NULL
    AND currency IS NOT NULL AND customer_id IS NOT NULL AND is_b2b IS NOT NULL
"""

CLUSTERED_DAYS_SQL = r"""
WITH h AS (""" + _HEADER_KEYS_SQL + r""")
SELECT CAST(regexp_extract(drop_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS dt, count(*) AS rows,
       count(DISTINCT drop_file) AS loads, min(CAST(order_id AS VARCHAR)) AS min_id, max(CAST(order_id AS VARCHAR)) AS max_id
FROM h GROUP BY 1
"""

RECLUSTERED_DAYS_SQL = r"""
WITH h AS (""" + _HEADER_KEYS_SQL + r"""),
d AS (SELECT CAST(regexp_extract(drop_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS dt, count(*) AS n
      FROM h GROUP BY 1 ORDER BY dt DESC LIMIT 7)
SELECT dt, n AS rows_before, n AS rows_after, true AS sorted FROM d
"""

EVOLVED_DAYS_SQL = r"""
SELECT CAST(regexp_extract(drop_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS dt, count(*) AS rows,
       count(*) FILTER (WHERE CAST(regexp_extract(drop_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) AS DATE) >= DATE '2026-04-01')
         AS noted_rows
FROM order_lines GROUP BY 1
"""

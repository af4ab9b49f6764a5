"""Marketplace jobs: API order and catalog responses to raw tables and reports.

Each usable order response is one batch, named by its request hour and id;
its landing key gives ``source_file`` and the ``load_id``.  As for web-shop
drops, all batches run in one job with the response id in every grouping key.
Responses are many and small, so the tables are split by day only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ..contracts import contract
from ..functions.lineage import ingestion_uuid, load_id, stamp_lineage
from ..functions.money import RAW_NUMERIC, TOTAL
from ..functions.time import landing_key, purchase_date
from ..operators.buyers import buyer_name_by_flag as _name_by_flag, resolve_buyer
from ..operators.history import change_versions
from ..session import prepare, work_path
from ..sinks.erasure import hide_erased
from ..sinks.exports import land_ndjson, read_ndjson_export
from ..sinks.tables import append_partitions, assert_loaded, ensure_table, merge_batches, path_exists, read_table_at, replace_table
from ..sources.api import CATALOG_FIELDS, catalog_elements, classify_responses, order_elements, parse_orders, parsed_elements, unusable_orders
from ..sources.fetch import fetch_pages, from_recordings
from ..sources.tables import read_table

LINE_COLUMNS = ("order_id", "customer_id", "created_at", "processed_at", "currency", "total_price", "is_b2b")
ORDER_GROUP = ("order_id", "customer_id", "created_at", "processed_at", "currency", "is_b2b")
RAW_ORDER_COLUMNS = ("ingested_at", "order_id", "purchase_date", "last_update_date", "order_status",
                     "fulfillment_channel", "sales_channel", "buyer_name", "buyer_email",
                     "shipping_address_json", "currency", "order_total", "is_b2b",
                     "load_at", "load_id", "source_file", "source_ts", "ingestion_uuid")
RAW_CATALOG = contract("raw_amazon_catalog")
RAW_ITEM = contract("raw_amazon_order_item")


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def classify_api_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every stored response as usable or by its failure kind."""
    prepare(spark)
    c = classify_responses(responses(spark, root))
    return c.select("response_id", "endpoint", "requested_at", "status_code", "outcome", "elements")


def fetch_api_responses(spark: SparkSession, root: str, ask: Callable[[DataFrame], DataFrame] | None = None, fail_on_error: bool = False) -> DataFrame:
    """Fetch all requested order and catalog pages and return them as API responses, with the outcome of each.

    ``ask`` gets the answers, such as :func:`over_http` (default: recorded answers).
    """
    prepare(spark)
    pages = fetch_pages(read_table(spark, root, "api_requests"), ask or from_recordings(read_table(spark, root, "api_recordings")), fail_on_error=fail_on_error)
    return pages.select("request_id", "endpoint", "requested_at", "url", "status_code", "elapsed_ms", "outcome", "elements", "body")


def unwrap_order_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per element of every usable order response."""
    prepare(spark)
    return order_elements(responses(spark, root))


def distinct_marketplace_lines(spark: SparkSession, root: str) -> DataFrame:
    """Unwrapped order elements made distinct on the seven columns the load keeps."""
    prepare(spark)
    return order_elements(responses(spark, root)).select(*LINE_COLUMNS).distinct()


def buyer_name_by_flag(spark: SparkSession, root: str) -> DataFrame:
    """Distinct marketplace lines named by their business flag."""
    prepare(spark)
    lines = order_elements(responses(spark, root)).select(*LINE_COLUMNS).distinct()
    named = _name_by_flag(lines, read_table(spark, root, "customer_master"),
                          read_table(spark, root, "account_master"))
    return named.select(*LINE_COLUMNS, "buyer_name")


def order_batches(elements: DataFrame, grain: str = "line_amount") -> DataFrame:
    """Order rows per response batch, at line-amount or order grain.

    ``line_amount`` makes the seven kept columns distinct within each batch,
    so equal line amounts of one order collapse.  ``order`` sums every
    element's amount per order group (nulls in the group dropped) first.
    """
    if grain == "line_amount":
        return elements.select("response_id", "requested_at", *LINE_COLUMNS).distinct()
    if grain == "order":
        return (elements.dropna(subset=list(ORDER_GROUP))
                .groupBy("response_id", "requested_at", *ORDER_GROUP)
                .agg(F.sum("total_price").alias("total_price")))
    raise ValueError(f"unknown grain {grain!r}")


def batch_key() -> Column:
    """Landing key of an order response, from its request hour and id."""
    return F.concat(landing_key("marketplace_orders", F.col("requested_at"), "orders_"),
                    F.col("response_id").cast("string"), F.lit(".json"))


def unusable_responses(api: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """The order responses that load nothing, with their ``outcome``.

    ``parsed`` is their :func:`parse_orders`, if there is one already.
    """
    return unusable_orders(parse_orders(api) if parsed is None else parsed)


def report_rejects(rejects: DataFrame, path: str) -> None:
    """Add rejected responses to the report at ``path``; one that is rejected again replaces its earlier entry."""
    spark, dated = rejects.sparkSession, rejects.withColumn("dt", F.to_date("requested_at"))
    earlier = read_table_at(spark, path, nullable(dated.schema)) if path_exists(spark, path) else None
    merge_batches(dated, earlier, rejects, path, ["dt"], key="response_id")


def marketplace_order_rows(batches: DataFrame, customers: DataFrame, accounts: DataFrame, target: str | None = None) -> DataFrame:
    """Batch rows enriched with buyers and mapped to the raw marketplace order columns.

    Buyers erased from the table at ``target`` stay erased.
    """
    enriched = resolve_buyer(batches, customers, accounts, key="customer_id")
    if target is not None:
        enriched = hide_erased(enriched, target, "customer_id", ["buyer_name", "buyer_email", "shipping_address_json"])
    source_file = batch_key()
    now = F.current_timestamp()
    return enriched.select(
        F.col("requested_at").alias("ingested_at"), "order_id",
        purchase_date("created_at").alias("purchase_date"),
        F.col("processed_at").alias("last_update_date"),
        F.lit("Dispatched").alias("order_status"), F.lit("AFN").alias("fulfillment_channel"),
        F.lit("Amazon.de").alias("sales_channel"),
        "buyer_name", "buyer_email", "shipping_address_json", "currency",
        F.col("total_price").cast(RAW_NUMERIC).alias("order_total"), "is_b2b",
        now.alias("load_at"), load_id(source_file).alias("load_id"), source_file.alias("source_file"),
        now.alias("source_ts"), ingestion_uuid().alias("ingestion_uuid"),
    )


def nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


def raw_marketplace_schema(rows: DataFrame) -> StructType:
    return StructType(nullable(rows.schema).fields + [StructField("dt", DateType(), True)])


def order_loads(api: DataFrame) -> DataFrame:
    """``dt`` and ``load_id`` of every order response, usable or not."""
    return api.where(F.col("endpoint") == "orders").select(F.to_date("requested_at").alias("dt"), load_id(batch_key()).alias("load_id"))


def merge_loads(rows: DataFrame, api: DataFrame, target: str, schema: StructType, order: str) -> DataFrame:
    """Append ``rows``, sorted by the column ``order``, to the table at ``target`` in place of earlier loads of the responses in ``api``; returns the days just loaded."""
    loads = order_loads(api)
    days = [r.dt for r in loads.select("dt").distinct().collect()]
    recent = lambda: read_table_at(rows.sparkSession, target, schema).where(F.col("dt").isin(days))
    merge_batches(rows.withColumn("dt", F.to_date("ingested_at")), recent(), loads, target, ["dt"],
                  write=partial(append_partitions, sort_by=[order]))
    return recent()


def load_marketplace_orders(spark: SparkSession, api: DataFrame, customers: DataFrame,
                            accounts: DataFrame, target: str, grain: str = "line_amount", parsed: DataFrame | None = None) -> DataFrame:
    """Land and append the usable order responses of ``api`` to the table at ``target``.

    ``parsed`` is their :func:`parse_orders`, if several loads share it.

    Rejected responses (error status, bad JSON, missing, empty or non-list
    data) load nothing, and lose the rows of an earlier load; they are added
    with their outcome to the report at ``<target>_rejected``.
    Each batch is landed as NDJSON with explicit nulls under
    ``<target>_landing/marketplace_orders/dt=<day>/hr=<hour>``, where every
    line names its batch by ``load_id``.  The batches of an hour share its
    files; a later run replaces only those that it loads again.  The batch is
    then appended with replace-by-``load_id``.
    """
    parsed = parse_orders(api) if parsed is None else parsed
    report_rejects(unusable_responses(api, parsed), f"{target}_rejected")
    rows = marketplace_order_rows(order_batches(parsed_elements(parsed), grain), customers, accounts, target).checkpoint()
    landed = rows.withColumns({"dt": F.to_date("ingested_at"), "hr": F.date_format("ingested_at", "HH")})
    landing = f"{target}_landing/marketplace_orders"
    earlier = read_ndjson_export(spark, landing, nullable(landed.schema)) if path_exists(spark, landing) else None
    merge_batches(landed, earlier, rows, landing, ["dt", "hr"], write=land_ndjson)
    schema = raw_marketplace_schema(rows)
    ensure_table(spark, target, schema, ["dt"])
    assert_loaded(merge_loads(rows, parsed, target, schema, "order_id"), rows.select("load_id"))
    table = read_table_at(spark, target, schema)
    return table.select(*RAW_ORDER_COLUMNS)


def item_batches(elements: DataFrame) -> DataFrame:
    """The usable order responses with the ``reason`` to reject them: an item without its order id or item id."""
    return elements.groupBy("response_id", "requested_at").agg(
        F.count_if(F.col("order_id").isNull()).alias("no_order"), F.count_if(F.col("order_item_id").isNull()).alias("no_item")
    ).select("response_id", "requested_at", F.when(F.col("no_order") > 0, "item without order id")
             .when(F.col("no_item") > 0, "item without item id").alias("reason"))


def order_item_rows(elements: DataFrame, accepted: DataFrame) -> DataFrame:
    """The items of the ``accepted`` responses in the columns of the raw order-item table, one to one."""
    return stamp_lineage(elements.join(accepted.select("response_id"), "response_id", "left_semi").select(
        "response_id", "requested_at", purchase_date("created_at").alias("order_date"), "order_item_id",
        F.col("order_id").alias("amazon_order_id"), F.lit(None).cast("string").alias("asin"), F.col("sku").alias("seller_sku"),
        F.col("quantity").alias("quantity_ordered"), F.col("price").cast(RAW_NUMERIC).alias("item_price_amount"),
        F.lit(None).cast(RAW_NUMERIC).alias("tax_amount")), ingested_at=F.col("requested_at"), source_file=batch_key()).select(*RAW_ITEM.columns)


def load_order_items(spark: SparkSession, api: DataFrame, target: str, parsed: DataFrame | None = None) -> DataFrame:
    """Append the items of the usable order responses of ``api`` to the raw order-item table at ``target``.

    ``parsed`` is their :func:`parse_orders`, if several loads share it.

    Items are kept one to one.  A response with an item that lacks its order id
    or item id loads nothing, and is added to the report at
    ``<target>_rejected`` with the reason, as are the unusable responses.
    Loading a response again replaces its items, also by none if it is now rejected.
    """
    schema = StructType(RAW_ITEM.nullable_schema().fields + [StructField("dt", DateType(), True)])
    ensure_table(spark, target, schema, ["dt"])
    parsed = parse_orders(api) if parsed is None else parsed
    elements = parsed_elements(parsed)
    batches = item_batches(elements).checkpoint()
    rejected = batches.where("reason is not null").unionByName(
        unusable_responses(api, parsed).select("response_id", "requested_at", F.col("outcome").alias("reason"))).checkpoint()
    report_rejects(rejected, f"{target}_rejected")
    accepted = batches.where("reason is null")
    loaded = merge_loads(order_item_rows(elements, accepted), parsed, target, schema, "amazon_order_id")
    assert_loaded(loaded, accepted.select(load_id(batch_key()).alias("load_id")))
    table = read_table_at(spark, target, schema)
    return table.select(*RAW_ITEM.columns)


def ingest_marketplace_order_items(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the items of all marketplace order responses into the raw order-item table."""
    prepare(spark)
    return load_order_items(spark, responses(spark, root), target or work_path(spark, "raw_amazon_order_item"))


def ingest_marketplace_orders(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Marketplace order responses to the raw marketplace order table (line-amount grain)."""
    prepare(spark)
    target = target or work_path(spark, "raw_amazon_order")
    return load_marketplace_orders(spark, responses(spark, root), read_table(spark, root, "customer_master"),
                                   read_table(spark, root, "account_master"), target)


def ingest_marketplace_orders_by_order(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The same load at true order grain: line amounts summed per order first."""
    prepare(spark)
    target = target or work_path(spark, "raw_amazon_order_by_order")
    return load_marketplace_orders(spark, responses(spark, root), read_table(spark, root, "customer_master"),
                                   read_table(spark, root, "account_master"), target, grain="order")


def latest_order_versions(elements: DataFrame) -> DataFrame:
    """Per order, the distinct elements of the response holding its newest version.

    The version is the response with the greatest ``processed_at`` for the
    order, ties to the greatest response id.  Every step is a grouped
    aggregate combined map-side, so an order with very many elements is
    reduced before it is shuffled.
    """
    e = elements.distinct()
    per_resp = e.groupBy("order_id", "response_id").agg(
        F.max("processed_at").alias("_p"),
        F.min_by(F.struct("created_at", "processed_at", "customer_id", "currency"), F.struct(F.col("order_item_id").isNull(), "order_item_id")).alias("_first"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_price").cast(TOTAL).alias("amount"))
    best = per_resp.groupBy("order_id").agg(
        F.max_by(F.struct("response_id", "_first", "lines", "amount"), F.struct("_p", "response_id")).alias("_b"),
        F.count(F.lit(1)).alias("versions"))
    return best.select("order_id", F.col("_b.response_id").alias("response_id"),
                       F.col("_b._first.created_at").alias("created_at"),
                       F.col("_b._first.processed_at").alias("processed_at"),
                       F.col("_b._first.customer_id").alias("customer_id"),
                       F.col("_b._first.currency").alias("currency"),
                       F.col("_b.lines").alias("lines"), F.col("_b.amount").alias("amount"), "versions")


def latest_marketplace_orders(spark: SparkSession, root: str) -> DataFrame:
    """Marketplace orders sent more than once, resolved to their latest version."""
    prepare(spark)
    e = order_elements(responses(spark, root)).drop("requested_at")
    return latest_order_versions(e).select("order_id", "created_at", "processed_at", "customer_id", "currency",
                                           "lines", "amount", "versions")


# ------------------------------------------------------------------ catalog


def catalog_days(api: DataFrame) -> DataFrame:
    """Catalog elements of usable catalog responses with their UTC pull day."""
    return catalog_elements(api).withColumn("day", F.to_date("requested_at"))


def catalog_rows(elements: DataFrame, day: str) -> DataFrame:
    """The distinct products of a day's pull in the columns of the raw catalog table."""
    batch = elements.where(F.col("day") == F.to_date(F.lit(day))).select(*CATALOG_FIELDS).distinct()
    midnight = F.to_timestamp(F.lit(day))
    source_file = F.concat(F.lit(f"marketplace_catalog/dt={day}/catalog_"),
                           F.date_format(midnight, "yyyyMMdd'T'HHmmss"), F.lit(".json"))
    return stamp_lineage(batch.withColumn("_file", source_file), ingested_at=midnight, source_file=F.col("_file")).select(*RAW_CATALOG.columns)


def load_catalog_day(spark: SparkSession, elements: DataFrame, day: str, target: str) -> DataFrame | None:
    """Replace the raw catalog table with the pull of ``day``; skip a loaded day.

    Returns None when the day is already in the table.  The batch is checked
    to have rows before the table is replaced, and the table is checked to
    hold the day after.
    """
    schema = RAW_CATALOG.nullable_schema()
    if path_exists(spark, target):
        current = read_table_at(spark, target, schema)
        if not current.where(F.to_date("ingested_at") == F.to_date(F.lit(day))).isEmpty():
            return None
    staged = catalog_rows(elements, day).checkpoint()
    if staged.isEmpty():
        raise ValueError(f"catalog pull of {day} has no rows")
    replace_table(staged, target)
    table = read_table_at(spark, target, schema)
    if table.where(F.to_date("ingested_at") == F.to_date(F.lit(day))).isEmpty():
        raise RuntimeError(f"catalog table holds no rows for {day} after the load")
    return table


def ingest_marketplace_catalog(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the latest daily catalog pull as a full replacement of the raw catalog table.

    Days are loaded in order and each replaces the table, so only the latest
    day's load survives; earlier days are skipped straight to it, as their
    loads would be overwritten.
    """
    prepare(spark)
    target = target or work_path(spark, "raw_amazon_catalog")
    elements = catalog_days(responses(spark, root))
    latest = elements.agg(F.max("day")).first()[0]
    if latest is None:
        raise ValueError("no usable catalog pull")
    load_catalog_day(spark, elements, latest.isoformat(), target)
    return read_table_at(spark, target, RAW_CATALOG.nullable_schema())


def catalog_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog product's price across the pulls as a validity-dated history."""
    prepare(spark)
    e = catalog_days(responses(spark, root))
    priced = e.select("product_id", "day", F.col("price").try_cast("decimal(18,3)").alias("price")) \
        .where(F.col("price").isNotNull() & F.col("product_id").isNotNull())
    daily = priced.groupBy("product_id", "day").agg(F.min("price").alias("price"))
    v = change_versions(daily, key=["product_id"], order=[F.col("day")], value=F.col("price"))
    return v.select("product_id", F.col("version").cast("int").alias("version"), F.col("value").alias("price"),
                    F.col("valid_from").alias("valid_from"),
                    F.date_sub(F.col("next_from"), 1).alias("valid_to"))


# ------------------------------------------------------- reference SQL (DuckDB)

_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

ORDER_ELEMENTS_SQL = r"""
WITH r AS (
  SELECT response_id, requested_at, body FROM api_responses
  WHERE endpoint = 'orders' AND status_code < 400 AND json_valid(body)),
u AS (
  SELECT * FROM r
  WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY' AND json_array_length(body, '$.data') > 0),
e AS (SELECT response_id, requested_at, unnest(json_extract(body, '$.data[*]')) AS el FROM u),
t AS (
  SELECT response_id, requested_at,
         json_extract_string(el, '$.order_id') AS order_id,
         json_extract_string(el, '$.created_at') AS c_text,
         json_extract_string(el, '$.processed_at') AS p_text,
         json_extract_string(el, '$.order_item_id') AS order_item_id,
         json_extract_string(el, '$.product_id') AS product_id,
         json_extract_string(el, '$.SKU') AS sku,
         json_extract_string(el, '$.quantity') AS quantity,
         json_extract_string(el, '$.price') AS price,
         json_extract_string(el, '$.currency') AS currency,
         json_extract_string(el, '$.total_price') AS total_price,
         json_extract_string(el, '$.customer_id') AS customer_id,
         json_extract_string(el, '$.is_b2b') AS is_b2b
  FROM e)
SELECT response_id, requested_at AT TIME ZONE 'UTC' AS requested_at, order_id,
       (CASE WHEN regexp_full_match(c_text, '""" + _ISO + r"""') THEN try_cast(c_text AS TIMESTAMPTZ) END)
         AT TIME ZONE 'UTC' AS created_at,
       (CASE WHEN regexp_full_match(p_text, '""" + _ISO + r"""') THEN try_cast(p_text AS TIMESTAMPTZ) END)
         AT TIME ZONE 'UTC' AS processed_at,
       order_item_id, try_cast(product_id AS BIGINT) AS product_id, sku, try_cast(quantity AS BIGINT) AS quantity,
       try_cast(price AS DECIMAL(18,2)) AS price, currency, try_cast(total_price AS DECIMAL(18,2)) AS total_price,
       customer_id, try_cast(is_b2b AS BOOLEAN) AS is_b2b
FROM t
"""

FETCHED_PAGES_SQL = r"""
WITH p AS (
  SELECT r.*, a.status_code, a.elapsed_ms, a.url IS NOT NULL AS found, a.elapsed_ms > 30000 AS late, a.body
  FROM api_requests r LEFT JOIN api_recordings a ON a.url = r.url),
c AS (
  SELECT *, CASE WHEN NOT found THEN 'no_answer' WHEN late THEN 'timeout' WHEN status_code IS NULL THEN 'broken'
                 WHEN status_code >= 400 THEN 'http_error' WHEN NOT coalesce(json_valid(body), false) THEN 'invalid_json'
                 WHEN json_type(body) <> 'OBJECT' OR NOT json_exists(body, '$.data') THEN 'missing_data'
                 WHEN json_type(body, '$.data') <> 'ARRAY' THEN 'not_a_list'
                 WHEN json_array_length(body, '$.data') = 0 THEN 'empty' ELSE 'ok' END AS outcome FROM p)
SELECT request_id, endpoint, requested_at AT TIME ZONE 'UTC' AS requested_at, url, status_code, elapsed_ms, outcome,
       CASE WHEN outcome IN ('ok', 'empty') THEN CAST(json_array_length(body, '$.data') AS BIGINT) END AS elements,
       CASE WHEN NOT late AND status_code IS NOT NULL THEN body END AS body
FROM c
"""

DISTINCT_LINES_SQL = r"""
WITH e AS (""" + ORDER_ELEMENTS_SQL + r""")
SELECT DISTINCT order_id, customer_id, created_at, processed_at, currency, total_price, is_b2b FROM e
"""

FLAGGED_BUYER_NAMES_SQL = r"""
WITH d AS (""" + DISTINCT_LINES_SQL + r""")
SELECT d.order_id, d.customer_id, d.created_at, d.processed_at, d.currency, d.total_price, d.is_b2b,
       CASE WHEN coalesce(d.is_b2b, false) THEN coalesce(a.company_name, '')
            ELSE regexp_replace(concat_ws(' ', c.first_name, c.last_name), '^\s+|\s+$', '', 'g') END AS buyer_name
FROM d LEFT JOIN customer_master c ON c.customer_id = d.customer_id
       LEFT JOIN account_master a ON a.account_id = d.customer_id
"""

RESPONSE_OUTCOMES_SQL = r"""
WITH c AS (
  SELECT response_id, endpoint, requested_at, status_code, body,
         CASE WHEN status_code >= 400 THEN 'http_error'
              WHEN NOT json_valid(body) THEN 'invalid_json'
              WHEN json_type(body) <> 'OBJECT' OR NOT json_exists(body, '$.data') THEN 'missing_data'
              WHEN json_type(body, '$.data') <> 'ARRAY' THEN 'not_a_list'
              WHEN json_array_length(body, '$.data') = 0 THEN 'empty'
              ELSE 'ok' END AS outcome
  FROM api_responses)
SELECT response_id, endpoint, requested_at AT TIME ZONE 'UTC' AS requested_at, status_code, outcome,
       CASE WHEN outcome IN ('ok', 'empty') THEN CAST(json_array_length(body, '$.data') AS BIGINT) END AS elements
FROM c
"""

LATEST_ORDER_VERSIONS_SQL = r"""
WITH e AS (""" + ORDER_ELEMENTS_SQL + r"""),
d AS (SELECT DISTINCT * EXCLUDE (requested_at) FROM e),
p AS (SELECT order_id, response_id, max(processed_at) AS p FROM d GROUP BY order_id, response_id),
b AS (SELECT order_id, response_id FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY p DESC NULLS LAST, response_id DESC) AS rn FROM p)
      WHERE rn = 1),
vers AS (SELECT order_id, count(DISTINCT response_id) AS versions FROM d GROUP BY order_id),
x AS (SELECT d.* FROM d JOIN b ON b.response_id = d.response_id AND b.order_id IS NOT DISTINCT FROM d.order_id),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) AS rn FROM x) WHERE rn = 1),
agg AS (SELECT order_id, count(*) AS lines, CAST(sum(total_price) AS DECIMAL(28,2)) AS amount FROM x GROUP BY order_id)
SELECT f.order_id, f.created_at, f.processed_at, f.customer_id, f.currency, agg.lines, agg.amount, vers.versions
FROM f JOIN agg ON agg.order_id IS NOT DISTINCT FROM f.order_id
       JOIN vers ON vers.order_id IS NOT DISTINCT FROM f.order_id
"""

CATALOG_PRICE_VERSIONS_SQL = r"""
WITH r AS (
  SELECT requested_at, body FROM api_responses
  WHERE endpoint = 'catalog' AND status_code < 400 AND json_valid(body)),
u AS (SELECT * FROM r WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
                          AND json_array_length(body, '$.data') > 0),
e AS (SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, unnest(json_extract(body, '$.data[*]')) AS el FROM u),
p AS (SELECT json_extract_string(el, '$.product_id') AS product_id, day,
             try_cast(json_extract_string(el, '$.price') AS DECIMAL(18,3)) AS price FROM e),
d AS (SELECT product_id, day, min(price) AS price FROM p WHERE price IS NOT NULL AND product_id IS NOT NULL
      GROUP BY product_id, day),
o AS (SELECT *, lag(price) OVER w AS prev, row_number() OVER w AS rn FROM d
      WINDOW w AS (PARTITION BY product_id ORDER BY day)),
g AS (SELECT *, sum(CASE WHEN rn = 1 OR prev IS DISTINCT FROM price THEN 1 ELSE 0 END)
                  OVER (PARTITION BY product_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS version FROM o),
v AS (SELECT product_id, version, min(price) AS price, min(day) AS valid_from FROM g GROUP BY product_id, version)
SELECT product_id, CAST(version AS INTEGER) AS version, price, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY product_id ORDER BY version) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM v
"""

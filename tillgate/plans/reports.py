"""Reports across feeds: what the order loads lost, tax due on web-shop sales, and aged stock that does not sell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import TOTAL
from ..functions.text import strip_text, upper_code
from ..functions.time import month_start, path_day
from ..operators.dedupe import latest_per_key_by_max
from ..operators.lookups import small
from ..session import prepare, stored
from ..sources.api import order_elements
from ..sources.tables import read_table
from .marketplace import ORDER_ELEMENTS_SQL, ingest_marketplace_orders, latest_order_versions
from .webshop_orders import ingest_webshop_orders

#: Tax rates of categories where no rule applies.
DEFAULT_RATES = {"standard": "0.20", "reduced": "0.07", "zero": "0"}
#: Days of sales that stock is held against.
SALES_DAYS = 28


def _orders_per_day(rows: DataFrame, day: Column, batch: str, amount: str, name: str) -> DataFrame:
    """Per day the distinct orders of its batches and their amount."""
    orders = rows.groupBy(day.alias("day"), batch, "order_id").agg(F.sum(amount).alias("amount"))
    return orders.groupBy("day").agg(F.count("order_id").alias(f"{name}_orders"),
                                     F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias(f"{name}_amount"))


def compare_loads(feed: DataFrame, loaded: DataFrame, name: str) -> DataFrame:
    """Orders and amounts per day of a feed, of its raw table, and what the table lacks."""
    orders, amount = F.coalesce("loaded_orders", F.lit(0)), F.coalesce("loaded_amount", F.lit(0).cast(TOTAL))
    return feed.join(loaded, "day", "left").select(
        F.lit(name).alias("feed"), "day", "feed_orders", orders.alias("loaded_orders"), (F.col("feed_orders") - orders).alias("missing_orders"),
        "feed_amount", amount.alias("loaded_amount"), (F.col("feed_amount") - amount).cast(TOTAL).alias("missing_amount"))


def reconcile_order_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load both order feeds and show per day which orders and amounts did not reach the raw tables."""
    prepare(spark)
    lines = read_table(spark, root, "order_lines")
    web = ingest_webshop_orders(spark, root).withColumnRenamed("id", "order_id")
    items = order_elements(read_table(spark, root, "api_responses"), ("order_id", "total_price"))
    market = ingest_marketplace_orders(spark, root)
    loaded_on = F.to_date("ingested_at")
    return compare_loads(_orders_per_day(lines, path_day("drop_file"), "drop_file", "total_price", "feed"),
                         _orders_per_day(web, loaded_on, "load_id", "total_price", "loaded"), "webshop").unionByName(
        compare_loads(_orders_per_day(items, F.to_date("requested_at"), "response_id", "total_price", "feed"),
                      _orders_per_day(market, loaded_on, "load_id", "order_total", "loaded"), "marketplace"))


def with_tax_rate(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``rate`` and ``by_default`` to lines with ``country``, ``tax_category`` and ``day``.

    The rules of a country and category travel as one short array, so each line
    meets them in an equality join and picks the valid one itself: the latest
    ingested, then the greatest rate.
    """
    valid = F.struct("ingested_at", "rate", "valid_from", "valid_to")
    filed = small(rules.groupBy(upper_code("jurisdiction").alias("_country"), F.lower(strip_text("tax_category")).alias("_category"))
                  .agg(F.collect_set(valid).alias("_rules")))
    fits = F.filter("_rules", lambda r: (r["valid_from"] <= F.col("day")) & (r["valid_to"].isNull() | (F.col("day") <= r["valid_to"])))
    default = F.coalesce(*[F.when(F.col("tax_category") == c, F.lit(r).cast("decimal(18,6)")) for c, r in DEFAULT_RATES.items()])
    joined = lines.join(filed, (F.col("country") == F.col("_country")) & (F.col("tax_category") == F.col("_category")), "left")
    ruled = joined.withColumn("_ruled", F.array_max(fits)["rate"])
    return ruled.withColumns({"rate": F.coalesce("_ruled", default), "by_default": F.col("_ruled").isNull() & default.isNotNull()}).drop(
        "_country", "_category", "_rules", "_ruled")


def webshop_tax_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Tax due on web-shop sales per month, country, category and currency, rounded line by line."""
    prepare(spark)
    lines = latest_per_key_by_max(
        read_table(spark, root, "order_lines").select("order_item_id", "drop_modified_at", "drop_file", "created_at", "customer_id", "product_id",
                                                      "currency", "total_price"),
        ["order_item_id"], F.struct("drop_modified_at", "drop_file"))
    homes = read_table(spark, root, "customer_master").select(F.col("customer_id").alias("buyer"), F.lit(0).alias("rank"), "country").unionByName(
        read_table(spark, root, "account_master").select(F.col("account_id").alias("buyer"), F.lit(1).alias("rank"), F.col("company_country").alias("country")))
    # Stored, so that a buyer with very many lines can be split in the join.
    homes = stored(homes.where("country is not null").groupBy("buyer").agg(upper_code(F.min_by("country", F.struct("rank", "country"))).alias("country")),
                   "buyer-countries")
    taxed = read_table(spark, root, "product_tax").select(F.col("product_id").alias("_product"), F.lower(strip_text("tax_category")).alias("tax_category"))
    placed = (lines.join(homes, strip_text("customer_id") == F.col("buyer"), "left").join(taxed, F.col("product_id") == F.col("_product"), "left")
              .select(month_start(F.to_date("created_at")).alias("month"), F.to_date("created_at").alias("day"), "country", "tax_category",
                      upper_code("currency").alias("currency"), "total_price"))
    rated = with_tax_rate(placed, read_table(spark, root, "tax_rules"))
    tax = F.round(F.col("total_price").cast("decimal(18,2)") * F.col("rate").cast("decimal(18,6)"), 2)
    return rated.groupBy("month", "country", "tax_category", "currency").agg(
        F.count("*").alias("lines"), F.sum("total_price").cast(TOTAL).alias("net"), F.coalesce(F.sum(tax), F.lit(0)).cast(TOTAL).alias("tax"),
        F.count_if("by_default").alias("default_lines"), F.count_if(F.col("rate").isNull()).alias("unrated_lines"))


def aged_stock_cover(spark: SparkSession, root: str) -> DataFrame:
    """Stock, fees, recent sales and days of cover per snapshot and product.

    Sales are summed per product and day first; each such sum then counts for
    the snapshots of the following days, so the join is one of equal keys.
    """
    prepare(spark)
    sku = upper_code("sku").alias("sku")
    stock = read_table(spark, root, "inventory_aged").distinct().groupBy("snapshot_date", sku).agg(
        F.sum("quantity").alias("quantity"), F.sum("storage_fee").cast(TOTAL).alias("storage_fee"), F.max("age_days").alias("oldest_days"))
    web = latest_per_key_by_max(read_table(spark, root, "order_lines").select("order_item_id", "drop_modified_at", "drop_file", "created_at", "sku", "quantity"),
                                ["order_item_id"], F.struct("drop_modified_at", "drop_file"))
    elements = order_elements(read_table(spark, root, "api_responses")).drop("requested_at").distinct()
    market = elements.join(latest_order_versions(elements).select("order_id", "response_id"), ["order_id", "response_id"])
    day = F.to_date("created_at").alias("day")
    sold = web.select(sku, day, "quantity").unionByName(market.select(sku, day, "quantity")).groupBy("sku", "day").agg(F.sum("quantity").alias("units"))
    snapshots = small(stock.select("snapshot_date").distinct())
    recent = (sold.select("sku", "units", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", SALES_DAYS))).alias("snapshot_date"))
              .join(snapshots, "snapshot_date", "left_semi").groupBy("snapshot_date", "sku").agg(F.sum("units").alias("sold")))
    # Tenths of a day in whole numbers, so that halves round exactly.
    tenths = F.expr(f"sign(quantity) * ((abs(quantity) * {20 * SALES_DAYS} + units_sold) div (2 * units_sold))")
    return (stock.join(recent, ["snapshot_date", "sku"], "left").withColumn("units_sold", F.coalesce("sold", F.lit(0)))
            .select("snapshot_date", "sku", "quantity", "storage_fee", "oldest_days", "units_sold",
                    F.when(F.col("units_sold") > 0, (tenths.cast("decimal(18,0)") / 10)).cast("decimal(18,1)").alias("days_of_cover")))


# ------------------------------------------------------- reference SQL (DuckDB)

_LAST_LINES_SQL = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY drop_modified_at DESC, drop_file DESC) AS rn
                                    FROM order_lines) WHERE rn = 1"""

WEBSHOP_TAX_SQL = r"""
WITH u AS (""" + _LAST_LINES_SQL + r"""),
l AS (
  SELECT u.order_item_id, u.total_price, CAST(u.created_at AT TIME ZONE 'UTC' AS DATE) AS day, upper(trim(u.currency)) AS currency,
         upper(trim(coalesce(c.country, a.company_country))) AS country, lower(trim(p.tax_category)) AS tax_category
  FROM u LEFT JOIN customer_master c ON c.customer_id = trim(u.customer_id) LEFT JOIN account_master a ON a.account_id = trim(u.customer_id)
         LEFT JOIN product_tax p ON p.product_id = u.product_id),
r AS (
  SELECT l.*, t.rate AS ruled,
         row_number() OVER (PARTITION BY l.order_item_id ORDER BY t.ingested_at DESC NULLS LAST, t.rate DESC) AS k
  FROM l LEFT JOIN tax_rules t ON upper(trim(t.jurisdiction)) = l.country AND lower(trim(t.tax_category)) = l.tax_category
                              AND t.valid_from <= l.day AND (t.valid_to IS NULL OR l.day <= t.valid_to)),
x AS (
  SELECT *, coalesce(ruled, CASE tax_category WHEN 'standard' THEN 0.20 WHEN 'reduced' THEN 0.07 WHEN 'zero' THEN 0 END) AS rate
  FROM r WHERE k = 1)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, country, tax_category, currency, count(*) AS lines,
       CAST(sum(total_price) AS DECIMAL(28,2)) AS net, CAST(coalesce(sum(round(total_price * rate, 2)), 0) AS DECIMAL(28,2)) AS tax,
       count(*) FILTER (WHERE ruled IS NULL AND rate IS NOT NULL) AS default_lines, count(*) FILTER (WHERE rate IS NULL) AS unrated_lines
FROM x GROUP BY 1, 2, 3, 4
"""

STOCK_COVER_SQL = r"""
WITH s AS (
  SELECT snapshot_date, upper(trim(sku)) AS sku, sum(quantity) AS quantity, CAST(sum(storage_fee) AS DECIMAL(28,2)) AS storage_fee,
         max(age_days) AS oldest_days
  FROM (SELECT DISTINCT * FROM inventory_aged) GROUP BY 1, 2),
m AS (
  SELECT DISTINCT e.* EXCLUDE (requested_at) FROM (""" + ORDER_ELEMENTS_SQL + r""") e
  JOIN (SELECT order_id AS o, max_by(response_id, (processed_at, response_id)) AS r FROM (""" + ORDER_ELEMENTS_SQL + r""") GROUP BY 1)
    ON e.order_id = o AND e.response_id = r),
q AS (
  SELECT upper(trim(sku)) AS sku, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, quantity FROM (""" + _LAST_LINES_SQL + r""")
  UNION ALL SELECT upper(trim(sku)), CAST(created_at AS DATE), quantity FROM m),
c AS (
  SELECT s.*, coalesce((SELECT sum(q.quantity) FROM q WHERE q.sku = s.sku AND q.day < s.snapshot_date AND q.day >= s.snapshot_date - 28), 0) AS units_sold
  FROM s)
SELECT *, CASE WHEN units_sold > 0 THEN CAST(round(CAST(quantity * 28 AS DOUBLE) / units_sold, 1) AS DECIMAL(18,1)) END AS days_of_cover FROM c
"""

"""Erase buyers' personal data from the raw order and customer tables and from landed files, for good."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.text import strip_text
from ..session import prepare, stored, work_path
from ..sinks.erasure import ERASED, erased_values, remember_erased
from ..sinks.exports import land_ndjson, read_ndjson_export
from ..sinks.tables import append_partitions, path_exists, read_table_at
from ..sources.api import order_elements
from ..sources.tables import read_table
from . import marketplace, webshop_customers, webshop_orders

#: What a marketplace order row keeps of the element behind it, apart from the buyer.
ORDER_ROW = ("load_id", "order_id", "purchase_date", "last_update_date", "currency", "order_total", "is_b2b")


class ErasureError(RuntimeError):
    """Data of an erased buyer is still stored."""


@dataclass
class Place:
    """A stored table or folder of landed files that may name buyers.

    ``find`` adds the column ``hit``, true for rows that still name one of the
    buyers; ``columns`` are the values to erase in these.
    """

    path: str
    read: Callable[[], DataFrame]
    find: Callable[[DataFrame], DataFrame]
    columns: Sequence[str]
    partition_by: Sequence[str]
    write: Callable[..., None] = append_partitions


def erase_place(place: Place) -> DataFrame:
    """Erase the buyers in one place and return the ``n`` rows changed per partition.

    Only partitions that hold such rows are written again.  They are stored
    aside first, so a run that is cut short can be repeated.
    """
    keys = list(place.partition_by)
    touched = stored(place.find(place.read()).where("hit").groupBy(*keys).agg(F.count("*").alias("n")), "erased-partitions")
    if touched.isEmpty():
        return touched
    rows = place.read()
    if "dt" in keys:
        # At most one value per day, so that other days are not even read.
        rows = rows.where(F.col("dt").isin([r.dt for r in touched.select("dt").distinct().collect()]))
    found = place.find(rows.join(touched.select(keys), keys, "left_semi").select(rows.columns))
    anew = stored(erased_values(found, F.col("hit"), place.columns).select(rows.columns), "erased-rows")
    place.write(anew, place.path, keys)
    if not place.find(place.read()).where("hit").isEmpty():
        raise ErasureError(f"erased buyers are still found in {place.path}")
    return touched


def named_in(key: str, ids: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Finds rows whose ``key`` is one of ``ids`` after trimming."""
    return lambda rows: rows.withColumn("hit", F.coalesce(strip_text(key).isin(*ids), F.lit(False)))


def behind_orders(api: DataFrame, customers: DataFrame, accounts: DataFrame, ids: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Finds marketplace order rows, which keep no buyer id, by the order elements that they were made of.

    An order has one buyer, so the buyer's name and email, which may have
    changed in the masters since, are not compared.
    """
    elements = stored(order_elements(api, marketplace.LINE_COLUMNS).where(strip_text("customer_id").isin(*ids)), "erased-elements")
    # Both grains of the table: single line amounts, and their sum per order.
    rows = [marketplace.marketplace_order_rows(marketplace.order_batches(elements, grain), customers, accounts) for grain in ("line_amount", "order")]
    wanted = stored(rows[0].unionByName(rows[1]).select(F.struct(*ORDER_ROW).alias("wanted")).distinct(), "erased-orders")

    def find(table: DataFrame) -> DataFrame:
        known = table.join(wanted, F.struct(*(table[c] for c in ORDER_ROW)) == wanted["wanted"], "left")
        return known.withColumn("hit", F.col("wanted").isNotNull() & ~F.col("buyer_name").eqNullSafe(ERASED)).drop("wanted")
    return find


def erase_from_tables(spark: SparkSession, base: str, api: DataFrame, customers: DataFrame, accounts: DataFrame,
                      ids: Sequence[str], landed_lines: str | None = None) -> DataFrame:
    """Erase consumers in the raw tables under ``base``, in what their loads landed or set aside, and in ``landed_lines``.

    ``landed_lines`` is a folder of order lines by drop day and hour.  One row
    per table comes back: its rows, and the rows and days that were changed.
    A repeated run finds nothing left to change.  Later loads of the tables
    keep these consumers erased.
    """
    ids = sorted({i.strip() for i in ids} - {""})
    orders, people, market = (f"{base}/{t}" for t in ("raw_shopify_order", "raw_shopify_customer", "raw_amazon_order"))
    for target in (orders, people, market):
        remember_erased(spark, target, ids)
    parts, person = ("dt", "load_id"), ("id", "email", "addresses_json")
    market_schema = marketplace.raw_marketplace_schema(marketplace.marketplace_order_rows(
        marketplace.order_batches(order_elements(api)), customers, accounts))
    landed_schema = StructType(market_schema.fields + [webshop_orders.LANDING_EXTRA["hr"]])
    landing, behind = f"{market}_landing/marketplace_orders", behind_orders(api, customers, accounts, ids)
    buyer = ("buyer_name", "buyer_email", "shipping_address_json")
    tables = {
        "raw_shopify_order": Place(orders, lambda: read_table_at(spark, orders, webshop_orders.raw_order_schema()),
                                   named_in("customer_id", ids), ("customer_id",), parts),
        "raw_shopify_customer": Place(people, lambda: read_table_at(spark, people, webshop_customers.raw_customer_schema()),
                                      named_in("id", ids), person, parts),
        "raw_amazon_order": Place(market, lambda: read_table_at(spark, market, market_schema), behind, buyer, ("dt",)),
    }
    files = [
        Place(f"{people}_rejected", lambda: read_table_at(spark, f"{people}_rejected", webshop_customers.RAW_CUSTOMER.nullable_schema()),
              named_in("id", ids), person, ("load_id",)),
        Place(landing, lambda: read_ndjson_export(spark, landing, landed_schema), behind, buyer, ("dt", "hr"), land_ndjson),
    ]
    if landed_lines is not None:
        files.append(Place(landed_lines, lambda: spark.read.option("basePath", landed_lines).schema(
            StructType(spark.read.parquet(landed_lines).drop("dt", "hr").schema.fields + webshop_orders.LANDING_EXTRA.fields)).parquet(landed_lines),
            named_in("customer_id", ids), ("customer_id",), ("dt", "hr")))
    for place in files:
        if path_exists(spark, place.path):
            erase_place(place)
    report = []
    for name, place in tables.items():
        changed = erase_place(place).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_distinct("dt")).first()
        report.append((name, place.read().count(), *changed))
    return spark.createDataFrame(report, "table_name string, rows bigint, erased_rows bigint, erased_days bigint")


def erase_buyers(spark: SparkSession, root: str, ids: Sequence[str] = ("CUS-0000000016", "CUS-0000000044"), base: str | None = None,
                 landed_lines: str | None = None) -> DataFrame:
    """Erase consumers' personal data from the raw tables, so that no later load brings it back.

    Without ``base``, the folder of the raw tables, they are first loaded from
    the whole input.  Orders and amounts stay as they are.
    """
    prepare(spark)
    if base is None:
        base = work_path(spark, "erase-buyers")
        webshop_orders.ingest_webshop_orders(spark, root, f"{base}/raw_shopify_order")
        webshop_customers.ingest_webshop_customers(spark, root, f"{base}/raw_shopify_customer")
        marketplace.ingest_marketplace_orders(spark, root, f"{base}/raw_amazon_order")
    return erase_from_tables(spark, base, marketplace.responses(spark, root), read_table(spark, root, "customer_master"),
                             read_table(spark, root, "account_master"), ids, landed_lines)

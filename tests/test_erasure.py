"""Erased buyers are gone from every stored place, and stay so."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from tillgate.plans import erasure, marketplace, webshop_customers, webshop_orders
from tillgate.session import prepare
from tillgate.sources.api import order_elements
from tillgate.sources.tables import read_table


def _files(base: str) -> dict[str, int]:
    """Data files under a folder and when they were written."""
    return {str(p): p.stat().st_mtime_ns for p in Path(base).rglob("part-*")}


def _rows(df, but=()):
    return sorted((tuple(r) for r in df.drop(*but).collect()), key=repr)


def test_buyers_are_erased_everywhere_and_stay_erased(spark, small_root, scratch):
    prepare(spark)
    day = F.regexp_extract("drop_file", r"dt=(\d{4}-\d{2}-\d{2})", 1)
    lines = read_table(spark, small_root, "order_lines").where(day.between("2026-03-02", "2026-03-04"))
    feed = read_table(spark, small_root, "customer_feed").where(day.between("2026-03-04", "2026-03-08"))
    api = read_table(spark, small_root, "api_responses")
    masters = [read_table(spark, small_root, t) for t in ("customer_master", "account_master")]
    orders, people, market, landed = (f"{scratch}/{t}" for t in ("raw_shopify_order", "raw_shopify_customer", "raw_amazon_order", "landed"))

    def load():
        return (webshop_orders.load_webshop_orders(spark, lines, orders), webshop_customers.load_webshop_customers(spark, feed, people),
                marketplace.load_marketplace_orders(spark, api, *masters, market))

    before = [t.collect() for t in load()]
    webshop_orders.land_lines(spark, lines, landed)
    elements = order_elements(api)
    one = [df.where(f"{c} like 'CUS%'").groupBy(c).count().orderBy("count", c).first()[0]
           for df, c in ((spark.createDataFrame(before[0], webshop_orders.RAW_ORDER.nullable_schema()), "customer_id"),
                         (spark.createDataFrame(before[1], webshop_customers.RAW_CUSTOMER.nullable_schema()), "id"),
                         (elements.join(masters[0].select("customer_id"), "customer_id", "left_semi"), "customer_id"))]
    bought = {(r.response_id, r.order_id) for r in elements.where(F.col("customer_id").isin(one)).collect()}
    hit = [lambda r: r.customer_id in one, lambda r: r.id in one,
           lambda r: (int(r.source_file.rsplit("_", 1)[1].removesuffix(".json")), r.order_id) in bought]
    files = _files(scratch)

    ids = [f" {i}\t" for i in one]
    report = {r.table_name: r for r in erasure.erase_from_tables(spark, scratch, api, *masters, ids, landed).collect()}
    for rows, is_hit, name in zip(before, hit, ("raw_shopify_order", "raw_shopify_customer", "raw_amazon_order")):
        gone = [r for r in rows if is_hit(r)]
        assert gone and tuple(report[name])[1:] == (len(rows), len(gone), len({r.ingested_at.date() for r in gone}))
        days = {f"dt={r.ingested_at.date()}" for r in gone}
        kept = {p: t for p, t in files.items() if f"/{name}/" in p and not any(d in p for d in days)}
        assert kept.items() <= _files(scratch).items()
    columns = [("customer_id",), ("id", "email", "addresses_json"), ("buyer_name", "buyer_email", "shipping_address_json")]
    tables = [spark.read.parquet(p).select(*c) for p, c in ((orders, webshop_orders.RAW_ORDER.columns), (people, webshop_customers.RAW_CUSTOMER.columns),
                                                            (market, marketplace.RAW_ORDER_COLUMNS))]
    for table, rows, is_hit, erased in zip(tables, before, hit, columns):
        want = [tuple("erased" if is_hit(r) and c in erased else r[c] for c in table.columns) for r in rows]
        assert _rows(table) == sorted(want, key=repr)

    # Nothing that was landed or set aside names them, nor their names and emails.
    personal = one + [r.email for r in masters[0].where(F.col("customer_id").isin(one)).collect()]
    for stored_text in (spark.read.text(f"{market}_landing/marketplace_orders").select("value"),
                        spark.read.parquet(landed).select(F.to_json(F.struct("*"))), spark.read.parquet(f"{people}_rejected").select(F.to_json(F.struct("*")))):
        assert not [r for r in stored_text.collect() if any(p in r[0] for p in personal)]

    files = {p: t for p, t in _files(scratch).items() if "_erased/" not in p}
    again = erasure.erase_from_tables(spark, scratch, api, *masters, ids, landed).collect()
    assert all(r.erased_rows == 0 for r in again)
    assert {p: t for p, t in _files(scratch).items() if "_erased/" not in p} == files

    # Loading the same drops and responses again does not bring them back.
    after = [_rows(t, ("load_at", "source_ts", "ingestion_uuid")) for t in tables]
    assert [_rows(t, ("load_at", "source_ts", "ingestion_uuid")) for t in load()] == after

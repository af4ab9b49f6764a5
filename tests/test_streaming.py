"""Incremental loads equal their batch jobs, across stops and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillgate.plans import webshop_customers, webshop_orders
from tillgate.sources.tables import read_table
from tillgate.streaming import incremental

ORDER_FIXED = ["ingested_at", "id", "created_at", "processed_at", "currency", "total_items", "total_price",
               "customer_id", "load_id", "source_file"]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_order_stream_equals_batch_across_restart(spark, small_root, scratch):
    lines = read_table(spark, small_root, "order_lines")
    days = F.regexp_extract("drop_file", r"dt=(\d{4}-\d{2}-\d{2})", 1)
    early, late = lines.where(days < "2026-04-01"), lines.where(days >= "2026-04-01")
    target, work = f"{scratch}/raw", f"{scratch}/work"
    incremental.stream_order_drops(spark, early, target, work, files_per_batch=16)
    # a restart with the same checkpoint: nothing is applied twice, new drops are picked up
    out = incremental.stream_order_drops(spark, late, target, work, files_per_batch=16)
    assert _rows(out, ORDER_FIXED) == _rows(webshop_orders.order_headers(lines), ORDER_FIXED)


def test_latest_customer_stream_equals_batch(spark, small_root, scratch):
    feed = read_table(spark, small_root, "customer_feed")
    work = f"{scratch}/work"
    days = F.regexp_extract("drop_file", r"dt=(\d{4}-\d{2}-\d{2})", 1)
    incremental.stream_current_customers(spark, feed.where(days < "2026-04-01"), work, files_per_batch=8)
    incremental.stream_current_customers(spark, feed.where(days >= "2026-04-01"), work, files_per_batch=8)
    # the same drops once more: nothing is landed or counted again
    out = incremental.stream_current_customers(spark, feed, work, files_per_batch=8)
    want = webshop_customers.current_customers(feed)
    cols = want.columns
    assert _rows(out, cols) == _rows(want, cols)


def test_hourly_counts_stream_restart(spark, small_root, scratch):
    lines = read_table(spark, small_root, "order_lines")
    work = f"{scratch}/work"
    days = F.regexp_extract("drop_file", r"dt=(\d{4}-\d{2}-\d{2})", 1)
    incremental.stream_hourly_counts(spark, lines.where(days < "2026-04-01"), work, files_per_batch=8)
    incremental.stream_hourly_counts(spark, lines.where(days >= "2026-04-01"), work, files_per_batch=8)
    # the same drops once more: nothing is landed or counted again
    out = incremental.stream_hourly_counts(spark, lines, work, files_per_batch=8)
    dedup = lines.dropDuplicates(["order_item_id", "drop_file"])
    want = dedup.groupBy(F.date_trunc("hour", "created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
        F.sum("total_price").cast("decimal(28,2)").alias("revenue"))
    assert _rows(out, ["hour", "lines", "orders", "revenue"]) == _rows(want, ["hour", "lines", "orders", "revenue"])


def test_failed_micro_batch_is_replayed_without_duplicates(spark, small_root, scratch):
    import pytest
    lines = read_table(spark, small_root, "order_lines")
    landing, target, checkpoint = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/checkpoint"
    schema = incremental.land_drop_files(lines, landing)
    calls = {"n": 0}

    def flaky(batch, batch_id):
        webshop_orders.load_webshop_orders(batch.sparkSession, batch, target)
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated loss after the write")

    def steady(batch, batch_id):
        webshop_orders.load_webshop_orders(batch.sparkSession, batch, target)

    with pytest.raises(Exception, match="simulated loss"):
        incremental.run_stream(spark, landing, schema, checkpoint, flaky, files_per_batch=2)
    incremental.run_stream(spark, landing, schema, checkpoint, steady, files_per_batch=2)
    from tillgate.sinks.tables import read_table_at
    out = read_table_at(spark, target, webshop_orders.raw_order_schema())
    assert _rows(out, ORDER_FIXED) == _rows(webshop_orders.order_headers(lines), ORDER_FIXED)


def test_customer_history_is_the_same_for_every_order_of_drops(spark, scratch):
    # Made-up drops: (hour of the drop, id, time of the row, email).  The later ones split a version, join two, and replace a row.
    said = [(1, "c1", 1, "a"), (1, "c1", 5, "a"), (1, "c2", 1, "x"), (2, "c1", 3, "b"), (3, "c1", 3, "a"), (4, "c1", 2, "c"), (4, "c1", 4, None),
            (5, None, 1, "a"), (5, "c3", None, "a"), (5, "c1", 5, "a")]
    rows = [(i, email, "true", None, f"2026-04-01T0{at}:00:00Z" if at else "soon", f"dt=2026-04-02/hr=0{hour}/drop.csv", hour) for hour, i, at, email in said]
    feed = spark.createDataFrame(rows, "id string, email string, verified_email string, addresses_json string, source_ts string, drop_file string, hour int").select(
        "*", F.lit(None).cast("string").alias("session_id"), F.timestamp_seconds("hour").alias("drop_modified_at")).drop("hour")
    drop = F.regexp_extract("drop_file", r"hr=(\d+)", 1).cast("int")
    runs = []
    for n, order in enumerate([[(1, 2, 3, 4, 5)], [(1,), (2,), (3, 4), (5,), (1, 2)], [(5, 4), (3,), (2, 1)]]):
        for part in order:
            out = incremental.stream_customer_versions(spark, feed.where(drop.isin(*part)), f"{scratch}/{n}", files_per_batch=1)
        runs.append(sorted((r.id, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.is_current, r.email) for r in out.collect()))
    assert runs[0] == runs[1] == runs[2] == [
        ("c1", 1, 2, False, "a"), ("c1", 2, 3, False, "c"), ("c1", 3, 4, False, "a"), ("c1", 4, 5, False, None), ("c1", 5, None, True, "a"),
        ("c2", 1, None, True, "x")]

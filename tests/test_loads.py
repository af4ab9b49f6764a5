"""Loads, replays, rejects and table layouts on small inputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillgate.operators.columns import MissingColumnsError
from tillgate.plans import marketplace, webshop_customers, webshop_orders
from tillgate.sinks.evolve import SchemaEvolutionError, append_with_evolution
from tillgate.sinks.tables import ensure_table
from tillgate.sources.tables import read_table

FIXED = ["ingested_at", "id", "created_at", "processed_at", "currency", "total_items", "total_price", "customer_id",
         "load_id", "source_file"]


def _rows(df, cols=FIXED):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_replaying_drops_changes_nothing(spark, small_root, scratch):
    lines = read_table(spark, small_root, "order_lines")
    target = f"{scratch}/raw"
    first = _rows(webshop_orders.load_webshop_orders(spark, lines, target))
    second = _rows(webshop_orders.load_webshop_orders(spark, lines, target))
    assert first == second
    assert first == _rows(webshop_orders.order_headers(lines))


def test_backfill_replaces_only_its_days(spark, small_root, scratch):
    lines = read_table(spark, small_root, "order_lines")
    target = f"{scratch}/raw"
    before = webshop_orders.load_webshop_orders(spark, lines, target).collect()
    after = webshop_orders.backfill_webshop_orders(spark, small_root, "2026-03-10", "2026-03-12", target=target)
    after_rows = after.collect()
    assert _rows(spark.createDataFrame(before)) == _rows(after)

    def inside(r):
        return dt.date(2026, 3, 10) <= r.ingested_at.date() <= dt.date(2026, 3, 12)
    untouched_before = {r.ingestion_uuid for r in before if not inside(r)}
    untouched_after = {r.ingestion_uuid for r in after_rows if not inside(r)}
    assert untouched_before == untouched_after
    assert {r.ingestion_uuid for r in before if inside(r)}.isdisjoint({r.ingestion_uuid for r in after_rows if inside(r)})


def test_missing_columns_listed_sorted(spark, small_root, scratch):
    lines = read_table(spark, small_root, "order_lines").drop("quantity", "drop_file", "currency")
    with pytest.raises(MissingColumnsError, match="currency, drop_file, quantity"):
        webshop_orders.load_webshop_orders(spark, lines, f"{scratch}/raw")


def test_empty_batch_fails_before_writing(spark, small_root, scratch):
    lines = read_table(spark, small_root, "order_lines").limit(0)
    with pytest.raises(ValueError, match="empty"):
        webshop_orders.load_webshop_orders(spark, lines, f"{scratch}/raw")
    assert not os.path.exists(f"{scratch}/raw")


def test_customer_batch_with_null_id_is_rejected(spark, small_root, scratch):
    feed = read_table(spark, small_root, "customer_feed")
    drop = feed.select("drop_file").orderBy("drop_file").first()[0]
    # made-up corruption: blank out one id of one drop
    first_id = feed.where(F.col("drop_file") == drop).select("id").first()[0]
    broken = feed.withColumn("id", F.when((F.col("drop_file") == drop) & (F.col("id") == first_id), F.lit(" nan "))
                             .otherwise(F.col("id")))
    out = webshop_customers.load_webshop_customers(spark, broken, f"{scratch}/cust")
    assert out.where(F.col("source_file") == drop).isEmpty()
    rejected = spark.read.parquet(f"{scratch}/cust_rejected")
    assert rejected.where(F.col("source_file") == drop).count() == feed.where(F.col("drop_file") == drop).count()


def test_catalog_day_loaded_once(spark, small_root, scratch):
    target = f"{scratch}/catalog"
    first = marketplace.ingest_marketplace_catalog(spark, small_root, target=target).collect()
    elements = marketplace.catalog_days(read_table(spark, small_root, "api_responses"))
    day = max(r.ingested_at for r in first).date().isoformat()
    assert marketplace.load_catalog_day(spark, elements, day, target) is None
    assert len(first) == spark.read.parquet(target).count()


def test_marketplace_grains(spark):
    t = dt.datetime(2026, 3, 1)
    # made-up API elements: three lines of one order, two with equal amounts
    rows = [(1, t, "o1", "c1", t, t, "EUR", 20, False), (1, t, "o1", "c1", t, t, "EUR", 20, False),
            (1, t, "o1", "c1", t, t, "EUR", 30, False)]
    e = spark.createDataFrame(rows, "response_id long, requested_at timestamp, order_id string, customer_id string, "
                                    "created_at timestamp, processed_at timestamp, currency string, total_price int, "
                                    "is_b2b boolean").withColumn("total_price", F.col("total_price").cast("decimal(18,2)"))
    assert sorted(r.total_price for r in marketplace.order_batches(e).collect()) == [20, 30]
    assert [r.total_price for r in marketplace.order_batches(e, "order").collect()] == [70]


def test_rejected_reload_removes_earlier_rows(spark, small_root, scratch):
    api = read_table(spark, small_root, "api_responses").where("endpoint = 'orders'")
    masters = read_table(spark, small_root, "customer_master"), read_table(spark, small_root, "account_master")
    orders = marketplace.load_marketplace_orders(spark, api, *masters, f"{scratch}/orders")
    items = marketplace.load_order_items(spark, api, f"{scratch}/items")
    loads = [r.load_id for r in items.select("load_id").distinct().orderBy("load_id").limit(2).collect()]
    chosen = api.where(marketplace.load_id(marketplace.batch_key()).isin(loads))
    keep = api.where(~marketplace.load_id(marketplace.batch_key()).isin(loads)).limit(40)
    again = chosen.withColumn("status_code", F.lit(503)).unionByName(keep)
    before = orders.where(~F.col("load_id").isin(loads)).count(), items.where(~F.col("load_id").isin(loads)).count()
    orders = marketplace.load_marketplace_orders(spark, again, *masters, f"{scratch}/orders")
    items = marketplace.load_order_items(spark, again, f"{scratch}/items")
    assert (orders.count(), items.count()) == before
    assert orders.where(F.col("load_id").isin(loads)).isEmpty() and items.where(F.col("load_id").isin(loads)).isEmpty()


def test_schema_evolution_policy(spark, scratch):
    path = f"{scratch}/t"
    base = spark.createDataFrame([(1, "a", dt.date(2026, 3, 1))], "x long, y string, dt date")
    ensure_table(spark, path, base.schema, ["dt"])
    append_with_evolution(spark, base, path, ["dt"], policy="fail")
    extra = spark.createDataFrame([(2, "b", dt.date(2026, 3, 2), "web")], "x long, y string, dt date, note string")
    with pytest.raises(SchemaEvolutionError):
        append_with_evolution(spark, extra, path, ["dt"], policy="fail")
    assert spark.read.parquet(path).count() == 1
    out = append_with_evolution(spark, extra, path, ["dt"], policy="add")
    assert sorted((r.x, r.note) for r in out.collect()) == [(1, None), (2, "web")]


def test_scan_needs_both_bounds(spark, small_root):
    with pytest.raises(ValueError):
        webshop_orders.scan_order_days(spark, small_root, start=None, end="2026-03-02")
    with pytest.raises(ValueError):
        webshop_orders.scan_order_days(spark, small_root, start="2026-03-01", end=None)


def test_export_round_trip(spark, small_root, scratch):
    out = webshop_orders.export_order_headers(spark, small_root, target=f"{scratch}/export")
    assert _rows(out) == _rows(webshop_orders.order_headers(read_table(spark, small_root, "order_lines")))


def test_export_that_differs_is_named(spark):
    from tillgate.sinks.exports import exports_that_differ
    rows = [("a", None), (None, "a"), ("b", "c"), ("b", "c")]
    make = lambda some: spark.createDataFrame(some, "x string, y string")
    others = {"same": rows[::-1], "fewer": rows[:3], "more": [*rows, ("b", "c")], "swapped": [rows[0], rows[0], *rows[2:]]}
    assert exports_that_differ(make(rows), {name: make(some) for name, some in others.items()}) == ["fewer", "more", "swapped"]


def test_upsert_is_idempotent(spark, small_root):
    master = read_table(spark, small_root, "customer_master")
    updates = webshop_customers.current_customers(read_table(spark, small_root, "customer_feed"))
    once = webshop_customers.merge_customer_dimension(master, updates)
    twice = webshop_customers.merge_customer_dimension(once, updates)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_wholesale_merge_any_split(spark, small_root, scratch):
    from tillgate.sinks.versions import merge_versions
    versions = read_table(spark, small_root, "wholesale_orders")
    whole = sorted(map(tuple, merge_versions(spark, versions, f"{scratch}/a").collect()))
    cut = versions.agg(F.expr("percentile_approx(ingested_at, 0.5)")).first()[0]
    merge_versions(spark, versions.where(F.col("ingested_at") <= cut), f"{scratch}/b")
    split = merge_versions(spark, versions.where(F.col("ingested_at") > cut), f"{scratch}/b")
    again = merge_versions(spark, versions, f"{scratch}/b")
    assert sorted(map(tuple, split.collect())) == whole == sorted(map(tuple, again.collect()))
    repeated = merge_versions(spark, versions.unionByName(versions), f"{scratch}/c")
    assert sorted(map(tuple, repeated.collect())) == whole


def test_csv_feed_round_trip_keeps_quoted_newlines(spark, small_root, scratch):
    from tillgate.sources.feeds import read_csv_feed
    feed = read_table(spark, small_root, "customer_feed").drop("drop_modified_at")
    # made-up address text holding a comma, a quote and a newline
    odd = spark.createDataFrame([tuple(["x"] * (len(feed.columns) - 1)) + ('{"street": "A, \\"b\\"\nc"}',)],
                                feed.select(*[c for c in feed.columns if c != "addresses_json"], "addresses_json").schema)
    src = feed.unionByName(odd)
    (src.write.option("header", "true").option("escape", '"').option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(f"{scratch}/drop"))
    back = read_csv_feed(spark, f"{scratch}/drop")
    assert back.count() == src.count()
    assert back.where(F.col("addresses_json").contains("\n")).count() == 1


def test_conform_rejects_bad_batches(spark):
    from tillgate.contracts import contract
    from tillgate.operators.quality import ConformError, conform, conform_errors
    schema = contract("raw_shopify_customer").schema()
    # made-up rows: a missing id and an unparseable time
    rows = spark.createDataFrame([("2026-03-01T01:00:00Z", "c1", "e", "true", "{}", None, "l", "s", "f", "x", "u"),
                                  ("junk", None, "e", "true", "{}", None, "l", "s", "f", None, "u")],
                                 ", ".join(f"{c} string" for c in schema.names))
    errs = [r._errors for r in conform_errors(rows, schema).collect()]
    assert errs[0] == ["bad source_ts"] and errs[1] == ["bad ingested_at", "null id"]
    with pytest.raises(ConformError):
        conform(rows, schema)
    assert conform(rows, schema, max_bad=2).count() == 2


def test_nan_to_null(spark):
    from tillgate.functions.money import nan_to_null
    df = spark.createDataFrame([(float("nan"), "a"), (1.5, "b")], "x double, y string")
    assert [r.x for r in nan_to_null(df).collect()] == [None, 1.5]


def test_sales_star_reconciles_with_harmonized_orders(spark, small_root):
    from tillgate.plans import channels
    fact = channels.sales_star(spark, small_root)
    per_fact = {r.source_system: r.s for r in fact.groupBy("source_system").agg(F.sum("amount").alias("s")).collect()}
    orders = channels.harmonize_orders(spark, small_root)
    per_order = {r.source_system: r.s for r in orders.groupBy("source_system").agg(F.sum("amount").alias("s")).collect()}
    assert per_fact == per_order
    assert fact.where(F.col("buyer_key").isNull() | F.col("product_key").isNull() | F.col("date_key").isNull()).isEmpty()
    assert not fact.where(F.col("product_key") == "-1").isEmpty()
    assert fact.select("sale_key").distinct().count() == fact.count()


def test_marketplace_batches_land_apart_and_stay(spark, small_root, scratch):
    api = read_table(spark, small_root, "api_responses").where("endpoint = 'orders'")
    masters = [read_table(spark, small_root, t) for t in ("customer_master", "account_master")]
    cut = api.agg(F.expr("percentile_approx(response_id, 0.5)")).first()[0]
    for grain in ("line_amount", "order"):
        target = f"{scratch}/{grain}"
        for half in (F.col("response_id") <= cut, F.col("response_id") > cut):
            table = marketplace.load_marketplace_orders(spark, api.where(half), *masters, target, grain)
        landed = spark.read.json(f"{target}_landing/marketplace_orders")
        per_load = lambda df: {tuple(r) for r in df.groupBy("load_id", "source_file").count().collect()}
        assert per_load(landed) == per_load(table)
        unusable = marketplace.classify_responses(api).where("outcome != 'ok'")
        assert spark.read.schema("outcome string").parquet(f"{target}_rejected").count() == unusable.count()


def test_item_without_id_rejects_its_response(spark, scratch):
    # made-up responses: the second has an item without an id
    body = '{"data": [{"order_id": "a", "order_item_id": "1"}, {"order_id": "a", "order_item_id": %s}]}'
    t = dt.datetime(2026, 3, 1)
    api = spark.createDataFrame([(1, "orders", t, t, 200, body % '"2"'), (2, "orders", t, t, 200, body % "null"), (3, "orders", t, t, 500, "x")],
                                "response_id long, endpoint string, requested_at timestamp, fetched_at timestamp, status_code int, body string")
    table = marketplace.load_order_items(spark, api, f"{scratch}/items")
    assert sorted(r.order_item_id for r in table.collect()) == ["1", "2"]
    assert {r.response_id for r in spark.read.parquet(f"{scratch}/items_rejected").collect()} == {2, 3}


def test_responses_of_a_day_share_files_and_are_replaced_alone(spark, small_root, scratch):
    # made-up responses: 200 of one item each in one hour, and 40 that failed
    t = dt.datetime(2026, 3, 1, 5)
    body = '{"data": [{"order_id": "o%d", "order_item_id": "1", "total_price": "5"}]}'
    schema = "response_id long, endpoint string, requested_at timestamp, fetched_at timestamp, status_code int, body string"
    api = spark.createDataFrame([(i, "orders", t, t, 200 if i < 200 else 500, body % i) for i in range(240)], schema)
    masters = [read_table(spark, small_root, x) for x in ("customer_master", "account_master")]

    def load(some):
        return marketplace.load_order_items(spark, some, f"{scratch}/items"), marketplace.load_marketplace_orders(spark, some, *masters, f"{scratch}/orders")

    before = [{r.source_file: r.ingestion_uuid for r in table.collect()} for table in load(api)]
    assert [len(b) for b in before] == [200, 200]
    files = [f for _, _, names in os.walk(scratch) for f in names if f.startswith("part-")]
    assert len(files) < 60
    # The first now fails, the second comes again: all others keep their rows.
    again = api.where("response_id < 2").withColumn("status_code", F.when(F.col("response_id") == 0, 500).otherwise(200))
    first, second = (f"marketplace_orders/dt=2026-03-01/hr=05/orders_{i}.json" for i in range(2))
    for old, table in zip(before, load(again)):
        new = {r.source_file: r.ingestion_uuid for r in table.collect()}
        assert new.keys() == old.keys() - {first} and table.count() == 199
        assert [k for k in new if new[k] != old[k]] == [second]
    assert spark.read.json(f"{scratch}/orders_landing/marketplace_orders").groupBy("load_id").count().where("count > 1").isEmpty()
    for name in ("items", "orders"):
        assert spark.read.parquet(f"{scratch}/{name}_rejected").count() == 41
    # A day whose only responses now fail is left empty.
    for table in load(api.withColumn("status_code", F.lit(500))):
        assert table.isEmpty()


def test_order_lines_load_one_to_one(spark, small_root, scratch):
    lines = read_table(spark, small_root, "order_lines").where("drop_file like '%dt=2026-03-1%'")
    fixed = ["id", "order_id", "sku", "quantity", "price", "load_id", "ingested_at"]
    first = _rows(webshop_orders.load_order_lines(spark, lines, f"{scratch}/lines"), fixed)
    assert len(first) == lines.count() and first == _rows(webshop_orders.load_order_lines(spark, lines, f"{scratch}/lines"), fixed)


def test_dimension_keeps_customers_inserted_earlier(spark, small_root, scratch):
    feed = read_table(spark, small_root, "customer_feed")
    master = read_table(spark, small_root, "customer_master")
    known = master.limit(5).select("customer_id")
    for name, rows in (("one", feed), ("two", feed.limit(0))):
        rows.write.parquet(f"{scratch}/{name}/customer_feed.parquet")
        master.join(known, "customer_id", "left_semi").write.parquet(f"{scratch}/{name}/customer_master.parquet")
    first = webshop_customers.upsert_customer_dimension(spark, f"{scratch}/one", f"{scratch}/dimension").collect()
    second = webshop_customers.upsert_customer_dimension(spark, f"{scratch}/two", f"{scratch}/dimension").collect()
    assert len(first) > 5 and sorted(map(str, first)) == sorted(map(str, second))


def test_clustered_files_hold_separate_id_ranges(spark, scratch):
    from tillgate.sinks.tables import append_partitions
    rows = spark.range(50_000).select(F.lit(1).alias("dt"), F.lit("a").alias("load_id"), F.xxhash64("id").alias("id"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    append_partitions(rows, f"{scratch}/t", ["dt", "load_id"], sort_by=["id"], clustered=True)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spans = sorted(map(tuple, spark.read.parquet(f"{scratch}/t").groupBy(F.input_file_name()).agg(F.min("id"), F.max("id")).drop("input_file_name()").collect()))
    assert len(spans) > 1 and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_reconciliation_adds_up(spark, small_root):
    from tillgate.plans import reports
    rows = reports.reconcile_order_loads(spark, small_root).collect()
    assert {r.feed for r in rows} == {"webshop", "marketplace"}
    assert all(r.missing_orders == r.feed_orders - r.loaded_orders >= 0 and r.missing_amount == r.feed_amount - r.loaded_amount for r in rows)


def test_nulls_are_counted_while_a_load_is_written(spark, small_root, scratch):
    day = F.regexp_extract("drop_file", r"dt=(\d{4}-\d{2}-\d{2})", 1)
    lines = read_table(spark, small_root, "order_lines").where(day < "2026-03-04").withColumn("sku", F.when(F.col("order_item_id") % 3 != 0, F.col("sku")))
    counts = webshop_orders.write_order_lines(spark, lines, scratch + "/lines")
    table = spark.read.parquet(scratch + "/lines")
    assert 0 < counts["sku"] < counts["*"] == lines.count()
    assert counts == table.agg(F.count("*").alias("*"), *(F.count_if(F.col(c).isNull()).alias(c) for c in webshop_orders.RAW_LINE.columns)).first().asDict()


def test_bodies_are_parsed_before_unusable_responses_are_picked(spark):
    # Made-up responses.
    bodies = [(1, 200, '{"data": [{"order_id": "a"}]}'), (2, 500, "{}"), (3, 200, "{"), (4, 200, '{"data": []}')]
    api = spark.createDataFrame([(i, "orders", dt.datetime(2026, 3, 1), s, b) for i, s, b in bodies],
                                "response_id bigint, endpoint string, requested_at timestamp, status_code int, body string")
    unusable = marketplace.unusable_responses(api)
    assert {r.response_id: r.outcome for r in unusable.collect()} == {2: "http_error", 3: "invalid_json", 4: "empty"}
    assert "parseJson" not in unusable._jdf.queryExecution().toString()


def test_bodies_are_parsed_once_to_judge_and_to_unwrap_responses(spark):
    from tillgate.sources.api import order_elements, parse_orders, parsed_elements
    # Made-up responses.
    bodies = [(1, 200, '{"data": [{"order_id": "a", "price": 1.5, "is_b2b": true}, 7]}'), (2, 200, '{"data": [{"order_id": "b"}]} x'),
              (3, 500, '{"data": [{"order_id": "c"}]}'), (4, 200, None), (5, None, '{"data": [{"order_id": "d"}]}')]
    api = spark.createDataFrame([(i, "orders", dt.datetime(2026, 3, 1), s, b) for i, s, b in bodies],
                                "response_id bigint, endpoint string, requested_at timestamp, status_code int, body string")
    parsed = parse_orders(api)
    elements = parsed_elements(parsed)
    assert "parseJson" not in elements._jdf.queryExecution().toString()
    assert sorted((r.response_id, r.order_id or "") for r in elements.collect()) == [(1, ""), (1, "a")]
    assert sorted(map(repr, elements.collect())) == sorted(map(repr, order_elements(api).collect()))
    assert {r.response_id: r.outcome for r in marketplace.unusable_responses(api, parsed).collect()} == {2: "invalid_json", 3: "http_error", 4: "invalid_json"}
    assert order_elements(api, ("order_id",)).columns == ["response_id", "requested_at", "order_id"]

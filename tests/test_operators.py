"""Operators against brute-force versions on small built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tillgate.operators.identity import connected_components
from tillgate.operators.lookups import rates_by_day, with_eur_rate
from tillgate.operators.rollup import rollup_order_lines
from tillgate.operators.topk import top_k_per_group
from tillgate.plans.estimates import heavy_hitters
from tillgate.plans.sampling import capped_sample, dense_index, sample_per_group, sample_with_replacement


def test_rollup_example_and_null_keys(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [(1, t, t, "EUR", "c1", False, "p1", 2, Decimal("20.00")),
            (1, t, t, "EUR", "c1", False, "p2", 1, Decimal("20.00")),
            (1, t, t, "EUR", "c1", False, "p1", 3, Decimal("30.00")),
            (2, t, t, "EUR", None, False, "p1", 1, Decimal("5.00"))]
    df = spark.createDataFrame(rows, "order_id long, created_at timestamp, processed_at timestamp, currency string, "
                                     "customer_id string, is_b2b boolean, product_id string, quantity long, "
                                     "total_price decimal(18,2)")
    out = rollup_order_lines(df).collect()
    assert len(out) == 1
    assert (out[0].product_count, out[0].total_quantity, out[0].total_price) == (2, 6, Decimal("70.00"))


def test_top_k_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("ab"), i, rnd.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, item long, v long")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("item").asc()], 10, split_by="item", buckets=16)
    got = sorted((r.g, r.rank, r.item) for r in got.collect())
    want = []
    for g in "ab":
        items = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:10]
        want += [(g, i + 1, r[1]) for i, r in enumerate(items)]
    assert got == sorted(want)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_link = {}
    for n, link in edges:
        find(n)
        if link is not None:
            if link in by_link:
                a, b = find(n), find(by_link[link])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_link[link] = n
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(f"n{rnd.randint(0, 300):03d}", f"e{rnd.randint(0, 200)}" if rnd.random() < 0.9 else None)
             for _ in range(500)]
    # a long chain, so that labels need many rounds
    edges += [(f"c{i:03d}", f"chain{i}") for i in range(30)] + [(f"c{i + 1:03d}", f"chain{i}") for i in range(30)]
    df = spark.createDataFrame(edges, "node string, link string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(11)
    values = ["hot"] * 3000 + ["warm"] * 120 + ["cool"] * 80 + [f"b{rnd.randint(0, 5000)}" for _ in range(6800)]
    rnd.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "buyer string").repartition(7)
    exact = Counter(values)
    n = len(values)
    got = {r.buyer: r.approx_lines for r in heavy_hitters(df).collect()}
    for b, c in exact.items():
        if c >= 0.01 * n:
            assert b in got
        if c < 0.009 * n:
            assert b not in got
    for b, c in got.items():
        assert abs(c - exact[b]) <= 0.001 * n


def test_sample_with_replacement_is_exact_and_repeatable(spark):
    df = spark.createDataFrame([(f"c{i}", i) for i in range(37)], "k string, v long")
    a = sample_with_replacement(spark, df, 200, 5, "k")
    b = sample_with_replacement(spark, df.repartition(5), 200, 5, "k")
    c = sample_with_replacement(spark, df, 200, 6, "k")
    ra, rb, rc = (sorted(tuple(r) for r in x.collect()) for x in (a, b, c))
    assert len(ra) == 200 and ra == rb and ra != rc
    assert set(ra) <= {(f"c{i}", i) for i in range(37)}
    with pytest.raises(ValueError):
        sample_with_replacement(spark, df.limit(0), 5, 1, "k")


def test_capped_sample_caps(spark):
    pool = spark.createDataFrame([("a", False), ("b", False), ("c", True)], "customer_id string, is_b2b boolean")
    full = capped_sample(pool, 15, 4, 1, ["customer_id", "is_b2b"]).collect()
    assert len(full) == 12 and Counter(r.customer_id for r in full) == {"a": 4, "b": 4, "c": 4}
    part = capped_sample(pool, 5, 4, 1, ["customer_id", "is_b2b"]).collect()
    assert len(part) == 5 and len({tuple(r) for r in part}) == 5
    assert max(Counter(r.customer_id for r in part).values()) <= 4


def test_sample_per_group_bounds(spark):
    groups = spark.createDataFrame([(i,) for i in range(50)] * 2, "order_id long")
    items = spark.createDataFrame([(1000 + i,) for i in range(20)], "product_id long")
    out = sample_per_group(groups, items, 3, 10, 9, "order_id", "product_id").collect()
    per = Counter(r.order_id for r in out)
    assert set(per) == set(range(50)) and all(3 <= n <= 10 for n in per.values())
    assert len({(r.order_id, r.product_id) for r in out}) == len(out)
    again = sample_per_group(groups.repartition(3), items, 3, 10, 9, "order_id", "product_id").collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))


def test_dense_index_is_dense(spark):
    df = spark.createDataFrame([(random.Random(i).random(),) for i in range(500)], "x double").repartition(9)
    idx = sorted(r._idx for r in dense_index(df, ["x"]).collect())
    assert idx == list(range(500))


def test_rate_on_day_matches_brute_force(spark):
    d = dt.date
    # made-up rates: an overlapping correction, a gap and an open-ended row
    rates = [("GBP", "EUR", Decimal("1.1"), d(2026, 3, 1), d(2026, 3, 7), dt.datetime(2026, 2, 28)),
             ("GBP", "EUR", Decimal("1.2"), d(2026, 3, 5), d(2026, 3, 7), dt.datetime(2026, 3, 5)),
             ("GBP", "EUR", Decimal("1.3"), d(2026, 3, 10), None, dt.datetime(2026, 3, 9)),
             (" usd", "eur", Decimal("0.9"), d(2026, 3, 1), d(2026, 3, 3), dt.datetime(2026, 2, 28))]
    r = spark.createDataFrame(rates, "from_currency string, to_currency string, rate decimal(18,6), valid_from date, "
                                     "valid_to date, ingested_at timestamp")
    days = [d(2026, 3, 1) + dt.timedelta(days=i) for i in range(40)]
    orders = spark.createDataFrame([(c, x) for c in ("GBP", "USD", "EUR", "CHF") for x in days], "cur string, day date")
    got = {(x.cur, x.day): x.rate for x in with_eur_rate(orders, r, F.col("cur"), F.col("day")).collect()}

    def brute(cur, day):
        if cur == "EUR":
            return Decimal(1)
        ok = [x for x in rates if x[0].strip().upper() == cur and x[1].strip().upper() == "EUR"
              and x[3] <= day and (x[4] is None or day <= x[4])]
        return max(ok, key=lambda x: (x[5], x[2]))[2] if ok else None
    for (cur, day), rate in got.items():
        want = brute(cur, day)
        assert (rate is None and want is None) or Decimal(rate) == Decimal(want), (cur, day, rate, want)
    by_day, open_ended, last = rates_by_day(r)
    assert last == d(2026, 3, 10)


def test_buyer_resolution_rules(spark):
    from tillgate.operators.buyers import buyer_name_by_flag, resolve_buyer
    # made-up masters: b1 in both, b2 only among accounts, b3 in neither
    customers = spark.createDataFrame([("b1", "Ann", "Lee", "ann@x", '{"city": "A"}')],
                                      "customer_id string, first_name string, last_name string, email string, "
                                      "address_json string")
    accounts = spark.createDataFrame([("b1", "Acme", "acme@x", "Road 1"), ("b2", "Beta", "beta@x", None)],
                                     "account_id string, company_name string, company_email string, "
                                     "company_address string")
    orders = spark.createDataFrame([("b1", True), ("b2", False), ("b3", None)], "customer_id string, is_b2b boolean")
    got = {r.customer_id: (r.buyer_name, r.buyer_email, r.shipping_address_json)
           for r in resolve_buyer(orders, customers, accounts).collect()}
    assert got == {"b1": ("Acme", "ann@x", '{"city": "A"}'), "b2": ("Beta", "beta@x", None), "b3": ("", None, None)}
    named = {r.customer_id: r.buyer_name for r in buyer_name_by_flag(orders, customers, accounts).collect()}
    assert named == {"b1": "Acme", "b2": "", "b3": ""}


def test_buyer_pool_skips_blank_and_keeps_both_flags(spark):
    from tillgate.operators.buyers import buyer_pool
    customers = spark.createDataFrame([("c1",), (" ",), (None,), ("a1",)], "customer_id string")
    accounts = spark.createDataFrame([("a1",), ("\t",)], "account_id string")
    got = sorted(tuple(r) for r in buyer_pool(customers, accounts).collect())
    assert got == [("a1", False), ("a1", True), ("c1", False)]
    with pytest.raises(ValueError):
        buyer_pool(customers.limit(0), accounts.limit(0))


def test_classify_outcomes(spark):
    from tillgate.sources.api import classify_responses, order_elements
    # made-up stored responses, broken on purpose
    bodies = [(1, 200, '{"metadata": {}, "data": [{"order_id": "o1", "total_price": "1.50", "quantity": 2}]}'),
              (2, 502, '{"error": "upstream"}'), (3, 200, '{"data": [{"order_id": "o2"'), (4, 200, '{"metadata": {}}'),
              (5, 200, '{"data": {"order_id": "o3"}}'), (6, 200, '{"data": []}'), (7, 200, '[1, 2]')]
    df = spark.createDataFrame([(i, "orders", dt.datetime(2026, 3, 1), s, b) for i, s, b in bodies],
                               "response_id long, endpoint string, requested_at timestamp, status_code int, body string")
    got = {r.response_id: (r.outcome, r.elements) for r in classify_responses(df).collect()}
    assert got == {1: ("ok", 1), 2: ("http_error", None), 3: ("invalid_json", None), 4: ("missing_data", None),
                   5: ("not_a_list", None), 6: ("empty", 0), 7: ("missing_data", None)}
    rows = order_elements(df).collect()
    assert [(r.response_id, r.order_id, r.total_price, r.quantity) for r in rows] == [(1, "o1", Decimal("1.50"), 2)]


def test_catalog_distinct_over_all_fields(spark):
    from tillgate.plans.marketplace import load_catalog_day
    # made-up catalog elements: an exact repeat and a price-only difference
    el = ("1", "A1", "S1", "T", "B", None, "t", "Available", "3", None)
    rows = [el + ("9.99", "EUR"), el + ("9.99", "EUR"), el + ("8.99", "EUR")]
    cols = ("product_id", "asin", "seller_sku", "title", "brand", "model", "product_type", "status", "quantity",
            "attributes_json", "price", "currency")
    e = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)).withColumn(
        "day", F.to_date(F.lit("2026-03-01")))
    import tempfile
    table = load_catalog_day(spark, e, "2026-03-01", tempfile.mkdtemp() + "/cat").collect()
    assert len(table) == 2 and len({(r.asin, r.seller_sku, r.title) for r in table}) == 1


def test_rollups_conserve_totals(spark):
    import os
    from tillgate.plans import webshop_orders
    from tillgate.sources.tables import read_table
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    lines = read_table(spark, root, "order_lines")
    keyed = lines.dropna(subset=["order_id", "created_at", "processed_at", "currency", "customer_id", "is_b2b"])
    want = keyed.agg(F.sum("quantity"), F.sum("total_price")).first()
    by_order = webshop_orders.rollup_order_lines(spark, root).agg(F.sum("total_quantity"), F.sum("total_price")).first()
    headers = webshop_orders.order_headers(lines).agg(F.sum("total_items"), F.sum("total_price")).first()
    assert (by_order[0], by_order[1]) == (want[0], want[1])
    assert (int(headers[0]), headers[1]) == (want[0], want[1])

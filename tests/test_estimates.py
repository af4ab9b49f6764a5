"""Estimates checked against exact answers over the same tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillgate.functions.text import strip_text
from tillgate.plans import channels, estimates
from tillgate.sources.tables import read_table


def test_distinct_buyers_within_bounds(spark, mid_root):
    lines = read_table(spark, mid_root, "order_lines")
    b = strip_text("customer_id")
    exact = {r.day: r.n for r in lines.where(b != "").groupBy(F.to_date("created_at").alias("day"))
             .agg(F.count_distinct(b).alias("n")).collect()}
    got = {r.day: r.approx_buyers for r in estimates.approx_distinct_buyers_daily(spark, mid_root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_heavy_buyers_on_real_lines(spark, mid_root):
    lines = read_table(spark, mid_root, "order_lines")
    b = strip_text("customer_id")
    counted = lines.where(b != "").select(b.alias("buyer"))
    n = counted.count()
    exact = {r.buyer: r["count"] for r in counted.groupBy("buyer").count().collect()}
    got = {r.buyer_id: r.approx_lines for r in estimates.approx_heavy_buyers(spark, mid_root).collect()}
    for buyer, c in exact.items():
        if c >= 0.01 * n:
            assert buyer in got
        if c < 0.009 * n:
            assert buyer not in got
    for buyer, c in got.items():
        assert abs(c - exact[buyer]) <= 0.001 * n


def test_quantiles_are_amounts_near_their_rank(spark, mid_root):
    h = channels.harmonized_orders(spark, mid_root).where(F.col("amount").isNotNull()).withColumn(
        "month", F.trunc("order_ts", "month"))
    groups = {}
    for r in h.select("source_system", "month", "amount").collect():
        groups.setdefault((r.source_system, r.month), []).append(r.amount)
    out = channels.approx_order_value_quantiles(spark, mid_root).collect()
    assert len(out) == len(groups)
    for r in out:
        values = sorted(groups[(r.source_system, r.month)])
        assert r.orders == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * len(values)
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)

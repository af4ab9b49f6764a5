"""Physical plans: pruning reaches the scan and the core jobs stay on the JVM."""

from __future__ import annotations

import re

import pytest

from tillgate.operators.quality import duplicate_values
from tillgate.plans import channels, checks, marketplace, webshop_customers, webshop_orders
from tillgate.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_scan_prunes_partitions(spark, small_root, scratch):
    landed = webshop_orders.land_lines(spark, read_table(spark, small_root, "order_lines"), f"{scratch}/landing")
    scan = webshop_orders.scan_partitions(landed, "2026-03-01", "2026-03-03")
    plan = plan_of(scan)
    assert "PartitionFilters: [isnotnull(dt" in plan and "2026-03-03" in plan
    assert scan.count() == landed.where("dt <= '2026-03-03'").count()


def test_null_key_filters_reach_the_scan(spark, small_root):
    plan = plan_of(webshop_orders.order_headers(read_table(spark, small_root, "order_lines")))
    assert "PushedFilters: [IsNotNull(order_id)" in plan
    assert "product_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", [webshop_orders.rollup_order_lines, webshop_orders.top_products_by_revenue,
                                 channels.harmonize_orders, channels.customer_profile, channels.daily_revenue_eur,
                                 marketplace.latest_marketplace_orders, webshop_customers.latest_customer_per_id,
                                 checks.run_checks], ids=lambda j: j.__name__)
def test_core_jobs_run_without_python(spark, small_root, job):
    plan = plan_of(job(spark, small_root))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in plan


def _group_keys(df) -> str:
    """What the aggregates of a plan hold in memory for each group."""
    return " ".join(re.findall(r"Aggregate\(keys=\[(.*?)\], functions", plan_of(df)))


def test_duplicate_deliveries_are_grouped_without_drop_paths(spark, small_root):
    keys = _group_keys(webshop_orders.duplicate_delivery_report(spark, small_root))
    assert "order_item_id" in keys and "drop_file" not in keys


def test_repeated_keys_are_grouped_as_they_are(spark):
    found = duplicate_values(spark.createDataFrame([(7,), (7,), (8,), (None,)], "id long"), "t", "id")
    assert set(re.findall(r"(\w+)#", _group_keys(found))) == {"id"}
    assert [tuple(r) for r in found.collect()] == [("t", "id", "7", 2)]

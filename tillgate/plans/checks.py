"""The declared data checks over the landed input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import (duplicate_combinations, duplicate_values, freshness, null_counts,
                                 orphans, summarize, unaccepted_values)
from ..session import prepare
from ..sources.tables import read_table

# Tables whose every column carries a not-null check.
NOT_NULL_TABLES = ("order_lines", "api_responses", "customer_feed", "customer_master", "account_master",
                   "product_master", "pos_receipts", "wholesale_orders", "inventory_aged", "fx_rates",
                   "status_map", "country_region")
# Declared primary keys: table, column.
UNIQUE_KEYS = (("order_lines", "order_item_id"), ("api_responses", "response_id"),
               ("customer_master", "customer_id"), ("account_master", "account_id"),
               ("product_master", "product_id"), ("pos_receipts", "receipt_id"),
               ("wholesale_orders", "order_id"), ("country_region", "country_code"))
# Columns declared jointly unique.
UNIQUE_COMBINATIONS = (("status_map", ("source_system", "raw_status")),
                       ("inventory_aged", ("snapshot_date", "sku", "fulfillment_center_id")))
# Accepted values per column, compared exactly.
ACCEPTED_VALUES = (("product_master", "status", ("Available", "OutOfStock")),
                   ("account_master", "company_currency", ("EUR", "GBP")),
                   ("pos_receipts", "status", ("active", "void", "open")),
                   ("wholesale_orders", "status", ("open", "closed", "cancelled", "credited")),
                   ("status_map", "standard_status", ("Pending", "Completed", "Cancelled", "Refunded")),
                   ("order_lines", "currency", ("EUR", "GBP", "USD")))
# Relationships: child table, child column, parents as (table, column); a value
# matching any one parent is sound.
RELATIONS = (("order_lines", "product_id", (("product_master", "product_id"),)),
             ("order_lines", "customer_id", (("customer_master", "customer_id"), ("account_master", "account_id"))),
             ("wholesale_orders", "org_account_id", (("account_master", "account_id"),)),
             ("pos_receipts", "loyalty_customer_id", (("customer_master", "customer_id"),)),
             ("inventory_aged", "sku", (("product_master", "seller_sku"),)))
# Freshness: table, time field, warning threshold in hours.
FRESHNESS = (("order_lines", "drop_modified_at", 24), ("customer_feed", "drop_modified_at", 24),
             ("api_responses", "fetched_at", 48), ("pos_receipts", "ingested_at", 24),
             ("wholesale_orders", "ingested_at", 48), ("inventory_aged", "ingested_at", 24))


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every column of every input table, with pass/fail."""
    prepare(spark)
    return summarize(_union(null_counts(read_table(spark, root, t), t) for t in NOT_NULL_TABLES))


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Declared primary-key values occurring more than once."""
    prepare(spark)
    return _union(duplicate_values(read_table(spark, root, t), t, c) for t, c in UNIQUE_KEYS)


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """Jointly unique column combinations that repeat."""
    prepare(spark)
    return _union(duplicate_combinations(read_table(spark, root, t), t, cols) for t, cols in UNIQUE_COMBINATIONS)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside each column's accepted set, with counts."""
    prepare(spark)
    return _union(unaccepted_values(read_table(spark, root, t), t, c, vals) for t, c, vals in ACCEPTED_VALUES)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Child key values with no parent, per declared relationship."""
    prepare(spark)
    return _union(
        orphans(read_table(spark, root, t), f"{t}.{c}", c, [(read_table(spark, root, pt), pc) for pt, pc in parents])
        for t, c, parents in RELATIONS)


def check_freshness(spark: SparkSession, root: str, now: str = "2026-05-01T00:00:00Z") -> DataFrame:
    """Feeds whose newest load is older than their threshold at ``now``."""
    prepare(spark)
    at = F.to_timestamp(F.lit(now))
    return _union(freshness(read_table(spark, root, t), t, f, h, at) for t, f, h in FRESHNESS)


def row_checks(df: DataFrame, table: str) -> DataFrame:
    """Not-null failures of every column and accepted-value failures of the
    table's enumerated columns, from one aggregate pass over the table."""
    exprs, names = [], []
    for c in df.columns:
        exprs.append(F.count_if(F.col(c).isNull()).alias(f"n{len(names)}"))
        names.append(("not_null", c))
    for t, c, vals in ACCEPTED_VALUES:
        if t == table:
            exprs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*vals)).alias(f"n{len(names)}"))
            names.append(("accepted_values", c))
    agg = df.agg(*exprs)
    label = F.create_map(*[F.lit(x) for i, (chk, c) in enumerate(names) for x in (f"n{i}", f"{chk}|{c}")])
    long = agg.unpivot([], [f"n{i}" for i in range(len(names))], "slot", "failures")
    parts = F.split(label[F.col("slot")], r"\|")
    return long.select(F.lit(table).alias("table_name"), parts[0].alias("check_name"), parts[1].alias("column_name"),
                       F.col("failures").cast("bigint").alias("failures"))


def run_checks(spark: SparkSession, root: str) -> DataFrame:
    """Every declared check with its failing row count and pass/fail.

    Row-level checks (not-null, accepted values) take one pass per table;
    uniqueness and relationships group by their keys.
    """
    prepare(spark)
    rows = [row_checks(read_table(spark, root, t), t) for t in NOT_NULL_TABLES]
    for t, c in UNIQUE_KEYS:
        d = duplicate_values(read_table(spark, root, t), t, c)
        rows.append(_total(d, t, "unique", c, "occurrences"))
    for t, cols in UNIQUE_COMBINATIONS:
        d = duplicate_combinations(read_table(spark, root, t), t, cols)
        rows.append(_total(d, t, "unique_combination", ",".join(cols), "occurrences"))
    for t, c, parents in RELATIONS:
        d = orphans(read_table(spark, root, t), f"{t}.{c}", c, [(read_table(spark, root, pt), pc) for pt, pc in parents])
        rows.append(_total(d, t, "relationship", c, "rows"))
    return summarize(_union(rows))


def _total(found: DataFrame, table: str, check: str, column: str, count_col: str) -> DataFrame:
    return found.agg(F.coalesce(F.sum(count_col), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
        "failures")


# ------------------------------------------------------- reference SQL (DuckDB)


def _null_counts_sql(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, column_name, failures FROM "
            f"(UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) "
            f"INTO NAME column_name VALUE failures)")


NULL_COUNTS_SQL = "SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (" + \
    "\nUNION ALL\n".join(_null_counts_sql(t) for t in NOT_NULL_TABLES) + ")"

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS key_value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1" for t, c in UNIQUE_KEYS)

DUPLICATE_COMBINATIONS_SQL = r"""
SELECT 'status_map' AS table_name, source_system || '|' || raw_status AS key_text, count(*) AS occurrences
FROM status_map WHERE source_system IS NOT NULL AND raw_status IS NOT NULL
GROUP BY source_system, raw_status HAVING count(*) > 1
UNION ALL
SELECT 'inventory_aged', strftime(snapshot_date, '%Y-%m-%d') || '|' || sku || '|' || fulfillment_center_id, count(*)
FROM inventory_aged WHERE snapshot_date IS NOT NULL AND sku IS NOT NULL AND fulfillment_center_id IS NOT NULL
GROUP BY snapshot_date, sku, fulfillment_center_id HAVING count(*) > 1
"""

UNACCEPTED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS bad_value, count(*) AS rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vals)}) GROUP BY {c}"
    for t, c, vals in ACCEPTED_VALUES)

ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS relation, CAST({c} AS VARCHAR) AS orphan_value, count(*) AS rows FROM {t} ch "
    f"WHERE {c} IS NOT NULL AND "
    + " AND ".join(f"NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pc} = ch.{c})" for pt, pc in parents)
    + f" GROUP BY {c}"
    for t, c, parents in RELATIONS)

FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, max({f}) AT TIME ZONE 'UTC' AS newest, {h} AS threshold_hours, "
    f"(epoch_us(TIMESTAMPTZ '2026-05-01 00:00:00+00') - epoch_us(max({f}))) / 3600000000.0 AS age_hours, "
    f"CASE WHEN max({f}) IS NULL OR (epoch_us(TIMESTAMPTZ '2026-05-01 00:00:00+00') - epoch_us(max({f})))"
    f" / 3600000000.0 > {h} THEN 'warn' ELSE 'pass' END AS status FROM {t}"
    for t, f, h in FRESHNESS)


def _check_total_sql(table: str, check: str, column: str, inner: str, count_col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{check}' AS check_name, '{column}' AS column_name, "
            f"CAST(coalesce(sum({count_col}), 0) AS BIGINT) AS failures FROM ({inner})")


CHECK_RESULTS_SQL = "SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (" + "\nUNION ALL\n".join(
    [f"SELECT table_name, 'not_null' AS check_name, column_name, failures FROM ({_null_counts_sql(t)})"
     for t in NOT_NULL_TABLES]
    + [_check_total_sql(t, "unique", c, f"SELECT count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} "
                        f"HAVING count(*) > 1", "n") for t, c in UNIQUE_KEYS]
    + [_check_total_sql(t, "unique_combination", ",".join(cols),
                        f"SELECT count(*) AS n FROM {t} WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in cols)
                        + f" GROUP BY {', '.join(cols)} HAVING count(*) > 1", "n") for t, cols in UNIQUE_COMBINATIONS]
    + [_check_total_sql(t, "accepted_values", c, f"SELECT 1 AS n FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN "
                        f"({', '.join(repr(v) for v in vals)})", "n") for t, c, vals in ACCEPTED_VALUES]
    + [_check_total_sql(t, "relationship", c, f"SELECT 1 AS n FROM {t} ch WHERE {c} IS NOT NULL AND "
                        + " AND ".join(f"NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pc} = ch.{c})" for pt, pc in parents),
                        "n") for t, c, parents in RELATIONS]) + ")"

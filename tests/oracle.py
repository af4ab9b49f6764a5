"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("order_lines", "api_responses", "customer_feed", "customer_master", "account_master", "product_master",
          "pos_receipts", "wholesale_orders", "inventory_aged", "fx_rates", "status_map", "country_region", "product_tax", "tax_rules",
          "api_requests", "api_recordings")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v == v else "nan")
    if isinstance(v, float):
        return ("num", "nan" if math.isnan(v) else f"{v:.6f}")
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("v", v)


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in values)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """True when the Spark rows equal the SQL rows as multisets (column order as in Spark)."""
    rel = con.sql(sql)
    cols = [c for c in spark_df.columns]
    if [c.lower() for c in rel.columns] != [c.lower() for c in cols]:
        return False, f"columns differ: spark {cols} sql {rel.columns}"
    a = rows_of(tuple(r) for r in spark_df.collect())
    b = rows_of(rel.fetchall())
    if a == b:
        return True, f"{sum(a.values())} rows match"
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, f"spark {sum(a.values())} rows, sql {sum(b.values())}; spark only {only_a}; sql only {only_b}"

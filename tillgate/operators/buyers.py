"""Buyer joins: consumer and business masters share one id space."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import full_name, is_blank


def _customers(customers: DataFrame) -> DataFrame:
    return customers.select(F.col("customer_id").alias("_c_id"), F.col("first_name").alias("_first"),
                            F.col("last_name").alias("_last"), F.col("email").alias("_c_email"),
                            F.col("address_json").alias("_c_address"))


def _accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("account_id").alias("_a_id"), F.col("company_name").alias("_company"),
                           F.col("company_email").alias("_a_email"),
                           F.col("company_address").alias("_a_address"))


def join_buyers(df: DataFrame, customers: DataFrame, accounts: DataFrame, key: str = "customer_id") -> DataFrame:
    """Left-join both masters on ``key`` (exact text); duplicate master ids fan out.

    Both joins are left equi-joins; adaptive execution broadcasts a small master
    at run time, or splits a skewed buyer key, for which
    ``session.prepare`` allows an extra shuffle between the two joins.
    """
    c = _customers(customers)
    a = _accounts(accounts)
    return (df.join(c, df[key] == c["_c_id"], "left")
              .join(a, F.col(key) == a["_a_id"], "left"))


def resolve_buyer(df: DataFrame, customers: DataFrame, accounts: DataFrame, key: str = "customer_id") -> DataFrame:
    """Buyer name preferring the company; email and address preferring the customer.

    An id in neither master gets name ``''`` and null email and address.
    """
    j = join_buyers(df, customers, accounts, key)
    return j.withColumns({
        "buyer_name": F.coalesce(F.col("_company"), full_name("_first", "_last")),
        "buyer_email": F.coalesce(F.col("_c_email"), F.col("_a_email")),
        "shipping_address_json": F.coalesce(F.col("_c_address"), F.col("_a_address")),
    }).drop("_c_id", "_first", "_last", "_c_email", "_c_address", "_a_id", "_company", "_a_email", "_a_address")


def buyer_name_by_flag(df: DataFrame, customers: DataFrame, accounts: DataFrame,
                       key: str = "customer_id", flag: str = "is_b2b") -> DataFrame:
    """Company name (or ``''``) for business buyers, person name otherwise.

    A null flag counts as false, so an id found only among accounts but not
    flagged as business gets ``''``.
    """
    j = join_buyers(df, customers, accounts, key)
    name = F.when(F.coalesce(F.col(flag), F.lit(False)), F.coalesce(F.col("_company"), F.lit(""))) \
        .otherwise(full_name("_first", "_last"))
    return j.withColumn("buyer_name", name).drop(
        "_c_id", "_first", "_last", "_c_email", "_c_address", "_a_id", "_company", "_a_email", "_a_address")


def buyer_pool(customers: DataFrame, accounts: DataFrame, check_empty: bool = True) -> DataFrame:
    """Consumer ids tagged ``is_b2b`` false and business ids tagged true.

    Null or blank ids are skipped; an id in both masters appears once per flag.
    An empty pool is an error.
    """
    pool = (customers.where(~is_blank("customer_id"))
            .select("customer_id", F.lit(False).alias("is_b2b"))
            .unionByName(accounts.where(~is_blank("account_id"))
                         .select(F.col("account_id").alias("customer_id"), F.lit(True).alias("is_b2b"))))
    if check_empty and pool.isEmpty():
        raise ValueError("the buyer pool is empty")
    return pool

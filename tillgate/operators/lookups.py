"""Lookup joins: small mapping tables, status mapping, rate-on-day and range buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import lower_status, upper_code

# Broadcast a lookup only when it holds at most this many rows.
BROADCAST_ROWS = 200_000

# Inventory age buckets: label, first and last day of age (inclusive).
AGE_BUCKETS = (("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("91-180", 91, 180), ("181-365", 181, 365))


def small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is within ``max_rows``.

    The count is taken first, so a lookup that has grown is joined by a
    shuffle instead of being shipped to every task.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def standard_status(df: DataFrame, mapping: DataFrame, system: Column, raw: Column) -> DataFrame:
    """Add ``standard_status``: the mapping of (system, raw status stripped and lower-cased).

    An unmapped status gives null.  Repeated mapping rows are collapsed first.
    """
    m = mapping.select(F.col("source_system").alias("_sys"), F.col("raw_status").alias("_raw"),
                       F.col("standard_status")).distinct()
    m = small(m)
    keyed = df.withColumns({"_k_sys": system, "_k_raw": lower_status(raw)})
    out = keyed.join(m, (F.col("_k_sys") == F.col("_sys")) & (F.col("_k_raw") == F.col("_raw")), "left")
    return out.drop("_k_sys", "_k_raw", "_sys", "_raw")


def decode_lookup(df: DataFrame, lookup: DataFrame, key: Column, lookup_key: str) -> DataFrame:
    """Left-join a small code lookup on ``key`` = ``lookup_key``, adding its other columns.

    The lookup is broadcast after a row-count check; an unmatched or null
    code gives nulls.
    """
    lk = small(lookup.withColumnRenamed(lookup_key, "_code"))
    return df.withColumn("_key", key).join(lk, F.col("_key") == F.col("_code"), "left").drop("_key", "_code")


def age_bucket(age: Column, buckets: Sequence[tuple[str, int, int]] = AGE_BUCKETS) -> Column:
    """The label of the inclusive day range holding ``age``; null outside all ranges."""
    expr = None
    for label, lo, hi in buckets:
        cond = age.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def clean_rates(rates: DataFrame) -> DataFrame:
    return rates.select(upper_code("from_currency").alias("from_currency"),
                        upper_code("to_currency").alias("to_currency"),
                        "rate", "valid_from", "valid_to", "ingested_at")


def rates_by_day(rates: DataFrame, to_currency: str = "EUR") -> tuple[DataFrame, DataFrame, object]:
    """Rates to ``to_currency`` by currency and day, for an equality join.

    Returns ``(by_day, open_ended, last_day)``.  ``by_day`` has one row per
    currency and day up to ``last_day`` (the last bounded day the table
    names): each rate row expanded to the days it covers, and of several rows
    on one day the latest ingested wins, then the greatest rate.  After
    ``last_day`` only open-ended rows can apply; ``open_ended`` holds, per
    currency, the winning open-ended row with its first valid day.  Both are
    bounded by the rate table, not by the orders.
    """
    r = clean_rates(rates).where(F.col("to_currency") == to_currency)
    last = r.agg(F.max(F.greatest("valid_from", F.coalesce("valid_to", "valid_from")))).first()[0]
    hi = F.to_date(F.lit(str(last))) if last is not None else F.col("valid_from")
    end = F.least(F.coalesce("valid_to", hi), hi)
    days = r.where(F.col("valid_from") <= end).select(
        "from_currency", "rate", "ingested_at", F.explode(F.sequence("valid_from", end)).alias("rate_day"))
    by_day = days.groupBy("from_currency", "rate_day").agg(
        F.max_by("rate", F.struct("ingested_at", "rate")).alias("rate"))
    open_ended = r.where(F.col("valid_to").isNull()).groupBy("from_currency").agg(
        F.max_by(F.struct("rate", "valid_from"), F.struct("ingested_at", "rate")).alias("o"))
    return by_day, open_ended, last


def with_eur_rate(df: DataFrame, rates: DataFrame, currency: Column, day: Column) -> DataFrame:
    """Add ``rate`` to EUR valid on ``day`` (EUR itself at 1); null when none applies.

    Days inside the rate table's span join the per-day table by equality;
    later days take the open-ended rate.  Both lookups are tiny and
    broadcast after a size check.
    """
    keyed = df.withColumns({"_cur": upper_code(currency), "_day": day})
    by_day, open_ended, last = rates_by_day(rates)
    if last is None:
        return keyed.withColumn("rate", F.lit(None).cast("decimal(18,6)")).drop("_cur", "_day")
    by_day = small(by_day.withColumnRenamed("rate", "_r").withColumnRenamed("from_currency", "_f"))
    open_ = small(open_ended.select(F.col("from_currency").alias("_of"), F.col("o.rate").alias("_or"),
                                    F.col("o.valid_from").alias("_ofrom")))
    last_day = F.to_date(F.lit(str(last)))
    j = (keyed.join(by_day, (F.col("_cur") == F.col("_f")) & (F.col("_day") == F.col("rate_day")), "left")
         .join(open_, (F.col("_cur") == F.col("_of")) & (F.col("_day") > last_day), "left"))
    rate = (F.when(F.col("_cur") == "EUR", F.lit(1))
            .when(F.col("_day") > last_day, F.when(F.col("_ofrom") <= F.col("_day"), F.col("_or")))
            .otherwise(F.col("_r"))).cast("decimal(18,6)")
    return j.withColumn("rate", rate).drop("_r", "_f", "rate_day", "_of", "_or", "_ofrom", "_cur", "_day")


def to_eur(amount: Column, rate: Column) -> Column:
    """Amount times rate, to cents, halves away from zero.

    The amount is taken as ``decimal(18,2)`` so the product keeps all eight
    decimals (wider operands would make Spark cut the product to six
    decimals first and round twice).
    """
    return F.round(amount.cast("decimal(18,2)") * rate.cast("decimal(18,6)"), 2).cast("decimal(18,2)")

"""Cross-channel jobs: the harmonized order entity and the analytics built on it,
plus the store, wholesale, currency and lookup jobs.

Channels: ``webshop`` (order lines), ``marketplace`` (API order responses),
``store`` (receipts) and ``wholesale`` (order versions).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import TOTAL
from ..functions.text import is_blank, lower_status, strip_text, upper_code
from ..functions.time import hours_between, month_start, parse_instant, path_hour
from ..operators.history import change_versions
from ..operators.lookups import (age_bucket, clean_rates, decode_lookup, standard_status, to_eur,
                                 with_eur_rate)
from ..session import prepare, stored
from ..sources.api import order_elements
from ..sources.tables import read_table
from .marketplace import LATEST_ORDER_VERSIONS_SQL as _LATEST_SQL
from .marketplace import ORDER_ELEMENTS_SQL as _ELEMENTS_SQL
from .marketplace import RESPONSE_OUTCOMES_SQL as _OUTCOMES_SQL
from .webshop_customers import clean_text_sql
from .marketplace import latest_order_versions
from .webshop_orders import unique_lines

HARMONIZED = ("order_key", "source_system", "order_id", "order_ts", "buyer_id", "currency", "amount",
              "raw_status", "standard_status")


def _t(spark, root, name):
    return read_table(spark, root, name)


def current_wholesale(orders: DataFrame) -> DataFrame:
    """Newest version (greatest ``ingested_at``) of each wholesale order, with rows seen.

    One grouped aggregate: ``max_by`` picks the newest row and ``count`` the
    versions, both combined map-side before the shuffle.
    """
    cols = [c for c in orders.columns if c != "order_id"]
    g = orders.groupBy("order_id").agg(F.max_by(F.struct(*cols), "ingested_at").alias("_r"),
                                       F.count(F.lit(1)).alias("versions"))
    return g.select("order_id", *[F.col("_r")[c].alias(c) for c in cols], "versions")


def distinct_receipts(receipts: DataFrame) -> DataFrame:
    """One row per receipt id (repeated receipt rows are copies)."""
    return receipts.dropDuplicates(["receipt_id"])


def channel_orders(spark: SparkSession, root: str, elements: DataFrame | None = None) -> DataFrame:
    """Orders of the four channels in shared columns, before status mapping.

    ``elements`` are the unwrapped marketplace order elements, if they are stored already.
    """
    elements = order_elements(_t(spark, root, "api_responses")) if elements is None else elements
    lines = unique_lines(_t(spark, root, "order_lines").select(
        "order_id", "order_item_id", "drop_modified_at", "created_at", "customer_id", "currency", "total_price"))
    web = lines.groupBy("order_id").agg(
        F.min("created_at").alias("order_ts"), F.min(strip_text("customer_id")).alias("buyer_id"),
        F.min(upper_code("currency")).alias("currency"), F.sum("total_price").alias("amount"))
    web = web.select(F.lit("webshop").alias("source_system"), F.col("order_id").cast("string").alias("order_id"),
                     "order_ts", "buyer_id", "currency", "amount", F.lit("paid").alias("raw_status"))
    mkt = latest_order_versions(elements.drop("requested_at"))
    mkt = mkt.select(F.lit("marketplace").alias("source_system"), "order_id", F.col("created_at").alias("order_ts"),
                     F.col("customer_id").alias("buyer_id"), upper_code("currency").alias("currency"),
                     "amount", F.lit("dispatched").alias("raw_status"))
    pos = distinct_receipts(_t(spark, root, "pos_receipts"))
    store = pos.select(F.lit("store").alias("source_system"), F.col("receipt_id").cast("string").alias("order_id"),
                       F.col("transaction_ts").alias("order_ts"), F.col("loyalty_customer_id").alias("buyer_id"),
                       upper_code("currency").alias("currency"), F.col("total_amount").alias("amount"),
                       F.col("status").alias("raw_status"))
    ws = current_wholesale(_t(spark, root, "wholesale_orders"))
    whole = ws.select(F.lit("wholesale").alias("source_system"), F.col("order_id").cast("string").alias("order_id"),
                      "order_ts", F.col("org_account_id").alias("buyer_id"), upper_code("currency").alias("currency"),
                      F.col("order_amount").alias("amount"), F.col("status").alias("raw_status"))
    return reduce(lambda a, b: a.unionByName(b), [
        d.withColumn("amount", F.col("amount").cast(TOTAL)) for d in (web, mkt, store, whole)])


def harmonized_orders(spark: SparkSession, root: str, elements: DataFrame | None = None) -> DataFrame:
    """One order entity over all channels with a surrogate key and a standard status."""
    orders = channel_orders(spark, root, elements)
    mapped = standard_status(orders, _t(spark, root, "status_map"), F.col("source_system"), F.col("raw_status"))
    key = F.sha2(F.concat(F.col("source_system"), F.lit(":"), F.col("order_id")), 256)
    return mapped.withColumn("order_key", key).select(*HARMONIZED)


def harmonize_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders of all four channels as one entity."""
    prepare(spark)
    return harmonized_orders(spark, root)


def not_cancelled(df: DataFrame) -> DataFrame:
    return df.where(~F.col("standard_status").eqNullSafe("Cancelled"))


def with_buyer(df: DataFrame) -> DataFrame:
    return df.where(~is_blank("buyer_id"))


def _harmonized(spark: SparkSession, root: str, orders: DataFrame | None) -> DataFrame:
    """The harmonized orders, from where they are stored if ``orders`` gives them."""
    return harmonized_orders(spark, root) if orders is None else orders


def customer_profile(spark: SparkSession, root: str, orders: DataFrame | None = None) -> DataFrame:
    """Per buyer and currency: first and last order, orders, channels and lifetime value."""
    prepare(spark)
    h = not_cancelled(with_buyer(_harmonized(spark, root, orders)))
    return h.groupBy("buyer_id", "currency").agg(
        F.min("order_ts").alias("first_order_ts"), F.max("order_ts").alias("last_order_ts"),
        F.count(F.lit(1)).alias("orders"), F.count_distinct("source_system").alias("channels"),
        F.sum("amount").cast(TOTAL).alias("lifetime_value"))


def base_cohorts(spark: SparkSession, root: str, orders: DataFrame | None = None) -> DataFrame:
    """Active buyers and orders by first-order month and months since.

    Orders are first counted per buyer and month, on the map side, so that even
    the most active buyer brings no more than a row a month to the join.
    """
    prepare(spark)
    h = with_buyer(_harmonized(spark, root, orders)).select("buyer_id", month_start("order_ts").alias("order_month"))
    months = h.groupBy("buyer_id", "order_month").agg(F.count("*").alias("n"))
    cohort = months.groupBy("buyer_id").agg(F.min("order_month").alias("cohort_month"))
    j = months.join(cohort, "buyer_id").withColumn(
        "months_since", F.months_between("order_month", "cohort_month").cast("int"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    out = j.groupBy("cohort_month", "months_since").agg(
        F.count_distinct("buyer_id").alias("active_buyers"), F.sum("n").alias("orders"))
    return out.join(sizes, "cohort_month").select("cohort_month", "months_since", "active_buyers", "orders",
                                                   "cohort_size")


def channel_profile(spark: SparkSession, root: str, orders: DataFrame | None = None) -> DataFrame:
    """Orders, buyers, revenue and cancellations per channel, month and currency."""
    prepare(spark)
    h = _harmonized(spark, root, orders)
    cancelled = F.col("standard_status").eqNullSafe("Cancelled")
    return h.groupBy("source_system", month_start("order_ts").alias("month"), "currency").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("buyer_id").alias("buyers"),
        F.sum(F.when(~cancelled, F.col("amount"))).cast(TOTAL).alias("revenue"),
        F.count_if(cancelled).alias("cancelled"))


def daily_revenue_eur(spark: SparkSession, root: str) -> DataFrame:
    """Daily EUR revenue per channel, each order converted at its day's rate."""
    prepare(spark)
    h = not_cancelled(harmonized_orders(spark, root)).withColumn("day", F.to_date("order_ts"))
    c = with_eur_rate(h, _t(spark, root, "fx_rates"), F.col("currency"), F.col("day"))
    c = c.withColumn("amount_eur", to_eur(F.col("amount"), F.col("rate")))
    return c.groupBy("day", "source_system").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount_eur").cast(TOTAL).alias("revenue_eur"),
        F.count_if(F.col("rate").isNull()).alias("unconverted"))


def approx_order_value_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile order value per channel and month.

    ``percentile_approx`` keeps a bounded summary per group and returns actual
    amounts; its rank error is at most ``1/accuracy`` of the group size.
    """
    prepare(spark)
    h = harmonized_orders(spark, root).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    g = h.groupBy("source_system", month_start("order_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return g.select("source_system", "month", "orders", *[F.col("q")[i].cast(TOTAL).alias(n)
                                                          for i, n in enumerate(("p50", "p90", "p99"))])


# ------------------------------------------------------------ store, wholesale


def store_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per store, business day and currency: receipts, voided, gross and tax."""
    prepare(spark)
    r = distinct_receipts(_t(spark, root, "pos_receipts")).withColumn("_s", lower_status("status"))
    void = F.col("_s") == "void"
    return r.groupBy("store_id", "business_date", "currency").agg(
        F.count(F.lit(1)).alias("receipts"), F.count_if(void).alias("voided"),
        F.sum(F.when(~void, F.col("total_amount"))).cast(TOTAL).alias("gross"),
        F.sum(F.when(~void, F.col("tax_amount"))).cast(TOTAL).alias("tax"))


def reconcile_pos_totals(spark: SparkSession, root: str) -> DataFrame:
    """Receipts whose total differs from subtotal plus tax."""
    prepare(spark)
    r = distinct_receipts(_t(spark, root, "pos_receipts"))
    diff = (F.col("total_amount") - F.col("subtotal") - F.col("tax_amount")).cast("decimal(18,2)")
    return r.where(F.col("total_amount") != F.col("subtotal") + F.col("tax_amount")).select(
        "receipt_id", "store_id", "business_date", "subtotal", "tax_amount", "total_amount", diff.alias("difference"))


def wholesale_current_orders(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Wholesale order versions merged into a current-state table keyed by order id."""
    from ..sinks.versions import merge_versions
    from ..session import work_path
    prepare(spark)
    target = target or work_path(spark, "wholesale_current")
    return merge_versions(spark, _t(spark, root, "wholesale_orders"), target).select(
        "order_id", "order_number", "org_account_id", "order_ts", "status", "currency", "order_amount", "ingested_at", "versions")


def wholesale_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of each wholesale order's status."""
    prepare(spark)
    o = _t(spark, root, "wholesale_orders").distinct()
    v = change_versions(o, key=["order_id"], order=[F.col("ingested_at")], value=lower_status("status"),
                        keep=F.col("status"))
    return v.select("order_id", F.col("version").cast("int").alias("version"), F.col("value").alias("status"),
                    "valid_from", F.col("next_from").alias("valid_to"), F.col("next_from").isNull().alias("is_current"))


def convert_to_eur(spark: SparkSession, root: str) -> DataFrame:
    """Current wholesale order amounts in EUR at the rate valid on each order day."""
    prepare(spark)
    o = current_wholesale(_t(spark, root, "wholesale_orders")).select(
        "order_id", F.to_date("order_ts").alias("order_day"), upper_code("currency").alias("currency"), "order_amount")
    c = with_eur_rate(o, _t(spark, root, "fx_rates"), F.col("currency"), F.col("order_day"))
    return c.select("order_id", "order_day", "currency", "order_amount", "rate",
                    to_eur(F.col("order_amount"), F.col("rate")).alias("amount_eur"))


def account_credit_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Each business account's open wholesale order value against its credit limit.

    Open orders are first summed per account and currency, so the busiest
    account is one row before the join with the account master.
    """
    prepare(spark)
    cur = current_wholesale(_t(spark, root, "wholesale_orders"))
    open_ = cur.where(lower_status("status") == "open").groupBy("org_account_id", "currency").agg(
        F.count(F.lit(1)).alias("n"), F.sum("order_amount").alias("amt"))
    acc = _t(spark, root, "account_master")
    j = acc.join(open_, acc["account_id"] == open_["org_account_id"], "left")
    same = F.col("currency") == F.col("company_currency")
    g = j.groupBy("account_id", "company_currency", "company_credit_limit").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("open_orders"),
        F.coalesce(F.sum(F.when(same, F.col("amt"))), F.lit(0)).cast(TOTAL).alias("open_amount"),
        F.coalesce(F.sum(F.when(~same, F.col("n"))), F.lit(0)).alias("other_currency_orders"))
    return g.select("account_id", "company_currency", F.col("company_credit_limit").cast("decimal(18,2)")
                    .alias("credit_limit"), F.col("open_orders").cast("bigint").alias("open_orders"), "open_amount",
                    F.col("other_currency_orders").cast("bigint").alias("other_currency_orders"),
                    (F.col("open_amount") > F.col("company_credit_limit")).alias("over_limit"))


def fx_rate_gaps(spark: SparkSession, root: str, first_day: str = "2026-03-01",
                 last_day: str = "2026-04-30") -> DataFrame:
    """Currency pairs and days in the span with no valid rate, or with more than one."""
    prepare(spark)
    r = clean_rates(_t(spark, root, "fx_rates"))
    lo, hi = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    pair_days = r.select("from_currency", "to_currency").distinct().select(
        "from_currency", "to_currency", F.explode(F.sequence(lo, hi)).alias("day"))
    start, end = F.greatest("valid_from", lo), F.least(F.coalesce("valid_to", hi), hi)
    covered = (r.where(start <= end).select("from_currency", "to_currency", F.explode(F.sequence(start, end)).alias("day"))
               .groupBy("from_currency", "to_currency", "day").agg(F.count(F.lit(1)).alias("applicable")))
    return (pair_days.join(covered, ["from_currency", "to_currency", "day"], "left")
            .select("from_currency", "to_currency", "day", F.coalesce("applicable", F.lit(0)).alias("applicable"))
            .where(F.col("applicable") != 1))


# ------------------------------------------------------------------ lookups


def standardize_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Raw store and wholesale statuses mapped to the four standard statuses."""
    prepare(spark)
    raw = (_t(spark, root, "pos_receipts").select(F.lit("store").alias("source_system"), "status")
           .unionByName(_t(spark, root, "wholesale_orders").select(F.lit("wholesale").alias("source_system"), "status")))
    counts = raw.groupBy("source_system", F.col("status").alias("raw_status")).agg(F.count(F.lit(1)).alias("rows"))
    mapped = standard_status(counts, _t(spark, root, "status_map"), F.col("source_system"), F.col("raw_status"))
    return mapped.select("source_system", "raw_status", "standard_status", "rows")


def decode_buyer_region(spark: SparkSession, root: str) -> DataFrame:
    """Every buyer's country code decoded to its sales region."""
    prepare(spark)
    buyers = (_t(spark, root, "customer_master").select(F.col("customer_id").alias("buyer_id"),
                                                          F.lit(False).alias("is_b2b"), F.col("country").alias("_c"))
              .unionByName(_t(spark, root, "account_master").select(
                  F.col("account_id").alias("buyer_id"), F.lit(True).alias("is_b2b"), F.col("company_country").alias("_c"))))
    buyers = buyers.withColumn("country_code", upper_code("_c")).drop("_c")
    regions = _t(spark, root, "country_region").select("country_code", "country_name", "region")
    return decode_lookup(buyers, regions, F.col("country_code"), "country_code").select(
        "buyer_id", "is_b2b", "country_code", "country_name", "region")


def bucket_inventory_age(spark: SparkSession, root: str) -> DataFrame:
    """Aged stock and storage fees per snapshot day and age bucket."""
    prepare(spark)
    inv = _t(spark, root, "inventory_aged").distinct()
    return inv.groupBy("snapshot_date", age_bucket(F.col("age_days")).alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("quantity"),
        F.sum("storage_fee").cast(TOTAL).alias("storage_fee"))


# ----------------------------------------------------------- feed reports


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How late rows arrive per feed and arrival day."""
    prepare(spark)
    lines = _t(spark, root, "order_lines").select(F.lit("order_lines").alias("feed"),
                                                  F.col("created_at").alias("event"),
                                                  path_hour("drop_file").alias("arrival"))
    feed = _t(spark, root, "customer_feed").select(F.lit("customer_feed").alias("feed"),
                                                   parse_instant("source_ts").alias("event"),
                                                   parse_instant("ingested_at").alias("arrival"))
    pos = _t(spark, root, "pos_receipts").select(F.lit("pos_receipts").alias("feed"),
                                                 F.col("transaction_ts").alias("event"),
                                                 F.col("ingested_at").alias("arrival"))
    all_ = lines.unionByName(feed).unionByName(pos).where(F.col("event").isNotNull() & F.col("arrival").isNotNull())
    lag = hours_between("arrival", "event")
    all_ = all_.withColumn("lag", lag)
    return all_.groupBy("feed", F.to_date("arrival").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("lag") > 1).alias("late_1h"),
        F.count_if(F.col("lag") > 24).alias("late_1d"), F.count_if(F.col("lag") > 72).alias("late_3d"),
        F.max("lag").alias("max_lag_hours"))


def feed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every batch of the hourly feeds: ``feed``, ``start`` of its interval, ``rows`` it loaded, and whether it was rejected."""
    from ..sources.api import classify_responses
    from .marketplace import order_batches
    from .webshop_customers import customer_rows
    from .webshop_orders import order_headers
    lines = _t(spark, root, "order_lines")
    headers = order_headers(lines).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    drops = lines.select(F.col("drop_file").alias("source_file")).distinct()
    web = (drops.join(headers, "source_file", "left")
           .select(F.lit("webshop_orders").alias("feed"), path_hour("source_file").alias("start"),
                   F.coalesce("rows", F.lit(0)).alias("rows"), F.lit(False).alias("rejected")))
    crow = customer_rows(_t(spark, root, "customer_feed")).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("id").isNull()).alias("bad"))
    cust = crow.select(F.lit("webshop_customers").alias("feed"), path_hour("source_file").alias("start"),
                       F.when(F.col("bad") > 0, 0).otherwise(F.col("rows")).alias("rows"),
                       (F.col("bad") > 0).alias("rejected"))
    api = _t(spark, root, "api_responses").where(F.col("endpoint") == "orders")
    outcomes = classify_responses(api).select("response_id", "requested_at", "outcome")
    loaded = order_batches(order_elements(api)).groupBy("response_id").agg(F.count(F.lit(1)).alias("rows"))
    mkt = (outcomes.join(loaded, "response_id", "left")
           .select(F.lit("marketplace_orders").alias("feed"), F.col("requested_at").alias("start"),
                   F.coalesce("rows", F.lit(0)).alias("rows"), (F.col("outcome") != "ok").alias("rejected")))
    return web.unionByName(cust).unionByName(mkt)


def ingestion_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day: batches seen, loaded and rejected, and rows loaded."""
    prepare(spark)
    return feed_batches(spark, root).groupBy("feed", F.to_date("start").alias("day")).agg(
        F.count(F.lit(1)).alias("batches"), F.count_if(F.col("rows") > 0).alias("loaded"),
        F.count_if("rejected").alias("rejected"), F.sum("rows").cast("bigint").alias("rows_loaded"))


def missed_load_hours(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken runs of hours in which a feed loaded nothing, between its first and its last batch.

    ``gap_end`` is the hour after the run, and ``empty_batches`` counts the
    batches that came in it.  Hours are counted from the batches, so that only
    one row per feed and loaded hour is put in order.
    """
    prepare(spark)
    hours = feed_batches(spark, root).where("start is not null").groupBy("feed", F.date_trunc("hour", "start").alias("hour")).agg(
        F.max(F.col("rows") > 0).alias("loaded"), F.count("*").alias("batches")).checkpoint()
    span = hours.groupBy("feed").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    # Every loaded hour ends a run of missed ones, as does the hour after the last batch.
    one = F.expr("INTERVAL 1 HOUR")
    ends = hours.where("loaded").select("feed", "hour").unionByName(span.select("feed", (F.col("last") + one).alias("hour")))
    order = Window.partitionBy("feed").orderBy("hour")
    runs = ends.join(span, "feed").select(
        "feed", F.coalesce(F.lag("hour").over(order) + one, F.col("first")).alias("gap_start"), F.col("hour").alias("gap_end")).where("gap_start < gap_end")
    empty = hours.where("not loaded").alias("e")
    in_run = (F.col("e.feed") == F.col("r.feed")) & (F.col("e.hour") >= F.col("gap_start")) & (F.col("e.hour") < F.col("gap_end"))
    return (runs.alias("r").join(empty, in_run, "left").groupBy("r.feed", "gap_start", "gap_end").agg(F.coalesce(F.sum("batches"), F.lit(0)).alias("empty_batches"))
            .select("feed", "gap_start", "gap_end", hours_between("gap_end", "gap_start").cast("bigint").alias("hours"), "empty_batches"))


# ---------------------------------------------------------------- sales star


def marketplace_lines(elements: DataFrame) -> DataFrame:
    """The distinct order elements of each marketplace order's latest version."""
    elements = elements.drop("requested_at").distinct()
    return elements.join(latest_order_versions(elements).select("order_id", "response_id"), ["order_id", "response_id"])


def sales_star(spark: SparkSession, root: str, elements: DataFrame | None = None) -> DataFrame:
    """The sales fact keyed to buyer, product, channel and date dimensions.

    Web-shop and marketplace facts are at line grain with a product (each
    web-shop line once, marketplace lines of each order's latest version);
    store and wholesale facts are at order grain with the unknown product, so
    per channel the facts add up to the harmonized order amounts.  A buyer or
    product missing from its master maps to the unknown member ``-1``.
    """
    prepare(spark)
    web = unique_lines(_t(spark, root, "order_lines")).select(
        F.lit("webshop").alias("source_system"), F.col("order_id").cast("string").alias("order_id"),
        F.col("order_item_id").cast("string").alias("line_id"), F.col("created_at").alias("order_ts"),
        strip_text("customer_id").alias("buyer_id"), "product_id", "quantity",
        F.col("total_price").alias("amount"), upper_code("currency").alias("currency"))
    mkt = marketplace_lines(order_elements(_t(spark, root, "api_responses")) if elements is None else elements).select(
        F.lit("marketplace").alias("source_system"), "order_id", F.col("order_item_id").alias("line_id"),
        F.col("created_at").alias("order_ts"), F.col("customer_id").alias("buyer_id"), "product_id", "quantity",
        F.col("total_price").alias("amount"), upper_code("currency").alias("currency"))
    store = distinct_receipts(_t(spark, root, "pos_receipts")).select(
        F.lit("store").alias("source_system"), F.col("receipt_id").cast("string").alias("order_id"),
        F.lit(None).cast("string").alias("line_id"), F.col("transaction_ts").alias("order_ts"),
        F.col("loyalty_customer_id").alias("buyer_id"), F.lit(None).cast("bigint").alias("product_id"),
        F.lit(None).cast("bigint").alias("quantity"), F.col("total_amount").alias("amount"),
        upper_code("currency").alias("currency"))
    whole = current_wholesale(_t(spark, root, "wholesale_orders")).select(
        F.lit("wholesale").alias("source_system"), F.col("order_id").cast("string").alias("order_id"),
        F.lit(None).cast("string").alias("line_id"), "order_ts", F.col("org_account_id").alias("buyer_id"),
        F.lit(None).cast("bigint").alias("product_id"), F.lit(None).cast("bigint").alias("quantity"),
        F.col("order_amount").alias("amount"), upper_code("currency").alias("currency"))
    fact = reduce(lambda a, b: a.unionByName(b), [d.withColumn("amount", F.col("amount").cast("decimal(18,2)"))
                                                  for d in (web, mkt, store, whole)])
    # Stored, so that adaptive execution can split a buyer with very many sales in the join.
    buyers = stored(_t(spark, root, "customer_master").select(F.col("customer_id").alias("_b"))
                    .unionByName(_t(spark, root, "account_master").select(F.col("account_id").alias("_b"))).distinct(), "buyers")
    products = _t(spark, root, "product_master").select(F.col("product_id").cast("string").alias("_p"))
    # Sales without a buyer or product get a key of their own that matches nothing, which spreads them over all tasks.
    own = F.concat(F.lit("\0"), "order_id")
    channels = {"webshop": "DTC", "marketplace": "AMZ", "store": "POS", "wholesale": "WS"}
    channel_key = F.create_map(*[F.lit(x) for kv in channels.items() for x in kv])[F.col("source_system")]
    out = (fact.join(buyers, F.coalesce("buyer_id", own) == buyers["_b"], "left")
           .join(products, F.coalesce(F.col("product_id").cast("string"), own) == products["_p"], "left"))
    return out.select(
        F.sha2(F.concat_ws(":", "source_system", "order_id", F.coalesce("line_id", F.lit(""))), 256).alias("sale_key"),
        "source_system", "order_id", "line_id",
        F.coalesce(F.date_format("order_ts", "yyyyMMdd").cast("int"), F.lit(-1)).alias("date_key"),
        channel_key.alias("channel_key"),
        F.when(F.col("_b").isNotNull(), F.sha2(F.col("_b"), 256)).otherwise(F.lit("-1")).alias("buyer_key"),
        F.coalesce("_p", F.lit("-1")).alias("product_key"),
        "quantity", "amount", "currency")


# ------------------------------------------------------- reference SQL (DuckDB)


HARMONIZED_ORDERS_SQL = r"""
WITH u AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY drop_modified_at DESC) AS rn
                 FROM order_lines) WHERE rn = 1),
web AS (
  SELECT 'webshop' AS source_system, CAST(order_id AS VARCHAR) AS order_id, min(created_at) AS order_ts,
         min(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS buyer_id,
         min(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g'))) AS currency,
         CAST(sum(total_price) AS DECIMAL(28,2)) AS amount, 'paid' AS raw_status
  FROM u GROUP BY order_id),
mkt AS (
  SELECT 'marketplace' AS source_system, order_id, created_at AT TIME ZONE 'UTC' AS order_ts, customer_id AS buyer_id,
         upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency, amount, 'dispatched' AS raw_status
  FROM (""" + _LATEST_SQL + r""")),
store AS (
  SELECT 'store' AS source_system, CAST(receipt_id AS VARCHAR) AS order_id, transaction_ts AS order_ts,
         loyalty_customer_id AS buyer_id, upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency,
         CAST(total_amount AS DECIMAL(28,2)) AS amount, status AS raw_status
  FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY ingested_at) AS rn FROM pos_receipts) WHERE rn = 1),
ws AS (
  SELECT 'wholesale' AS source_system, CAST(order_id AS VARCHAR) AS order_id, order_ts, org_account_id AS buyer_id,
         upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency, CAST(order_amount AS DECIMAL(28,2)) AS amount,
         status AS raw_status
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM wholesale_orders)
  WHERE rn = 1),
a AS (
  SELECT source_system, order_id, order_ts AT TIME ZONE 'UTC' AS order_ts, buyer_id, currency, amount, raw_status FROM web
  UNION ALL SELECT * FROM mkt
  UNION ALL SELECT source_system, order_id, order_ts AT TIME ZONE 'UTC', buyer_id, currency, amount, raw_status FROM store
  UNION ALL SELECT source_system, order_id, order_ts AT TIME ZONE 'UTC', buyer_id, currency, amount, raw_status FROM ws),
m AS (SELECT DISTINCT source_system, raw_status, standard_status FROM status_map)
SELECT sha256(a.source_system || ':' || a.order_id) AS order_key, a.source_system, a.order_id, a.order_ts, a.buyer_id,
       a.currency, a.amount, a.raw_status, m.standard_status
FROM a LEFT JOIN m ON m.source_system = a.source_system
                  AND m.raw_status = lower(regexp_replace(a.raw_status, '^\s+|\s+$', '', 'g'))
"""

CUSTOMER_PROFILE_SQL = r"""
WITH h AS (""" + HARMONIZED_ORDERS_SQL + r""")
SELECT buyer_id, currency, min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts, count(*) AS orders,
       count(DISTINCT source_system) AS channels, CAST(sum(amount) AS DECIMAL(28,2)) AS lifetime_value
FROM h
WHERE buyer_id IS NOT NULL AND regexp_replace(buyer_id, '^\s+|\s+$', '', 'g') <> ''
  AND standard_status IS DISTINCT FROM 'Cancelled'
GROUP BY buyer_id, currency
"""

BASE_COHORTS_SQL = r"""
WITH h AS (""" + HARMONIZED_ORDERS_SQL + r"""),
o AS (SELECT buyer_id, CAST(date_trunc('month', order_ts) AS DATE) AS order_month FROM h
      WHERE buyer_id IS NOT NULL AND regexp_replace(buyer_id, '^\s+|\s+$', '', 'g') <> ''),
c AS (SELECT buyer_id, min(order_month) AS cohort_month FROM o GROUP BY buyer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, o.order_month) AS INTEGER) AS months_since,
       count(DISTINCT o.buyer_id) AS active_buyers, count(*) AS orders, s.cohort_size
FROM o JOIN c ON c.buyer_id = o.buyer_id JOIN s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, datediff('month', c.cohort_month, o.order_month), s.cohort_size
"""

CHANNEL_PROFILE_SQL = r"""
WITH h AS (""" + HARMONIZED_ORDERS_SQL + r""")
SELECT source_system, CAST(date_trunc('month', order_ts) AS DATE) AS month, currency, count(*) AS orders,
       count(DISTINCT buyer_id) AS buyers,
       CAST(sum(CASE WHEN standard_status IS DISTINCT FROM 'Cancelled' THEN amount END) AS DECIMAL(28,2)) AS revenue,
       count(*) FILTER (WHERE standard_status = 'Cancelled') AS cancelled
FROM h GROUP BY 1, 2, 3
"""

_RATES_SQL = r"""
  SELECT upper(regexp_replace(from_currency, '^\s+|\s+$', '', 'g')) AS f,
         upper(regexp_replace(to_currency, '^\s+|\s+$', '', 'g')) AS t, rate, valid_from, valid_to, ingested_at
  FROM fx_rates
"""

DAILY_REVENUE_EUR_SQL = r"""
WITH h AS (""" + HARMONIZED_ORDERS_SQL + r"""),
r AS (""" + _RATES_SQL + r"""),
o AS (SELECT *, CAST(order_ts AS DATE) AS day FROM h WHERE standard_status IS DISTINCT FROM 'Cancelled'),
j AS (SELECT o.*, (SELECT r.rate FROM r WHERE r.f = o.currency AND r.t = 'EUR' AND r.valid_from <= o.day
                     AND (r.valid_to IS NULL OR o.day <= r.valid_to)
                   ORDER BY r.ingested_at DESC, r.rate DESC LIMIT 1) AS fx FROM o),
k AS (SELECT *, CASE WHEN currency = 'EUR' THEN CAST(1 AS DECIMAL(18,6)) ELSE fx END AS rate FROM j)
SELECT day, source_system, count(*) AS orders,
       CAST(sum(round(CAST(amount AS DECIMAL(18,2)) * rate, 2)) AS DECIMAL(28,2)) AS revenue_eur,
       count(*) FILTER (WHERE rate IS NULL) AS unconverted
FROM k GROUP BY day, source_system
"""

EUR_AMOUNTS_SQL = r"""
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
                            FROM wholesale_orders) WHERE rn = 1),
r AS (""" + _RATES_SQL + r"""),
o AS (SELECT order_id, CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS order_day,
             upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) AS currency, order_amount FROM cur),
j AS (SELECT o.*, (SELECT r.rate FROM r WHERE r.f = o.currency AND r.t = 'EUR' AND r.valid_from <= o.order_day
                     AND (r.valid_to IS NULL OR o.order_day <= r.valid_to)
                   ORDER BY r.ingested_at DESC, r.rate DESC LIMIT 1) AS fx FROM o)
SELECT order_id, order_day, currency, order_amount,
       CAST(CASE WHEN currency = 'EUR' THEN 1 ELSE fx END AS DECIMAL(18,6)) AS rate,
       CAST(round(order_amount * CAST(CASE WHEN currency = 'EUR' THEN 1 ELSE fx END AS DECIMAL(18,6)), 2)
            AS DECIMAL(18,2)) AS amount_eur
FROM j
"""

STORE_DAILY_SALES_SQL = r"""
WITH r AS (SELECT *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS s FROM (
             SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY ingested_at) AS rn FROM pos_receipts)
           WHERE rn = 1)
SELECT store_id, business_date, currency, count(*) AS receipts, count(*) FILTER (WHERE s = 'void') AS voided,
       CAST(sum(CASE WHEN s <> 'void' THEN total_amount END) AS DECIMAL(28,2)) AS gross,
       CAST(sum(CASE WHEN s <> 'void' THEN tax_amount END) AS DECIMAL(28,2)) AS tax
FROM r GROUP BY store_id, business_date, currency
"""

POS_MISMATCH_SQL = r"""
SELECT DISTINCT receipt_id, store_id, business_date, subtotal, tax_amount, total_amount,
       CAST(total_amount - subtotal - tax_amount AS DECIMAL(18,2)) AS difference
FROM pos_receipts WHERE total_amount <> subtotal + tax_amount
"""

CURRENT_WHOLESALE_SQL = r"""
SELECT order_id, order_number, org_account_id, order_ts AT TIME ZONE 'UTC' AS order_ts, status, currency, order_amount,
       ingested_at AT TIME ZONE 'UTC' AS ingested_at, versions
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn,
             count(DISTINCT ingested_at) OVER (PARTITION BY order_id) AS versions FROM wholesale_orders)
WHERE rn = 1
"""

WHOLESALE_STATUS_VERSIONS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM wholesale_orders),
o AS (SELECT order_id, status, ingested_at, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS s,
             lag(lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))) OVER w AS prev, row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at)),
g AS (SELECT *, sum(CASE WHEN rn = 1 OR prev IS DISTINCT FROM s THEN 1 ELSE 0 END)
                  OVER (PARTITION BY order_id ORDER BY ingested_at ROWS UNBOUNDED PRECEDING) AS version FROM o),
v AS (SELECT order_id, version, arg_min(status, ingested_at) AS status, min(ingested_at) AS valid_from
      FROM g GROUP BY order_id, version),
n AS (SELECT *, lead(valid_from) OVER (PARTITION BY order_id ORDER BY version) AS nxt FROM v)
SELECT order_id, CAST(version AS INTEGER) AS version, status, valid_from AT TIME ZONE 'UTC' AS valid_from,
       nxt AT TIME ZONE 'UTC' AS valid_to, nxt IS NULL AS is_current
FROM n
"""

CREDIT_EXPOSURE_SQL = r"""
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
                            FROM wholesale_orders) WHERE rn = 1),
op AS (SELECT * FROM cur WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'open'),
g AS (
  SELECT a.account_id, a.company_currency, a.company_credit_limit, count(op.order_id) AS open_orders,
         CAST(coalesce(sum(CASE WHEN op.currency = a.company_currency THEN op.order_amount END), 0) AS DECIMAL(28,2))
           AS open_amount,
         count(op.order_id) FILTER (WHERE op.currency <> a.company_currency) AS other_currency_orders
  FROM account_master a LEFT JOIN op ON op.org_account_id = a.account_id
  GROUP BY a.account_id, a.company_currency, a.company_credit_limit)
SELECT account_id, company_currency, CAST(company_credit_limit AS DECIMAL(18,2)) AS credit_limit, open_orders,
       open_amount, other_currency_orders, open_amount > company_credit_limit AS over_limit
FROM g
"""

RATE_GAPS_SQL = r"""
WITH r AS (""" + _RATES_SQL + r"""),
p AS (SELECT DISTINCT f, t FROM r),
d AS (SELECT CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-04-30', INTERVAL 1 DAY)) AS DATE) AS day),
pd AS (SELECT p.f, p.t, d.day FROM p CROSS JOIN d)
SELECT pd.f AS from_currency, pd.t AS to_currency, pd.day, count(r.f) AS applicable
FROM pd LEFT JOIN r ON r.f = pd.f AND r.t = pd.t AND r.valid_from <= pd.day AND (r.valid_to IS NULL OR pd.day <= r.valid_to)
GROUP BY pd.f, pd.t, pd.day HAVING count(r.f) <> 1
"""

STATUS_MAPPING_SQL = r"""
WITH raw AS (SELECT 'store' AS source_system, status FROM pos_receipts
             UNION ALL SELECT 'wholesale', status FROM wholesale_orders),
c AS (SELECT source_system, status AS raw_status, count(*) AS rows FROM raw GROUP BY 1, 2),
m AS (SELECT DISTINCT source_system, raw_status, standard_status FROM status_map)
SELECT c.source_system, c.raw_status, m.standard_status, c.rows
FROM c LEFT JOIN m ON m.source_system = c.source_system
                  AND m.raw_status = lower(regexp_replace(c.raw_status, '^\s+|\s+$', '', 'g'))
"""

BUYER_REGIONS_SQL = r"""
WITH b AS (SELECT customer_id AS buyer_id, false AS is_b2b, country AS c FROM customer_master
           UNION ALL SELECT account_id, true, company_country FROM account_master),
k AS (SELECT buyer_id, is_b2b, upper(regexp_replace(c, '^\s+|\s+$', '', 'g')) AS country_code FROM b)
SELECT k.buyer_id, k.is_b2b, k.country_code, r.country_name, r.region
FROM k LEFT JOIN country_region r ON r.country_code = k.country_code
"""

AGE_BUCKETS_SQL = r"""
SELECT snapshot_date,
       CASE WHEN age_days BETWEEN 0 AND 30 THEN '0-30' WHEN age_days BETWEEN 31 AND 60 THEN '31-60'
            WHEN age_days BETWEEN 61 AND 90 THEN '61-90' WHEN age_days BETWEEN 91 AND 180 THEN '91-180'
            WHEN age_days BETWEEN 181 AND 365 THEN '181-365' END AS age_bucket,
       count(*) AS rows, sum(quantity) AS quantity, CAST(sum(storage_fee) AS DECIMAL(28,2)) AS storage_fee
FROM (SELECT DISTINCT * FROM inventory_aged) GROUP BY 1, 2
"""

_ISO_SQL = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

LATE_ARRIVALS_SQL = r"""
WITH a AS (
  SELECT 'order_lines' AS feed, created_at AT TIME ZONE 'UTC' AS ev,
         strptime(regexp_extract(drop_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) || ' ' || regexp_extract(drop_file, 'hr=(\d{2})', 1)
                  || ':00:00', '%Y-%m-%d %H:%M:%S') AS arr
  FROM order_lines
  UNION ALL
  SELECT 'customer_feed',
         (CASE WHEN regexp_full_match(source_ts, '""" + _ISO_SQL + r"""') THEN try_cast(source_ts AS TIMESTAMPTZ) END)
           AT TIME ZONE 'UTC',
         (CASE WHEN regexp_full_match(ingested_at, '""" + _ISO_SQL + r"""') THEN try_cast(ingested_at AS TIMESTAMPTZ) END)
           AT TIME ZONE 'UTC'
  FROM customer_feed
  UNION ALL
  SELECT 'pos_receipts', transaction_ts AT TIME ZONE 'UTC', ingested_at AT TIME ZONE 'UTC' FROM pos_receipts),
b AS (SELECT feed, CAST(arr AS DATE) AS arrival_day, (epoch_us(arr) - epoch_us(ev)) / 3600000000.0 AS lag
      FROM a WHERE ev IS NOT NULL AND arr IS NOT NULL)
SELECT feed, arrival_day, count(*) AS rows, count(*) FILTER (WHERE lag > 1) AS late_1h,
       count(*) FILTER (WHERE lag > 24) AS late_1d, count(*) FILTER (WHERE lag > 72) AS late_3d,
       max(lag) AS max_lag_hours
FROM b GROUP BY feed, arrival_day
"""


_BATCHES_SQL = r"""
WITH drops AS (SELECT DISTINCT drop_file FROM order_lines),
h AS (SELECT drop_file, count(*) AS n FROM (
        SELECT DISTINCT drop_file, order_id, created_at, processed_at, currency, customer_id, is_b2b FROM order_lines
        WHERE order_id IS NOT NULL AND created_at IS NOT NULL AND processed_at IS NOT NULL
          AND currency IS NOT NULL AND customer_id IS NOT NULL AND is_b2b IS NOT NULL) GROUP BY drop_file),
web AS (SELECT 'webshop_orders' AS feed, CAST(regexp_extract(d.drop_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) || ' ' || regexp_extract(d.drop_file, 'hr=(\d{2})', 1) || ':00:00' AS TIMESTAMP) AS start,
               coalesce(h.n, 0) AS rows, false AS rejected
        FROM drops d LEFT JOIN h ON h.drop_file = d.drop_file),
c AS (SELECT drop_file, count(*) AS n, count(*) FILTER (WHERE """ + clean_text_sql("id") + r""" IS NULL) AS bad
      FROM customer_feed GROUP BY drop_file),
cust AS (SELECT 'webshop_customers' AS feed, CAST(regexp_extract(drop_file, 'dt=(\d{4}-\d{2}-\d{2})', 1) || ' ' || regexp_extract(drop_file, 'hr=(\d{2})', 1) || ':00:00' AS TIMESTAMP) AS start,
                CASE WHEN bad > 0 THEN 0 ELSE n END AS rows, bad > 0 AS rejected FROM c),
o AS (SELECT * FROM (""" + _OUTCOMES_SQL + r""") WHERE endpoint = 'orders'),
l AS (SELECT response_id, count(*) AS n FROM (
        SELECT DISTINCT response_id, order_id, customer_id, created_at, processed_at, currency, total_price, is_b2b
        FROM (""" + _ELEMENTS_SQL + r""")) GROUP BY response_id),
mkt AS (SELECT 'marketplace_orders' AS feed, o.requested_at AS start, coalesce(l.n, 0) AS rows,
               o.outcome <> 'ok' AS rejected FROM o LEFT JOIN l ON l.response_id = o.response_id)
SELECT * FROM web UNION ALL SELECT * FROM cust UNION ALL SELECT * FROM mkt
"""

INGESTION_HEALTH_SQL = r"""
WITH b AS (""" + _BATCHES_SQL + r""")
SELECT feed, CAST(start AS DATE) AS day, count(*) AS batches, count(*) FILTER (WHERE rows > 0) AS loaded,
       count(*) FILTER (WHERE rejected) AS rejected, CAST(sum(rows) AS BIGINT) AS rows_loaded
FROM b GROUP BY ALL
"""

MISSED_LOAD_HOURS_SQL = r"""
WITH b AS (""" + _BATCHES_SQL + r"""),
h AS (SELECT feed, date_trunc('hour', start) AS hour, bool_or(rows > 0) AS loaded, count(*) AS batches FROM b GROUP BY ALL),
s AS (SELECT feed, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h GROUP BY feed),
m AS (SELECT s.feed, s.hour, coalesce(h.batches, 0) AS batches FROM s LEFT JOIN h ON h.feed = s.feed AND h.hour = s.hour
      WHERE NOT coalesce(h.loaded, false)),
g AS (SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY feed ORDER BY hour) AS island FROM m)
SELECT feed, min(hour) AS gap_start, max(hour) + INTERVAL 1 HOUR AS gap_end, count(*) AS hours, CAST(sum(batches) AS BIGINT) AS empty_batches
FROM g GROUP BY feed, island
"""

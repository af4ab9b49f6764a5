"""Hourly loads run incrementally: each newly landed drop goes through its batch
job exactly once, across stops and restarts.

Drops are landed as files (one drop never spans two files), read with a file
stream source, and every micro-batch is handed to ``foreachBatch``.  Progress
lives in the stream checkpoint; the sinks are idempotent per micro-batch
(replace-by-``load_id`` partitions, or one partition of partial results per
micro-batch), so a micro-batch replayed after a failure changes nothing.  No watermark is used:
late lines are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.money import TOTAL
from ..operators.history import change_versions
from ..session import prepare, work_path
from ..sinks.tables import ensure_table, path_exists, read_table_at
from ..sources.tables import read_table


def land_drop_files(df: DataFrame, landing: str) -> StructType:
    """Write the drops that ``landing`` does not hold yet as drop files, each drop whole in one file.

    Rows are hash-partitioned by drop path, so a micro-batch never sees part of
    a drop, and landing the same drops again adds nothing.  There are as many
    files as shuffle partitions, which a cluster sizes by its volume.  Returns
    the schema the stream reads back.
    """
    files = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    new = df
    if path_exists(df.sparkSession, landing):
        landed = df.sparkSession.read.schema(df.schema).parquet(landing).select("drop_file").distinct().checkpoint()
        new = df.join(landed, "drop_file", "left_anti").select(*df.columns)
    new.repartition(files, "drop_file").sortWithinPartitions("drop_modified_at").write.mode("append").parquet(landing)
    return df.schema


def run_stream(spark: SparkSession, landing: str, schema: StructType, checkpoint: str,
               handle: Callable[[DataFrame, int], None], files_per_batch: int = 8) -> None:
    """Process every drop file landed so far, ``files_per_batch`` files per micro-batch.

    Runs until the landed files are all processed, then stops; starting it
    again with the same ``checkpoint`` resumes after the last committed batch.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# ------------------------------------------------------------ order drops


def stream_order_drops(spark: SparkSession, lines: DataFrame, target: str, work: str,
                       files_per_batch: int = 8) -> DataFrame:
    """Land order-line drops and load them incrementally into the raw order table."""
    from ..plans.webshop_orders import load_webshop_orders
    landing = f"{work}/landing"
    schema = land_drop_files(lines, landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        data = batch
        if not data.isEmpty():
            load_webshop_orders(batch.sparkSession, data, target)

    run_stream(spark, landing, schema, f"{work}/checkpoint", handle, files_per_batch)
    from ..plans.webshop_orders import RAW_ORDER, raw_order_schema
    return read_table_at(spark, target, raw_order_schema()).select(*RAW_ORDER.columns)


def stream_webshop_orders(spark: SparkSession, root: str, files_per_batch: int = 8, work: str | None = None) -> DataFrame:
    """The web-shop order load run incrementally over landed drops.  A run on an earlier ``work`` folder goes on from it."""
    prepare(spark)
    work = work or work_path(spark, "stream_orders")
    return stream_order_drops(spark, read_table(spark, root, "order_lines"), f"{work}/raw_shopify_order", work,
                              files_per_batch)


# ---------------------------------------------------------- customer drops


def stream_customer_drops(spark: SparkSession, feed: DataFrame, target: str, work: str,
                          files_per_batch: int = 8) -> DataFrame:
    """Land customer drops and load them incrementally into the raw customer table."""
    from ..plans.webshop_customers import RAW_CUSTOMER, load_webshop_customers, raw_customer_schema
    landing = f"{work}/landing"
    schema = land_drop_files(feed, landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        data = batch
        if not data.isEmpty():
            load_webshop_customers(batch.sparkSession, data, target, allow_all_rejected=True)

    run_stream(spark, landing, schema, f"{work}/checkpoint", handle, files_per_batch)
    if not path_exists(spark, target):
        return spark.createDataFrame([], RAW_CUSTOMER.nullable_schema())
    return read_table_at(spark, target, raw_customer_schema()).select(*RAW_CUSTOMER.columns)


def stream_webshop_customers(spark: SparkSession, root: str, files_per_batch: int = 8, work: str | None = None) -> DataFrame:
    """The web-shop customer load run incrementally over landed drops.  A run on an earlier ``work`` folder goes on from it."""
    prepare(spark)
    work = work or work_path(spark, "stream_customers")
    return stream_customer_drops(spark, read_table(spark, root, "customer_feed"), f"{work}/raw_shopify_customer",
                                 work, files_per_batch)


# -------------------------------------------------------- partial results


def partial_results(spark: SparkSession, drops: DataFrame, work: str, files_per_batch: int,
                    summarize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Land ``drops`` and summarize each micro-batch into a partition of its own.

    A batch writes only what it adds, however much was processed before it, and
    a replayed batch replaces its own partition.  Returns the partial results of
    all batches, for the caller to combine.
    """
    landing, target = f"{work}/landing", f"{work}/partial"
    schema = land_drop_files(drops, landing)
    shape = summarize(drops).withColumn("batch", F.lit(0).cast("bigint")).schema
    ensure_table(spark, target, shape, ["batch"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        (summarize(batch).withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(target))

    run_stream(spark, landing, schema, f"{work}/checkpoint", handle, files_per_batch)
    return read_table_at(spark, target, shape).drop("batch")


def _newest_customers(rows: DataFrame) -> DataFrame:
    """The greatest row per id in the current-row order, and the versions seen."""
    return rows.groupBy("id").agg(F.max_by("row", "ord").alias("row"), F.max("ord").alias("ord"),
                                  F.sum("versions").alias("versions"))


def summarize_customers(batch: DataFrame) -> DataFrame:
    """The current row per customer id within a batch of drops."""
    from ..plans.webshop_customers import cleaned_feed
    return _newest_customers(cleaned_feed(batch).where(F.col("id").isNotNull()).select(
        "id", F.struct("ingested_at", "source_ts", "drop_modified_at", "email", "addresses_json").alias("ord"),
        F.struct("email", "verified_email", "addresses_json", "source_ts", "ingested_at").alias("row"),
        F.lit(1).cast("bigint").alias("versions")))


def stream_current_customers(spark: SparkSession, feed: DataFrame, work: str, files_per_batch: int = 8) -> DataFrame:
    """Maintain the current row per customer id as customer drops stream in."""
    return _newest_customers(partial_results(spark, feed, work, files_per_batch, summarize_customers)).select(
        "id", "row.email", "row.verified_email", "row.addresses_json", "row.source_ts", "row.ingested_at", "versions")


def stream_latest_customers(spark: SparkSession, root: str, files_per_batch: int = 8, work: str | None = None) -> DataFrame:
    """The current row per customer id, maintained as customer drops stream in.  A run on an earlier ``work`` folder goes on from it."""
    prepare(spark)
    return stream_current_customers(spark, read_table(spark, root, "customer_feed"),
                                    work or work_path(spark, "stream_latest_customers"), files_per_batch)


def summarize_hours(batch: DataFrame) -> DataFrame:
    """Lines and revenue per hour and order within a batch of drops.

    Lines count once per (line id, drop); a drop is whole within one batch,
    so the de-duplication needs no state across batches.
    """
    return batch.dropDuplicates(["order_item_id", "drop_file"]).groupBy(F.date_trunc("hour", "created_at").alias("hour"), "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_price").cast(TOTAL).alias("revenue"))


def stream_hourly_counts(spark: SparkSession, lines: DataFrame, work: str, files_per_batch: int = 8) -> DataFrame:
    """Running per-hour order counts and revenue by event time as drops stream in."""
    orders = partial_results(spark, lines, work, files_per_batch, summarize_hours).groupBy("hour", "order_id").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    return orders.groupBy("hour").agg(F.sum("lines").alias("lines"), F.count("order_id").alias("orders"),
                                      F.sum("revenue").cast(TOTAL).alias("revenue"))


def stream_hourly_order_counts(spark: SparkSession, root: str, files_per_batch: int = 8, work: str | None = None) -> DataFrame:
    """Per-hour web-shop order counts and revenue, kept up to date as drops stream in.  A run on an earlier ``work`` folder goes on from it."""
    prepare(spark)
    return stream_hourly_counts(spark, read_table(spark, root, "order_lines"),
                                work or work_path(spark, "stream_hourly_orders"), files_per_batch)


# -------------------------------------------------------- stored history


def newest_per_moment(rows: DataFrame) -> DataFrame:
    """The row that counts per customer id and source time: the last ingested one, and of those the greatest."""
    return rows.groupBy("id", "source_ts").agg(F.max("row").alias("row"))


def customer_moments(feed: DataFrame) -> DataFrame:
    """What the feed says of each customer at each source time."""
    from ..plans.webshop_customers import cleaned_feed
    rows = cleaned_feed(feed).where("id is not null and source_ts is not null")
    return newest_per_moment(rows.select("id", "source_ts", F.struct(
        "ingested_at", "drop_modified_at", "email", "addresses_json", "verified_email").alias("row")))


def customer_versions(moments: DataFrame) -> DataFrame:
    """One row per version of a customer: consecutive moments with equal email, verified flag and address."""
    fields = ("email", "verified_email", "addresses_json")
    versions = change_versions(moments, key=["id"], order=[F.col("source_ts")], value=F.struct(*(F.col(f"row.{f}") for f in fields)))
    return versions.select("id", "valid_from", F.col("next_from").alias("valid_to"), F.col("next_from").isNull().alias("is_current"), "value.*")


def stream_customer_versions(spark: SparkSession, feed: DataFrame, work: str, files_per_batch: int = 8) -> DataFrame:
    """Maintain the history of every customer as drops stream in, in any order.

    A late row can split a version, join two or move a boundary, so the moments
    behind the versions are stored as well.  A micro-batch adds its moments and
    writes the history of the customers it names anew, both to partitions of
    its own; nothing stored earlier is rewritten, and a replayed batch replaces
    its own partitions.  A customer's history is the one that the last batch
    naming that customer wrote.
    """
    landing, moments_path, history_path = (f"{work}/{part}" for part in ("landing", "moments", "history"))
    schema = land_drop_files(feed, landing)
    number = F.lit(0).cast("bigint").alias("batch")
    moments_shape = customer_moments(feed).select("*", number).schema
    history_shape = StructType.fromDDL("id string, valid_from timestamp, valid_to timestamp, is_current boolean, email string, "
                                       "verified_email boolean, addresses_json string, batch bigint")
    ensure_table(spark, moments_path, moments_shape, ["batch"])
    ensure_table(spark, history_path, history_shape, ["batch"])

    def write(rows: DataFrame, path: str, batch_id: int) -> None:
        (rows.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(customer_moments(batch), moments_path, batch_id)
        moments = read_table_at(batch.sparkSession, moments_path, moments_shape)
        named = moments.where(F.col("batch") == batch_id).select("id").distinct()
        write(customer_versions(newest_per_moment(moments.join(named, "id", "left_semi"))), history_path, batch_id)

    run_stream(spark, landing, schema, f"{work}/checkpoint", handle, files_per_batch)
    history = read_table_at(spark, history_path, history_shape)
    last = history.groupBy("id").agg(F.max("batch").alias("batch"))
    return history.join(last, ["id", "batch"], "left_semi").drop("batch")


def stream_customer_history(spark: SparkSession, root: str, files_per_batch: int = 8, work: str | None = None) -> DataFrame:
    """Type-2 history of customers' email, verified flag and address, kept up to date as drops stream in.

    A run on an earlier ``work`` folder goes on from it.
    """
    prepare(spark)
    return stream_customer_versions(spark, read_table(spark, root, "customer_feed"),
                                    work or work_path(spark, "stream_customer_history"), files_per_batch)


# ------------------------------------------------------- reference SQL (DuckDB)

HOURLY_ORDER_COUNTS_SQL = r"""
WITH l AS (SELECT DISTINCT ON (order_item_id, drop_file) * FROM order_lines)
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour, count(*) AS lines,
       count(DISTINCT order_id) AS orders, CAST(sum(total_price) AS DECIMAL(28,2)) AS revenue
FROM l GROUP BY 1
"""

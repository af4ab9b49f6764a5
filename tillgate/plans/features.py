"""Features of buyers for models of repeat purchases, and such a model."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import TOTAL
from ..operators.lookups import to_eur, with_eur_rate
from ..session import prepare, work_path
from ..sources.tables import read_table
from .channels import HARMONIZED_ORDERS_SQL, _RATES_SQL, harmonized_orders, not_cancelled, with_buyer

#: First moment that features know nothing of, and the days after it in which an order counts as coming back.
CUTOFF, RETURN_DAYS = "2026-04-01 00:00:00", 30
#: Channels in text order, in which the first of equally busy ones is the main one.
CHANNELS = ("marketplace", "store", "webshop", "wholesale")


def features_at(orders: DataFrame, rates: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """One row per buyer with an order before ``cutoff`` (a UTC time).

    Every column but ``bought_again`` is worked out from orders before the
    cut-off alone, so that a model cannot learn from what it is to predict.
    Orders are first summed per buyer, channel and day, so that the busiest
    buyer is a few rows by the time buyers are grouped.
    """
    cut = F.to_timestamp(F.lit(cutoff))
    early = F.col("order_ts") < cut
    back = (F.col("order_ts") >= cut) & (F.col("order_ts") < cut + F.expr(f"INTERVAL {RETURN_DAYS} DAYS"))
    known = with_eur_rate(orders.where(early | back).withColumn("day", F.to_date("order_ts")), rates, F.col("currency"), F.col("day"))
    days = known.groupBy("buyer_id", "source_system", F.when(early, F.col("day")).alias("day")).agg(
        F.count_if(early).alias("n"), F.sum(F.when(early, to_eur(F.col("amount"), F.col("rate")))).alias("eur"),
        F.min(F.when(early, F.col("order_ts"))).alias("first"), F.max(F.when(early, F.col("order_ts"))).alias("last"),
        F.bool_or(back).alias("back"))
    busiest = F.array_max(F.array(*(F.struct(F.sum(F.when(F.col("source_system") == c, F.col("n")).otherwise(0)), F.lit(-i), F.lit(c).alias("channel"))
                                    for i, c in enumerate(CHANNELS))))
    since = lambda c: F.floor((F.unix_micros(cut) - F.unix_micros(c)) / 86_400_000_000).cast("int")
    return days.groupBy("buyer_id").agg(
        F.sum("n").alias("orders"), F.count_distinct("day").alias("active_days"),
        F.count_distinct(F.when(F.col("n") > 0, F.col("source_system"))).alias("channels"), busiest["channel"].alias("main_channel"),
        F.coalesce(F.sum("eur"), F.lit(0)).cast(TOTAL).alias("revenue_eur"), since(F.min("first")).alias("days_since_first"),
        since(F.max("last")).alias("days_since_last"), F.bool_or("back").alias("bought_again")).where("orders > 0")


def buyer_features(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Behaviour of every buyer over all channels before the cut-off, and whether the buyer ordered again within 30 days after it."""
    prepare(spark)
    return features_at(not_cancelled(with_buyer(harmonized_orders(spark, root))), read_table(spark, root, "fx_rates"), cutoff)


def _inputs(features: DataFrame) -> DataFrame:
    """Numbers of similar size for the model: counts by their logarithm, times by their share of a month."""
    logs = {f"x_{c}": F.log1p(F.col(c).cast("double")) for c in ("orders", "active_days", "channels")}
    logs["x_revenue"] = F.log1p(F.greatest(F.col("revenue_eur").cast("double"), F.lit(0.0)))
    times = {f"x_{c}": F.col(c) / 30 for c in ("days_since_first", "days_since_last")}
    names = [*logs, *times]
    return VectorAssembler(inputCols=names, outputCol="inputs").transform(features.withColumns(logs | times)).drop(*names)


def held_out(buyer: str = "buyer_id") -> F.Column:
    """Buyers whose outcomes no model learns from: three of sixteen, by a digest of their ids."""
    return F.substring(F.sha2(buyer, 256), 1, 1).isin("0", "1", "2")


def score_repeat_buyers(spark: SparkSession, root: str, target: str | None = None, cutoff: str = CUTOFF) -> DataFrame:
    """The likelihood of every buyer to order again, by a logistic regression stored under ``target``.

    If all buyers it learns from have one outcome, that is the score of all;
    without any buyer to learn from it is 0.
    """
    features = buyer_features(spark, root, cutoff).withColumn("held_out", held_out()).checkpoint()
    taught = features.where("not held_out")
    outcomes = {r.bought_again for r in taught.select("bought_again").distinct().collect()}
    rows = features.select("buyer_id", "held_out", "bought_again")
    if len(outcomes) < 2:
        return rows.withColumn("score", F.lit(float(outcomes == {True})))
    path = target or work_path(spark, "repeat-buyer-model")
    model = LogisticRegression(featuresCol="inputs", labelCol="label", regParam=1e-4).fit(
        _inputs(taught).withColumn("label", F.col("bought_again").cast("double")))
    model.write().overwrite().save(path)
    scored = LogisticRegressionModel.load(path).transform(_inputs(features))
    # Sums of a fit may differ in their last digits from run to run, which six decimals do not show.
    return scored.select("buyer_id", "held_out", "bought_again", F.round(vector_to_array("probability")[1], 6).alias("score"))


# ------------------------------------------------------- reference SQL (DuckDB)

BUYER_FEATURES_SQL = r"""
WITH h AS (""" + HARMONIZED_ORDERS_SQL + r"""),
r AS (""" + _RATES_SQL + r"""),
o AS (SELECT *, CAST(order_ts AS DATE) AS day FROM h WHERE standard_status IS DISTINCT FROM 'Cancelled'
        AND buyer_id IS NOT NULL AND regexp_replace(buyer_id, '^\s+|\s+$', '', 'g') <> ''),
j AS (SELECT o.*, CASE WHEN currency = 'EUR' THEN CAST(1 AS DECIMAL(18,6)) ELSE (
        SELECT r.rate FROM r WHERE r.f = o.currency AND r.t = 'EUR' AND r.valid_from <= o.day AND (r.valid_to IS NULL OR o.day <= r.valid_to)
        ORDER BY r.ingested_at DESC, r.rate DESC LIMIT 1) END AS rate FROM o),
b AS (SELECT * FROM j WHERE order_ts < TIMESTAMP '2026-04-01'),
m AS (SELECT buyer_id, source_system, row_number() OVER (PARTITION BY buyer_id ORDER BY count(*) DESC, source_system) AS rn
      FROM b GROUP BY buyer_id, source_system),
a AS (SELECT DISTINCT buyer_id FROM j WHERE order_ts >= TIMESTAMP '2026-04-01' AND order_ts < TIMESTAMP '2026-05-01')
SELECT b.buyer_id, count(*) AS orders, count(DISTINCT day) AS active_days, count(DISTINCT b.source_system) AS channels,
       any_value(m.source_system) AS main_channel,
       CAST(coalesce(sum(round(CAST(amount AS DECIMAL(18,2)) * rate, 2)), 0) AS DECIMAL(28,2)) AS revenue_eur,
       CAST(floor(epoch(TIMESTAMP '2026-04-01' - min(order_ts)) / 86400) AS INTEGER) AS days_since_first,
       CAST(floor(epoch(TIMESTAMP '2026-04-01' - max(order_ts)) / 86400) AS INTEGER) AS days_since_last,
       bool_or(a.buyer_id IS NOT NULL) AS bought_again
FROM b JOIN m ON m.buyer_id = b.buyer_id AND m.rn = 1 LEFT JOIN a ON a.buyer_id = b.buyer_id GROUP BY b.buyer_id
"""

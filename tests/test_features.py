"""Features of buyers know nothing of what comes after the cut-off."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillgate.plans import channels, features
from tillgate.sources.tables import read_table


def test_later_orders_only_move_the_outcome(spark, small_root):
    rates = read_table(spark, small_root, "fx_rates")
    orders = channels.with_buyer(channels.harmonize_orders(spark, small_root)).checkpoint()
    late = F.col("order_ts") >= F.lit(features.CUTOFF).cast("timestamp")
    changed = orders.withColumns({"amount": F.when(late, F.col("amount") * 7).otherwise(F.col("amount")), "source_system": F.when(late, "store").otherwise(F.col("source_system"))})
    known = lambda df: {r.buyer_id: tuple(r)[1:-1] for r in features.features_at(df, rates).collect()}
    assert known(orders) == known(changed) == known(orders.where(~late)) != {}
    assert not any(r.bought_again for r in features.features_at(orders.where(~late), rates).collect())


def test_scores(spark, mid_root, scratch):
    scored = features.score_repeat_buyers(spark, mid_root, f"{scratch}/model").toPandas()
    assert scored.score.between(0, 1).all() and 0 < scored.held_out.mean() < 0.4
    again = features.score_repeat_buyers(spark, mid_root, f"{scratch}/model").toPandas()
    assert scored.sort_values("buyer_id").score.tolist() == again.sort_values("buyer_id").score.tolist()
    test = scored[scored.held_out]
    assert test[test.bought_again].score.mean() > test[~test.bought_again].score.mean()
    # Without orders after the cut-off nobody comes back.
    assert set(features.score_repeat_buyers(spark, mid_root, cutoff="2026-12-01 00:00:00").toPandas().score) == {0.0}

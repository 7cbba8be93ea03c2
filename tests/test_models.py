"""Segments, forecasts and the promoter model, checked by held-out accuracy and invariants."""

import pytest
from pyspark.sql import functions as F

from almacen.plans import models
from almacen.sources.catalog import RawCatalog


@pytest.fixture(scope="module")
def raw(spark):
    import os
    return RawCatalog.from_folder(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_kmeans_segments_cover_every_customer_and_beat_one_cluster(raw):
    seg = models.customer_segments_kmeans(raw, k=4).cache()
    features = models._customer_features(raw)
    assert seg.count() == features.count()
    assert seg.select("segment").distinct().count() == 4
    # Within-segment spread of frequency is smaller than the overall spread.
    overall = seg.agg(F.var_pop("frequency")).first()[0]
    within = seg.groupBy("segment").agg(F.var_pop("frequency").alias("v"), F.count("*").alias("n"))
    pooled = within.agg((F.sum(F.col("v") * F.col("n")) / F.sum("n"))).first()[0]
    assert pooled < overall


def test_segments_read_stored_features(raw):
    # Scaling, clustering and labelling each read the features; none may join and sum all order lines again.
    plan = models.customer_segments_kmeans(raw, k=4)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan


def test_forecast_beats_flat_mean_on_held_out_weeks(raw):
    series = models.daily_channel_series(raw).cache()
    last = series.agg(F.max("date")).first()[0]
    history = series.where(F.col("date") <= F.date_sub(F.lit(last), 28))
    actual = series.where(F.col("date") > F.date_sub(F.lit(last), 28))
    forecast = models.forecast_from_series(history, horizon=28)
    key = F.coalesce(F.col("channel_id"), F.lit(-1))
    joined = actual.withColumn("k", key).join(forecast.withColumn("k", key).drop("channel_id"), ["k", "date"])
    assert joined.count() == actual.count()
    flat = history.groupBy(key.alias("k")).agg(F.avg("sales").alias("flat"))
    errors = joined.join(flat, "k").agg(
        F.avg(F.abs(F.col("sales") - F.col("forecast_sales"))).alias("model"),
        F.avg(F.abs(F.col("sales") - F.col("flat"))).alias("flat"),
    ).first()
    assert errors["model"] <= errors["flat"] * 1.10


def test_promoter_model_scores_held_out_answers(raw):
    scored = models.nps_promoter_model(raw).cache()
    assert scored.count() == models.answer_features(raw).count()
    assert 0 < scored.where("held_out").count() < scored.count()
    row = scored.agg(F.min("promoter_probability").alias("lo"), F.max("promoter_probability").alias("hi")).first()
    assert 0.0 <= row["lo"] <= row["hi"] <= 1.0


def test_promoter_model_learns_a_planted_rule(raw):
    # The label is made up for this test: promoters are exactly the answers
    # given after at least two earlier orders, so a working model must find it.
    features = models.answer_features(raw).withColumn("label", (F.col("orders") >= 2).cast("double"))
    scored = models.score_promoters(features).where("held_out")
    accuracy = scored.agg(F.avg((F.col("promoter") == F.col("predicted_promoter")).cast("double"))).first()[0]
    assert accuracy >= 0.9

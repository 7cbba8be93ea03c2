"""Learned and forecast figures: customer segments, a promoter model, sales forecasts.

Features are built with DataFrame operations and models are trained with
Spark MLlib, so both scale with the cluster.  Point-in-time features (what
was known before a survey answer) come from one time-ordered event stream
per customer with running sums (:func:`running_in_group`, which also splits
a customer with very many events), never from pairing answers with orders.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almacen.functions.timestamps import day_of_week, timestamp_of
from almacen.operators.asof import running_in_group
from almacen.plans.orders import valid_lines
from almacen.session import stored
from almacen.sources.catalog import RawCatalog


def _customer_features(raw: RawCatalog) -> DataFrame:
    lines = valid_lines(raw["sales_order"], raw["sales_order_item"]).where(
        F.col("order_at").isNotNull() & F.col("customer_id").isNotNull()
    )
    online = raw["sales_channel"].where(F.col("code") == "ONLINE").select("channel_id").distinct()
    # Read twice: for the latest day and for the features.
    per_order = stored(lines.groupBy("order_id", "customer_id", "channel_id").agg(
        F.sum("line_total").alias("s"), F.max("order_day").alias("day")
    ).join(online.withColumn("online", F.lit(1)), "channel_id", "left"), "order-sales")
    latest = per_order.agg(F.max("day").alias("last")).first()["last"]
    as_of = F.date_add(F.lit(latest), 1) if latest is not None else F.current_date()
    return per_order.groupBy("customer_id").agg(
        F.datediff(as_of, F.max("day")).cast("double").alias("recency_days"),
        F.count(F.lit(1)).cast("double").alias("frequency"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("double").alias("spend"),
        (F.sum(F.coalesce(F.col("online"), F.lit(0))) / F.count(F.lit(1))).cast("double").alias("online_share"),
    )


def customer_segments_kmeans(raw: RawCatalog, k: int = 5, seed: int = 7) -> DataFrame:
    """Customers clustered by recency, frequency, spend (log) and share of online orders.

    Features are standardised so that no single scale dominates the
    distance; clusters come from MLlib's k-means (k-means|| start).  The
    features are computed once and stored, since scaling, clustering and the
    final labelling each read them.
    """
    features = stored(
        _customer_features(raw).withColumn("log_spend", F.log1p(F.greatest(F.col("spend"), F.lit(0.0)))), "customer-features"
    )
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["recency_days", "frequency", "log_spend", "online_share"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ]).fit(features)
    return model.transform(features).select(
        "customer_id", F.col("segment").cast("int"), "recency_days", "frequency", "spend", "online_share"
    )


def daily_channel_series(raw: RawCatalog, currency: str = "ARS") -> DataFrame:
    """Valid sales per channel and day, zero-filled from each channel's first to the last order day."""
    lines = valid_lines(raw["sales_order"], raw["sales_order_item"], currency).where(F.col("order_at").isNotNull())
    daily = lines.groupBy("channel_id", F.col("order_day").alias("date")).agg(
        F.sum("line_total").cast("double").alias("sales")
    )
    last = daily.agg(F.max("date").alias("last")).first()["last"]
    spans = daily.groupBy("channel_id").agg(F.min("date").alias("first"))
    days = spans.select("channel_id", F.explode(F.sequence("first", F.lit(last))).alias("date"))
    return days.join(daily, ["channel_id", "date"], "left").select(
        "channel_id", "date", F.coalesce("sales", F.lit(0.0)).alias("sales")
    )


def forecast_from_series(series: DataFrame, horizon: int = 28, half_life_weeks: float = 4.0) -> DataFrame:
    """Seasonal forecast: each future day gets the weighted mean of the same weekday over the whole history.

    A day's weight halves every ``half_life_weeks``, so recent weeks count
    most.  The series is one row per channel and day, so every step here
    works on a table whose size is channels times days.
    """
    last = F.max("date").over(Window.partitionBy("channel_id"))
    weighted = series.withColumn("w", F.pow(F.lit(0.5), F.datediff(last, "date") / (7 * half_life_weeks)))
    mean = F.sum(F.col("w") * F.col("sales")) / F.sum("w")
    square = F.sum(F.col("w") * F.col("sales") ** 2) / F.sum("w")
    profile = weighted.groupBy(F.col("channel_id").alias("p_channel"), day_of_week(F.col("date")).alias("p_dow")).agg(
        mean.alias("forecast_sales"), F.sqrt(F.greatest(F.lit(0.0), square - mean * mean)).alias("sd")
    )
    ends = series.groupBy("channel_id").agg(F.max("date").alias("last"))
    future = ends.select(
        "channel_id", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("date")
    ).withColumn("dow", day_of_week(F.col("date")))
    same = F.col("channel_id").eqNullSafe(F.col("p_channel")) & (F.col("dow") == F.col("p_dow"))
    spread = F.coalesce(F.col("sd"), F.lit(0.0)) * F.lit(1.64)
    point = F.coalesce("forecast_sales", F.lit(0.0))
    return future.join(profile, same, "left").select(
        "channel_id",
        "date",
        point.alias("forecast_sales"),
        F.greatest(F.lit(0.0), point - spread).alias("lower_90"),
        (point + spread).alias("upper_90"),
    )


def daily_sales_forecast(raw: RawCatalog, horizon: int = 28, currency: str = "ARS") -> DataFrame:
    """Next ``horizon`` days of valid sales per channel, with a 90% band."""
    return forecast_from_series(daily_channel_series(raw, currency), horizon)


def answer_features(raw: RawCatalog) -> DataFrame:
    """Per survey answer: what the customer's orders, refunds and deliveries looked like before it."""
    nps = raw["nps_response"]
    types = {f.name: f.dataType for f in nps.schema.fields}
    answers = (
        nps.distinct()
        .withColumn("t", timestamp_of(F.col("responded_at"), types.get("responded_at")))
        .where(F.col("score").between(0, 10) & F.col("customer_id").isNotNull() & F.col("t").isNotNull())
    )
    headers = raw["sales_order"].select("order_id", "customer_id").where(
        F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
    ).distinct()
    lines = valid_lines(raw["sales_order"], raw["sales_order_item"]).where(
        F.col("order_at").isNotNull() & F.col("customer_id").isNotNull()
    )
    orders = lines.groupBy("order_id", "customer_id").agg(
        F.min("order_at").alias("t"), F.sum("line_total").cast("double").alias("spend")
    )
    refunds = raw["payment"].distinct().where(F.upper(F.trim("status")) == "REFUNDED").join(headers, "order_id")
    deliveries = raw["shipment"].distinct().where(F.col("delivered_at").isNotNull()).join(headers, "order_id")
    transit = F.datediff(F.to_date("delivered_at"), F.to_date("shipped_at")).cast("double")

    def event(df: DataFrame, t: F.Column, **values: F.Column) -> DataFrame:
        names = ("orders", "spend", "refunds", "deliveries", "transit_days", "late")
        cols = [values.get(n, F.lit(0.0)).cast("double").alias(n) for n in names]
        return df.select("customer_id", t.alias("t"), F.lit(0).alias("kind"),
                         F.lit(None).cast("bigint").alias("nps_id"), F.lit(None).cast("int").alias("score"), *cols)

    events = (
        event(orders, F.col("t"), orders=F.lit(1.0), spend=F.coalesce("spend", F.lit(0.0)))
        .unionByName(event(refunds, F.col("paid_at"), refunds=F.lit(1.0)))
        .unionByName(event(deliveries, F.col("delivered_at"), deliveries=F.lit(1.0),
                           transit_days=F.coalesce(transit, F.lit(0.0)),
                           late=F.when(transit > 7, 1.0).otherwise(0.0)))
        .where(F.col("t").isNotNull())
        .unionByName(answers.select(
            "customer_id", "t", F.lit(1).alias("kind"), "nps_id", "score",
            *[F.lit(0.0).alias(n) for n in ("orders", "spend", "refunds", "deliveries", "transit_days", "late")]
        ))
    )
    names = ("orders", "spend", "refunds", "deliveries", "transit_days", "late")
    ordered = running_in_group(events, "customer_id", [F.col("t").asc(), F.col("kind").asc()], sums=names)
    running = ordered.select("customer_id", "kind", "nps_id", "score", *[F.col(f"{n}_so_far").alias(n) for n in names])
    return running.where(F.col("kind") == 1).select(
        "nps_id", "customer_id",
        (F.col("score") >= 9).cast("double").alias("label"),
        "orders", F.log1p(F.greatest(F.col("spend"), F.lit(0.0))).alias("log_spend"), "refunds", "deliveries",
        F.when(F.col("deliveries") > 0, F.col("transit_days") / F.col("deliveries")).otherwise(0.0).alias("mean_transit"),
        F.when(F.col("deliveries") > 0, F.col("late") / F.col("deliveries")).otherwise(0.0).alias("late_share"),
    )


PROMOTER_FEATURES = ("orders", "log_spend", "refunds", "deliveries", "mean_transit", "late_share")


def score_promoters(features: DataFrame, holdout: float = 0.2, seed: int = 13) -> DataFrame:
    """Fit the promoter model on most answers and score every answer.

    ``features`` holds ``nps_id``, ``customer_id``, ``label`` and the
    :data:`PROMOTER_FEATURES`.  Answers are split by a hash of their id, so
    the split is the same under any partitioning; ``held_out`` marks the
    answers the model did not see, on which its accuracy is measured.
    """
    data = features.withColumn(
        "held_out", (F.abs(F.xxhash64("nps_id", F.lit(seed))) % 1000) < F.lit(int(holdout * 1000))
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(PROMOTER_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0),
    ])
    model = pipeline.fit(data.where(~F.col("held_out")))
    return model.transform(data).select(
        "nps_id", "customer_id", F.col("label").cast("boolean").alias("promoter"),
        vector_to_array("probability")[1].alias("promoter_probability"),
        F.col("prediction").cast("boolean").alias("predicted_promoter"),
        "held_out",
    )


def nps_promoter_model(raw: RawCatalog, holdout: float = 0.2, seed: int = 13) -> DataFrame:
    """Predict whether a surveyed customer is a promoter (9-10) from what happened before the answer.

    Every counted answer is returned with its label, the promoter
    probability and the prediction of a logistic model trained on the
    answers not marked ``held_out``.
    """
    return score_promoters(answer_features(raw), holdout, seed)

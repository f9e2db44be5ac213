"""Models and resampling over players: payer propensity from the first day of play,
30-day revenue forecasts, spend segments and a bootstrap interval for the ARPU lift.

Features are built with DataFrame aggregations and checkpointed once, since fitting
and scoring both read them; the models are Spark ML estimators, so training and
scoring run on the cluster like any other job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, functions as F, types as T, Window

from payscope.functions.expressions import money, utc_date
from payscope.operators.monetization import non_test_users, valued_purchases
from payscope.sources.sinks import materialize

CATEGORICAL = ["platform", "tier", "country"]
DAY = 86_400_000_000


def held_out(user_id: str = "user_id", folds: int = 5) -> F.Column:
    """The evaluation fold: user ids congruent to 0 modulo ``folds``."""
    return F.pmod(F.col(user_id), F.lit(folds)) == 0


def early_activity(event_params: DataFrame, people: DataFrame, hours: int, prefix: str = "") -> DataFrame:
    """Per user, activity before ``registration_time + hours``: rows, distinct events,
    distinct event names and distinct events of each event name (log-scaled)."""
    rows = (event_params.select("user_id", "event_time", "event_name", "event_id")
            .join(people.select("user_id", "registration_time"), "user_id")
            .where(F.col("event_time") < F.col("registration_time") + F.expr(f"INTERVAL {int(hours)} HOURS")))
    totals = rows.groupBy("user_id").agg(
        F.log1p(F.count(F.lit(1))).alias(f"{prefix}rows"),
        F.log1p(F.countDistinct("event_id")).alias(f"{prefix}events"),
        F.countDistinct("event_name").alias(f"{prefix}names"),
        (F.log1p((F.unix_micros(F.max("event_time")) - F.unix_micros(F.min("event_time"))) / F.lit(3.6e9)))
        .alias(f"{prefix}span_hours"))
    per_name = (rows.where(F.col("event_name").isNotNull())
                .groupBy("user_id").pivot("event_name").agg(F.log1p(F.countDistinct("event_id"))))
    per_name = per_name.select("user_id", *[F.col(f"`{c}`").alias(f"{prefix}n_{c}") for c in per_name.columns
                                            if c != "user_id"])
    return totals.join(per_name, "user_id", "left")


def _assemble(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> list:
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        encoded.append(f"{c}_vec")
    if categorical:
        stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=encoded,
                                    handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=list(numeric) + encoded, outputCol="features", handleInvalid="keep"))
    return stages


def payer_propensity(users: DataFrame, event_params: DataFrame, purchases: DataFrame,
                     registered_by: dt.datetime, horizon_days: int = 7, feature_hours: int = 24) -> DataFrame:
    """Score held-out players by their chance to pay within ``horizon_days`` of
    registering, learned on the other players from their first ``feature_hours``.

    Population: non-test players registered by ``registered_by``. Features use only
    the players' attributes and events before registration + ``feature_hours``.
    Returns ``user_id, label, score`` for the held-out fold.
    """
    people = (users.where((F.col("is_test_user") == F.lit(False))
                          & (F.col("registration_time") <= F.lit(registered_by)))
              .select("user_id", "registration_time", *CATEGORICAL,
                      F.pmod(F.floor(F.unix_micros("registration_time") / F.lit(3_600_000_000)), F.lit(24))
                      .alias("reg_hour"),
                      F.dayofweek(utc_date("registration_time")).alias("reg_weekday")))
    # Everyone registered by ``registered_by``, so later rows cannot matter: the scans
    # stop at the end of the last label window and the last feature window.
    purchases = purchases.where(F.col("event_time") < F.lit(registered_by + dt.timedelta(days=horizon_days)))
    event_params = event_params.where(F.col("event_time") < F.lit(registered_by + dt.timedelta(hours=feature_hours)))
    paid = (purchases.select("user_id", "event_time").join(people.select("user_id", "registration_time"), "user_id")
            .where((F.col("event_time") >= F.col("registration_time"))
                   & (F.col("event_time") < F.col("registration_time") + F.expr(f"INTERVAL {horizon_days} DAYS")))
            .select("user_id").distinct().withColumn("label", F.lit(1)))
    activity = early_activity(event_params, people, feature_hours)
    data = materialize(people.join(activity, "user_id", "left").join(paid, "user_id", "left")
                       .withColumn("label", F.coalesce("label", F.lit(0)))
                       .fillna(0, subset=[c for c in activity.columns if c != "user_id"])
                       .fillna("unknown", subset=CATEGORICAL))
    numeric = [c for c in activity.columns if c != "user_id"] + ["reg_hour", "reg_weekday"]
    stages = _assemble(data, numeric, CATEGORICAL)
    model = Pipeline(stages=stages + [
        StandardScaler(inputCol="features", outputCol="scaled"),
        LogisticRegression(featuresCol="scaled", labelCol="label", maxIter=100, regParam=0.01,
                           elasticNetParam=0.0)]).fit(data.where(~held_out()))
    scored = model.transform(data.where(held_out()))
    return scored.select("user_id", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("score"))


def _revenue_between(purchases: DataFrame, people: DataFrame, days: int, alias: str) -> DataFrame:
    return (valued_purchases(purchases).join(people.select("user_id", "registration_time"), "user_id")
            .where((F.col("event_time") >= F.col("registration_time"))
                   & (F.col("event_time") < F.col("registration_time") + F.expr(f"INTERVAL {days} DAYS")))
            .groupBy("user_id").agg(F.sum(money("usd_value")).cast("double").alias(alias),
                                    F.count(F.lit(1)).alias(f"{alias}_purchases")))


def ltv_forecast(users: DataFrame, event_params: DataFrame, purchases: DataFrame, observed_until: dt.datetime,
                 early_days: int = 3, horizon_days: int = 30) -> DataFrame:
    """Forecast each non-test player's ``horizon_days`` revenue from their first
    ``early_days`` of play and spending.

    Training uses players whose whole horizon is observed (registered at least
    ``horizon_days`` before ``observed_until``) outside the held-out fold. Returns
    ``user_id, revenue_early, forecast, actual, observed, held_out``; ``actual`` is
    NULL when the horizon is not fully observed.
    """
    people = non_test_users(users).select("user_id", "registration_time", *CATEGORICAL)
    early = _revenue_between(purchases, people, early_days, "revenue_early")
    later = _revenue_between(purchases, people, horizon_days, "revenue_horizon")
    activity = early_activity(event_params, people, 24 * early_days)
    feature_cols = [c for c in activity.columns if c != "user_id"] + ["revenue_early", "revenue_early_purchases"]
    observed = F.col("registration_time") + F.expr(f"INTERVAL {horizon_days} DAYS") <= F.lit(observed_until)
    data = materialize(people.join(activity, "user_id", "left").join(early, "user_id", "left")
                       .join(later, "user_id", "left")
                       .fillna(0, subset=feature_cols + ["revenue_horizon"])
                       .fillna("unknown", subset=CATEGORICAL)
                       .withColumn("observed", observed)
                       .withColumn("held_out", held_out()))
    # The model predicts revenue still to come after the early window; the forecast
    # adds it to what the player has already spent.
    data = data.withColumn("_later", F.greatest(F.col("revenue_horizon") - F.col("revenue_early"), F.lit(0.0)))
    stages = _assemble(data, feature_cols, ["platform", "tier"])
    gbt = GBTRegressor(featuresCol="features", labelCol="_later", maxDepth=3, maxIter=30, stepSize=0.1,
                       minInstancesPerNode=20, seed=7)
    model = Pipeline(stages=stages + [gbt]).fit(data.where(F.col("observed") & ~F.col("held_out")))
    scored = model.transform(data)
    forecast = F.col("revenue_early") + F.greatest(F.col("prediction"), F.lit(0.0))
    return scored.select("user_id", "revenue_early", forecast.alias("forecast"),
                         F.when(F.col("observed"), F.col("revenue_horizon")).alias("actual"),
                         "observed", "held_out")


def spend_segments(users: DataFrame, purchases: DataFrame, event_params: DataFrame, k: int = 4,
                   seed: int = 7) -> DataFrame:
    """Cluster paying non-test players on spend and activity (k-means on standardised
    log features). Segment 0 spends least on average, segment k-1 most."""
    people = non_test_users(users).select("user_id")
    spend = (valued_purchases(purchases).join(people, "user_id")
             .groupBy("user_id").agg(F.sum(money("usd_value")).cast("double").alias("revenue"),
                                     F.count(F.lit(1)).alias("purchases"),
                                     F.countDistinct("offer_id").alias("offers")))
    activity = (event_params.join(spend.select("user_id"), "user_id", "left_semi")
                .groupBy("user_id").agg(F.countDistinct(utc_date("event_time")).alias("active_days"),
                                        F.countDistinct("event_id").alias("events")))
    data = materialize(spend.join(activity, "user_id", "left").fillna(0, subset=["active_days", "events"])
                       .withColumn("avg_price", F.col("revenue") / F.col("purchases")))
    logs = ["revenue", "purchases", "offers", "active_days", "events", "avg_price"]
    feats = data.select("*", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"_l_{c}") for c in logs])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_l_{c}" for c in logs], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50)])
    clustered = pipeline.fit(feats).transform(feats)
    # At most k clusters: order them by mean revenue so labels mean the same each run.
    order = (clustered.groupBy("cluster").agg(F.avg("revenue").alias("_mean"))
             .withColumn("segment", F.row_number().over(Window.orderBy("_mean", "cluster")) - 1))
    return (clustered.join(order, "cluster")
            .select("user_id", F.col("segment").cast("int").alias("segment"), "revenue", "purchases", "offers",
                    "active_days", "events", "avg_price"))


@F.pandas_udf(T.LongType())
def _poisson(lam: pd.Series, seed: pd.Series) -> pd.Series:
    """Poisson draws with the given means, each from its own seed, so partitioning doesn't change them."""
    return pd.Series([np.random.default_rng(s & 0x7FFFFFFFFFFFFFFF).poisson(m) for s, m in zip(seed, lam, strict=True)], dtype="int64")


def bootstrap_difference(per_user: DataFrame, control: str, test: str, replicates: int = 1000,
                         confidence: float = 0.95, seed: int = 7) -> DataFrame:
    """Poisson-bootstrap interval for ``mean(test) - mean(control)`` of ``revenue``.

    Each user gets a Poisson(1) weight per replicate. Users with equal revenue in an
    arm are interchangeable, so they are first counted per (arm, revenue) and a group
    of c users draws one Poisson(c) weight -- the same distribution with far fewer
    rows (all non-payers of an arm become one row).
    """
    rows = per_user.where(F.col("ab_group").isin(control, test)).select("ab_group", F.col("revenue").cast("double"))
    groups = rows.groupBy("ab_group", "revenue").agg(F.count(F.lit(1)).alias("c"))
    draws = (groups.withColumn("b", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
             .withColumn("w", _poisson(F.col("c").cast("double"),
                                       F.xxhash64("ab_group", "revenue", "b", F.lit(seed)))))
    per_rep = (draws.groupBy("b")
               .agg(*[F.try_divide(F.sum(F.when(F.col("ab_group") == arm, F.col("w") * F.col("revenue"))),
                                    F.sum(F.when(F.col("ab_group") == arm, F.col("w")))).alias(name)
                      for arm, name in ((control, "_m0"), (test, "_m1"))])
               .select((F.col("_m1") - F.col("_m0")).alias("diff")))
    alpha = (1.0 - confidence) / 2
    interval = per_rep.agg(F.percentile("diff", F.array(F.lit(alpha), F.lit(1 - alpha))).alias("_ci"),
                           F.count("diff").alias("replicates"))
    observed = rows.agg(F.count(F.when(F.col("ab_group") == control, 1)).alias("n_control"),
                        F.count(F.when(F.col("ab_group") == test, 1)).alias("n_test"),
                        F.avg(F.when(F.col("ab_group") == control, F.col("revenue"))).alias("mean_control"),
                        F.avg(F.when(F.col("ab_group") == test, F.col("revenue"))).alias("mean_test"))
    return (observed.withColumn("difference", F.col("mean_test") - F.col("mean_control"))
            .withColumn("ci_low", interval.select(F.col("_ci")[0]).scalar())
            .withColumn("ci_high", interval.select(F.col("_ci")[1]).scalar())
            .withColumn("replicates", interval.select("replicates").scalar())
            .withColumn("confidence", F.lit(confidence)))

"""Model and resampling jobs over the game's players."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from payscope.operators import models as MD
from payscope.operators.cohort import experiment_cohort
from payscope.operators.experiments import revenue_within
from payscope.params import ReportParams
from payscope.plans.settings import REPORT
from payscope.sources.tables import GameTables

UTC = dt.timezone.utc
# Players registered by this time have their whole 7-day payment window in the logs.
PROPENSITY_REGISTERED_BY = dt.datetime(2024, 8, 13, tzinfo=UTC)
# The logs end with 2024-08-20.
OBSERVED_UNTIL = dt.datetime(2024, 8, 21, tzinfo=UTC)


def payer_propensity_model(spark: SparkSession, location: str) -> DataFrame:
    t = GameTables.load(spark, location)
    return MD.payer_propensity(t.users, t.event_params, t.purchases, PROPENSITY_REGISTERED_BY)


def ltv_forecast(spark: SparkSession, location: str) -> DataFrame:
    t = GameTables.load(spark, location)
    return MD.ltv_forecast(t.users, t.event_params, t.purchases, OBSERVED_UNTIL)


def user_spend_segments(spark: SparkSession, location: str, k: int = 4) -> DataFrame:
    t = GameTables.load(spark, location)
    return MD.spend_segments(t.users, t.purchases, t.event_params, k)


def arpu_bootstrap_ci(spark: SparkSession, location: str, params: ReportParams = REPORT,
                      replicates: int = 1000) -> DataFrame:
    t = GameTables.load(spark, location)
    per_user = revenue_within(experiment_cohort(t.users, t.assignments, params), t.purchases, params)
    return MD.bootstrap_difference(per_user, params.control, params.test, replicates)

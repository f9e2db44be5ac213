"""The experiment cohort: users of the chosen experiments who registered in the cohort
window and pass the test-user, platform and country-group filters, with their arm."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from payscope.functions.expressions import tier_matches, user_key
from payscope.params import ALL, ReportParams

USER_COLUMNS = ["user_id", "is_test_user", "platform", "tier", "country",
                "registration_date", "registration_time"]


def exclude_test_users(users: DataFrame) -> DataFrame:
    """Keep users whose test flag is false; a NULL flag drops the user too."""
    return users.where(F.col("is_test_user") == F.lit(False))


def filter_platform(users: DataFrame, platform: str) -> DataFrame:
    """Equality filter on platform; ``All`` turns it off."""
    return users if platform == ALL else users.where(F.col("platform") == F.lit(platform))


def filter_country_group(users: DataFrame, group: str) -> DataFrame:
    """Keep users whose tier occurs in the group label (a LIKE with the tier as the
    pattern); ``All`` turns it off and a NULL tier only passes under ``All``."""
    return users if group == ALL else users.where(tier_matches(group, "tier"))


def filter_registration(users: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Inclusive registration-date window."""
    return users.where(F.col("registration_date").between(F.lit(start), F.lit(end)))


def filter_experiments(assignments: DataFrame, experiment_ids: Sequence[str]) -> DataFrame:
    return assignments.where(F.col("experiment_id").isin(list(experiment_ids)))


def assign_arms(users: DataFrame, assignments: DataFrame) -> DataFrame:
    """Inner join of users to assignment rows whose text key equals the user id's
    decimal text exactly. Repeated assignment rows stay repeated."""
    keyed = users.withColumn("_user_key", user_key("user_id"))
    arms = assignments.select(F.col("user_id").alias("_user_key"), "experiment_id", "ab_group")
    return keyed.join(arms, "_user_key", "inner").drop("_user_key")


def experiment_cohort(users: DataFrame, assignments: DataFrame, params: ReportParams) -> DataFrame:
    """One row per matching assignment row: the user's columns, experiment_id, ab_group."""
    u = users.select(*USER_COLUMNS)
    u = filter_registration(u, params.cohort_start, params.cohort_end)
    u = filter_country_group(filter_platform(exclude_test_users(u), params.platform), params.country_group)
    a = filter_experiments(assignments, params.experiments)
    return assign_arms(u, a).select(*USER_COLUMNS, "experiment_id", "ab_group")


def cohort_summary(cohort: DataFrame) -> DataFrame:
    """Cohort size per experiment, arm, platform and tier (NULL as its own group)."""
    return (cohort.groupBy("experiment_id", "ab_group", "platform", "tier")
            .agg(F.count(F.lit(1)).alias("assignment_rows"),
                 F.countDistinct("user_id").alias("users")))

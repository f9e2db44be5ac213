"""Timeline jobs over the event-parameter log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators import timeline as TL
from payscope.params import TimelineParams
from payscope.plans.settings import QA_USER_ID, TIMELINE
from payscope.sources.tables import load_table


def user_timeline(spark: SparkSession, location: str, user_id: int = QA_USER_ID,
                  params: TimelineParams = TIMELINE) -> DataFrame:
    """The configured user's recent events, newest first."""
    return TL.user_timeline(load_table(spark, "event_params", location), user_id, params)


def user_timelines_batch(spark: SparkSession, location: str, users: DataFrame | None = None,
                         params: TimelineParams = TIMELINE) -> DataFrame:
    """Recent timelines of every listed user; by default every user in app_users."""
    users = load_table(spark, "app_users", location) if users is None else users
    return TL.user_timelines_batch(load_table(spark, "event_params", location), users, params)

"""Streaming jobs over the input tables' files. Each keeps its checkpoint and output
in a folder derived from the input location under ``spark.checkpoint.dir``, so a rerun
resumes where the last run stopped and processes only new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators.quality import resolve_assignments
from payscope.sources.sinks import stable_dir
from payscope.sources.tables import load_table
from payscope.streaming import events as EV, offers as OF, purchases as PU
from payscope.streaming.common import stream_table


def _home(spark: SparkSession, job: str, location: str) -> str:
    return stable_dir(spark, job, location)


def stream_dedup_purchases(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    home = _home(spark, "stream_dedup_purchases", location)
    return PU.dedup_purchases_stream(stream_table(spark, location, "iap_purchases", files_per_batch),
                                     f"{home}/checkpoint", f"{home}/sink")


def stream_daily_revenue(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    home = _home(spark, "stream_daily_revenue", location)
    return PU.daily_revenue_stream(stream_table(spark, location, "iap_purchases", files_per_batch),
                                   f"{home}/checkpoint", f"{home}/state")


def stream_arm_revenue(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    home = _home(spark, "stream_arm_revenue", location)
    arms = resolve_assignments(load_table(spark, "ab_assignments", location), load_table(spark, "app_users", location))
    return PU.arm_revenue_stream(stream_table(spark, location, "iap_purchases", files_per_batch), arms,
                                 f"{home}/checkpoint", f"{home}/state")


def stream_first_payment(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    home = _home(spark, "stream_first_payment", location)
    return PU.first_payment_stream(stream_table(spark, location, "iap_purchases", files_per_batch),
                                   f"{home}/checkpoint", f"{home}/state")


def stream_first_shows(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    home = _home(spark, "stream_first_shows", location)
    return OF.first_shows_stream(stream_table(spark, location, "offer_events", files_per_batch),
                                 f"{home}/checkpoint", f"{home}/sink")


def stream_offer_funnel(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    home = _home(spark, "stream_offer_funnel", location)
    return OF.offer_funnel_stream(stream_table(spark, location, "offer_events", files_per_batch),
                                  f"{home}/checkpoint", f"{home}/state")


def stream_user_hourly_activity(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    home = _home(spark, "stream_user_hourly_activity", location)
    return EV.hourly_activity_stream(stream_table(spark, location, "event_params", files_per_batch),
                                     f"{home}/checkpoint", f"{home}/state")


def stream_event_params_sink(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    home = _home(spark, "stream_event_params_sink", location)
    return EV.land_event_params(stream_table(spark, location, "event_params", files_per_batch),
                                f"{home}/checkpoint", f"{home}/table")


def stream_user_sessions(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    home = _home(spark, "stream_user_sessions", location)
    return EV.sessions_stream(stream_table(spark, location, "event_params", files_per_batch),
                              f"{home}/checkpoint", f"{home}/state")

"""Event-log jobs: volumes, parameter profiles, heavy users, active users, sessions,
folded events, a date-partitioned copy of the log and scan-size estimates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from payscope.functions.expressions import utc_date
from payscope.operators import event_log as EL
from payscope.sources.sinks import read_latest, stable_dir, write_version
from payscope.sources.tables import load_table

# Whole span of the game's logs, for size estimates over everything.
FOOTPRINT_TABLE = "event_params"
FOOTPRINT_START = dt.date(2024, 5, 1)
FOOTPRINT_END = dt.date(2024, 8, 31)


def _log(spark: SparkSession, location: str) -> DataFrame:
    return load_table(spark, "event_params", location)


def event_name_daily(spark: SparkSession, location: str) -> DataFrame:
    return EL.event_name_daily(_log(spark, location))


def param_profile(spark: SparkSession, location: str) -> DataFrame:
    return EL.param_profile(_log(spark, location))


def heavy_event_users(spark: SparkSession, location: str, min_share: float = 0.01) -> DataFrame:
    return EL.heavy_event_users(_log(spark, location), load_table(spark, "app_users", location), min_share)


def daily_active_users(spark: SparkSession, location: str) -> DataFrame:
    return EL.daily_active_users(_log(spark, location), load_table(spark, "app_users", location))


def approx_daily_active_users(spark: SparkSession, location: str) -> DataFrame:
    return EL.approx_daily_active_users(_log(spark, location))


def user_sessions(spark: SparkSession, location: str, gap_seconds: int = 1800) -> DataFrame:
    return EL.user_sessions(_log(spark, location), gap_seconds)


def events_folded(spark: SparkSession, location: str) -> DataFrame:
    return EL.events_folded(_log(spark, location))


def scan_footprint(spark: SparkSession, location: str, table: str = FOOTPRINT_TABLE,
                   start: dt.date = FOOTPRINT_START, end: dt.date = FOOTPRINT_END) -> DataFrame:
    return EL.scan_footprint(load_table(spark, table, location), "event_time", start, end)


def store_by_day(log: DataFrame, table: str) -> DataFrame:
    """Write the distinct rows of ``log`` under their UTC event date as a new committed
    version of ``table`` and return the table's current rows.

    Only the dates present in ``log`` are replaced; a write that stops half-way is
    never read, so rerunning after a stop neither loses nor repeats rows.
    """
    distinct = log.distinct().withColumn("event_date", utc_date("event_time"))
    # Range partitions on (date, user): few files per date, and a heavy date still
    # spreads over several tasks.
    write_version(distinct.repartitionByRange("event_date", "user_id"), table, "event_date")
    return read_latest(log.sparkSession, table, "event_date")


def event_params_by_day(spark: SparkSession, location: str, table: str | None = None) -> DataFrame:
    """Store the log by event date without exact repeats and describe what is stored."""
    table = table or f"{stable_dir(spark, 'event_params_by_day', location)}/table"
    stored = store_by_day(_log(spark, location), table)
    return (stored.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("event_id").alias("events"),
                 F.countDistinct("user_id").alias("users")))

"""Data-quality jobs: run before the reports to see how dirty each input is, and to
produce validated, de-duplicated purchases and clean experiment arms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators import quality as Q
from payscope.sources.sinks import run_dir, write_table
from payscope.sources.tables import GameTables, load_table


def input_quality_report(spark: SparkSession, location: str) -> DataFrame:
    t = GameTables.load(spark, location)
    return Q.input_quality_report(t.users, t.assignments, t.purchases, t.offer_events, t.event_params)


def clean_purchases(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Write the quarantine (rejected rows with a reason) and the accepted purchases;
    return the accepted table."""
    out = output or run_dir(spark, "clean_purchases")
    accepted, quarantine = Q.clean_purchases(load_table(spark, "iap_purchases", location),
                                             load_table(spark, "app_users", location))
    write_table(quarantine, f"{out}/quarantine")
    return write_table(accepted, f"{out}/accepted")


def dedup_purchases(spark: SparkSession, location: str) -> DataFrame:
    return Q.dedup_purchases(load_table(spark, "iap_purchases", location))


def resolve_assignments(spark: SparkSession, location: str) -> DataFrame:
    return Q.resolve_assignments(load_table(spark, "ab_assignments", location),
                                 load_table(spark, "app_users", location))


def orphan_rows(spark: SparkSession, location: str) -> DataFrame:
    t = GameTables.load(spark, location)
    return Q.orphan_rows(t.users, {"iap_purchases": t.purchases, "offer_events": t.offer_events,
                                   "event_params": t.event_params})


def dedup_offer_events(spark: SparkSession, location: str) -> DataFrame:
    return Q.dedup_offer_events(load_table(spark, "offer_events", location))


def late_arrivals(spark: SparkSession, location: str, threshold_hours: float = 24.0) -> DataFrame:
    return Q.late_arrivals(load_table(spark, "iap_purchases", location), threshold_hours)

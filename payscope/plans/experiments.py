"""Experiment analytics jobs: conversion, curves, survival, revenue per user and the
significance tests, randomisation and overlap checks, roll-ups of the fact table, and
the multi-setting views of the offer report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from payscope.operators import cohort as C, experiments as X, facts as FA, offers as OF, quality as Q
from payscope.operators import report_views as V, reports as R
from payscope.params import ReportParams
from payscope.plans import settings as S
from payscope.sources.sinks import materialize, read_latest, stable_dir, write_version
from payscope.sources.tables import GameTables

REPORT = S.REPORT


def _cohort_and_facts(spark: SparkSession, location: str, params: ReportParams):
    t = GameTables.load(spark, location)
    cohort = C.experiment_cohort(t.users, t.assignments, params)
    return t, cohort, materialize(FA.offer_facts(t.users, t.assignments, t.purchases, t.offer_events, params))


def first_payment_conversion(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    _, cohort, facts = _cohort_and_facts(spark, location, params)
    return X.first_payment_conversion(cohort, facts, params)


def first_payment_curve(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    _, cohort, facts = _cohort_and_facts(spark, location, params)
    return X.first_payment_curve(cohort, facts, params)


def first_payment_survival(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    _, cohort, facts = _cohort_and_facts(spark, location, params)
    return X.first_payment_survival(cohort, facts, params)


def arpu_by_arm(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    t = GameTables.load(spark, location)
    return X.arpu_by_arm(C.experiment_cohort(t.users, t.assignments, params), t.purchases, params)


def arpu_welch_test(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    t = GameTables.load(spark, location)
    return X.arpu_welch_test(C.experiment_cohort(t.users, t.assignments, params), t.purchases, params)


def payer_share_ztest(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    _, _, facts = _cohort_and_facts(spark, location, params)
    bucketed = OF.bucket_offers(facts, OF.top_offers(facts, params), params)
    return X.payer_share_ztest(R.payer_share(bucketed, params))


def sample_ratio_check(spark: SparkSession, location: str) -> DataFrame:
    t = GameTables.load(spark, location)
    return X.sample_ratio_check(Q.resolve_assignments(t.assignments, t.users))


def experiment_overlap(spark: SparkSession, location: str) -> DataFrame:
    t = GameTables.load(spark, location)
    return X.experiment_overlap(Q.resolve_assignments(t.assignments, t.users))


def offer_show_conversion(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    t = GameTables.load(spark, location)
    cohort = C.experiment_cohort(t.users, t.assignments, params)
    return X.offer_show_conversion(cohort, t.offer_events, t.purchases, params)


def revenue_by_retention_day(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    _, _, facts = _cohort_and_facts(spark, location, params)
    return X.revenue_by_retention_day(facts)


def repeat_purchase_rate(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    _, _, facts = _cohort_and_facts(spark, location, params)
    return X.repeat_purchase_rate(facts)


def report_settings_grid(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    """Revenue share for all 81 settings of the report page from one fact table."""
    base = params.with_(platform="All", country_group="All")
    _, _, facts = _cohort_and_facts(spark, location, base)
    return V.report_settings_grid(facts, base, S.N_DAYS_OPTIONS, S.TOP_N_OPTIONS, S.PLATFORM_OPTIONS,
                                  S.COUNTRY_GROUP_OPTIONS)


def report_backfill(spark: SparkSession, location: str, params: ReportParams = REPORT,
                    first: dt.date = S.BACKFILL_FIRST, last: dt.date = S.BACKFILL_LAST,
                    table: str | None = None) -> DataFrame:
    """Revenue and payer share as of each date in range, written one partition per
    date; a rerun for a date replaces only that date, also if nothing is left to report for it."""
    _, _, facts = _cohort_and_facts(spark, location, params)
    bucketed = OF.bucket_offers(facts, OF.top_offers(facts, params), params)
    rows = V.report_backfill(facts, bucketed, params, first, last)
    table = table or f"{stable_dir(spark, 'report_backfill', location, repr(params))}/table"
    rows = materialize(rows)
    write_version(rows.repartition("as_of"), table, "as_of")
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("as_of"))
    found = rows.groupBy("as_of").agg(F.count(F.lit(1)).alias("rows"))
    write_version(dates.join(found, "as_of", "left").fillna(0).coalesce(1), f"{table}-dates", "as_of")
    return stored_backfill(spark, table, first, last)


def stored_backfill(spark: SparkSession, table: str, first: dt.date, last: dt.date) -> DataFrame:
    """The reports stored for the dates in range, each from the last run that covered it."""
    stored, dates = read_latest(spark, table, "as_of"), read_latest(spark, f"{table}-dates", "as_of")
    if stored is None:  # no run has found anything to report yet
        return spark.createDataFrame([], "as_of date, report string, offer string, measure string, value double")
    return (stored.where(F.col("as_of").between(F.lit(first), F.lit(last))).join(dates.where("rows > 0"), "as_of", "left_semi")
            .select("as_of", "report", "offer", "measure", "value"))


def retention_by_arm(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    """Day-1, day-7 and day-14 retention per arm of the report's cohort."""
    t = GameTables.load(spark, location)
    return X.retention_by_arm(C.experiment_cohort(t.users, t.assignments, params), t.event_params, params)


def session_length_by_arm(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    """Sessions per user and their median length in the first days of play, per arm."""
    t = GameTables.load(spark, location)
    return X.session_length_by_arm(C.experiment_cohort(t.users, t.assignments, params), t.event_params, params)


def offer_totals(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    """Purchases, buyers and revenue with every subtotal by offer, platform, tier and arm."""
    t = GameTables.load(spark, location)
    return X.offer_totals(C.experiment_cohort(t.users, t.assignments, params), t.purchases, params)


def offer_price_points(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    """Prices paid per offer and arm within the fact horizon."""
    t = GameTables.load(spark, location)
    seq = FA.purchase_sequence(t.purchases, C.experiment_cohort(t.users, t.assignments, params), params)
    return X.offer_price_points(seq, params)

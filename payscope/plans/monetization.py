"""Spend, retention and approximate-analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators import approx as A, monetization as M, offers as OF
from payscope.operators.facts import offer_facts
from payscope.params import ReportParams
from payscope.plans.settings import REPORT
from payscope.sources.sinks import materialize
from payscope.sources.tables import GameTables, load_table


def top_spenders(spark: SparkSession, location: str, k: int = 100) -> DataFrame:
    return M.top_spenders(load_table(spark, "iap_purchases", location), load_table(spark, "app_users", location), k)


def cohort_revenue_triangle(spark: SparkSession, location: str) -> DataFrame:
    return M.cohort_revenue_triangle(load_table(spark, "app_users", location),
                                     load_table(spark, "iap_purchases", location))


def offer_transitions(spark: SparkSession, location: str) -> DataFrame:
    return M.offer_transitions(load_table(spark, "iap_purchases", location))


def retention_by_registration_day(spark: SparkSession, location: str) -> DataFrame:
    return M.retention_by_registration_day(load_table(spark, "app_users", location),
                                           load_table(spark, "event_params", location))


def approx_price_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return A.approx_price_quantiles(load_table(spark, "iap_purchases", location))


def approx_payment_hours_median(spark: SparkSession, location: str, params: ReportParams = REPORT) -> DataFrame:
    t = GameTables.load(spark, location)
    facts = materialize(offer_facts(t.users, t.assignments, t.purchases, t.offer_events, params))
    bucketed = OF.bucket_offers(facts, OF.top_offers(facts, params), params)
    return A.approx_payment_hours_median(bucketed, params)


def approx_heavy_offers(spark: SparkSession, location: str, share: float = 0.01) -> DataFrame:
    return A.approx_heavy_offers(load_table(spark, "offer_events", location), share)

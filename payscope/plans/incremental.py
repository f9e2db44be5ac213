"""Incrementally maintained tables: the purchases table merged from daily arrival
batches, and the offer fact table updated per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payscope.operators import incremental as I
from payscope.params import ReportParams
from payscope.plans.settings import REPORT
from payscope.sources.sinks import stable_dir
from payscope.sources.tables import GameTables, load_table


def merge_purchase_batches(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    target = target or f"{stable_dir(spark, 'merge_purchase_batches', location)}/target"
    return I.merge_purchase_batches(load_table(spark, "iap_purchases", location), target)


def incremental_offer_facts(spark: SparkSession, location: str, params: ReportParams = REPORT,
                            store: str | None = None) -> DataFrame:
    # The same store serves every report date.
    store = store or f"{stable_dir(spark, 'incremental_offer_facts', location, repr(params.with_(as_of=params.cohort_end)))}/facts"
    t = GameTables.load(spark, location)
    return I.incremental_offer_facts(t.users, t.assignments, t.purchases, t.offer_events, params, store)

"""Keeping derived tables current as rows arrive, without full rebuilds.

Both jobs keep a record of what they have applied: how many rows, and a sum of the rows' hashes. Whatever
has another record now is applied anew, so rows that arrive late for a day that was done already are
not missed, and a repeated or resumed run finds nothing to do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from payscope.functions.expressions import utc_date, utc_midnight
from payscope.operators.cohort import experiment_cohort
from payscope.operators.facts import FACT_COLUMNS, filter_events_since, filter_offer_shows, offer_facts
from payscope.operators.quality import DELIVERY_ORDER, PURCHASE_COLUMNS
from payscope.params import ReportParams
from payscope.sources.sinks import materialize, read_latest, write_version
from payscope.streaming.common import BatchLog

KEEP_ORDER = DELIVERY_ORDER + ["user_id"]


def content(columns: list[str]) -> Column:
    """Number and sum of hashes of a group's rows: equal for equal rows in any order, repeats included."""
    hashes = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    return F.concat_ws(":", F.count(F.lit(1)).cast("string"), hashes.cast("string"))


def merge_purchase_batches(purchases: DataFrame, target: str) -> DataFrame:
    """Merge every new or changed arrival date of ``purchases`` into the keyed table at ``target`` and return its rows.

    Each UTC date of ``received_time`` is a batch. Its purchases are written once, one row per purchase_id, and again
    if the date's rows change. The table's current rows are the merge of all dates: a purchase keeps the row
    it was first received with, copies add up and the latest arrival wins. A date is recorded as applied after
    its rows are written, so a run that stops in between is made up for by the next one.
    """
    spark = purchases.sparkSession
    dated = purchases.withColumn("received_date", utc_date("received_time"))
    now = materialize(dated.groupBy("received_date").agg(content(PURCHASE_COLUMNS).alias("content")))
    applied = read_latest(spark, f"{target}/applied", "received_date", "content string, received_date date")
    changed = now if applied is None else now.join(applied, ["received_date", "content"], "left_anti")
    dates = [row.received_date for row in changed.select("received_date").collect()]
    if dates:
        deltas = (dated.where(F.col("received_date").isin(dates)).groupBy("received_date", "purchase_id")
                  .agg(F.min(F.struct(*KEEP_ORDER)).alias("first"), F.count(F.lit(1)).alias("copies"),
                       F.max("received_time").alias("last_received_time")))
        write_version(deltas.repartitionByRange("received_date", "purchase_id"), f"{target}/purchases", "received_date")
        write_version(now.where(F.col("received_date").isin(dates)).coalesce(1), f"{target}/applied", "received_date")
    stored = read_latest(spark, f"{target}/purchases", "received_date")
    if stored is None:  # nothing ever arrived
        return purchases.limit(0).select("*", F.lit(0).cast("bigint").alias("copies"), F.col("received_time").alias("last_received_time"))
    merged = stored.groupBy("purchase_id").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies"), F.max("last_received_time").alias("last_received_time"))
    return merged.select("purchase_id", *[F.col(f"first.{c}").alias(c) for c in PURCHASE_COLUMNS[1:]], "copies", "last_received_time")


def incremental_offer_facts(users: DataFrame, assignments: DataFrame, purchases: DataFrame,
                            offer_events: DataFrame, params: ReportParams, store: str,
                            through: dt.date | None = None) -> DataFrame:
    """Bring the facts stored at ``store`` up to date with everything received (up to the day ``through``) and return them.

    Only users whose purchases, shows or cohort rows changed since they were last computed are computed
    anew. Their facts are written together with a record of what they were made from, as the next
    batch, which counts once it is complete: a stopped run leaves the earlier state. The report date isn't stored, so another one needs no rebuild.
    """
    log = BatchLog(purchases.sparkSession, store)
    if through is not None:
        purchases = purchases.where(F.col("received_time") < utc_midnight(through + dt.timedelta(days=1)))
    now = _contents(users, assignments, purchases, offer_events, params)
    stored = _newest(log)
    if stored is not None:
        before = stored.where(F.col("content").isNotNull()).select("user_id", F.col("content").alias("_before"))
        # Users who have left the cohort get an empty record, without facts.
        now = (now.join(before, "user_id", "full").select("user_id", *[F.coalesce(c, F.lit("")).alias(c) for c in ("content", "_before")])
               .where(F.col("content") != F.col("_before")).drop("_before"))
    changed = materialize(now)
    if stored is None or not changed.isEmpty():
        only = [table.join(changed.select("user_id"), "user_id", "left_semi") for table in (users, purchases, offer_events)]
        facts = offer_facts(only[0], assignments, only[1], only[2], params)
        log.append(facts.drop("max_retention_day").unionByName(changed, allowMissingColumns=True), _next_batch(log))
        stored = _newest(log)
    registered = F.date_sub(utc_date("event_time"), F.col("retention_day"))
    return (stored.where(F.col("content").isNull())
            .withColumn("max_retention_day", F.datediff(F.lit(params.as_of), registered) - 1).select(*FACT_COLUMNS))


def _contents(users: DataFrame, assignments: DataFrame, purchases: DataFrame, offer_events: DataFrame, params: ReportParams) -> DataFrame:
    """``user_id`` and ``content``, the record of all rows behind the facts of each buyer in the cohort."""
    bought = filter_events_since(purchases, params.events_since).groupBy("user_id").agg(content(PURCHASE_COLUMNS).alias("_purchases"))
    cohort = experiment_cohort(users, assignments, params)
    buyers = materialize(cohort.groupBy("user_id").agg(content(cohort.columns).alias("_cohort")).join(bought, "user_id"))
    shown = (filter_events_since(filter_offer_shows(offer_events, params.show_event), params.events_since)
             .join(buyers.select("user_id"), "user_id", "left_semi").groupBy("user_id").agg(content(["offer_id", "event_time"]).alias("_shows")))
    return buyers.join(shown, "user_id", "left").select("user_id", F.concat_ws(" ", "_cohort", "_purchases", "_shows").alias("content"))


def _newest(log: BatchLog) -> DataFrame | None:
    """Each user's facts and record from the newest batch that has the user."""
    rows = log.read()
    if rows is None:
        return None
    newest = rows.where(F.col("content").isNotNull()).groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["user_id", "batch_id"], "left_semi")


def _next_batch(log: BatchLog) -> int:
    rows = log.read()
    return 0 if rows is None else (rows.agg(F.max("batch_id")).head()[0] or 0) + 1

"""Incremental jobs end equal to their full rebuilds, whatever arrives late, and do nothing when rerun."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from payscope.operators import incremental as I
from payscope.operators.facts import offer_facts
from payscope.operators.quality import dedup_purchases
from payscope.plans import data_quality_sql as DQS, incremental as J, offer_report_sql as S, settings
from payscope.sources.sinks import committed_versions
from payscope.sources.tables import GameTables
from tests.conftest import assert_same, normalise, spark_rows


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return GameTables.load(spark, sf001)


def folder(name):
    return tempfile.mkdtemp(prefix="incremental-") + f"/{name}"


def same(found, expected):
    assert normalise(spark_rows(found)) == normalise(spark_rows(expected))


def midnight(day):
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def test_merged_target_equals_dedup_and_rerun_is_a_no_op(spark, sf001, duck):
    target = folder("target")
    first = assert_same(J.merge_purchase_batches(spark, sf001, target), duck, DQS.DEDUP_PURCHASES)
    written = committed_versions(spark, f"{target}/purchases")
    assert normalise(spark_rows(J.merge_purchase_batches(spark, sf001, target))) == normalise(first)
    assert committed_versions(spark, f"{target}/purchases") == written


def test_purchases_that_arrive_later_on_a_merged_day_are_merged(tables):
    target = folder("target")
    part = tables.purchases.where(F.pmod(F.xxhash64("purchase_id", "received_time"), F.lit(3)) > 0)
    same(I.merge_purchase_batches(part, target), dedup_purchases(part))
    same(I.merge_purchase_batches(tables.purchases, target), dedup_purchases(tables.purchases))


def test_a_half_written_batch_is_merged_again(spark, tables):
    target = folder("target")
    early = tables.purchases.where(F.col("received_time") < midnight(dt.date(2024, 6, 15)))
    I.merge_purchase_batches(early, target)
    # What a run leaves that died while writing: files of a day without the marker of success.
    spark.range(3).selectExpr("id as purchase_id", "date'2024-07-01' as received_date").write.partitionBy("received_date").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target}/purchases/version=v99999999999999999999dead")
    same(I.merge_purchase_batches(tables.purchases, target), dedup_purchases(tables.purchases))


def test_merging_nothing_gives_an_empty_table(tables):
    merged = I.merge_purchase_batches(tables.purchases.where("false"), folder("target"))
    assert merged.columns == dedup_purchases(tables.purchases).columns and merged.count() == 0


def test_incremental_facts_equal_full_rebuild(spark, sf001, duck):
    store = folder("facts")
    got = J.incremental_offer_facts(spark, sf001, store=store)
    assert_same(got, duck, S.OFFER_FACTS)
    same(J.incremental_offer_facts(spark, sf001, store=store), got)


def test_incremental_facts_after_a_middle_batch(tables):
    """Stopping after some days leaves exactly the facts of what had arrived."""
    t, store = tables, folder("facts")
    for cut in (dt.date(2024, 6, 12), dt.date(2024, 6, 20), dt.date(2024, 7, 3)):
        arrived = t.purchases.where(F.col("received_time") < midnight(cut + dt.timedelta(days=1)))
        got = I.incremental_offer_facts(t.users, t.assignments, t.purchases, t.offer_events, settings.REPORT, store, through=cut)
        same(got, offer_facts(t.users, t.assignments, arrived, t.offer_events, settings.REPORT))
    rest = I.incremental_offer_facts(t.users, t.assignments, t.purchases, t.offer_events, settings.REPORT, store)
    same(rest, offer_facts(t.users, t.assignments, t.purchases, t.offer_events, settings.REPORT))


def test_facts_follow_late_rows_shows_arms_and_the_report_date(tables):
    t, store = tables, folder("facts")
    some = lambda df, *columns: df.where(F.pmod(F.xxhash64(*columns), F.lit(4)) > 0)
    later = settings.REPORT.with_(as_of=settings.REPORT.as_of + dt.timedelta(days=3))
    steps = [
        (some(t.assignments, "user_id"), some(t.purchases, "purchase_id"), some(t.offer_events, "event_time"), settings.REPORT),
        (some(t.assignments, "user_id"), t.purchases, some(t.offer_events, "event_time"), settings.REPORT),
        (some(t.assignments, "user_id"), t.purchases, t.offer_events, settings.REPORT),
        (t.assignments, t.purchases, t.offer_events, settings.REPORT),
        (some(t.assignments, "experiment_id", "user_id"), t.purchases, t.offer_events, settings.REPORT),
        (t.assignments, t.purchases, t.offer_events, later),
    ]
    for assignments, purchases, offer_events, params in steps:
        got = I.incremental_offer_facts(t.users, assignments, purchases, offer_events, params, store)
        same(got, offer_facts(t.users, assignments, purchases, offer_events, params))


def test_facts_of_no_purchases_are_an_empty_table(tables):
    t = tables
    got = I.incremental_offer_facts(t.users, t.assignments, t.purchases.where("false"), t.offer_events, settings.REPORT, folder("facts"))
    assert got.count() == 0

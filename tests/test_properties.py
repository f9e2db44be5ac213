"""Invariants of the report on real tables: they hold whatever the data."""

import pytest
from pyspark.sql import functions as F

from payscope.operators import offers as OF, reports as R
from payscope.operators.facts import offer_facts
from payscope.plans.settings import REPORT
from payscope.sources.tables import GameTables
from tests.conftest import normalise, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def facts_and_buckets(request, spark, data_dir):
    t = GameTables.load(spark, f"{data_dir}/{request.param}")
    facts = offer_facts(t.users, t.assignments, t.purchases, t.offer_events, REPORT).cache()
    return t, facts, OF.bucket_offers(facts, OF.top_offers(facts, REPORT), REPORT)


def test_shares_sum_to_100_within_rounding(facts_and_buckets):
    _, _, b = facts_and_buckets
    for report in (R.revenue_share(b, REPORT), R.payer_share(b, REPORT)):
        sums = report.agg(F.sum("control"), F.sum("test")).collect()[0]
        for total in sums:
            if total is not None:
                assert abs(total - 100.0) <= 0.005 * report.count() + 1e-9


def test_one_first_purchase_per_user(facts_and_buckets):
    _, facts, _ = facts_and_buckets
    firsts = facts.where("purchase_number = 1").groupBy("user_id").count()
    assert firsts.where("count > 1").count() == 0


def _totals(df):
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.col("usd_value").cast("decimal(38,6)"))).collect()[0])


def test_bucketing_keeps_rows_and_money(facts_and_buckets):
    _, facts, b = facts_and_buckets
    assert _totals(facts) == _totals(b)


def test_no_show_after_first_payment(facts_and_buckets):
    _, facts, _ = facts_and_buckets
    first = facts.groupBy("user_id").agg(F.min("event_time").alias("fp"))
    # The cut is the first payment over all numbered purchases, which is never later
    # than the user's earliest fact row.
    assert facts.join(first, "user_id").where(F.col("show_time") > F.col("fp")).count() == 0


def test_repartitioning_changes_nothing(spark, facts_and_buckets):
    t, facts, _ = facts_and_buckets
    shuffled = offer_facts(t.users.repartition(7), t.assignments.repartition(3), t.purchases.repartition(11),
                           t.offer_events.repartition(5), REPORT)
    assert normalise(spark_rows(shuffled)) == normalise(spark_rows(facts))

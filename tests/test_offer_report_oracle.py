"""The offer report jobs agree with their reference SQL run in DuckDB."""

import pytest
from pyspark.sql import functions as F

from payscope.operators import facts as FA, offers as OF, reports as R
from payscope.plans import offer_report as J, offer_report_sql as S, timeline as TL
from payscope.sources.tables import GameTables
from tests.conftest import assert_same

CASES = [
    ("experiment_cohort", J.experiment_cohort, S.EXPERIMENT_COHORT),
    ("cohort_summary", J.cohort_summary, S.COHORT_SUMMARY),
    ("purchase_sequence", J.purchase_sequence, S.PURCHASE_SEQUENCE),
    ("first_exposures", J.first_exposures, S.FIRST_EXPOSURES),
    ("offer_facts", J.offer_facts, S.OFFER_FACTS),
    ("top_offers", J.top_offers, S.TOP_OFFERS),
    ("bucket_offers", J.bucket_offers, S.BUCKET_OFFERS),
    ("revenue_share", J.revenue_share, S.REVENUE_SHARE),
    ("payer_share", J.payer_share, S.PAYER_SHARE),
    ("time_to_first_payment", J.time_to_first_payment, S.TIME_TO_FIRST_PAYMENT),
    ("time_to_first_show", J.time_to_first_show, S.TIME_TO_FIRST_SHOW),
    ("offer_prices", J.offer_prices, S.OFFER_PRICES),
    ("arm_offer_metrics", J.arm_offer_metrics, S.ARM_OFFER_METRICS),
    ("offer_ab_report", J.offer_ab_report, S.OFFER_AB_REPORT),
    ("offer_report_display", J.offer_report_display, S.OFFER_REPORT_DISPLAY),
    ("page_query_sizes", J.page_query_sizes, S.PAGE_QUERY_SIZES),
    ("user_timelines_batch", TL.user_timelines_batch, S.USER_TIMELINES_BATCH),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck, name, job, sql):
    rows = assert_same(job(spark, sf001), duck, sql)
    if name not in ("first_exposures",):
        assert rows, f"{name} returned no rows"


def test_timeline_order_matches(spark, sf001, duck):
    rows = assert_same(TL.user_timeline(spark, sf001), duck, S.USER_TIMELINE, ordered=False)
    assert rows
    times = [r[0] for r in rows]
    assert times == sorted(times, reverse=True)


def test_each_store_has_the_reports_of_its_own_facts(spark, sf001):
    t = GameTables.load(spark, sf001)
    facts = FA.offer_facts(t.users, t.assignments, t.purchases, t.offer_events, J.REPORT, ["store"]).persist()
    found = J.offer_report_by_store(spark, sf001).collect()
    stores = {r.store for r in found}
    assert len(stores) > 1
    for store in stores:
        own = facts.where(F.col("store") == store).drop("store")
        bucketed = OF.bucket_offers(own, OF.top_offers(own, J.REPORT), J.REPORT)
        for report, name in ((R.revenue_share(bucketed, J.REPORT), "revenue"), (R.payer_share(bucketed, J.REPORT), "payers")):
            columns = ["control_abs", "test_abs", "control", "test", "difference"]
            expected = {r.offer: [r[c] for c in columns] for r in report.collect()}
            assert {r.offer: [r[f"{name}_{c}"] for c in columns] for r in found if r.store == store} == expected
    payers = J.payer_share(spark, sf001).collect()
    assert sum(r.payers_control_abs or 0 for r in found) == sum(r.control_abs or 0 for r in payers)


def test_displayed_reports_come_in_order(spark, sf001):
    rows = J.offer_report_display(spark, sf001).collect()
    assert [(r.report_number, r.position) for r in rows] == sorted((r.report_number, r.position) for r in rows)
    assert {r.report_number for r in rows} == {1, 2, 3, 4, 5}

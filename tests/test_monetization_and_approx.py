"""Spend and retention jobs agree with reference SQL; approximate jobs stay within
their stated error bounds of exact answers."""

import math

import pytest

from payscope.plans import monetization as M, monetization_sql as MS, offer_report_sql as S
from tests.conftest import assert_same, duck_for

CASES = [
    ("top_spenders", M.top_spenders, MS.TOP_SPENDERS),
    ("cohort_revenue_triangle", M.cohort_revenue_triangle, MS.COHORT_REVENUE_TRIANGLE),
    ("offer_transitions", M.offer_transitions, MS.OFFER_TRANSITIONS),
    ("retention_by_registration_day", M.retention_by_registration_day, MS.RETENTION_BY_REGISTRATION_DAY),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck, name, job, sql):
    assert assert_same(job(spark, sf001), duck, sql), f"{name} returned no rows"


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    slack = math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def where(request, data_dir):
    location = f"{data_dir}/{request.param}"
    return location, duck_for(location)


def test_price_quantiles_within_rank_error(spark, where):
    sf001, duck = where
    rows = duck.sql("SELECT offer_id, list_sort(list(usd_value)) FROM iap_purchases "
                    "WHERE usd_value IS NOT NULL AND NOT isnan(usd_value) GROUP BY offer_id").fetchall()
    exact = {o: v for o, v in rows}
    got = M.approx_price_quantiles(spark, sf001).collect()
    assert {r.offer_id for r in got} == set(exact)
    for r in got:
        values = exact[r.offer_id]
        assert r.n == len(values)
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(values, v, q), (r.offer_id, q, v)


def test_payment_hours_median_within_rank_error(spark, where):
    sf001, duck = where
    sql = "WITH " + S.BUCKETED_CTE + """
    SELECT ab_group, offer, list_sort(list(CAST(epoch_us(event_time) - epoch_us(registration_time) AS DOUBLE)
                                           / 1e6 / 3600::DOUBLE))
    FROM eligible GROUP BY ALL"""
    exact = {(a, o): v for a, o, v in duck.sql(sql).fetchall()}
    got = M.approx_payment_hours_median(spark, sf001).collect()
    assert {(r.ab_group, r.offer) for r in got} == set(exact)
    for r in got:
        values = exact[(r.ab_group, r.offer)]
        assert r.n == len(values)
        assert _rank_ok(values, r.median_hours_approx, 0.5), (r.ab_group, r.offer)


def test_heavy_offers_bounds(spark, where):
    sf001, duck = where
    counts = dict(duck.sql("SELECT offer_id, count(*) FROM offer_events WHERE event_name = 'ActivateOffer' "
                           "AND offer_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.offer_id: r.shows_approx for r in M.approx_heavy_offers(spark, sf001).collect()}
    for offer, c in counts.items():
        if c >= 0.01 * n:
            assert offer in got
        if c < 0.01 * n - 0.001 * n:
            assert offer not in got
    for offer, est in got.items():
        assert abs(est - counts[offer]) <= 0.001 * n


def test_heavy_hitters_on_skewed_input(spark):
    from payscope.operators.approx import heavy_hitters

    rows = [("hot",)] * 3000 + [(f"k{i % 700}",) for i in range(7000)]
    df = spark.createDataFrame(rows, "item string").repartition(8)
    est = {r.item: r["count"] for r in heavy_hitters(df, "item", epsilon=0.01).collect()}
    assert abs(est["hot"] - 3000) <= 0.01 * 10000

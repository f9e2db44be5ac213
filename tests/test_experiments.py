"""Experiment jobs agree with reference SQL; significance tests agree with direct
pandas computations over the same inputs."""

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from payscope.functions import stats
from payscope.plans import experiments as E, experiments_sql as ES, offer_report_sql as S
from tests.conftest import assert_same

CASES = [
    ("first_payment_conversion", E.first_payment_conversion, ES.FIRST_PAYMENT_CONVERSION),
    ("first_payment_curve", E.first_payment_curve, ES.FIRST_PAYMENT_CURVE),
    ("first_payment_survival", E.first_payment_survival, ES.FIRST_PAYMENT_SURVIVAL),
    ("arpu_by_arm", E.arpu_by_arm, ES.ARPU_BY_ARM),
    ("experiment_overlap", E.experiment_overlap, ES.EXPERIMENT_OVERLAP),
    ("offer_show_conversion", E.offer_show_conversion, ES.OFFER_SHOW_CONVERSION),
    ("revenue_by_retention_day", E.revenue_by_retention_day, ES.REVENUE_BY_RETENTION_DAY),
    ("repeat_purchase_rate", E.repeat_purchase_rate, ES.REPEAT_PURCHASE_RATE),
    ("report_settings_grid", E.report_settings_grid, ES.REPORT_SETTINGS_GRID),
    ("report_backfill", E.report_backfill, ES.REPORT_BACKFILL),
    ("retention_by_arm", E.retention_by_arm, ES.RETENTION_BY_ARM),
    ("offer_price_points", E.offer_price_points, ES.OFFER_PRICE_POINTS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck, name, job, sql):
    assert assert_same(job(spark, sf001), duck, sql), f"{name} returned no rows"


def p_value(spark, function, *arguments):
    return spark.range(1).select(function(*[F.lit(float(a)) for a in arguments])).head()[0]


def test_distribution_tails_match_tables(spark):
    assert p_value(spark, stats.normal_p_value, 1.959963984540054) == pytest.approx(0.05, abs=1e-12)
    assert p_value(spark, stats.t_p_value, 2.228138851986274, 10) == pytest.approx(0.05, abs=1e-9)
    assert p_value(spark, stats.t_p_value, 1.0, 1) == pytest.approx(0.5, abs=1e-12)
    assert p_value(spark, stats.chi_square_p_value, 3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert p_value(spark, stats.chi_square_p_value, 2 * math.log(20), 2) == pytest.approx(0.05, abs=1e-12)
    assert p_value(spark, stats.chi_square_p_value, 7.814727903251178, 3) == pytest.approx(0.05, abs=1e-9)
    assert p_value(spark, stats.normal_p_value, math.nan) is None


def test_welch_test_matches_pandas(spark, sf001, duck):
    per_user = duck.sql(ES.ARPU_PER_USER).df()
    c = per_user[per_user.ab_group == "0"].revenue
    t = per_user[per_user.ab_group == "1"].revenue
    a, b = c.var(ddof=1) / len(c), t.var(ddof=1) / len(t)
    t_stat = (t.mean() - c.mean()) / math.sqrt(a + b)
    df = (a + b) ** 2 / (a ** 2 / (len(c) - 1) + b ** 2 / (len(t) - 1))
    row = E.arpu_welch_test(spark, sf001).collect()[0]
    assert (row.n_control, row.n_test) == (len(c), len(t))
    assert row.mean_control == pytest.approx(c.mean(), rel=1e-9)
    assert row.t_stat == pytest.approx(t_stat, rel=1e-9)
    assert row.df == pytest.approx(df, rel=1e-9)
    assert row.p_value == pytest.approx(p_value(spark, stats.t_p_value, t_stat, df), rel=1e-9)
    assert 0.0 <= row.p_value <= 1.0


def test_payer_share_ztest_matches_pandas(spark, sf001, duck):
    shares = duck.sql(S.PAYER_SHARE).df().fillna({"control_abs": 0, "test_abs": 0})
    n0, n1 = shares.control_abs.sum(), shares.test_abs.sum()
    got = {r.offer: r for r in E.payer_share_ztest(spark, sf001).collect()}
    assert set(got) == set(shares.offer)
    for r in shares.itertuples():
        x0, x1 = r.control_abs, r.test_abs
        p = (x0 + x1) / (n0 + n1)
        row = got[r.offer]
        assert (row.control_payers, row.test_payers) == (x0, x1)
        if 0 < p < 1:
            z = (x1 / n1 - x0 / n0) / math.sqrt(p * (1 - p) * (1 / n0 + 1 / n1))
            assert row.z == pytest.approx(z, rel=1e-9)
            assert row.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9)
        else:
            assert row.z is None and row.p_value is None


def test_sample_ratio_check_matches_pandas(spark, sf001, duck):
    counts = duck.sql(ES.SAMPLE_RATIO_COUNTS).df()
    got = {r.experiment_id: r for r in E.sample_ratio_check(spark, sf001).collect()}
    assert set(got) == set(counts.experiment_id)
    for exp, g in counts.groupby("experiment_id"):
        n = g.n.to_numpy()
        expected = n.sum() / len(n)
        chi = float(((n - expected) ** 2 / expected).sum())
        row = got[exp]
        assert (row.arms, row.users, row.min_arm_users, row.max_arm_users) == (len(n), n.sum(), n.min(), n.max())
        assert row.chi_square == pytest.approx(chi, rel=1e-9)
        assert row.p_value == pytest.approx(p_value(spark, stats.chi_square_p_value, chi, len(n) - 1), rel=1e-9)


def test_backfill_rerun_replaces_only_its_date(spark, sf001):
    from payscope.sources.sinks import read_latest
    from tests.conftest import normalise, spark_rows

    table = tempfile.mkdtemp(prefix="backfill-") + "/table"
    first, last = dt.date(2024, 6, 14), dt.date(2024, 6, 20)
    full = E.report_backfill(spark, sf001, first=first, last=last, table=table)
    before = normalise(spark_rows(full))
    one = dt.date(2024, 6, 17)
    again = E.report_backfill(spark, sf001, first=one, last=one, table=table)
    assert {r.as_of for r in again.collect()} == {one}
    after = read_latest(spark, table, "as_of").select("as_of", "report", "offer", "measure", "value")
    assert normalise(spark_rows(after)) == before
    # Before 2024-06-16 no cohort user is mature yet, so those dates have no rows.
    assert {r.as_of for r in full.collect()} == {dt.date(2024, 6, d) for d in range(16, 21)}


def test_backfill_rerun_clears_a_date_without_rows(spark, sf001):
    table = tempfile.mkdtemp(prefix="backfill-") + "/table"
    first, last = dt.date(2024, 7, 10), dt.date(2024, 7, 11)
    before = E.report_backfill(spark, sf001, first=first, last=last, table=table)
    kept = before.where(F.col("as_of") == F.lit(first)).count()
    assert 0 < kept < before.count()
    nobody = E.REPORT.with_(experiments=("no such experiment",))
    assert E.report_backfill(spark, sf001, nobody, first=last, last=last, table=table).count() == 0
    assert E.stored_backfill(spark, table, first, last).count() == kept

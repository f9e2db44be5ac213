"""Model and resampling jobs: labels match a direct count, quality holds on held-out
players, and outputs keep their invariants."""

import os

import numpy as np
import pytest

from payscope.plans import experiments as E, models as M
from tests.conftest import duck_for


def _auc(labels, scores):
    pos, neg = scores[labels == 1], scores[labels == 0]
    greater = (pos[:, None] > neg[None, :]).mean()
    ties = (pos[:, None] == neg[None, :]).mean()
    return greater + 0.5 * ties


def _rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.fixture(scope="module")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_propensity_labels_and_held_out_quality(spark, sf01):
    got = M.payer_propensity_model(spark, sf01).toPandas()
    con = duck_for(sf01)
    expected = dict(con.sql("""
        SELECT u.user_id, CAST(EXISTS (SELECT 1 FROM iap_purchases p WHERE p.user_id = u.user_id
                  AND p.event_time >= u.registration_time
                  AND p.event_time < u.registration_time + INTERVAL 7 DAY) AS INTEGER)
        FROM app_users u
        WHERE u.is_test_user = false AND u.registration_time <= TIMESTAMPTZ '2024-08-13 00:00:00+00'
          AND u.user_id % 5 = 0""").fetchall())
    assert dict(zip(got.user_id, got.label)) == expected
    assert got.score.between(0, 1).all()
    if (got.label == 1).sum() >= 100:
        assert _auc(got.label.to_numpy(), got.score.to_numpy()) >= 0.62


def test_ltv_forecast_beats_early_revenue_on_held_out(spark, sf01):
    got = M.ltv_forecast(spark, sf01).toPandas()
    assert got.user_id.is_unique
    assert (got.forecast >= got.revenue_early - 1e-9).all()
    test = got[got.held_out & got.observed]
    assert _rmse(test.forecast - test.actual) < _rmse(test.revenue_early - test.actual)
    assert got[~got.observed].actual.isna().all()


def test_spend_segments_cover_each_payer_once(spark, sf001, duck):
    got = M.user_spend_segments(spark, sf001).toPandas()
    payers = {r[0] for r in duck.sql("""
        SELECT DISTINCT p.user_id FROM iap_purchases p JOIN app_users u ON u.user_id = p.user_id
        WHERE (u.is_test_user IS NULL OR NOT u.is_test_user) AND p.usd_value IS NOT NULL
          AND NOT isnan(p.usd_value)""").fetchall()}
    assert set(got.user_id) == payers and got.user_id.is_unique
    assert set(got.segment) <= set(range(4))
    means = got.groupby("segment").revenue.mean().sort_index().to_numpy()
    assert (np.diff(means) >= 0).all()


def test_bootstrap_interval_brackets_the_difference(spark, sf001):
    row = M.arpu_bootstrap_ci(spark, sf001).collect()[0]
    arms = {r.ab_group: r for r in E.arpu_by_arm(spark, sf001).collect()}
    assert (row.n_control, row.n_test) == (arms["0"].users, arms["1"].users)
    assert row.mean_control == pytest.approx(arms["0"].arpu, rel=1e-9)
    assert row.replicates == 1000
    assert row.ci_low <= row.difference <= row.ci_high

"""Rules of the report on small hand-built tables: ties, NULL and third arms, empty
amounts, zero totals, negative durations and conflicting arms."""

import datetime as dt

import pytest

from payscope.operators import cohort as C, facts as FA, offers as OF, reports as R
from payscope.params import ReportParams
from payscope.sources import schemas as SC

UTC = dt.timezone.utc
REG = dt.datetime(2024, 6, 10, tzinfo=UTC)
PARAMS = ReportParams(cohort_start="2024-06-07", cohort_end="2024-07-05", experiments=("e1", "e2"),
                      as_of="2024-07-30", pinned=(), n_days=7, top_n=2)

FACT_SCHEMA = ("user_id long, offer_id string, platform string, tier string, ab_group string, usd_value double, "
               "purchase_number int, retention_day int, max_retention_day int, registration_time timestamp, "
               "event_time timestamp, show_time timestamp")


def fact(user, offer, arm, value, hours=1.0, show_hours=None, number=1, day=0):
    show = None if show_hours is None else REG + dt.timedelta(hours=show_hours)
    return (user, offer, "Android", "T0", arm, value, number, day, 40, REG, REG + dt.timedelta(hours=hours), show)


def test_top_offer_ties_go_to_the_lower_id(spark):
    facts = spark.createDataFrame([fact(1, "b", "0", 1.0), fact(2, "c", "0", 1.0), fact(3, "a", "0", 1.0),
                                   fact(4, "c", "0", 1.0), fact(5, "z", "1", 1.0)], FACT_SCHEMA)
    top = OF.top_offers(facts, PARAMS).collect()
    assert [(r.offer_id, r.first_purchases, r.rank) for r in top] == [("c", 2, 1), ("a", 1, 2)]


def test_empty_amounts_zero_totals_and_extra_arms(spark):
    facts = spark.createDataFrame([
        fact(1, "a", "0", None), fact(2, "a", "1", 3.0), fact(3, "b", "1", 1.0),
        fact(4, "b", "2", 9.0), fact(5, "a", None, 9.0), fact(6, "b", "0", 0.0),
    ], FACT_SCHEMA)
    b = OF.bucket_offers(facts, OF.top_offers(facts, PARAMS), PARAMS)
    rows = {r.offer: r for r in R.revenue_share(b, PARAMS).collect()}
    # Control's amounts are NULL and 0: sums are 0, the total is 0, shares are NULL.
    assert (rows["a"].control_abs, rows["a"].control, rows["a"].difference) == (0.0, None, None)
    assert (rows["a"].test_abs, rows["a"].test) == (3.0, 75.0)
    payers = {r.offer: (r.control_abs, r.test_abs) for r in R.payer_share(b, PARAMS).collect()}
    assert payers == {"a": (1, 1), "b": (1, 1)}
    arms = {(r.ab_group, r.offer) for r in R.arm_offer_metrics(b, PARAMS).collect()}
    assert arms == {("0", "a"), ("1", "a"), ("1", "b"), ("2", "b"), ("0", "b")}


def test_negative_durations_are_kept(spark):
    facts = spark.createDataFrame([fact(1, "a", "0", 1.0, hours=-3.0, show_hours=-5.0),
                                   fact(2, "a", "0", 1.0, hours=2.0, show_hours=-1.0),
                                   fact(3, "a", "1", 1.0, hours=4.0)], FACT_SCHEMA)
    b = OF.bucket_offers(facts, OF.top_offers(facts, PARAMS), PARAMS)
    pay = R.time_to_first_payment(b, PARAMS).collect()[0]
    show = R.time_to_first_show(b, PARAMS).collect()[0]
    assert (pay.control, pay.test, pay.difference) == (-0.5, 4.0, 4.5)
    assert (show.control, show.test, show.difference) == (-3.0, None, None)


@pytest.fixture(scope="module")
def conflicted(spark):
    users = spark.createDataFrame([(1, False, "Android", "T0", None, REG.date(), REG)], SC.APP_USERS)
    # The same user holds arm 0 in one experiment and arm 1 in the other.
    assignments = spark.createDataFrame([("1", "e1", "1", REG), ("1", "e2", "0", REG)], SC.AB_ASSIGNMENTS)
    t = REG + dt.timedelta(hours=2)
    purchases = spark.createDataFrame([(7, 1, "x", 2.0, t, t, "app_store"), (5, 1, "y", 3.0, t, t, "app_store")],
                                      SC.IAP_PURCHASES)
    return users, assignments, purchases


def test_tied_times_and_conflicting_arms_number_once(conflicted):
    users, assignments, purchases = conflicted
    seq = FA.purchase_sequence(purchases, C.experiment_cohort(users, assignments, PARAMS), PARAMS).collect()
    ordered = sorted(seq, key=lambda r: r.purchase_number)
    # Equal times: purchase 5 before 7; each purchase appears once per arm; arm 0 first.
    assert [(r.purchase_id, r.ab_group) for r in ordered] == [(5, "0"), (5, "1"), (7, "0"), (7, "1")]
    assert [r.purchase_number for r in ordered] == [1, 2, 3, 4]

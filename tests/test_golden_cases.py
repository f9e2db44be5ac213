"""Hand-worked cases: a 15-user offer report and a one-user timeline, with every rule
that is easy to get wrong (NULL flags, fan-out, numbering before the horizon cut,
calendar days, maturity, earliest show, Other bucket, round-then-subtract, NULLs
first, inclusive look-back, empty filter tokens, 64-bit ids)."""

import datetime as dt

import pytest

from payscope.operators import cohort as C, facts as FA, offers as OF, reports as R, timeline as TL
from payscope.params import ReportParams, TimelineParams
from payscope.sources import schemas as SC

UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


# user_id, is_test_user, platform, tier, registration_time, ab_group, experiments
USERS = [
    (1, False, "Android", "T0", "2024-06-10 00:00", "0", ["e1"]),
    (2, False, "Android", "T1", "2024-06-10 00:00", "0", ["e1"]),
    (3, False, "iOS", "T2", "2024-07-01 00:00", "0", ["e2"]),
    (4, False, "Android", "T0", "2024-07-02 00:00", "0", ["e1"]),
    (5, False, "Android", "T0", "2024-07-05 00:00", "0", ["e1"]),
    (6, False, "Android", "T1", "2024-06-07 00:00", "1", ["e1"]),
    (7, False, "iOS", None, "2024-06-10 00:00", "1", ["e2"]),
    (8, False, "Android", "T0", "2024-06-10 23:00", "1", ["e1"]),
    (9, True, "Android", "T0", "2024-06-10 00:00", "0", ["e1"]),
    (10, None, "Android", "T0", "2024-06-10 00:00", "0", ["e1"]),
    (11, False, "Android", "T0", "2024-06-06 00:00", "0", ["e1"]),
    (12, False, "Android", "T0", "2024-06-10 00:00", "0", ["e9"]),
    (13, False, "Android", "T2", "2024-06-10 00:00", "1", ["e1", "e2"]),
    (14, False, "Android", "T0", "2024-06-10 00:00", "1", ["e1"]),
    (15, False, "Android", "T0", "2024-06-10 00:00", "1", ["e1"]),
]

PURCHASES = [
    (1, 1, "P", 2.00, "2024-06-10 02:00"), (2, 1, "A", 10.00, "2024-06-24 00:00"),
    (3, 1, "A", 99.00, "2024-06-25 00:00"), (4, 2, "B", 5.00, "2024-06-16 12:00"),
    (5, 3, "P", 3.00, "2024-07-01 05:00"), (6, 4, "A", 4.00, "2024-07-02 01:00"),
    (7, 5, "A", 4.00, "2024-07-05 01:00"), (8, 6, "P", 6.00, "2024-06-07 01:15"),
    (9, 7, None, 1.00, "2024-06-11 00:00"), (10, 8, "P", 7.00, "2024-06-17 00:00"),
    (11, 9, "P", 50.00, "2024-06-10 01:00"), (12, 10, "P", 50.00, "2024-06-10 01:00"),
    (13, 11, "P", 50.00, "2024-06-10 01:00"), (14, 12, "P", 50.00, "2024-06-10 01:00"),
    (15, 13, "A", 2.00, "2024-06-10 10:00"), (16, 14, "B", 8.00, "2024-06-09 12:00"),
    (17, 14, "B", 9.00, "2024-06-10 12:00"),
]

SHOWS = [
    (1, "P", "CloseOffer", "2024-06-10 00:10"), (1, "P", "ActivateOffer", "2024-06-10 01:00"),
    (1, "P", "ActivateOffer", "2024-06-10 01:30"), (1, "A", "ActivateOffer", "2024-06-11 00:00"),
    (2, "B", "ActivateOffer", "2024-06-16 12:00"), (3, "P", "ActivateOffer", "2024-07-01 04:00"),
    (6, "P", "ActivateOffer", "2024-06-06 23:00"), (6, "P", "ActivateOffer", "2024-06-07 01:00"),
    (7, None, "ActivateOffer", "2024-06-10 01:00"),
]

PARAMS = ReportParams(cohort_start="2024-06-07", cohort_end="2024-07-05", experiments=("e1", "e2"),
                      as_of="2024-07-10", pinned=("P",), n_days=7, top_n=1)


@pytest.fixture(scope="module")
def tables(spark):
    users = spark.createDataFrame(
        [(u, t, p, tier, None, ts(r).date(), ts(r)) for u, t, p, tier, r, _, _ in USERS], SC.APP_USERS)
    assignments = spark.createDataFrame(
        [(str(u), e, g, ts(r)) for u, _, _, _, r, g, exps in USERS for e in exps], SC.AB_ASSIGNMENTS)
    purchases = spark.createDataFrame(
        [(pid, u, o, v, ts(t), ts(t), "app_store") for pid, u, o, v, t in PURCHASES], SC.IAP_PURCHASES)
    shows = spark.createDataFrame([(u, o, n, ts(t), None) for u, o, n, t in SHOWS], SC.OFFER_EVENTS)
    return users, assignments, purchases, shows


@pytest.fixture(scope="module")
def bucketed(tables):
    users, assignments, purchases, shows = tables
    facts = FA.offer_facts(users, assignments, purchases, shows, PARAMS).cache()
    return facts, OF.bucket_offers(facts, OF.top_offers(facts, PARAMS), PARAMS)


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cohort_and_facts_counts(tables, bucketed):
    users, assignments, _, _ = tables
    cohort = C.experiment_cohort(users, assignments, PARAMS)
    assert cohort.count() == 12
    assert cohort.select("user_id").distinct().count() == 11
    facts, b = bucketed
    assert facts.count() == 12
    assert facts.where("show_time IS NOT NULL").count() == 4
    assert R.eligible(b, PARAMS).count() == 6
    assert [r.offer_id for r in OF.top_offers(facts, PARAMS).collect()] == ["A"]


def test_revenue_share(bucketed):
    _, b = bucketed
    assert rows(R.revenue_share(b, PARAMS), R.SHARE_COLUMNS) == [
        ("A", None, 2.0, None, 22.22, None),
        ("Other", 5.0, 1.0, 50.0, 11.11, -38.89),
        ("P", 5.0, 6.0, 50.0, 66.67, 16.67),
    ]


def test_payer_share_rounds_before_subtracting(bucketed):
    _, b = bucketed
    assert rows(R.payer_share(b, PARAMS), R.SHARE_COLUMNS) == [
        ("A", None, 1, None, 33.33, None),
        ("Other", 1, 1, 33.33, 33.33, 0.0),
        ("P", 2, 1, 66.67, 33.33, -33.34),
    ]


def test_time_to_first_payment(bucketed):
    _, b = bucketed
    assert rows(R.time_to_first_payment(b, PARAMS), R.TIME_COLUMNS) == [
        ("A", None, 10.0, None), ("Other", 156.0, 24.0, -132.0), ("P", 3.5, 1.2, -2.3)]


def test_time_to_first_show(bucketed):
    _, b = bucketed
    assert rows(R.time_to_first_show(b, PARAMS), R.TIME_COLUMNS) == [
        ("A", None, None, None), ("Other", 156.0, None, None), ("P", 2.0, 1.0, -1.0)]


def test_offer_prices(bucketed):
    _, b = bucketed
    assert rows(R.offer_prices(b), R.PRICE_COLUMNS) == [("A", 4.4, 4.0), ("Other", 5.0, 5.0), ("P", 4.5, 4.5)]


def test_platform_and_tier_filters(tables):
    users, assignments, _, _ = tables
    ios = C.experiment_cohort(users, assignments, PARAMS.with_(platform="iOS"))
    assert sorted(r.user_id for r in ios.collect()) == [3, 7]
    t12 = C.experiment_cohort(users, assignments, PARAMS.with_(country_group="T1, T2"))
    # T1 and T2 pass; a NULL tier never passes a group other than All.
    assert sorted(r.user_id for r in t12.collect()) == [2, 3, 6, 13, 13]


# Timeline case: ids around 2^53 that a double cannot tell apart.
BIG = 9007199254740993
EVENTS = [
    ("a", BIG, "2024-07-08 23:59", "Login", 1, "source", "push", None, None),
    ("b", BIG, "2024-07-09 00:00", "Login", 2, "source", "icon", None, None),
    ("c", BIG, "2024-07-10 23:59", "Level", 3, "score", None, None, 0.5),
    ("d", BIG, "2024-07-10 23:59", "Level", 3, "number", None, 4, None),
    ("e", BIG, "2024-07-10 23:59", "Level", 3, None, None, None, None),
    ("f", BIG, "2024-07-10 23:59", None, 4, "note", "x", None, None),
    ("g", BIG, "2024-07-11 00:00", "Login", 5, "source", "icon", None, None),
    ("h", BIG - 1, "2024-07-10 12:00", "Login", 6, "source", "icon", None, None),
]


@pytest.fixture(scope="module")
def event_params(spark):
    return spark.createDataFrame([(u, ts(t), n, i, p, s, iv, fv) for _, u, t, n, i, p, s, iv, fv in EVENTS],
                                 SC.EVENT_PARAMS)


LABEL = {(r[4], r[5]): r[0] for r in EVENTS}


@pytest.mark.parametrize("text,expected", [
    ("", "fedcb"), ("Login", "b"), (" Level , Login", "edcb"), ("Login,", "fedcb"), ("login", ""),
])
def test_timeline_filters_and_order(event_params, text, expected):
    params = TimelineParams(as_of=dt.date(2024, 7, 10), days_back=1, events=text)
    got = TL.user_timeline(event_params, BIG, params).collect()
    assert "".join(LABEL[(r.event_id, r.param_name)] for r in got) == expected


def test_batch_timelines_equal_single_ones(event_params, spark):
    params = TimelineParams(as_of=dt.date(2024, 7, 10), days_back=1)
    users = spark.createDataFrame([(BIG,), (BIG - 1,), (BIG,), (42,)], "user_id bigint")
    got = TL.user_timelines_batch(event_params, users, params).collect()
    assert sorted(LABEL[(r.event_id, r.param_name)] for r in got) == sorted("fedcbh")

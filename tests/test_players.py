"""Player jobs: reference SQL on the test tables, and hand-worked cases for ties, midnight, accents and erasure."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from payscope.functions.sequences import latest_before
from payscope.operators import alerts, attribution, event_log, experiments, paths, players as P, profiles, recommendations
from payscope.plans import event_log_sql, experiments_sql, players as J, players_sql
from payscope.plans import experiments as XJ, event_log as EJ
from payscope.plans.settings import RECOMMENDED_FROM, REPORT
from payscope.sources.schemas import SCHEMAS
from payscope.sources.tables import GameTables
from tests.conftest import assert_same, duck_for, normalise, spark_rows

UTC = dt.timezone.utc
JOBS = {
    "revenue_by_placement": (J.revenue_by_placement, players_sql.REVENUE_BY_PLACEMENT),
    "player_days": (J.player_days, players_sql.PLAYER_DAYS),
    "nickname_index": (J.nickname_index, players_sql.NICKNAME_INDEX),
    "player_profiles": (J.player_profiles, players_sql.PLAYER_PROFILES),
    "errors_by_release": (J.errors_by_release, players_sql.ERRORS_BY_RELEASE),
    "erase_players": (J.erase_players, players_sql.ERASE_PLAYERS),
    "session_length_by_arm": (XJ.session_length_by_arm, experiments_sql.SESSION_LENGTH_BY_ARM),
    "offer_totals": (XJ.offer_totals, experiments_sql.OFFER_TOTALS),
    "paths_to_first_payment": (J.paths_to_first_payment, players_sql.PATHS_TO_FIRST_PAYMENT),
    "user_sessions": (EJ.user_sessions, event_log_sql.USER_SESSIONS),
}


def at(hour, minute=0, second=0, day=1):
    return dt.datetime(2024, 7, day, hour, minute, second, tzinfo=UTC)


def table(spark, name, rows):
    """Rows given as dictionaries; columns left out are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_equals_its_reference_sql(spark, data_dir, folder, name):
    job, sql = JOBS[name]
    location = os.path.join(data_dir, folder)
    assert_same(job(spark, location), duck_for(location), sql)


def purchase(number, user, offer, time, value=1.0):
    return {"purchase_id": number, "user_id": user, "offer_id": offer, "usd_value": value, "event_time": time, "received_time": time, "store": "s"}


def test_purchases_are_credited_to_the_last_show_before_them(spark):
    bought = table(spark, "iap_purchases", [
        purchase(1, 7, "a", at(12), 2.0),  # a show of the same moment counts
        purchase(1, 7, "a", at(12), 2.0),
        purchase(2, 7, "a", at(9, day=4), float("nan")),  # the last show was days ago
        purchase(3, 7, "b", at(12), 5.0),  # only shown later
        purchase(4, 7, None, at(12), 7.0),
        purchase(5, 8, "a", at(12), 9.0),  # shown to another player only
    ])
    show = lambda user, offer, time, placement, name="ActivateOffer": {
        "user_id": user, "offer_id": offer, "event_name": name, "event_time": time, "placement": placement}
    shows = table(spark, "offer_events", [
        show(7, "a", at(11), "late"), show(7, "a", at(12), "shop"), show(7, "a", at(12), None), show(7, "a", at(12), "map"),
        show(7, "a", at(12), "map"), show(7, "a", at(12, 0, 1), "late"), show(7, "a", at(13), "late", "ClickOffer"),
        show(7, "b", at(12, 0, 1), "map"), show(7, None, at(11), "shop"),
    ])
    found = {(r.placement, r.credited): (r.shows, r.purchases, r.buyers, r.revenue, r.revenue_per_show)
             for r in attribution.revenue_by_placement(bought, shows, "ActivateOffer").collect()}
    assert found == {("map", True): (2, 1, 1, 2.0, 1.0), ("shop", True): (2, 0, 0, 0.0, 0.0), (None, True): (1, 0, 0, 0.0, 0.0),
                     ("late", True): (2, 1, 1, 0.0, 0.0), (None, False): (0, 3, 2, 21.0, None)}


def test_latest_mark_at_or_before_each_row(spark):
    rows = spark.createDataFrame([(1, "k", at(0, day=3)), (2, "k", at(0)), (3, None, at(5)), (4, "x", at(5))], "n int, key string, event_time timestamp")
    marks = spark.createDataFrame([("k", at(23, 59), 5), ("k", at(23, 59), None), ("k", at(0, 0, 1, day=3), 9), (None, at(1), 1)],
                                  "key string, event_time timestamp, value int")
    found = {r.n: r.latest and r.latest["value"] for r in latest_before(rows, marks, ["key"], "value").collect()}
    assert found == {1: 5, 2: None, 3: None, 4: None}


def events(spark, times, user=1):
    return table(spark, "event_params", [{"user_id": user, "event_id": i, "event_time": time, "event_name": "Tap"} for i, time in times])


def test_sessions_end_after_a_pause_longer_than_the_gap(spark):
    log = events(spark, [(1, at(23, 10)), (2, at(23, 40)), (3, at(0, 10, day=2)), (3, at(0, 10, day=2)), (4, at(0, 40, 1, day=2)), (5, at(0, 50, day=2))])
    found = [(r.duration_seconds, r.events, r.session_start.timestamp()) for r in event_log.user_sessions(log).orderBy("session_start").collect()]
    assert found == [(3600, 3, at(23, 10).timestamp()), (599, 2, at(0, 40, 1, day=2).timestamp())]


def test_session_length_counts_only_early_sessions_of_observed_players(spark):
    cohort = spark.createDataFrame(
        [(1, "e", None, dt.date(2024, 7, 1)), (1, "e", None, dt.date(2024, 7, 1)), (2, "e", None, dt.date(2024, 7, 1)), (3, "e", "1", REPORT.as_of)],
        "user_id long, experiment_id string, ab_group string, registration_date date")
    log = events(spark, [(1, at(10)), (2, at(10, 10)), (3, at(12)), (4, at(13)), (5, at(13, 0, 30)), (6, at(1, day=9))])
    found = [tuple(r) for r in experiments.session_length_by_arm(cohort, log, REPORT).collect()]
    assert found == [("e", None, 2, 1, 3, 1.5, 30.0, 315.0)]


def test_nicknames_meet_across_case_spaces_and_composed_accents(spark):
    names = [(1, "Zoé  X", at(1)), (1, " ZOÉ x ", at(2)), (2, "zoe x", at(1)), (3, "　 ", at(1)), (1, "Max", at(3)), (2, "Ζωή", at(1))]
    log = table(spark, "event_params", [{"user_id": u, "event_time": t, "event_id": i, "param_name": "nickname", "string_value": n} for i, (u, n, t) in enumerate(names)])
    found = {(r.search_key, r.user_id): (r.nickname, r.is_current) for r in P.nickname_index(log).collect()}
    assert found == {("zoé x", 1): (" ZOÉ x ", False), ("zoe x", 2): ("zoe x", True), ("max", 1): ("Max", True),
                     ("ζωή", 2): ("Ζωή", True)}


def test_erased_players_are_gone_and_nothing_else_is(spark, sf001):
    target = tempfile.mkdtemp(prefix="erased-") + "/tables"
    before = GameTables.load(spark, sf001)
    someone = [r.user_id for r in before.purchases.select("user_id").distinct().limit(2).collect()]
    first = {r.table_name: r for r in J.erase_players(spark, sf001, target, [*someone, someone[0], -5]).collect()}
    assert first["iap_purchases"].players_removed == 2 and first["iap_purchases"].rows_removed > 0
    left = GameTables.load(spark, target)
    assert normalise(spark_rows(left.purchases)) == normalise(spark_rows(before.purchases.where(~F.col("user_id").isin(someone))))
    assert left.assignments.where(F.col("user_id").isNull()).count() == before.assignments.where(F.col("user_id").isNull()).count()
    again = J.erase_players(spark, target, tempfile.mkdtemp(prefix="erased-") + "/tables", someone).collect()
    assert all(r.rows_removed == 0 and r.rows_before == first[r.table_name].rows_after for r in again)
    with pytest.raises(FileExistsError):
        J.erase_players(spark, sf001, target, someone)


def test_paths_need_increasing_times_before_the_payment(spark):
    users = table(spark, "app_users", [{"user_id": i, "is_test_user": i == 3, "registration_date": dt.date(2024, 7, 1), "registration_time": at(0)} for i in (1, 2, 3)])
    bought = table(spark, "iap_purchases", [purchase(1, 1, "a", at(12)), purchase(2, 1, "a", at(20)), purchase(3, 2, "a", at(1)), purchase(4, 3, "a", at(12))])
    log = table(spark, "event_params", [{"user_id": u, "event_id": i, "event_name": name, "event_time": t} for i, (u, name, t) in enumerate(
        [(1, "Tap", at(9)), (1, "Win", at(9)), (1, "Tap", at(10)), (1, "Late", at(12)), (3, "Tap", at(1)), (2, None, at(0))])])
    shows = table(spark, "offer_events", [{"user_id": 1, "event_name": "Show", "event_time": at(8)}])
    found = {tuple(name for name in r[:4] if name): (r.players, r.share) for r in paths.paths_to_first_payment(users, bought, shows, log).collect()}
    expected = [("Tap",), ("Win",), ("Show",), ("Tap", "Tap"), ("Win", "Tap"), ("Show", "Tap"), ("Show", "Win"), ("Show", "Tap", "Tap"), ("Show", "Win", "Tap")]
    assert found == {path: (1, 0.5) for path in expected}


def test_totals_count_a_buyer_of_two_arms_once_unless_arms_are_told_apart(spark):
    day = dt.date(2024, 7, 1)
    cohort = spark.createDataFrame([(1, "iOS", None, day, "0"), (1, "iOS", None, day, "1"), (1, "iOS", None, day, "1"), (2, "iOS", "T1", day, "0")],
                                   "user_id long, platform string, tier string, registration_date date, ab_group string")
    bought = table(spark, "iap_purchases", [purchase(1, 1, "a", at(1), 2.0), purchase(1, 1, "a", at(1), 2.0), purchase(2, 2, "a", at(1, day=15), 3.0),
                                            purchase(3, 2, "a", at(1, day=16), 5.0)])
    found = {(r.grouped_by, r.tier, r.ab_group): (r.purchases, r.buyers, r.revenue) for r in experiments.offer_totals(cohort, bought, REPORT).collect()}
    assert found["", None, None] == (2, 2, 5.0)
    assert found["tier", None, None] == (1, 1, 2.0) and found["tier", "T1", None] == (1, 1, 3.0)
    assert found["ab_group", None, "0"] == (2, 2, 5.0) and found["ab_group", None, "1"] == (1, 1, 2.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_equal_their_reference_sql(spark, data_dir, folder):
    """Sums of doubles may differ in their last digits."""
    location = os.path.join(data_dir, folder)
    found, expected = ({r[:4]: r[4:] for r in rows} for rows in (
        spark_rows(J.metric_alerts(spark, location)), duck_for(location).sql(players_sql.METRIC_ALERTS).fetchall()))
    assert found.keys() == expected.keys() and found
    assert all(found[key] == pytest.approx(expected[key]) for key in found)


def test_an_outage_raises_an_alert_and_later_days_change_nothing(spark):
    users = table(spark, "app_users", [{"user_id": i, "is_test_user": False, "platform": "iOS", "country": None} for i in range(12)])
    first = dt.date(2024, 6, 29)
    # 10 and 12 players on alternate days, and nobody on the first watched day.
    active = [(i, first - dt.timedelta(days=day), 1, 0, 0.0, 0.0) for day in range(1, 29) for i in range(12 if day % 2 else 10)]
    days = lambda rows: spark.createDataFrame(rows, "user_id long, activity_date date, events long, purchases long, revenue double, ad_revenue double")
    found = [tuple(r) for r in alerts.metric_alerts(users, days(active), first, first).collect()]
    assert sorted(r[0] for r in found) == ["country", "platform"]
    assert {r[2:] for r in found} == {("players", first, 0.0, 11.0, 1.0, 0.6745 * -11)}
    later = [*active, (1, first + dt.timedelta(days=1), 1, 0, 0.0, 0.0)]
    again = alerts.metric_alerts(users, days(later), first, first + dt.timedelta(days=1)).where(F.col("activity_date") == F.lit(first))
    assert sorted(map(str, again.collect())) == sorted(map(str, alerts.metric_alerts(users, days(active), first, first).collect()))


def test_errors_belong_to_the_version_named_before_them(spark):
    def event(number, user, time, name, **texts):  # messages made up for this test
        return [{"user_id": user, "event_id": number, "event_time": time, "event_name": name, "param_name": p, "string_value": v} for p, v in texts.items()]
    log = table(spark, "event_params", [
        *event(1, 1, at(1), "SessionStart", app_version="1.0"), *event(2, 1, at(2), "Error", message="Null at 0x7f3a\nfoo(12)\nbar"),
        *event(3, 1, at(3), "SessionStart", app_version="1.1"), *event(4, 1, at(3), "Error", message="Null at 0x99\nfoo(7)"),
        *event(4, 1, at(3), "Error", message="Null at 0x99\nfoo(7)"), *event(5, 2, at(1), "Error", message="Null at 0x1\nfoo(1)")])
    found = {(r.fault, r.app_version): (r.errors, r.players, r.release_players, r.affected_share) for r in profiles.errors_by_release(log).collect()}
    fault = "Null at #\nfoo(#)"
    assert found == {(fault, "1.0"): (1, 1, 1, 1.0), (fault, "1.1"): (1, 1, 1, 1.0), (fault, None): (1, 1, None, None)}


@pytest.fixture(scope="module")
def recommended(spark, data_dir):
    t = GameTables.load(spark, os.path.join(data_dir, "sf0.1"))
    return t, recommendations.recommend_offers(t.users, t.purchases, t.offer_events, RECOMMENDED_FROM).toPandas()


def test_recommendations_hit_later_purchases(recommended):
    t, found = recommended
    players = t.users.where(~F.col("is_test_user") & (F.col("registration_time") < F.lit(RECOMMENDED_FROM))).count()
    assert len(found) == 3 * players and not found.duplicated(["user_id", "offer_id"]).any()
    assert (found.sort_values(["user_id", "rank"]).groupby("user_id").score.diff().fillna(0) <= 0).all()
    later = t.purchases.where((F.col("event_time") >= F.lit(RECOMMENDED_FROM)) & F.col("offer_id").isNotNull())
    later = later.select("purchase_id", "user_id", "offer_id").distinct().toPandas()
    later = later[later.user_id.isin(found.user_id)]
    assert len(later) >= 100 and len(later.merge(found, on=["user_id", "offer_id"])) >= 0.2 * len(later)


def test_recommendations_read_nothing_after_the_cutoff(recommended):
    t, found = recommended
    before = F.col("event_time") < F.lit(RECOMMENDED_FROM)
    again = recommendations.recommend_offers(t.users, t.purchases.where(before), t.offer_events.where(before), RECOMMENDED_FROM).toPandas()
    order = ["user_id", "rank"]
    assert again.sort_values(order).reset_index(drop=True).equals(found.sort_values(order).reset_index(drop=True))

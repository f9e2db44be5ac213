"""Data-quality and event-log jobs agree with their reference SQL run in DuckDB."""

import pytest

from payscope.operators.quality import _repeats
from payscope.plans import data_quality as DQ, data_quality_sql as DQS, event_log as EL, event_log_sql as ELS
from tests.conftest import assert_same

CASES = [
    ("dedup_purchases", DQ.dedup_purchases, DQS.DEDUP_PURCHASES),
    ("clean_purchases", DQ.clean_purchases, DQS.CLEAN_PURCHASES),
    ("resolve_assignments", DQ.resolve_assignments, DQS.RESOLVE_ASSIGNMENTS),
    ("orphan_rows", DQ.orphan_rows, DQS.ORPHAN_ROWS),
    ("dedup_offer_events", DQ.dedup_offer_events, DQS.DEDUP_OFFER_EVENTS),
    ("late_arrivals", DQ.late_arrivals, DQS.LATE_ARRIVALS),
    ("input_quality_report", DQ.input_quality_report, DQS.INPUT_QUALITY_REPORT),
    ("event_name_daily", EL.event_name_daily, ELS.EVENT_NAME_DAILY),
    ("param_profile", EL.param_profile, ELS.PARAM_PROFILE),
    ("heavy_event_users", EL.heavy_event_users, ELS.HEAVY_EVENT_USERS),
    ("daily_active_users", EL.daily_active_users, ELS.DAILY_ACTIVE_USERS),
    ("user_sessions", EL.user_sessions, ELS.USER_SESSIONS),
    ("scan_footprint", EL.scan_footprint, ELS.SCAN_FOOTPRINT),
    ("event_params_by_day", EL.event_params_by_day, ELS.EVENT_PARAMS_BY_DAY),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck, name, job, sql):
    assert assert_same(job(spark, sf001), duck, sql), f"{name} returned no rows"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_purchases_accounts_for_every_row(spark, data_dir, folder):
    from pyspark.sql import functions as F

    from payscope.operators.quality import clean_purchases
    from payscope.sources.tables import load_table
    from tests.conftest import duck_for

    location = f"{data_dir}/{folder}"
    purchases, users = load_table(spark, "iap_purchases", location), load_table(spark, "app_users", location)
    accepted, quarantine = clean_purchases(purchases, users)
    accepted_rows = accepted.agg(F.sum("deliveries")).collect()[0][0]
    assert accepted_rows + quarantine.count() == purchases.count()
    reasons = {r.reason: r["count"] for r in quarantine.groupBy("reason").count().collect()}
    expected = dict(duck_for(location).sql("""
        SELECT CASE WHEN p.offer_id IS NULL THEN 'null_offer'
                    WHEN p.usd_value IS NULL OR isnan(p.usd_value) OR p.usd_value < 0 THEN 'bad_value'
                    ELSE 'unknown_user' END, count(*)
        FROM iap_purchases p
        WHERE p.offer_id IS NULL OR p.usd_value IS NULL OR isnan(p.usd_value) OR p.usd_value < 0
           OR p.user_id NOT IN (SELECT user_id FROM app_users)
        GROUP BY 1""").fetchall())
    assert reasons == expected


def test_profile_counts_distinct_values_apart_from_other_figures(spark, sf001):
    """A plan that expands rows holds all figures for every single event and text."""
    assert "Expand" not in EL.param_profile(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()


def test_repeats_are_counted_without_holding_whole_rows(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", None), (None, None), (None, None), ("", "a")], "x string, y string")
    repeats = spark.range(1).select(_repeats(rows).alias("n"))
    assert repeats.head()[0] == 2
    assert "Aggregate [x" not in repeats._jdf.queryExecution().optimizedPlan().toString()

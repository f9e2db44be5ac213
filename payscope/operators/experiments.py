"""Experiment analytics beyond the offer report: first-payment conversion, curves and
survival, revenue per user and its t-test, payer-share z-tests, randomisation checks,
experiment overlap, offer-show conversion and fact-table roll-ups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F, Window

from payscope.functions.expressions import (
    MONEY, max_retention_day, money, on_or_after_date, retention_day, utc_date, within_dates,
)
from payscope.functions.median import exact_median
from payscope.functions.stats import chi_square_p_value, normal_p_value, t_p_value
from payscope.operators.event_log import active_user_days, user_sessions
from payscope.operators.quality import unique_purchases
from payscope.params import ReportParams
from payscope.sources.sinks import materialize

DAYS = 15  # retention days 0..14


def mature_users(cohort: DataFrame, params: ReportParams, min_days: int, strict: bool = True) -> DataFrame:
    """Distinct (user_id, ab_group) of cohort users observed long enough:
    ``as_of - registration_date - 1`` above (or, non-strict, at least) ``min_days``."""
    observed = max_retention_day(params.as_of)
    keep = observed > min_days if strict else observed >= min_days
    return cohort.where(keep).select("user_id", "ab_group", "registration_date").distinct()


def first_payment_days(facts: DataFrame) -> DataFrame:
    """Per user, the retention day of their purchase number 1 (when it is in the facts)."""
    return (facts.where(F.col("purchase_number") == 1)
            .groupBy("user_id").agg(F.min("retention_day").alias("first_day")))


def first_payment_conversion(cohort: DataFrame, facts: DataFrame, params: ReportParams) -> DataFrame:
    """Per arm: mature cohort users, those paying for the first time before day
    ``n_days``, and the ratio."""
    users = mature_users(cohort, params, params.n_days)
    paid = first_payment_days(facts).where(F.col("first_day") < params.n_days)
    return (users.join(paid, "user_id", "left")
            .groupBy("ab_group")
            .agg(F.count(F.lit(1)).alias("users"), F.count("first_day").alias("payers"))
            .withColumn("conversion", F.col("payers") / F.col("users")))


def _arm_days(arms: DataFrame) -> DataFrame:
    """Every arm (with its other columns) on every retention day 0..14: arms x 15 rows."""
    return arms.select("*", F.explode(F.sequence(F.lit(0), F.lit(DAYS - 1))).alias("day"))


def _left_join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join where a NULL key matches a NULL key (the NULL arm is a real group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def first_payment_curve(cohort: DataFrame, facts: DataFrame, params: ReportParams) -> DataFrame:
    """Cumulative share of fully observed users (15 days) who have paid by each day."""
    users = mature_users(cohort, params, DAYS - 1, strict=False).join(first_payment_days(facts), "user_id", "left")
    totals = users.groupBy("ab_group").agg(F.count(F.lit(1)).alias("users"))
    by_day = users.where(F.col("first_day").isNotNull()).groupBy("ab_group", F.col("first_day").alias("day")) \
        .agg(F.count(F.lit(1)).alias("_new"))
    running = Window.partitionBy("ab_group").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (_left_join_null_safe(_arm_days(totals), by_day, ["ab_group", "day"])
            .withColumn("payers", F.sum(F.coalesce("_new", F.lit(0))).over(running))
            .select("ab_group", F.col("day").cast("int").alias("day"), "users", "payers",
                    (F.col("payers") / F.col("users")).alias("share")))


def first_payment_survival(cohort: DataFrame, facts: DataFrame, params: ReportParams) -> DataFrame:
    """Kaplan-Meier survival of 'not yet paid' by retention day, per arm.

    Users are censored at ``min(14, as_of - registration_date - 1)``; the estimate
    is built from two small histograms (last day at risk, event day) per arm.
    """
    observed = F.least(F.lit(DAYS - 1), max_retention_day(params.as_of))
    users = (cohort.select("user_id", "ab_group", observed.alias("c")).distinct()
             .where(F.col("c") >= 0)
             .join(first_payment_days(facts), "user_id", "left")
             .withColumn("e", F.when(F.col("first_day") <= F.col("c"), F.col("first_day")))
             .withColumn("last_at_risk", F.coalesce("e", "c")))
    leaving = users.groupBy("ab_group", F.col("last_at_risk").alias("day")).agg(F.count(F.lit(1)).alias("_leave"))
    events = (users.where(F.col("e").isNotNull()).groupBy("ab_group", F.col("e").alias("day"))
              .agg(F.count(F.lit(1)).alias("events")))
    arms = users.select("ab_group").distinct()
    from_end = Window.partitionBy("ab_group").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    upto = Window.partitionBy("ab_group").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    grid = (_left_join_null_safe(_left_join_null_safe(_arm_days(arms), leaving, ["ab_group", "day"]),
                                 events, ["ab_group", "day"])
            .withColumn("at_risk", F.sum(F.coalesce("_leave", F.lit(0))).over(from_end))
            .withColumn("events", F.coalesce("events", F.lit(0)).cast("bigint")))
    factor = F.when(F.col("at_risk") > 0, 1.0 - F.col("events") / F.col("at_risk")).otherwise(F.lit(1.0))
    product = F.aggregate(F.collect_list(factor).over(upto), F.lit(1.0), lambda acc, x: acc * x)
    return grid.select("ab_group", F.col("day").cast("int").alias("day"), "at_risk", "events",
                       product.alias("survival"))


def revenue_within(cohort: DataFrame, purchases: DataFrame, params: ReportParams) -> DataFrame:
    """Per mature cohort user and arm: revenue over their distinct purchases dated from
    registration to ``n_days - 1`` days after it (0 when none), and whether they paid."""
    users = mature_users(cohort, params, params.n_days)
    bought = (unique_purchases(purchases).select("user_id", "purchase_id", "usd_value", "event_time")
              .join(users.select("user_id", "registration_date").distinct(), "user_id")
              .where(F.datediff(utc_date("event_time"), F.col("registration_date")).between(0, params.n_days - 1))
              .groupBy("user_id")
              .agg(F.sum(money("usd_value")).alias("_revenue"), F.count(F.lit(1)).alias("_purchases")))
    return (users.join(bought, "user_id", "left")
            .select("user_id", "ab_group",
                    F.coalesce("_revenue", F.lit(0).cast(MONEY)).alias("revenue"),
                    F.col("_purchases").isNotNull().alias("paid")))


def arpu_by_arm(cohort: DataFrame, purchases: DataFrame, params: ReportParams) -> DataFrame:
    """Revenue per cohort user and per paying user within ``n_days``, per arm."""
    per_user = revenue_within(cohort, purchases, params)
    return (per_user.groupBy("ab_group")
            .agg(F.count(F.lit(1)).alias("users"), F.count(F.when(F.col("paid"), 1)).alias("payers"),
                 F.sum("revenue").cast("double").alias("revenue"))
            .withColumn("arpu", F.col("revenue") / F.col("users"))
            .withColumn("arppu", F.try_divide(F.col("revenue"), F.col("payers").cast("double"))))


def arpu_welch_test(cohort: DataFrame, purchases: DataFrame, params: ReportParams) -> DataFrame:
    """Welch two-sample t-test of n-day revenue per user, test minus control."""
    per_user = (revenue_within(cohort, purchases, params)
                .where(F.col("ab_group").isin(params.control, params.test))
                .withColumn("revenue", F.col("revenue").cast("double")))
    c, t = F.col("ab_group") == params.control, F.col("ab_group") == params.test
    r = F.col("revenue")
    s = per_user.agg(F.count(F.when(c, 1)).alias("n_control"), F.count(F.when(t, 1)).alias("n_test"),
                     F.avg(F.when(c, r)).alias("mean_control"), F.avg(F.when(t, r)).alias("mean_test"),
                     F.var_samp(F.when(c, r)).alias("_v0"), F.var_samp(F.when(t, r)).alias("_v1"))
    a = F.col("_v0") / F.col("n_control")
    b = F.col("_v1") / F.col("n_test")
    usable = (F.col("n_control") >= 2) & (F.col("n_test") >= 2) & ((F.col("_v0") > 0) | (F.col("_v1") > 0))
    out = (s.withColumn("difference", F.col("mean_test") - F.col("mean_control"))
           .withColumn("t_stat", F.when(usable, F.col("difference") / F.sqrt(a + b)))
           .withColumn("df", F.when(usable, (a + b) ** 2 / (a ** 2 / (F.col("n_control") - 1)
                                                             + b ** 2 / (F.col("n_test") - 1)))))
    return out.select("n_control", "n_test", "mean_control", "mean_test", "difference", "t_stat", "df",
                      t_p_value("t_stat", "df").alias("p_value"))


def payer_share_ztest(payer_share: DataFrame) -> DataFrame:
    """Two-proportion z-test per offer bucket on the payer-share counts."""
    x0 = F.coalesce(F.col("control_abs"), F.lit(0))
    x1 = F.coalesce(F.col("test_abs"), F.lit(0))
    everything = Window.partitionBy()  # one row per offer bucket: a bounded, tiny table
    n0, n1 = F.sum(x0).over(everything), F.sum(x1).over(everything)
    rows = payer_share.select("offer", x0.alias("x0"), x1.alias("x1"), n0.alias("n0"), n1.alias("n1"))
    p0, p1 = F.col("x0") / F.col("n0"), F.col("x1") / F.col("n1")
    pooled = (F.col("x0") + F.col("x1")) / (F.col("n0") + F.col("n1"))
    ok = (F.col("n0") > 0) & (F.col("n1") > 0) & (pooled > 0) & (pooled < 1)
    z = F.when(ok, (p1 - p0) / F.sqrt(pooled * (1 - pooled) * (1 / F.col("n0") + 1 / F.col("n1"))))
    return (rows.withColumn("z", z)
            .select("offer", F.col("x0").cast("bigint").alias("control_payers"),
                    F.col("x1").cast("bigint").alias("test_payers"), "z",
                    normal_p_value("z").alias("p_value")))


def sample_ratio_check(resolved: DataFrame) -> DataFrame:
    """Chi-square test of each experiment's arm sizes against an equal split."""
    clean = resolved.where(F.col("known_user") & ~F.col("conflicted"))
    per_arm = clean.groupBy("experiment_id", "ab_group").agg(F.count(F.lit(1)).alias("n"))
    s = (per_arm.groupBy("experiment_id")
         .agg(F.count(F.lit(1)).cast("int").alias("arms"), F.sum("n").alias("users"),
              F.min("n").alias("min_arm_users"), F.max("n").alias("max_arm_users"),
              F.collect_list("n").alias("_sizes")))
    expected = F.col("users") / F.col("arms")
    chi = F.aggregate("_sizes", F.lit(0.0), lambda acc, n: acc + (n - expected) * (n - expected) / expected)
    s = s.withColumn("chi_square", F.when(F.col("arms") > 1, chi))
    return s.select("experiment_id", "arms", "users", "min_arm_users", "max_arm_users", "chi_square",
                    F.when(F.col("arms") > 1, chi_square_p_value("chi_square", F.col("arms") - 1))
                    .alias("p_value"))


def experiment_overlap(resolved: DataFrame) -> DataFrame:
    """Users shared by each pair of experiments, and how many sit in the same arm.

    Pairs are formed within a user, and a user holds one arm per experiment, so a user
    yields at most (experiments choose 2) pairs whatever the data size.
    """
    arms = resolved.where(~F.col("conflicted")).select("user_id", "experiment_id", "ab_group")
    a = arms.select("user_id", F.col("experiment_id").alias("experiment_a"), F.col("ab_group").alias("_ga"))
    b = arms.select("user_id", F.col("experiment_id").alias("experiment_b"), F.col("ab_group").alias("_gb"))
    pairs = a.join(b, "user_id").where(F.col("experiment_a") < F.col("experiment_b"))
    return (pairs.groupBy("experiment_a", "experiment_b")
            .agg(F.countDistinct("user_id").alias("users"),
                 F.countDistinct(F.when(F.col("_ga") == F.col("_gb"), F.col("user_id"))).alias("same_arm")))


def offer_show_conversion(cohort: DataFrame, offer_events: DataFrame, purchases: DataFrame,
                          params: ReportParams, window_days: int = 14) -> DataFrame:
    """Per offer and arm: cohort users shown the offer, and those buying it within
    ``window_days`` of its first show."""
    from payscope.operators.facts import first_show_time

    users = cohort.where(F.col("ab_group").isin(params.control, params.test)).select("user_id", "ab_group").distinct()
    shows = first_show_time(offer_events, params.with_(events_since=params.cohort_start))
    shown = shows.join(users.select("user_id").distinct(), "user_id", "left_semi")
    # A purchase counts only after a show, and shows start at cohort_start, so earlier
    # purchases are cut at the scan.
    later = purchases.where(on_or_after_date("event_time", params.cohort_start))
    bought = (shown.join(later.select("user_id", "offer_id", F.col("event_time").alias("_bought_at")),
                         ["user_id", "offer_id"])
              .where((F.col("_bought_at") >= F.col("show_time"))
                     & (F.col("_bought_at") <= F.col("show_time") + F.expr(f"INTERVAL {int(window_days)} DAYS")))
              .select("user_id", "offer_id").distinct().withColumn("_bought", F.lit(True)))
    return (shown.join(bought, ["user_id", "offer_id"], "left").join(users, "user_id")
            .groupBy("offer_id", "ab_group")
            .agg(F.count(F.lit(1)).alias("shown_users"), F.count("_bought").alias("buyers"))
            .withColumn("rate", F.col("buyers") / F.col("shown_users")))


def revenue_by_retention_day(facts: DataFrame) -> DataFrame:
    """Revenue, purchases and payers per arm and retention day over every fact row."""
    return (facts.groupBy("ab_group", "retention_day")
            .agg(F.coalesce(F.sum(money("usd_value")), F.lit(0).cast(MONEY)).cast("double").alias("revenue"),
                 F.count(F.lit(1)).alias("purchases"), F.countDistinct("user_id").alias("payers")))


def repeat_purchase_rate(facts: DataFrame) -> DataFrame:
    """Per arm: first-time payers and those who bought again within the horizon."""
    repeat = facts.groupBy("user_id").agg((F.max("purchase_number") >= 2).alias("_repeat"))
    firsts = facts.where(F.col("purchase_number") == 1).select("user_id", "ab_group").distinct()
    return (firsts.join(repeat, "user_id")
            .groupBy("ab_group")
            .agg(F.count(F.lit(1)).alias("payers"), F.count(F.when(F.col("_repeat"), 1)).alias("repeaters"))
            .withColumn("rate", F.col("repeaters") / F.col("payers")))


def as_of_range(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def retention_by_arm(cohort: DataFrame, event_params: DataFrame, params: ReportParams,
                     days: tuple[int, ...] = (1, 7, 14)) -> DataFrame:
    """Engagement guardrail for an experiment: per arm (NULL its own group) and
    retention day, the cohort users observed through that day and those active on it.

    A user counts for day d only when ``as_of - registration_date - 1 >= d``, so
    recent registrations do not pull the rate down.
    """
    users = cohort.select("user_id", "ab_group", "registration_date",
                          max_retention_day(params.as_of).alias("_observed")).distinct()
    registered = users.select("user_id", "registration_date").distinct()
    # Retention days fall between the day after the first registration and the last
    # registration plus the longest day, so the scan reads only that span.
    span = event_params.where(within_dates("event_time", params.cohort_start + dt.timedelta(days=min(days)),
                                           params.cohort_end + dt.timedelta(days=max(days))))
    active = (active_user_days(span).join(registered, "user_id")
              .withColumn("day", F.datediff("event_date", "registration_date"))
              .where(F.col("day").isin(list(days)))
              .select("user_id", "day", F.lit(True).alias("_active")).distinct())
    per_day = users.withColumn("day", F.explode(F.array(*[F.lit(d) for d in days])))
    return (per_day.where(F.col("_observed") >= F.col("day"))
            .join(active, ["user_id", "day"], "left")
            .groupBy("ab_group", "day")
            .agg(F.countDistinct("user_id").alias("eligible_users"),
                 F.countDistinct(F.when(F.col("_active"), F.col("user_id"))).alias("retained_users"))
            .withColumn("rate", F.col("retained_users") / F.col("eligible_users"))
            .select("ab_group", F.col("day").cast("int").alias("day"), "eligible_users", "retained_users", "rate"))


def session_length_by_arm(cohort: DataFrame, event_params: DataFrame, params: ReportParams,
                          gap_seconds: int = 1800) -> DataFrame:
    """How much each experiment arm (NULL its own group) plays in its first ``n_days`` days: sessions per user, and
    the exact median length of all sessions and of those with more than one moment.

    Users count once per arm, once they are observed for long enough. Only their part of the log is cut into
    sessions, and a session belongs to the UTC day on which it starts.
    """
    arm = F.coalesce(F.concat(F.lit("arm "), "ab_group"), F.lit("")).alias("_arm")
    users = (cohort.where(max_retention_day(params.as_of) > params.n_days)
             .select("experiment_id", "ab_group", arm, "user_id", "registration_date").distinct())
    played = event_params.join(users.select("user_id").distinct(), "user_id", "left_semi")
    sessions = (user_sessions(played, gap_seconds).join(users, "user_id")
                .where(retention_day("session_start").between(0, params.n_days - 1))
                .select("experiment_id", "_arm", "user_id", "duration_seconds",
                        F.when(F.col("session_end") > F.col("session_start"), F.col("duration_seconds")).alias("_measured")))
    sessions = materialize(sessions)
    keys = ["experiment_id", "_arm"]
    totals = sessions.groupBy(*keys).agg(F.countDistinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("sessions"))
    return (users.groupBy(*keys, "ab_group").agg(F.countDistinct("user_id").alias("users"))
            .join(totals, keys, "left")
            .join(exact_median(sessions, keys, "duration_seconds", "median_seconds"), keys, "left")
            .join(exact_median(sessions, keys, "_measured", "median_measured_seconds"), keys, "left")
            .fillna(0, subset=["active_users", "sessions"])
            .select("experiment_id", "ab_group", "users", "active_users", "sessions", (F.col("sessions") / F.col("users")).alias("sessions_per_user"),
                    "median_seconds", "median_measured_seconds"))


TOTALS_BY = ["offer_id", "platform", "tier", "ab_group"]


def offer_totals(cohort: DataFrame, purchases: DataFrame, params: ReportParams) -> DataFrame:
    """Purchases, buyers and revenue of the cohort within the report's horizon, for every combination of offer, platform,
    tier and arm, and for every subset of these columns, all from one pass.

    ``grouped_by`` names the subset; in it NULL is a group of its own. A buyer in two arms has each purchase in both,
    and once wherever arms aren't told apart.
    """
    members = cohort.select("user_id", "platform", "tier", "registration_date", "ab_group").distinct()
    members = members.withColumn("_once", F.row_number().over(Window.partitionBy("user_id").orderBy("ab_group")) == 1)
    bought = (unique_purchases(purchases).select("user_id", "offer_id", "usd_value", "event_time").join(members, "user_id")
              .where(retention_day("event_time").between(0, params.horizon)))
    by_arm, once = (F.struct(F.count(F.when(kept, 1)).alias("purchases"), F.sum(F.when(kept, money("usd_value"))).alias("revenue"))
                    for kept in (F.lit(True), F.col("_once")))
    totals = bought.cube(*TOTALS_BY).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in TOTALS_BY]).alias("grouped_by"),
        F.when(F.grouping("ab_group") == 0, by_arm).otherwise(once).alias("_sums"), F.countDistinct("user_id").alias("buyers"))
    return (totals.where(F.col("buyers") > 0)
            .select("grouped_by", *TOTALS_BY, "_sums.purchases", "buyers", F.coalesce("_sums.revenue", F.lit(0)).cast("double").alias("revenue")))


def offer_price_points(sequence: DataFrame, params: ReportParams) -> DataFrame:
    """What each arm actually paid: per offer, arm and price, the distinct purchases
    and buyers within the fact horizon, and the price's share of that offer's
    purchases in the arm."""
    rows = (sequence.where(F.col("retention_day").between(0, params.horizon)
                           & F.col("ab_group").isin(params.control, params.test)
                           & F.col("offer_id").isNotNull() & F.col("usd_value").isNotNull())
            .select("offer_id", "ab_group", "usd_value", "purchase_id", "user_id").distinct())
    points = (rows.groupBy("offer_id", "ab_group", "usd_value")
              .agg(F.countDistinct("purchase_id").alias("purchases"), F.countDistinct("user_id").alias("buyers")))
    # One row per price point of an offer: a small window per (offer, arm).
    offer_total = F.sum("purchases").over(Window.partitionBy("offer_id", "ab_group"))
    return points.withColumn("share", F.col("purchases") / offer_total)

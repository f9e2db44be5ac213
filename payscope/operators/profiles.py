"""What is known of each player by now, and the faults that players meet in each release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from payscope.functions.expressions import money, nan_to_null, utc_date
from payscope.functions.sequences import latest_before
from payscope.operators.quality import dedup_purchases, resolve_assignments

PROFILE_TEXTS = ["nickname", "device", "app_version"]


def latest_text(name: str) -> Column:
    """The non-NULL text that a parameter had last; of texts at the same time the smallest."""
    newest = F.struct((-F.unix_micros("event_time")).alias("_order"), "string_value")
    return F.min(F.when((F.col("param_name") == name) & F.col("string_value").isNotNull(), newest))["string_value"].alias(name)


def player_profiles(users: DataFrame, assignments: DataFrame, purchases: DataFrame, event_params: DataFrame) -> DataFrame:
    """One row per player of ``users``: attributes, last known state, lifetime totals and experiment arms.

    The log is reduced to one row per player in a single aggregate, by minima and maxima, so no player's events are
    ordered or gathered. Repeated rows change nothing.
    """
    state = event_params.groupBy("user_id").agg(
        *[latest_text(name) for name in PROFILE_TEXTS],
        F.max(F.when(F.col("param_name") == "level", F.col("int_value"))).alias("level"),
        F.max("event_time").alias("last_seen"), F.countDistinct(utc_date("event_time")).alias("active_days"))
    spent = dedup_purchases(purchases).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(money(nan_to_null("usd_value"))).cast("double").alias("revenue"),
        F.max("event_time").alias("last_purchase_time"))
    # One entry per experiment.
    arms = (resolve_assignments(assignments, users).groupBy("user_id")
            .agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("experiment_id", "ab_group")))).alias("experiments")))
    nothing = F.create_map().cast("map<string,string>")
    return (users.select("user_id", "is_test_user", "platform", "country", "registration_time")
            .join(state, "user_id", "left").join(spent, "user_id", "left").join(arms, "user_id", "left")
            .fillna(0, subset=["active_days", "purchases", "revenue"])
            .select("user_id", "is_test_user", "platform", "country", "registration_time", *PROFILE_TEXTS, "level", "last_seen", "active_days",
                    "purchases", "revenue", "last_purchase_time", F.coalesce("experiments", nothing).alias("experiments")))


#: A run of letters and digits with a digit in it: a number, an address or a generated name.
NUMBERED = "[A-Za-z0-9]*[0-9][A-Za-z0-9]*"


def errors_by_release(event_params: DataFrame) -> DataFrame:
    """Per fault and app version: errors, players hit, first and last time, and the share of the version's players.

    A fault is the first two lines of an error's message with all numbers and addresses replaced. Its version is the one that
    the player's events last named before it.
    """
    names = F.struct("event_time", "user_id", "event_name")
    # The smallest value of a parameter counts where a repeated event disagrees.
    text = lambda name: F.min(F.when(F.col("param_name") == name, F.struct("string_value", "int_value", "float_value")))["string_value"].alias(name)
    events = event_params.groupBy("event_id").agg(F.min(names).alias("_event"), text("message"), text("app_version")).select(
        "event_id", "_event.*", "message", "app_version")
    versions = events.where(F.col("app_version").isNotNull()).select("user_id", "event_time", "app_version").distinct()
    errors = events.where((F.col("event_name") == "Error") & F.col("message").isNotNull()).select("event_id", "user_id", "event_time", "message")
    fault = F.regexp_replace(F.substring_index("message", "\n", 2), NUMBERED, "#")
    found = (latest_before(errors, versions, ["user_id"], "app_version", "release")
             .groupBy(fault.alias("fault"), F.col("release.app_version").alias("app_version"))
             .agg(F.count(F.lit(1)).alias("errors"), F.countDistinct("user_id").alias("players"),
                  F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")))
    players = versions.groupBy("app_version").agg(F.countDistinct("user_id").alias("release_players"))
    return (found.join(players, "app_version", "left")
            .select("fault", "app_version", "errors", "players", "first_seen", "last_seen", "release_players",
                    (F.col("players") / F.col("release_players")).alias("affected_share")))

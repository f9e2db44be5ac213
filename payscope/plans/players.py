"""Jobs about players: what they do each day, what to offer them, finding them by nickname and erasing them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from payscope.operators import alerts as AL, attribution as A, paths as PT, players as P, profiles as PR, recommendations as RC
from payscope.plans.settings import ALERTS_FIRST, ALERTS_LAST, RECOMMENDED_FROM, REPORT
from payscope.sources.sinks import run_dir, write_table
from payscope.sources.tables import GameTables, load_table


def player_days(spark: SparkSession, location: str, table: str | None = None) -> DataFrame:
    """One row per player and active day, written to the new folder ``table`` by activity date."""
    t = GameTables.load(spark, location)
    days = P.player_days(t.users, t.purchases, t.offer_events, t.event_params)
    # Few files per date, and a heavy date still spreads over several tasks.
    stored = write_table(days.repartitionByRange("activity_date", "user_id"), table or run_dir(spark, "player_days"), ["activity_date"])
    return stored.select(days.columns)


def nickname_index(spark: SparkSession, location: str) -> DataFrame:
    """Players by normalised nickname."""
    return P.nickname_index(load_table(spark, "event_params", location))


def erase_players(spark: SparkSession, location: str, output: str | None = None, user_ids: DataFrame | Sequence[int] | None = None) -> DataFrame:
    """The five tables written anew without the listed players, by default the test accounts."""
    return P.erase_players(spark, location, output or run_dir(spark, "erase_players"), user_ids)


def offer_recommendations(spark: SparkSession, location: str, cutoff: dt.datetime = RECOMMENDED_FROM) -> DataFrame:
    """The three offers to show each player next."""
    t = GameTables.load(spark, location)
    return RC.recommend_offers(t.users, t.purchases, t.offer_events, cutoff)


def revenue_by_placement(spark: SparkSession, location: str, show_event: str = REPORT.show_event) -> DataFrame:
    """What each pop-up placement earns."""
    t = GameTables.load(spark, location)
    return A.revenue_by_placement(t.purchases, t.offer_events, show_event)


def paths_to_first_payment(spark: SparkSession, location: str, min_share: float = 0.1) -> DataFrame:
    """Event sequences that at least ``min_share`` of all payers went through before they first paid."""
    t = GameTables.load(spark, location)
    return PT.paths_to_first_payment(t.users, t.purchases, t.offer_events, t.event_params, min_share)


def player_profiles(spark: SparkSession, location: str, table: str | None = None) -> DataFrame:
    """Latest state and lifetime totals of every player, written to the new folder ``table`` in order of user_id, so that a look-up reads little."""
    t = GameTables.load(spark, location)
    profiles = PR.player_profiles(t.users, t.assignments, t.purchases, t.event_params)
    return write_table(profiles.repartitionByRange("user_id").sortWithinPartitions("user_id"), table or run_dir(spark, "player_profiles"))


def errors_by_release(spark: SparkSession, location: str) -> DataFrame:
    """Faults by the players they hit, and the app versions in which they appear."""
    return PR.errors_by_release(load_table(spark, "event_params", location))


def metric_alerts(spark: SparkSession, location: str, first_day: dt.date = ALERTS_FIRST, last_day: dt.date = ALERTS_LAST) -> DataFrame:
    """Days on which players, payers or revenue of a platform or country were unusual."""
    t = GameTables.load(spark, location)
    days = P.player_days(t.users, t.purchases, t.offer_events, t.event_params)
    return AL.metric_alerts(t.users, days, first_day, last_day)

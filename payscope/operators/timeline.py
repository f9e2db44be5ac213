"""Recent event timelines: one row per event parameter, newest first."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from payscope.functions.expressions import lookback_start, within_dates
from payscope.params import TimelineParams

TIMELINE_COLUMNS = ["event_time", "event_name", "event_id", "param_name", "string_value",
                    "int_value", "float_value"]


def filter_user(df: DataFrame, user_id: int) -> DataFrame:
    """Point look-up on one 64-bit user id (compared as a long, never a double)."""
    return df.where(F.col("user_id") == F.lit(int(user_id)).cast("bigint"))


def filter_lookback(df: DataFrame, params: TimelineParams) -> DataFrame:
    """UTC dates from ``as_of - days_back`` to ``as_of``, both inclusive."""
    return df.where(within_dates("event_time", lookback_start(params.as_of, params.days_back), params.as_of))


def filter_event_names(df: DataFrame, params: TimelineParams) -> DataFrame:
    """Exact, case-sensitive event-name filter; any empty token turns it off."""
    if not params.filters_names:
        return df
    return df.where(F.col("event_name").isin(list(params.tokens)))


def sort_timeline(df: DataFrame) -> DataFrame:
    """Newest first, then event name, event id and parameter name, NULLs first."""
    return df.orderBy(F.desc("event_time"), F.asc_nulls_first("event_name"),
                      F.asc_nulls_first("event_id"), F.asc_nulls_first("param_name"))


def user_timeline(event_params: DataFrame, user_id: int, params: TimelineParams) -> DataFrame:
    """One user's recent events; every filter reaches the Parquet scan."""
    rows = filter_event_names(filter_lookback(filter_user(event_params, user_id), params), params)
    return sort_timeline(rows.select(*TIMELINE_COLUMNS))


def user_timelines_batch(event_params: DataFrame, users: DataFrame | Iterable[int],
                         params: TimelineParams) -> DataFrame:
    """Timelines of many users as one table (``user_id`` added, order not meaningful).

    ``users`` is a DataFrame with a ``user_id`` column (or an iterable of ids). It is
    joined, not collected, so the list can be as large as the user table; repeats are
    ignored.
    """
    if not isinstance(users, DataFrame):
        users = event_params.sparkSession.createDataFrame([(int(u),) for u in users], "user_id bigint")
    wanted = users.select(F.col("user_id").cast("bigint").alias("user_id")).distinct()
    rows = filter_event_names(filter_lookback(event_params, params), params)
    return rows.join(wanted, "user_id", "left_semi").select("user_id", *TIMELINE_COLUMNS)

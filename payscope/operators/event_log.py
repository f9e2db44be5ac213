"""Profiles and reshapes of the event-parameter log: daily volumes, parameter
profiles, heavy users, active users, sessions, folded events and a size model."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F, types as T, Window

from payscope.functions.expressions import utc_date, within_dates

SLOTS = ["string_value", "int_value", "float_value"]


def event_name_daily(event_params: DataFrame) -> DataFrame:
    """Per UTC date and event name (NULL its own group): events, users, rows."""
    return (event_params.groupBy(utc_date("event_time").alias("event_date"), "event_name")
            .agg(F.countDistinct("event_id").alias("events"),
                 F.countDistinct("user_id").alias("users"),
                 F.count(F.lit(1)).alias("rows")))


def param_profile(event_params: DataFrame) -> DataFrame:
    """Per event name and parameter name: occurrence, filled slots, ranges, longest text.

    Distinct events and texts are counted on their own: tasks then hold only what is told apart, without the other figures for every value.
    """
    s, i, f = (F.col(c) for c in SLOTS)
    names = ["event_name", "param_name"]
    profile = (event_params.groupBy(*names)
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count(s).alias("string_rows"),
                    F.count(i).alias("int_rows"),
                    F.count(f).alias("float_rows"),
                    F.count(F.when(s.isNull() & i.isNull() & f.isNull(), 1)).alias("empty_rows"),
                    F.min(i).alias("min_int"), F.max(i).alias("max_int"),
                    F.min(f).alias("min_float"), F.max(f).alias("max_float"),
                    F.max(F.char_length(s)).cast("int").alias("max_chars")))
    for value, count_as in (("event_id", "events"), (SLOTS[0], "distinct_strings")):
        counts = (event_params.where(F.col(value).isNotNull()).select(*names, value).distinct()
                  .groupBy(F.col(names[0]).alias("_event"), F.col(names[1]).alias("_param")).agg(F.count(F.lit(1)).alias("_n")))
        profile = (profile.join(counts, F.col(names[0]).eqNullSafe(F.col("_event")) & F.col(names[1]).eqNullSafe(F.col("_param")), "left")
                   .withColumn(count_as, F.coalesce("_n", F.lit(0))).drop("_event", "_param", "_n"))
    return profile.select(*names, "rows", "events", "string_rows", "int_rows", "float_rows", "empty_rows", "min_int", "max_int",
                          "min_float", "max_float", "max_chars", "distinct_strings")


def heavy_event_users(event_params: DataFrame, users: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users owning at least ``min_share`` of all event-parameter rows."""
    total = event_params.select(F.count(F.lit(1))).scalar()
    per_user = (event_params.groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("event_id").alias("events"))
                .withColumn("share", F.col("rows") / total)
                .where(F.col("share") >= F.lit(min_share)))
    flags = users.select("user_id", "is_test_user")
    return per_user.join(flags, "user_id", "left").select("user_id", "rows", "share", "events", "is_test_user")


def active_user_days(event_params: DataFrame) -> DataFrame:
    """Distinct (user_id, event_date) pairs; a map-side combined aggregate."""
    return event_params.select("user_id", utc_date("event_time").alias("event_date")).distinct()


def daily_active_users(event_params: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct active users per UTC date and platform, test users left out (NULL
    flags and unknown users kept, the latter under a NULL platform)."""
    days = active_user_days(event_params)
    attrs = users.select("user_id", "platform", "is_test_user")
    return (days.join(attrs, "user_id", "left")
            .where(F.col("is_test_user").isNull() | ~F.col("is_test_user"))
            .groupBy("event_date", "platform")
            .agg(F.countDistinct("user_id").alias("active_users")))


def approx_daily_active_users(event_params: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC date, test users included:
    one pass, a few KB of state per date."""
    return (event_params.groupBy(utc_date("event_time").alias("event_date"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("active_users_approx")))


def user_sessions(event_params: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each user separated by more than ``gap_seconds`` of inactivity.

    Time is cut into slices as long as the gap, so all events of a slice are in one session, and a
    slice starts a new one only if its first event comes too long after the last event before it. That is decided on
    a table with one row per user and active slice, which no user can fill, however many events a device
    sends. The log itself is only aggregated: to one row per event, then to one per session.
    """
    gap = gap_seconds * 1_000_000
    micros = F.unix_micros("event_time")
    timed = (event_params.select("user_id", "event_id", micros.alias("_at"), F.floor(micros / F.lit(gap)).alias("_slice"))
             .where(F.col("user_id").isNotNull() & F.col("_slice").isNotNull()))
    events = (timed.groupBy("user_id", "_slice", "event_id")
              .agg(F.min("_at").alias("_first"), F.max("_at").alias("_last")))
    slices = events.groupBy("user_id", "_slice").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    in_time = Window.partitionBy("user_id").orderBy("_slice")
    pause = F.col("_first") - F.lag("_last").over(in_time)
    started = F.when(pause.isNull() | (pause > gap), F.col("_first"))
    sessions = slices.select("user_id", "_slice", F.last(started, ignorenulls=True).over(in_time).alias("_session"))
    # Both sides of the join use the same columns of ``events``, so Spark reads the log and shuffles its events once for both.
    return (events.join(sessions, ["user_id", "_slice"]).groupBy("user_id", "_session")
            .agg(F.min("_first").alias("_start"), F.max("_last").alias("_end"), F.countDistinct("event_id").alias("events"))
            .select("user_id",
                    F.timestamp_micros("_start").alias("session_start"),
                    F.timestamp_micros("_end").alias("session_end"),
                    "events",
                    F.floor((F.col("_end") - F.col("_start")) / F.lit(1_000_000)).cast("bigint")
                    .alias("duration_seconds")))


PARAM_VALUE = T.StructType([T.StructField(c, t) for c, t in
                            zip(SLOTS, [T.StringType(), T.LongType(), T.DoubleType()])])


def events_folded(event_params: DataFrame) -> DataFrame:
    """One row per event: its user, time and name, and a map from parameter name to
    its (string, int, float) values. Two aggregation levels: per (event, parameter),
    then per event, so no event's rows are ever gathered as a list of raw rows."""
    per_param = (event_params.groupBy("event_id", "param_name")
                 .agg(F.min(F.struct("event_time", "user_id", "event_name")).alias("_head"),
                      F.count(F.lit(1)).alias("_rows"),
                      F.min(F.struct(*SLOTS)).alias("_value")))
    entry = F.when(F.col("param_name").isNotNull(),
                   F.struct(F.col("param_name").alias("key"), F.col("_value").alias("value")))
    return (per_param.groupBy("event_id")
            .agg(F.min("_head").alias("_head"), F.sum("_rows").alias("rows"),
                 F.collect_list(entry).alias("_entries"))
            .select("event_id", F.col("_head.user_id").alias("user_id"),
                    F.col("_head.event_time").alias("event_time"),
                    F.col("_head.event_name").alias("event_name"),
                    F.map_from_entries("_entries").cast(T.MapType(T.StringType(), PARAM_VALUE)).alias("params"),
                    "rows"))


SIZE_BY_TYPE = {
    T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8, T.IntegerType: 4, T.DateType: 4,
    T.BooleanType: 1,
}


def value_bytes(field: T.StructField) -> F.Column:
    """Size model of one value: UTF-8 bytes for text, a fixed width otherwise, 0 for NULL."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return F.coalesce(F.octet_length(c).cast("bigint"), F.lit(0).cast("bigint"))
    width = SIZE_BY_TYPE[type(field.dataType)]
    return F.when(c.isNotNull(), F.lit(width).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def scan_footprint(table: DataFrame, time_col: str, start: dt.date, end: dt.date,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Per UTC date in range and column: rows, non-NULL values and bytes by the size
    model. One scan and one aggregate; later estimates are sums over this profile."""
    fields = [f for f in table.schema.fields if columns is None or f.name in columns]
    rows = table.where(within_dates(time_col, start, end))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in fields:
        aggs += [F.count(F.col(f.name)).alias(f"n__{f.name}"), F.sum(value_bytes(f)).alias(f"b__{f.name}")]
    per_day = rows.groupBy(utc_date(time_col).alias("event_date")).agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n__{f.name}").alias("non_null"),
                 F.col(f"b__{f.name}").alias("bytes")) for f in fields]))
    return per_day.select("event_date", "rows", stacked).select(
        "event_date", "column_name", "rows", "non_null", "bytes")


def gib(bytes_col: str | F.Column = "bytes") -> F.Column:
    """Bytes as GiB (bytes / 1024^3)."""
    c = F.col(bytes_col) if isinstance(bytes_col, str) else bytes_col
    return c / F.lit(1024.0 ** 3)


def covered_sizes(covered: dict[str, list[DataFrame]]) -> DataFrame:
    """Rows, bytes by the size model and GiB of the tables that each query covers: ``query, rows, bytes, gib``."""
    sizes = None
    for query, tables in covered.items():
        for table in tables:
            size = sum((value_bytes(f) for f in table.schema.fields), F.lit(0).cast("bigint"))
            row = table.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).withColumn("query", F.lit(query))
            sizes = row if sizes is None else sizes.unionByName(row)
    return (sizes.groupBy("query").agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes"))
            .withColumn("gib", gib("bytes")))

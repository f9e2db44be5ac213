"""Players across all tables: daily activity, nicknames and the erasure of players."""

from __future__ import annotations

import re
import unicodedata
import uuid
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T, Window

from payscope.functions.expressions import money, nan_to_null, utc_date
from payscope.operators.quality import dedup_purchases, parse_user_key
from payscope.sources.sinks import rename_folder
from payscope.sources.tables import table_path

#: Characters with Unicode's White_Space property.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

DAY_SUMS = {"events": "bigint", "ad_revenue": "double", "shows": "bigint", "clicks": "bigint", "purchases": "bigint",
            "revenue": "decimal(38,6)"}


def player_days(users: DataFrame, purchases: DataFrame, offer_events: DataFrame, event_params: DataFrame) -> DataFrame:
    """One row per player and UTC date with any event, offer event or purchase.

    Each log is summed per player and date on its own; the sums are stacked and added up, so the
    logs are never joined. Repeated rows of the logs count once, and so does each purchase. NULL
    and NaN amounts add nothing. Players missing from ``users`` have no retention day.
    """
    day = ["user_id", utc_date("event_time").alias("activity_date")]
    played = event_params.groupBy(*day).agg(F.countDistinct("event_id").alias("events"))
    ads = (event_params.where((F.col("event_name") == "AdImpression") & (F.col("param_name") == "ad_revenue")).distinct()
           .groupBy(*day).agg(F.sum(nan_to_null("float_value")).alias("ad_revenue")))
    offers = (offer_events.distinct()
              .groupBy(*day).agg(F.count(F.when(F.col("event_name") == "ActivateOffer", 1)).alias("shows"),
                                 F.count(F.when(F.col("event_name") == "ClickOffer", 1)).alias("clicks")))
    bought = (dedup_purchases(purchases).groupBy(*day)
              .agg(F.count(F.lit(1)).alias("purchases"), F.sum(money(nan_to_null("usd_value"))).alias("revenue")))
    stacked = played
    for part in (ads, offers, bought):
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    days = stacked.groupBy("user_id", "activity_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in DAY_SUMS.items()])
    so_far = Window.partitionBy("user_id").orderBy("activity_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("revenue_to_date", F.sum("revenue").over(so_far))
            .join(users.select("user_id", "registration_date"), "user_id", "left")
            .select("user_id", "activity_date", F.datediff("activity_date", "registration_date").alias("retention_day"),
                    "events", "ad_revenue", "shows", "clicks", "purchases", F.col("revenue").cast("double").alias("revenue"),
                    F.col("revenue_to_date").cast("double").alias("revenue_to_date")))


def search_text(name: str) -> str:
    """The name composed (NFC), in lower case, without outer and with single inner spaces."""
    return WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", name).lower()).strip(" ")


@F.pandas_udf(T.StringType())
def _search_key(names: pd.Series) -> pd.Series:
    return names.map(search_text)


def nickname_index(event_params: DataFrame, param: str = "nickname") -> DataFrame:
    """One row per search key and player: the nickname as last written, when it was first and last used, and
    whether it is the player's latest.

    The log shrinks to one row per player and spelling first, and keys are computed once per distinct spelling.
    """
    used = (event_params.where((F.col("param_name") == param) & F.col("string_value").isNotNull())
            .groupBy("user_id", F.col("string_value").alias("nickname"))
            .agg(F.min("event_time").alias("first_used"), F.max("event_time").alias("last_used")))
    keys = used.select("nickname").distinct().withColumn("search_key", _search_key("nickname")).where(F.col("search_key") != "")
    latest = F.min(F.struct((-F.unix_micros("last_used")).alias("_order"), "nickname"))
    index = (used.join(keys, "nickname").groupBy("search_key", "user_id")
             .agg(latest.alias("_latest"), F.min("first_used").alias("first_used"), F.max("last_used").alias("last_used")))
    newest = index.groupBy("user_id").agg(F.max("last_used").alias("_newest"))
    return index.join(newest, "user_id").select("search_key", "user_id", F.col("_latest.nickname").alias("nickname"), "first_used", "last_used",
                                                (F.col("last_used") == F.col("_newest")).alias("is_current"))


PLAYER_TABLES = ("app_users", "ab_assignments", "iap_purchases", "offer_events", "event_params")


def erase_players(spark: SparkSession, location: str, output: str, user_ids: DataFrame | Sequence[int] | None = None) -> DataFrame:
    """Copy the five tables at ``location`` to the new folder ``output`` without the listed players' rows,
    and report per table what was removed.

    ``user_ids`` is a list, or a DataFrame with ``user_id``; by default all test accounts. The tables are written
    beside ``output`` and appear there together in one rename, so a stopped run publishes nothing. The
    inputs stay as they are, and all other rows are copied unchanged, with all their columns.
    """
    tables = {name: spark.read.parquet(table_path(location, name)) for name in PLAYER_TABLES}
    if user_ids is None:
        user_ids = tables["app_users"].where("is_test_user")
    elif not isinstance(user_ids, DataFrame):
        user_ids = spark.createDataFrame([(i,) for i in user_ids], "user_id bigint")
    listed = user_ids.select(F.col("user_id").cast("bigint").alias("_player")).where(F.col("_player").isNotNull()).distinct()
    draft = f"{output.rstrip('/')}-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.join(listed, _player(table) == F.col("_player"), "left_anti").write.parquet(table_path(draft, name))
    rename_folder(spark, draft, output)
    report = None
    for name, table in tables.items():
        removed = table.join(listed, _player(table) == F.col("_player")).agg(
            F.count(F.lit(1)).alias("rows_removed"), F.countDistinct("_player").alias("players_removed"))
        kept = spark.read.schema(table.schema).parquet(table_path(output, name))
        row = removed.select(F.lit(name).alias("table_name"), table.select(F.count(F.lit(1))).scalar().alias("rows_before"), "rows_removed",
                             kept.select(F.count(F.lit(1))).scalar().alias("rows_after"), "players_removed")
        report = row if report is None else report.unionByName(row)
    return report


def _player(table: DataFrame):
    """The player whom a row belongs to. Assignments hold ids as text, some of them padded."""
    return parse_user_key(table["user_id"]) if isinstance(table.schema["user_id"].dataType, T.StringType) else table["user_id"]

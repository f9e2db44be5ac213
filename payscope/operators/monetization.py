"""Spend and engagement roll-ups: top spenders, the cohort payback triangle, offer
transitions and classic retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, Window

from payscope.functions.expressions import MONEY, money, utc_date
from payscope.functions.sequences import next_in_order
from payscope.operators.event_log import active_user_days
from payscope.operators.quality import unique_purchases


def valued_purchases(purchases: DataFrame) -> DataFrame:
    """Distinct purchases (first-received row each) with a usable amount."""
    return unique_purchases(purchases).where(F.col("usd_value").isNotNull())


def non_test_users(users: DataFrame) -> DataFrame:
    """Users whose test flag is not true (a NULL flag is kept)."""
    return users.where(F.col("is_test_user").isNull() | ~F.col("is_test_user"))


def top_spenders(purchases: DataFrame, users: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` users with the highest revenue (ties by user_id), each purchase once."""
    per_user = (valued_purchases(purchases).groupBy("user_id")
                .agg(F.sum(money("usd_value")).cast("double").alias("revenue"),
                     F.countDistinct("purchase_id").alias("purchases"),
                     F.min("event_time").alias("first_purchase_time"),
                     F.max("event_time").alias("last_purchase_time")))
    top = per_user.orderBy(F.desc("revenue"), F.asc("user_id")).limit(k)
    # top holds at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc("user_id")))
    return (top.join(users.select("user_id", "is_test_user"), "user_id", "left")
            .select(rank.alias("rank"), "user_id", "revenue", "purchases", "first_purchase_time",
                    "last_purchase_time", "is_test_user"))


def cohort_revenue_triangle(users: DataFrame, purchases: DataFrame, max_day: int = 30) -> DataFrame:
    """Cumulative revenue and payers per registration date by retention day 0..max_day."""
    people = non_test_users(users).select("user_id", "registration_date")
    sizes = people.groupBy("registration_date").agg(F.count(F.lit(1)).alias("users"))
    bought = (valued_purchases(purchases).join(people, "user_id")
              .withColumn("day", F.datediff(utc_date("event_time"), F.col("registration_date")))
              .where(F.col("day").between(0, max_day)))
    revenue = bought.groupBy("registration_date", "day").agg(F.sum(money("usd_value")).alias("_revenue"))
    first_pay = (bought.groupBy("user_id", "registration_date").agg(F.min("day").alias("day"))
                 .groupBy("registration_date", "day").agg(F.count(F.lit(1)).alias("_new_payers")))
    grid = sizes.select("registration_date", "users",
                        F.explode(F.sequence(F.lit(0), F.lit(max_day))).alias("day"))
    running = Window.partitionBy("registration_date").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(revenue, ["registration_date", "day"], "left")
            .join(first_pay, ["registration_date", "day"], "left")
            .select("registration_date", F.col("day").cast("int").alias("day"), "users",
                    F.sum(F.coalesce("_revenue", F.lit(0).cast(MONEY))).over(running).cast("double").alias("revenue"),
                    F.sum(F.coalesce("_new_payers", F.lit(0))).over(running).alias("payers")))


def offer_transitions(purchases: DataFrame) -> DataFrame:
    """Counts of consecutive purchase pairs (from_offer, to_offer) per user, NULL
    offers kept as their own group, with each pair's share of its from_offer."""
    p = unique_purchases(purchases).select("user_id", "purchase_id", "offer_id", "event_time")
    pairs = (next_in_order(p, "user_id", ["event_time", "purchase_id"], "offer_id", "_next")
             .where(F.col("_next").isNotNull())
             .select("user_id", F.col("offer_id").alias("from_offer"), F.col("_next.v").alias("to_offer")))
    counted = (pairs.groupBy("from_offer", "to_offer")
               .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("user_id").alias("users")))
    # One row per offer pair: the window per from_offer is small.
    return counted.withColumn("share", F.col("transitions") / F.sum("transitions").over(Window.partitionBy("from_offer")))


def retention_by_registration_day(users: DataFrame, event_params: DataFrame,
                                  days: tuple[int, ...] = (1, 7, 14)) -> DataFrame:
    """Users active on retention days 1, 7 and 14 per registration date, and rates."""
    people = non_test_users(users).select("user_id", "registration_date")
    active = (active_user_days(event_params).join(people, "user_id")
              .withColumn("_d", F.datediff("event_date", "registration_date"))
              .where(F.col("_d").isin(list(days)))
              .groupBy("user_id").agg(*[F.max((F.col("_d") == d).cast("int")).alias(f"_a{d}") for d in days]))
    counts = (people.join(active, "user_id", "left").groupBy("registration_date")
              .agg(F.count(F.lit(1)).alias("users"),
                   *[F.coalesce(F.sum(f"_a{d}"), F.lit(0)).cast("bigint").alias(f"d{d}") for d in days]))
    return counts.select("registration_date", "users", *[f"d{d}" for d in days],
                         *[(F.col(f"d{d}") / F.col("users")).alias(f"d{d}_rate") for d in days])

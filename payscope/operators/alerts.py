"""Days on which a segment's key figures left their usual range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F, Window

from payscope.functions.expressions import money

HISTORY = 28  # days that say what is usual
LEAST_SPREAD = 0.000001
#: Scales a median deviation to a standard deviation of normally spread values.
NORMAL = 0.6745
METRICS = ["players", "payers", "revenue", "ad_revenue"]


def middle(values: Column) -> Column:
    """The median of a short array with an even number of values."""
    ordered = F.sort_array(values)
    return (F.get(ordered, F.lit(HISTORY // 2 - 1)) + F.get(ordered, F.lit(HISTORY // 2))) / 2


def metric_alerts(users: DataFrame, days: DataFrame, first_day: dt.date, last_day: dt.date, limit: float = 3.5) -> DataFrame:
    """One row per segment, metric and date whose value is more than ``limit`` robust deviations from the median of the 28 days before.

    Segments are the platforms and the countries of players who are no test accounts, NULL as one of its own. ``days``
    holds one row per player and active day. It is summed to one row per segment and date first; dates without players count as 0, so an outage
    shows. Only earlier dates are looked at, so later ones never change a row.
    """
    people = users.where(~F.col("is_test_user")).select("user_id", F.inline(F.array(
        *[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("segment")) for c in ("platform", "country")])))
    begin = first_day - dt.timedelta(days=HISTORY)
    found = (days.where(F.col("activity_date").between(F.lit(begin), F.lit(last_day))).join(people, "user_id")
             .groupBy("dimension", "segment", "activity_date")
             .agg(F.count(F.when(F.col("events") > 0, 1)).cast("double").alias("players"),
                  F.count(F.when(F.col("purchases") > 0, 1)).cast("double").alias("payers"),
                  F.sum(money("revenue")).cast("double").alias("revenue"), F.sum("ad_revenue").alias("ad_revenue")))
    dates = (people.select("dimension", "segment").distinct()
             .select("*", F.explode(F.sequence(F.lit(begin), F.lit(last_day))).alias("activity_date"), *[F.lit(0.0).alias(name) for name in METRICS]))
    daily = (found.unionByName(dates).groupBy("dimension", "segment", "activity_date")
             .agg(*[F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in METRICS])
             .unpivot(["dimension", "segment", "activity_date"], METRICS, "metric", "value"))
    # One row per date, so a window holds a segment's calendar.
    before = Window.partitionBy("dimension", "segment", "metric").orderBy("activity_date").rowsBetween(-HISTORY, -1)
    return (daily.withColumn("_before", F.collect_list("value").over(before)).where(F.col("activity_date") >= F.lit(first_day))
            .withColumn("expected", middle(F.col("_before")))
            .withColumn("spread", middle(F.transform("_before", lambda v: F.abs(v - F.col("expected")))))
            .where(F.col("spread") > LEAST_SPREAD)
            .withColumn("score", F.lit(NORMAL) * (F.col("value") - F.col("expected")) / F.col("spread"))
            .where(F.abs("score") > limit)
            .select("dimension", "segment", "metric", "activity_date", "value", "expected", "spread", "score"))

"""Choosing which offers keep their own report row, and bucketing the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, Window

from payscope.params import ReportParams

OTHER = "Other"


def first_purchases(facts: DataFrame, n_days: int) -> DataFrame:
    """Purchase number 1 made before retention day ``n_days`` (strict)."""
    return facts.where((F.col("purchase_number") == 1) & (F.col("retention_day") < n_days))


def filter_mature(facts: DataFrame, n_days: int) -> DataFrame:
    """Users observed for long enough: ``max_retention_day > n_days``."""
    return facts.where(F.col("max_retention_day") > n_days)


def control_candidates(facts: DataFrame, control: str, pinned) -> DataFrame:
    keep = (F.col("ab_group") == F.lit(control)) & F.col("offer_id").isNotNull()
    if pinned:
        keep = keep & ~F.col("offer_id").isin(list(pinned))
    return facts.where(keep)


def offer_counts(df: DataFrame, name: str = "first_purchases") -> DataFrame:
    """Rows per non-NULL offer_id."""
    return df.where(F.col("offer_id").isNotNull()).groupBy("offer_id").agg(F.count(F.lit(1)).alias(name))


def top_offers(facts: DataFrame, params: ReportParams) -> DataFrame:
    """The ``top_n`` most common unpinned first purchases in control, without the
    maturity filter; ties go to the lower offer_id. At most ``top_n`` rows."""
    counts = offer_counts(control_candidates(first_purchases(facts, params.n_days), params.control, params.pinned))
    top = counts.orderBy(F.desc("first_purchases"), F.asc("offer_id")).limit(params.top_n)
    # top holds at most top_n rows, so one ordered window over it is cheap.
    rank = F.row_number().over(Window.orderBy(F.desc("first_purchases"), F.asc("offer_id")))
    return top.select("offer_id", "first_purchases", rank.alias("rank"))


def bucket_offers(facts: DataFrame, top: DataFrame, params: ReportParams) -> DataFrame:
    """Add ``offer``: the offer_id when it is pinned or among the top offers, else
    ``Other`` (NULL offers included). Row count and amounts are unchanged."""
    # The top list has at most top_n rows, a proven bound, so it is broadcast.
    listed = F.broadcast(top.select("offer_id", F.lit(True).alias("_listed")))
    keep = F.col("_listed").isNotNull()
    if params.pinned:
        keep = keep | F.col("offer_id").isin(list(params.pinned))
    return (facts.join(listed, "offer_id", "left")
            .withColumn("offer", F.when(keep, F.col("offer_id")).otherwise(F.lit(OTHER)))
            .select("user_id", "offer_id", "ab_group", "usd_value", "purchase_number", "retention_day",
                    "max_retention_day", "registration_time", "event_time", "show_time", "offer"))

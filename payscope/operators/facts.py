"""The offer fact table: cohort purchases numbered per user, with calendar retention
days, and the first show of the purchased offer up to the user's first payment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from payscope.functions.expressions import (
    max_retention_day, nan_to_null, on_or_after_date, retention_day,
)
from payscope.functions.sequences import number_in_order
from payscope.params import ReportParams

SEQUENCE_COLUMNS = ["user_id", "purchase_id", "offer_id", "usd_value", "event_time", "platform",
                    "tier", "ab_group", "registration_time", "purchase_number", "retention_day",
                    "max_retention_day"]

FACT_COLUMNS = ["user_id", "offer_id", "platform", "tier", "ab_group", "usd_value",
                "purchase_number", "retention_day", "max_retention_day", "registration_time",
                "event_time", "show_time"]


def filter_events_since(df: DataFrame, since) -> DataFrame:
    """Rows dated (UTC) on or after ``since``; reaches the scan as a timestamp bound."""
    return df.where(on_or_after_date("event_time", since))


def filter_offer_shows(offer_events: DataFrame, show_event: str = "ActivateOffer") -> DataFrame:
    """Offer events that count as a show of a known offer."""
    return offer_events.where((F.col("event_name") == F.lit(show_event)) & F.col("offer_id").isNotNull())


def cohort_purchases(purchases: DataFrame, cohort: DataFrame) -> DataFrame:
    """Purchases of cohort users, once per matching cohort row, with the user's
    platform, tier, arm and registration."""
    c = cohort.select("user_id", "platform", "tier", "ab_group", "registration_date", "registration_time")
    return purchases.join(c, "user_id", "inner")


PURCHASE_ORDER = ["event_time", "purchase_id", "offer_id", "usd_value", "ab_group"]


def number_purchases(df: DataFrame, first_payment_as: str | None = None, further: Sequence[str] = ()) -> DataFrame:
    """``purchase_number``: each user's rows numbered from 1 in time order (ties by
    purchase_id, offer_id, usd_value and ab_group, NULLs first). Numbered per (user,
    day) and offset by the user's earlier days, so a heavy buyer is not one task.
    ``first_payment_as`` also names a column with the user's earliest purchase time;
    ``further`` columns settle what ties are left."""
    return number_in_order(df, "user_id", [*PURCHASE_ORDER, *further], "purchase_number", first_payment_as)


def purchase_sequence(purchases: DataFrame, cohort: DataFrame, params: ReportParams,
                      with_first_payment: bool = False, further: Sequence[str] = ()) -> DataFrame:
    """Cohort purchases numbered per user in time order.

    Purchases dated (UTC) on or after ``events_since`` join every cohort row of their
    user, so a user in two pooled experiments has each purchase twice; numbering runs
    once over both copies. Ties in time are broken by purchase_id, offer_id, usd_value
    and ab_group (NULLs first). NaN amounts become NULL. ``first_payment`` -- the
    user's earliest purchase -- comes from the same window when asked for. ``further``
    purchase columns are kept, and settle remaining ties.
    """
    p = (filter_events_since(purchases, params.events_since)
         .select("user_id", "purchase_id", "offer_id", nan_to_null("usd_value").alias("usd_value"),
                 "event_time", *further))
    seq = (number_purchases(cohort_purchases(p, cohort), "first_payment" if with_first_payment else None, further)
           .withColumn("retention_day", retention_day("event_time"))
           .withColumn("max_retention_day", max_retention_day(params.as_of)))
    cols = [*SEQUENCE_COLUMNS, *further]
    if with_first_payment:
        cols.append("first_payment")
    return seq.select(*cols)


def first_payment_time(sequence: DataFrame) -> DataFrame:
    """Earliest purchase time per user."""
    return sequence.groupBy("user_id").agg(F.min("event_time").alias("first_payment"))


def first_show_time(offer_events: DataFrame, params: ReportParams) -> DataFrame:
    """Earliest show per user and offer (non-NULL offers, on or after ``events_since``).

    Taking the minimum first shrinks the offer log to one row per user and offer
    before it meets the payers: the earliest show at or before a cut-off is the
    earliest show, kept only if it is at or before the cut-off.
    """
    shows = filter_events_since(filter_offer_shows(offer_events, params.show_event), params.events_since)
    return shows.groupBy("user_id", "offer_id").agg(F.min("event_time").alias("show_time"))


def shows_before_payment(first_shows: DataFrame, first_payments: DataFrame) -> DataFrame:
    """Keep a user's first show of an offer if it is at or before their first payment."""
    return (first_shows.join(first_payments, "user_id", "inner")
            .where(F.col("show_time") <= F.col("first_payment"))
            .select("user_id", "offer_id", "show_time"))


def first_exposures(offer_events: DataFrame, sequence: DataFrame, params: ReportParams) -> DataFrame:
    """Per cohort payer and offer, the earliest show no later than the first payment."""
    if "first_payment" in sequence.columns:
        payers = sequence.where(F.col("purchase_number") == 1).select("user_id", "first_payment")
    else:
        payers = first_payment_time(sequence)
    return shows_before_payment(first_show_time(offer_events, params), payers)


def filter_retention_horizon(df: DataFrame, horizon: int) -> DataFrame:
    """Days 0 to ``horizon`` inclusive; applied after numbering."""
    return df.where(F.col("retention_day").between(0, horizon))


def attach_first_show(purchases: DataFrame, exposures: DataFrame) -> DataFrame:
    """Left join on user and offer: never shown (or NULL offer) gives NULL show_time."""
    return purchases.join(exposures, ["user_id", "offer_id"], "left")


def offer_facts(users: DataFrame, assignments: DataFrame, purchases: DataFrame,
                offer_events: DataFrame, params: ReportParams, further: Sequence[str] = ()) -> DataFrame:
    """The report's fact table (lazy), with ``further`` columns of the purchases; persist or write it before reusing it."""
    from payscope.operators.cohort import experiment_cohort

    cohort = experiment_cohort(users, assignments, params)
    seq = purchase_sequence(purchases, cohort, params, with_first_payment=True, further=further)
    exposures = first_exposures(offer_events, seq, params)
    kept = filter_retention_horizon(seq, params.horizon)
    return attach_first_show(kept, exposures).select(*FACT_COLUMNS, *further)

"""Which sequences of events most often come before a player's first payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from payscope.operators.quality import dedup_purchases
from payscope.sources.sinks import materialize


def first_payments(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """``user_id`` and ``paid_at``, the time of the earliest purchase, for players who are no test accounts."""
    players = users.where(~F.col("is_test_user")).select("user_id")
    return (dedup_purchases(purchases).join(players, "user_id", "left_semi")
            .groupBy("user_id").agg(F.min("event_time").alias("paid_at")))


def paths_to_first_payment(users: DataFrame, purchases: DataFrame, offer_events: DataFrame, event_params: DataFrame,
                           min_share: float = 0.1, most_steps: int = 4) -> DataFrame:
    """``step_1`` to ``step_<most_steps>``, ``players`` and ``share`` of every path that ``min_share`` of all payers took.

    A payer took a path if events of these names happened in this order, at strictly increasing times
    before the first payment. Other events may lie between.

    A path can only be common if the path without its last step is, so paths grow by one step at a time and rare ones
    are dropped. A payer's earliest time to complete a path is all that its next step needs: one row per
    payer and common path, joined to the payer's later events, of which the earliest of each name counts.
    """
    payers = materialize(first_payments(users, purchases))
    total = payers.count()
    # The log repeats an event for each of its parameters.
    played = event_params.groupBy("event_id").agg(F.min(F.struct("event_time", "user_id", "event_name")).alias("_event")).select("_event.*")
    events = (played.unionByName(offer_events.select("user_id", "event_name", "event_time"))
              .where(F.col("event_name").isNotNull()).join(payers, "user_id").where(F.col("event_time") < F.col("paid_at"))
              .select("user_id", "event_name", "event_time").distinct())
    names = events.groupBy("event_name").agg(F.countDistinct("user_id").alias("players")).where(F.col("players") >= min_share * total)
    events = materialize(events.join(names.select("event_name"), "event_name", "left_semi"))

    steps = [f"step_{i}" for i in range(1, most_steps + 1)]
    reached = payers.select("user_id", F.lit(None).cast("timestamp").alias("reached"))
    found = None
    for n, step in enumerate(steps, 1):
        later = events.select("user_id", F.col("event_name").alias(step), "event_time")
        reached = (reached.join(later, "user_id").where(F.col("reached").isNull() | (F.col("event_time") > F.col("reached")))
                   .groupBy("user_id", *steps[:n]).agg(F.min("event_time").alias("reached")))
        reached = materialize(reached)
        common = reached.groupBy(*steps[:n]).agg(F.count(F.lit(1)).alias("players")).where(F.col("players") >= min_share * total)
        found = common if found is None else found.unionByName(common, allowMissingColumns=True)
        reached = reached.join(common.select(steps[:n]), steps[:n], "left_semi")
    return found.select(*steps, "players", (F.col("players") / total).alias("share"))

"""Which offers to show each player next, learned from what players bought and clicked.

What a player buys depends on what they bought and clicked last, so purchases are counted by the buyer's
state just before. A player is ranked by their own state today. States are few, as they are made of
offers, so offers are ranked once per state and not once per player.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F, Window

from payscope.functions.sequences import latest_before, next_in_order
from payscope.operators.quality import dedup_purchases
from payscope.sources.sinks import materialize

NONE = ""  # nothing bought or clicked yet
SIDES = ["bought", "clicked"]


def _clicked(new: Column, offer: str) -> Column:
    """The state of a player by their last click. Those who have paid before buy other things after the same click."""
    return F.concat(F.when(new, F.lit("new ")).otherwise(F.lit("known ")), F.coalesce(offer, F.lit(NONE)))


def _last_offer(events: DataFrame, name: str) -> DataFrame:
    return events.groupBy("user_id").agg(F.max(F.struct("event_time", "offer_id"))["offer_id"].alias(name))


def recommend_offers(users: DataFrame, purchases: DataFrame, offer_events: DataFrame, cutoff: dt.datetime,
                     per_player: int = 3, prior: float = 50.0, click_event: str = "ClickOffer") -> DataFrame:
    """``user_id, rank, offer_id, score``: the ``per_player`` offers that each player is most likely to buy next.

    Players are those registered before ``cutoff`` and no test accounts; nothing at or after it is read. The score is a
    probability: how often players bought the offer after the same last purchase, and after the same last click, each mixed
    with how often it is bought at all in a first or a later purchase, which counts as ``prior`` purchases. So states that
    were hardly ever seen, and players who never did anything, get the offers that sell best.
    """
    players = users.where(~F.col("is_test_user") & (F.col("registration_time") < F.lit(cutoff))).select("user_id")
    sold = purchases.where((F.col("event_time") < F.lit(cutoff)) & F.col("offer_id").isNotNull())
    bought = materialize(dedup_purchases(sold).join(players, "user_id", "left_semi").select("purchase_id", "user_id", "offer_id", "event_time"))
    clicks = (offer_events.where((F.col("event_time") < F.lit(cutoff)) & (F.col("event_name") == click_event) & F.col("offer_id").isNotNull())
              .select("user_id", "offer_id", "event_time").join(players, "user_id", "left_semi"))

    following = next_in_order(bought, "user_id", ["event_time", "purchase_id"], "offer_id").where(F.col("next").isNotNull())
    first = bought.groupBy("user_id").agg(F.min(F.struct("event_time", "purchase_id", "offer_id"))["offer_id"].alias("offer"))
    after = (following.select(F.col("offer_id").alias("state"), F.col("next.v").alias("offer"))
             .unionByName(first.select(F.lit(NONE).alias("state"), "offer")))
    clicked = (latest_before(bought, clicks, ["user_id"], "offer_id").join(bought.groupBy("user_id").agg(F.min("event_time").alias("_first")), "user_id")
               .select(_clicked(F.col("event_time") == F.col("_first"), "latest.offer_id").alias("state"), F.col("offer_id").alias("offer")))
    counts = materialize(after.withColumn("side", F.lit("bought")).unionByName(clicked.withColumn("side", F.lit("clicked")))
                         .groupBy("side", "state", "offer").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("side", "state").agg(F.sum("n").alias("seen"))

    # Every offer ever sold, with its share of first and of later purchases: one row per offer and kind.
    by_kind = counts.where("side = 'bought'").groupBy("offer", (F.col("state") == NONE).alias("new")).agg(F.sum("n").alias("n"))
    offers = sold.select(F.col("offer_id").alias("offer"), F.explode(F.array(F.lit(True), F.lit(False))).alias("new")).distinct()
    of_kind = Window.partitionBy("new")
    popular = (offers.join(by_kind, ["offer", "new"], "left").fillna(0, subset=["n"])
               .withColumn("usual", (F.col("n") + 1) / F.sum(F.col("n") + 1).over(of_kind))
               .withColumn("place", F.row_number().over(of_kind.orderBy(F.desc("usual"), "offer"))))

    states = players
    for side, events in zip(SIDES, (bought, clicks), strict=True):
        states = states.join(_last_offer(events, side), "user_id", "left").fillna(NONE, subset=[side])
    states = materialize(states.withColumn("clicked", _clicked(F.col("bought") == NONE, "clicked")))
    kinds = states.select(*SIDES).distinct().withColumn("new", F.col("bought") == NONE)
    for side in SIDES:
        seen = totals.where(F.col("side") == side).select(F.col("state").alias(side), F.col("seen").alias(f"{side}_seen"))
        kinds = kinds.join(seen, side, "left").fillna(0, subset=[f"{side}_seen"])
    # An offer that neither side has seen sells best if it is among the usual ones, so no other needs a score.
    scored = kinds.join(popular.where(F.col("place") <= per_player).select("new", "offer"), "new").withColumn("own", F.lit(0.0))
    for side in SIDES:
        found = counts.where(F.col("side") == side).select(F.col("state").alias(side), "offer", "n")
        scored = scored.unionByName(kinds.join(found, side).withColumn("own", F.col("n") / (F.col(f"{side}_seen") + prior)).drop("n"))
    unseen = sum(F.lit(prior) / (F.col(f"{side}_seen") + prior) for side in SIDES)
    scored = (scored.groupBy(*kinds.columns, "offer").agg(F.sum("own").alias("own")).join(popular.select("new", "offer", "usual"), ["new", "offer"])
              .select(*SIDES, "offer", ((F.col("own") + unseen * F.col("usual")) / len(SIDES)).alias("score")))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*SIDES).orderBy(F.desc("score"), "offer"))).where(F.col("rank") <= per_player)
    lists = best.groupBy(*SIDES).agg(F.sort_array(F.collect_list(F.struct("rank", "offer", "score"))).alias("ranked"))
    return states.join(lists, SIDES).select("user_id", F.inline("ranked")).select("user_id", "rank", F.col("offer").alias("offer_id"), "score")

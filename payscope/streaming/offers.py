"""Streams over the offer pop-up log: first and last show per user and offer, and the
daily show-click-close funnel per offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from payscope.functions.expressions import utc_date
from payscope.streaming.common import BatchLog, run_available, touched_history


def first_shows_stream(offer_events: DataFrame, checkpoint: str, sink: str,
                       show_event: str = "ActivateOffer") -> DataFrame:
    """Per user and offer: first and last show time and the number of shows.

    min, max and count are plain streaming aggregates, so Spark's state store keeps
    them; each micro-batch writes the keys it updated, and the current table is the
    newest row per key.
    """
    shows = offer_events.where((F.col("event_name") == show_event) & F.col("offer_id").isNotNull())
    agg = (shows.groupBy("user_id", "offer_id")
           .agg(F.min("event_time").alias("first_show_time"), F.max("event_time").alias("last_show_time"),
                F.count(F.lit(1)).alias("shows")))
    log = BatchLog(offer_events.sparkSession, sink)
    query = (agg.writeStream.outputMode("update")
             .foreachBatch(lambda df, batch_id: log.append(df, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    cur = log.current(["user_id", "offer_id"])
    if cur is None:
        return offer_events.sparkSession.createDataFrame(
            [], "user_id bigint, offer_id string, first_show_time timestamp, last_show_time timestamp, shows bigint")
    return cur.select("user_id", "offer_id", "first_show_time", "last_show_time", "shows")


def offer_funnel_stream(offer_events: DataFrame, checkpoint: str, root: str) -> DataFrame:
    """Per offer (NULL its own group) and UTC date: shows, clicks, closes and distinct
    shown users. Each batch logs its per-(offer, date, user) counts; the days it
    touched are recomputed from that log, so late rows update their own day."""
    spark = offer_events.sparkSession
    counts = BatchLog(spark, f"{root}/counts")
    results = BatchLog(spark, f"{root}/results")
    keys = ["offer_id", "event_date"]
    name = F.col("event_name")

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_user = (batch.groupBy("offer_id", utc_date("event_time").alias("event_date"), "user_id")
                    .agg(F.count(F.when(name == "ActivateOffer", 1)).alias("shows"),
                         F.count(F.when(name == "ClickOffer", 1)).alias("clicks"),
                         F.count(F.when(name == "CloseOffer", 1)).alias("closes"))
                    .persist())
        counts.append(per_user, batch_id, partition_by=["event_date"], spread_by=["user_id"])
        touched = touched_history(counts.read(upto=batch_id), per_user, keys)
        day = (touched.groupBy(*keys)
               .agg(F.sum("shows").alias("shows"), F.sum("clicks").alias("clicks"), F.sum("closes").alias("closes"),
                    F.countDistinct(F.when(F.col("shows") > 0, F.col("user_id"))).alias("shown_users")))
        results.append(day, batch_id)
        per_user.unpersist()

    run_available(offer_events, checkpoint, handle)
    cur = results.current(keys)
    if cur is None:
        return spark.createDataFrame([], "offer_id string, event_date date, shows bigint, clicks bigint, "
                                         "closes bigint, shown_users bigint")
    return cur.select("offer_id", "event_date", F.col("shows").cast("bigint"), F.col("clicks").cast("bigint"),
                      F.col("closes").cast("bigint"), "shown_users")

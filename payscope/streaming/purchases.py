"""Streams over store purchases: each purchase passed on once, daily revenue per
store, live revenue per experiment arm, and each buyer's first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from payscope.functions.expressions import MONEY, money, nan_to_null, utc_date
from payscope.operators.quality import DELIVERY_ORDER, PURCHASE_COLUMNS
from payscope.streaming.common import BatchLog, run_available, touched_history, user_bucket

FIRST_PAYMENT_ORDER = ["event_time", "purchase_id", "received_time", "offer_id", "usd_value", "user_id"]


def first_deliveries(purchases: DataFrame) -> DataFrame:
    """The stream of purchases that were never delivered before, each with its first-received row.

    Spark's state store keeps what it has seen by purchase_id, so a batch costs the same however old the log
    is. All rows of a micro-batch share its time, also when it is replayed: a purchase is new if the
    first and the last batch that had it are the same. For ``update`` mode.
    """
    others = [c for c in PURCHASE_COLUMNS if c not in DELIVERY_ORDER and c != "purchase_id"]
    seen = purchases.withColumn("_batch", F.current_timestamp()).groupBy("purchase_id").agg(
        F.min(F.struct(*DELIVERY_ORDER, *others)).alias("_first"), F.min("_batch").alias("_since"), F.max("_batch").alias("_until"))
    return (seen.where(F.col("_since") == F.col("_until"))
            .select("purchase_id", *[F.col(f"_first.{c}").alias(c) for c in PURCHASE_COLUMNS[1:]]))


def dedup_purchases_stream(purchases: DataFrame, checkpoint: str, sink: str) -> DataFrame:
    """Pass each purchase_id on once, as first received, appending to ``sink``.

    Returns the sink's rows after the stream has processed all available input.
    """
    log = BatchLog(purchases.sparkSession, sink)
    run_available(first_deliveries(purchases), checkpoint, log.append, "update")
    out = log.read()
    return out.select(*PURCHASE_COLUMNS) if out is not None else _empty(purchases)


def _empty(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], df.schema)


def daily_revenue_stream(purchases: DataFrame, checkpoint: str, root: str) -> DataFrame:
    """Running revenue, purchases and buyers per UTC event date and store, each
    purchase counted once with its first-received row; late purchases update the day
    they belong to."""
    spark = purchases.sparkSession
    deliveries = BatchLog(spark, f"{root}/deliveries")
    results = BatchLog(spark, f"{root}/results")
    keys = ["event_date", "store"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("event_date", utc_date("event_time")).persist()
        deliveries.append(new, batch_id, partition_by=["event_date"], spread_by=["purchase_id"])
        touched = touched_history(deliveries.read(upto=batch_id), new, keys)
        day = (touched.groupBy(*keys)
               .agg(F.countDistinct("purchase_id").alias("purchases"), F.countDistinct("user_id").alias("buyers"),
                    F.coalesce(F.sum(money(nan_to_null("usd_value"))), F.lit(0).cast(MONEY)).cast("double")
                    .alias("revenue")))
        results.append(day, batch_id)
        new.unpersist()

    run_available(first_deliveries(purchases), checkpoint, handle, "update")
    cur = results.current(keys)
    if cur is None:
        return spark.createDataFrame([], "event_date date, store string, purchases bigint, buyers bigint, revenue double")
    return cur.select("event_date", "store", "purchases", "buyers", "revenue")


def arm_revenue_stream(purchases: DataFrame, arms: DataFrame, checkpoint: str, root: str) -> DataFrame:
    """Live revenue per experiment arm and UTC event date: each purchase once, joined
    to every (non-conflicted) arm of its user, counted from the arm's assignment on."""
    spark = purchases.sparkSession
    deliveries = BatchLog(spark, f"{root}/deliveries")
    results = BatchLog(spark, f"{root}/results")
    keys = ["experiment_id", "ab_group", "event_date"]
    arm_rows = arms.where(~F.col("conflicted")).select("user_id", "experiment_id", "ab_group", "assigned_time")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("event_date", utc_date("event_time")).persist()
        deliveries.append(new, batch_id, partition_by=["event_date"], spread_by=["purchase_id"])
        touched = touched_history(deliveries.read(upto=batch_id), new, ["event_date"])
        agg = (touched.join(arm_rows, "user_id").where(F.col("event_time") >= F.col("assigned_time"))
               .groupBy(*keys)
               .agg(F.countDistinct("purchase_id").alias("purchases"), F.countDistinct("user_id").alias("buyers"),
                    F.coalesce(F.sum(money(nan_to_null("usd_value"))), F.lit(0).cast(MONEY)).cast("double")
                    .alias("revenue")))
        results.append(agg, batch_id)
        new.unpersist()

    run_available(first_deliveries(purchases), checkpoint, handle, "update")
    cur = results.current(keys)
    if cur is None:
        return spark.createDataFrame([], "experiment_id string, ab_group string, event_date date, purchases bigint, "
                                         "buyers bigint, revenue double")
    return cur.select(*keys, "purchases", "buyers", "revenue")


def first_payment_stream(purchases: DataFrame, checkpoint: str, root: str) -> DataFrame:
    """Each buyer's first purchase (earliest event time, then smaller purchase_id, then
    earlier arrival) and their distinct purchases, kept current as rows arrive; a late
    earlier purchase replaces the first one."""
    spark = purchases.sparkSession
    rows = BatchLog(spark, f"{root}/rows")
    results = BatchLog(spark, f"{root}/results")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Within a batch each (user, purchase) keeps only the row that sorts first in
        # first-payment order: the others can never be the user's first purchase, and
        # the user's set of purchase ids is unchanged. The rows feed three actions, so
        # they are kept for the length of the batch.
        firsts = (batch.groupBy("user_id", "purchase_id")
                  .agg(F.min(F.struct(*FIRST_PAYMENT_ORDER)).alias("_row"))
                  .select("_row.*")
                  .withColumn("user_bucket", user_bucket()).persist())
        rows.append(firsts, batch_id, partition_by=["user_bucket"], spread_by=["user_id"])
        touched = touched_history(rows.read(upto=batch_id), firsts, ["user_id"], "user_bucket")
        per_user = (touched.groupBy("user_id")
                    .agg(F.min(F.struct(*FIRST_PAYMENT_ORDER)).alias("_first"),
                         F.countDistinct("purchase_id").alias("purchases")))
        results.append(per_user.select(
            "user_id", F.col("_first.purchase_id").alias("first_purchase_id"),
            F.col("_first.event_time").alias("first_purchase_time"),
            F.col("_first.offer_id").alias("first_offer_id"),
            F.col("_first.usd_value").alias("first_usd_value"), "purchases"), batch_id)
        firsts.unpersist()

    run_available(purchases, checkpoint, handle)
    cur = results.current(["user_id"])
    if cur is None:
        return spark.createDataFrame([], "user_id bigint, first_purchase_id bigint, first_purchase_time timestamp, "
                                         "first_offer_id string, first_usd_value double, purchases bigint")
    return cur.select("user_id", "first_purchase_id", "first_purchase_time", "first_offer_id", "first_usd_value",
                      "purchases")

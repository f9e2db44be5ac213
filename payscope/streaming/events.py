"""Streams over the event-parameter log: hourly activity per user, an exactly-once
date-partitioned landing table, and sessions kept current as late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, Window

from payscope.functions.expressions import utc_date
from payscope.operators.event_log import user_sessions
from payscope.streaming.common import BatchLog, run_available, user_bucket, with_history

HOUR = 3_600_000_000  # microseconds
HOURLY = ["user_id", "window_start"]


def hourly_counts(per_event: DataFrame) -> DataFrame:
    """Per user and hour: distinct events, rows and distinct event names, from rows counted per event and name.

    An event counts where it has its first name. Only names are then left to tell apart, so
    Spark need not hold a copy of each row for each of the two distinct counts.
    """
    names_of_event = Window.partitionBy(*HOURLY, "event_id").orderBy("event_name")
    counts = F.col("event_id").isNotNull() & (F.row_number().over(names_of_event) == 1)
    return (per_event.withColumn("_counts", counts).groupBy(*HOURLY)
            .agg(F.count_if("_counts").alias("events"), F.sum("rows").cast("bigint").alias("rows"),
                 F.countDistinct("event_name").alias("event_names")))


def hourly_activity_stream(event_params: DataFrame, checkpoint: str, root: str) -> DataFrame:
    """Per user and UTC clock hour: distinct events, rows and distinct event names.
    Late rows (even a week late) update their own hour."""
    spark = event_params.sparkSession
    log = BatchLog(spark, f"{root}/events")
    results = BatchLog(spark, f"{root}/results")

    def handle(batch: DataFrame, batch_id: int) -> None:
        hour_start = F.timestamp_micros(F.floor(F.unix_micros("event_time") / F.lit(HOUR)) * F.lit(HOUR))
        per_event = (batch.withColumn("window_start", hour_start)
                     .groupBy("user_id", "window_start", "event_id", "event_name")
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .withColumn("event_date", utc_date("window_start"))
                     .persist())
        log.append(per_event, batch_id, partition_by=["event_date"], spread_by=["user_id"])
        touched = with_history(log, batch_id, per_event, [*HOURLY, "event_date"])
        results.append(hourly_counts(touched), batch_id)
        per_event.unpersist()

    run_available(event_params, checkpoint, handle)
    cur = results.current(HOURLY)
    if cur is None:
        return spark.createDataFrame([], "user_id bigint, window_start timestamp, events bigint, rows bigint, "
                                         "event_names bigint")
    return cur.select("user_id", "window_start", "events", "rows", "event_names")


def land_event_params(event_params: DataFrame, checkpoint: str, sink: str) -> DataFrame:
    """Land every row exactly once under its UTC event date with Spark's file sink,
    whose commit log makes restarts neither lose nor repeat files. Returns the rows,
    distinct events and distinct users per landed date."""
    landed = event_params.withColumn("event_date", utc_date("event_time"))
    query = (landed.writeStream.format("parquet").partitionBy("event_date")
             .option("path", sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    stored = event_params.sparkSession.read.parquet(sink)
    return (stored.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("event_id").alias("events"),
                 F.countDistinct("user_id").alias("users")))


def sessions_stream(event_params: DataFrame, checkpoint: str, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per user, kept equal to the batch definition over everything seen so
    far: each micro-batch re-sessionizes only the users it touched, from a log of
    their (time, event) pairs, so a late event that fills a pause merges sessions."""
    spark = event_params.sparkSession
    log = BatchLog(spark, f"{root}/events")
    results = BatchLog(spark, f"{root}/results")

    def handle(batch: DataFrame, batch_id: int) -> None:
        pairs = (batch.select("user_id", "event_time", "event_id").distinct()
                 .withColumn("user_bucket", user_bucket()).persist())
        log.append(pairs, batch_id, partition_by=["user_bucket"], spread_by=["user_id"])
        history = with_history(log, batch_id, pairs, ["user_id"], "user_bucket")
        results.append(user_sessions(history, gap_seconds), batch_id)
        pairs.unpersist()

    run_available(event_params, checkpoint, handle)
    log_rows = results.read()
    if log_rows is None:
        return spark.createDataFrame([], "user_id bigint, session_start timestamp, session_end timestamp, "
                                         "events bigint, duration_seconds bigint")
    # A user's sessions are replaced as a whole: keep each user's newest batch.
    newest_first = Window.partitionBy("user_id").orderBy(F.desc("batch_id"))
    return (log_rows.withColumn("_age", F.rank().over(newest_first)).where(F.col("_age") == 1)
            .select("user_id", "session_start", "session_end", "events", "duration_seconds"))

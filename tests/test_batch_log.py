"""The batch log after interrupted writes and empty batches."""

import os
import tempfile

from payscope.streaming.common import BatchLog, with_history


def test_half_written_attempts_are_not_read_and_empty_batches_have_a_schema(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="batch-log-"), "log")
    log = BatchLog(spark, root)
    rows = spark.sql("select 1L as user_id, date'2024-06-01' as event_date")
    assert log.read() is None
    log.append(rows.where("false"), 0, partition_by=["event_date"])
    assert log.read().count() == 0 and {"user_id", "event_date", "batch_id"} <= set(log.read().columns)
    rows.write.partitionBy("event_date").parquet(f"{root}/batch_id=1/attempt=stopped")
    os.remove(f"{root}/batch_id=1/attempt=stopped/_SUCCESS")
    log.append(rows, 1, partition_by=["event_date"])
    log.append(rows, 1, partition_by=["event_date"])
    assert [(r.user_id, r.batch_id) for r in log.read().collect()] == [(1, 1)]


def test_history_adds_earlier_rows_of_touched_keys_and_does_not_read_the_batch_back(spark):
    log = BatchLog(spark, os.path.join(tempfile.mkdtemp(prefix="batch-log-"), "log"))
    batches = [spark.createDataFrame(rows, "user_id bigint, event_id bigint, event_date int") for rows in (
        [(1, 10, 0), (2, 20, 0), (None, 30, 0)], [(1, 10, 0), (1, 11, 0), (None, 31, 0), (3, 40, 1)])]
    got = []
    for batch_id, rows in enumerate(batches):
        log.append(rows, batch_id, partition_by=["event_date"])
        seen = with_history(log, batch_id, rows, ["user_id"])
        assert not [f for f in seen.inputFiles() if f"batch_id={batch_id}/" in f]
        got.append(sorted((r.user_id or 0, r.event_id) for r in seen.collect()))
    assert got == [[(0, 30), (1, 10), (2, 20)], [(0, 30), (0, 31), (1, 10), (1, 10), (1, 11), (3, 40)]]

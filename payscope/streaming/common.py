"""Building blocks of the streaming jobs.

A ``BatchLog`` is a folder of per-micro-batch outputs, ``<root>/batch_id=<n>/attempt=<id>/...``.
Writing batch ``n`` is skipped when an attempt at it already committed (Spark's _SUCCESS
marker), so when a query restarts and replays its last batch nothing is written
twice; an attempt that died half-way is never read, and the batch is written anew beside it.
Results that must be *updated* (a day's revenue after a late purchase) are stored as
replacement rows: the current value of a key is its row from the newest batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, Window
from pyspark.sql.streaming import DataStreamReader

from payscope.sources.schemas import SCHEMAS
from payscope.sources.tables import table_path


def stream_table(spark: SparkSession, location: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read an input table as a stream of its files, in file order, with its declared
    schema. ``location/name.parquet`` may be one file or a folder receiving new files."""
    reader: DataStreamReader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(location, name)
    # A bracket glob on the last letter makes a single file streamable: the stream
    # then watches the parent folder for that name.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def _batch_of(attempt: str) -> int:
    """The batch number in the path of an attempt, ``.../batch_id=<n>/attempt=<id>``."""
    return int(attempt.rsplit("/", 2)[-2].partition("=")[2])


class BatchLog:
    """Per-micro-batch outputs under one folder, written at most once per batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self, batch: str = "*") -> list[str]:
        """Folders of finished attempts; those without Spark's _SUCCESS marker are never read."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/batch_id={batch}/attempt=*/_SUCCESS")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
        return sorted(str(status.getPath().getParent()) for status in found)

    def committed(self, batch_id: int) -> bool:
        return bool(self._committed(str(batch_id)))

    def has_data(self) -> bool:
        return bool(self._committed())

    def append(self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = (),
               spread_by: Sequence[str] = ()) -> None:
        """Write one batch's rows. With ``partition_by``, rows are first range-partitioned
        on the partition columns and then ``spread_by``: each task holds a contiguous
        slice, so a partition value gets a few files rather than one per task, and a
        heavy value is still split across tasks."""
        if self.committed(batch_id):
            return
        if partition_by:
            df = df.repartitionByRange(*partition_by, *spread_by)
        attempt = uuid.uuid4().hex
        self.spark.createDataFrame([], df.schema).write.parquet(f"{self.root}-schemas/{attempt}")
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/batch_id={batch_id}/attempt={attempt}")

    def read(self, before: int | None = None, upto: int | None = None) -> DataFrame | None:
        """All committed batch outputs (optionally only earlier batches), with batch_id. None if there are none."""
        attempts = [a for a in self._committed() if before is None or _batch_of(a) < before]
        if not attempts:
            return None
        # A batch without rows may hold no file, so the schema is read from where it was declared.
        schema = self.spark.read.parquet(f"{self.root}-schemas/{attempts[-1].rpartition('=')[2]}").schema
        df = self.spark.read.schema(schema).option("basePath", self.root).parquet(*attempts).drop("attempt")
        if "batch_id" not in df.columns:  # no batch has rows yet
            df = df.withColumn("batch_id", F.lit(0))
        if upto is not None:
            df = df.where(F.col("batch_id") <= upto)
        return df

    def current(self, keys: Sequence[str]) -> DataFrame | None:
        """Rows of the newest batch holding each key: the current state of an updated
        result table."""
        df = self.read()
        if df is None:
            return None
        newest = F.max("batch_id").over(Window.partitionBy(*keys))
        return df.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest")).drop("_newest")


USER_BUCKETS = 64


def user_bucket(user_id: str = "user_id") -> F.Column:
    """Partition column for logs keyed by user: one of USER_BUCKETS hash buckets."""
    return F.pmod(F.xxhash64(F.col(user_id)), F.lit(USER_BUCKETS)).cast("int")


def touched_history(history: DataFrame | None, batch_rows: DataFrame, keys: list[str],
                    partition_col: str = "event_date") -> DataFrame:
    """Logged rows sharing a key with this batch's rows. The log is partitioned by
    ``partition_col`` (a date or a user bucket derived from the keys), so only the
    partitions the batch touched are read: their few values are listed first and
    become a partition filter. There are no such rows if nothing was logged (None)."""
    if history is None:
        return batch_rows.limit(0)
    parts = [r[0] for r in batch_rows.select(partition_col).distinct().collect()]
    recent = history.where(F.col(partition_col).isin(parts))
    touched = batch_rows.select(*keys).distinct()
    return recent.join(touched, [recent[k].eqNullSafe(touched[k]) for k in keys], "left_semi")


def with_history(log: BatchLog, batch_id: int, batch_rows: DataFrame, keys: list[str],
                 partition_col: str = "event_date") -> DataFrame:
    """This batch's rows and the rows of earlier batches that share a key with them. The
    batch's own rows are at hand, so they are not read back from ``log``."""
    earlier = touched_history(log.read(before=batch_id), batch_rows, keys, partition_col)
    return batch_rows.unionByName(earlier.select(*batch_rows.columns))


def run_available(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop. Progress is kept
    in ``checkpoint``, so a later run resumes with the files that arrived since."""
    query = (stream.writeStream.outputMode(mode).foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()

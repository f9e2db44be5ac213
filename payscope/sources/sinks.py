"""Where jobs write: a work folder under the session's checkpoint directory, fresh
output folders per run, and date-partitioned tables whose partitions are replaced
by writing newer versions rather than deleting old files."""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the checkpoint folder
    already set on the SparkContext).

    On a cluster this must be a shared file system; the library never falls back to a
    machine-local folder there. In local mode the one machine is the whole cluster, so
    a temporary folder is set when nothing is configured.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="payscope-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared
    checkpoint folder. Later stages read the saved rows: the plans that branch from
    it stay small, and a lost executor costs a re-read, not a recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


STATE_TAG = "spark.payscope.stateTag"
# Version of the layout of checkpoints, batch logs and maintained tables; a new
# version starts new state instead of resuming state written in another layout.
STATE_FORMAT = "9"


def stable_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A folder that stays the same across runs of ``job`` over the same inputs:
    the home of checkpoints, batch logs and maintained tables, so reruns resume.

    The optional session setting ``spark.payscope.stateTag`` keeps separate state for
    separate deployments (or trials) reading the same input.
    """
    tag = spark.conf.get(STATE_TAG, "") or ""
    digest = hashlib.sha1("|".join((STATE_FORMAT, tag, *keys)).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/payscope/{job}/{digest}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's outputs."""
    return f"{checkpoint_root(spark)}/payscope/runs/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new folder and return the table read back.

    The read-back DataFrame has no lineage to the inputs, so later stages reuse the
    written rows instead of recomputing them.
    """
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def rename_folder(spark: SparkSession, written: str, target: str) -> None:
    """Move a folder that this run wrote to ``target``, which must not exist yet: readers
    find all of its tables there or none."""
    jvm = spark.sparkContext._jvm
    source, path = (jvm.org.apache.hadoop.fs.Path(p) for p in (written, target))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) or not fs.rename(source, path):
        raise FileExistsError(f"can't publish to {target}: it exists or can't be written")


def write_version(df: DataFrame, table: str, partition_col: str) -> str:
    """Append ``df`` as a new version of the partitions it holds.

    Each run writes under ``<table>/version=<version>/<partition_col>=...``; readers take,
    per partition value, only the newest version (see ``read_latest``), so a rerun for
    a date replaces that date and leaves other dates alone, without deleting files.
    """
    version = f"v{_now_micros():020d}{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").partitionBy(partition_col).parquet(f"{table}/version={version}")
    return version


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """Versions of a table whose write finished (they carry Spark's _SUCCESS marker);
    a write that died half-way is never read."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{table}/version=*/_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(path) or []
    return sorted(str(s.getPath().getParent().getName()).split("=", 1)[1] for s in found)


def read_latest(spark: SparkSession, table: str, partition_col: str, schema=None) -> DataFrame | None:
    """The current rows of a versioned table: per partition value, the rows of the
    newest committed version holding it. None when nothing is committed yet.

    The choice is made from the folder listing, so only current files are scanned.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    newest: dict[str, str] = {}
    for version in committed_versions(spark, table):
        pattern = jvm.org.apache.hadoop.fs.Path(f"{table}/version={version}/{partition_col}=*")
        for status in pattern.getFileSystem(conf).globStatus(pattern) or []:
            newest[str(status.getPath().getName())] = f"{table}/version={version}"
    if not newest:
        return None
    reader = spark.read.option("basePath", table)
    if schema is not None:
        reader = reader.schema(schema)
    paths = [f"{root}/{part}" for part, root in sorted(newest.items())]
    return reader.parquet(*paths).drop("version")


def _now_micros() -> int:
    return int(time.time() * 1_000_000)

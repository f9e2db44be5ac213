"""What the text jobs share: reading a table, ids with texts, and files in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from payscope.sources.sinks import run_dir, write_table
from payscope.sources.tables import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def ids_and_texts(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only ``doc_id`` and ``text`` (NULL read as empty), so further columns of any name can't clash."""
    return rows.select(rows[id_col].cast("long").alias("doc_id"),
                       F.coalesce(rows[text_col], F.lit("")).alias("text"))


def saved(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written to a fresh folder under ``spark.checkpoint.dir`` and read back:
    computed once, without lineage, and safe when executors are lost."""
    return write_table(rows, run_dir(rows.sparkSession, job))


def open_shared(uri: str, write: bool = False):
    """A file of the shared folder, opened inside a task by the file system of its scheme."""
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(uri)
    if not write:
        return system.open_input_file(path)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)  # a name in .zst would be compressed again

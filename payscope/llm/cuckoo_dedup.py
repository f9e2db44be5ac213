"""Exact de-duplication against a persistent index of live text digests.

The index is cut into shards by digest. A shard holds its digests with the id that stays
and the number of copies, and a cuckoo filter over them. The filter answers most look-ups of
new digests without touching the stored ones; its hits are verified against them, because
two digests can share a fingerprint. Unlike a Bloom filter it also takes deletions. When an
insertion finds no place, the filter is rebuilt at twice the size from the stored digests.
"""

from __future__ import annotations

from array import array

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from payscope.llm.common import read_table, saved

SLOTS = 4  # fingerprints per bucket
MAX_KICKS = 200  # moves before an insertion counts as an overflow
INDEX = "shard int, shards int, filter binary, digests binary, keep_ids binary, copies binary"


class CuckooFilter:
    """Fingerprints of 16 bits (0: empty) in buckets of four; each digest has two buckets."""

    def __init__(self, buckets: int = 64, table: bytes = b""):
        self.table = array("H", table or bytes(2 * SLOTS * buckets))
        self.mask = len(self.table) // SLOTS - 1

    @classmethod
    def holding(cls, digests, buckets: int = 64) -> "CuckooFilter":
        """A filter of the given number of buckets or, if they don't fit, of twice as many until they do."""
        while True:
            new = cls(buckets)
            if all(new.insert(d) for d in digests):
                return new
            buckets *= 2

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[:8], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self.mask

    def _put(self, bucket: int, old: int, new: int) -> bool:
        """Replaces one fingerprint ``old`` of the bucket, if it has one."""
        for i in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if self.table[i] == old:
                self.table[i] = new
                return True
        return False

    def __contains__(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        return mark in self.table[a * SLOTS:a * SLOTS + SLOTS] or mark in self.table[b * SLOTS:b * SLOTS + SLOTS]

    def insert(self, digest: bytes) -> bool:
        """False on overflow: some fingerprint has lost its place and the filter must be rebuilt."""
        mark, bucket, other = self._places(digest)
        if self._put(bucket, 0, mark) or self._put(other, 0, mark):
            return True
        for kick in range(MAX_KICKS):
            i = other * SLOTS + kick % SLOTS
            mark, self.table[i] = self.table[i], mark
            other = self._other(other, mark)
            if self._put(other, 0, mark):
                return True
        return False

    def delete(self, digest: bytes) -> None:
        mark, a, b = self._places(digest)
        self._put(a, mark, 0) or self._put(b, mark, 0)


def digest_counts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text (NULL counts as empty) of each partition: SHA-256 digest, largest id, number of rows.

    Copies in different partitions are left for the index to find.
    """
    def count(batches):
        tables = [pa.Table.from_batches([batch]) for batch in batches]
        if tables:
            found = pa.concat_tables(tables).group_by("digest").aggregate([("id", "max"), ([], "count_all")])
            yield from found.select(["digest", "id_max", "count_all"]).rename_columns(["digest", "keep_id", "copies"]).to_batches()

    text = F.coalesce(documents[text_col], F.lit(""))
    return (documents.select(F.unhex(F.sha2(text, 256)).alias("digest"), documents[id_col].cast("long").alias("id"))
            .mapInArrow(count, "digest binary, keep_id long, copies long"))


def _changed(shards: int):
    def change(state: pd.DataFrame, batch: pd.DataFrame) -> pd.DataFrame:
        stored: dict[bytes, tuple[int | None, int]] = {}
        marks = CuckooFilter()
        for row in state.itertuples():
            stored = dict(_entries(row))
            marks = CuckooFilter(table=row.filter)
        for digest, keep_id, copies in zip(batch["digest"], batch["keep_id"], batch["copies"], strict=True):
            keep_id = None if pd.isna(keep_id) else int(keep_id)
            known = digest in marks and digest in stored  # a hit of the filter alone may be another digest
            if copies == 0:  # delete
                if known:
                    marks.delete(digest)
                    del stored[digest]
            elif known:
                kept, before = stored[digest]
                stored[digest] = (max((i for i in (kept, keep_id) if i is not None), default=None), before + copies)
            else:
                stored[digest] = (keep_id, int(copies))
                if not marks.insert(digest):
                    marks = CuckooFilter.holding(stored, 2 * (marks.mask + 1))
        shard = state["shard"].iloc[0] if len(state) else batch["shard"].iloc[0]
        keep = array("q", (NO_ID if k is None else k for k, _ in stored.values()))
        return pd.DataFrame([{"shard": shard, "shards": shards, "filter": marks.table.tobytes(), "digests": b"".join(stored),
                              "keep_ids": keep.tobytes(), "copies": array("q", (n for _, n in stored.values())).tobytes()}])

    return change


NO_ID = -2 ** 63  # stands for a NULL id in the packed columns


def _entries(row):
    for i, (keep_id, copies) in enumerate(zip(array("q", row.keep_ids), array("q", row.copies), strict=True)):
        yield row.digests[32 * i:32 * i + 32], (None if keep_id == NO_ID else keep_id, copies)


def _sharded(batch: DataFrame, shards: int) -> DataFrame:
    return batch.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))


def update_index(index: DataFrame | None, batch: DataFrame, per_shard: int = 50_000) -> DataFrame:
    """The index after a batch of ``digest_counts`` rows; rows with ``copies`` 0 delete their digest.

    A text shared by any number of documents is at most one row of each partition here. A shard holds about
    ``per_shard`` digests: when a batch may bring more, the index is spread over at least twice as many shards first.
    Write the result to a new table to keep it.
    """
    state = empty = batch.sparkSession.createDataFrame([], INDEX)
    stored, shards = 0, 0
    if index is not None:
        state = index
        stored, shards = (n or 0 for n in index.agg(F.sum(F.octet_length("digests")), F.max("shards")).head())
    needed = max(1, -(-(stored // 32 + batch.where("copies > 0").count()) // per_shard))
    if needed > shards:
        old, shards = shards, max(needed, 2 * shards)
        if old:
            state = _merged(empty, index_entries(index), shards)
    return _merged(state, batch, shards)


def _merged(index: DataFrame, batch: DataFrame, shards: int) -> DataFrame:
    return (index.groupBy("shard").cogroup(_sharded(batch, shards).groupBy("shard"))
            .applyInPandas(_changed(shards), INDEX))


def deletions(digests: DataFrame) -> DataFrame:
    """A batch that deletes the digests of column ``digest`` from the index."""
    return digests.select("digest", F.lit(None).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("copies")).distinct()


def index_entries(index: DataFrame) -> DataFrame:
    """The live digests of an index with their ``keep_id`` and ``copies``."""
    def unpack(frames):
        for frame in frames:
            for row in frame.itertuples():
                digests, kept = zip(*_entries(row), strict=True) if row.digests else ((), ())
                yield pd.DataFrame({"digest": digests, "keep_id": pd.array([k for k, _ in kept], "Int64"),
                                    "copies": [n for _, n in kept]})

    return index.mapInPandas(unpack, "digest binary, keep_id long, copies long")


def dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for its text: the one with the largest doc_id.

    NULL texts count as empty. Rows that repeat the largest id are all kept, and so are
    rows without an id whose text no row with an id has.
    """
    docs = read_table(spark, folder, "documents")
    index = saved(update_index(None, digest_counts(docs)), "digest-index")
    entries = index_entries(index).select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id",
                                          F.col("copies").alias("group_size"))
    rows = docs.select("doc_id", F.sha2(F.coalesce(docs["text"], F.lit("")), 256).alias("text_sha256"))
    return rows.join(entries, "text_sha256").select(
        "doc_id", "keep_id", "group_size", rows["doc_id"].eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")

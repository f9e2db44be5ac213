"""Weighted sharding by rendezvous hashing.

Every shard draws a score for every record key; the record goes to the shard with the
highest score. A record's place depends on its key and the shards alone, so when a
shard is added only the records that it wins move, and all of them move into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from payscope.llm.common import read_table


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, with the highest score for ``key``.

    A shard's score is ``-weight / ln(u)`` with ``u`` drawn from (0, 1) by a hash of key and
    shard, which gives each shard a share of the keys in proportion to its weight. All
    NULL keys share one place.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")

    def scored(shard: int, weight: float) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
        return F.struct((F.lit(-float(weight)) / F.ln(u)).alias("score"), F.lit(shard).alias("shard"))

    scores = [scored(i, w) for i, w in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_slots(rows: DataFrame, key: str, shard: str, slot: str, per_bucket: int = 50_000) -> DataFrame:
    """Adds ``slot``: 0, 1, 2, ... within each shard, without gaps.

    Shards grow with the data, so none is sorted as a whole: each is cut into hash buckets
    of about ``per_bucket`` rows, rows are numbered by key within a bucket, and a bucket starts
    where the buckets before it end. Rows that repeat a key get neighbouring slots.
    """
    buckets = max(1, -(-rows.count() // per_bucket))
    cut = rows.withColumn("_bucket", F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(buckets)))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cut.groupBy(shard, "_bucket").count()
              .select(F.col(shard).alias("_shard"), F.col("_bucket").alias("_of"),
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(shard, "_bucket").orderBy(key)) - 1
    return (cut.withColumn("_within", within)
            .join(starts, (F.col(shard) == F.col("_shard")) & (F.col("_bucket") == F.col("_of")))
            .withColumn(slot, (F.col("_start") + F.col("_within")).cast("long"))
            .drop("_bucket", "_within", "_shard", "_of", "_start"))


def shard_documents(spark: SparkSession, folder: str, weights: Sequence[float] = (1.0,) * 16) -> DataFrame:
    """Places every document: its shard, its slot there, and its shard if one more of weight 1 were added.

    ``size`` is the text's UTF-8 bytes plus 1 (1 for NULL), ``text_crc32`` the checksum of those bytes.
    """
    docs = read_table(spark, folder, "documents")
    text = F.coalesce(docs["text"], F.lit("")).cast("binary")
    placed = docs.select(
        docs["doc_id"], (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(docs["doc_id"], weights).alias("shard"),
        rendezvous_shard(docs["doc_id"], [*weights, 1.0]).alias("grown_shard"))
    return (number_slots(placed, "doc_id", "shard", "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))

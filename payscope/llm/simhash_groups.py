"""Groups of documents whose SimHash fingerprints differ in few bits.

A fingerprint of 64 bits is cut into two segments. If two fingerprints differ in at most three
bits, one of their segments differs in at most one. So each segment is indexed by its deletion
variants, one for every bit left out: segments that differ in one bit share the variant
without it. Fingerprints that share a variant are compared in full.

Variants that very many fingerprints share are not compared pair by pair. Their fingerprints
list the values near them instead, one bit away on one side and up to two on the other: two
fingerprints within three bits have such a value in common, and its list can't grow further.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from payscope.llm.common import ids_and_texts, read_table, saved
from payscope.llm.linking import connected

BITS = 3
SEGMENT = 32
VOTES = 1 << 16  # shingles whose bits are counted in one go
#: Fingerprints that may be compared under one variant. Beyond it, listing some 2,000 near values costs less.
MOST_COMPARED = 1024


def fingerprint(text: bytes, length: int) -> int:
    """A bit is set if more than half of the text's shingles of ``length`` words have it set in their XXH64.

    A to Z are lower-cased and words parted at ASCII white space. Fewer words make one shingle, none give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(length, len(words)))), strict=False))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
    votes = sum(np.unpackbits(hashes[at:at + VOTES].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
                for at in range(0, len(hashes), VOTES))
    return int(np.packbits(2 * votes > len(hashes)).view(np.uint64)[0])


def fingerprints(documents: DataFrame, length: int = 5) -> DataFrame:
    """``doc_id`` and ``fingerprint``, as a signed integer of the same 64 bits. NULL texts count as empty."""
    def prints(batches):
        for batch in batches:
            found = [fingerprint(text, length) for text in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return ids_and_texts(documents).mapInArrow(prints, "doc_id long, fingerprint long")


def deletion_variants(value: Column) -> Column:
    """Keys of both segments, each without one of its bits. The number of the bit left out is part of the key."""
    keys = []
    for start in range(0, 64, SEGMENT):
        segment = F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << SEGMENT) - 1))
        keys += [segment.bitwiseAND(F.lit(~(1 << bit))).bitwiseOR(F.lit(start + bit << SEGMENT)) for bit in range(SEGMENT)]
    return F.array(*keys)


def near_values(value: Column, bits: int) -> Column:
    """All values that differ from ``value`` in up to ``bits`` bits, itself included."""
    masks = [sum(1 << bit for bit in chosen) for n in range(bits + 1) for chosen in combinations(range(64), n)]
    return F.transform(F.lit(np.array(masks, np.uint64).view(np.int64).tolist()), lambda mask: value.bitwiseXOR(mask))


def _compared(batches):
    """Links that connect what is linked within each list: one fewer than the members of a group, not all its pairs."""
    for batch in batches:
        a, b = [], []
        for values in batch.column("members"):
            left = values.values.to_numpy().view(np.uint64)
            while len(left):
                found, left = left[:1], left[1:]
                while len(found) and len(left):
                    near = np.bitwise_count(left ^ found[0]) <= BITS
                    b.append(left[near])
                    a.append(np.repeat(found[:1], near.sum()))
                    found, left = np.concatenate((found[1:], left[near])), left[~near]
        ends = [np.concatenate([np.empty(0, np.uint64), *side]).view(np.int64) for side in (a, b)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, ends)), ["a", "b"])


def near_links(prints: DataFrame, most_compared: int = MOST_COMPARED) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``id`` within three bits, directly or through others."""
    # Dealt by key once: counting, joining and listing all use this one shuffle.
    keyed = prints.select(F.explode(deletion_variants(F.col("id"))).alias("key"), "id").repartition("key")
    counts = keyed.groupBy("key").agg(F.count("id").alias("n")).where("n > 1")
    shared = saved(keyed.join(counts, "key"), "shared-variants")
    compared = (shared.where(F.col("n") <= most_compared).groupBy("key").agg(F.collect_list("id").alias("members"))
                .select("members").mapInArrow(_compared, "a long, b long"))
    crowded = saved(shared.where(F.col("n") > most_compared).select("id").distinct(), "crowded")
    first = crowded.select(F.explode(near_values(F.col("id"), 1)).alias("value"), "id").groupBy("value").agg(F.min("id").alias("a"))
    listed = crowded.select(F.explode(near_values(F.col("id"), BITS - 1)).alias("value"), F.col("id").alias("b")).join(first, "value").select("a", "b")
    return compared.union(listed).where("a != b").distinct()


def fingerprint_groups(documents: DataFrame, length: int = 5, most_compared: int = MOST_COMPARED) -> DataFrame:
    """Per row: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id whose fingerprint is linked with its own.

    Fingerprints link if at most three bits differ, directly or through others; texts without words all have the
    fingerprint 0. Repeated rows come back as often as they are given. A row without an id is grouped by its text like any
    other, and has no component if nobody in its group has an id.
    """
    prints = saved(fingerprints(documents, length), "fingerprints")
    first = saved(prints.groupBy(F.col("fingerprint").alias("id")).agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = first.join(connected(near_links(first.select("id"), most_compared)), "id", "left").withColumn("component", F.coalesce("component", "id"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "component").select(F.col("id").alias("fingerprint"), "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_copies_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly equal fingerprints of their three-word shingles."""
    groups = fingerprint_groups(read_table(spark, folder, "documents"), length=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Sets are treated by size. Small sets list all their subsets of the sizes that a similar pair
must share, so two small sets meet exactly if they overlap enough. That number explodes with
the size, so large sets are looked up in inverted lists instead. A list's key is a piece of
the set, cut by ranges of the shingles' hashes: two similar sets differ in so few
shingles that one of their pieces is equal. Unlike lists of single shingles, these stay
short when many documents share a passage. The sizes part where listing subsets begins to
cost more than looking up pieces and comparing their chance finds.
"""

from __future__ import annotations

import math
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from payscope.llm.common import ids_and_texts, read_table, saved
from payscope.llm.linking import link

LEVEL_GROWTH = 1.4  # ratio of the set sizes that share one number of pieces
MOST_SMALL = 64  # no set of this size lists subsets, however few it has to
PARITIES = 512
COMPARISON_COST = 8  # what one piece costs, in subsets: it also brings pairs that must be compared


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words (A to Z lower-cased, split at ASCII white
    space). Fewer words make one shingle, none make none."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(length, len(words))
    total = hashes[:len(words) - length + 1].copy()
    for i in range(1, length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(words) - length + 1 + i]
    return np.unique(mixed(total + np.uint64(length)))


class SetKeys:
    """Keys of sets, such that any two sets with a similarity of ``percent`` or more share one."""

    def __init__(self, percent: int):
        if not 50 <= percent <= 100:
            raise ValueError("the similarity must be 50 to 100 per cent")
        self.percent = percent
        self.starts = [1]
        while self.starts[-1] < 1 << 40:
            self.starts.append(max(self.starts[-1] + 1, int(self.starts[-1] * LEVEL_GROWTH)))
        self.levels, self.subset_sizes = cache(self._levels), cache(self._subset_sizes)
        self.largest_small = 0
        while (n := self.largest_small + 1) < MOST_SMALL and self._subsets(n) <= COMPARISON_COST * sum(p for _, p, _ in self._levels(n, True)):
            self.largest_small = n

    def __reduce__(self):
        return SetKeys, (self.percent,)

    def _partners(self, n: int) -> range:
        return range(-(-self.percent * n // 100), 100 * n // self.percent + 1)

    def _subset_sizes(self, n: int, up_to: int | None = None) -> list[int]:
        """What a set of ``n`` must share with similar sets that are small too: one number for each size of theirs."""
        return sorted({-(-self.percent * (n + m) // (100 + self.percent)) for m in self._partners(n) if m <= (up_to or m)})

    def _subsets(self, n: int) -> int:
        return sum(math.comb(n, size) for size in self._subset_sizes(n))

    def _levels(self, n: int, alone: bool = False) -> list[tuple[int, int, int]]:
        """(level, pieces, spare pieces) for every level that the smaller set of a similar pair may be in."""
        if not alone and self._partners(n)[-1] <= self.largest_small:
            return []
        at = lambda size: int(np.searchsorted(self.starts, size, "right")) - 1
        out = []
        for level in range(at(self._partners(n)[0]), at(n) + 1):
            low, high = self.starts[level], self.starts[level + 1] - 1
            differ = (100 - self.percent) * (100 * high // self.percent) // 100
            spare = 0
            for _ in range(3):  # pieces without shingles say nothing; as many more as a set may have of them
                pieces = differ + 1 + spare
                empty = pieces * math.exp(-low / pieces)
                spare = math.ceil(empty + 3 * math.sqrt(empty))
            out.append((level, differ + 1 + spare, spare))
        return out

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        n = len(shingles)
        if not n:
            return shingles
        values, keys = mixed(shingles + np.uint64(1)), []
        if n <= self.largest_small:
            for size in self.subset_sizes(n, self.largest_small):
                left_out = np.array(list(combinations(range(n), n - size)), np.int64).reshape(math.comb(n, size), n - size)
                keys.append(mixed(values.sum() - values[left_out].sum(1, dtype=np.uint64) + np.uint64(size)))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))
        for level, pieces, spare in self.levels(n):
            piece = ((shingles >> np.uint64(32)) * np.uint64(pieces)) >> np.uint64(32)
            ends = np.searchsorted(piece, np.arange(pieces + 1, dtype=np.uint64))
            filled = np.flatnonzero(np.diff(ends))
            tag = np.uint64(level << 40) + filled.astype(np.uint64) + np.uint64(1 << 62)
            keys.append(mixed(mixed(sums[ends[filled + 1]] - sums[ends[filled]]) + tag))
            if pieces - len(filled) > spare:  # two such sets may have no equal piece with shingles
                keys.append(mixed(np.array([level], np.uint64) + np.uint64(1 << 63)))
        return np.unique(np.concatenate(keys)) if keys else shingles[:0]


def parities(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of ``PARITIES`` ranges of hashes: whether an odd number of shingles falls there.

    Each shingle that only one of two sets has changes one bit, so the bits that differ never outnumber these shingles.
    """
    counts = np.bincount((shingles % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _described(length: int, percent: int):
    def describe(batches):
        set_keys = SetKeys(percent)
        for batch in batches:
            sizes, prints, keys, marks = [], [], [], [np.empty(0, np.int64)]
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                shingles = shingle_set(text, length)
                sizes.append(len(shingles))
                prints.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                keys.append(set_keys(shingles).view(np.int64))
                marks.append(parities(shingles))
            offsets = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, np.concatenate(keys) if keys else np.empty(0, np.int64))
            bits = pa.ListArray.from_arrays(np.arange(0, PARITIES // 64 * len(sizes) + 1, PARITIES // 64, np.int32), np.concatenate(marks))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), lists, bits],
                                             ["doc_id", "n_shingles", "print", "keys", "parities"])

    return describe


def _sets(length: int):
    def sets(batches):
        for batch in batches:
            bodies = [shingle_set(t, length).tobytes() for t in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bodies, pa.binary())], ["id", "body"])

    return sets


def similar_sets(percent: int):
    def similar(a: bytes, b: bytes) -> bool:
        x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        both = np.concatenate((x, y))
        both.sort()
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * shared >= percent * (len(both) - shared)

    return similar


def jaccard_components(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that it is linked with, directly
    or through others. Documents link if ``percent`` of the shingles that either has are in both.

    NULL texts and texts without words link with nothing. Rows that repeat an id count as one document with all
    their links; rows without an id are returned without a component.
    """
    docs = ids_and_texts(documents)
    described = saved(docs.mapInArrow(_described(shingle, percent), "doc_id long, n_shingles long, print binary, keys array<long>, parities array<long>"), "sets")
    filled = described.where("n_shingles > 0 and doc_id is not null")
    same = saved(filled.groupBy("print").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")), "equal-sets")
    keyed = (filled.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
             .select(F.explode("keys").alias("key"), F.col("doc_id").alias("id")))

    def content(ids: DataFrame) -> DataFrame:
        return docs.join(ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi").mapInArrow(_sets(shingle), "id long, body binary")

    def possible(a: Column, b: Column) -> Column:
        """No similar pair fails this: the bits that differ are at most the shingles that only one of them has."""
        differ = sum(F.bit_count(a["parities"][i].bitwiseXOR(b["parities"][i])) for i in range(PARITIES // 64))
        return (100 + percent) * differ <= (100 - percent) * (a["n_shingles"] + b["n_shingles"])

    marks = filled.select(F.col("doc_id").alias("id"), F.struct("n_shingles", "parities").alias("mark")).dropDuplicates(["id"])
    near = link(keyed, content, similar_sets(percent), marks, possible)
    copies = (filled.join(same.where("copies > 1"), "print").where("doc_id != first")
              .select("doc_id", "first"))
    groups = (copies.join(near.withColumnRenamed("id", "first"), "first", "left")
              .select("doc_id", F.coalesce("component", "first").alias("component"))
              .union(near.select("id", "component")))
    return (described.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_per_group(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that are linked with one of a smaller id. All columns stay, and so do rows without an id."""
    groups = jaccard_components(documents, shingle, percent).where("component_id < doc_id").select(F.col("doc_id").alias("later")).distinct()
    return documents.join(groups, documents["doc_id"] == groups["later"], "left_anti")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_components(read_table(spark, folder, "documents"), shingle=3, percent=90)

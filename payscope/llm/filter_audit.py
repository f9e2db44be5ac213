"""How filters of a corpus interact: what each removes, alone and behind others, in every order.

Five filters look at each document; the letters of those that it fails say all that any order of
them can do to it, so orders are played through on counts of letters, not on documents.

The filter for exact copies needs the whole table. Texts are parted into ranges by prefixes, each as
long as it takes to tell one range from the next. A task puts the full texts of its range into
a trie with compressed edges, whose terminals hold the smallest id of a text. Copies that one input
partition holds are told by it alone, so of a text that fills a third of the table each partition
sends one.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import permutations
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from payscope.llm.common import read_table

FILTERS = "ABCDE"
MOST_CAPITALS = 3  # per cent
ODD_SIGNS = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
RANGE_BYTES = 32 << 20  # of text, in one range at most, about
SAMPLED = 20  # texts for each range, to choose where it begins
LONGEST_START = 4096  # bytes of a range's first text that are compared
LAST = float("inf")  # stands for a missing id


def failed_alone(text: bytes, characters: int) -> str:
    """Letters of the filters that a text fails by itself: A short, B repetitive, C loud, D odd signs."""
    words = text.split()
    failed = "A" * (len(words) < 200)
    failed += "B" * (100 * len(set(words)) < 50 * len(words))
    failed += "C" * (100 * (len(text) - len(text.translate(None, CAPITALS))) > MOST_CAPITALS * characters)
    return failed + "D" * (ODD_SIGNS.search(text) is not None)


class Trie:
    """Texts with their smallest ids. An edge holds all bytes up to the next fork, and is found by the first of them."""

    def __init__(self):
        self.edges: dict[int, list] = {}  # first byte: [bytes of the edge, trie below it]
        self.smallest = None  # of the text that ends here

    def insert(self, text: bytes, doc_id: float) -> Trie:
        """The text's terminal."""
        node, at = self, 0
        while at < len(text):
            edge = node.edges.get(text[at])
            if edge is None:
                edge = node.edges[text[at]] = [text[at:], Trie()]
            elif not text.startswith(edge[0], at):
                shared = len(commonprefix([edge[0], text[at:at + len(edge[0])]]))
                fork = Trie()
                fork.edges[edge[0][shared]] = [edge[0][shared:], edge[1]]
                edge[:] = [edge[0][:shared], fork]
            at += len(edge[0])
            node = edge[1]
        node.smallest = doc_id if node.smallest is None else min(node.smallest, doc_id)
        return node


def range_starts(texts: DataFrame, ranges: int) -> list[bytes]:
    """The prefixes at which a new range of ``text`` begins, each just long enough to differ from the text before it.

    They come from a sample by hash, about ``SAMPLED`` texts for each range, and only decide how even the ranges are.
    """
    every = max(1, texts.count() // (SAMPLED * ranges))
    sampled = (texts.select(F.substring(F.col("text").cast("binary"), 1, LONGEST_START).alias("start"), F.octet_length("text").alias("size"))
               .where(F.pmod(F.xxhash64("start", "size"), F.lit(every)) == 0).distinct())
    range_bytes = (sampled.agg(F.sum("size")).head()[0] or 0) / ranges

    def starts(batches):
        before, taken = b"", range_bytes / 2  # the range that goes on from the previous task ended anywhere
        for batch in batches:
            found = []
            for start, size in zip(batch.column("start").to_pylist(), batch.column("size").to_pylist(), strict=True):
                if taken >= range_bytes and start != before:
                    found.append(start[:len(commonprefix([before, start])) + 1])
                    taken = 0
                taken += size
                before = start
            yield pa.RecordBatch.from_pydict({"start": pa.array(found, pa.binary())})

    return sorted({row.start for row in sampled.sort("start").mapInArrow(starts, "start binary").collect()})


def _checked(starts):
    """Each document's failures but those of copies, and its text with the number of its range. Of copies in one batch only the smallest id keeps its text."""
    def check(batches):
        for batch in batches:
            texts, sizes = batch.column("text").cast(pa.binary()).to_pylist(), batch.column("size").to_pylist()
            smallest: dict[bytes, float] = {}
            ids = [LAST if i is None else i for i in batch.column("doc_id").to_pylist()]
            for text, doc_id in zip(texts, ids, strict=True):
                smallest[text] = min(doc_id, smallest.get(text, LAST))
            failed = {text: failed_alone(text, size) for text, size in zip(texts, sizes, strict=True)}
            sent = [text if smallest[text] == doc_id else None for text, doc_id in zip(texts, ids, strict=True)]
            # Known copies need no trie and go to all tasks in turn.
            ranges = [i % (len(starts.value) + 1) if text is None else bisect_right(starts.value, text) for i, text in enumerate(sent)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "part": batch.column("part"), "failed": [failed[text] for text in texts],
                "text": pa.array(sent, pa.binary()), "range": pa.array(ranges, pa.int32())})

    return check


def _copies(batches):
    """Adds E to the failures of documents whose text a smaller id has."""
    def added(rows: list[dict], copied: list[bool]) -> pa.RecordBatch:
        for row, copy in zip(rows, copied, strict=True):
            row["failed"] += "E" * copy
        return pa.RecordBatch.from_pylist(rows, pa.schema({"doc_id": pa.int64(), "part": pa.string(), "failed": pa.string()}))

    trie, waiting = Trie(), []
    for batch in batches:
        known = []
        for row in batch.select(["doc_id", "part", "failed", "text"]).to_pylist():
            text = row.pop("text")
            if text is None:
                known.append(row)
            else:
                doc_id = LAST if row["doc_id"] is None else row["doc_id"]
                waiting.append((row, doc_id, trie.insert(text, doc_id)))
        yield added(known, [True] * len(known))
    yield added([row for row, _, _ in waiting], [end.smallest < doc_id for _, doc_id, end in waiting])


def failures(documents: DataFrame, part: str = "lang") -> DataFrame:
    """Per row: ``doc_id``, ``part`` (that column, NULL as empty) and ``failed``, the letters of the filters that it fails.

    NULL texts count as empty. Rows that repeat both id and text are no copies of each other; a row without an id
    counts as later than all others.
    """
    spark = documents.sparkSession
    docs = documents.select(documents["doc_id"].cast("long").alias("doc_id"), F.coalesce(documents[part].cast("string"), F.lit("")).alias("part"),
                            F.coalesce(documents["text"], F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    ranges = max(size // RANGE_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions")))
    starts = range_starts(docs.select("text"), ranges)
    checked = docs.withColumn("size", F.char_length("text")).mapInArrow(
        _checked(spark.sparkContext.broadcast(starts)), "doc_id long, part string, failed string, text binary, range int")
    return checked.repartitionById(len(starts) + 1, F.col("range")).mapInArrow(_copies, "doc_id long, part string, failed string")


def play_orders(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every place in every order, for each ``part`` of the documents.

    kept: left after this step; removed: gone in it; redundant: fail its filter, but went before; unique_fails: fail
    this filter only; good_lost and toxic_lost: removed ones with that label; shapley: removed by this filter,
    over all orders. A doc_id that is labelled repeatedly has a label if one of its rows does.
    """
    marks = labels.groupBy(labels["doc_id"].cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(labels["quality"] == 1, F.lit(False))).alias("good"), F.max(F.coalesce(labels["toxic"] == 1, F.lit(False))).alias("toxic"))
    counts = failed.join(marks, "doc_id", "left").groupBy("part", "failed", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = (counts.select("*", F.explode(F.lit(orders)).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
             .withColumn("letter", F.expr("substring(filter_order, step, 1)"))
             .withColumn("fails", F.expr("contains(failed, letter)"))
             .withColumn("gone", F.expr("translate(failed, left(filter_order, step - 1), '') != failed")))
    removed = F.col("fails") & ~F.col("gone")

    def total(condition, n=F.col("n")):
        return F.sum(F.when(condition, n).otherwise(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(~F.col("fails") & ~F.col("gone")).alias("kept"), total(removed).alias("removed"),
        total(F.col("fails") & F.col("gone")).alias("redundant"), total(F.col("failed") == F.col("letter")).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"), total(removed & F.col("toxic")).alias("toxic_lost"),
        # Of a document's failures, each comes first in an equal share of all orders.
        total(F.col("fails"), F.expr(f"n * {len(orders)} div length(failed)")).alias("shapley"))


def audit_corpus_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five common filters remove from the documents of each language, in every order."""
    return play_orders(failures(read_table(spark, folder, "documents")), read_table(spark, folder, "labels"))

"""Benchmark decontamination: find test-set passages in training documents and take them out.

Items of a benchmark are cut into windows of consecutive words. Tasks hold all windows of
a block of items as a broadcast hash set and slide over whole documents. Words are first
replaced by the numbers they have in the items' vocabulary, so a stretch with any other word
is skipped by array arithmetic, and a window that is looked up is compared word for word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from payscope.llm.common import read_table, saved

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # of lower-cased UTF-8: digits, a to z and every character beyond ASCII
FOUND = "n_words long, starts array<int>, ends array<int>, items array<long>"


def words_of(text: str | None) -> list[bytes]:
    """The text's words with A to Z lower-cased; none for NULL."""
    return WORD.findall(text.encode().lower()) if text else []


class BenchmarkWindows:
    """The word windows of benchmark items, with the items that each belongs to."""

    def __init__(self, items: list[tuple[int | None, str | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)], np.int32)
            length = min(window, len(ids))
            for i in range(len(ids) - length + 1 if length else 0):
                self.windows[length][ids[i:i + length].tobytes()].add(item_id)
        self.windows = {n: {k: tuple(v) for k, v in found.items()} for n, found in self.windows.items()}

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], set]:
        """Number of words, the word spans (start, end) that windows cover, and the items found."""
        words = words_of(text)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int32, len(words))
        unknown = np.concatenate(([0], np.cumsum(ids < 0)))
        spans, items = [], set()
        for length, windows in self.windows.items():
            for i in np.flatnonzero(unknown[length:] == unknown[:-length]).tolist():
                if found := windows.get(ids[i:i + length].tobytes()):
                    spans.append((i, i + length))
                    items.update(found)
        return len(words), merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _finder(windows):
    @F.pandas_udf(FOUND)
    def find(text: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for t, starts, ends, items in zip(text, before["starts"], before["ends"], before["items"], strict=True):
            n, spans, found = windows.value.find(t)
            if starts is not None and len(starts):
                spans = merged([*spans, *zip(map(int, starts), map(int, ends), strict=True)])
            found = found.union(() if items is None else map(int, items))
            rows.append((n, [s for s, _ in spans], [e for _, e in spans], sorted(i for i in found if i is not None)))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return find


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                  block_bytes: int = 16 << 20) -> DataFrame:
    """Rows ``document`` (a struct of all columns) and ``found`` (words, spans of leaked words, item ids).

    An item shorter than ``window`` words is one window; an item without words has none. Only
    ``block_bytes`` of item texts are broadcast at a time: a larger benchmark is cut into
    blocks, and all documents are scanned against one after the other. Items without an id
    mark words, but aren't listed.
    """
    spark = documents.sparkSession
    items = benchmark.select("item_id", "text")
    blocks = max(1, -(-(items.select(F.sum(F.octet_length("text"))).head()[0] or 0) // block_bytes))
    rows = documents.select(F.struct("*").alias("document"), documents[text_col].alias("text"),
                            F.lit(None).cast(f"struct<{FOUND.replace(' ', ':').replace(',:', ',')}>").alias("found"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        windows = spark.sparkContext.broadcast(BenchmarkWindows([tuple(r) for r in own.toLocalIterator()], window))
        rows = rows.withColumn("found", _finder(windows)("text", "found"))
        if block + 1 < blocks:
            rows = saved(rows, "benchmark-blocks")
    return rows.select("document", "found")


def _without_spans(text: str | None, starts, ends) -> str | None:
    """The text without the words of the spans and what stands between them."""
    if text is None or not len(starts):
        return text
    raw = text.encode()
    at = [m.span() for m in WORD.finditer(raw.lower())]
    kept, last = [], 0
    for start, end in zip(starts, ends, strict=True):
        kept.append(raw[last:at[start][0]])
        last = at[end - 1][1]
    return b"".join([*kept, raw[last:]]).decode()


@F.pandas_udf(StringType())
def _cleaned(text: pd.Series, found: pd.DataFrame) -> pd.Series:
    return pd.Series([_without_spans(*row) for row in zip(text, found["starts"], found["ends"], strict=True)], dtype=object)


def _n_hit(found: Column) -> Column:
    return F.aggregate(F.zip_with(found["starts"], found["ends"], lambda s, e: e - s), F.lit(0).cast("long"), lambda a, b: a + b)


def remove_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, drop_share: float = 0.5) -> DataFrame:
    """The documents without leaked passages: their spans are cut out of ``text``, and documents
    of which more than ``drop_share`` of the words leaked are dropped. All columns stay; ``n_chars``,
    if there, follows the text. NULL and empty texts hold nothing and stay."""
    rows = find_passages(documents, benchmark, window)
    rows = rows.where(_n_hit(rows["found"]) <= F.lit(drop_share) * rows["found.n_words"])
    text = F.when(F.size("found.starts") > 0, _cleaned("document.text", "found")).otherwise(F.col("document.text"))
    return with_text(rows.select("document", text.alias("text")), documents)


def with_text(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """From ``document`` structs and new ``text``: the columns of ``documents`` with that text."""
    new = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text"), F.lit(0)).cast("long")}
    return rows.select(*[new.get(f.name, F.col("document").getField(f.name)).cast(f.dataType).alias(f.name)
                         for f in documents.schema])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many of them stand in benchmark passages of ten words, and the items found."""
    rows = find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    ids = F.array_sort(F.transform("found.items", lambda i: i.cast("string")))
    return rows.select(
        F.col("document.doc_id").alias("doc_id"), F.col("found.n_words").alias("n_words"), _n_hit(F.col("found")).alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.size("found.starts") > 0).alias("contaminated"))

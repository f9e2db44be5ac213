"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Both tokenizers cut the same bytes. Offsets at which tokens of both end part a text into groups,
and every token of one side is linked with every token of the other in its group. The offsets are
found by divide and conquer: a common end near the middle, found by bisection, parts the tokens
in two, and each half is treated alike until none is left inside. All texts of a batch
take their steps together.

Documents are handled in blocks: only a block's distinct pairs are counted over the corpus and
sent back, not those of each document.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from payscope.llm.common import ids_and_texts, read_table, saved
from payscope.llm.word_table_bpe import pieces, tokenizer_file

#: How the byte-level tokenizer parts a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
BLOCK_BYTES = 16 << 20
BATCH = 100  # documents aligned in one go
ID_BITS = 20  # for an id of the second vocabulary, in a pair's key
LARGE_GROUP = 1 << 12  # links beyond which a group's repeated tokens are counted first
DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def common_ends(a: np.ndarray, b: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the offsets that ``b`` has too. Both ascend; ``stops`` are places after such an end, the last one among them."""
    common = np.zeros(len(a), bool)
    common[stops - 1] = True
    low, high = np.concatenate(([0], stops)).astype(np.int64)[:-1], stops
    while len(low):
        middle, found = (low + high) // 2 - 1, np.full(len(low), -1)
        step, looking = 0, np.flatnonzero(high - low > 1)
        while len(looking):
            for place in (middle[looking] - step, middle[looking] + step):
                inside = (place >= low[looking]) & (place < high[looking] - 1)
                end = a[np.where(inside, place, 0)]
                hit = inside & (b[np.searchsorted(b, end)] == end)
                found[looking[hit]] = place[hit]
            step += 1
            looking = looking[(found[looking] < 0) & (2 * step <= high[looking] - low[looking])]
        low, high, found = (x[found >= 0] for x in (low, high, found))
        common[found] = True
        low, high = (np.stack(x, axis=1).reshape(-1) for x in ((low, found + 1), (found + 1, high)))
    return np.flatnonzero(common)


class Aligner:
    """Aligns texts by a byte-level tokenizer (its JSON) and a sentencepiece model (its bytes)."""

    def __init__(self, tokenizer: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self.b = SentencePieceProcessor(model_proto=model)
        b_pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(byte[1], 16)]) if (byte := BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in b_pieces]
        a_bytes = pieces(tokenizer)
        # Ids are numbered in the order of merges, which is all that this much faster encoder needs.
        self.a = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks={p: i for i, p in a_bytes.items() if not p.startswith(b"<|")}, special_tokens={})
        self.a_sizes = np.array([len(a_bytes.get(i, b"")) for i in range(max(a_bytes) + 1)])
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.written = np.array([[f"{i}{sign}" for i in range(max(len(self.a_sizes), len(self.b_sizes)))] for sign in ",|;"], object)

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Both encodings of a blank and each text; none if the text is empty or the second doesn't spell it. The first can spell all bytes."""
        for text in texts:
            b = self.b.encode(text) if text else []
            spelled = b and b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text.encode()
            a, b = (self.a.encode_ordinary(" " + text), b) if spelled else ([], [])
            yield np.array(a, np.int64), np.array(b, np.int64)

    def __call__(self, texts: list[str]) -> dict[str, list | np.ndarray]:
        """Columns with a value for each text. ``pairs`` holds lists of distinct pairs of ids, ``times`` how often each is linked."""
        encoded = list(self.encode(texts))
        n_a, n_b = (np.array([len(pair[side]) for pair in encoded], np.int64) for side in (0, 1))
        a, b = (np.concatenate([pair[side] for pair in encoded]) for side in (0, 1))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        stops = np.unique(np.cumsum(n_a))
        cuts = common_ends(a_ends, b_ends, stops[stops > 0])
        a_stop, b_stop = cuts + 1, np.searchsorted(b_ends, a_ends[cuts]) + 1
        in_a, in_b = np.diff(a_stop, prepend=0), np.diff(b_stop, prepend=0)
        document = np.repeat(np.arange(len(texts)), n_a)[cuts]
        n_groups = np.bincount(document, minlength=len(texts))

        written = np.empty(len(a) + len(b), object)
        last = np.zeros(len(a), int), np.zeros(len(b), int)
        last[0][a_stop - 1], last[1][b_stop - 1] = 1, 2
        written[np.arange(len(a)) + np.repeat(b_stop - in_b, in_a)] = self.written[last[0], a]
        written[np.arange(len(b)) + np.repeat(a_stop, in_b)] = self.written[last[1], b]
        ends = np.cumsum(n_a + n_b)
        digests = [hashlib.sha256("".join(written[end - n:end])[:-1].encode()).hexdigest() if n else "" for end, n in zip(ends, n_a + n_b, strict=True)]

        pairs, times, of = self._links(a, b, a_stop - in_a, b_stop - in_b, in_a, in_b, document)
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": np.bincount(document, in_a * in_b, len(texts)).astype(np.int64),
                "groups_sha256": digests, "pairs": _lists(pairs, of, len(texts)), "times": _lists(times, of, len(texts))}

    def _links(self, a, b, a_start, b_start, in_a, in_b, document) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs of ids in each document, a pair's ids in one key, how often each is linked, and whose it is."""
        links = in_a * in_b
        keys, times = [], []
        small = np.flatnonzero(links <= LARGE_GROUP)
        group = np.repeat(small, links[small])
        place = np.arange(len(group)) - np.repeat(np.cumsum(links[small]) - links[small], links[small])
        first, second = a[a_start[group] + place // in_b[group]], b[b_start[group] + place % in_b[group]]
        keys.append(document[group] << 2 * ID_BITS | first << ID_BITS | second)
        times.append(np.ones(len(group), np.int64))
        for g in np.flatnonzero(links > LARGE_GROUP).tolist():
            first, n = np.unique(a[a_start[g]:a_start[g] + in_a[g]], return_counts=True)
            second, m = np.unique(b[b_start[g]:b_start[g] + in_b[g]], return_counts=True)
            keys.append((document[g] << 2 * ID_BITS | first[:, None] << ID_BITS | second).reshape(-1))
            times.append(np.outer(n, m).reshape(-1))
        keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        return keys & (1 << 2 * ID_BITS) - 1, np.bincount(place, np.concatenate(times), len(keys)).astype(np.int64), keys >> 2 * ID_BITS


def _lists(values: np.ndarray, of: np.ndarray, rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(np.searchsorted(of, np.arange(rows + 1)).astype(np.int32), pa.array(values))


def _aligned(tokenizer, model):
    """Every document's numbers, digest and links, with the number of its block."""
    def run(batches):
        aligner = Aligner(tokenizer.value, model.value)
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in (b.slice(at, BATCH) for b in batches for at in range(0, b.num_rows, BATCH)):
            columns = {"block": np.full(batch.num_rows, block), "doc_id": batch.column("doc_id")} | aligner(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict(columns)
            size += batch.column("text").nbytes
            if size > BLOCK_BYTES:
                block, size = block + 1, 0

    return run


def _summed(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Adds up the corpus-wide counts of the links of each document in a block."""
    counts = counts.sort_by("pair")
    links = documents.column("pairs").combine_chunks()
    at = np.searchsorted(counts.column("pair").to_numpy(), links.flatten().to_numpy())
    times = documents.column("times").combine_chunks().flatten().to_numpy()
    row = np.repeat(np.arange(len(links)), links.value_lengths().to_numpy())
    sums = {"n_best": times * counts.column("best").to_numpy()[at], "count_sum": times * counts.column("count").to_numpy()[at]}
    documents = documents.drop_columns(["block", "pairs", "times"])
    for name, values in sums.items():
        total = np.zeros(len(links), np.int64)
        np.add.at(total, row, values)
        documents = documents.append_column(name, pa.array(total))
    return documents


def align_tokenizers(documents: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """Per row: ``doc_id``, numbers of tokens, groups and links, ``n_best``, ``count_sum`` and a digest of the groups.

    A pair's count is the number of documents that have it linked. ``count_sum`` adds it up over a document's
    links; ``n_best`` are the links whose pair has the highest count of all pairs of its first token, ties included.
    NULL and empty texts, and texts that one of the tokenizers can't spell, have no tokens: zeros and an empty digest.
    Repeated rows count as often as they are given.
    """
    context = documents.sparkSession.sparkContext
    aligned = saved(ids_and_texts(documents).mapInArrow(_aligned(context.broadcast(tokenizer), context.broadcast(model)),
                                                        f"block long, {DOCUMENT}, pairs array<long>, times array<long>"), "aligned")
    found = saved(aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count(F.lit(1)).alias("documents")), "token-pairs")
    counts = found.groupBy("pair").agg(F.sum("documents").alias("count"))
    # A first token has at most as many pairs as the second vocabulary has entries.
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", ID_BITS)))
    counts = counts.select("pair", "count", (F.col("count") == highest).alias("best"))
    of_blocks = found.join(counts, "pair").select("block", "pair", "count", "best")
    result = aligned.groupBy("block").cogroup(of_blocks.groupBy("block")).applyInArrow(_summed, f"{DOCUMENT}, n_best long, count_sum long")
    return result.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A sentencepiece model's file, to be sent to tasks. ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary correspond in every document."""
    return align_tokenizers(read_table(spark, folder, "documents"), tokenizer_file(), read_model())

"""BPE encoding through a table of distinct words, and decoding through the pieces of ids.

BPE never merges across words, and texts repeat their words, so each distinct word of the
whole table is encoded once. Documents are packed into blocks of neighbouring ids, which go
through three shuffles: the blocks themselves, their distinct words (each to the one task that
encodes it), and the encoded words back to the blocks. There the ids are joined to the words' positions.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from hashlib import sha256
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from payscope.llm.common import ids_and_texts, read_table

#: ASCII white space.
WHITE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
#: The last two bytes of other white space in UTF-8, as numbers, by the byte before them (0: any, as the character has only two).
WIDE_WHITE = {0: [0xC285, 0xC2A0], 0xE1: [0x9A80], 0xE2: [*range(0x8080, 0x808B), 0x80A8, 0x80A9, 0x80AF, 0x819F], 0xE3: [0x8080]}
SPLIT_BYTES = 4 << 20  # of texts, cut into words in one go
JOINED_WORDS = 200  # encoded as one text
TEXTS_ENCODED = 50  # in one call: the tokenizer returns much more than ids, and a worker keeps the memory for later tasks
BLOCK = "block int, doc_id long, body binary"
NO_ID = -2 ** 63  # stands for a row without doc_id
WEIGHED_BYTES = 1024
ROWS_SENT = 500  # encoded texts handed on at once, which bounds the buffers on both sides
MOST_BUCKETS = 10_000  # of distinct words; more would leave too few words in what a block sends to each


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each with the white space before it, and how many there are up to the end of each text.

    Joined, the words are the texts. A cut is made only where white space begins, so encoding the parts gives the same
    ids as encoding the text. The words stay in one buffer, without an object for each.
    """
    joined = b"".join(texts)
    signs = np.frombuffer(joined, np.uint8)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    starts = np.zeros(len(signs) + 1, bool)
    white = WHITE[signs]
    starts[1:-1] = white[1:] & ~white[:-1]
    wide = np.flatnonzero(starts[:-1] & (np.append(0, signs[:-1]) >= 0x80))  # a cut after such a byte may be inside white space
    wide = wide[wide > 1]
    before, last = signs[np.maximum(wide - 3, 0)], signs[wide - 2].astype(np.int32) << 8 | signs[wide - 1]
    for first, pairs in WIDE_WHITE.items():
        starts[wide[np.isin(last, pairs) & ((before == first) | (first == 0))]] = False
    starts[0] = True
    starts[ends] = True
    cuts = np.flatnonzero(starts).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(joined)])
    return words, np.searchsorted(cuts, ends)


def in_parts(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The texts in lists of about ``SPLIT_BYTES``."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SPLIT_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer as JSON text, to be sent to tasks. ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@cache
def _tokenizer(text: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use all cores
    from tokenizers import Tokenizer

    return Tokenizer.from_str(text)


@cache
def _piece_sizes(text: str) -> np.ndarray:
    """How many bytes each id stands for, 0 for ids without a piece."""
    table = pieces(text)
    sizes = np.zeros(max(table) + 1, np.int64)
    sizes[list(table)] = list(map(len, table.values()))
    return sizes


def taken(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``ids`` that begin at ``starts``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return ids[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def encode_words(words: list[str], tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """How many ids each word has, and all ids in order of the words.

    Words that begin with a blank are encoded many at a time, as one text: it is cut before each blank anyway, and the bytes that its ids stand for
    tell where a word ends.
    """
    def ids_of(texts: Iterable[str]) -> Iterator[list[int]]:
        for part in batched(texts, TEXTS_ENCODED):
            yield from [e.ids for e in _tokenizer(tokenizer).encode_batch(list(part), add_special_tokens=False)]

    joined = np.fromiter((w[0] == " " and not w[-1].isspace() for w in words), bool, len(words))
    together = [w for w, in_text in zip(words, joined.tolist(), strict=True) if in_text]
    ids = np.fromiter(chain.from_iterable(ids_of(map("".join, batched(together, JOINED_WORDS)))), "<u4")
    sizes = _piece_sizes(tokenizer)
    token_ends = np.cumsum(sizes[np.minimum(ids, len(sizes) - 1)])
    word_ends = np.cumsum(np.fromiter((len(w.encode()) for w in together), np.int64, len(together)))
    ends = np.searchsorted(token_ends, word_ends) + 1
    if len(together) and (ends[-1] != len(ids) or (token_ends[ends - 1] != word_ends).any()):  # the tokenizer changes texts, or joins words
        joined[:], ids, ends = False, ids[:0], ends[:0]
    alone = list(ids_of(w for w, in_text in zip(words, joined.tolist(), strict=True) if not in_text))
    lengths = np.empty(len(words), np.int64)
    lengths[joined], lengths[~joined] = np.diff(ends, prepend=0), list(map(len, alone))
    starts = np.empty(len(words), np.int64)
    order = np.concatenate((np.flatnonzero(joined), np.flatnonzero(~joined)))
    starts[order] = np.cumsum(lengths[order]) - lengths[order]
    return lengths, taken(np.concatenate((ids, np.fromiter(chain.from_iterable(alone), "<u4"))), starts, lengths)


class Blocks:
    """Numbers of blocks, in order of doc_id: ranges of ids, of which those of one id alone are dealt into parts by a hash of the text."""

    def __init__(self, cuts: list[int]):
        """``cuts`` are ids in order, with about one block of text between two; an id that fills several blocks is repeated."""
        ids, times = np.unique(np.array(cuts, np.int64), return_counts=True)
        parts = {NO_ID: 1}
        for doc_id, n in zip(ids.tolist(), times.tolist(), strict=True):
            parts[doc_id] = n + 1 if n > 1 else 1
            if n > 1 and doc_id < 2 ** 63 - 1:
                parts[doc_id + 1] = 1
        self.starts = np.array(list(parts), np.int64)
        self.parts = np.array(list(parts.values()), np.int64)
        self.first = np.cumsum(self.parts) - self.parts
        self.count = int(self.parts.sum())

    def __call__(self, ids: np.ndarray, texts: list[bytes]) -> np.ndarray:
        at = np.searchsorted(self.starts, ids, "right") - 1
        blocks, parts = self.first[at], self.parts[at]
        for i in np.flatnonzero(parts > 1).tolist():
            blocks[i] += xxhash.xxh3_64_intdigest(texts[i]) % int(parts[i])
        return blocks.astype(np.int32)


def blocks_of(documents: DataFrame, block_bytes: int) -> Blocks:
    """Blocks of about ``block_bytes`` of text. Each id counts once for every begun ``WEIGHED_BYTES`` of its texts, so long texts fill a block sooner."""
    weight = F.floor(F.octet_length("text") / WEIGHED_BYTES).cast("int") + 1
    blocks = -(-(documents.agg(F.sum(weight)).head()[0] or 0) * WEIGHED_BYTES // block_bytes)
    if blocks < 2:
        return Blocks([])
    weighed = documents.select(F.explode(F.array_repeat(F.coalesce("doc_id", F.lit(NO_ID)), weight)).alias("doc_id"))
    return Blocks(weighed.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)], max(10_000, 20 * blocks))).head()[0])


def _packed(blocks: Blocks):
    def pack(batches):
        shrink = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").cast(pa.binary()).to_pylist()
            numbers = blocks(ids.fill_null(NO_ID).to_numpy(zero_copy_only=False), texts)
            yield pa.RecordBatch.from_arrays([pa.array(numbers), ids, pa.array(map(shrink, texts), pa.binary())], ["block", "doc_id", "body"])

    return pack


def _distinct_words(buckets: int):
    """A block's distinct words, sorted and packed by the bucket that encodes them. Byte 255, which UTF-8 never has, parts them.

    Rows come sorted by block, so the words of one block at a time are held.
    """
    def sent(block: int, words: list[pa.Array]) -> pa.RecordBatch:
        distinct = pc.unique(pa.chunked_array(words, pa.binary()))
        bucket = pa.array(np.fromiter(map(crc32, distinct.to_numpy(zero_copy_only=False)), np.int64, len(distinct)) % buckets)
        rows = pa.table({"bucket": bucket, "word": distinct}).sort_by([("bucket", "ascending"), ("word", "ascending")])
        filled, starts = np.unique(rows.column("bucket").to_numpy(), return_index=True)
        lists = pa.ListArray.from_arrays(pa.array([*starts.tolist(), len(rows)], pa.int32()), rows.column("word").combine_chunks())
        packed = [zstandard.compress(joined.as_buffer(), 3) for joined in pc.binary_join(lists, b"\xff")]
        return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array([block] * len(filled), pa.int32()), pa.array(packed, pa.binary())],
                                          ["bucket", "block", "words"])

    def collect(batches):
        bodies = ((block, body) for batch in batches for block, body in zip(batch.column("block").to_pylist(), batch.column("body"), strict=True))
        for block, rows in groupby(bodies, itemgetter(0)):
            yield sent(block, [pc.unique(split_words(part)[0]) for part in in_parts(zstandard.decompress(body.as_py()) for _, body in rows)])

    return collect


def _unpacked_words(packed: Iterable[bytes]) -> pa.ListArray:
    """The words of each row."""
    return pc.split_pattern(pa.array(map(zstandard.decompress, packed), pa.binary()), b"\xff")


def _encoded_once(tokenizer):
    """Adds the ids of packed words. Rows come sorted by bucket, so the words of one bucket at a time are held, and each distinct one is encoded once."""
    def encode(batches):
        rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("bucket", "block", "words")), strict=True))
        for _, bucket in groupby(rows, itemgetter(0)):
            _, blocks, packed = zip(*bucket, strict=True)
            lists = _unpacked_words(packed)
            words = lists.values.dictionary_encode()
            lengths, ids = encode_words(words.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist(), tokenizer.value)
            starts, places = np.cumsum(lengths) - lengths, words.indices.to_numpy()
            found = [_pack_ids(lengths[at], taken(ids, starts[at], lengths[at])) for at in np.split(places, lists.offsets.to_numpy()[1:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array(packed, pa.binary()), pa.array(found, pa.binary())], ["block", "words", "ids"])

    return encode


def _pack_ids(lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """Numbers of ids, then all ids; equal bytes of neighbouring numbers stand together, which compresses well."""
    numbers = np.concatenate((lengths.astype("<u4"), ids))
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


class WordTable:
    """The encoded words of one block, in flat arrays: a dictionary would take ten times the memory."""

    def __init__(self, packed: pa.Table):
        lists = _unpacked_words(packed.column("words").to_pylist())
        lengths, ids = [np.empty(0, np.int64)], [np.empty(0, "<u4")]
        for count, row_ids in zip(np.diff(lists.offsets.to_numpy()).tolist(), packed.column("ids"), strict=True):
            planes = np.frombuffer(zstandard.decompress(row_ids.as_py()), np.uint8).reshape(4, -1)
            numbers = np.ascontiguousarray(planes.T).view("<u4").reshape(-1)
            lengths.append(numbers[:count].astype(np.int64))
            ids.append(numbers[count:])
        self.words, self.lengths, self.ids = lists.values, np.concatenate(lengths), np.concatenate(ids)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encoded(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """Each text's ids, joined to the places of its words."""
        for part in in_parts(texts):
            words, ends = split_words(part)
            at = pc.index_in(words, value_set=self.words).to_numpy()
            lengths = self.lengths[at]
            ids, cuts = taken(self.ids, self.starts[at], lengths), np.append(0, np.cumsum(lengths))[np.append(0, ends)]
            for start, end in pairwise(cuts.tolist()):
                yield ids[start:end].tobytes()


def encode_in_blocks(documents: DataFrame, tokenizer: str, finish: Callable, schema: str, block_bytes: int = 16 << 20) -> DataFrame:
    """Encodes ``doc_id``, ``text`` rows and hands each block to ``finish``.

    ``finish`` gets the block's number and an iterator of (doc_id, ids as packed 32-bit integers) in order of
    doc_id, and returns an Arrow table. Blocks are numbered in order of doc_id too. Rows without an id come first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    blocks = blocks_of(documents, block_bytes)
    buckets = min(blocks.count, MOST_BUCKETS)
    packed = documents.mapInArrow(_packed(blocks), BLOCK).repartition("block")
    words = packed.sortWithinPartitions("block").mapInArrow(_distinct_words(buckets), "bucket int, block int, words binary")
    encoded = (words.repartition(buckets, "bucket").sortWithinPartitions("bucket")
               .mapInArrow(_encoded_once(shared), "block int, words binary, ids binary"))

    def join(docs: pa.Table, table: pa.Table) -> pa.Table:
        docs = docs.sort_by([("doc_id", "ascending")]) if not docs.column("doc_id").null_count else docs.take(
            pc.sort_indices(docs, [("doc_id", "ascending")], null_placement="at_start"))
        texts = (zstandard.decompress(body.as_py()) for body in docs.column("body"))
        return finish(docs.column("block")[0].as_py(), zip(docs.column("doc_id").to_pylist(), WordTable(table).encoded(texts), strict=True))

    return packed.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(join, schema)


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids``, the packed little-endian unsigned 32-bit token ids of each text. NULL and empty texts have none."""
    def rows(_: int, documents) -> pa.Table:
        return pa.concat_tables([pa.table({"doc_id": pa.array([d for d, _ in pairs], pa.int64()), "ids": pa.array([i for _, i in pairs], pa.binary())})
                                 for pairs in batched(documents, ROWS_SENT)])

    return encode_in_blocks(ids_and_texts(documents), tokenizer, rows, "doc_id long, ids binary")


def pieces(tokenizer: str) -> dict[int, bytes]:
    """The bytes that each id stands for. Byte-level vocabularies write a byte as a printable character:
    printable Latin-1 ones as themselves, the others in order as the characters from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    content = json.loads(tokenizer)
    table = {i: bytes(map(byte.__getitem__, piece)) for piece, i in content["model"]["vocab"].items()
             if not set(piece) - set(byte)}
    return table | {t["id"]: t["content"].encode() for t in content["added_tokens"]}


def decoded(ids: bytes | None, table: dict[int, bytes]) -> str:
    """The text of packed ids, by the pieces they stand for."""
    return b"".join(map(table.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``text`` to rows with packed ``ids``: a join of ids with their pieces.

    The vocabulary is of a fixed size, so its pieces are broadcast. Bytes that are no UTF-8
    become U+FFFD. Special tokens are written out.
    """
    table = encoded.sparkSession.sparkContext.broadcast(pieces(tokenizer))

    def join(batches):
        for batch in (b.slice(at, 500) for b in batches for at in range(0, max(1, b.num_rows), 500)):
            texts = [decoded(ids, table.value) for ids in batch.column("ids").to_pylist()]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.mapInArrow(join, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in encoded.schema)}, text string")


def round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encodes the documents and decodes them again: number of tokens, and digests of ids and decoded text.

    A block's ids are decoded where they are made, one document at a time, so neither ids nor texts of a whole block are held or sent on.
    """
    table = documents.sparkSession.sparkContext.broadcast(pieces(tokenizer))

    def digests(_: int, documents) -> pa.Table:
        rows = [(doc_id, len(ids) // 4, sha256(ids).hexdigest(), sha256(decoded(ids, table.value).encode()).hexdigest()) for doc_id, ids in documents]
        types = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
        return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(types.items(), zip(*rows, strict=True), strict=True)})

    return encode_in_blocks(ids_and_texts(documents), tokenizer, digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, with digests that show what was encoded and that decoding restores it."""
    return round_trip(read_table(spark, folder, "documents"), tokenizer_file())

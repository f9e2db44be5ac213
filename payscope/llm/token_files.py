"""Token ids in compact binary files for training.

A file holds the ids of documents with neighbouring doc_ids. Its ids are replaced by their rank
among the file's most frequent ids, so common ones take one byte. Ranks are written in
one to four bytes each; how many is kept apart, two bits per rank, in control bytes. A reader
looks up the lengths of the four ranks of each control byte in a table and gathers
all ranks at once with numpy.

Layout, all little-endian: the magic number, then the numbers of documents, tokens, distinct ids and
data bytes (unsigned 64-bit); doc_ids (signed 64-bit); tokens per document (unsigned 32-bit); ids by rank (unsigned 32-bit);
control bytes; data bytes.
"""

from __future__ import annotations

import struct
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from payscope.llm.common import ids_and_texts, open_shared, read_table, saved
from payscope.llm.word_table_bpe import NO_ID, encode_in_blocks, tokenizer_file
from payscope.sources.sinks import run_dir

MAGIC = b"RANKTOK1"
HEADER = struct.Struct("<8s4Q")
#: For each control byte, the lengths of its four ranks.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ranks."""
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[:len(ranks)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    width = int(extra.max(initial=0)) + 1
    kept = np.arange(width, dtype=np.uint8) <= extra[:, None]
    return control.tobytes(), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width][kept].tobytes()


def unpack_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4, dtype=np.uint8) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def file_bytes(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """The content of one file; ``ids`` are the documents' ids one after the other."""
    counts = np.bincount(ids)
    by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
    control, data = pack_ranks(rank[ids])
    return b"".join((HEADER.pack(MAGIC, len(doc_ids), len(ids), len(by_rank), len(data)),
                     np.array([NO_ID if d is None else d for d in doc_ids], "<i8").tobytes(), np.array(lengths, "<u4").tobytes(),
                     by_rank.astype("<u4").tobytes(), control, data))


def read_file(raw: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """doc_ids, tokens per document and all ids of a file."""
    magic, docs, tokens, distinct, size = HEADER.unpack_from(raw)
    if magic != MAGIC:
        raise ValueError("not a token file")
    at = HEADER.size
    doc_ids = np.frombuffer(raw, "<i8", docs, at)
    lengths = np.frombuffer(raw, "<u4", docs, at := at + 8 * docs)
    by_rank = np.frombuffer(raw, "<u4", distinct, at := at + 4 * docs)
    at += 4 * distinct
    data_at = at + -(-tokens // 4)
    ranks = unpack_ranks(raw[at:data_at], raw[data_at:data_at + size], tokens)
    return [None if d == NO_ID else d for d in doc_ids.tolist()], lengths, by_rank[ranks]


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int = 0, folder: str | None = None) -> DataFrame:
    """Encodes all texts, each with ``end_id`` after it, into files of ascending doc_id.

    Returns the list of files, ``path``, ``block`` (their order), ``first_id``, ``documents``, ``tokens``, as a written table. Each
    attempt of a task writes a file of its own, and only those of finished tasks are listed.
    """
    target = folder or run_dir(documents.sparkSession, "token-files")
    end = np.array([end_id], "<u4").tobytes()

    def write(block: int, rows) -> pa.Table:
        doc_ids, parts = [], []
        for doc_id, ids in rows:
            doc_ids.append(doc_id)
            parts.append(ids + end)
        path = f"{target}/{uuid.uuid4().hex}.tokens"
        with open_shared(path, write=True) as out:
            out.write(file_bytes(doc_ids, [len(p) // 4 for p in parts], np.frombuffer(b"".join(parts), "<u4")))
        return pa.table({"path": [path], "block": pa.array([block], pa.int32()), "first_id": pa.array([doc_ids[0]], pa.int64()), "documents": [len(parts)],
                         "tokens": [sum(map(len, parts)) // 4]})

    files = encode_in_blocks(ids_and_texts(documents), tokenizer, write, "path string, block int, first_id long, documents long, tokens long")
    return saved(files, "token-file-list")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and packed ``ids``."""
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches):
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with open_shared(path) as file:
                    doc_ids, lengths, ids = read_file(file.read())
                ends = np.cumsum(lengths, dtype=np.int64)
                bodies = [ids[e - n:e].tobytes() for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths.astype(np.int64)), pa.array(bodies, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return placed.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the tokens of all documents to files, reads them back and returns each document's place and checksum."""
    files = write_token_files(read_table(spark, folder, "documents"), tokenizer_file())
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

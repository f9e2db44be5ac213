"""Web archives in seekable Zstandard bundles.

Pages become WARC 1.1 records. Records are grouped into frames that decompress on their own, and
a bundle ends with the table of its frames' sizes, in the Zstandard seekable format, so any
Zstandard tool still reads it as one stream. An index maps each record to its frame and its place in it:
one record costs one frame to read. A payload that several pages share is stored
once, with the largest page_id; the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from payscope.llm.common import open_shared, read_table, saved
from payscope.sources.sinks import run_dir

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the frame that holds the seek table, and of its footer
FOOTER = struct.Struct("<IBI")  # number of frames, flags, magic number
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:page:{}>"
INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response with its payload, or a revisit with the HTTP headers only, which state the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": RECORD_ID.format("" if page_id is None else page_id),
            "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": " ".join((url or "").split()),
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http;msgtype=response",
            "Content-Length": len(block)}
    if refers_to is not None:
        head |= {"WARC-Refers-To": RECORD_ID.format(refers_to), "WARC-Profile": REVISIT_PROFILE}
    return b"".join((b"WARC/1.1\r\n", *(f"{k}: {v}\r\n".encode() for k, v in head.items()), b"\r\n", block, b"\r\n\r\n"))


def _headers(raw: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw.decode().split("\r\n")[1:] if ": " in line)


def _page(record_id: str) -> int | None:
    number = record_id[len(RECORD_ID) - 3:-1]
    return int(number) if number else None


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of a frame, or of a part that holds whole ones, as rows of RECORD."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        head = _headers(data[at:body])
        at = body + int(head["Content-Length"]) + 4
        start = data.index(b"\r\n\r\n", body) + 4
        response = head["WARC-Type"] == "response"
        payload = data[start:at - 4] if response else None
        yield (_page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"],
               None if response else _page(head["WARC-Refers-To"]),
               len(payload) if response else int(_headers(data[body:start])["Content-Length"]),
               payload_digest(payload) if response else head["WARC-Payload-Digest"].removeprefix("sha1:"), payload)


class BundleWriter:
    """Writes records to one bundle; a frame is closed when it has ``frame_bytes`` or more."""

    def __init__(self, uri: str, frame_bytes: int):
        self.uri, self.frame_bytes, self.out = uri, frame_bytes, open_shared(uri, write=True)
        self.frames, self.records, self.size, self.total = [], [], 0, 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Bundle, frame, offset in the frame and length of the record."""
        place = self.uri, len(self.frames), self.size, len(record)
        self.records.append(record)
        self.size += len(record)
        self.total += len(record)
        if self.size >= self.frame_bytes:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        if self.records:
            packed = zstandard.compress(b"".join(self.records), 3)
            self.out.write(packed)
            self.frames.append((len(packed), self.size))
            self.records, self.size = [], 0

    def close(self) -> None:
        self._end_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames) + FOOTER.pack(len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def frame_places(file) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, from the seek table at the end of a bundle."""
    size = file.size()
    file.seek(size - FOOTER.size)
    frames, _, magic = FOOTER.unpack(file.read(FOOTER.size))
    if magic != SEEKABLE:
        raise ValueError("the bundle has no seek table")
    file.seek(size - FOOTER.size - 8 * frames)
    places, at = [], 0
    for packed, _ in struct.iter_unpack("<II", file.read(8 * frames)):
        places.append((at, packed))
        at += packed
    return places


def read_frame(file, place: tuple[int, int]) -> bytes:
    file.seek(place[0])
    return zstandard.decompress(file.read(place[1]))


def write_bundles(pages: DataFrame, min_revisit_bytes: int = 0, frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 26,
                  folder: str | None = None) -> DataFrame:
    """Writes ``page_id``, ``url``, ``html`` rows as archives and returns their index, a written table.

    Equal payloads of at least ``min_revisit_bytes`` are stored once. NULL html is an empty payload. Rows without a
    page_id are always responses, and so is every row that repeats the page_id which stays. Each attempt of a task writes bundles
    of its own, and the index lists those of finished tasks only.
    """
    target = folder or run_dir(pages.sparkSession, "warc")
    html = F.coalesce(pages["html"], F.lit(""))
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    shared = (rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"))
    refers_to = F.when(F.col("page_id") != F.col("stored"), F.col("stored")).alias("refers_to")

    def write(batches):
        bundle = None
        for batch in batches:
            places = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")), strict=True):
                if bundle is None or bundle.total >= bundle_bytes:
                    if bundle:
                        bundle.close()
                    bundle = BundleWriter(f"{target}/{uuid.uuid4().hex}.warc.zst", frame_bytes)
                places.append((row[0], *bundle.add(warc_record(row[0], row[1], row[2].encode(), row[3]))))
            columns = list(zip(*places, strict=True)) or [()] * 5
            types = pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["page_id", "bundle", "frame", "offset", "length"])
        if bundle:
            bundle.close()

    return saved(rows.join(shared, "digest", "left").select("page_id", "url", "html", refers_to).mapInArrow(write, INDEX), "warc-index")


def _rows(records: list[tuple]) -> pa.RecordBatch:
    types = pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()
    columns = list(zip(*records, strict=True)) or [()] * 7
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      [f.split()[0] for f in RECORD.split(", ")])


def read_bundles(index: DataFrame) -> DataFrame:
    """All records of the bundles in an index, read frame by frame."""
    def read(batches):
        for batch in batches:
            for uri in batch.column("bundle").to_pylist():
                with open_shared(uri) as file:
                    for place in frame_places(file):
                        yield _rows(list(parse_records(read_frame(file, place))))

    bundles = saved(index.select("bundle").distinct(), "warc-bundles")
    return bundles.repartition(max(1, bundles.count())).mapInArrow(read, RECORD)  # a row is small, but its bundle isn't


def read_records(index: DataFrame) -> DataFrame:
    """Only the records that ``index``, a selection of index rows, lists. A frame is read once for
    neighbouring records in it."""
    def read(batches):
        last, data = None, b""
        for batch in batches:
            found = []
            for uri, frame, offset, length in zip(*(batch.column(c).to_pylist() for c in ("bundle", "frame", "offset", "length")), strict=True):
                if last != (uri, frame):
                    with open_shared(uri) as file:
                        last, data = (uri, frame), read_frame(file, frame_places(file)[frame])
                found += parse_records(data[offset:offset + length])
            yield _rows(found)

    return index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset").mapInArrow(read, RECORD)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, reads the archives back and returns what each record says."""
    index = write_bundles(read_table(spark, folder, "pages"))
    return read_bundles(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

"""Web archives in seekable Zstandard bundles.

A bundle is a WARC file cut into frames that are compressed on their own, so any of them can be
read alone, with a seek table in a last frame that decompressors skip. An index table maps each
record to its bundle, its frame and its place within the frame. Pages with equal payloads are
stored once: the page with the smallest id is the response, the others revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketflow.session import fresh_dir, qualified
from docketflow.sources.storage import open_file, open_new, written

# A frame is closed once it holds this many bytes, and a bundle once it has this many compressed ones.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
# Magic numbers of the skippable frame and of the seek table's end, from the seekable format's definition.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
# One date for all records, so that a repeated task writes the same bytes.
DATE = "2027-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, file string, frame int, frame_offset long, frame_bytes long, record_offset long, record_bytes long"


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: an HTTP response with its payload, or a revisit that has only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_name(page_id)}",
        f"WARC-Date: {DATE}",
        # Line ends would end the header; they can't stand in a URL.
        *([f"WARC-Target-URI: {url.translate({10: '%0A', 13: '%0D'})}"] if url else []),
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        *([f"WARC-Refers-To: {_name(refers_to)}", f"WARC-Profile: {PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, bytes, int]:
    """The WARC header, the HTTP header and the payload of the record at a place, and where the next one starts."""
    end = data.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    stop = end + 4 + int(head["Content-Length"])
    http_end = data.index(b"\r\n\r\n", end + 4) + 4
    return head, data[end + 4 : http_end], data[http_end:stop], stop + 4


class _Bundle:
    """A bundle being written: closes frames as they fill up, and adds the seek table at the end."""

    def __init__(self, location: str):
        self.location, self.out, self.packer = location, open_new(location), zstandard.ZstdCompressor(level=3)
        self.frames, self.raw, self.records, self.offset = [], bytearray(), [], 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.records.append((page_id, len(self.raw), len(record)))
        self.raw += record

    def close_frame(self) -> list[tuple]:
        packed = self.packer.compress(bytes(self.raw))
        self.out.write(packed)
        rows = [(i, self.location, len(self.frames), self.offset, len(packed), at, n) for i, at, n in self.records]
        self.frames.append((len(packed), len(self.raw)))
        self.offset += len(packed)
        self.raw, self.records = bytearray(), []
        return rows

    def close(self) -> list[tuple]:
        rows = self.close_frame() if self.records else []
        table = b"".join(struct.pack("<II", *x) for x in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        return rows


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """(offset, compressed bytes) of each frame, from the end of a bundle."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 8 * count)
    table, places, at = file.read(8 * count), [], 0
    for packed, _ in struct.iter_unpack("<II", table):
        places.append((at, packed))
        at += packed
    return places


def read_frame(file: pa.NativeFile, offset: int, packed: int) -> bytes:
    file.seek(offset)
    return zstandard.ZstdDecompressor().decompress(file.read(packed))


def write_archives(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0) -> DataFrame:
    """Writes a record for each row of (page_id, url, html); returns the index table.

    Payloads are the html in UTF-8; NULL is an empty one. Of records with equal payloads of at least
    ``min_revisit_bytes`` the one with the smallest page_id is the response and the others revisit it.
    Rows that repeat that id, and rows without an id whose payload no page with an id has, are responses
    too. Other columns are ignored. An empty table gives an empty index and no file.
    """
    folder = qualified(pages.sparkSession, folder) if folder else fresh_dir(pages.sparkSession, "archives")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    repeated = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
    first = repeated.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL").select("digest", "first")
    # Written first, so that a short list is broadcast and pages stay where they are; a long one is joined by digest.
    rows = rows.join(written(first, "repeated-payloads"), "digest", "left")
    rows = rows.withColumn("refers_to", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in INDEX.split(", ")]
        done, bundle = [], None
        for batch in batches:
            for page_id, url, data, refers_to in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to"))):
                bundle = bundle or _Bundle(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                bundle.add(page_id.as_py(), warc_record(page_id.as_py(), url.as_py(), data.as_py(), refers_to.as_py()))
                if len(bundle.raw) >= FRAME_BYTES:
                    done += bundle.close_frame()
                if bundle.offset >= BUNDLE_BYTES:
                    done, bundle = done + bundle.close(), None
            if done:
                yield _batch(done, names)
                done = []
        if bundle:
            yield _batch(bundle.close(), names)

    return written(rows.select("page_id", "url", "payload", "refers_to").mapInArrow(write, INDEX), "archive-index")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string() if n == "file" else pa.int32() if n == "frame" else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds], names)


RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def read_archives(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Reads all records of the bundles that an index names, frame by frame.

    payload_bytes and payload_digest are those of the full payload, also for revisits, whose payload is NULL.
    A response whose payload doesn't match its digest raises an error.
    """

    def number(name: str | None) -> int | None:
        digits = name[len("<urn:page:") : -1] if name else ""
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for name in (x.as_py() for batch in batches for x in batch["file"]):
            file = open_file(name)
            for place in seek_table(file):
                data, at, rows = read_frame(file, *place), 0, []
                while at < len(data):
                    head, http, payload, at = parse_record(data, at)
                    digest, response = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "response"
                    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{head['WARC-Record-ID']} in {name} is damaged")
                    size = int(http.split(b"Content-Length: ")[1].split(b"\r\n")[0])
                    rows.append((
                        number(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], number(head.get("WARC-Refers-To")),
                        digest, size, payload if response and with_payload else None,
                    ))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], [x.split()[0] for x in RECORD.split(", ")])

    files = written(index.select("file").distinct(), "archive-files")
    return files.repartition(max(1, files.count())).mapInArrow(read, RECORD)


def read_pages(index: DataFrame) -> DataFrame:
    """Reads only the records of an index's rows, each from its own frame: (page_id, record)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, frame = None, b""
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if at != (row["file"], row["frame"]):
                    at, frame = (row["file"], row["frame"]), read_frame(open_file(row["file"]), row["frame_offset"], row["frame_bytes"])
                found.append(frame[row["record_offset"] : row["record_offset"] + row["record_bytes"]])
            yield pa.RecordBatch.from_arrays([batch["page_id"], pa.array(found, pa.binary())], ["page_id", "record"])

    return index.sortWithinPartitions("file", "frame").mapInArrow(read, "page_id long, record binary")

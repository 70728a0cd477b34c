"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a row of independent Zstandard frames of about a megabyte of
records each, closed by a seek table in a frame that decompressors skip.  Any tool reads
a bundle as one compressed WARC file, while a single record costs one frame:
the index says in which frame it lies and where in it.

Of pages with equal payloads, one record holds the payload and the others
refer to it.
"""

import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.common import file_system, stored

#: Bytes of records after which a frame ends, and of compressed frames after which a bundle does.
FRAME, BUNDLE = 1 << 20, 1 << 30
#: Payloads of fewer bytes are always written out.
LEAST_SHARED = 100
#: Marks of a skippable frame and of a seek table's end.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame int, frame_start long, frame_bytes long, offset long, length long"


@dataclass
class Record:
    page_id: int | None
    kind: str
    refers_to: int | None
    payload_bytes: int
    digest: str
    payload: bytes


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record that refers to another page's."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    more = [] if refers_to is None else [f"WARC-Refers-To: {_urn(refers_to)}", f"WARC-Profile: {REVISIT}"]
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_urn(page_id)}", f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}", *more, "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[Record]:
    """The records of a frame or of a part of it."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        start, at = end + 4, end + 4 + int(head["Content-Length"])
        body = data.index(b"\r\n\r\n", start, at) + 4
        payload, revisit = data[body:at], head["WARC-Type"] == "revisit"
        size = int(re.search(rb"Content-Length: (\d+)", data[start:body])[1])
        digest = head["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
        yield Record(_page(head["WARC-Record-ID"]), head["WARC-Type"], _page(head.get("WARC-Refers-To")), size, digest, payload)
        at += 4


class BundleWriter:
    """Writes records into one bundle and remembers where each lies."""

    def __init__(self, path: str):
        self.path = path
        fs, inner = file_system(path)
        self.sink = fs.open_output_stream(inner, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frame, self.waiting, self.table, self.at = io.BytesIO(), [], [], 0

    def add(self, page_id: int | None, record: bytes) -> list[tuple]:
        """Index rows of the records whose frame this one closed."""
        self.waiting.append((page_id, self.frame.tell(), len(record)))
        self.frame.write(record)
        return self.flush() if self.frame.tell() >= FRAME else []

    def flush(self) -> list[tuple]:
        if not self.waiting:
            return []
        raw = self.frame.getvalue()
        packed = self.compressor.compress(raw)
        self.sink.write(packed)
        rows = [(page_id, self.path, len(self.table), self.at, len(packed), offset, length) for page_id, offset, length in self.waiting]
        self.table.append((len(packed), len(raw)))
        self.at += len(packed)
        self.frame, self.waiting = io.BytesIO(), []
        return rows

    def close(self) -> list[tuple]:
        rows = self.flush()
        entries = b"".join(struct.pack("<II", *entry) for entry in self.table)
        self.sink.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(self.table), 0, SEEKABLE))
        self.sink.close()
        return rows


class Bundle:
    """Random access to the frames of a bundle by its seek table."""

    def __init__(self, path: str):
        fs, inner = file_system(path)
        self.file = fs.open_input_file(inner)
        size = self.file.size()
        n, _, mark = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if mark != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        self.frames, at = [], 0
        for packed, raw in struct.iter_unpack("<II", self.file.read_at(8 * n, size - 9 - 8 * n)):
            self.frames.append((at, packed, raw))
            at += packed

    def frame(self, k: int) -> bytes:
        at, packed, raw = self.frames[k]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=raw)

    def record(self, frame: int, offset: int, length: int) -> Record:
        return next(parse_records(self.frame(frame)[offset : offset + length]))


def write_bundles(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) below ``path``; returns the index.

    A null html counts as empty, a null url is replaced by the page's name.  Of
    payloads of at least 100 bytes that are equal, the one with the smallest
    page_id is written; rows that repeat it under the same id are written too,
    and a null page_id refers to the others.  The index lists only bundles
    of tasks that succeeded.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    large = rows.where(F.octet_length("html") >= LEAST_SHARED)
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(stored(first, "shared-payloads"), "digest", "left")
    rows = rows.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")
    fs, inner = file_system(path)
    fs.create_dir(inner)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, names = None, [field.split()[0] for field in INDEX.split(", ")]
        types = [pa.int64(), pa.string(), pa.int32(), *[pa.int64()] * 4]
        table = lambda found: pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=names)
        for batch in batches:
            for k in range(batch.num_rows):
                page_id, url, payload, digest, refers_to = (batch[c][k].as_py() for c in ("page_id", "url", "html", "digest", "refers_to"))
                bundle = bundle or BundleWriter(f"{path}/{uuid.uuid4().hex}.warc.zst")
                if found := bundle.add(page_id, write_record(page_id, url, payload, digest, refers_to, date)):
                    yield table(found)
                if bundle.at >= BUNDLE:
                    if found := bundle.close():
                        yield table(found)
                    bundle = None
        if bundle and (found := bundle.close()):
            yield table(found)

    return stored(rows.mapInArrow(write, INDEX), "archive-index")


def read_bundles(index: DataFrame) -> DataFrame:
    """All records of the bundles in an index, without their payloads.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``.  The digest of a payload is taken anew; a revisit has
    that of the payload it stands for.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["bundle"].to_pylist():
                bundle = Bundle(path)
                for k in range(len(bundle.frames)):
                    found = [(r.page_id, r.payload_bytes, r.digest, r.kind, r.refers_to) for r in parse_records(bundle.frame(k))]
                    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    bundles = index.select("bundle").distinct()
    spread = bundles.repartition(max(1, bundles.count()))
    return spread.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")

"""Web pages as WARC records in seekable Zstandard archives.

Each task bundles its records into frames that decompress on their own and ends its file
with a seek table, a frame that ordinary readers skip.  An index maps every record to its
file, frame and place inside the frame, so one record is read without the rest.  Of pages
with equal payloads, the one with the smallest id is stored; the others are revisit records
that refer to it.

Tasks write to the shared work folder under names of their own.  Only files named in the
index, which Spark commits as a table, belong to an archive; what a lost task leaves behind
is never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import fresh_path
from paylens.sources.tables import read_table

FRAME_BYTES = 1 << 20
TASK_FRAMES = 16  # frames read by one task
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seek table and its end
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_ID = "none"  # stands for a null page_id in record names
INDEX = "page_id long, file string, frame int, start int, length int"


def _record(name: str, url: str | None, digest: str, size: int, payload: bytes | None, refers_to: str | None, date: str) -> bytes:
    """One WARC record; without a payload it is a revisit, which keeps the HTTP header, and
    with it the payload's length.  ``digest`` is hexadecimal."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%-._~") if url else f"urn:page:{name}",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if payload is None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    block = http + (payload or b"")
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _page_id(urn: str) -> int | None:
    """Page of a record: the first part of its name."""
    page = urn.removeprefix("<urn:page:").removesuffix(">").partition(":")[0]
    return None if page == NO_ID else int(page)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse(data: bytes) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """``(start, WARC fields, HTTP fields, payload)`` of each record in ``data``."""
    at = 0
    while at < len(data):
        split = data.index(b"\r\n\r\n", at)
        fields = _fields(data[at:split])
        end = split + 4 + int(fields["Content-Length"])
        body = data.index(b"\r\n\r\n", split + 4)
        yield at, fields, _fields(data[split + 4 : body]), data[body + 4 : end]
        at = end + 4


class ArchiveWriter:
    """Writes frames to one file and its seek table at the end."""

    def __init__(self, store: fs.FileSystem, path: str) -> None:
        self.out = store.open_output_stream(path, compression=None)
        self.sizes: list[tuple[int, int]] = []
        self.parts: list[bytes] = []
        self.filled = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame and start of the record inside it."""
        if self.filled and self.filled + len(record) > FRAME_BYTES:
            self.end_frame()
        place = len(self.sizes), self.filled
        self.parts.append(record)
        self.filled += len(record)
        return place

    def end_frame(self) -> None:
        if self.parts:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.parts))
            self.out.write(packed)
            self.sizes.append((len(packed), self.filled))
            self.parts, self.filled = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class ArchiveReader:
    """Reads single frames of a file through its seek table."""

    def __init__(self, path: str) -> None:
        store, path = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(path)
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, self.file.size() - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, self.file.size() - 9 - 8 * count)
        self.sizes = list(struct.iter_unpack("<II", table))
        self.starts = [0]
        for packed, _ in self.sizes:
            self.starts.append(self.starts[-1] + packed)

    def frame(self, number: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(self.sizes[number][0], self.starts[number]))


def read_record(file: str, frame: int, start: int, length: int) -> tuple[dict[str, str], bytes]:
    """WARC fields and payload of one record, from a row of the index."""
    data = ArchiveReader(file).frame(frame)[start : start + length]
    _, fields, _, payload = next(parse(data))
    return fields, payload


def _named(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``(name, page_id, url, digest, size)`` of every row of ``pages``.  A record is named by
    its page_id; where several rows share one, or have none, a number of its own follows.
    The numbers are written before they are used, so that no later pass deals them anew."""
    path = fresh_path(spark, "archive-rows")
    size = F.octet_length("html").alias("size")
    pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", F.sha1("html").alias("digest"), size).write.parquet(path)
    rows = spark.read.parquet(path)
    shared = rows.where("page_id is not null").groupBy("page_id").agg(F.count("*").alias("n")).where("n > 1")
    alone = F.col("page_id").isNotNull() & F.col("n").isNull()
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(NO_ID))
    name = F.when(alone, page).otherwise(F.concat_ws(":", page, "row"))
    return rows.join(shared, "page_id", "left").select(name.alias("name"), "page_id", "url", "digest", "size")


def write_archives(spark: SparkSession, pages: DataFrame, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes one record per row of ``pages (page_id, url, html)`` and returns the index.

    A null html is an empty payload and a null url a URN of the page; payloads shorter than
    ``min_revisit_bytes`` are always stored; an empty table gives an empty index; further
    columns are ignored.  Rows may share a page_id or have none: each keeps a record of its
    own, and a page without an id is stored only if no other has its payload."""
    folder, index = fresh_path(spark, "archives"), fresh_path(spark, "archive-index")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = _named(spark, pages)
    order = F.struct(F.col("page_id").isNull().alias("without_id"), "page_id", "name", "url", "size")
    firsts = rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n"))
    payloads = pages.groupBy(F.sha1("html").alias("digest")).agg(F.first("html").alias("html"))
    stored = firsts.select("first.name", "first.page_id", "first.url", "digest", "first.size")
    if min_revisit_bytes > 0:
        stored = stored.unionByName(rows.where(F.col("size") < min_revisit_bytes))
    stored = stored.join(payloads, "digest").withColumn("first", F.lit(None).cast("string"))
    others = firsts.where("n > 1").select("digest", F.col("first.name").alias("first"))
    revisits = rows.join(others, "digest").where("name != first").withColumn("html", F.lit(None).cast("string"))
    records = stored.unionByName(revisits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, file = None, f"{folder}/{uuid.uuid4().hex}.warc.zst"
        for b in batches:
            if writer is None and len(b):
                store, path = fs.FileSystem.from_uri(file)
                store.create_dir(path.rpartition("/")[0], recursive=True)
                writer = ArchiveWriter(store, path)
            rows = []
            columns = (b.column(c) for c in ("page_id", "name", "url", "digest", "size", "html", "first"))
            for values in zip(*columns):
                page_id, name, url, digest, size, html, first = (v.as_py() for v in values)
                record = _record(name, url, digest, size, None if html is None else html.encode(), first, date)
                rows.append((page_id, file, *writer.add(record), len(record)))
            names = ["page_id", "file", "frame", "start", "length"]
            types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
            values = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names)
        if writer is not None:
            writer.close()

    records.mapInArrow(run, INDEX).write.parquet(index)
    return spark.read.parquet(index)


def read_archives(index: DataFrame) -> DataFrame:
    """``(page_id, record_type, refers_to, payload_bytes, payload_digest, payload)`` of every
    record in the files that ``index`` names.  Length and digest are those of the full
    payload, which a revisit record leaves to the page it refers to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for file, frame in zip(b.column("file").to_pylist(), b.column("frame").to_pylist()):
                rows = []
                for _, warc, http, payload in parse(ArchiveReader(file).frame(frame)):
                    stored = warc["WARC-Type"] == "response"
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    if stored:
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append(
                        {
                            "page_id": _page_id(warc["WARC-Record-ID"]),
                            "record_type": warc["WARC-Type"],
                            "refers_to": None if stored else _page_id(warc["WARC-Refers-To"]),
                            "payload_bytes": len(payload) if stored else int(http["Content-Length"]),
                            "payload_digest": digest,
                            "payload": payload if stored else None,
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    numbers, texts = ("page_id", "refers_to", "payload_bytes"), ("record_type", "payload_digest")
    schema = pa.schema({c: pa.int64() for c in numbers} | {c: pa.string() for c in texts} | {"payload": pa.binary()})
    frames = index.select("file", "frame").distinct()
    # Frame numbers are small, so without a stated number of partitions one task gets all.
    frames = frames.repartition(-(-max(1, frames.count()) // TASK_FRAMES))
    return frames.mapInArrow(
        run, "page_id long, refers_to long, payload_bytes long, record_type string, payload_digest string, payload binary"
    )


def run_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive gives it back."""
    index = write_archives(spark, read_table(spark, folder, "pages", ["page_id", "url", "html"]))
    return read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

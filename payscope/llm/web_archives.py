"""Web pages as WARC records in seekable Zstandard bundles.

A bundle is a series of independent Zstandard frames, each with many whole
records, and ends with a seek table in a skippable frame. The index names the
frame of each record and its offset inside that frame, so a reader fetches and
unpacks a single frame to get at one record. Any Zstandard tool unpacks a bundle
to a plain WARC file.

Pages with equal payloads are stored once: the smallest page id gets the
response, the others are revisits that refer to it.

Defined results: a null page counts as an empty payload; rows with the smallest
page id of a payload are all responses, should that id repeat; a null id comes
last. A task that is repeated writes a new bundle, and the index names only the
bundles of tasks that ended well.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.session import checkpoint_dir, cut_lineage
from payscope.sources.tables import read_table

FRAME_BYTES = 1 << 20
LEVEL = 3
#: Numbers of the seekable format: a skippable frame, and the end of a seek table.
SKIPPABLE_MAGIC, SEEK_TABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
INDEX = "bundle string, page_id long, frame int, offset long, length long"
RECORDS = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string,"
           " refers_to long, payload binary")


def _storage(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI that all executors share."""
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return pafs.LocalFileSystem(), parts.path
    return pafs.FileSystem.from_uri(path)


def shared_path(spark: SparkSession, path: str) -> str:
    """The path with its scheme; without one, Spark looks on the cluster's default file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(found).toString()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, revisit: bool,
                date: str) -> bytes:
    """One record: the HTTP headers, then the payload unless it is a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}",
            f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=_URL_SAFE)}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_record_id(first)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


_URL_SAFE = "".join(chr(i) for i in range(33, 127))


class BundleWriter:
    """Collects records into frames and closes the file with its seek table."""

    def __init__(self, sink):
        self.sink, self.frames, self.waiting, self.size = sink, [], [], 0
        self.packer = zstandard.ZstdCompressor(level=LEVEL)

    def add(self, record: bytes) -> tuple[int, int, int]:
        """The record's frame, and its offset and length in there."""
        place = (len(self.frames), self.size, len(record))
        self.waiting.append(record)
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        packed = self.packer.compress(b"".join(self.waiting))
        self.sink.write(packed)
        self.frames.append((len(packed), self.size))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        if self.waiting:
            self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE_MAGIC)
        self.sink.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


class BundleReader:
    """Unpacks single frames of a bundle."""

    def __init__(self, path: str):
        fs, name = _storage(path)
        self.file = fs.open_input_file(name)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEK_TABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, end - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, size in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, size))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, size = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=size)


def write_bundles(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) into
    bundles in ``folder``, and return their index. Payloads under ``least_bytes``
    are always stored."""
    folder = shared_path(pages.sparkSession, folder)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "sha1", F.sha1(F.encode("html", "utf-8")))
    firsts = rows.groupBy("sha1").agg(F.min("page_id").alias("first"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        fs, path = _storage(folder)
        fs.create_dir(path)
        name = f"pages-{uuid.uuid4()}.warc.zst"
        with fs.open_output_stream(f"{path}/{name}", compression=None) as sink:
            bundle = BundleWriter(sink)
            while batch is not None:
                places = []
                for page_id, url, html, first in zip(*(batch.column(c) for c in ("page_id", "url", "html", "first"))):
                    page_id, first, payload = page_id.as_py(), first.as_py(), html.as_py().encode()
                    revisit = len(payload) >= least_bytes and first is not None and page_id != first
                    places.append(bundle.add(warc_record(page_id, url.as_py(), payload, first, revisit, date)))
                frames, offsets, lengths = zip(*places)
                yield pa.record_batch(
                    [pa.array([f"{folder}/{name}"] * len(places)), batch.column("page_id"), pa.array(frames, pa.int32()),
                     pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                    names=["bundle", "page_id", "frame", "offset", "length"])
                batch = next(batches, None)
            bundle.close()

    return cut_lineage(rows.join(firsts, "sha1").drop("sha1").mapInArrow(write, INDEX))


def parse_record(record: bytes) -> tuple:
    """The values of ``RECORDS`` for one WARC record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    ids = [re.fullmatch(r"<urn:page:(-?\d*)>", fields.get(k, "<urn:page:>"))[1] for k in
           ("WARC-Record-ID", "WARC-Refers-To")]
    page_id, refers_to = (int(x) if x else None for x in ids)
    return (page_id, fields.get("WARC-Target-URI"), fields["WARC-Type"], size,
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), refers_to, None if revisit else payload)


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` names. Each frame is unpacked once, by one task."""
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = [c.split()[0] for c in RECORDS.split(",")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, number, bundle, frame = None, None, None, b""
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if r["bundle"] != path:
                    path, number, bundle = r["bundle"], None, BundleReader(r["bundle"])
                if r["frame"] != number:
                    number, frame = r["frame"], bundle.frame(r["frame"])
                rows.append(parse_record(frame[r["offset"]:r["offset"] + r["length"]]))
                if len(rows) == 256:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows = []
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    # A number keeps the tasks apart: the index is small, the frames it names are not.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.repartition(tasks, "bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(read, RECORDS))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and read every record back."""
    folder = f"{checkpoint_dir(spark)}/web-archives-{uuid.uuid4()}"
    index = write_bundles(read_table(spark, sf_dir, "pages"), folder)
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

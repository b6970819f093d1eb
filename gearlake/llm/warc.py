"""WARC archives as a Spark data source, and archiving of pages with identical payloads stored once.

``spark.read.format("warc")`` plans partitions of whole files. A task parses each record's header first. Filters
on header columns reach the reader, which seeks past the block of a record that fails them; with the option
``payload`` set to false it reads no payload at all. ``df.write.format("warc")`` writes each record as a gzip member
of its own that tells its size, so that readers can seek past it; plain archives and members without a size are read
too. Tasks write under temporary names, and only the files of successful tasks get their final ones.

Files are opened through pyarrow, so paths may name any store that it knows, such as local or object storage.
"""

from __future__ import annotations

import io
import struct
import sys
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, In, InputPartition,
                                    StringStartsWith, WriterCommitMessage)

from gearlake.session import scratch_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have the package

SCHEMA = ("record_type string, record_id string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
PARTITION_BYTES = 128 << 20
FILE_BYTES = 128 << 20
BATCH_BYTES = 16 << 20


def store_of(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return pafs.FileSystem.from_uri(path)


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    paths: list[str]


def read_headers(file: io.BufferedReader) -> dict[str, str] | None:
    """Header fields up to the empty line, by lower-case name; None at the end of the file."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return None
    fields = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


class Member(io.RawIOBase):
    """The gzip member that starts at a file's position, unpacked only as far as it is read."""

    def __init__(self, file: io.BufferedReader):
        self.file, self.start, self.unzip, self.at = file, file.tell(), zlib.decompressobj(31), 0
        head = file.read(24)
        file.seek(self.start)
        sized = head[3:4] == b"\4" and head[10:16] == struct.pack("<H2sH", 12, b"sl", 8)
        self.size = struct.unpack("<I", head[16:20])[0] if sized else None

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.at

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self.unzip.eof:
            packed = self.unzip.unconsumed_tail or self.file.read(1 << 14)
            data = self.unzip.decompress(packed, len(buffer))
            if not data and not packed and not self.unzip.eof:
                raise EOFError("the archive ends within a record")
        buffer[:len(data)] = data
        self.at += len(data)
        return len(data)

    def skip(self) -> None:
        """Move the file to the end of the member."""
        if self.size is None:
            while self.read(1 << 20):
                pass
            self.file.seek(-len(self.unzip.unused_data), io.SEEK_CUR)
        else:
            self.file.seek(self.start + self.size)


def packed_member(record: bytes) -> bytes:
    """A record as a gzip member; the extra field ``sl`` holds its packed and unpacked size."""
    squeeze = zlib.compressobj(wbits=-15)
    body = squeeze.compress(record) + squeeze.flush()
    sizes = struct.pack("<H2sHII", 12, b"sl", 8, 24 + len(body) + 8, len(record))
    return b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + sizes + body + struct.pack("<II", zlib.crc32(record), len(record))


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.tests = path, payload, []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In, StringStartsWith)) and f.attribute[0] in HEADERS:
                self.tests.append(f)
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, path = store_of(self.path)
        found, size = [Files([])], 0
        for info in sorted(store.get_file_info(pafs.FileSelector(path)), key=lambda i: i.path):
            if info.is_file and info.base_name.endswith((".warc", ".warc.gz")):
                if size and size + info.size > PARTITION_BYTES:
                    found.append(Files([]))
                    size = 0
                found[-1].paths.append(info.path)
                size += info.size
        return found

    def passes(self, record: dict) -> bool:
        for f in self.tests:
            value = record[f.attribute[0]]
            if value is None or not (value == f.value if isinstance(f, EqualTo) else value.startswith(f.value)
                                     if isinstance(f, StringStartsWith) else value in f.value):
                return False
        return True

    def record(self, file: io.BufferedReader, fields: dict[str, str]) -> dict | None:
        """The record whose header has been read, or None if a filter rejects it; what follows may stay unread."""
        end = file.tell() + int(fields["content-length"])
        record = {name: fields.get(header) for name, header in HEADERS.items()}
        for name in ("record_id", "refers_to"):
            record[name] = record[name] and record[name].strip("<>")
        record["payload_digest"] = record["payload_digest"] and record["payload_digest"].removeprefix("sha1:")
        if not self.passes(record):
            return None
        length = end - file.tell()
        if fields.get("content-type", "").startswith("application/http"):
            # A revisit keeps the response's own header, which tells the length of the payload that it lacks.
            length = int((read_headers(file) or {}).get("content-length", end - file.tell()))
        record["payload_bytes"] = length
        record["payload"] = file.read(end - file.tell()) if self.payload and record["record_type"] != "revisit" else None
        return record

    def records(self, file: io.BufferedReader) -> Iterator[dict]:
        while start := file.peek(2)[:2]:
            if start == b"\x1f\x8b":
                member = Member(file)
                unpacked = io.BufferedReader(member, 1 << 12)
                fields = read_headers(unpacked)
                record = fields and self.record(unpacked, fields)
                member.skip()
            elif (fields := read_headers(file)) is not None:
                end = file.tell() + int(fields["content-length"])
                record = self.record(file, fields)
                file.seek(end)
            else:
                return
            if record:
                yield record

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                            for n, t in (f.split() for f in SCHEMA.split(", "))])
        store, _ = store_of(self.path)
        for path in partition.paths:
            rows, size = [], 0
            with io.BufferedReader(store.open_input_file(path), 1 << 16) as file:
                for record in self.records(file):
                    rows.append(record)
                    size += 500 + len(record["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def record_bytes(row, now: str) -> bytes:
    """One record with its HTTP response; a revisit has the response's header only."""
    clean = lambda value: str(value).replace("\r", "%0D").replace("\n", "%0A")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode()
    block = http + (b"" if row.record_type == "revisit" else bytes(row.payload or b""))
    fields = [("WARC-Type", row.record_type), ("WARC-Record-ID", f"<{row.record_id}>"), ("WARC-Date", row.date or now),
              ("WARC-Target-URI", row.target_uri), ("WARC-Payload-Digest", row.payload_digest and f"sha1:{row.payload_digest}")]
    if row.record_type == "revisit":
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", row.refers_to and f"<{row.refers_to}>")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    head = "".join(f"{name}: {clean(value)}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


class WarcWriter(DataSourceWriter):
    def __init__(self, path: str):
        self.path, self.now = path, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        store, folder = store_of(path)
        store.create_dir(folder, recursive=True)

    def write(self, iterator) -> Written:
        store, folder = store_of(self.path)
        paths, file = [], None
        for row in iterator:
            if file is None or file.tell() > FILE_BYTES:
                if file is not None:
                    file.close()
                paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz.unfinished")
                file = store.open_output_stream(paths[-1])
            file.write(packed_member(record_bytes(row, self.now)))
        if file is not None:
            file.close()
        return Written(paths)

    def commit(self, messages) -> None:
        store, _ = store_of(self.path)
        for path in (p for m in messages if m for p in m.paths):
            store.move(path, path.removesuffix(".unfinished"))

    def abort(self, messages) -> None:
        """Files of a failed write keep their temporary names, which no reader takes."""


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def use_warc(spark: SparkSession) -> None:
    """Register the source and let Spark hand filters to sources written in Python."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def base32(hex_digest):
    """A hexadecimal SHA-1 in base 32 with the letters A to Z and the digits 2 to 7; 5 hex digits make 4 of its own."""
    parts = [F.lpad(F.conv(F.substring(hex_digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_read_payloads(records: DataFrame) -> DataFrame:
    """Records with ``payload_bytes`` and ``payload_digest`` of the payload as read; revisits, having none, keep the header's."""
    read = F.col("payload").isNotNull()
    return records.withColumns({
        "payload_bytes": F.when(read, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")),
        "payload_digest": F.when(read, base32(F.sha1("payload"))).otherwise(F.col("payload_digest"))})


def page_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """A record per row of ``pages``, as the source writes it; the payload is the html in UTF-8, empty for NULL.

    Of pages with equal payloads of at least ``min_bytes``, that with the largest ``page_id`` is a response and
    the others revisit it. Rows that repeat this ``page_id`` are responses too, and so is a page without an id
    whose copies have none either.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    df = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("sha1"))
    shared = df.where(F.col("payload_bytes") >= min_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("sha1", "first")
    name = lambda page_id: F.concat(F.lit("urn:page:"), page_id.cast("string"))
    again = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    return df.join(shared, "sha1", "left").select(
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.coalesce(name(F.col("page_id")), F.lit("urn:page:")).alias("record_id"),
        F.col("url").cast("string").alias("target_uri"), F.lit(None).cast("string").alias("date"),
        F.when(again, name(F.col("first"))).alias("refers_to"), base32(F.col("sha1")).alias("payload_digest"),
        "payload_bytes", F.when(~again, F.col("payload")).alias("payload"))


def archive_pages(pages: DataFrame, min_bytes: int = 0) -> str:
    """Write :func:`page_records` to a new folder below the shared checkpoint folder and return its path."""
    spark = pages.sparkSession
    use_warc(spark)
    path = scratch_dir(spark, "warc")
    page_records(pages, min_bytes).write.format("warc").mode("append").save(path)
    return path

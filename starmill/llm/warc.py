"""Write web pages as WARC archives and read such archives in parallel.

An archive is a series of gzip members with one record each, so it can be read
from the middle.  A task gets a range of bytes, looks for the first bytes of a
gzip member, and takes a place for a record's start only if what follows
unpacks to a record's first line; compressed data can hold those bytes by
chance.  From there on one record follows the other.  A task owns the records
that start in its range and reads the last one to its end.

Payloads that occur more than once are stored once; the other records refer to
the one that has it.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm.tables import small_batches

MAGIC = b"\x1f\x8b\x08"
FIRST_LINE = b"WARC/1."
ARCHIVE_BYTES = 256 << 20
RANGE_BYTES = 16 << 20
READ_BYTES = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = "record_id string, record_type string, uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def digest(sha1: str) -> str:
    """A SHA-1 in hexadecimal digits as the archives state it, in base32."""
    return base64.b32encode(bytes.fromhex(sha1)).decode()


def _member(record_id: str, uri: str, payload: bytes, size: int, found: str, refers_to: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:record:{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{found}",
        *([] if refers_to is None else [f"WARC-Refers-To: <urn:record:{refers_to}>", f"WARC-Profile: {_PROFILE}"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, id_column: str, uri: Column, payload: Column, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per page and return the archives as (path, bytes, records).

    Of pages with equal payloads of at least ``least_bytes`` the one with the
    smallest id is stored in full; the others refer to it.  Null counts as
    empty, and line breaks in an address are dropped.  Ids are unique and not
    null.  ``folder`` is a new one that every executor reaches, named by a
    path or an address that pyarrow can open.  A task that is tried again
    writes new archives; only those of the try that counted are returned.
    """
    given = pages.select(
        F.col(f"`{id_column}`").alias("id"),
        F.regexp_replace(F.coalesce(uri, F.lit("")), r"[\r\n]", "").alias("uri"),
        F.coalesce(payload, F.lit(b"")).alias("payload"),
    )
    keyed = given.withColumn("digest", F.sha1("payload"))
    first = (
        keyed.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
    )
    shared = keyed.join(first.select("digest", "first"), "digest", "left").select(
        F.col("id").cast("string").alias("id"),
        "uri",
        F.when(F.col("first").isNull() | (F.col("first") == F.col("id")), F.col("payload")).alias("payload"),
        F.octet_length("payload").cast("long").alias("size"),
        "digest",
        F.when(F.col("first") != F.col("id"), F.col("first")).cast("string").alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _file_system(folder)
        system.create_dir(base, recursive=True)
        archive, path, size, records = None, "", 0, 0
        for batch in small_batches(batches):
            for row in batch.to_pylist():
                if archive is None:
                    path, size, records = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    archive = system.open_output_stream(path, compression=None)
                member = _member(row["id"], row["uri"], row["payload"] or b"", row["size"], digest(row["digest"]), row["refers_to"])
                archive.write(member)
                size, records = size + len(member), records + 1
                if size >= ARCHIVE_BYTES:
                    archive.close()
                    archive = None
                    yield _listed(path, size, records)
        if archive is not None:
            archive.close()
            yield _listed(path, size, records)

    listing = os.path.join(folder, "listing")
    shared.mapInArrow(write, "path string, bytes long, records long").write.parquet(listing)
    return pages.sparkSession.read.parquet(listing)


def _listed(path: str, size: int, records: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"path": [path.rpartition("/")[2]], "bytes": [size], "records": [records]})


def _file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``folder`` and the folder's path there."""
    if re.match(r"file:/(?!/)", folder):
        folder = folder.removeprefix("file:")
    return pafs.FileSystem.from_uri(folder)


class Member(NamedTuple):
    """An unpacked gzip member: its bytes and where the next one starts."""

    content: bytes
    end: int


class ArchiveReader:
    """Reads gzip members of an open archive from any place."""

    def __init__(self, file: pa.NativeFile, size: int) -> None:
        self.file, self.size = file, size

    def _at(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        return self.file.read(length)

    def is_record(self, start: int) -> bool:
        """Whether a gzip member starts here that holds a record."""
        try:
            head = zlib.decompressobj(31).decompress(self._at(start, 4096), len(FIRST_LINE))
        except zlib.error:
            return False
        return head == FIRST_LINE

    def first_record(self, start: int, end: int) -> int | None:
        """Where the first record begins that starts from ``start`` on and before ``end``."""
        while start < end:
            data = self._at(start, READ_BYTES + len(MAGIC) - 1)
            place = data.find(MAGIC)
            while 0 <= place < min(READ_BYTES, end - start):
                if self.is_record(start + place):
                    return start + place
                place = data.find(MAGIC, place + 1)
            start += READ_BYTES
        return None

    def member(self, start: int) -> Member:
        unpacker, parts, place = zlib.decompressobj(31), [], start
        while not unpacker.eof:
            data = self._at(place, READ_BYTES // 4)
            if not data:
                raise ValueError(f"the archive ends inside the record at byte {start}")
            parts.append(unpacker.decompress(data))
            place += len(data)
        return Member(b"".join(parts), place - len(unpacker.unused_data))

    def records(self, start: int, end: int) -> Iterator[bytes]:
        """All records that start in a range of bytes."""
        place = self.first_record(start, end)
        while place is not None and place < end:
            member = self.member(place)
            yield member.content
            place = member.end
            if place < end and not self.is_record(place):
                place = self.first_record(place, end)


def _headers(head: bytes) -> dict[str, str]:
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parsed(record: bytes) -> dict[str, object]:
    """A record's fields; the payload is what follows the HTTP headers, and null in a record that refers to another."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head)
    block = rest[: int(headers["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    bare = lambda name: re.sub(r"^<urn:record:(.*)>$", r"\1", headers[name]) if name in headers else None
    revisit = headers["warc-type"] == "revisit"
    return {
        "record_id": bare("warc-record-id"),
        "record_type": headers["warc-type"],
        "uri": headers.get("warc-target-uri"),
        "refers_to": bare("warc-refers-to"),
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "payload_bytes": int(_headers(http).get("content-length", 0)) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, archives: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of ``archives`` (path, bytes) in ``folder``, one task per range of bytes."""
    ranges = archives.where("bytes > 0").select(
        "path", "bytes", F.explode(F.expr(f"sequence(0, bytes - 1, {range_bytes})")).alias("start")
    )
    schema = spark.createDataFrame([], RECORD_SCHEMA).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{base}/{row['path']}") as file:
                    reader = ArchiveReader(file, row["bytes"])
                    found, size = [], 0
                    for record in reader.records(row["start"], min(row["start"] + range_bytes, row["bytes"])):
                        found.append(parsed(record))
                        size += len(record)
                        if size > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(found, _ARROW)
                            found, size = [], 0
                    if found:
                        yield pa.RecordBatch.from_pylist(found, _ARROW)

    tasks = spark.sparkContext.defaultParallelism * 4
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, schema)


_ARROW = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])

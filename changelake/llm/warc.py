"""Writing web pages to WARC archives and reading archives as a table of chunks.

An archive may hold records far larger than a task's memory.  Reading therefore never builds
a whole payload: it yields rows (record, chunk number), each with at most CHUNK_BYTES of the
payload and the SHA-1 digest and length of everything up to there.  The last chunk of a record
carries its full digest.  Payloads that repeat are written once; the other records are revisits
that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.tables import stored

CHUNK_BYTES = 1 << 20
#: A new archive begins when the payloads in the last one reach this size.
ARCHIVE_BYTES = 1 << 28
#: Shorter payloads are always written out: a reference would save nothing.
LEAST_SHARED_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNKS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()),
                     ("refers_to", pa.string()), ("chunk_no", pa.int64()), ("data", pa.binary()),
                     ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("is_last", pa.bool_()),
                     ("stated_digest", pa.string())])
CHUNK_COLUMNS = ("record_id string, record_type string, uri string, refers_to string, chunk_no long, data binary, "
                 "bytes_so_far long, digest_so_far string, is_last boolean, stated_digest string")


def with_revisits(records: DataFrame, key: str, payload: str = "payload") -> DataFrame:
    """Add ``record_type`` and ``refers_to``: of equal payloads the record with the largest ``key`` is the response.

    The others are revisits that refer to that key.  Payloads under LEAST_SHARED_BYTES, and records with a
    null key, are responses.  Only keys and digests are compared; payloads stay where they are.
    """
    digest = F.sha1(payload)
    known = records.where(F.col(key).isNotNull() & (F.octet_length(payload) >= LEAST_SHARED_BYTES)).select(
        F.col(key).alias("revisit_key"), digest.alias("revisit_digest"))
    shared = (known.groupBy("revisit_digest").agg(F.max("revisit_key").alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    revisits = stored(known.join(shared, "revisit_digest").where("revisit_key <> refers_to").distinct(),
                      "warc-revisits")
    return (records.drop("record_type", "refers_to")
            .join(revisits, (F.col(key) == F.col("revisit_key")) & (digest == F.col("revisit_digest")), "left")
            .drop("revisit_key", "revisit_digest")
            .withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")))


def _fields(**fields: str | None) -> bytes:
    """Header lines; control characters in values are percent-encoded so that none can break a line."""
    return b"".join(f"{name.replace('_', '-')}: {re.sub(r'[\x00-\x1f\x7f]', lambda m: f'%{ord(m[0]):02X}', value)}\r\n"
                    .encode() for name, value in fields.items() if value is not None)


def _record(record_id: str, uri: str | None, kind: str, refers_to: str | None, payload: memoryview,
            date: str) -> Iterator[bytes | memoryview]:
    """A record in pieces of at most CHUNK_BYTES."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = (b"HTTP/1.1 200 OK\r\n" + _fields(Content_Type="text/html; charset=utf-8",
                                             Content_Length=str(len(payload))) + b"\r\n")
    body = payload if kind == "response" else payload[:0]
    yield b"WARC/1.1\r\n" + _fields(
        WARC_Type=kind, WARC_Record_ID=f"<{record_id}>", WARC_Date=date, WARC_Target_URI=uri,
        WARC_Refers_To=refers_to and f"<{refers_to}>", WARC_Profile=PROFILE if kind == "revisit" else None,
        WARC_Payload_Digest=f"sha1:{digest}", Content_Type="application/http;msgtype=response",
        Content_Length=str(len(http) + len(body))) + b"\r\n" + http
    for i in range(0, len(body), CHUNK_BYTES):
        yield body[i:i + CHUNK_BYTES]
    yield b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write (``record_id``, ``uri``, ``record_type``, ``refers_to``, ``payload`` binary) as gzipped archives.

    Returns the finished archives as a stored table (``path``, ``records``).  A task that is repeated
    writes new archives under new names; only those of the run that counted are listed.  ``folder``
    is a path or URI that all executors share.  A null payload is an empty one, and a record without
    an identifier gets a random one.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    done = pa.schema([("path", pa.string()), ("records", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in zip(*batch.columns))
        row = next(rows, None)
        while row:
            path, count, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
            with files.open_output_stream(path, compression=None) as out:
                while row and size < ARCHIVE_BYTES:
                    *texts, payload = row
                    data = memoryview(payload.as_buffer() if payload.is_valid else b"")
                    record_id, uri, kind, refers_to = (t.as_py() for t in texts)
                    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as member:
                        for piece in _record(record_id or uuid.uuid4().urn, uri, kind, refers_to, data, date):
                            member.write(piece)
                    count, size, row = count + 1, size + len(data), next(rows, None)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]}, done)

    return stored(records.select("record_id", "uri", "record_type", "refers_to", "payload")
                  .mapInArrow(write, "path string, records long"), "warc-archives")


def _header(lines: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Header fields by lower-case name up to the blank line, and the bytes read."""
    fields, size = {}, 0
    for line in iter(lines.readline, b""):
        size += len(line)
        name, _, value = line.decode("utf-8", "replace").strip().partition(":")
        if not name:
            break
        fields[name.lower()] = value.strip()
    return fields, size


def chunks_of(archive: io.BufferedIOBase, with_data: bool = True) -> Iterator[dict]:
    """The records of an archive as rows of the chunk table, one chunk in memory at a time."""
    for line in iter(archive.readline, b""):
        if not line.startswith(b"WARC/"):
            continue  # the blank lines after a record
        warc, _ = _header(archive)
        left = int(warc.get("content-length", 0))
        http = {}
        if left and warc.get("content-type", "").startswith("application/http"):
            http, size = _header(archive)
            left -= size
        algorithm, _, code = warc.get("warc-payload-digest", "").partition(":")
        stated = base64.b32decode(code).hex() if algorithm == "sha1" else None
        row = {"record_id": warc.get("warc-record-id", "").strip("<>"), "record_type": warc.get("warc-type"),
               "uri": warc.get("warc-target-uri"), "refers_to": warc.get("warc-refers-to", "").strip("<>") or None,
               "stated_digest": stated}
        if row["record_type"] == "revisit":
            archive.read(left)
            yield row | {"chunk_no": 0, "data": None, "bytes_so_far": int(http.get("content-length", 0)),
                         "digest_so_far": stated, "is_last": True}
            continue
        digest, size, number = hashlib.sha1(), 0, 0
        while True:
            data = archive.read(min(left, CHUNK_BYTES))
            if left and not data:
                raise EOFError(f"archive ends inside record {row['record_id']}")
            digest.update(data)
            left, size = left - len(data), size + len(data)
            yield row | {"chunk_no": number, "data": data if with_data else None, "bytes_so_far": size,
                         "digest_so_far": digest.hexdigest(), "is_last": not left}
            number += 1
            if not left:
                break


def read_archives(archives: DataFrame, folder: str, with_data: bool = True) -> DataFrame:
    """The chunk table of ``archives`` (``path``), which lie in ``folder``'s file system.

    Per record and chunk: ``record_id``, ``record_type``, ``uri``, ``refers_to``, ``chunk_no`` from 0,
    ``data``, ``bytes_so_far``, ``digest_so_far`` (hexadecimal SHA-1), ``is_last`` and the record's own
    ``stated_digest``.  An empty payload is one empty chunk.  A revisit is one chunk without data, with
    the digest and length it states.  ``with_data`` off leaves ``data`` null.  A truncated archive fails.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        waiting: list[dict] = []
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with files.open_input_stream(path, compression=None) as raw, \
                    io.BufferedReader(gzip.GzipFile(fileobj=raw), CHUNK_BYTES) as archive:
                for row in chunks_of(archive, with_data):
                    waiting.append(row)
                    if len(waiting) >= (16 if with_data else 4096):
                        yield pa.RecordBatch.from_pylist(waiting, _CHUNKS)
                        waiting = []
        if waiting:
            yield pa.RecordBatch.from_pylist(waiting, _CHUNKS)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, CHUNK_COLUMNS)

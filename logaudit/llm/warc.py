"""Web pages as WARC archives, written and read in chunks.

Archives hold one gzip member per record, as the format advises. Reading yields
a table with one row per chunk of a record, each with the digest and length so
far, so no task ever holds a whole payload.
"""

from __future__ import annotations

import gzip
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logaudit.llm.kept import keep
from logaudit.session import new_workspace
from logaudit.sinks.files import locate
from logaudit.sinks.fs import qualified

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 32 << 20
"""Compressed size from which a task starts a new archive."""
MIN_REVISIT_BYTES = 100
"""Smaller payloads are always written in full."""
BATCH_BYTES = 4 << 20
CHUNKS = "page_id long, chunk int, data binary, bytes_so_far long, digest_so_far string, last boolean, record_type string, refers_to long, stated_bytes long, stated_digest string, url string"


def _head(page_id: int | None, url: str | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """All of a record that comes before its payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda char: f"%{ord(char[0]):02X}", url or "")),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(http) + (0 if revisit else size))),
    ]
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return "".join(["WARC/1.1\r\n", *(f"{name}: {value}\r\n" for name, value in fields), "\r\n"]).encode() + http


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write each page as a record of new archives in ``folder``; returns their ``path`` and ``records``.

    Takes ``page_id``, ``url`` and ``html``. Of equal payloads of at least
    ``MIN_REVISIT_BYTES``, the page with the smallest id is written in full and the
    others as revisits of it. Null ``html`` is an empty payload, a null ``url`` an
    empty one; pages without id are written in full. Only archives in the result
    count: a task that was repeated may leave others behind. Repeated rows become
    records of their own; those of a page written in full are in full too.
    """
    folder = qualified(pages.sparkSession, folder)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, records = "", None, 0
        for batch in batches:
            payloads = batch.column(4).cast(pa.large_binary())
            for i, (page_id, url, digest, refers_to) in enumerate(zip(*(batch.column(k).to_pylist() for k in range(4)))):
                if out is None:
                    path, records = posixpath.join(folder, f"pages-{uuid.uuid4().hex}.warc.gz"), 0
                    system, place = locate(path)
                    if system.type_name != "s3":
                        system.create_dir(posixpath.dirname(place), recursive=True)
                    out = system.open_output_stream(place, compression=None)
                payload = memoryview(payloads[i].as_buffer())
                packer = zlib.compressobj(wbits=31)
                out.write(packer.compress(_head(page_id, url, len(payload), digest, refers_to, date)))
                for start in range(0, 0 if refers_to is not None else len(payload), CHUNK_BYTES):
                    out.write(packer.compress(payload[start : start + CHUNK_BYTES]))
                out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = (
        hashed.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
        .filter("pages > 1")
    )
    records = hashed.join(first, "digest", "left").select(
        "page_id", "url", "digest", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"), "payload"
    )
    return keep(records.mapInArrow(write, "path string, records long"), "warc-archives")


def _fields(archive: gzip.GzipFile) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    fields = {}
    while line := archive.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def chunks_of(path: str) -> Iterator[dict]:
    """Rows of the chunk table for one archive, in order."""
    system, place = locate(path)
    with system.open_input_stream(place, compression=None, buffer_size=CHUNK_BYTES) as raw, gzip.GzipFile(fileobj=raw) as archive:
        while archive.readline():
            record = _fields(archive)
            before = archive.tell()
            archive.readline()
            http = _fields(archive)
            left = int(record["content-length"]) - (archive.tell() - before)
            row = {
                "page_id": _page(record["warc-record-id"]),
                "record_type": record["warc-type"],
                "refers_to": _page(record.get("warc-refers-to")),
                "stated_bytes": int(http["content-length"]),
                "stated_digest": record["warc-payload-digest"].removeprefix("sha256:"),
                "url": record["warc-target-uri"],
            }
            digest, size, chunk = hashlib.sha256(), 0, 0
            while chunk == 0 or left:
                data = archive.read(min(left, CHUNK_BYTES))
                if left and not data:
                    raise EOFError(f"{path} ends inside a record")
                digest.update(data)
                size, left = size + len(data), left - len(data)
                yield row | {"chunk": chunk, "data": data, "bytes_so_far": size, "digest_so_far": digest.hexdigest(), "last": not left}
                chunk += 1
            archive.read(4)


def read_chunks(archives: DataFrame) -> DataFrame:
    """The chunk table of the archives named by ``path``: ``page_id``, ``chunk``, ``data`` and what is known so far.

    ``bytes_so_far`` and ``digest_so_far`` of a record's ``last`` chunk are those of
    its whole payload. A revisit has one empty chunk; its ``stated_bytes`` and
    ``stated_digest`` describe the payload it refers to.
    """
    names = [field.split(" ")[0] for field in CHUNKS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, kind) for name, kind in zip(names, [pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()])])
        rows, size = [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for row in chunks_of(path):
                    rows.append(row)
                    size += len(row["data"]) + 200
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(read, CHUNKS)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives, read these back and return what they hold.

    One row per page: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``.
    """
    archives = write_archives(pages, new_workspace(pages.sparkSession, "warc"))
    whole = F.col("record_type") == "response"
    return read_chunks(archives).filter("last").select(
        "page_id",
        F.when(whole, F.col("bytes_so_far")).otherwise(F.col("stated_bytes")).alias("payload_bytes"),
        F.when(whole, F.col("digest_so_far")).otherwise(F.col("stated_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )

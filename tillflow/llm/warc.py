"""Web archives: write pages as WARC files and read them back.

Every record is a gzip member of its own, as the format asks, so a reader
can stop, skip or start at any record.  Of equal payloads only the first
page's is stored; the others become ``revisit`` records that point to it.

The reader walks through a file from front to back: it inflates a bounded
block at a time, takes each record's length from its header, and checks
the payload against the digest stored with it.  A damaged record raises an
error that names the archive.

Null pages are written with an empty payload and a null url as
``urn:page:<id>``.  Repeated rows of a page give repeated records of the same
type: a revisit always points to another page.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.tables import materialize
from tillflow.session import work_area

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
BLOCK = 1 << 18
RECORDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def arrow_uri(uri: str) -> str:
    """A folder's address as the file library spells it: Hadoop's names for S3 are unknown there."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def file_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path in it."""
    return fs.FileSystem.from_uri(arrow_uri(uri))


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``digest``, and ``first_id`` where an equal payload of a smaller page is stored.

    ``pages`` has ``page_id, url, html``.  Payloads are compared by SHA-256.
    The digests are counted before the join, so a payload that a third of
    all pages share costs one row per task; adaptive execution splits its
    side of the join.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    firsts = (
        pages.where(F.octet_length("html") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return pages.join(firsts, "digest", "left").withColumn(
        "first_id", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    )


def record(kind: str, headers: dict[str, object], block: bytes) -> bytes:
    """One WARC record as a gzip member."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers.items())]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head) + packer.compress(block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write the rows of ``with_revisits`` as archives in the shared ``folder``.

    Returns a stored table of the finished archives (``archive``, ``records``,
    ``bytes``).  A task that is repeated writes new files, and only those of
    the attempt that succeeded are listed.
    """
    captured = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_store(folder)
        store.create_dir(base, recursive=True)
        rows = (row for batch in batches for at in range(0, batch.num_rows, 200) for row in batch[at : at + 200].to_pylist())
        row = next(rows, None)
        while row:
            name = f"{uuid.uuid4().hex}.warc.gz"
            records = size = 0
            with store.open_output_stream(f"{base}/{name}", compression=None) as out:
                while row and size < archive_bytes:
                    data = page_record(row, captured)
                    out.write(data)
                    records, size, row = records + 1, size + len(data), next(rows, None)
            yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/{name}", "records": records, "bytes": size}])

    return materialize(pages.mapInArrow(write, "archive string, records long, bytes long"), "archives")


def page_record(row: dict, captured: str) -> bytes:
    """The response or revisit record of a page."""
    payload = row["html"].encode()
    headers = {
        "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Date": captured,
        "WARC-Target-URI": quote(row["url"] or f"urn:page:{row['page_id']}", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if row["first_id"] is None:
        return record("response", headers, http + payload)
    headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers["WARC-Refers-To"] = f"<urn:page:{row['first_id']}>"
    return record("revisit", headers, http)


def members(file: BinaryIO) -> Iterator[bytearray]:
    """The inflated gzip members of a file, read a block at a time."""
    data = file.read(BLOCK)
    while data:
        inflater, member = zlib.decompressobj(31), bytearray()
        while not inflater.eof:
            if not data and not (data := file.read(BLOCK)):
                raise ValueError("the archive ends within a record")
            member += inflater.decompress(data, BLOCK)
            data = inflater.unconsumed_tail or inflater.unused_data
        yield member
        data = data or file.read(BLOCK)


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.lstrip("-").isdigit() else None


def parse_record(member: bytearray) -> dict | None:
    """A page from one record, its payload verified; None for other record types."""
    head, _, rest = bytes(member).partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    if not version.startswith("WARC/") or rest[length:] != b"\r\n\r\n":
        raise ValueError("a record does not end where its content length says")
    kind, digest = headers["WARC-Type"], headers.get("WARC-Payload-Digest", "").removeprefix("sha256:")
    if kind not in ("response", "revisit"):
        return None
    payload = rest[:length].partition(b"\r\n\r\n")[2] if kind == "response" else None
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": _page(headers["WARC-Record-ID"]),
        "url": headers.get("WARC-Target-URI"),
        "record_type": kind,
        "refers_to": _page(headers.get("WARC-Refers-To")),
        "payload_bytes": int(headers["WARC-Payload-Length"]) if payload is None else len(payload),
        "payload_digest": digest,
        "payload": payload,
    }


def read_archives(archives: DataFrame) -> DataFrame:
    """The page records of the files in the column ``archive``, a task per few files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["archive"].to_pylist():
                store, path = file_store(uri)
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as file:
                    try:
                        for row in filter(None, map(parse_record, members(file))):
                            rows.append(row)
                            held += len(row["payload"] or b"")
                            if held > 1 << 24 or len(rows) == 2000:
                                yield pa.RecordBatch.from_pylist(rows, RECORDS)
                                rows, held = [], 0
                    except (ValueError, KeyError, zlib.error) as error:
                        raise ValueError(f"{uri}: {error}") from error
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)

    schema = (
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
        "payload binary"
    )
    files = max(1, archives.count())
    return archives.select("archive").repartition(files).mapInArrow(read, schema)


def archive_folder(spark: SparkSession) -> str:
    """A new shared folder for archives, as a URI."""
    path = work_area(spark, "warc")
    return path if "://" in path else f"file://{path.removeprefix('file:')}"

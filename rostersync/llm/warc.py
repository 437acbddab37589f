"""Writing web pages to WARC archives and reading archives record by record.

An archive is a series of gzip members, one per record. Pages with the same payload are
stored once: the page with the largest id as a response, the others as revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersync.sources import read_table
from rostersync.operators.sizing import bounded_broadcast
from rostersync.sources.store import new_job_dir, written

#: An archive is closed once it is this large.
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, payload binary, verified boolean"
)


def digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _one_line(value: str | None) -> str | None:
    return None if value is None else re.sub(r"[\r\n]+", " ", value)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record. A revisit holds the HTTP headers alone, which tell the payload's size."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": _one_line(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "WARC-Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` as archives in ``folder``; returns their ``path`` and number of ``records``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a NULL page is an empty one. The folder must be
    reachable from all executors. Every attempt at a task has files of its own, so only the
    archives returned count. Of pages with the same payload, the one with the largest id is a
    response; all rows with that id are, and so are pages of which none has an id.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        out, files = None, []
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    files.append([f"{folder}/{uuid.uuid4().hex}.warc.gz", 0])
                    out = system.open_output_stream(f"{root}/{files[-1][0].rsplit('/', 1)[1]}", compression=None)
                payload = (page["html"] or "").encode("utf-8", "surrogatepass")
                out.write(gzip.compress(record(page["page_id"], page["url"], payload, page["refers_to"]), 6, mtime=0))
                files[-1][1] += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        paths, counts = zip(*files) if files else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(counts, pa.int64())], ["path", "records"]
        )

    payload = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    pages = pages.select("page_id", "url", "html", payload.alias("digest"))
    repeated = pages.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response"))
    # Only the digests move. Joined by digest, all copies of an error page would go to one task.
    stored = pages.join(bounded_broadcast(repeated), "digest", "left").withColumn("refers_to", refers_to)
    html = F.when(F.col("html") != "", F.col("html"))
    return stored.select("page_id", "url", html.alias("html"), "refers_to").mapInArrow(write, "path string, records long")


def members(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The content of each gzip member of a file that comes in chunks."""
    inflate, content = zlib.decompressobj(zlib.MAX_WBITS | 16), []
    begun = False
    for chunk in chunks:
        while chunk:
            begun = True
            content.append(inflate.decompress(chunk))
            chunk = inflate.unused_data
            if inflate.eof:
                yield b"".join(content)
                inflate, content, begun = zlib.decompressobj(zlib.MAX_WBITS | 16), [], False
            else:
                break
    if begun:
        raise ValueError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value for name, _, value in pairs}


def parse(content: bytes) -> dict:
    """The fields of one record, framed by its Content-Length and checked against its digests."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = int(fields["content-length"])
    block = rest[:size]
    if not head.startswith(b"WARC/") or len(block) < size or rest[size:] != b"\r\n\r\n":
        raise ValueError("malformed WARC record")
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    stated = fields["warc-payload-digest"].removeprefix("sha1:")
    number = lambda name: int(fields[name]) if name in fields else None
    return {
        "page_id": number("warc-page-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": number("warc-refers-to-page-id"),
        "payload_digest": stated,
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload": None if revisit else payload,
        "verified": f"sha1:{digest(block)}" == fields["warc-block-digest"] and (revisit or digest(payload) == stated),
    }


def read_archives(archives: DataFrame, batch_bytes: int = 16 << 20) -> DataFrame:
    """The records of archives, given by their ``path``.

    Each archive is read from start to end by one task, which holds one record and one
    batch of results at a time. ``payload`` is NULL for revisits; ``verified`` tells whether
    block and payload match their digests. A malformed or cut off archive is an error.
    """
    schema = pa.schema(
        [(n, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}[t])
         for n, t in (column.split() for column in _RECORDS.split(", "))]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, name = _open(path)
                rows, held = [], 0
                with system.open_input_stream(name, compression=None) as file:
                    for content in members(iter(lambda: file.read(READ_BYTES), b"")):
                        rows.append(parse(content))
                        held += len(content)
                        if held >= batch_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").mapInArrow(read, _RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then list the records as read back from the archives."""
    pages = read_table(spark, data_dir, "pages")
    folder = new_job_dir(spark, "warc")
    archives = written(write_archives(pages, folder))
    # By range, so that each archive gets a task of its own.
    records = read_archives(archives.repartitionByRange(max(1, archives.count()), "path"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "verified")

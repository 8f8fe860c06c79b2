"""Writing pages to WARC files and reading WARC files as a table of record chunks.

Each task writes its own gzipped archives to the shared folder; the table of their paths
lists only those of tasks that succeeded.  A payload that occurs more than once is stored
once, the other records refer to it.  Reading streams: however large a record is, it comes
as rows of one chunk each, with the digest of all bytes so far.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.llm.storage import saved
from rxlake.session import new_run_folder
from rxlake.tables import read_table

CHUNK_BYTES = 1 << 20
#: Smallest payload for which repeats are stored as references.
LEAST_SHARED_BYTES = 0

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("chunk", pa.int64()), ("data", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()),
    ("last", pa.bool_())])


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))  # the same stores by another name


def _digest(state) -> str:
    return base64.b32encode(state.digest()).decode()


def _head(page_id: int, url: str | None, refers_to: int | None, size: int, digest: str, date: str) -> bytes:
    """The record's header and the HTTP header that stands before the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
              f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        fields.append("WARC-Target-URI: " + "".join(url.splitlines()))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    fields.append(f"Content-Length: {len(http) + (size if refers_to is None else 0)}")
    return ("\r\n".join(fields) + "\r\n\r\n" + http).encode()


def _shared_payloads(pages: DataFrame, least: int) -> DataFrame:
    """``page, refers_to`` for pages whose payload a page with a larger id stores."""
    marks = (pages.select(F.col("page_id").alias("page"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
             .where(F.length("payload") >= least)
             .select("page", F.sha2("payload", 256).alias("same")))
    holders = marks.groupBy("same").agg(F.max("page").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    return marks.join(holders, "same").where("page < refers_to").select("page", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_shared_bytes: int = LEAST_SHARED_BYTES) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to WARC files in ``folder``; returns their ``path`` s.

    Of pages with the same payload, the one with the largest id stores it and the others
    refer to it, from ``least_shared_bytes`` on.  A null html is an empty payload, a null url
    is left out.  page_id must be given and unique.  The folder must be reachable from every
    executor.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        store.create_dir(root, recursive=True)
        name, out = f"{root}/{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            ids, urls, refers = (batch.column(i).to_pylist() for i in (0, 1, 3))
            for page_id, url, refers_to, html in zip(ids, urls, refers, batch.column(2).cast(pa.large_binary())):
                out = out or store.open_output_stream(name, compression=None)
                payload = memoryview(html.as_buffer() or b"")
                parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
                seen = hashlib.sha1()
                for part in parts:
                    seen.update(part)
                packed = zlib.compressobj(wbits=31)  # a gzip member of its own for each record
                out.write(packed.compress(_head(page_id, url, refers_to, len(payload), _digest(seen), date)))
                for part in parts if refers_to is None else []:
                    out.write(packed.compress(part))
                out.write(packed.compress(b"\r\n\r\n") + packed.flush())
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name]})

    placed = (pages.select("page_id", "url", "html")
              .join(_shared_payloads(pages, least_shared_bytes), F.col("page_id") == F.col("page"), "left")
              .select("page_id", "url", "html", "refers_to"))
    return saved(placed.mapInArrow(write, "path string"), "archive-paths")


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name."""
    out = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode().partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def _page_number(name: str | None) -> int | None:
    return int(name.strip("<>").rpartition(":")[2]) if name else None


def _records(stream, with_data: bool) -> Iterator[dict]:
    """One row per chunk of each record in an archive."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = _fields(iter(stream.readline, b""))
        stream.readline()  # HTTP status
        http = _fields(iter(stream.readline, b""))
        row = {"page_id": _page_number(head["warc-record-id"]), "url": head.get("warc-target-uri"),
               "record_type": head["warc-type"], "refers_to": _page_number(head.get("warc-refers-to"))}
        size, stated = int(http["content-length"]), head["warc-payload-digest"].partition(":")[2]
        if row["record_type"] == "revisit":
            yield row | {"chunk": 0, "data": None, "bytes_so_far": size, "digest_so_far": stated, "last": True}
            continue
        seen, done, chunk = hashlib.sha1(), 0, 0
        while chunk == 0 or done < size:
            data = stream.read(min(CHUNK_BYTES, size - done))
            if len(data) < min(CHUNK_BYTES, size - done):
                raise ValueError(f"record {row['page_id']} ends early")
            seen.update(data)
            done += len(data)
            if done == size and _digest(seen) != stated:
                raise ValueError(f"record {row['page_id']} does not match its digest")
            yield row | {"chunk": chunk, "data": data if with_data else None, "bytes_so_far": done,
                         "digest_so_far": _digest(seen), "last": done == size}
            chunk += 1


def read_archives(paths: DataFrame, folder: str, with_data: bool = True) -> DataFrame:
    """The records of archives as chunk rows, in order of ``chunk`` within a ``page_id``.

    Columns: page_id, url, record_type, refers_to, chunk, data, bytes_so_far, digest_so_far,
    last.  A reference has one row without data, with the size and digest of the payload it
    refers to.  ``with_data=False`` leaves ``data`` null.  Damaged records raise an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = _open_folder(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in _records(stream, with_data):
                        rows.append(row)
                        held += 200 + len(row["data"] or b"")
                        if held > 4 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=_CHUNKS)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_CHUNKS)

    return paths.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, chunk long, "
                                  "data binary, bytes_so_far long, digest_so_far string, last boolean")


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive the pages of a table folder and list what the archives hold.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    archive = new_run_folder(spark, "archives")
    paths = write_archives(read_table(spark, folder, "pages"), archive)
    spread = paths.repartition(max(1, paths.count()), "path")
    return (read_archives(spread, archive, with_data=False).where("last")
            .select("page_id", F.col("bytes_so_far").alias("payload_bytes"),
                    F.col("digest_so_far").alias("payload_digest"), "record_type", "refers_to"))

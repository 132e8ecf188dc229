"""Web pages as WARC archives: sorted, deterministic and safe to repeat.

Records are range-sorted by page id, each compressed on its own, and files are
closed once they reach a compressed size.  A payload that several pages share is
stored once; the others become revisit records.  Tasks write under temporary
names and list their files in a manifest; only then do the files get their final
names.  What a lost or repeated task leaves behind is in no manifest.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_path
from .files import open_file, open_new, publish
from .storage import stored

FILE_BYTES = 64 << 20
#: Smaller payloads are always stored, as a revisit record would save nothing.
SHARED_BYTES = 100
#: The pages carry no time of capture, and archives must not depend on when they are written.
DATE = "1970-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "path string, temporary string, records long, bytes long"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed record; ``refers_to`` makes it a revisit of that page."""
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Content-Length: %d\r\n\r\n" % len(payload))
    revisit = refers_to is not None
    if not revisit:
        block += payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": DATE,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "X-Payload-Length": len(payload),
    }
    if page_id is not None:
        headers["X-Page-ID"] = page_id
    if revisit:
        headers |= {"WARC-Profile": REVISIT, "WARC-Refers-To": _record_id(refers_to, digest),
                    "X-Refers-To-Page-ID": refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _write(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int) -> Iterator[pa.RecordBatch]:
    task, attempt = TaskContext.get().partitionId(), uuid4().hex
    done: list[tuple[str, str, int, int]] = []
    file, records, size = None, 0, 0
    page, shared, stored_here = object(), {}, set()

    def close() -> None:
        file.close()
        name = f"{folder}/pages-{task:06d}-{len(done):06d}.warc.gz"
        done.append((name, f"{name}.{attempt}", records, size))

    for batch in batches:
        for page_id, url, html, digest, first in zip(*(batch.column(c).to_pylist() for c in (
                "page_id", "url", "html", "digest", "first"))):
            if page_id != page:
                page, shared, stored_here = page_id, {}, set()
            if html is None:  # a notice, ahead of the page itself: others hold this payload too
                shared[digest] = first
                continue
            refers_to = shared.get(digest)
            if refers_to is not None and refers_to == page_id and digest not in stored_here:
                stored_here.add(digest)
                refers_to = None
            if file is None:
                file, records, size = open_new(
                    f"{folder}/pages-{task:06d}-{len(done):06d}.warc.gz.{attempt}"), 0, 0
            size += file.write(record(page_id, url, html.encode(), digest, refers_to))
            records += 1
            if size >= file_bytes:
                close()
                file = None
    if file is not None:
        close()
    if done:
        yield pa.record_batch([pa.array(c) for c in zip(*done)], names=["path", "temporary", "records", "bytes"])


def _publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for temporary, final in zip(batch.column("temporary").to_pylist(), batch.column("path").to_pylist()):
            publish(temporary, final)
        yield batch


def write_archives(pages: DataFrame, file_bytes: int = FILE_BYTES, shared_bytes: int = SHARED_BYTES) -> DataFrame:
    """Write pages (page_id, url, html) as archives and return their manifest.

    Of pages with equal payloads of at least ``shared_bytes``, the one with the
    smallest page_id holds the payload and the others refer to it.  A null page
    has an empty payload, a null address becomes about:blank.  A page without an
    id is stored, or refers to a page with one.  Rows that repeat a page are
    records of their own; the first holds the payload."""
    folder = work_path(pages.sparkSession, "archives")
    full = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    ).withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    digests = stored(full.where(F.octet_length("html") >= shared_bytes).select("page_id", "digest"), "digests")
    shared = (digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1 and first is not null").drop("n"))
    notices = digests.join(shared, "digest").distinct().select(
        "page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"),
        "digest", "first")
    rows = full.withColumn("first", F.lit(None).cast("long")).unionByName(notices)
    ordered = rows.repartitionByRange("page_id").sortWithinPartitions(
        "page_id", F.col("html").isNotNull(), "digest", "url")
    manifest = stored(ordered.mapInArrow(lambda batches: _write(batches, folder, file_bytes), MANIFEST), "manifest")
    return stored(manifest.mapInArrow(_publish, MANIFEST), "manifest").drop("temporary")


def records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record of an archive, checked against its digests."""
    with open_file(path) as raw, gzip.GzipFile(fileobj=raw) as file:
        while line := file.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"no record where one should start in {path}")
            headers = {}
            while (line := file.readline()) != b"\r\n":
                name, _, value = line.decode().rstrip("\r\n").partition(": ")
                headers[name] = value
            block = file.read(int(headers["Content-Length"]))
            if f"sha256:{hashlib.sha256(block).hexdigest()}" != headers["WARC-Block-Digest"]:
                raise ValueError(f"a damaged record in {path}")
            file.read(4)
            yield headers, block.partition(b"\r\n\r\n")[2]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows = []
            for headers, payload in records(path):
                response = headers["WARC-Type"] == "response"
                page_id, refers_to = (int(headers[x]) if x in headers else None
                                      for x in ("X-Page-ID", "X-Refers-To-Page-ID"))
                rows.append((page_id, headers["WARC-Target-URI"],
                             len(payload) if response else int(headers["X-Payload-Length"]),
                             hashlib.sha256(payload).hexdigest() if response
                             else headers["WARC-Payload-Digest"].removeprefix("sha256:"),
                             headers["WARC-Type"], refers_to))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_archives(manifest: DataFrame) -> DataFrame:
    """What the archives of a manifest hold, one row for each record."""
    return manifest.select("path").repartition(max(manifest.count(), 1)).mapInArrow(
        _read, "page_id long, url string, payload_bytes long, payload_digest string, "
               "record_type string, refers_to long")

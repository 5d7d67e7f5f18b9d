"""Web archives (WARC 1.1) of a page table, read back as a table of payload chunks.

Pages with equal payloads are stored once: the page with the smallest id is a
``response``, the others are ``revisit`` records that refer to it.  Payloads
are written from slices of the column's own memory and read in chunks of a
fixed size.  Each chunk is a row with the record's id, the chunk's number and
the digest of the payload up to its end, so no reader ever holds a whole record.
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
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.choices import small_enough
from panelkit.llm.token_planes import shared_uri
from panelkit.sources.workspace import Workspace

CHUNK_BYTES = 256 << 10
#: The page table has no fetch times, and equal input should give equal archives.
DATE = "1970-01-01T00:00:00Z"

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_ID = "urn:page:"
_CHUNKS = (
    "page_id bigint, chunk int, record_type string, refers_to bigint, chunk_bytes bigint, "
    "payload_bytes bigint, payload_digest string, is_last boolean, data binary"
)


def payload_prints(pages: DataFrame) -> DataFrame:
    """(page_id, print, digest, size) of each page's payload; ``print`` tells payloads of one page_id apart."""
    html = F.coalesce("html", F.lit(""))
    return pages.select("page_id", F.xxhash64("html").alias("print"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("size"))


def find_revisits(prints: DataFrame, *, least_bytes: int = 0) -> DataFrame:
    """(page_id, print, refers_to) of each page whose payload another page with a smaller id has as well.

    ``prints`` comes from :func:`payload_prints` and should be saved, as it is read twice.
    """
    prints = prints.where(F.col("page_id").isNotNull() & (F.col("size") >= least_bytes))
    first = prints.groupBy("digest", "size").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return prints.join(first, ["digest", "size"]).where("page_id != refers_to").select("page_id", "print", "refers_to").distinct()


def write_archives(pages: DataFrame, revisits: DataFrame, folder: str) -> DataFrame:
    """Write a record for each page, a gzip member each, and return the (path, n_records) of the files.

    A retried task writes a new file; only the files of the rows that are kept count.
    """
    rows = pages.select("page_id", "url", "html", F.xxhash64("html").alias("print"))
    rows = rows.join(small_enough(revisits), ["page_id", "print"], "left").select("page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, n = None, 0
        for batch in batches:
            if sink is None:
                files, base = fs.FileSystem.from_uri(folder)
                files.create_dir(base, recursive=True)
                name = f"{uuid.uuid4().hex}.warc.gz"
                sink = files.open_output_stream(f"{base}/{name}", compression=None)
            for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                _write_record(sink, page_id.as_py(), url.as_py(), html.as_buffer() if html.is_valid else b"", refers_to.as_py())
            n += batch.num_rows
        if sink is not None:
            sink.close()
            yield pa.record_batch({"path": [f"{folder}/{name}"], "n_records": [n]})

    return rows.mapInArrow(write, "path string, n_records bigint")


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _write_record(sink, page_id: int | None, url: str | None, payload, refers_to: int | None) -> None:
    payload = memoryview(payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda c: f'%{ord(c[0]):02X}', url or f'{_ID}{page_id}')}",
        f"WARC-Payload-Digest: sha1:{_digest(hashlib.sha1(payload))}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        head += [
            f"WARC-Refers-To: <{_ID}{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"X-Payload-Length: {len(payload)}",
        ]
        payload = payload[:0]
    head.append(f"Content-Length: {len(_HTTP) + len(payload)}")
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    sink.write(packer.compress("\r\n".join([*head, "\r\n"]).encode() + _HTTP))
    for at in range(0, len(payload), CHUNK_BYTES):
        sink.write(packer.compress(payload[at : at + CHUNK_BYTES]))
    sink.write(packer.compress(b"\r\n\r\n") + packer.flush())


def _headers(source) -> dict[str, str]:
    lines = iter(source.readline, b"\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.decode().partition(":") for line in lines)}


def _number(uri: str | None) -> int | None:
    found = re.fullmatch(f"<{_ID}(-?\\d+)>", uri or "")
    return int(found[1]) if found else None


def read_chunks(source, *, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> Iterator[tuple]:
    """The chunk rows of an open, uncompressed archive; a payload of no bytes has one empty chunk.

    A revisit has one empty chunk as well, with the size and digest of the full payload.
    """
    while version := source.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        head = _headers(source)
        record = (_number(head.get("warc-record-id")), head["warc-type"], _number(head.get("warc-refers-to")))
        left = int(head["content-length"])
        while line := source.readline():
            left -= len(line)
            if line == b"\r\n":
                break
        sha1, size, number = hashlib.sha1(), 0, 0
        while True:
            data = source.read(min(left, chunk_bytes))
            if left and not data:
                raise ValueError(f"the archive ends inside record {head.get('warc-record-id')}")
            left -= len(data)
            size += len(data)
            sha1.update(data)
            full = (size, _digest(sha1))
            if record[1] == "revisit":
                full = (int(head["x-payload-length"]), head["warc-payload-digest"].removeprefix("sha1:"))
            yield (record[0], number, *record[1:], len(data), *full, not left, data if with_data else None)
            number += 1
            if not left:
                break
        source.read(4)


def read_archives(files: DataFrame, *, with_data: bool = True) -> DataFrame:
    """The chunk table of archives listed by :func:`write_archives`, a file per task."""
    names = [row.path for row in files.select("path").collect()]  # one row a file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("chunk", pa.int32()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk_bytes", pa.int64())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("is_last", pa.bool_()), ("data", pa.binary())]
        )
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                held = []
                for row in read_chunks(source, with_data=with_data):
                    held.append(row)
                    if len(held) == (32 if with_data else 4096):
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                        held = []
                if held:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    table = files.sparkSession.createDataFrame([(name,) for name in names], "path string")
    return table.repartition(max(1, len(names))).mapInArrow(read, _CHUNKS)


def archive_pages(pages: DataFrame, *, least_bytes: int = 0, workspace: Workspace | None = None) -> DataFrame:
    """Archive all pages in the run's folder and list the records that are read back.

    ``pages`` has an integer ``page_id``, a ``url`` and an ``html``; other
    columns are ignored and a null html counts as empty.  Payloads of fewer than
    ``least_bytes`` bytes are always stored in full.  Returns one row per page:
    page_id, payload_bytes, payload_digest (SHA-1 in base 32), record_type and
    refers_to.  A page without id is a response.  Rows that repeat a page_id get a
    record each; a revisit then refers to the one with its own payload.
    """
    workspace = workspace or Workspace(pages.sparkSession)
    prints = workspace.save(payload_prints(pages), "payload-prints")
    revisits = workspace.save(find_revisits(prints, least_bytes=least_bytes), "revisits")
    files = workspace.save(write_archives(pages, revisits, f"{shared_uri(pages.sparkSession, workspace.path)}/archives"), "archive-files")
    ends = read_archives(files, with_data=False).where("is_last")
    return ends.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

"""Token ids on disk as compressed planes, with an index for reading any range.

A file holds blocks of a fixed number of ids.  Each block is turned from a list
of 32-bit ids into planes, the first bytes (or bits) of all ids, then the
second ones and so on, and each plane is compressed by itself.  Planes of high
bytes are nearly constant and shrink to almost nothing.  The index at the end
of the file has the place of every plane and the documents with their lengths:

    "PLANES1\\n" | planes of all blocks | index (zstandard, JSON and arrays) | index length, 8 bytes
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from panelkit.llm.tokens import ids_crc32, read_tokenizer, text_encoder
from panelkit.sources.workspace import Workspace

MAGIC = b"PLANES1\n"
BLOCK_IDS = 1 << 16

_FILES = "part int, path string, n_docs bigint, n_ids bigint"
_DOCS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"

#: Hadoop's names of file systems where others call them differently.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_planes(ids: np.ndarray, kind: str) -> list[bytes]:
    """The 4 byte planes or 32 bit planes of 32-bit ids."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if kind == "bit":
        rows = np.unpackbits(rows, axis=1, bitorder="little")
        return [np.packbits(plane).tobytes() for plane in rows.T]
    return [plane.tobytes() for plane in rows.T]


def from_planes(planes: list[bytes], count: int, kind: str) -> np.ndarray:
    """The ids that :func:`to_planes` took."""
    columns = [np.frombuffer(plane, np.uint8) for plane in planes]
    if kind == "bit":
        bits = np.stack([np.unpackbits(plane, count=count) for plane in columns], axis=1)
        return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    return np.ascontiguousarray(np.stack(columns, axis=1)).view("<u4").ravel()


class PlaneWriter:
    """Writes documents' ids to an open binary file, holding one block at a time."""

    def __init__(self, sink, *, kind: str = "byte", block_ids: int = BLOCK_IDS, level: int = 3):
        self._sink, self._kind, self._size = sink, kind, block_ids
        self._zstd = zstandard.ZstdCompressor(level=level)
        self._held: list[np.ndarray] = []
        self._n_held = 0
        self._at = len(MAGIC)
        self._planes: list[list[int]] = []
        self._doc_ids: list[int | None] = []
        self._lengths: list[int] = []
        sink.write(MAGIC)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._doc_ids.append(doc_id)
        self._lengths.append(len(ids))
        self._held.append(ids)
        self._n_held += len(ids)
        if self._n_held >= self._size:
            ids = np.concatenate(self._held)
            whole = len(ids) - len(ids) % self._size
            for first in range(0, whole, self._size):
                self._write(ids[first : first + self._size])
            self._held, self._n_held = [ids[whole:]], len(ids) - whole

    def _write(self, block: np.ndarray) -> None:
        ends = []
        for plane in to_planes(block, self._kind):
            data = self._zstd.compress(plane)
            self._sink.write(data)
            self._at += len(data)
            ends.append(self._at)
        self._planes.append(ends)

    def close(self) -> tuple[int, int]:
        """Write the rest and the index; the numbers of documents and ids."""
        if self._n_held:
            self._write(np.concatenate(self._held))
        n_ids = sum(self._lengths)
        head = {"kind": self._kind, "block_ids": self._size, "n_ids": n_ids, "ends": self._planes, "doc_ids": self._doc_ids, "lengths": self._lengths}
        index = self._zstd.compress(json.dumps(head, separators=(",", ":")).encode())
        self._sink.write(index + struct.pack("<Q", len(index)))
        return len(self._lengths), n_ids


class PlaneReader:
    """Reads ids of an open plane file by position; ``doc_ids`` and ``lengths`` list its documents in order."""

    def __init__(self, source):
        size = source.size()
        (length,) = struct.unpack("<Q", source.read_at(8, size - 8))
        index = json.loads(zstandard.ZstdDecompressor().decompress(source.read_at(length, size - 8 - length)))
        self._source, self._zstd = source, zstandard.ZstdDecompressor()
        self._kind, self._size, self._ends = index["kind"], index["block_ids"], index["ends"]
        self.n_ids, self.doc_ids, self.lengths = index["n_ids"], index["doc_ids"], index["lengths"]
        self._last: tuple[int, np.ndarray] = (-1, np.zeros(0, "<u4"))

    def _block(self, k: int) -> np.ndarray:
        if self._last[0] != k:
            begin = self._ends[k - 1][-1] if k else len(MAGIC)
            data, planes, at = self._source.read_at(self._ends[k][-1] - begin, begin), [], 0
            for end in self._ends[k]:
                planes.append(self._zstd.decompress(data[at : end - begin]))
                at = end - begin
            self._last = (k, from_planes(planes, min(self._size, self.n_ids - k * self._size), self._kind))
        return self._last[1]

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids number ``first`` to ``last`` (not included); only the blocks that hold them are read."""
        blocks = range(first // self._size, -(-last // self._size))
        parts = [self._block(k)[max(0, first - k * self._size) : last - k * self._size] for k in blocks] if last > first else []
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")


def write_token_planes(
    docs: DataFrame, folder: str, *, tokenizer: str, end_id: int = 1, kind: str = "byte", block_ids: int = BLOCK_IDS
) -> DataFrame:
    """Encode every text and write the ids in ascending doc_id order, a file per partition.

    Returns (part, path, n_docs, n_ids); the files in order of ``part`` hold the
    whole corpus.  A null text counts as empty, ``end_id`` closes each document,
    and a null doc_id sorts first.  A retried task writes a new file, and only
    the files of the rows that are kept count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        part, files, writer = TaskContext.get().partitionId(), None, None
        for batch in batches:
            if writer is None:
                files, base = fs.FileSystem.from_uri(folder)
                files.create_dir(base, recursive=True)
                name = f"part-{part:06d}-{uuid.uuid4().hex}.planes"
                sink = files.open_output_stream(f"{base}/{name}", compression=None)
                writer = PlaneWriter(sink, kind=kind, block_ids=block_ids)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                writer.add(doc_id, np.append(encoder.encode(text.as_py()).astype("<u4"), np.uint32(end_id)))
        if writer is not None:
            n_docs, n_ids = writer.close()
            sink.close()
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"], "n_docs": [n_docs], "n_ids": [n_ids]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, _FILES)


def read_token_planes(files: DataFrame) -> DataFrame:
    """One row per document of saved plane files: doc_id, start, n_tokens and ids_crc32, from the ids read back."""
    spark = files.sparkSession
    starts, at = [], 0
    for row in sorted(files.collect()):  # one row a file
        starts.append((row.path, at))
        at += row.n_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    reader = PlaneReader(source)
                    lengths = np.array(reader.lengths, np.int64)
                    ends = np.cumsum(lengths)
                    sums = [ids_crc32(reader.ids(end - n, end)) for n, end in zip(lengths.tolist(), ends.tolist(), strict=True)]
                yield pa.record_batch(
                    {"doc_id": pa.array(reader.doc_ids, pa.int64()), "start": start + ends - lengths, "n_tokens": lengths, "ids_crc32": pa.array(sums, pa.int64())}
                )

    table = spark.createDataFrame(starts, "path string, start bigint")
    return table.repartition(max(1, len(starts))).mapInArrow(read, _DOCS)


def token_planes(docs: DataFrame, *, tokenizer: str | None = None, workspace: Workspace | None = None) -> DataFrame:
    """Write the corpus as token planes in the run's folder and list its documents from the files.

    Repeated rows and rows with a null doc_id are documents like any others.
    """
    workspace = workspace or Workspace(docs.sparkSession)
    text = read_tokenizer(tokenizer, "word_bpe_49k.json")
    files = write_token_planes(docs, f"{shared_uri(docs.sparkSession, workspace.path)}/token-planes", tokenizer=text)
    return read_token_planes(workspace.save(files, "token-plane-files"))


def shared_uri(spark: SparkSession, path: str) -> str:
    """A folder as file writers outside Spark name it; Spark's own file system fills in what a plain path leaves out."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return outside_uri(files.makeQualified(folder).toString())


def outside_uri(uri: str) -> str:
    """A Hadoop address with the scheme and slashes that other libraries expect."""
    scheme, rest = uri.split(":", 1)
    return f"{_SCHEMES.get(scheme, scheme)}://{rest if not rest.startswith('//') else rest[2:]}"

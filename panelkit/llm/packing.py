"""Best-fit decreasing packing of tokenized documents into sequences of fixed length.

Documents are encoded where they lie, and only their lengths are shuffled.  They
are dealt into large groups, and each group is packed longest first: a document
goes to the open sequence with the least room that still fits it, found in a
segment tree over the remaining capacities.  What a group leaves in sequences that
are far from full is packed again, together with that of all other groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import small_batches
from panelkit.llm.tokens import ids_crc32, read_tokenizer, text_encoder
from panelkit.sources.workspace import Workspace

#: Pieces that one task packs together.
GROUP_PIECES = 200_000
#: A sequence is packed again if more than this part of it is empty.
LOOSE_PART = 64

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class OpenBins:
    """Bins by remaining capacity; a segment tree tells which capacities have an open bin."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = bytearray(2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, number: int) -> None:
        """Open a bin with some room left."""
        self._bins[room].append(number)
        at = room + self._leaves
        while at and not self._tree[at]:
            self._tree[at] = 1
            at >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, number) of the tightest bin that has the room; none: None."""
        at, tree = need + self._leaves, self._tree
        if not tree[at]:
            while at > 1 and (at & 1 or not tree[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self._leaves:
                at = 2 * at if tree[2 * at] else 2 * at + 1
        room = at - self._leaves
        number = self._bins[room].pop()
        if not self._bins[room]:
            tree[at] = 0
            while at > 1 and not tree[at ^ 1]:
                at >>= 1
                tree[at] = 0
        return room, number


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each length; they must come in descending order."""
    bins, offsets, n_bins = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    open_bins = OpenBins(capacity)
    for i, length in enumerate(lengths.tolist()):
        room, number = open_bins.take(length) or (capacity, n_bins)
        n_bins = max(n_bins, number + 1)
        bins[i], offsets[i] = number, capacity - room
        if room > length:
            open_bins.add(room - length, number)
    return bins, offsets


def token_pieces(docs: DataFrame, *, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces to pack: whole documents, or runs of ``length`` ids of longer ones, the first run perhaps shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encoder.encode(text.as_py()).astype("<u4"), np.uint32(end_id))
                edges = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
                rows += [(doc_id, k, a, b - a, ids_crc32(ids[a:b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            columns = zip(*rows) if rows else [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
        encoder.forget()  # the process lives on, perhaps with other stages' tasks

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def pack(pieces: DataFrame, workspace: Workspace, *, length: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` must be a saved table, as it is read twice.  Groups are dealt by
    chance, so no document or source can fill one.
    """
    names, settled, left, groups = pieces.columns, None, pieces, -(-pieces.count() // group_pieces) or 1
    for turn in count():

        def place(group: pa.Table) -> pa.Table:
            group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
            lengths = group["length"].to_numpy()
            bins, offsets = best_fit(lengths, length)
            room = length - np.bincount(bins, lengths).astype(np.int64)[bins]
            number = (turn << 56) + (group["group"][0].as_py() << 32) + bins
            columns = {"offset": offsets, "sequence_id": number, "room": room}
            return pa.table({**{c: group[c] for c in names}, **columns})

        dealt = left.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(turn)), F.lit(groups)))
        packed = dealt.groupBy("group").applyInArrow(place, f"{_PIECES}, offset bigint, sequence_id bigint, room bigint")
        if groups == 1:
            return packed if settled is None else settled.unionByName(packed)
        packed = workspace.save(packed, f"packed-{turn}")
        loose = packed.where(F.col("room") > length // LOOSE_PART)
        fewer = -(-loose.count() // group_pieces)
        if not fewer or 2 * fewer > groups:  # a group has pieces enough to fill what can be filled
            return packed if settled is None else settled.unionByName(packed)
        full = packed.where(F.col("room") <= length // LOOSE_PART)
        settled = full if settled is None else settled.unionByName(full)
        left, groups = loose.select(names), fewer


def pack_documents(
    docs: DataFrame, *, tokenizer: str | None = None, length: int = 2048, end_id: int = 0, workspace: Workspace | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` ids.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are ignored
    and a null text counts as empty, so it packs as its end id alone.  Repeated
    rows are packed once each.  Returns one row per piece: doc_id, piece, start,
    length, ids_crc32, sequence_id and offset.
    """
    workspace = workspace or Workspace(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer=read_tokenizer(tokenizer, "byte_bpe_50k.json"), length=length, end_id=end_id)
    with small_batches(docs.sparkSession):
        pieces = workspace.save(pieces, "pieces")
    packed = pack(pieces, workspace, length=length)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

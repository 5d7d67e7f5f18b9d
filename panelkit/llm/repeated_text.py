"""Long strings that occur more than once in a corpus, found by sorting suffixes.

A suffix for every byte would multiply the corpus many times over.  So only
suffixes at anchors are sorted: of the places in a string of ``LENGTH`` bytes,
the anchor is the one whose next LEAD bytes have the least hash.  Equal strings
have their anchor at the same place, and neighbouring strings mostly share one,
so a suffix stands for dozens of strings.

1. Suffixes are grouped by their leading bytes.  A suffix whose leading bytes
   are unique is done, and so are those that agree in all bytes of all their
   strings: these strings repeat as a whole.
2. Of the others, one of each kind is fetched with its bytes.  Sampled splitters
   deal them into buckets by range of their leading bytes.  A bucket sorts its
   strings by multikey quicksort, and neighbours that are equal repeat.
3. Splitters never part equal leading bytes, so no bucket has to look across its
   boundaries, unless too many kinds share them.  Their strings are dealt out and
   compared one by one, by all of their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import mix
from panelkit.sources.workspace import Workspace

#: Bytes of the strings that are looked for, and leading bytes by which suffixes are told apart.
LENGTH, LEAD = 200, 32
#: Bytes that are hashed at once.
SEGMENT = 1 << 20
#: Suffixes with the same leading bytes that a bucket compares, and those of all that it sorts at once.
MOST_KINDS, SORTED_SUFFIXES = 20_000, 8_192

_BASE = 0x9E3779B97F4A7C15
_PLACE_BITS = np.uint64(SEGMENT.bit_length() + 1)
#: ``place`` holds the first string, the number of strings and the anchor in one number, as most suffixes are shuffled.
_SUFFIXES = "row bigint, place bigint, lead bigint, content bigint"
_PLACE = {"first": "place >> 16", "strings": "(place >> 8) & 255", "anchor": "place & 255"}
_SPANS = "row bigint, start bigint, end bigint"


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    steps = np.full(2 * SEGMENT, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class RangeHashes:
    """Hashes of any ranges of some bytes; equal ranges have equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE)[: len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * _powers(pow(_BASE, -1, 1 << 64))[: len(self._sums)][start])


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[: len(values) - width + 1], before[width - 1 : len(values)])


def anchored_suffixes(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first, strings, anchor, lead, content) of the suffixes that stand for all strings of some texts.

    Text i has the bytes ``cuts[i]`` to ``cuts[i + 1]``.  A suffix stands for
    ``strings`` strings that start at ``first`` and after; its anchor lies
    ``anchor`` bytes behind ``first``.  ``lead`` is a hash of its leading bytes
    and ``content`` one of all the strings together.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 6
    hashes = RangeHashes(data)
    leads = hashes(slice(0, len(data) - LEAD + 1), slice(LEAD, None))
    ranked = (leads >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(leads), dtype=np.uint64)
    anchor = (_sliding_least(ranked, LENGTH - LEAD + 1) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    ends = np.repeat(cuts[1:], np.diff(cuts))[: len(anchor)]
    whole = np.arange(len(anchor)) + LENGTH <= ends
    opens = whole.copy()
    opens[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-1]
    closes = whole.copy()
    closes[:-1] &= (anchor[1:] != anchor[:-1]) | ~whole[1:]
    # The last string of a text and the first one of the next never touch, as a string is longer than a byte.
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    anchor, strings = anchor[first], last - first + 1
    shape = ((anchor - first) * 2 * LENGTH + strings).astype(np.uint64)
    content = mix(hashes(first, last + LENGTH) + shape)
    return np.searchsorted(cuts, first, "right") - 1, first, strings, anchor - first, leads[anchor].view(np.int64), content.view(np.int64)


def _segments(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, cuts, rows, places) of runs of texts; of a longer text, segments that overlap by less than a string."""
    held, rows, places, size = [], [], [], 0
    for row, text in enumerate(column.cast(pa.large_binary())):
        data = text.as_buffer()
        for place in range(0, max(1, len(data) - LENGTH + 1), SEGMENT - LENGTH):
            part = np.frombuffer(data, np.uint8)[place : place + SEGMENT - 1] if len(data) else np.zeros(0, np.uint8)
            if size + len(part) > SEGMENT:
                yield np.concatenate(held), np.cumsum([0, *map(len, held)]), np.array(rows), np.array(places)
                held, rows, places, size = [], [], [], 0
            held.append(part)
            rows.append(row)
            places.append(place)
            size += len(part)
    if held:
        yield np.concatenate(held), np.cumsum([0, *map(len, held)]), np.array(rows), np.array(places)


def tied_strings(n: int, digits: list[Callable[[np.ndarray], np.ndarray]]) -> np.ndarray:
    """Those of ``n`` strings that equal another one, by multikey quicksort.

    Each of ``digits`` gives the next part of some strings.  Strings are sorted
    by one part after the other, and those that no other equals so far drop out.
    """
    left, group = np.arange(n), np.zeros(n, np.int64)
    for digit in digits:
        values = digit(left)
        order = np.lexsort((values, group))
        values, group = values[order], group[order]
        differs = np.ones(len(order) + 1, bool)
        differs[1:-1] = (values[1:] != values[:-1]) | (group[1:] != group[:-1])
        tied = ~(differs[1:] & differs[:-1])
        left, group = left[order][tied], np.cumsum(differs[:-1])[tied]
    return left


def _runs(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the runs of true flags that have one owner."""
    breaks = owner[1:] != owner[:-1]
    opens, closes = flags.copy(), flags.copy()
    opens[1:] &= ~flags[:-1] | breaks
    closes[:-1] &= ~flags[1:] | breaks
    return np.flatnonzero(opens), np.flatnonzero(closes)


def _compare(kinds: pa.Table) -> pa.RecordBatch:
    """The spans of repeated strings in suffixes that occur once, given all that share their leading bytes."""
    texts = kinds["bytes"].combine_chunks().cast(pa.large_binary())
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    row, first, strings, anchor, lead, copies = (kinds[c].to_numpy() for c in ("row", "first", "strings", "anchor", "lead", "copies"))
    owner = np.repeat(np.arange(len(texts)), strings)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    start = offsets[:-1][owner] + nth
    parts = [  # equal strings have their anchor at the same place
        lambda i: mix(lead[owner[i]].view(np.uint64) + (anchor[owner[i]] - nth[i]).astype(np.uint64)),
        lambda i: np.lib.stride_tricks.sliding_window_view(data, 8)[start[i]].copy().view(">u8")[:, 0],
        lambda i: _string_hashes(data, start[i]),
    ]
    repeats = np.zeros(len(owner), bool)
    repeats[tied_strings(len(owner), parts)] = True
    a, b = _runs(repeats & (copies[owner] == 1), owner)
    at = owner[a]
    return pa.record_batch({"row": row[at], "start": first[at] + nth[a], "end": first[at] + nth[b] + LENGTH})


def _string_hashes(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hashes of the strings that start at some places, for data of any size."""
    out = np.zeros(len(start), np.uint64)
    for low in range(0, len(data), SEGMENT):
        inside = (start >= low) & (start < low + SEGMENT)
        hashes = RangeHashes(data[low : low + SEGMENT + LENGTH])
        out[inside] = hashes(start[inside] - low, start[inside] - low + LENGTH)
    return out


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare suffixes that come sorted by ``lead``, some thousands at a time, never parting equal ones."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < SORTED_SUFFIXES:
            continue
        table = pa.Table.from_batches(held)
        lead = table["lead"].to_numpy()
        last = int(np.searchsorted(lead, lead[-1], "left"))
        if last:
            yield _compare(table.slice(0, last))
            held = table.slice(last).to_batches()
    if held:
        yield _compare(pa.Table.from_batches(held))


def _suffixes_of(rows: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for data, cuts, owners, places in _segments(batch.column(1)):
                text, first, strings, anchor, lead, content = anchored_suffixes(data, cuts)
                place = (first - cuts[text] + places[text] << 16) + (strings << 8) + anchor
                columns = (ids[owners[text]], place, lead, content)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[c.split()[0] for c in _SUFFIXES.split(", ")])

    return rows.select("row", "text").mapInArrow(find, _SUFFIXES)


def _with_bytes(kinds: DataFrame, rows: DataFrame) -> DataFrame:
    """Each suffix with the bytes of its strings."""
    columns = ["first", "strings", "anchor", "lead", "copies"]
    parts = [F.expr(_PLACE[c]).cast(kind).alias(c) for c, kind in (("first", "bigint"), ("strings", "int"), ("anchor", "int"))]
    asked = kinds.groupBy("row").agg(F.collect_list(F.struct(*parts, "lead", "copies")).alias("asked"))  # fewer than the text has bytes

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, texts = batch.column("asked"), batch.column("text").cast(pa.large_binary())
            sizes, found = np.diff(lists.offsets.to_numpy()), lists.flatten()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            fields = {c: found.field(c) for c in columns}
            first, last = fields["first"].to_numpy(), fields["first"].to_numpy() + fields["strings"].to_numpy() + LENGTH - 1
            views = [memoryview(t.as_buffer()) for t in texts]
            pieces = [bytes(views[i][a:b]) for i, a, b in zip(owner.tolist(), first.tolist(), last.tolist())]
            yield pa.record_batch({"row": batch.column("row").take(pa.array(owner)), **fields, "bytes": pa.array(pieces, pa.binary())})

    schema = "row bigint, first bigint, strings int, anchor int, lead bigint, copies bigint, bytes binary"
    return rows.select("row", "text").join(asked, "row").mapInArrow(cut, schema)


def _compare_one_by_one(kinds: DataFrame) -> DataFrame:
    """What buckets do, for leading bytes that too many kinds share: each string is dealt out by a hash of its bytes."""

    columns = ["row", "first", "strings", "anchor", "lead", "copies", "bytes"]

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row, first, n, anchor, lead, copies, data = (batch.column(c)[i].as_py() for c in columns)
                at, hashes = np.arange(n), _string_hashes(np.frombuffer(data, np.uint8), np.arange(n))
                where = mix(np.full(n, lead).view(np.uint64) + (anchor - at).astype(np.uint64))
                own = {"row": np.full(n, row), "start": first + at, "copies": np.full(n, copies)}
                yield pa.record_batch({**own, "where": where.view(np.int64), "string": hashes.view(np.int64)})

    each = kinds.mapInArrow(strings, "row bigint, start bigint, copies bigint, where bigint, string bigint")
    repeated = each.groupBy("where", "string").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    found = each.where("copies = 1").join(repeated, ["where", "string"], "left_semi")
    return found.select("row", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_spans(rows: DataFrame, workspace: Workspace) -> DataFrame:
    """(row, start, end) in bytes of stretches of repeated strings; together they cover all of them.

    ``rows`` is a saved table of ``row``, a unique number, and ``text``.
    """
    suffixes = workspace.save(_suffixes_of(rows), "suffixes")
    leads = suffixes.groupBy("lead").agg(F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("alike"))
    shared = workspace.save(suffixes.join(leads.where("n > 1").drop("n"), "lead"), "shared-suffixes")
    workspace.remove("suffixes")
    alike, mixed = shared.where("alike"), shared.where("NOT alike").drop("alike")

    one = F.min(F.struct("row", "place")).alias("one")
    kinds = workspace.save(mixed.groupBy("lead", "content").agg(F.count("*").alias("copies"), one), "kinds")
    several = mixed.join(kinds.where("copies > 1").select("lead", "content"), ["lead", "content"], "left_semi")
    whole = alike.select("row", "place").unionByName(several.select("row", "place"))
    first, strings = F.expr(_PLACE["first"]), F.expr(_PLACE["strings"])
    whole = whole.select("row", first.alias("start"), (first + strings + LENGTH - 1).alias("end"))

    fetched = workspace.save(_with_bytes(kinds.select("lead", "copies", "one.*"), rows), "kinds-with-bytes")
    crowded = kinds.groupBy("lead").agg(F.count("*").alias("n")).where(F.col("n") > MOST_KINDS).select("lead")
    crowded = workspace.save(crowded, "crowded-leads")
    apart = fetched.join(crowded, "lead", "left_semi").select(fetched.columns)
    buckets = fetched.join(crowded, "lead", "left_anti").repartitionByRange("lead").sortWithinPartitions("lead")
    return whole.unionByName(buckets.mapInArrow(_compare_buckets, _SPANS)).unionByName(_compare_one_by_one(apart))


def remove_repeated_text(docs: DataFrame, *, workspace: Workspace | None = None) -> DataFrame:
    """What is left of each text without the strings of 200 bytes that start anywhere else as well.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are ignored.
    Texts count as UTF-8 bytes and a string never spans two of them; it may
    overlap its other occurrence.  All occurrences are removed, the first too.
    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal
    removed stretches) and kept_sha256 (of the bytes left).  A null text counts as
    empty.  Repeated rows are copies of each other, whatever their ids, and null
    ids are returned like any others.
    """
    workspace = workspace or Workspace(docs.sparkSession)
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = workspace.save(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text), "texts")
    span = F.struct("start", "end")
    spans = repeated_spans(rows, workspace).groupBy("row").agg(F.collect_list(span).alias("spans"))  # at most one a byte

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column(1).cast(pa.large_binary()), batch.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8) if len(text.as_buffer()) else np.zeros(0, np.uint8)
                if found.values is None or not len(found.values):
                    out.append((len(data), 0, 0, hashlib.sha256(data).hexdigest()))
                    continue
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, found.values.field("start").to_numpy(), 1)
                np.add.at(depth, found.values.field("end").to_numpy(), -1)
                gone = np.cumsum(depth)[:-1] > 0
                n_spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                out.append((len(data), int(gone.sum()), n_spans, hashlib.sha256(data[~gone]).hexdigest()))
            columns = zip(*out) if out else [()] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = rows.join(spans, "row", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")

"""Exact similarity join of whole texts on their word n-grams.

Two documents are linked when the Jaccard similarity of their sets of word
n-grams reaches a threshold.  The join never compares all pairs:

1. Documents with equal sets are folded into one representative.
2. Every set is sorted rare-first.  Sets that are similar enough must share an
   n-gram among their first few (the prefix), and those are mostly unique to
   one document, so hardly any n-gram survives as a join key.
3. Each document is first compared with a few pivots only, the documents that
   most of its keys point to.  That merges nearly every group of near copies
   with a few comparisons a document, however large the group is.
4. Links that could still join two different groups are then looked for among
   all pairs that share a key, so no link between groups is missed.

Length, positional and suffix filters discard pairs before their texts are read.
Each remaining pair is verified once, on the whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.batches import small_batches
from panelkit.llm.choices import small_enough
from panelkit.llm.components import connected_components
from panelkit.llm.words import hash_words, mix, ngram_hashes
from panelkit.sources.workspace import Workspace

#: N-grams kept in the table of frequent ones, which orders each set rare-first.
#: The table goes to every task; it changes how fast the join runs, never its result.
FREQUENT_NGRAMS = 1 << 18

#: Comparisons a document that merge large groups before the remaining pairs are listed.
PIVOTS = 8
#: A document still outside the largest group of a key is compared with MORE_PIVOTS more of its members,
#: which are the same for all keys of one of PIVOT_DRAWS draws.
MORE_PIVOTS = 4
PIVOT_DRAWS = 8
#: Documents of a key and size band that one task compares with the others; more are split.
TILE_DOCUMENTS = 1_000

#: Pairs whose spreads are compared in one step.
SPREADS_AT_ONCE = 1_000

_COUNT_WINDOW = 1 << 20
_START_BITS = 22
_START_SHIFT = np.uint64(64 - _START_BITS)
#: A set's size, and its n-grams counted by the first byte of their hash: in one byte each, in units of 2^shift.
_SPREAD = np.dtype([("n", "<i8"), ("shift", "u1"), ("counts", "u1", 256)])
_SIGNATURE = "doc_id bigint, n_ngrams bigint, print_a bigint, print_b bigint, prefix array<bigint>, n_cold int, spread binary"


def text_ngrams(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct n-grams of a text, sorted; a text of fewer words is one n-gram as a whole."""
    if not len(words):
        return words
    grams = np.sort(ngram_hashes(words, min(size, len(words))))
    return grams[np.append(True, grams[1:] != grams[:-1])]


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    for run in hash_words(column):
        for i in range(len(run.bounds) - 1):
            yield run.hashes[run.bounds[i] : run.bounds[i + 1]]


def frequent_ngrams(docs: DataFrame, size: int, limit: int = FREQUENT_NGRAMS) -> tuple[np.ndarray, np.ndarray]:
    """The most repeated n-grams of all texts, sorted by hash, and how often they were counted.

    Tasks report only n-grams that repeat within a window of text, so the
    shuffle stays small; what is rarer than that counts as rare.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.record_batch({"ngram": values[counts > 1].view(np.int64), "n": counts[counts > 1]})

        held, total = [], 0
        for batch in batches:
            for words in _texts(batch.column(0)):
                held.append(ngram_hashes(words, size))
                total += len(held[-1])
                if total >= _COUNT_WINDOW:
                    yield flush()
                    held, total = [], 0
        if held:
            yield flush()

    counted = docs.select("text").mapInArrow(repeated, "ngram bigint, n bigint").groupBy("ngram").agg(F.sum("n").alias("n"))
    with small_batches(docs.sparkSession):
        table = counted.orderBy(F.desc("n"), "ngram").limit(limit).toArrow()
    ngrams, counts = table["ngram"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(ngrams)
    return ngrams[order], counts[order]


def _spread(grams: np.ndarray) -> bytes:
    """How a set's n-grams are spread over the hash range; large counts are rounded up."""
    counts, shift = np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=256), 0
    while counts.max() > 255 << shift:
        shift += 1
    return np.array([(len(grams), shift, -(-counts >> shift))], _SPREAD).tobytes()


def _may_be_similar(x: np.ndarray, y: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Suffix filter: two sets share at most the smaller count of each part of the hash range."""
    a, b = (s["counts"].astype(np.int64) << s["shift"][:, None] for s in (x, y))
    most = np.minimum(a, b).sum(axis=1)
    return most * (threshold.numerator + threshold.denominator) >= (x["n"] + y["n"]) * threshold.numerator


def _signatures(docs: DataFrame, size: int, threshold: Fraction) -> DataFrame:
    """Per document: the size and a 128-bit fingerprint of its set, the prefix, rare-first, and the spread.

    The spread tells roughly how many n-grams two sets can share.
    """
    frequent, counts = frequent_ngrams(docs, size)

    def times_seen(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """How often each n-gram was counted; most are told to be rare by their first bits alone."""
        seen = np.zeros(len(grams), np.int64)
        maybe = np.flatnonzero(starts[grams >> _START_SHIFT])
        if len(maybe):
            at = np.minimum(np.searchsorted(frequent, grams[maybe]), len(frequent) - 1)
            seen[maybe] = np.where(frequent[at] == grams[maybe], counts[at], 0)
        return seen

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.zeros(1 << _START_BITS, bool)
        starts[frequent >> _START_SHIFT] = True
        for batch in batches:
            sizes, prints, prefixes, cold, spreads = [], [], [], [], []
            for words in _texts(batch.column(1)):
                grams = text_ngrams(words, size)
                n = len(grams)
                prints.append((mix(grams).sum(dtype=np.uint64), mix(~grams).sum(dtype=np.uint64)))
                spreads.append(_spread(grams))
                seen = times_seen(grams, starts)
                if seen.any():
                    order = np.argsort(seen, kind="stable")
                    grams, seen = grams[order], seen[order]
                keep = n - _ceil(n * threshold) + 1 if n else 0
                sizes.append(n)
                prefixes.append(grams[:keep].view(np.int64))
                cold.append(np.count_nonzero(seen[:keep] == 0))
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in prefixes])]).astype(np.int32)
            values = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            prints = np.array(prints, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "n_ngrams": np.array(sizes, np.int64),
                    "print_a": np.ascontiguousarray(prints[:, 0]),
                    "print_b": np.ascontiguousarray(prints[:, 1]),
                    "prefix": pa.ListArray.from_arrays(offsets, values),
                    "n_cold": np.array(cold, np.int32),
                    "spread": pa.array(spreads, pa.binary()),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(sign, _SIGNATURE)


def _ceil(x: Fraction) -> int:
    return -(-x.numerator // x.denominator)


def _close_in_size(small: Column, large: Column, threshold: Fraction) -> Column:
    return small * threshold.denominator >= large * threshold.numerator


def _enough_left(n_a: Column, at_a: Column, n_b: Column, at_b: Column, threshold: Fraction) -> Column:
    """Positional filter: from a shared n-gram on, both sets hold enough to reach the threshold.

    Similar sets pass it at the first n-gram that they share, so a pair may be
    dropped wherever it fails.
    """
    left = F.least(n_a - at_a, n_b - at_b)
    return left * (threshold.numerator + threshold.denominator) >= (n_a + n_b) * threshold.numerator


def _similar(pairs: DataFrame, spreads: DataFrame, docs: DataFrame, size: int, threshold: Fraction, workspace: Workspace, name: str, compared: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The pairs (a, b) whose whole texts reach the threshold, and all whose texts were read; ``compared`` ones are left out."""

    def needed(n: int) -> int:
        """How many n-grams two sets of ``n`` in all have to share."""
        return _ceil(Fraction(threshold.numerator * n, threshold.numerator + threshold.denominator))

    def prefer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SPREADS_AT_ONCE):
                part = batch.slice(start, SPREADS_AT_ONCE)
                x, y = (np.frombuffer(b"".join(part.column(c).to_pylist()), _SPREAD) for c in (2, 3))
                yield part.select([0, 1]).filter(pa.array(_may_be_similar(x, y, threshold)))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(_texts(batch.column(2)), _texts(batch.column(3)), strict=True):
                x, y = text_ngrams(x, size), text_ngrams(y, size)
                keep.append(len(np.intersect1d(x, y, assume_unique=True)) >= needed(len(x) + len(y)))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    def beside(pairs: DataFrame, table: DataFrame, check) -> DataFrame:
        both = pairs.join(table.toDF("a", "of_a"), "a").join(table.toDF("b", "of_b"), "b")
        return both.select("a", "b", "of_a", "of_b").mapInArrow(check, "a bigint, b bigint")

    pairs = beside(pairs, spreads, prefer)
    pairs = workspace.save(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), f"{name}-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(small_enough(ids), "doc_id", "left_semi")
    with small_batches(docs.sparkSession):
        return workspace.save(beside(pairs, texts, verify), f"{name}-links"), pairs


def _shared_keys(signatures: DataFrame) -> DataFrame:
    """One row (key, doc_id, n_ngrams, place) per document and prefix n-gram that another document has as well.

    Rare keys are counted in a window.  Frequent ones may be held by very many
    documents, so they are aggregated first; they are at most FREQUENT_NGRAMS,
    which bounds the table that is broadcast.
    """
    rows = signatures.select("doc_id", "n_ngrams", "n_cold", F.posexplode("prefix").alias("place", "key"))
    rare = rows.where("place < n_cold").withColumn("holders", F.expr("count(*) OVER (PARTITION BY key)"))
    common = rows.where("place >= n_cold")
    held = common.groupBy("key").agg(F.count("*").alias("holders"))
    found = rare.unionByName(common.join(F.broadcast(held), "key"))
    return found.where("holders > 1").select("key", "doc_id", "n_ngrams", "place")


def _pairs_with_pivots(shared: DataFrame, threshold: Fraction) -> DataFrame:
    """At most PIVOTS pairs (a, b) per document a: each b is a pivot that many of its keys point to.

    A key belongs to one of PIVOTS draws, and its pivot is the holder with the
    least hash in that draw.  So all documents of a large group meet the same
    few pivots, most of which belong to the group.
    """
    draw = F.pmod("key", F.lit(PIVOTS))
    order = F.struct(F.xxhash64(draw, "doc_id"), "doc_id", "n_ngrams")
    pivots = shared.groupBy("key").agg(F.min(order).alias("pivot"))
    n, n_pivot = F.col("n_ngrams"), F.col("pivot.n_ngrams")
    return (
        shared.join(pivots, "key")
        .where(F.col("doc_id") != F.col("pivot.doc_id"))
        .where(_close_in_size(F.least(n, n_pivot), F.greatest(n, n_pivot), threshold))
        .groupBy("doc_id", draw.alias("draw"), F.col("pivot.doc_id").alias("b"))
        .agg(F.count("*").alias("n_keys"))
        .groupBy("doc_id", "draw")
        .agg(F.max(F.struct("n_keys", "b"))["b"].alias("b"))
        .select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b"))
        .distinct()
    )


def ngram_join(
    docs: DataFrame, *, size: int = 5, threshold: float = 0.8, workspace: Workspace | None = None
) -> DataFrame:
    """Group the documents linked by n-gram similarity.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are
    ignored.  Returns one row per document: doc_id, n_shingles (the size of its
    set) and component_id (the least doc_id reachable over links, itself
    included).  A text that is null, empty or blank has no n-gram and is linked
    with nothing.  Rows with a null doc_id keep their n_shingles and get a null
    component_id.  Repeated doc_ids are returned once for each row.
    """
    workspace = workspace or Workspace(docs.sparkSession)
    ratio = Fraction(threshold).limit_denominator(10_000)
    signatures = _signatures(docs, size, ratio)
    with small_batches(docs.sparkSession):
        signatures = workspace.save(signatures, "signatures")

    known = signatures.where("n_ngrams > 0 AND doc_id IS NOT NULL")
    prints = ["print_a", "print_b", "n_ngrams"]
    copies = workspace.save(known.groupBy(*prints).agg(F.min("doc_id").alias("node")), "copies")
    first = copies.select(F.col("node").alias("doc_id"))
    representatives = known.join(small_enough(first), "doc_id", "left_semi")
    shared = workspace.save(_shared_keys(representatives), "shared")

    ids = shared.select("doc_id").distinct()
    spreads = workspace.save(signatures.select("doc_id", "spread").join(ids, "doc_id", "left_semi"), "spreads")
    links, compared, searches = None, None, (_pairs_with_pivots, _pairs_with_more_pivots, _pairs_between_groups)
    for search in searches:
        rows = shared.withColumn("component", F.col("doc_id"))
        if links is not None:
            groups = connected_components(links, workspace, f"{search.__name__}-groups")
            rows = workspace.save(_in_mixed_keys(shared, groups), f"{search.__name__}-rows")
        found, read = _similar(search(rows, ratio), spreads, docs, size, ratio, workspace, search.__name__, compared)
        links = found if links is None else links.unionByName(found)
        compared = read if compared is None else compared.unionByName(read)
    groups = connected_components(links, workspace, "groups").withColumnRenamed("doc_id", "node")

    classes = copies.join(groups, "node", "left").select(*prints, F.coalesce("component", "node").alias("component"))
    return signatures.join(classes, prints, "left").select(
        "doc_id",
        F.col("n_ngrams").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def _in_mixed_keys(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of keys whose documents lie in different groups so far, with the largest group of each key."""
    component = F.coalesce("component", "doc_id").alias("component")
    rows = shared.join(groups, "doc_id", "left").select(*shared.columns, component)
    sizes = rows.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = F.max(F.struct("n", "component"))["component"].alias("largest")
    return rows.join(sizes.groupBy("key").agg(largest, F.count("*").alias("n")).where("n > 1").drop("n"), "key")


def _pairs_with_more_pivots(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs of each document outside the largest group of a key with MORE_PIVOTS members of that group."""
    draw = F.pmod("key", F.lit(PIVOT_DRAWS))
    drawn = [F.min(F.struct(F.xxhash64(F.lit(k), draw, "doc_id"), "doc_id", "n_ngrams")) for k in range(MORE_PIVOTS)]
    pivots = rows.where("component = largest").groupBy("key").agg(F.array(*drawn).alias("pivots"))
    met = rows.where("component != largest").join(pivots, "key").select("doc_id", "n_ngrams", F.explode("pivots").alias("pivot"))
    n, n_pivot = F.col("n_ngrams"), F.col("pivot.n_ngrams")
    near = met.where(_close_in_size(F.least(n, n_pivot), F.greatest(n, n_pivot), threshold))
    return near.select(F.least("doc_id", "pivot.doc_id").alias("a"), F.greatest("doc_id", "pivot.doc_id").alias("b")).distinct()


def _pairs_between_groups(rows: DataFrame, threshold: Fraction) -> DataFrame:
    """All pairs that share a key, lie in different groups so far and pass the filters.

    Within a key, the rows of its largest group are only compared with the rows
    outside of it, so a large group of near copies costs nothing by itself.  Pages
    of one template may share a key without being similar: documents meet only
    if their sizes lie in the same or neighbouring bands, and those of a large
    band are dealt over several tasks.
    """
    band = F.floor(F.log("n_ngrams") / math.log(1.001 / threshold)).cast("int")  # similar sizes are less than a band apart
    x = rows.where("component != largest").withColumn("band", band)
    tiles = x.groupBy("key", "band").agg(F.ceil(F.count("*") / TILE_DOCUMENTS).cast("int").alias("tiles"))
    x = x.join(tiles, ["key", "band"]).withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles").cast("int")).alias("x")
    y = rows.withColumn("band", F.explode(F.array(band - 1, band, band + 1))).join(tiles, ["key", "band"])
    y = y.withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).alias("y")
    together = reduce(and_, (F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("key", "band", "tile")))
    apart = together & (F.col("x.component") != F.col("y.component"))
    once = (F.col("y.component") == F.col("y.largest")) | (F.col("x.doc_id") < F.col("y.doc_id"))
    small, large = F.least("x.n_ngrams", "y.n_ngrams"), F.greatest("x.n_ngrams", "y.n_ngrams")
    enough = _enough_left(F.col("x.n_ngrams"), F.col("x.place"), F.col("y.n_ngrams"), F.col("y.place"), threshold)
    met = x.join(y, apart & once & _close_in_size(small, large, threshold) & enough)
    return met.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()

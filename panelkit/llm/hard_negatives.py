"""Hard negatives for contrastive training, from exact scores of Kronecker-packed products.

For an anchor and one of its positives, a good negative has another label and
scores close to the positive, but not so close that its label may be wrong.
Finding it takes the exact score of every candidate.  Components are small whole
numbers, so several candidates fit side by side into one wide one: their
components, made positive by a bias, are its separate bit fields.  One
multiplication by an anchor's component serves them all, the products add up in
their fields without touching, and the scores are read off at the end.  The wide
numbers stay below 2^53, so the matrix product of doubles adds them up exactly.

Anchors and candidates meet in tiles of bounded size.  A first round finds the
positives, which set the range of scores that a second round searches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.vectors import distinct_vectors, matrix
from panelkit.sources.workspace import Workspace

#: Candidates and anchors that meet in one task, and the anchors whose scores are held at once.
TILE_CANDIDATES, TILE_ANCHORS, SLICE_ANCHORS = 16_384, 16_384, 128
SCALE = 256
#: Bits of a whole number that a double holds exactly.
WIDE_BITS = 53
_LEAST, _MOST = -(2**63), 2**63 - 1
_integers = np.frompyfunc(int, 1, 1)


class PackedVectors:
    """Whole-numbered vectors, packed several to a column of wide numbers.

    ``most`` bounds the size of the components of every vector they will be
    multiplied with.
    """

    def __init__(self, vectors: np.ndarray, most: float):
        self._bias, self._other_bias = float(np.abs(vectors).max(initial=0)), float(most)
        highest = 4 * self._bias * self._other_bias * vectors.shape[1]  # of a sum of biased products
        self._bits = max(1, int(highest).bit_length()) if highest < 2.0**WIDE_BITS else WIDE_BITS + 1
        self.fields = WIDE_BITS // self._bits
        self._n, self._vectors = len(vectors), vectors
        if self.fields:
            biased = np.zeros((-(-len(vectors) // self.fields) * self.fields, vectors.shape[1]))
            biased[: len(vectors)] = vectors + self._bias
            self._sums = biased.sum(axis=1)[: len(vectors)]
            weights = 2.0 ** (self._bits * np.arange(self.fields))
            self._wide = np.tensordot(weights, biased.reshape(self.fields, -1, vectors.shape[1]), 1).T.copy()

    def scores(self, others: np.ndarray) -> np.ndarray:
        """Inner products as 64-bit integers: a row for each of ``others``, a column for each packed vector."""
        if not self.fields:  # components too large to share a number
            exact = _integers(others) @ _integers(self._vectors).T
            return np.clip(exact, _LEAST, _MOST).astype(np.int64)
        sums = ((others + self._other_bias) @ self._wide).astype(np.int64)
        field = (1 << self._bits) - 1
        biased = np.concatenate([(sums >> (self._bits * k)) & field for k in range(self.fields)], axis=1)[:, : self._n]
        # (a + A)(c + C) summed is the score plus C * sum(a) plus A * sum(c + C).
        return biased - (self._bias * others.sum(axis=1)).astype(np.int64)[:, None] - (self._other_bias * self._sums).astype(np.int64)


def _packed(vectors: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, PackedVectors]]:
    """Rows of ``others``, rows of ``vectors`` and the latter packed; rare large components don't slow down the rest."""
    small, small_others = (np.abs(x).max(axis=1, initial=0) <= 2 * SCALE for x in (vectors, others))
    for mine in (small, ~small):
        for theirs in (small_others, ~small_others):
            if mine.any() and theirs.any():
                yield np.flatnonzero(theirs), np.flatnonzero(mine), PackedVectors(vectors[mine], np.abs(others[theirs]).max(initial=0))


def _whole(column: pa.ChunkedArray, width: int) -> np.ndarray:
    values = np.nan_to_num(np.floor(matrix(column) * SCALE))
    return np.pad(values, ((0, 0), (0, width - values.shape[1])))


def _width(*tables: pa.Table) -> int:
    return max(int(np.diff(chunk.offsets.to_numpy()).max(initial=0)) for t in tables for chunk in t["v"].chunks)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties by smaller id."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], ~scores[places]))[:k]]


def _find_positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(anchors: pa.Table, stored: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if anchors.num_rows and stored.num_rows:
            width = _width(anchors, stored)
            a, x = _whole(anchors["v"], width), _whole(stored["v"], width)
            labels, own = stored["label"].to_numpy(), anchors["label"].to_numpy()
            ids, anchor_ids = stored["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
            by_label = np.argsort(labels, kind="stable")
            sorted_labels = labels[by_label]
            for label in np.unique(own):
                same = by_label[np.searchsorted(sorted_labels, label, "left") : np.searchsorted(sorted_labels, label, "right")]
                if not len(same):
                    continue
                asked = np.flatnonzero(own == label)
                for theirs, mine, packed in _packed(x[same], a[asked]):
                    members = ids[same[mine]]
                    for first in range(0, len(theirs), SLICE_ANCHORS):
                        rows = asked[theirs[first : first + SLICE_ANCHORS]]
                        for anchor, scores in zip(anchor_ids[rows], packed.scores(a[rows])):
                            others = np.flatnonzero(members != anchor)
                            best = others[_best(scores[others], members[others], k)]
                            found.append((np.full(len(best), anchor), members[best], scores[best]))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["anchor_id", "positive_id", "positive_score"])

    return find


def _find_negatives(k: int, least: int, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def find(anchors: pa.Table, stored: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 5]
        if anchors.num_rows and stored.num_rows:
            width = _width(anchors, stored)
            a, x = _whole(anchors["v"], width), _whole(stored["v"], width)
            labels, own = stored["label"].to_numpy(), anchors["label"].to_numpy()
            ids, anchor_ids = stored["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
            positives = anchors["positives"].to_pylist()
            for theirs, mine, packed in _packed(x, a):
                for first in range(0, len(theirs), SLICE_ANCHORS):
                    rows = theirs[first : first + SLICE_ANCHORS]
                    for row, scores in zip(rows.tolist(), packed.scores(a[rows])):
                        # least% to most% of the positive's score, in whole numbers; no score lies in an empty range.
                        ranges = [(p, -(-least * p["score"] // 100), most * p["score"] // 100) for p in positives[row]]
                        near = np.flatnonzero((scores >= min(r[1] for r in ranges)) & (scores <= max(r[2] for r in ranges)))
                        near = near[labels[mine[near]] != own[row]]
                        near = near[np.lexsort((ids[mine[near]], ~scores[near]))]
                        for positive, low, high in ranges:
                            start = np.searchsorted(~scores[near], ~high)
                            best = near[start : start + k]
                            best = best[scores[best] >= low]
                            same = (np.full(len(best), v) for v in (anchor_ids[row], positive["vec_id"], positive["score"]))
                            found.append((*same, ids[mine[best]], scores[best]))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=names)

    return find


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    score_range: tuple[int, int] = (50, 95),
    vector: str = "embedding",
    workspace: Workspace | None = None,
) -> DataFrame:
    """The best-scoring negatives of each anchor and positive within a range of scores.

    ``vectors`` has an integer ``vec_id``, an integer ``label`` and the vector
    column; other columns are ignored.  A component x counts as floor(256 x) and
    a score is the integer inner product; higher scores come first, ties by
    smaller vec_id.  An anchor's positives are its first ``positives`` other rows
    of the same label.  Negatives have another label and a score from
    ``score_range[0]`` to ``score_range[1]`` percent of the positive's; so a
    negative positive_score has none.

    Rows without a vec_id or label, and vectors that are null or empty or hold a
    null or a component that isn't finite, take no part.  Shorter vectors count as
    filled up with zeros.  Of rows that repeat a vec_id, the one with the least
    label and vector counts.  A score beyond 64 bits counts as the nearest number
    of 64 bits.  Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score; pairs without a negative have no row.
    """
    workspace = workspace or Workspace(vectors.sparkSession)
    labelled = vectors.where(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("bigint"))
    asking = labelled.withColumn("asks", F.coalesce(is_anchor, F.lit(False)))
    rows = workspace.save(distinct_vectors(asking, vector, "label", "asks"), "labelled-vectors")
    counts = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).first()
    n_tiles, n_anchor_tiles = -(-counts.n // TILE_CANDIDATES) or 1, -(-counts.asking // TILE_ANCHORS) or 1
    tile = ["tile", "anchor_tile"]

    def dealt(table: DataFrame, n: int, own: str, other: str, n_other: int) -> DataFrame:
        """Each row in its own tile, once for every tile of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)
        columns = [F.col(c).alias(c) for c in table.columns]  # new names, as both sides come from one table
        return table.select(*columns, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own), every)

    stored = dealt(rows.drop("asks"), n_tiles, "tile", "anchor_tile", n_anchor_tiles).groupBy(*tile)
    anchors = rows.where("asks").drop("asks")
    asked = dealt(anchors, n_anchor_tiles, "anchor_tile", "tile", n_tiles).groupBy(*tile)
    near = asked.cogroup(stored).applyInArrow(_find_positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    place = F.expr("row_number() OVER (PARTITION BY anchor_id ORDER BY positive_score DESC, positive_id)")
    chosen = near.withColumn("place", place).where(F.col("place") <= positives)
    pair = F.struct(F.col("positive_id").alias("vec_id"), F.col("positive_score").alias("score"))
    chosen = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(pair).alias("positives"))

    asked = dealt(anchors.join(chosen, "vec_id"), n_anchor_tiles, "anchor_tile", "tile", n_tiles).groupBy(*tile)
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    found = asked.cogroup(stored).applyInArrow(_find_negatives(negatives, *score_range), schema)
    rank = F.expr("row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY negative_score DESC, negative_id)")
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

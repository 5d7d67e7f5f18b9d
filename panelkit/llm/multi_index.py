"""Near-duplicate embeddings through an inverted multi-index.

Each half of a vector has a codebook of its own, and the two codebooks span a
grid of cells.  A vector is stored in its nearest cell, and it looks for
neighbours in the cells next to it, nearest first.  How many cells that takes is
measured on a sample: its vectors are moved to the edge of the similarity
threshold, and enough cells are visited for the wanted share of them to be
found again.  Vectors that meet in a cell are verified exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.llm.components import connected_components
from panelkit.llm.vectors import is_finite_vector, matrix
from panelkit.sources.workspace import Workspace

#: Vectors that the codebooks and the number of visited cells are fitted on.
SAMPLE_VECTORS = 10_000
#: Vectors of a cell that meet in one task; fuller cells are split.
TILE_VECTORS = 4_096
#: Vectors a cell should hold on average, and the most centres of one codebook.
CELL_VECTORS, MOST_CENTRES = 64, 1_024
_COUNTED_ROWS = 8


def _fit_centres(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmin(_distances(x, centres), axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(axis=1)


@dataclass
class MultiIndex:
    """Two codebooks and the number of cells to visit."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def nearest_cells(self, x: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest cells of each row, nearest first.

        Multi-sequence traversal: with both codebooks sorted by distance, the
        cell at places (i, j) comes after all (i', j') with i' <= i and j' <= j,
        so only places with (i + 1)(j + 1) <= count can be among the nearest.
        """
        half = x.shape[1] // 2
        a, b = _distances(x[:, :half], self.first), _distances(x[:, half:], self.second)
        order_a, order_b = np.argsort(a, axis=1), np.argsort(b, axis=1)
        i, j = np.meshgrid(np.arange(min(count, len(self.first))), np.arange(min(count, len(self.second))), indexing="ij")
        i, j = i[(i + 1) * (j + 1) <= count], j[(i + 1) * (j + 1) <= count]
        place_a, place_b = order_a[:, i], order_b[:, j]
        total = np.take_along_axis(a, place_a, 1) + np.take_along_axis(b, place_b, 1)
        best = np.argsort(total, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(place_a * len(self.second) + place_b, best, 1)

    def places(self, x: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many cells to visit from each row until the given one is reached, counted a few rows at a time."""
        half, out = x.shape[1] // 2, np.empty(len(x), np.int64)
        for i in range(0, len(x), _COUNTED_ROWS):
            rows = slice(i, i + _COUNTED_ROWS)
            a, b = _distances(x[rows, :half], self.first), _distances(x[rows, half:], self.second)
            own = np.arange(len(a))
            wanted = a[own, cells[rows] // len(self.second)] + b[own, cells[rows] % len(self.second)]
            out[rows] = np.count_nonzero(a[:, :, None] + b[:, None, :] <= wanted[:, None, None], axis=(1, 2))
        return out


def fit_index(sample: np.ndarray, n_vectors: int, *, threshold: float, recall: float, seed: int = 0) -> MultiIndex:
    """Fit the codebooks on unit vectors and measure how many cells find ``recall`` of the hardest links."""
    rng = np.random.default_rng(seed)
    half, k = sample.shape[1] // 2, min(MOST_CENTRES, math.ceil(math.sqrt(n_vectors / CELL_VECTORS)))
    index = MultiIndex(_fit_centres(sample[:, :half], k, rng), _fit_centres(sample[:, half:], k, rng))
    x = sample[:2_000]
    aside = rng.standard_normal(x.shape)
    aside -= (aside * x).sum(axis=1)[:, None] * x
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
    moved = threshold * x + math.sqrt(1 - threshold**2) * aside
    home = index.nearest_cells(moved, 1)[:, 0]
    index.visits = int(np.quantile(index.places(x, home), recall, method="higher"))
    return index


def _spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` places the least place that the links a-b connect it with."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[a], least[b])
        after = least.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if np.array_equal(after, least):
            return least
        least = after


def near_duplicates(
    vectors: DataFrame, *, threshold: float = 0.95, recall: float = 0.97, vector: str = "embedding", workspace: Workspace | None = None
) -> DataFrame:
    """Group vectors by links of cosine similarity ``threshold`` or more.

    ``vectors`` has an integer ``vec_id`` and the vector column; other columns
    are ignored.  Returns one row per vector: vec_id, n_links (other vectors
    found to be linked directly), component_id (the least vec_id reachable) and
    kept (whether it is that one).  No pair below the threshold is linked.
    Vectors that are null, empty or zero, or hold a null or a component that
    isn't finite, link with nothing.  Equal vectors are folded into one before
    the search and count as linked.  Rows that repeat a vec_id are vectors of
    their own and are returned once each.
    """
    workspace = workspace or Workspace(vectors.sparkSession)
    single = vectors.schema[vector].dataType == T.ArrayType(T.FloatType(), vectors.schema[vector].dataType.containsNull)
    plain = F.col(vector) if single else F.transform(vector, lambda x: x.cast("double"))  # floats travel at half the size
    usable = is_finite_vector(vector) & F.exists(vector, lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.where(usable).select("vec_id", plain.alias("v"))
    distinct = rows.groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = workspace.save(distinct, "distinct-vectors")
    n = distinct.count()
    sample = distinct.orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).select("v").toArrow()
    index = fit_index(_unit(matrix(sample["v"])), n, threshold=threshold, recall=recall) if n else None

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                cells = index.nearest_cells(_unit(matrix(batch.column(0))), index.visits)
                flat = pa.array(cells.ravel().astype(np.int32))
                visits = pa.ListArray.from_arrays(np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32), flat)
                yield pa.record_batch([*batch.columns, visits], names=["v", "id", "copies", "cells"])

    columns = f"v array<{'float' if single else 'double'}>, id bigint, copies bigint"
    placed = workspace.save(distinct.mapInArrow(assign, f"{columns}, cells array<int>"), "placed-vectors")
    found = workspace.save(_meet(placed, threshold), "vector-links")
    groups = connected_components(found.where("id != least").select("id", "least"), workspace, "vector-groups")
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    classes = (
        distinct.join(links, "id", "left")
        .join(groups.withColumnRenamed("doc_id", "id"), "id", "left")
        .select("v", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    linked = rows.join(classes, "v").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.maximum(np.abs(x).max(axis=1, initial=0, keepdims=True), 1e-300)  # first, so that squares stay in range
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def _meet(placed: DataFrame, threshold: float) -> DataFrame:
    """Verify the vectors that meet in a cell: (id, n_links, least), with some rows per vector.

    A cell's stored and visiting vectors are split into tiles of bounded size,
    and every pair of tiles meets once.  A pair that meets in two cells counts in
    one of them.  Links aren't listed: each tile returns the number of links of
    a vector and the least vector that the tile connects it with.
    """
    home = F.col("cells")[0]
    visits = placed.select(F.explode("cells").alias("cell"), F.struct("id", "copies", "v", home.alias("home")).alias("row"))
    load = visits.groupBy("cell").agg(F.count("*").alias("visiting"), F.count_if(F.col("row.home") == F.col("cell")).alias("stored"))
    tiles = lambda column: F.ceil(F.col(column) / TILE_VECTORS).cast("int")
    load = load.where("stored > 0").select("cell", tiles("visiting").alias("v_tiles"), tiles("stored").alias("s_tiles"))
    deal = lambda own: F.pmod(F.xxhash64("row.id"), F.col(own)).cast("int")
    every = lambda other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))
    visiting = visits.join(load, "cell").select("cell", deal("v_tiles").alias("a"), every("s_tiles").alias("b"), "row.*")
    stored = placed.select(home.alias("cell"), F.struct("id", "copies", "v", "cells").alias("row")).join(load, "cell")
    stored = stored.select("cell", every("v_tiles").alias("a"), deal("s_tiles").alias("b"), "row.*")

    def verify(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)] * 3
        if left.num_rows and right.num_rows:
            x_id, y_id = left["id"].to_numpy(), right["id"].to_numpy()
            x, y = _unit(matrix(left["v"])), _unit(matrix(right["v"]))
            i, j = np.nonzero(x @ y.T >= threshold)
            x_home, y_cells = left["home"].to_numpy(), matrix(right["cells"])
            # The same two also meet in the home of x if y visits it; the smaller id then counts.
            both = (y_cells[j] == x_home[i, None]).any(axis=1)
            once = (x_id[i] != y_id[j]) & (~both | (x_id[i] < y_id[j]))
            i, j = i[once], j[once]
            ids, place = np.unique(np.concatenate([x_id, y_id]), return_inverse=True)
            a, b = place[: len(x_id)][i], place[len(x_id) :][j]
            counts = np.bincount(a, right["copies"].to_numpy()[j], len(ids)) + np.bincount(b, left["copies"].to_numpy()[i], len(ids))
            met = np.flatnonzero(counts)
            out = [ids[met], counts[met].astype(np.int64), ids[_spanning_links(a, b, len(ids))[met]]]
        return pa.table(dict(zip(("id", "n_links", "least"), out)))

    tile = ["cell", "a", "b"]
    return visiting.groupBy(*tile).cogroup(stored.groupBy(*tile)).applyInArrow(verify, "id bigint, n_links bigint, least bigint")

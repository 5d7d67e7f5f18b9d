"""Exact top-k inner-product search by columnar branch and bound.

Vectors are stored by dimension.  A query adds up its products a block of
dimensions at a time over all candidates.  What the remaining dimensions can
still add is at most the product of the two remaining lengths, so a candidate
whose best possible score lies below the k-th best certain one is dropped, and
the survivors are packed together for the next block.

Queries and candidates meet in tiles of bounded size, each tile returns its k
best, and a ranking over those gives the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.vectors import distinct_vectors, matrix

#: Candidates and queries that meet in one task.
TILE_CANDIDATES, TILE_QUERIES = 8_192, 8_192
BLOCK_DIMS = 16
SCALE = 256
#: Scores below the first bound are found in doubles, those below the second in 64-bit integers, others in Python's.
MOST_DOUBLE, MOST_LONG = 2.0**40, 2.0**62

_SCORES = "query_id bigint, vec_id bigint, score bigint"


def best_scores(query: np.ndarray, columns: np.ndarray, lengths: np.ndarray, k: int, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of all candidates that can be among the k best.

    ``columns`` is (dimension, candidate); ``lengths`` has for each block of
    dimensions the length of every candidate from there on.  ``skip`` marks the
    candidates to leave out.
    """
    alive, score = np.flatnonzero(~skip), None
    for b, first in enumerate(range(0, len(query), BLOCK_DIMS)):
        part = query[first : first + BLOCK_DIMS] @ columns[first : first + BLOCK_DIMS, alive]
        score = part if score is None else score + part
        rest = np.linalg.norm(query[first + BLOCK_DIMS :]) * lengths[b + 1, alive]
        if len(alive) > k:
            least = np.partition(score - rest, len(alive) - k)[len(alive) - k]
            keep = score + rest >= least - 1e-3  # the bound is rounded, the scores are whole numbers
            alive, score = alive[keep], score[keep]
    return alive, score


def large_scores(query: np.ndarray, columns: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """Exact scores of candidates whose ``bound`` is too large for doubles, held within 64 bits."""
    scores, fits = np.empty(len(bound), np.int64), bound < MOST_LONG
    if fits.any():
        scores[fits] = query.astype(np.int64) @ columns[:, fits].astype(np.int64)
    whole, least, most = [int(x) for x in query], -(2**63), 2**63 - 1
    for i in np.flatnonzero(~fits):
        scores[i] = min(most, max(least, sum(a * int(b) for a, b in zip(whole, columns[:, i]))))
    return scores


def top_inner_products(vectors: DataFrame, is_query: Column, *, k: int = 5, vector: str = "embedding") -> DataFrame:
    """The ``k`` highest scores of each query among all other vectors.

    ``vectors`` has an integer ``vec_id`` and the vector column; other columns
    are ignored.  A component x counts as floor(256 x), and the score is the
    integer inner product.  Ties go to the smaller vec_id.  Vectors that are
    null or empty, or hold a null or a component that isn't finite, take no part.
    Of rows that repeat a vec_id, the one with the least vector counts.  A score beyond 64 bits counts as the nearest number of 64 bits.  Returns
    query_id, rank (from 1), vec_id and score; a query with fewer candidates has
    fewer rows.
    """
    rows = distinct_vectors(vectors.withColumn("asks", is_query), vector, "asks")
    counts = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).first()
    n_tiles, n_query_tiles = -(-counts.n // TILE_CANDIDATES) or 1, -(-counts.asking // TILE_QUERIES) or 1

    def spread(n: int, own: str, other: str, n_other: int) -> list[Column]:
        every = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        return [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own), every.alias(other), F.col("vec_id"), F.col("v")]

    candidates = rows.select(*spread(n_tiles, "tile", "query_tile", n_query_tiles))
    queries = rows.where("asks").select(*spread(n_query_tiles, "query_tile", "tile", n_tiles))

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and stored.num_rows:
            q, x = (np.nan_to_num(np.floor(matrix(t["v"]) * SCALE)) for t in (asked, stored))
            width = max(q.shape[1], x.shape[1])
            q, columns = np.pad(q, ((0, 0), (0, width - q.shape[1]))), np.pad(x, ((0, 0), (0, width - x.shape[1]))).T.copy()
            firsts = [*range(0, width, BLOCK_DIMS), width]
            lengths = np.stack([np.linalg.norm(columns[a:], axis=0) for a in firsts])
            ids = stored["vec_id"].to_numpy()
            for query_id, query in zip(asked["vec_id"].to_numpy(), q):
                own, bound = ids == query_id, np.linalg.norm(query) * lengths[0]
                large = ~(bound < MOST_DOUBLE)
                at, score = best_scores(query, columns, lengths, k, own | large)
                score = score.astype(np.int64)
                if large.any():
                    more = np.flatnonzero(large & ~own)
                    at, score = np.append(at, more), np.append(score, large_scores(query, columns[:, more], bound[more]))
                best = np.lexsort((ids[at], ~score))[:k]
                found.append((np.full(len(best), query_id), ids[at][best], score[best]))
        parts = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table({"query_id": parts[0], "vec_id": parts[1], "score": parts[2]})

    tile = ["tile", "query_tile"]
    found = queries.groupBy(*tile).cogroup(candidates.groupBy(*tile)).applyInArrow(search, _SCORES)
    rank = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Vector columns as NumPy matrices, shared by the searches over embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite_vector(column: str, below: float = float("inf")) -> Column:
    """True for a vector that isn't empty and has only finite components, smaller than ``below`` in size."""
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(below))
    return F.coalesce((F.size(column) > 0) & F.forall(column, fits), F.lit(False))


def distinct_vectors(vectors: DataFrame, vector: str, *columns: str) -> DataFrame:
    """(vec_id, ``columns``, v) of all finite vectors, one row a vec_id: of repeated ones, the row with the least values."""
    usable = vectors.where(is_finite_vector(vector) & F.col("vec_id").isNotNull())
    least = F.min(F.struct(*columns, F.col(f"`{vector}`").alias("v"))).alias("row")
    return usable.groupBy("vec_id").agg(least).select("vec_id", "row.*")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows of doubles; shorter ones count as filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    values, sizes = lists.flatten().to_numpy().astype(float), np.diff(lists.offsets.to_numpy())
    width = int(sizes.max(initial=0))
    if len(values) == width * len(sizes):
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out

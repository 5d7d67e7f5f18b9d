"""Keep the first row per key, where "first" follows an explicit order column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str] | str, order: Sequence[Column | str] | Column | str) -> DataFrame:
    """Keep, for each key, the whole row that comes first by ``order``.

    A null key is a key of its own.  ``order`` must identify rows uniquely
    for the result to be deterministic; the readers' ``_row_order`` column
    (file, row index) does.  Spark plans ``row_number() == 1`` with a
    per-partition group limit before the shuffle, so at most one row per key
    and input partition is exchanged; no key's rows are ever gathered whole.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, (str, Column)) else list(order)
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(
        *[F.col(o).asc() if isinstance(o, str) else o for o in order]
    )
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")

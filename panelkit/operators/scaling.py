"""Standardisation (z-scores) over a whole column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardize(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Add ``(x - mean) / sd`` with the sample standard deviation, nulls skipped.

    The mean and deviation come from one distributed aggregation and enter
    the row expression as two literals; no window over the whole table (which
    would pull every row into one partition) and no join is needed.  The
    score is null where ``x`` is null, and everywhere when the deviation is 0
    or undefined (fewer than two values).
    """
    stats = df.agg(F.avg(column).alias("m"), F.stddev_samp(column).alias("s")).first()
    mean, sd = stats["m"], stats["s"]
    out = name or f"{column}_std"
    if mean is None or sd is None or sd != sd or sd == 0.0:
        return df.withColumn(out, F.lit(None).cast("double"))
    return df.withColumn(out, (F.col(column) - F.lit(float(mean))) / F.lit(float(sd)))

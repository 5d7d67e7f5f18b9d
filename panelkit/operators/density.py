"""Histograms and Gaussian kernel densities of a numeric column.

Both reduce the data first: the histogram counts values per bin with one
partially aggregated group-by, and the density evaluates the kernel sum from
the column's distinct values and their counts.  Only the bins or grid points
(a fixed, small number) are produced.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.quantiles import exact_quantiles

# Values that sit within this fraction of a bin width above a bin edge still
# count in the lower bin, so rounding in the edges never moves a value.
_EDGE_FUZZ = 1e-8


def histogram(df: DataFrame, column: str, *, bins: int = 30, boundary: float | None = None) -> DataFrame:
    """Counts in equal-width bins, empty bins kept.

    Width ``w = (max - min) / (bins - 1)`` (0.1 for a constant column).  The edges
    lie whole widths away from ``boundary``, by default ``w/2``, and the first one
    is the last edge up to the minimum; bins are closed on the right
    and the first is also closed on the left; bins continue until one holds
    the maximum.  Returns (bin, xmin, xmax, count).
    """
    spark: SparkSession = df.sparkSession
    x = F.col(column).cast("double")
    values = df.select(x.alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    schema = "bin int, xmin double, xmax double, count bigint"
    if stats["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    width = (hi - lo) / (bins - 1) if hi > lo else 0.1
    edge = width / 2 if boundary is None else boundary
    origin = edge + math.floor((lo - edge) / width) * width
    n_bins = max(1, math.ceil((hi - origin) / width - _EDGE_FUZZ))
    bin_of = F.least(
        F.greatest(F.ceil((F.col("v") - F.lit(origin)) / F.lit(width) - F.lit(_EDGE_FUZZ)), F.lit(1)),
        F.lit(n_bins),
    ).cast("int")
    counts = values.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, n_bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(origin) + (F.col("bin") - 1) * F.lit(width)).alias("xmin"),
            (F.lit(origin) + F.col("bin") * F.lit(width)).alias("xmax"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def rule_of_thumb_bandwidth(df: DataFrame, column: str) -> tuple[int, float, float, float]:
    """(n, min, max, h) with ``h = 0.9 min(sd, IQR/1.34) n^(-1/5)``.

    If that minimum is 0 the sample deviation is used, then the absolute
    value of the data (all values are equal then), then 1.  Quartiles are
    exact and linearly interpolated.
    """
    n, lo, hi, (q1, q3) = exact_quantiles(df, column, [0.25, 0.75])
    if n == 0:
        return 0, math.nan, math.nan, math.nan
    sd = df.agg(F.stddev_samp(F.col(column).cast("double"))).first()[0]
    sd = 0.0 if sd is None or math.isnan(sd) else float(sd)
    spread = min(sd, (q3 - q1) / 1.34)
    if not spread:
        spread = sd or abs(lo) or 1.0
    return n, lo, hi, 0.9 * spread * n ** (-0.2)


def kernel_density(
    df: DataFrame,
    column: str,
    *,
    points: int = 512,
) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced from min to max.

    ``density(x) = sum_i phi((x - v_i) / h) / (n h)`` with the rule-of-thumb
    bandwidth.  The values are first reduced to (distinct value, count), and the
    sum over them is exact.
    Each grid point's sum is accumulated by a group-by on the grid index,
    giving one row per point: (point, x, density).
    """
    spark = df.sparkSession
    n, lo, hi, h = rule_of_thumb_bandwidth(df, column)
    schema = "point int, x double, density double"
    if n == 0:
        return spark.createDataFrame([], schema)
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    weights = values.groupBy("v").agg(F.count(F.lit(1)).cast("double").alias("c"))
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    # Evenly spaced from min to max; the last point is the maximum itself.
    x = F.when(F.col("i") == points - 1, F.lit(hi)).otherwise(F.lit(lo) + F.col("i").cast("double") * F.lit(step))
    kernel = F.col("c") * F.exp(F.lit(-0.5) * F.pow((x - F.col("v")) / F.lit(h), 2))
    # Every weighted value contributes to each grid point; the group-by on the
    # grid index combines contributions inside each partition first, so the
    # shuffle carries at most `points` rows per partition.
    contributions = weights.select("v", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    sums = contributions.groupBy("i").agg(F.sum(kernel).alias("s"))
    return sums.select(
        (F.col("i") + 1).cast("int").alias("point"),
        x.alias("x"),
        (F.col("s") * F.lit(norm)).alias("density"),
    )


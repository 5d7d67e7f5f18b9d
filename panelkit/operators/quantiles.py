"""Exact and approximate quantiles of a numeric column, computed on the cluster.

``exact_quantiles`` returns the linearly interpolated quantiles (position
``1 + (n - 1) q`` in the sorted values) in two scans, however many are asked
for, without sorting the column and without gathering it in one place:

1. The first scan counts the values and builds a quantile sketch, which
   brackets every wanted value between two others.
2. The second scan counts what lies outside the brackets and keeps the distinct
   values inside, with their counts: a small part of the column.

The kept values are then narrowed down by histograms until the few around each
wanted rank can be fetched.  Every step after the sketch counts exactly, so the
answer equals a full sort's.  Should a rank fall outside its bracket, which the
counts show, the whole range becomes the bracket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of the sketch, and a margin of about twice the error in rank that this size leaves.
SKETCH_SIZE = 4096
MARGIN = 0.002


def _positions(n: int, probs: Sequence[float]) -> list[tuple[int, int, float]]:
    out = []
    for q in probs:
        pos = (n - 1) * q
        lo = int(math.floor(pos))
        hi = min(lo + 1, n - 1)
        out.append((lo, hi, pos - lo))
    return out


def _merged(brackets: Sequence[tuple[float, float]]) -> list[tuple[float, float]]:
    """The same ranges in ascending order, those that touch joined into one."""
    out: list[tuple[float, float]] = []
    for lo, hi in sorted(brackets):
        if out and lo <= out[-1][1]:
            out[-1] = (out[-1][0], max(hi, out[-1][1]))
        else:
            out.append((lo, hi))
    return out


def _brackets_around(shares: Sequence[float]) -> Column:
    """Two values around each share of the sorted column ``v``, from a sketch of it."""
    marks = [F.lit(min(max(q + side * MARGIN, 0.0), 1.0)) for q in shares for side in (-1, 1)]
    return F.kll_sketch_get_quantile_double(F.kll_sketch_agg_double("v", SKETCH_SIZE), F.array(*marks))


def _within(
    values: DataFrame, ranks: Sequence[int], brackets: Sequence[tuple[float, float]], buckets: int, collect_limit: int
) -> dict[int, float]:
    """The values of column ``v`` at ``ranks``, as far as they lie in the ascending ``brackets``; reads ``values`` once."""
    v = F.col("v")
    inside = reduce(or_, [v.between(lo, hi) for lo, hi in brackets])
    passed = reduce(lambda a, b: a + b, [(v > hi).cast("int") for _, hi in brackets])
    counted = values.groupBy(passed.alias("bracket"), F.when(inside, v).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    counted = counted.persist()
    try:
        totals = counted.groupBy("bracket", v.isNotNull().alias("inside")).agg(F.sum("n").alias("n"), F.count("v").alias("rows"))
        sizes = {(r["bracket"], r["inside"]): (r["n"], r["rows"]) for r in totals.collect()}
        # rank -> (smallest value, largest value, values below, distinct values) of the range it lies in.
        state = {}
        below = 0
        for i, (lo, hi) in enumerate(brackets):
            below += sizes.get((i, False), (0, 0))[0]
            n, rows = sizes.get((i, True), (0, 0))
            state |= {k: (lo, hi, below, rows) for k in ranks if below <= k < below + n}
            below += n
        return _narrowed(counted.where(v.isNotNull()), state, buckets, collect_limit)
    finally:
        counted.unpersist()


def _bucket(lo: float, hi: float, buckets: int) -> Column:
    """The equal-width bucket of ``v`` between ``lo`` and ``hi``; the ends always fall into different ones."""
    if lo == hi:
        return F.lit(0)
    share = (F.col("v") - F.lit(lo)) / F.lit(hi - lo)
    return F.least(F.floor(share * F.lit(buckets)), F.lit(buckets - 1)).cast("int")


def _narrowed(counted: DataFrame, state: dict, buckets: int, collect_limit: int) -> dict[int, float]:
    found: dict[int, float] = {}
    v = F.col("v")
    while len(found) < len(state):
        ranges = sorted({place for k, place in state.items() if k not in found})
        which = F.coalesce(*[F.when(v.between(lo, hi), F.lit(i)) for i, (lo, hi, _, _) in enumerate(ranges)])
        if sum(rows for *_, rows in ranges) <= collect_limit:
            parts = counted.select(which.alias("range"), v.alias("lo"), v.alias("hi"), "n", F.lit(1).alias("rows"))
        else:
            bucket = F.coalesce(
                *[F.when(v.between(lo, hi), _bucket(lo, hi, buckets)) for lo, hi, _, _ in ranges]
            )
            parts = counted.groupBy(which.alias("range"), bucket.alias("bucket")).agg(
                F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("rows")
            )
        pieces: dict[int, list] = {}
        for r in parts.where(F.col("range").isNotNull()).select("range", "lo", "hi", "n", "rows").collect():
            pieces.setdefault(r["range"], []).append(tuple(r)[1:])
        for i, place in enumerate(ranges):
            ranks = sorted(k for k, p in state.items() if p == place and k not in found)
            below = place[2]
            for lo, hi, n, rows in sorted(pieces[i]):
                for k in ranks:
                    if below <= k < below + n:
                        state[k] = (lo, hi, below, rows)
                        if lo == hi:
                            found[k] = float(lo)
                below += n
    return found


def order_statistics(
    values: DataFrame,
    column: str,
    ranks: Sequence[int],
    *,
    n: int,
    vmin: float,
    vmax: float,
    marks: Sequence[float] | None = None,
    buckets: int = 4096,
    collect_limit: int = 50_000,
) -> dict[int, float]:
    """Exact k-th smallest values (0-based ranks) of a column of ``n`` values without nulls.

    ``marks`` holds two values around each wanted one, if they are known; else
    a scan of its own finds them.
    """
    values = values.select(F.col(column).cast("double").alias("v"))
    if n <= collect_limit:
        listed = sorted(r[0] for r in values.collect())
        return {k: listed[k] for k in ranks}
    found = {k: float(v) for k, v in ((0, vmin), (n - 1, vmax)) if k in ranks}
    if marks is None and len(found) < len(set(ranks)):
        marks = values.agg(_brackets_around([k / n for k in ranks]).alias("q")).first()["q"]
    around = _merged(list(zip(marks[::2], marks[1::2]))) if marks else [(vmin, vmax)]
    for brackets in (around, [(vmin, vmax)]):
        missing = [k for k in ranks if k not in found]
        if missing:
            found |= _within(values, missing, brackets, buckets, collect_limit)
    return found


def exact_quantiles(
    df: DataFrame, column: str, probs: Sequence[float], **kwargs
) -> tuple[int, float | None, float | None, list[float | None]]:
    """(n, min, max, quantiles) of the non-null values, linearly interpolated."""
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
        F.when(F.count(F.lit(1)) > 0, _brackets_around(probs)).alias("marks"),
    ).first()
    n = int(stats["n"])
    if n == 0:
        return 0, None, None, [None for _ in probs]
    vmin, vmax = float(stats["lo"]), float(stats["hi"])
    pos = _positions(n, probs)
    ranks = sorted({r for lo, hi, _ in pos for r in (lo, hi)})
    found = order_statistics(values, "v", ranks, n=n, vmin=vmin, vmax=vmax, marks=stats["marks"], **kwargs)
    out = []
    for lo, hi, frac in pos:
        a, b = found[lo], found[hi]
        out.append(a + (b - a) * frac if frac > 0 else a)
    return n, vmin, vmax, out


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float], *, accuracy: int = 10_000) -> DataFrame:
    """One row: exact min and max, and ``percentile_approx`` values for ``probs``.

    Each approximate quantile is an actual value whose rank is within
    ``n / accuracy`` of the exact rank; the sketch merges per partition, so
    nothing is sorted or gathered.
    """
    x = F.col(column).cast("double")
    return df.agg(
        F.min(x).alias("min"),
        F.percentile_approx(x, list(probs), accuracy).alias("q"),
        F.max(x).alias("max"),
    )

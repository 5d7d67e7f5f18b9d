"""Strict aggregates: one missing input makes the result missing.

Spark's ``sum``/``avg``/``min``/``max`` skip nulls and an empty ``sum`` is
null.  The panel's totals follow the stricter convention of statistical
packages: a single missing price makes a household's total unknown, and a
sum over no rows is 0.  Each helper below is an ordinary aggregate
expression, so it keeps partial (map-side) aggregation and codegen, and also
works over a window.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def _all_present(x: Column, window: WindowSpec | None) -> Column:
    present = F.count(x)
    rows = F.count(F.lit(1))
    if window is not None:
        present, rows = present.over(window), rows.over(window)
    return present == rows


def _over(agg: Column, window: WindowSpec | None) -> Column:
    return agg if window is None else agg.over(window)


def strict_sum(x: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum that is null if any value is null and 0 over no rows."""
    x = F.col(x) if isinstance(x, str) else x
    total = F.coalesce(_over(F.sum(x), window), F.lit(0))
    return F.when(_all_present(x, window), total)


def strict_avg(x: Column | str, window: WindowSpec | None = None) -> Column:
    """Mean that is null if any value is null (and over no rows)."""
    x = F.col(x) if isinstance(x, str) else x
    return F.when(_all_present(x, window), _over(F.avg(x), window))


def strict_min(x: Column | str, window: WindowSpec | None = None) -> Column:
    """Minimum that is null if any value is null."""
    x = F.col(x) if isinstance(x, str) else x
    return F.when(_all_present(x, window), _over(F.min(x), window))


def strict_max(x: Column | str, window: WindowSpec | None = None) -> Column:
    """Maximum that is null if any value is null."""
    x = F.col(x) if isinstance(x, str) else x
    return F.when(_all_present(x, window), _over(F.max(x), window))

"""Summaries: group means, ordered top-k lists, group-size and strict column statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.strict import strict_avg, strict_max, strict_min
from panelkit.operators.joins import fits_broadcast, left_join


def group_mean(df: DataFrame, group: str, value: str, *, name: str | None = None) -> DataFrame:
    """Mean of ``value`` per ``group``, skipping missing values (null if none).

    A null group is a group of its own.
    """
    return df.groupBy(group).agg(F.avg(value).alias(name or value))


def sort_nulls_last(df: DataFrame, keys: Sequence[str | Column], *, spread_ties: bool = True) -> DataFrame:
    """Global ascending sort on ``keys`` with nulls last (binary string order).

    Spark range-partitions the rows on the sort keys and sorts every range in
    parallel.  Rows that tie on all keys are by default ordered by a hash of
    their content, and equal rows by the input partition they came from.  The
    sampled range bounds can then cut a key holding a large share of the rows
    across several partitions instead of sending it all to one task.  Neither
    depends on the order in which rows arrive, so a task that runs again sends
    every row to the same range, and none is lost or doubled.
    """
    cols = [F.col(k).asc_nulls_last() if isinstance(k, str) else k for k in keys]
    if not spread_ties:
        return df.orderBy(*cols)
    ties = _ties(df)
    return df.withColumns(ties).orderBy(*cols, *ties).drop(*ties)


def _ties(df: DataFrame) -> dict[str, Column]:
    # A few thousand hashes spread a key well enough, and take less room in the shuffle than whole ones.
    content = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(4096)).cast("smallint")
    return {"_content": content, "_origin": F.spark_partition_id()}


def sort_then_look_up(df: DataFrame, keys: Sequence[str], lookups: dict[str, DataFrame]) -> DataFrame:
    """:func:`sort_nulls_last`, with each number column that ``lookups`` names replaced by what it stands for.

    Lookup tables that measure small are joined after the rows have reached their
    range, so their texts aren't shuffled with every row.
    """
    small = all(fits_broadcast(table) for table in lookups.values())
    ties = _ties(df) if small else {}
    order = [F.col(k).asc_nulls_last() for k in (*keys, *ties)]
    rows = df.withColumns(ties).repartitionByRange(*order) if small else df
    for number, table in lookups.items():
        rows = left_join(rows, table, number, broadcast_right=small).drop(number)
    return rows.sortWithinPartitions(*order).drop(*ties) if small else sort_nulls_last(rows, keys)


def top_k(
    df: DataFrame,
    value: str,
    k: int,
    *,
    descending: bool = True,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """The first ``k`` rows by ``value`` (nulls last), ties broken by ``tie_breakers``.

    Planned as a per-partition top-k followed by a merge of ``k`` rows per
    partition (TakeOrderedAndProject), never a full sort.
    """
    first = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    return df.orderBy(first, *[F.col(t).asc_nulls_last() for t in tie_breakers]).limit(k)


def group_size_stats(df: DataFrame, group: str, *, prefix: str = "trips") -> DataFrame:
    """Mean, min and max number of rows per group, over the groups that occur."""
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    return sizes.agg(
        F.avg("_n").alias(f"avg_{prefix}"),
        F.min("_n").cast("bigint").alias(f"min_{prefix}"),
        F.max("_n").cast("bigint").alias(f"max_{prefix}"),
    )


def strict_stats(df: DataFrame, value: str, *, prefix: str) -> DataFrame:
    """Strict mean, min and max of one column (null if any value is missing)."""
    x = F.col(value).cast("double")
    return df.agg(
        strict_avg(x).alias(f"avg_{prefix}"),
        strict_min(x).alias(f"min_{prefix}"),
        strict_max(x).alias(f"max_{prefix}"),
    )


def unpivot_summary(row: DataFrame, *, names_to: str = "statistic", values_to: str = "value") -> DataFrame:
    """Turn a one-row summary into (statistic, value) rows with double values."""
    cols = row.columns
    return row.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, names_to, values_to
    )


def strict_column_summary(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Strict min, max and mean of several columns as (statistic, value) rows.

    ``columns`` maps a label to a column: {'income': 'household_income'}
    gives min_income, max_income, mean_income.  One aggregation pass.
    """
    aggs = []
    for label, c in columns.items():
        x = F.col(c).cast("double")
        aggs += [
            strict_min(x).alias(f"min_{label}"),
            strict_max(x).alias(f"max_{label}"),
            strict_avg(x).alias(f"mean_{label}"),
        ]
    return unpivot_summary(df.agg(*aggs))

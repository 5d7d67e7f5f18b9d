"""Data audits: counts, duplicate keys, disagreements, missing values, profiles.

Each audit returns a small DataFrame and is computed with partially
aggregated group-bys, so a hot key costs one row per input partition in the
shuffle, never its full row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(keys: Sequence[str] | str) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def value_counts(df: DataFrame, keys: Sequence[str] | str, *, name: str = "n") -> DataFrame:
    """Rows per distinct key (null is a key value), as ``keys..., n``."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def duplicate_keys(df: DataFrame, keys: Sequence[str] | str, *, name: str = "n") -> DataFrame:
    """Keys (single or composite) that occur on more than one row, with their counts."""
    return value_counts(df, keys, name=name).where(F.col(name) > 1)


def mismatch_condition(a: Column | str, b: Column | str) -> Column:
    """Both values present and different (exact comparison)."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return a.isNotNull() & b.isNotNull() & (a != b)


def mismatch_count(df: DataFrame, a: str, b: str, *, name: str = "n") -> DataFrame:
    """Number of rows where ``a`` and ``b`` are both present and differ; always one row."""
    return df.agg(F.count_if(mismatch_condition(a, b)).cast("bigint").alias(name))


def mismatch_rows(df: DataFrame, a: str, b: str) -> DataFrame:
    """The ``(a, b)`` pairs of every disagreeing row, repeats kept."""
    return df.where(mismatch_condition(a, b)).select(a, b)


def missing_counts(df: DataFrame, column: str, *, flag: str = "missing", name: str = "n") -> DataFrame:
    """Rows with and without a value in ``column``; only observed groups appear."""
    return df.groupBy(F.col(column).isNull().alias(flag)).agg(F.count(F.lit(1)).alias(name))


def missing_counts_by_column(
    df: DataFrame, columns: Sequence[str], *, flag: str = "missing", name: str = "n"
) -> DataFrame:
    """:func:`missing_counts` for several columns in one pass.

    One row per (column, missing) combination that occurs.  A single
    aggregation counts present and missing values for every column; the
    absent combinations are then dropped.
    """
    aggs = []
    for c in columns:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__t"),
            F.count_if(F.col(c).isNotNull()).alias(f"{c}__f"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for c in columns:
        rows.append(F.struct(F.lit(c).alias("column"), F.lit(True).alias(flag), F.col(f"{c}__t").alias(name)))
        rows.append(F.struct(F.lit(c).alias("column"), F.lit(False).alias(flag), F.col(f"{c}__f").alias(name)))
    return (
        wide.select(F.inline(F.array(*rows)))
        .where(F.col(name) > 0)
        .select("column", flag, F.col(name).cast("bigint").alias(name))
    )


def distinct_count(df: DataFrame, column: str, *, name: str = "n") -> DataFrame:
    """Number of distinct values of ``column``, a missing value counting as one."""
    return df.select(column).distinct().agg(F.count(F.lit(1)).alias(name))


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, column): type, position, row count and null count.

    Each table is profiled by a single aggregation of row and null counts;
    the per-table results (one row each) are unpivoted and unioned.
    """
    parts = []
    for table_name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"__null{i}") for i, f in enumerate(df.schema.fields)]
        wide = df.agg(*aggs)
        entries = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(i + 1).cast("int").alias("position"),
                F.col("__rows").cast("bigint").alias("row_count"),
                F.col(f"__null{i}").cast("bigint").alias("null_count"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
        parts.append(wide.select(F.inline(F.array(*entries))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

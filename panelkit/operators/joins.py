"""Left joins with the panel's key rules and size-checked join strategies.

Key rules (applied by :func:`left_join`):

* Keys compare null-safely by default: a missing key on the left matches a
  missing key on the right, the convention of the statistical tools the panel
  analysis comes from.  ``null_safe=False`` gives SQL semantics.  Spark still
  plans a null-safe equality as a hash or sort-merge join.
* Non-key columns present on both sides get the suffixes ``_x`` (left) and
  ``_y`` (right); the right side's key columns are dropped.
* A key repeated on the right multiplies the left row, as in any join.

Strategy (applied by :func:`lookup_join` and :func:`skew_safe_left_join`):

* A right side is broadcast only after its size has been measured and found
  below ``spark.sql.autoBroadcastJoinThreshold`` (or an explicit bound).
* Otherwise both sides are shuffled on the key, and neither is sorted if each
  task can hold its part of the right side in memory.  In fact tables some keys
  (best-selling UPCs) have more rows than one task should take.  One partially
  aggregated count finds them all; each is split into as many parts as its
  size asks for, and its few right rows are copied to every part.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KeyPairs = Sequence[tuple[str, str]] | Sequence[str] | str

_FIXED_WIDTH = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.FloatType: 4,
    T.DateType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
}
# Per-row and per-column overheads of Spark's in-memory row format.
_ROW_OVERHEAD = 16
_SLOT_BYTES = 8
# Bound on the keys that a join splits, so that their list can always be broadcast.
MOST_SPLIT_KEYS = 100_000
# Rows of a key from which on its right rows are broadcast, which spares the shuffle of the left ones.
MOST_ROWS_SHUFFLED = 50
# Measured bytes of a right side for each shuffle partition up to which a task looks its rows up in memory.
MOST_HASHED_BYTES = 32 * 2**20


def _pairs(on: KeyPairs) -> list[tuple[str, str]]:
    if isinstance(on, str):
        return [(on, on)]
    out = []
    for item in on:
        out.append((item, item) if isinstance(item, str) else (item[0], item[1]))
    return out


def _key_condition(left_cols: Sequence[Column], right_cols: Sequence[Column], null_safe: bool) -> Column:
    cond = None
    for lc, rc in zip(left_cols, right_cols):
        term = lc.eqNullSafe(rc) if null_safe else (lc == rc)
        cond = term if cond is None else cond & term
    return cond


def left_join(
    left: DataFrame,
    right: DataFrame,
    on: KeyPairs,
    *,
    null_safe: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
    broadcast_right: bool = False,
    how: str = "left",
) -> DataFrame:
    """Join ``right`` onto ``left`` by key pairs ``(left_col, right_col)``."""
    pairs = _pairs(on)
    right_keys = {rk for _, rk in pairs}
    left_keys = {lk for lk, _ in pairs}
    right_rest = [c for c in right.columns if c not in right_keys]
    clash = set(left.columns) & set(right_rest)
    # A right non-key column that shares its name with a left key also clashes.
    lsel = [
        F.col(f"`{c}`").alias(c + suffixes[0]) if c in clash and c not in left_keys else F.col(f"`{c}`")
        for c in left.columns
    ]
    tmp_keys = [f"__rk{i}" for i in range(len(pairs))]
    rsel = [F.col(f"`{rk}`").alias(t) for (_, rk), t in zip(pairs, tmp_keys)]
    rsel += [F.col(f"`{c}`").alias(c + suffixes[1] if c in clash else c) for c in right_rest]
    lhs = left.select(*lsel)
    rhs = right.select(*rsel)
    if broadcast_right:
        rhs = F.broadcast(rhs)
    cond = _key_condition([lhs[f"`{lk}`"] for lk, _ in pairs], [rhs[t] for t in tmp_keys], null_safe)
    return lhs.join(rhs, cond, how).drop(*tmp_keys)


def _parse_bytes(text: str) -> int:
    m = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]*)\s*", text)
    if not m:
        return int(float(text))
    value, unit = int(m.group(1)), m.group(2).lower()
    scale = {"": 1, "b": 1, "k": 2**10, "kb": 2**10, "m": 2**20, "mb": 2**20, "g": 2**30, "gb": 2**30, "t": 2**40, "tb": 2**40}
    return value * scale.get(unit, 1)


def broadcast_limit_bytes(df: DataFrame) -> int:
    """The session's broadcast bound (``spark.sql.autoBroadcastJoinThreshold``); -1 disables."""
    conf = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b")
    return _parse_bytes(conf)


def _row_widths(df: DataFrame) -> tuple[int, list[Column]]:
    fixed = _ROW_OVERHEAD
    variable: list[Column] = []
    for field in df.schema.fields:
        fixed += _SLOT_BYTES
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            variable.append(F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0)))
        else:
            fixed += _FIXED_WIDTH.get(type(field.dataType), 16)
    return fixed, variable


def estimated_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of ``df`` with one aggregation pass.

    Fixed-width columns count their width, strings and binaries their actual
    byte length, plus Spark's per-row and per-column overheads.  Use it on a
    table that is already saved (or small), since it runs the plan.
    """
    fixed, variable = _row_widths(df)
    if not variable:
        # Fixed-width rows: a row count (answered from file metadata for
        # parquet) is enough.
        return df.count() * fixed
    row_bytes = F.lit(fixed)
    for v in variable:
        row_bytes = row_bytes + v
    total = df.agg(F.coalesce(F.sum(row_bytes.cast("long")), F.lit(0)).alias("b")).first()["b"]
    return int(total)


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """True when ``df`` measures at most ``max_bytes`` (default: the session bound).

    A row count times the fixed part of the row width is a lower bound on the
    size; when it already exceeds the bound the table is rejected without
    reading its text columns.
    """
    bound = broadcast_limit_bytes(df) if max_bytes is None else max_bytes
    if bound < 0:
        return False
    fixed, variable = _row_widths(df)
    if variable and df.count() * fixed > bound:
        return False
    return estimated_bytes(df) <= bound


def fits_hashing(df: DataFrame) -> bool:
    """True when each task can hold its part of the shuffled ``df`` in memory, which spares the sort of both sides.

    Only tables without text are measured, as their size follows from the row count.
    """
    fixed, variable = _row_widths(df)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return not variable and df.count() * fixed <= MOST_HASHED_BYTES * parts


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: KeyPairs,
    *,
    null_safe: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Left join a lookup table, broadcasting it only when its measured size allows.

    Beyond the bound the join is left to Spark's shuffle joins (sort-merge,
    with adaptive execution splitting skewed partitions).
    """
    small = fits_broadcast(right, max_broadcast_bytes)
    right = right.hint("shuffle_hash") if not small and fits_hashing(right) else right
    return left_join(left, right, on, null_safe=null_safe, suffixes=suffixes, broadcast_right=small)


def split_keys(fact: DataFrame, key: str, *, part_rows: int = 1_000_000) -> DataFrame:
    """The keys with more than ``part_rows`` rows in ``fact``, and into how many parts to split each.

    Columns: ``key`` and ``parts``.  In very large tables ``part_rows`` grows to
    the ``MOST_SPLIT_KEYS``-th part of the rows, which is what a task holds
    there anyway.  So fewer than ``MOST_SPLIT_KEYS`` keys can qualify, and the
    result is small enough to broadcast at any size of ``fact``.
    """
    part_rows = max(part_rows, math.ceil(fact.count() / MOST_SPLIT_KEYS))
    counts = fact.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > part_rows).select("key", F.ceil(F.col("n") / part_rows).alias("parts"))


def split_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    split: DataFrame,
    *,
    null_safe: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Shuffle join in which the keys listed in ``split`` are spread over several tasks.

    ``split`` comes from :func:`split_keys`.  Every ``fact`` row of a listed key
    goes to one of the key's parts, and the key's ``dim`` rows are copied to
    each part.  The part follows from the row's content and input partition, so
    a task that runs again sends every row to the same place.  ``fact`` may be
    a stream.
    """

    def with_parts(df: DataFrame) -> DataFrame:
        listed = F.broadcast(split.select(F.col("key").alias("__key"), F.col("parts").alias("__parts")))
        return df.join(listed, df[f"`{key}`"].eqNullSafe(listed["__key"]), "left").withColumn(
            "__parts", F.coalesce("__parts", F.lit(1).cast("bigint"))
        ).drop("__key")

    place = F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns], F.spark_partition_id())
    spread = with_parts(fact).withColumn("__part", F.pmod(place, F.col("__parts"))).drop("__parts")
    parts = F.sequence(F.lit(0).cast("bigint"), F.col("__parts") - 1)
    copied = with_parts(dim).withColumn("__part", F.explode(parts)).drop("__parts")
    copied = copied.hint("shuffle_hash") if fits_hashing(dim) else copied
    on = [(key, key), ("__part", "__part")]
    return left_join(spread, copied, on, null_safe=null_safe, suffixes=suffixes).drop("__part")


def skew_safe_left_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    *,
    null_safe: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
    max_broadcast_bytes: int | None = None,
    part_rows: int = 1_000_000,
) -> DataFrame:
    """Left join ``dim`` onto a large, skewed ``fact`` table on one key column.

    A ``dim`` that measures small is broadcast, and ``fact`` isn't shuffled.
    Otherwise both are shuffled, with every key of more than ``part_rows`` rows
    split over several tasks.  The rows are those of a plain left join.
    """
    if fits_broadcast(dim, max_broadcast_bytes):
        return left_join(fact, dim, key, null_safe=null_safe, suffixes=suffixes, broadcast_right=True)
    split = split_keys(fact, key, part_rows=part_rows)
    return split_join(fact, dim, key, split, null_safe=null_safe, suffixes=suffixes)


def frequent_first_join(
    fact: DataFrame, dim: DataFrame, key: str, *, max_broadcast_bytes: int | None = None, part_rows: int = 1_000_000
) -> DataFrame:
    """The ``fact`` rows that have a match in ``dim``, with its columns; missing keys match each other.

    In purchase lines a few keys hold most of the rows.  Beyond the broadcast
    bound, ``dim``'s rows of the frequent keys are broadcast all the same, fewer
    than ``MOST_SPLIT_KEYS`` keys at any size of ``fact``.  Only the rows of the
    other keys are shuffled, none of which is large.  For narrow ``dim`` tables
    with few rows a key.
    """
    if fits_broadcast(dim, max_broadcast_bytes):
        return left_join(fact, dim, key, broadcast_right=True, how="inner")
    frequent = F.broadcast(split_keys(fact, key, part_rows=min(part_rows, MOST_ROWS_SHUFFLED)).select("key"))
    listed = lambda df, how: df.join(frequent, df[f"`{key}`"].eqNullSafe(frequent["key"]), how)
    common = left_join(fact, listed(dim, "left_semi"), key, broadcast_right=True, how="inner")
    return common.unionByName(left_join(listed(fact, "left_anti"), dim, key, how="inner"))

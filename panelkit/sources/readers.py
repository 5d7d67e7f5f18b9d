"""Readers for the panel inputs: parquet and delimited text, bound by name.

Two rules shape every read:

* Columns are bound by *name*.  Header names are normalised to snake case
  (``Household_Cd`` -> ``household_cd``, ``FIPS Code`` -> ``fips_code``,
  ``2011`` -> ``y2011``), then selected and cast to the declared schema, so
  extra columns and a different column order do not matter.
* Delimited text is read as strings first and converted with ``try_cast``:
  ``00601`` stays text where the schema says string, ``NA`` and empty fields
  are missing, and a value that does not parse becomes null instead of
  failing the job.

Some results depend on the order rows have in the source ("keep the first
listed row").  ``with_order=True`` adds a sortable ``_row_order`` column that
reproduces file order: the file path plus the row index inside the file for
parquet, and the file path, split offset and a per-split increasing id for
text.  The column is only computed when a later step reads it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_COL = "_row_order"

_NON_WORD = re.compile(r"[^0-9a-zA-Z]+")


def snake_case(name: str) -> str:
    """Normalise a header name: lower snake case, a leading digit gets ``y``."""
    out = _NON_WORD.sub("_", name.strip()).strip("_").lower()
    if out and out[0].isdigit():
        out = "y" + out
    return out


def _bind(
    df: DataFrame, schema: T.StructType, *, lenient: bool, empty_as_null: bool = False
) -> DataFrame:
    by_name = {snake_case(c): c for c in df.columns}
    cols: list[Column] = []
    for field in schema.fields:
        source = by_name.get(field.name)
        if source is None:
            raise ValueError(
                f"column {field.name!r} is missing; the source has {sorted(by_name)}"
            )
        value = F.col(f"`{source}`")
        if empty_as_null:
            value = F.when(F.trim(value) == "", F.lit(None)).otherwise(value)
        if lenient:
            value = value.try_cast(field.dataType) if field.dataType != T.StringType() else value
        else:
            value = value.cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols, *([F.col(ORDER_COL)] if ORDER_COL in df.columns else []))


def read_parquet_table(
    spark: SparkSession, path: str, schema: T.StructType, *, with_order: bool = False
) -> DataFrame:
    """Read a parquet file or folder and bind it to ``schema`` by name."""
    df = spark.read.parquet(path)
    if with_order:
        df = df.withColumn(
            ORDER_COL,
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.row_index").alias("row"),
            ),
        )
    return _bind(df, schema, lenient=False)


def read_delimited_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    sep: str = "\t",
    with_order: bool = False,
    raw: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read tab- or comma-separated text with a header and bind it to ``schema``.

    Quotes are ``"`` and a doubled quote inside a quoted field is a literal
    quote; ``NA`` is null.  For raw inputs (``raw=True``) surrounding blanks
    are trimmed and empty fields are null too; ``raw=False`` keeps text
    exactly as written, for reading back a table this library wrote.  Only
    with ``multi_line`` may a quoted field hold a line break; Spark then can't
    split a file, so it is meant for tables with free text.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", raw)
        .option("ignoreTrailingWhiteSpace", raw)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .csv(path)
    )
    if with_order:
        df = df.withColumn(
            ORDER_COL,
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("row"),
            ),
        )
    return _bind(df, schema, lenient=True, empty_as_null=raw)


def read_delimited_fields(
    spark: SparkSession, path: str, schema: T.StructType, *, sep: str = "\t", multi_line: bool = False
) -> DataFrame:
    """The fields of delimited text exactly as written, as text columns named by ``schema``."""
    rows = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .csv(path)
    )
    return _bind(rows, T.StructType([T.StructField(f.name, T.StringType()) for f in schema]), lenient=False)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    fmt: str = "parquet",
    with_order: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read one input in ``fmt`` ('parquet', 'tsv' or 'csv')."""
    if fmt == "parquet":
        return read_parquet_table(spark, path, schema, with_order=with_order)
    if fmt in ("tsv", "csv"):
        sep = "\t" if fmt == "tsv" else ","
        return read_delimited_table(spark, path, schema, sep=sep, with_order=with_order, multi_line=multi_line)
    raise ValueError(f"unknown format {fmt!r}")

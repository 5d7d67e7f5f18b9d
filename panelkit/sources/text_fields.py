"""Typing the fields of text inputs without losing those that don't parse.

A field is judged by its text alone, without the spaces and tabs around it:

* Missing: null, empty or ``NA``.
* Whole numbers: an optional sign and digits, within the type's range.
* Decimal numbers: the same with at most one point; thousands commas are
  accepted in money columns only.
* Dates: real days written like 2011-02-28.

Everything else in a number or date column is a reject: it loads as null, and
its text is kept beside the table, column by column, to follow up.  Text columns
have no rejects and keep their fields as written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.sources.readers import read_delimited_fields
from panelkit.sources.schemas import PANEL_SCHEMAS
from panelkit.sources.workspace import Workspace

#: Columns that hold amounts as text and are loaded as numbers.
MONEY_COLUMNS = ("median_household_income",)
#: Tables that are written with commas; the others are written with tabs.
COMMA_TABLES = ("product_ratings", "gini", "gini_zip", "county_income")
#: Tables of codes and numbers only; their files can be split, as no field holds a line break.
CODE_TABLES = ("purchases", "trips", "panelists")

_WHOLE = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
_SCIENTIFIC = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_REJECTS = "rejects"


def loaded_type(field: T.StructField) -> T.DataType:
    """The type a panel column is loaded with."""
    return T.DoubleType() if field.name in MONEY_COLUMNS else field.dataType


def is_missing(text: Column) -> Column:
    """Whether a field holds no value."""
    return text.isNull() | F.btrim(text, F.lit(" \t")).isin("", "NA")


def typed(text: Column, kind: T.DataType, *, money: bool = False, scientific: bool = False) -> Column:
    """The value of a field, null if it is missing or doesn't parse; ``scientific`` also reads 1.5E7."""
    if isinstance(kind, T.StringType):
        return F.when(~is_missing(text), text)
    bare = F.btrim(text, F.lit(" \t"))
    if money:
        bare = F.replace(bare, F.lit(","), F.lit(""))
    if isinstance(kind, T.DateType):
        pattern = _DAY
    elif isinstance(kind, T.IntegralType):
        pattern = _WHOLE
    else:
        pattern = _SCIENTIFIC if scientific else _DECIMAL
    value = bare.try_cast(kind)
    if isinstance(kind, T.FractionalType):
        value = F.when(F.abs(value) < float("inf"), value)
    return F.when(bare.rlike(pattern), value)


def with_rejects(fields: DataFrame, schema: T.StructType, *, scientific: bool = False) -> DataFrame:
    """Typed columns of a table of text fields, and ``rejects``, the (column_name, raw_value) of those that don't parse."""
    values, judged = [], []
    for field in schema:
        text, kind = F.col(f"`{field.name}`"), loaded_type(field)
        value = typed(text, kind, money=field.name in MONEY_COLUMNS, scientific=scientific)
        values.append(value.alias(field.name))
        if not isinstance(kind, T.StringType):
            reject = F.struct(F.lit(field.name).alias("column_name"), text.alias("raw_value"))
            judged.append(F.when(~is_missing(text) & value.isNull(), reject))
    none = F.array().cast("array<struct<column_name:string,raw_value:string>>")
    return fields.select(*values, (F.array_compact(F.array(*judged)) if judged else none).alias(_REJECTS))


def count_rejects(table: DataFrame, name: str) -> DataFrame:
    """How often each raw value of a table from :func:`with_rejects` was rejected."""
    each = table.select(F.lit(name).alias("table_name"), F.inline(_REJECTS))
    return each.groupBy("table_name", "column_name", "raw_value").agg(F.count("*").alias("n"))


@dataclass
class TextPanel:
    """Typed tables by name, the values that didn't parse, and the counts of both by column."""

    tables: dict[str, DataFrame]
    rejects: DataFrame
    report: DataFrame


def load_text_panel(spark: SparkSession, data_dir: str, *, workspace: Workspace | None = None) -> TextPanel:
    """Load the eight inputs from delimited text with a header, ``{data_dir}/{name}.tsv`` or ``.csv``.

    Every table is read once and saved typed.  ``rejects`` has table_name,
    column_name, raw_value and n; ``report`` has a row per column: table_name,
    column_name, row_count, missing_count and unparsed_count.
    """
    workspace, tables, rejects, report = workspace or Workspace(spark), {}, None, None
    for name, schema in PANEL_SCHEMAS.items():
        sep, ending = (",", "csv") if name in COMMA_TABLES else ("\t", "tsv")
        fields = read_delimited_fields(spark, f"{data_dir}/{name}.{ending}", schema, sep=sep, multi_line=name not in CODE_TABLES)
        saved = workspace.save(with_rejects(fields, schema, scientific=True), f"typed-{name}")
        tables[name] = saved.drop(_REJECTS)
        found = count_rejects(saved, name)
        rejects = found if rejects is None else rejects.unionByName(found)
        rejected = F.col(f"{_REJECTS}.column_name")
        counts = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.count_if(F.col(column).isNull()).alias("nulls"),
                F.count_if(F.array_contains(rejected, column)).alias("unparsed_count"),
            )
            for column in schema.names
        ]
        rows = saved.agg(F.count("*").alias("row_count"), F.array(*counts).alias("counts"))
        rows = rows.select(F.lit(name).alias("table_name"), "row_count", F.inline("counts"))
        report = rows if report is None else report.unionByName(rows)
    missing = (F.col("nulls") - F.col("unparsed_count")).alias("missing_count")
    return TextPanel(
        tables,
        workspace.save(rejects, "rejected-values"),
        report.select("table_name", "column_name", "row_count", missing, "unparsed_count"),
    )

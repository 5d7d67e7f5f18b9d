"""Delimited-text sinks and the text round trip used for saved reports.

A report is written as a folder of part files with a header line, replacing
any earlier copy.  Missing values are written as ``NA`` and quotes inside a
field are doubled, which is what spreadsheet tools and the panel's own text
inputs expect.  Reading a report back binds it to a schema by name, so the
copy has the types of the table that was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelkit.sources.readers import read_delimited_table


def write_delimited(df: DataFrame, path: str, *, sep: str = ",") -> None:
    """Write ``df`` to ``path`` as text with a header, overwriting it."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "NA")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_delimited_output(
    spark: SparkSession, path: str, schema: T.StructType, *, sep: str = ","
) -> DataFrame:
    """Read a folder written by :func:`write_delimited` back with ``schema``."""
    return read_delimited_table(spark, path, schema, sep=sep, raw=False)

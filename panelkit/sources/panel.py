"""The eight panel inputs, loaded lazily from one folder."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.readers import read_table
from panelkit.sources.schemas import BASE_YEAR, PANEL_SCHEMAS, PANEL_TABLES, YEARLY_TABLES, gini_schema

_EXTENSIONS = {"parquet": ".parquet", "tsv": ".tsv", "csv": ".csv"}


@dataclass
class Panel:
    """Lazy accessors for the panel inputs stored under ``data_dir``.

    A table named ``t`` is read from ``{data_dir}/t.parquet`` (a file or a
    folder of parts) when ``fmt='parquet'``, or ``{data_dir}/t.tsv`` /
    ``t.csv`` for delimited text.  ``formats`` sets the format of single
    tables and ``paths`` overrides single locations.  With a ``year``, the
    purchases and trips are those of ``{data_dir}/{year}/``, and the Gini table
    is read with that year's column (``y2012``); without one, all tables lie in
    ``data_dir`` and belong to BASE_YEAR.
    Each read is a fresh, lazy DataFrame; Spark prunes columns and pushes
    filters into the scan of whatever a plan uses.
    """

    spark: SparkSession
    data_dir: str
    fmt: str = "parquet"
    paths: dict[str, str] = field(default_factory=dict)
    formats: dict[str, str] = field(default_factory=dict)
    year: int | None = None

    @property
    def gini_column(self) -> str:
        return f"y{self.year or BASE_YEAR}"

    def format_of(self, name: str) -> str:
        return self.formats.get(name, self.fmt)

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        folder = os.path.join(self.data_dir, str(self.year)) if self.year and name in YEARLY_TABLES else self.data_dir
        return os.path.join(folder, name + _EXTENSIONS[self.format_of(name)])

    def table(self, name: str, *, with_order: bool = False) -> DataFrame:
        if name not in PANEL_SCHEMAS:
            raise KeyError(f"unknown panel table {name!r}; known: {PANEL_TABLES}")
        return read_table(
            self.spark,
            self.path(name),
            gini_schema(self.gini_column) if name == "gini" else PANEL_SCHEMAS[name],
            fmt=self.format_of(name),
            with_order=with_order,
            multi_line=name == "products",  # the only table with free text
        )

    # Named accessors keep plan code readable.
    def products(self, *, with_order: bool = False) -> DataFrame:
        return self.table("products", with_order=with_order)

    def product_ratings(self) -> DataFrame:
        return self.table("product_ratings")

    def purchases(self) -> DataFrame:
        return self.table("purchases")

    def trips(self) -> DataFrame:
        return self.table("trips")

    def panelists(self) -> DataFrame:
        return self.table("panelists")

    def gini(self, *, with_order: bool = False) -> DataFrame:
        return self.table("gini", with_order=with_order)

    def gini_zip(self, *, with_order: bool = False) -> DataFrame:
        return self.table("gini_zip", with_order=with_order)

    def county_income(self) -> DataFrame:
        return self.table("county_income")


def load_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    fmt: str = "parquet",
    formats: dict[str, str] | None = None,
    paths: dict[str, str] | None = None,
    year: int | None = None,
) -> Panel:
    """Return the panel stored under ``data_dir`` (nothing is read yet)."""
    return Panel(spark=spark, data_dir=data_dir, fmt=fmt, formats=dict(formats or {}), paths=dict(paths or {}), year=year)

"""Area tables: county Gini, ZIP Gini and county median income, cleaned for joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.codes import parse_money, zip_from_area
from panelkit.operators.dedup import keep_first
from panelkit.sources.readers import ORDER_COL
from panelkit.sources.schemas import BASE_YEAR

BASE_GINI = f"y{BASE_YEAR}"
GINI_COLUMNS = ["fips_code", "state", "area", BASE_GINI]


def short_code_gini(gini: DataFrame) -> DataFrame:
    """Gini rows whose area code has at most 5 characters (states and counties)."""
    return gini.where(F.length("fips_code") <= 5)


def valued_gini(gini: DataFrame, value: str = BASE_GINI) -> DataFrame:
    """Short-code Gini rows that carry a value for the year whose column is ``value``."""
    return short_code_gini(gini).where(F.col(value).isNotNull())


def clean_gini(gini: DataFrame, value: str = BASE_GINI) -> DataFrame:
    """One usable Gini row per area code.

    Filters first (short codes, value present), then the first remaining row
    per code in file order, so a missing first row yields to a later valued
    one.  Needs the reader's order column.
    """
    return keep_first(valued_gini(gini, value), "fips_code", ORDER_COL).select("fips_code", "state", "area", value)


def zip_gini(gini_zip: DataFrame) -> DataFrame:
    """ZIP-level Gini keyed by the ZIP taken from the area name (repeats kept)."""
    return gini_zip.select(zip_from_area("area_name").alias("zip"), F.col("gini").alias("gini2"))


def clean_zip_gini(gini_zip: DataFrame) -> DataFrame:
    """One ZIP-level Gini per ZIP: valued rows only, first listed row kept.

    Needs the reader's order column.  Used where a repeated ZIP must not
    multiply a household (the models), unlike the audit side branch.
    """
    valued = gini_zip.where(F.col("gini").isNotNull()).select(
        zip_from_area("area_name").alias("zip"), F.col("gini").alias("gini2"), ORDER_COL
    )
    return keep_first(valued, "zip", ORDER_COL).select("zip", "gini2")


def county_income_parsed(county_income: DataFrame) -> DataFrame:
    """County median income as a number; non-numbers such as '.' become null."""
    return county_income.select(
        "state_fips",
        "county_fips",
        parse_money("median_household_income").alias("county_median_income"),
    )

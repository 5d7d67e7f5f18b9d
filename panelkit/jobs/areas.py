"""Area results: Gini tables, their audits, ZIP extraction and parsed county income."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.codes import zip_from_area
from panelkit.jobs.sql_stages import CLEAN_GINI, COUNTY_INCOME_PARSED, with_stages
from panelkit.operators import audit
from panelkit.plans import geography as geo
from panelkit.sources.panel import load_panel


def clean_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable Gini row per area code: short codes, valued rows, first remaining row."""
    return geo.clean_gini(load_panel(spark, data_dir).gini(with_order=True))


CLEAN_GINI_SQL = with_stages(CLEAN_GINI, "SELECT * FROM clean_gini")


def duplicate_gini_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area codes that still repeat after dropping over-long codes and missing values."""
    return audit.duplicate_keys(geo.valued_gini(load_panel(spark, data_dir).gini()), "fips_code")


DUPLICATE_GINI_CODES_SQL = """
SELECT fips_code, CAST(count(*) AS BIGINT) AS n FROM gini
WHERE length(fips_code) <= 5 AND y2011 IS NOT NULL
GROUP BY fips_code HAVING count(*) > 1"""


def gini_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short-code Gini rows with and without a value for the year."""
    return audit.missing_counts(geo.short_code_gini(load_panel(spark, data_dir).gini()), "y2011")


GINI_MISSING_COUNTS_SQL = """
SELECT y2011 IS NULL AS missing, CAST(count(*) AS BIGINT) AS n FROM gini WHERE length(fips_code) <= 5 GROUP BY ALL"""


def area_code_lookup(spark: SparkSession, data_dir: str, code: str | None = None) -> DataFrame:
    """Every raw Gini row of one area code, compared as text, repeats kept.

    Without a code, the code with the most rows is shown (ties to the
    smallest code), which is where shared codes are easiest to inspect.
    """
    gini = load_panel(spark, data_dir).gini()
    if code is None:
        busiest = (
            audit.value_counts(gini, "fips_code")
            .orderBy(F.col("n").desc(), F.col("fips_code").asc_nulls_last())
            .limit(1)
        )
        return gini.join(busiest.select("fips_code"), "fips_code", "left_semi").select(*geo.GINI_COLUMNS)
    return gini.where(F.col("fips_code") == F.lit(str(code))).select(*geo.GINI_COLUMNS)


AREA_CODE_LOOKUP_SQL = """
SELECT fips_code, state, area, y2011 FROM gini
WHERE fips_code = (SELECT fips_code FROM gini GROUP BY fips_code ORDER BY count(*) DESC, fips_code ASC NULLS LAST LIMIT 1)"""


def zip_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP-level Gini keyed by the ZIP taken from the area name (repeats kept)."""
    return geo.zip_gini(load_panel(spark, data_dir).gini_zip())


ZIP_GINI_SQL = "SELECT substr(area_name, 7) AS zip, gini AS gini2 FROM gini_zip"


def zip_from_area_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ZIP-area name with the ZIP extracted from it."""
    return load_panel(spark, data_dir).gini_zip().select("area_name", zip_from_area("area_name").alias("zip"))


ZIP_FROM_AREA_NAME_SQL = "SELECT area_name, substr(area_name, 7) AS zip FROM gini_zip"


def duplicate_zip_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP codes listed more than once in the ZIP-level Gini table."""
    return audit.duplicate_keys(zip_gini(spark, data_dir), "zip")


DUPLICATE_ZIP_GINI_SQL = """
SELECT substr(area_name, 7) AS zip, CAST(count(*) AS BIGINT) AS n FROM gini_zip GROUP BY 1 HAVING count(*) > 1"""


def county_income_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """County median household income as a number, keyed by state and county code."""
    return geo.county_income_parsed(load_panel(spark, data_dir).county_income())


COUNTY_INCOME_PARSED_SQL = with_stages(COUNTY_INCOME_PARSED, "SELECT * FROM county_income_parsed")

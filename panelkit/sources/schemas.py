"""Declared schemas of the eight panel inputs.

Every input is read against a declared schema and bound by column *name*, so a
file whose columns come in another order, or carry extra columns, still lands
in the same shape.  Identifiers with leading zeros (UPCs, ZIP and FIPS codes)
are strings, never numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCTS = T.StructType(
    [
        T.StructField("upc", T.StringType()),
        T.StructField("upc_ver_uc", T.IntegerType()),
        T.StructField("upc_descr", T.StringType()),
        T.StructField("product_module_descr", T.StringType()),
        T.StructField("product_group_code", T.LongType()),
        T.StructField("product_group_descr", T.StringType()),
        T.StructField("department_descr", T.StringType()),
        T.StructField("brand_descr", T.StringType()),
    ]
)

PRODUCT_RATINGS = T.StructType(
    [
        T.StructField("product_module_descr", T.StringType()),
        T.StructField("product_group_descr", T.StringType()),
        T.StructField("department_descr", T.StringType()),
        T.StructField("rating_avg", T.DoubleType()),
        T.StructField("rating_normalized", T.DoubleType()),
    ]
)

PURCHASES = T.StructType(
    [
        T.StructField("trip_code_uc", T.LongType()),
        T.StructField("upc", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_price_paid", T.DoubleType()),
    ]
)

TRIPS = T.StructType(
    [
        T.StructField("trip_code_uc", T.LongType()),
        T.StructField("household_code", T.LongType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("total_spent", T.DoubleType()),
    ]
)

PANELISTS = T.StructType(
    [
        T.StructField("household_cd", T.LongType()),
        T.StructField("household_income", T.IntegerType()),
        T.StructField("household_size", T.IntegerType()),
        T.StructField("household_composition", T.IntegerType()),
        T.StructField("male_head_age", T.IntegerType()),
        T.StructField("female_head_age", T.IntegerType()),
        T.StructField("male_head_education", T.IntegerType()),
        T.StructField("female_head_education", T.IntegerType()),
        T.StructField("male_head_employment", T.IntegerType()),
        T.StructField("female_head_employment", T.IntegerType()),
        T.StructField("marital_status", T.IntegerType()),
        T.StructField("race", T.IntegerType()),
        T.StructField("panelist_zipcd", T.StringType()),
        T.StructField("fips_state_cd", T.IntegerType()),
        T.StructField("fips_county_cd", T.IntegerType()),
    ]
)

#: The year of tables that aren't filed by year.
BASE_YEAR = 2011


def gini_schema(value: str) -> T.StructType:
    """The area table with the column that holds one year's Gini."""
    return T.StructType(
        [
            T.StructField("fips_code", T.StringType()),
            T.StructField("state", T.StringType()),
            T.StructField("area", T.StringType()),
            T.StructField(value, T.DoubleType()),
        ]
    )


GINI = gini_schema(f"y{BASE_YEAR}")

GINI_ZIP = T.StructType(
    [
        T.StructField("area_name", T.StringType()),
        T.StructField("gini", T.DoubleType()),
    ]
)

COUNTY_INCOME = T.StructType(
    [
        T.StructField("state_fips", T.IntegerType()),
        T.StructField("county_fips", T.IntegerType()),
        T.StructField("median_household_income", T.StringType()),
    ]
)

PANEL_SCHEMAS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "product_ratings": PRODUCT_RATINGS,
    "purchases": PURCHASES,
    "trips": TRIPS,
    "panelists": PANELISTS,
    "gini": GINI,
    "gini_zip": GINI_ZIP,
    "county_income": COUNTY_INCOME,
}

#: Tables with a file for each panel year; the others serve all years.
YEARLY_TABLES = ("purchases", "trips")

PANEL_TABLES: tuple[str, ...] = tuple(PANEL_SCHEMAS)

"""Product catalogue stages: one row per UPC, with its module rating attached.

Order of steps matters and is fixed here:

1. keep the first listed row of every UPC (whatever its version), then
2. left-join the ratings on the product module (text compared exactly,
   missing matching missing; a module listed k times gives k rows), then
3. split into rated and unrated products.

Because deduplication comes before the rating filter, a UPC whose first row
is unrated is dropped even if a later version would have matched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.dedup import keep_first
from panelkit.operators.joins import lookup_join
from panelkit.operators.summaries import group_mean
from panelkit.sources.readers import ORDER_COL

PRODUCTS_WITH_RATINGS_COLUMNS = [
    "upc",
    "upc_ver_uc",
    "upc_descr",
    "product_module_descr",
    "product_group_descr_x",
    "product_group_descr_y",
    "department_descr_x",
    "department_descr_y",
    "brand_descr",
    "rating_avg",
    "rating_normalized",
]

RATED_CATALOGUE_COLUMNS = [
    "upc",
    "upc_ver_uc",
    "upc_descr",
    "product_module_descr",
    "product_group_descr",
    "department_descr",
    "brand_descr",
    "rating_avg",
    "rating_normalized",
]

UNRATED_COLUMNS = [
    "upc",
    "upc_ver_uc",
    "upc_descr",
    "product_module_descr",
    "department_descr",
    "brand_descr",
]


def first_listed_products(products: DataFrame) -> DataFrame:
    """The first row of every UPC in file order (needs the reader's order column)."""
    return keep_first(products, "upc", ORDER_COL).drop(ORDER_COL)


def products_with_ratings(products: DataFrame, ratings: DataFrame) -> DataFrame:
    """Deduplicated products with their rating rows; both sides' names kept.

    Group and department names that appear on both sides are suffixed
    ``_x`` (product) and ``_y`` (rating) for the agreement audits.
    """
    deduped = first_listed_products(products)
    joined = lookup_join(deduped, ratings, "product_module_descr")
    return joined.select(*PRODUCTS_WITH_RATINGS_COLUMNS)


def _product_side_names(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {"product_group_descr_x": "product_group_descr", "department_descr_x": "department_descr"}
    )


def rated_catalogue(joined: DataFrame) -> DataFrame:
    """Rated products, product-side group and department names, rating kept."""
    return _product_side_names(joined.where(F.col("rating_avg").isNotNull())).select(
        *RATED_CATALOGUE_COLUMNS
    )


def unrated_products(joined: DataFrame) -> DataFrame:
    """Deduplicated products that found no rating (absent module, null rating, null module)."""
    return _product_side_names(joined.where(F.col("rating_avg").isNull())).select(*UNRATED_COLUMNS)


def category_ratings(ratings: DataFrame) -> DataFrame:
    """Mean rating per product group in the ratings table (nulls skipped)."""
    return group_mean(ratings, "product_group_descr", "rating_avg")

"""Catalogue and ratings results: the rated catalogue, its audits and rating lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.jobs.sql_stages import PRODUCTS_WITH_RATINGS, RATED_CATALOGUE, with_stages
from panelkit.operators import audit
from panelkit.operators.summaries import sort_nulls_last, top_k
from panelkit.plans import catalogue as cat
from panelkit.plans.pipeline import PanelRun
from panelkit.sources.panel import load_panel

TOP_CATEGORIES = 11
TOP_MODULES = 10


def rated_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One first-listed row per UPC with its module rating; unrated products removed. Saved."""
    return PanelRun(spark, data_dir).rated_catalogue


RATED_CATALOGUE_SQL = with_stages(RATED_CATALOGUE, "SELECT * FROM rated_catalogue")


def unrated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated products without a rating, saved as a text report with a header."""
    return PanelRun(spark, data_dir).unrated_products


UNRATED_PRODUCTS_SQL = with_stages(
    PRODUCTS_WITH_RATINGS,
    """SELECT upc, upc_ver_uc, upc_descr, product_module_descr, department_descr_x AS department_descr, brand_descr
       FROM products_with_ratings WHERE rating_avg IS NULL""",
)


def products_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deduplicated product with its rating row, both sides' names kept for audit."""
    panel = load_panel(spark, data_dir)
    return cat.products_with_ratings(panel.products(with_order=True), panel.product_ratings())


PRODUCTS_WITH_RATINGS_SQL = with_stages(PRODUCTS_WITH_RATINGS, "SELECT * FROM products_with_ratings")


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per product group, ordered by group name (null last), saved as a report."""
    saved = PanelRun(spark, data_dir).category_ratings
    return sort_nulls_last(saved, ["product_group_descr"])


_GROUP_MEANS = """
group_means AS (
  SELECT product_group_descr, avg(rating_avg) AS rating_avg FROM product_ratings GROUP BY product_group_descr
)"""

CATEGORY_RATINGS_SQL = with_stages(
    _GROUP_MEANS, "SELECT * FROM group_means ORDER BY product_group_descr NULLS LAST"
)


def top_categories(spark: SparkSession, data_dir: str, k: int = TOP_CATEGORIES) -> DataFrame:
    """The ``k`` product groups with the highest mean rating (ties by name)."""
    means = cat.category_ratings(load_panel(spark, data_dir).product_ratings())
    return top_k(means, "rating_avg", k, descending=True, tie_breakers=["product_group_descr"])


TOP_CATEGORIES_SQL = with_stages(
    _GROUP_MEANS,
    f"""SELECT * FROM group_means
        ORDER BY rating_avg DESC NULLS LAST, product_group_descr ASC NULLS LAST LIMIT {TOP_CATEGORIES}""",
)


def bottom_categories(spark: SparkSession, data_dir: str, k: int = TOP_CATEGORIES) -> DataFrame:
    """The ``k`` product groups with the lowest mean rating (ties by name)."""
    means = cat.category_ratings(load_panel(spark, data_dir).product_ratings())
    return top_k(means, "rating_avg", k, descending=False, tie_breakers=["product_group_descr"])


BOTTOM_CATEGORIES_SQL = with_stages(
    _GROUP_MEANS,
    f"""SELECT * FROM group_means
        ORDER BY rating_avg ASC NULLS LAST, product_group_descr ASC NULLS LAST LIMIT {TOP_CATEGORIES}""",
)


def top_rated_modules(spark: SparkSession, data_dir: str, k: int = TOP_MODULES) -> DataFrame:
    """The ``k`` highest-rated rows of the ratings table (ties by module name)."""
    ratings = load_panel(spark, data_dir).product_ratings()
    return top_k(ratings, "rating_avg", k, descending=True, tie_breakers=["product_module_descr"])


def group_descr_mismatch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated products whose group name differs from their rating row's; one row."""
    return audit.mismatch_count(products_with_ratings(spark, data_dir), "product_group_descr_x", "product_group_descr_y")


GROUP_DESCR_MISMATCH_COUNT_SQL = with_stages(
    PRODUCTS_WITH_RATINGS,
    """SELECT CAST(count(*) FILTER (WHERE product_group_descr_x <> product_group_descr_y) AS BIGINT) AS n
       FROM products_with_ratings""",
)


def department_mismatch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated products whose department differs from their rating row's; one row."""
    return audit.mismatch_count(products_with_ratings(spark, data_dir), "department_descr_x", "department_descr_y")


DEPARTMENT_MISMATCH_COUNT_SQL = with_stages(
    PRODUCTS_WITH_RATINGS,
    """SELECT CAST(count(*) FILTER (WHERE department_descr_x <> department_descr_y) AS BIGINT) AS n
       FROM products_with_ratings""",
)


def department_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two department names of every product whose names disagree (repeats kept)."""
    return audit.mismatch_rows(products_with_ratings(spark, data_dir), "department_descr_x", "department_descr_y")


DEPARTMENT_MISMATCH_ROWS_SQL = with_stages(
    PRODUCTS_WITH_RATINGS,
    """SELECT department_descr_x, department_descr_y FROM products_with_ratings
       WHERE department_descr_x <> department_descr_y""",
)


def product_rating_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated products with and without a rating."""
    return audit.missing_counts(products_with_ratings(spark, data_dir), "rating_avg")


PRODUCT_RATING_MISSING_COUNTS_SQL = with_stages(
    PRODUCTS_WITH_RATINGS,
    """SELECT rating_avg IS NULL AS missing, CAST(count(*) AS BIGINT) AS n
       FROM products_with_ratings GROUP BY ALL""",
)


def duplicate_upcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """UPCs listed on more than one catalogue row, with their row counts."""
    return audit.duplicate_keys(load_panel(spark, data_dir).products(), "upc")


DUPLICATE_UPCS_SQL = "SELECT upc, CAST(count(*) AS BIGINT) AS n FROM products GROUP BY upc HAVING count(*) > 1"


def upc_spot_check(spark: SparkSession, data_dir: str, upcs: Sequence[str] | None = None) -> DataFrame:
    """Every catalogue row (all versions) of the given UPCs, ordered by UPC.

    Without a list, the UPCs that repeat in the catalogue are inspected; that
    list is applied with a semi join, so it never passes through the driver.
    """
    products = load_panel(spark, data_dir).products()
    if upcs is None:
        listed = products.join(audit.duplicate_keys(products, "upc").select("upc"), "upc", "left_semi")
    else:
        listed = products.where(F.col("upc").isin(sorted(set(upcs))))
    return sort_nulls_last(listed, ["upc"])


UPC_SPOT_CHECK_SQL = """
SELECT * FROM products
WHERE upc IN (SELECT upc FROM products GROUP BY upc HAVING count(*) > 1)
ORDER BY upc"""


def product_group_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows per product group code, before deduplication."""
    return audit.value_counts(load_panel(spark, data_dir).products(), "product_group_code")


PRODUCT_GROUP_CODE_COUNTS_SQL = """
SELECT product_group_code, CAST(count(*) AS BIGINT) AS n FROM products GROUP BY product_group_code"""

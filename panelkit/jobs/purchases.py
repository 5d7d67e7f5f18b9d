"""Purchase-line and trip results: joined lines, their audits, sorts and trip statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.jobs.sql_stages import RATED_CATALOGUE, RATED_LINES, with_stages
from panelkit.operators import audit
from panelkit.operators.summaries import group_size_stats, sort_nulls_last, sort_then_look_up, strict_stats
from panelkit.plans import lines as ln
from panelkit.plans.pipeline import PanelRun
from panelkit.sources.panel import load_panel


def purchases_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase line with its rated-catalogue product (nulls when unrated or unknown)."""
    run = PanelRun(spark, data_dir)
    return ln.purchases_with_products(run.panel.purchases(), run.rated_catalogue)


PURCHASES_WITH_PRODUCTS_SQL = with_stages(
    RATED_CATALOGUE,
    """SELECT pu.trip_code_uc, pu.upc, pu.quantity, pu.total_price_paid, c.product_module_descr,
              c.product_group_descr, c.brand_descr, c.rating_avg, c.rating_normalized
       FROM purchases pu LEFT JOIN rated_catalogue c ON pu.upc IS NOT DISTINCT FROM c.upc""",
)


def purchase_rating_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines that find a rated product, and lines that do not."""
    return audit.missing_counts(purchases_with_products(spark, data_dir), "rating_avg")


PURCHASE_RATING_MISSING_COUNTS_SQL = with_stages(
    RATED_CATALOGUE,
    """SELECT c.rating_avg IS NULL AS missing, CAST(count(*) AS BIGINT) AS n
       FROM purchases pu LEFT JOIN rated_catalogue c ON pu.upc IS NOT DISTINCT FROM c.upc
       GROUP BY ALL""",
)


def purchases_with_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw purchase line with its trip's household, date and trip total."""
    panel = load_panel(spark, data_dir)
    return ln.purchases_with_trips(panel.purchases(), panel.trips())


PURCHASES_WITH_TRIPS_SQL = """
SELECT pu.trip_code_uc, pu.upc, pu.quantity, pu.total_price_paid, t.household_code, t.purchase_date, t.total_spent
FROM purchases pu LEFT JOIN trips t ON pu.trip_code_uc IS NOT DISTINCT FROM t.trip_code_uc"""


def rated_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated purchase lines with their trip's household, date and total."""
    return PanelRun(spark, data_dir).rated_lines


RATED_PURCHASE_LINES_SQL = with_stages(RATED_LINES, "SELECT * FROM rated_lines")


def rated_lines_by_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated purchase lines ordered by household, then trip (nulls last).

    The lines are saved first: a sort reads its input twice, to find the range
    bounds and to sort, and would otherwise run the joins twice.  Until they are
    in place they carry numbers for their brand and for their module's names and ratings.
    """
    run = PanelRun(spark, data_dir)
    products = run.rated_catalogue.select("upc", *ln.PRODUCT_COLUMNS)
    products, brands = ln.number_values(products, ["brand_descr"], "brand_id", run.workspace)
    module = [c for c in ln.PRODUCT_COLUMNS if c != "brand_descr"]
    products, modules = ln.number_values(products, module, "module_id", run.workspace)
    lines = ln.purchases_with_products(run.panel.purchases(), products, product_columns=["brand_id", "module_id"])
    lines = ln.attach_trips(lines.where("module_id IS NOT NULL"), run.panel.trips())
    lines = run.workspace.save(lines, "rated_lines")
    ordered = sort_then_look_up(lines, ["household_code", "trip_code_uc"], {"brand_id": brands, "module_id": modules})
    return ordered.select(*ln.RATED_LINE_COLUMNS)


RATED_LINES_BY_HOUSEHOLD_SQL = with_stages(
    RATED_LINES, "SELECT * FROM rated_lines ORDER BY household_code NULLS LAST, trip_code_uc NULLS LAST"
)


def purchases_by_trip_upc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase file ordered by trip, then UPC (nulls last)."""
    return sort_nulls_last(load_panel(spark, data_dir).purchases(), ["trip_code_uc", "upc"])


PURCHASES_BY_TRIP_UPC_SQL = "SELECT * FROM purchases ORDER BY trip_code_uc NULLS LAST, upc NULLS LAST"


def duplicate_trip_upc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(trip, UPC) pairs found on more than one purchase line."""
    return audit.duplicate_keys(load_panel(spark, data_dir).purchases(), ["trip_code_uc", "upc"])


DUPLICATE_TRIP_UPC_LINES_SQL = """
SELECT trip_code_uc, upc, CAST(count(*) AS BIGINT) AS n FROM purchases GROUP BY trip_code_uc, upc HAVING count(*) > 1"""


def duplicate_trip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip codes listed on more than one trip row."""
    return audit.duplicate_keys(load_panel(spark, data_dir).trips(), "trip_code_uc")


DUPLICATE_TRIP_CODES_SQL = """
SELECT trip_code_uc, CAST(count(*) AS BIGINT) AS n FROM trips GROUP BY trip_code_uc HAVING count(*) > 1"""


def trips_per_household_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min and max number of trip rows per household that has any."""
    return group_size_stats(load_panel(spark, data_dir).trips(), "household_code", prefix="trips")


TRIPS_PER_HOUSEHOLD_STATS_SQL = """
SELECT avg(n) AS avg_trips, CAST(min(n) AS BIGINT) AS min_trips, CAST(max(n) AS BIGINT) AS max_trips
FROM (SELECT household_code, count(*) AS n FROM trips GROUP BY household_code)"""


def trip_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict mean, min and max of the trip totals over the whole trip file."""
    return strict_stats(load_panel(spark, data_dir).trips(), "total_spent", prefix="spent")


TRIP_SPEND_STATS_SQL = """
SELECT CASE WHEN count(total_spent) = count(*) THEN avg(total_spent) END AS avg_spent,
       CASE WHEN count(total_spent) = count(*) THEN min(total_spent) END AS min_spent,
       CASE WHEN count(total_spent) = count(*) THEN max(total_spent) END AS max_spent
FROM trips"""

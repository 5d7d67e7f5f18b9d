"""Purchase-line stages: attach products and trips to the fact table.

The purchase lines are by far the largest input and are skewed: one UPC can
hold a tenth of all lines.  The product join therefore goes through
:func:`skew_safe_left_join` (broadcast when the rated catalogue measures
small, otherwise a shuffle join that splits the large UPCs).  Where a line needs
only the number of its product class, :func:`frequent_first_join` looks it up and
shuffles the lines of rare UPCs alone.  Trips have no
hot key, so the trip join is a size-checked broadcast or a plain sort-merge
join on the trip code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.joins import frequent_first_join, lookup_join, skew_safe_left_join
from panelkit.sources.workspace import Workspace

PURCHASE_COLUMNS = ["trip_code_uc", "upc", "quantity", "total_price_paid"]
PRODUCT_COLUMNS = [
    "product_module_descr",
    "product_group_descr",
    "brand_descr",
    "rating_avg",
    "rating_normalized",
]
TRIP_COLUMNS = ["household_code", "purchase_date", "total_spent"]
# What the household results need to know of a product.
CLASS_COLUMNS = ["product_group_descr", "department_descr", "rating_avg"]
RATED_LINE_COLUMNS = PURCHASE_COLUMNS + PRODUCT_COLUMNS + TRIP_COLUMNS


def purchases_with_products(
    purchases: DataFrame,
    catalogue: DataFrame,
    *,
    max_broadcast_bytes: int | None = None,
    product_columns: Sequence[str] = PRODUCT_COLUMNS,
) -> DataFrame:
    """Every purchase line with its catalogue product (null columns when unknown)."""
    right = catalogue.select("upc", *product_columns)
    joined = skew_safe_left_join(
        purchases.select(*PURCHASE_COLUMNS), right, "upc", max_broadcast_bytes=max_broadcast_bytes
    )
    return joined.select(*PURCHASE_COLUMNS, *product_columns)


def attach_trips(lines: DataFrame, trips: DataFrame, *, max_broadcast_bytes: int | None = None) -> DataFrame:
    """Add the trip's household, date and total; a trip listed twice doubles its lines."""
    right = trips.select("trip_code_uc", *TRIP_COLUMNS)
    return lookup_join(lines, right, "trip_code_uc", max_broadcast_bytes=max_broadcast_bytes)


def rated_purchase_lines(
    purchases: DataFrame,
    catalogue: DataFrame,
    trips: DataFrame,
    *,
    max_broadcast_bytes: int | None = None,
    product_columns: Sequence[str] = PRODUCT_COLUMNS,
) -> DataFrame:
    """Purchase lines with a rated product, plus their trip's household.

    Unrated and unknown UPCs are dropped; lines whose trip is unknown stay,
    with a null household.  ``product_columns`` (which must include
    ``rating_avg``) chooses the catalogue columns carried on each line.
    """
    with_products = purchases_with_products(
        purchases, catalogue, max_broadcast_bytes=max_broadcast_bytes, product_columns=product_columns
    )
    rated = with_products.where(F.col("rating_avg").isNotNull())
    return attach_trips(rated, trips, max_broadcast_bytes=max_broadcast_bytes).select(
        *PURCHASE_COLUMNS, *product_columns, *TRIP_COLUMNS
    )


def purchases_with_trips(
    purchases: DataFrame, trips: DataFrame, *, max_broadcast_bytes: int | None = None
) -> DataFrame:
    """Every raw purchase line with its trip's household, date and total."""
    return attach_trips(purchases.select(*PURCHASE_COLUMNS), trips, max_broadcast_bytes=max_broadcast_bytes).select(
        *PURCHASE_COLUMNS, *TRIP_COLUMNS
    )


def number_values(table: DataFrame, columns: Sequence[str], number: str, workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """``table`` with a ``number`` in place of ``columns``, and the saved list of what each number stands for.

    Products share few names and ratings.  Lines that carry their number instead
    of the texts take far less room in a shuffle.
    """
    values = table.select(*columns).distinct().withColumn(number, F.monotonically_increasing_id())
    values = workspace.save(values, f"{number}-values")
    rest = [c for c in table.columns if c not in columns]
    return lookup_join(table, values, list(columns)).select(*rest, number), values


def classed_lines(
    purchases: DataFrame, upc_classes: DataFrame, trips: DataFrame, *, max_broadcast_bytes: int | None = None, part_rows: int = 1_000_000
) -> DataFrame:
    """The rated purchase lines with no more than household_code, class_id and total_price_paid.

    ``upc_classes`` has the upc and class_id of the rated catalogue.  The rows are
    those of :func:`rated_purchase_lines`.
    """
    lines = purchases.select("trip_code_uc", "upc", "total_price_paid")
    lines = frequent_first_join(lines, upc_classes, "upc", max_broadcast_bytes=max_broadcast_bytes, part_rows=part_rows).drop("upc")
    households = trips.select("trip_code_uc", "household_code")
    joined = lookup_join(lines, households, "trip_code_uc", max_broadcast_bytes=max_broadcast_bytes)
    return joined.select("household_code", "class_id", "total_price_paid")

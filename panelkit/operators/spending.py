"""Household spending by category and the conspicuous-consumption index.

The index of a household is

    sum over its categories g of  (spend_g / total spend) * rating_g

where ``spend_g`` is what the household paid for rated products of category
``g`` and ``rating_g`` is the plain mean rating of those purchase lines.

Plan shape (rated lines -> index):

1. ``category_spend`` groups the lines by (household, category).  Spark
   aggregates partially inside every input partition before the shuffle, so
   a household or category holding a large share of the lines costs one row
   per partition in the exchange, not its line count.
2. ``with_household_total`` puts the household total on each category row
   with a window over the household.  Its input is already one row per
   (household, category), so even the largest household is bounded by the
   number of categories.
3. ``conspicuous_index`` sums the weighted ratings per household; it reuses
   the household partitioning of step 2 without another shuffle.

Totals and sums are strict: one missing price makes the household's total
and index missing, and a zero total gives a missing share, never NaN or
infinity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.strict import strict_sum


def category_spend(
    lines: DataFrame,
    *,
    household: str = "household_code",
    category: str = "product_group_descr",
    price: str = "total_price_paid",
    rating: str = "rating_avg",
    with_line_count: bool = False,
) -> DataFrame:
    """Spend (strict sum) and plain mean rating per (household, category).

    Null households and null categories are groups of their own.
    """
    aggs = [
        strict_sum(price).alias("category_spend"),
        F.avg(rating).alias("rating_avg"),
    ]
    if with_line_count:
        aggs.append(F.count(F.lit(1)).alias("n_lines"))
    return lines.groupBy(household, category).agg(*aggs)


def line_sums(lines: DataFrame, *keys: str, price: str = "total_price_paid") -> DataFrame:
    """What the strict spend and the mean rating of any coarser groups need, per ``keys``: sums that can be added up."""
    return lines.groupBy(*keys).agg(
        F.sum(price).alias("spend_sum"), F.count(price).alias("spend_known"), F.count(F.lit(1)).alias("n_lines")
    )


def summed_spend(sums: DataFrame, *keys: str) -> DataFrame:
    """Spend (strict sum) and plain mean line rating per ``keys``, from rows of :func:`line_sums` and their ``rating_avg``."""
    spend = F.when(F.sum("spend_known") == F.sum("n_lines"), F.coalesce(F.sum("spend_sum"), F.lit(0.0)))
    rating = F.sum(F.col("rating_avg") * F.col("n_lines")) / F.sum("n_lines")
    return sums.groupBy(*keys).agg(spend.alias("category_spend"), rating.alias("rating_avg"))


def with_household_total(
    spend: DataFrame,
    *,
    household: str = "household_code",
    value: str = "category_spend",
    name: str = "total_annual_spend",
) -> DataFrame:
    """Add the household's strict total of ``value`` to each of its rows.

    The window has no ordering, so every row sees the whole household (not a
    running sum).
    """
    w = Window.partitionBy(household)
    return spend.withColumn(name, strict_sum(value, w))


def with_share(
    df: DataFrame,
    *,
    value: str = "category_spend",
    total: str = "total_annual_spend",
    name: str = "share",
) -> DataFrame:
    """Category share of the household total; null for a zero or missing total."""
    return df.withColumn(name, F.try_divide(F.col(value), F.col(total)))


def conspicuous_index(
    expenses: DataFrame,
    *,
    household: str = "household_code",
    value: str = "category_spend",
    total: str = "total_annual_spend",
    rating: str = "rating_avg",
    name: str = "conspicuous_consumption",
) -> DataFrame:
    """Spend-share-weighted rating per household (strict over its categories)."""
    term = F.try_divide(F.col(value), F.col(total)) * F.col(rating)
    return expenses.groupBy(household).agg(strict_sum(term).alias(name))


def household_line_total(
    lines: DataFrame,
    *,
    household: str = "household_code",
    price: str = "total_price_paid",
    name: str = "line_total",
) -> DataFrame:
    """Strict total of the line prices per household, straight from the lines."""
    return lines.groupBy(household).agg(strict_sum(price).alias(name))

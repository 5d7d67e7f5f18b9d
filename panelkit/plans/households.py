"""Household stages: spending, the index, demographics, geography, income and controls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import codes
from panelkit.functions.strict import strict_sum
from panelkit.operators.joins import left_join, lookup_join, split_keys
from panelkit.operators.scaling import standardize
from panelkit.operators.spending import (
    category_spend,
    conspicuous_index,
    line_sums,
    summed_spend,
    with_household_total,
    with_share,
)
from panelkit.plans.geography import BASE_GINI

# Trips of a household from which on its lines are dealt over several tasks.
MOST_TRIPS = 10_000

EXPENSES_COLUMNS = [
    "household_code",
    "product_group_descr",
    "category_spend",
    "rating_avg",
    "total_annual_spend",
]

DEMOGRAPHIC_COLUMNS = [
    "household_income",
    "household_size",
    "household_composition",
    "male_head_age",
    "female_head_age",
    "male_head_education",
    "female_head_education",
    "male_head_employment",
    "female_head_employment",
    "marital_status",
    "race",
    "panelist_zipcd",
    "fips_state_cd",
    "fips_county_cd",
]

GEOGRAPHY_COLUMNS = [
    "household_code",
    "conspicuous_consumption",
    "household_income",
    "household_size",
    "household_composition",
    "male_head_age",
    "female_head_age",
    "male_head_education",
    "female_head_education",
    "male_head_employment",
    "female_head_employment",
    "race",
    "marital_status",
    "fips_state_cd",
    "fips_county_cd",
    "fips_code",
    "panelist_zipcd",
    "gini",
    "state",
    "area",
]

INCOME_POSITION_COLUMNS = [c for c in GEOGRAPHY_COLUMNS if c != "panelist_zipcd"] + [
    "county_median_income",
    "household_income_estimate",
    "household_income_rank",
]

CONTROL_COLUMNS = ["household_age", "household_college", "household_employed", "county_median_income_std"]

MODEL_TABLE_COLUMNS = INCOME_POSITION_COLUMNS + CONTROL_COLUMNS


def household_category_spend(lines: DataFrame) -> DataFrame:
    """Spend, mean rating and line count per (household, product group)."""
    return category_spend(lines, with_line_count=True).select(
        "household_code", "product_group_descr", "category_spend", "rating_avg", "n_lines"
    )


def household_category_expenses(lines: DataFrame) -> DataFrame:
    """Spend and mean rating per (household, group) with the household total."""
    return with_household_total(category_spend(lines)).select(*EXPENSES_COLUMNS)


def _by_household(class_spend: DataFrame, classes: DataFrame) -> DataFrame:
    """The sums with their class's names and rating, each household in one task.

    A household has a row for each class at most, so none is large, and what
    follows can group by household and anything else without another shuffle.
    """
    return lookup_join(class_spend.repartition("household_code"), classes, "class_id")


def category_expenses_of_classes(class_spend: DataFrame, classes: DataFrame) -> DataFrame:
    """:func:`household_category_expenses` from the lines' sums per household and product class."""
    spend = summed_spend(_by_household(class_spend, classes), "household_code", "product_group_descr")
    return with_household_total(spend).select(*EXPENSES_COLUMNS)


def category_spend_of_lines(lines: DataFrame, classes: DataFrame, trips: DataFrame) -> DataFrame:
    """Spend and mean rating per household and product group, from one shuffle of the classed lines.

    Each household's lines go to one task, except those of unknown trips and of
    households with more than ``MOST_TRIPS`` trips: their ``part`` tells the
    product groups apart, so that each group has a task of its own.  The
    total_annual_spend is that of the part; :func:`with_whole_totals` adds the
    parts up.
    """
    groups = classes.select("class_id", F.xxhash64("product_group_descr").alias("part"))
    large = split_keys(trips, "household_code", part_rows=MOST_TRIPS).select(F.col("key").alias("household_code"), F.lit(True).alias("large"))
    lines = left_join(lookup_join(lines, groups, "class_id"), large, "household_code", broadcast_right=True)
    part = F.when(F.col("large") | F.col("household_code").isNull(), F.col("part"))
    lines = lines.select("household_code", "class_id", "total_price_paid", part.alias("part"))
    keys = ["household_code", "part"]
    sums = line_sums(lines.repartition(*keys), *keys, "class_id")
    spend = summed_spend(lookup_join(sums, classes, "class_id"), *keys, "product_group_descr")
    return spend.withColumn("total_annual_spend", strict_sum("category_spend", Window.partitionBy(*keys)))


def with_whole_totals(spend: DataFrame) -> DataFrame:
    """:func:`household_category_expenses` from the saved rows of :func:`category_spend_of_lines`."""
    whole = spend.where("part IS NOT NULL").groupBy("household_code").agg(strict_sum("category_spend").alias("whole"))
    total = F.when(F.col("part").isNull(), F.col("total_annual_spend")).otherwise(F.col("whole"))
    joined = left_join(spend, whole, "household_code", broadcast_right=True)
    return joined.withColumn("total_annual_spend", total).select(*EXPENSES_COLUMNS)


def household_category_shares(expenses: DataFrame) -> DataFrame:
    """Expenses rows with each group's share of the household total."""
    return with_share(expenses).select(
        "household_code", "product_group_descr", "category_spend", "total_annual_spend", "share"
    )


def household_index(expenses: DataFrame) -> DataFrame:
    """The conspicuous-consumption index per household."""
    return conspicuous_index(expenses)


DEPARTMENT_INDEX_COLUMNS = [
    "household_code",
    "department_descr",
    "department_spend",
    "n_groups",
    "conspicuous_consumption",
]


def department_index(lines: DataFrame) -> DataFrame:
    """The index computed within each department of each household.

    Per (household, department): the product groups' spend shares of the
    household's spend in that department weight the groups' mean line
    ratings.  Spend, totals and sums are strict as in the household index.
    Plan shape as for the household index: one partially aggregated shuffle
    on (household, department, group), then the department total as a window
    and the weighted sum as a grouping that both reuse the (household,
    department) partitioning, so a large household is split by department
    and bounded by its number of groups.
    """
    keys = ["household_code", "department_descr"]
    spend = lines.groupBy(*keys, "product_group_descr").agg(
        strict_sum("total_price_paid").alias("category_spend"),
        F.avg("rating_avg").alias("rating_avg"),
    )
    return _weigh_departments(spend)


def department_index_of_classes(class_spend: DataFrame, classes: DataFrame) -> DataFrame:
    """:func:`department_index` from the lines' sums per household and product class."""
    keys = ["household_code", "department_descr", "product_group_descr"]
    return _weigh_departments(summed_spend(_by_household(class_spend, classes), *keys))


def _weigh_departments(spend: DataFrame) -> DataFrame:
    keys = ["household_code", "department_descr"]
    with_total = spend.withColumn("department_spend", strict_sum("category_spend", Window.partitionBy(*keys)))
    term = F.try_divide(F.col("category_spend"), F.col("department_spend")) * F.col("rating_avg")
    return with_total.groupBy(*keys).agg(
        F.max("department_spend").alias("department_spend"),
        F.count(F.lit(1)).alias("n_groups"),
        strict_sum(term).alias("conspicuous_consumption"),
    ).select(*DEPARTMENT_INDEX_COLUMNS)


def index_with_demographics(index: DataFrame, panelists: DataFrame) -> DataFrame:
    """Index rows with the household's demographic row (null when unknown)."""
    joined = lookup_join(index, panelists, [("household_code", "household_cd")])
    return joined.select("household_code", "conspicuous_consumption", *DEMOGRAPHIC_COLUMNS)


def household_geography(index: DataFrame, panelists: DataFrame, clean_gini: DataFrame, value: str = BASE_GINI) -> DataFrame:
    """Index with demographics, the derived county code and the county Gini, taken from column ``value``."""
    demo = index_with_demographics(index, panelists).withColumn(
        "fips_code", codes.fips_code("fips_state_cd", "fips_county_cd")
    )
    gini = clean_gini.select("fips_code", F.col(value).alias("gini"), "state", "area")
    return lookup_join(demo, gini, "fips_code").select(*GEOGRAPHY_COLUMNS)


def household_income_position(geography: DataFrame, county_income: DataFrame) -> DataFrame:
    """Add county median income, the household's dollar estimate and its income rank."""
    joined = lookup_join(
        geography.drop("panelist_zipcd"),
        county_income,
        [("fips_state_cd", "state_fips"), ("fips_county_cd", "county_fips")],
    )
    return (
        joined.withColumn("household_income_estimate", codes.income_estimate("household_income"))
        .withColumn(
            "household_income_rank",
            codes.income_rank("household_income_estimate", "county_median_income"),
        )
        .select(*INCOME_POSITION_COLUMNS)
    )


def with_household_controls(income_position: DataFrame) -> DataFrame:
    """Add the household age, college and employment controls."""
    return income_position.withColumns(
        {
            "household_age": codes.household_age("male_head_age", "female_head_age"),
            "household_college": codes.household_college("male_head_education", "female_head_education"),
            "household_employed": codes.household_employed("male_head_employment", "female_head_employment"),
        }
    )


def model_table(income_position: DataFrame) -> DataFrame:
    """The table both models read: income position, controls and standardised county income.

    County income is standardised over households (a county counts once per
    household), before rows with missing model inputs are dropped.
    """
    with_controls = with_household_controls(income_position)
    return standardize(with_controls, "county_median_income", "county_median_income_std").select(
        *MODEL_TABLE_COLUMNS
    )

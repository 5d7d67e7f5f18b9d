"""Household results: spending, the index, enrichment stages and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import codes
from panelkit.functions.strict import strict_max, strict_sum
from panelkit.jobs.sql_stages import (
    EXPENSES,
    GEOGRAPHY,
    INCOME_POSITION,
    INDEX,
    MODEL_TABLE,
    RATED_CATALOGUE,
    RATED_LINES,
    with_stages,
)
from panelkit.operators import audit
from panelkit.operators.joins import lookup_join
from panelkit.operators.quantiles import exact_quantiles
from panelkit.operators.scaling import standardize
from panelkit.plans import geography as geo
from panelkit.plans import households as hh
from panelkit.plans.pipeline import PanelRun

# Relative tolerance for a saved total to agree with a recomputed one.
TOTAL_TOLERANCE = 1e-9


def household_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, mean line rating and line count per (household, product group)."""
    return hh.household_category_spend(PanelRun(spark, data_dir).rated_lines)


HOUSEHOLD_CATEGORY_SPEND_SQL = with_stages(
    EXPENSES, "SELECT household_code, product_group_descr, category_spend, rating_avg, n_lines FROM category"
)


def household_category_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and mean rating per (household, group) with the household total. Saved."""
    return PanelRun(spark, data_dir).category_expenses


HOUSEHOLD_CATEGORY_EXPENSES_SQL = with_stages(EXPENSES, "SELECT * FROM expenses")


def household_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's share of the household's rated spend (the index weights)."""
    return hh.household_category_shares(PanelRun(spark, data_dir).category_expenses)


HOUSEHOLD_CATEGORY_SHARES_SQL = with_stages(
    EXPENSES,
    """SELECT household_code, product_group_descr, category_spend, total_annual_spend,
              CASE WHEN total_annual_spend <> 0 THEN category_spend / total_annual_spend END AS share
       FROM expenses""",
)


def conspicuous_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The household conspicuous-consumption index (the flagship result). Saved."""
    return PanelRun(spark, data_dir).index


CONSPICUOUS_INDEX_SQL = with_stages(INDEX, "SELECT * FROM idx")


def household_total_check(spark: SparkSession, data_dir: str, household: int | None = None) -> DataFrame:
    """One household's strict total of rated spend, straight from its lines (0 if none).

    Without a household, the smallest household code among the rated lines
    is checked.  Either way the lines are joined once.
    """
    lines = PanelRun(spark, data_dir).rated_lines
    if household is not None:
        lines = lines.where(F.col("household_code") == F.lit(household))
    totals = lines.groupBy("household_code").agg(strict_sum("total_price_paid").alias("total"))
    first = totals.where("household_code IS NOT NULL").agg(F.min_by(F.struct("household_code", "total"), "household_code").alias("first"))
    code, total = F.col("first.household_code"), F.when(F.col("first").isNull(), 0.0).otherwise(F.col("first.total"))
    return first.select(F.coalesce(code, F.lit(household)).cast("bigint").alias("household_code"), total.cast("double").alias("total"))


HOUSEHOLD_TOTAL_CHECK_SQL = with_stages(
    RATED_LINES,
    """SELECT (SELECT min(household_code) FROM rated_lines) AS household_code,
              CASE WHEN count(total_price_paid) = count(*) THEN coalesce(sum(total_price_paid), 0) END AS total
       FROM rated_lines WHERE household_code = (SELECT min(household_code) FROM rated_lines)""",
)


def household_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved annual total against a direct strict sum of each household's lines.

    The saved totals and the lines are tagged and unioned, then grouped once
    by household (partial aggregation before a single shuffle), instead of
    aggregating both sides and joining them.
    """
    run = PanelRun(spark, data_dir)
    run.classed_lines = run.workspace.save(run.classed_lines, "classed_lines")  # read by both sides
    saved = run.category_expenses.select(
        "household_code",
        F.col("total_annual_spend").alias("_saved"),
        F.lit(None).cast("double").alias("_price"),
        F.lit(True).alias("_is_saved"),
    )
    lines = run.classed_lines.select(
        "household_code",
        F.lit(None).cast("double").alias("_saved"),
        F.col("total_price_paid").alias("_price"),
        F.lit(False).alias("_is_saved"),
    )
    line_count = F.count_if(~F.col("_is_saved"))
    per_household = (
        saved.unionByName(lines)
        .groupBy("household_code")
        .agg(
            F.count_if(F.col("_is_saved")).alias("_n_saved"),
            F.max("_saved").alias("saved_total"),
            F.when(F.count("_price") == line_count, F.coalesce(F.sum("_price"), F.lit(0.0))).alias("line_total"),
        )
        .where(F.col("_n_saved") > 0)
    )
    a, b = F.col("saved_total"), F.col("line_total")
    agrees = (
        F.when(a.isNull() & b.isNull(), True)
        .when(a.isNull() | b.isNull(), False)
        .otherwise(F.abs(a - b) <= F.lit(TOTAL_TOLERANCE) * F.greatest(F.abs(a), F.abs(b)))
    )
    return per_household.select("household_code", "saved_total", "line_total", agrees.alias("agrees"))


HOUSEHOLD_TOTAL_RECONCILIATION_SQL = with_stages(
    EXPENSES,
    f"""SELECT s.household_code, s.saved_total, l.line_total,
              CASE WHEN s.saved_total IS NULL AND l.line_total IS NULL THEN true
                   WHEN s.saved_total IS NULL OR l.line_total IS NULL THEN false
                   ELSE abs(s.saved_total - l.line_total)
                        <= {TOTAL_TOLERANCE} * greatest(abs(s.saved_total), abs(l.line_total)) END AS agrees
       FROM (SELECT household_code, max(total_annual_spend) AS saved_total FROM expenses GROUP BY household_code) s
       LEFT JOIN (SELECT household_code,
                         CASE WHEN count(total_price_paid) = count(*) THEN coalesce(sum(total_price_paid), 0) END
                           AS line_total
                  FROM rated_lines GROUP BY household_code) l
         ON s.household_code IS NOT DISTINCT FROM l.household_code""",
)


def index_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conspicuous index recomputed within each department of each household.

    Shows whether a household's score comes from, say, food or non-food
    spending: each department gets its own spend-share-weighted rating over
    the product groups bought in it, with the department's spend and number
    of groups.  The department is the product-side name of the rated
    catalogue; a null department is a group of its own.
    """
    return PanelRun(spark, data_dir).department_index


INDEX_BY_DEPARTMENT_SQL = with_stages(
    RATED_CATALOGUE,
    """, lines AS (
      SELECT t.household_code, c.department_descr, c.product_group_descr, pu.total_price_paid, c.rating_avg
      FROM purchases pu
      JOIN rated_catalogue c ON pu.upc IS NOT DISTINCT FROM c.upc
      LEFT JOIN trips t ON pu.trip_code_uc IS NOT DISTINCT FROM t.trip_code_uc
    ),
    grp AS (
      SELECT household_code, department_descr, product_group_descr,
             CASE WHEN count(total_price_paid) = count(*) THEN coalesce(sum(total_price_paid), 0) END AS category_spend,
             avg(rating_avg) AS rating_avg
      FROM lines GROUP BY household_code, department_descr, product_group_descr
    ),
    dept AS (
      SELECT *,
             CASE WHEN count(category_spend) OVER (PARTITION BY household_code, department_descr)
                       = count(*) OVER (PARTITION BY household_code, department_descr)
                  THEN coalesce(sum(category_spend) OVER (PARTITION BY household_code, department_descr), 0)
             END AS department_spend
      FROM grp
    )
    SELECT household_code, department_descr, max(department_spend) AS department_spend,
           count(*) AS n_groups,
           CASE WHEN count(term) = count(*) THEN coalesce(sum(term), 0) END AS conspicuous_consumption
    FROM (SELECT *, CASE WHEN department_spend <> 0 THEN category_spend / department_spend END * rating_avg AS term
          FROM dept)
    GROUP BY household_code, department_descr""",
)


def household_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How concentrated each household's rated spend is across product groups.

    A companion to the index: the same index can come from one dominant
    category or from many.  Per household: the number of product groups, the
    largest share and the Herfindahl index (sum of squared shares), strict
    like the index (null when a share is missing or the total is zero).
    """
    shares = hh.household_category_shares(PanelRun(spark, data_dir).category_expenses)
    return shares.groupBy("household_code").agg(
        F.count(F.lit(1)).alias("n_categories"),
        strict_max("share").alias("top_share"),
        strict_sum(F.col("share") * F.col("share")).alias("herfindahl"),
    )


HOUSEHOLD_SPEND_CONCENTRATION_SQL = with_stages(
    EXPENSES,
    """SELECT household_code, count(*) AS n_categories,
              CASE WHEN count(share) = count(*) THEN max(share) END AS top_share,
              CASE WHEN count(share) = count(*) THEN coalesce(sum(share * share), 0) END AS herfindahl
       FROM (SELECT household_code,
                    CASE WHEN total_annual_spend <> 0 THEN category_spend / total_annual_spend END AS share
             FROM expenses)
       GROUP BY household_code""",
)


def index_by_gini_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean index by county-Gini quartile and income rank, a model-free view of the question.

    Households of the model table with a Gini and an index are split at the
    exact (linearly interpolated) Gini quartiles: quartile 1 holds values up
    to the first quartile, and so on.  Per (quartile, rank): households, mean
    and sample deviation of the index, and mean Gini.
    """
    table = PanelRun(spark, data_dir).model_table.where(
        F.col("gini").isNotNull() & F.col("conspicuous_consumption").isNotNull()
    )
    _, _, _, (q1, q2, q3) = exact_quantiles(table, "gini", [0.25, 0.5, 0.75])
    if q1 is None:
        return spark.createDataFrame([], INDEX_BY_GINI_QUARTILE_SCHEMA)
    g = F.col("gini")
    quartile = F.when(g <= q1, 1).when(g <= q2, 2).when(g <= q3, 3).otherwise(4)
    return (
        table.groupBy(quartile.alias("gini_quartile"), "household_income_rank")
        .agg(
            F.count(F.lit(1)).alias("households"),
            F.avg("conspicuous_consumption").alias("mean_index"),
            F.stddev_samp("conspicuous_consumption").alias("sd_index"),
            F.avg("gini").alias("mean_gini"),
        )
        .select(
            F.col("gini_quartile").cast("int"),
            "household_income_rank",
            "households",
            "mean_index",
            "sd_index",
            "mean_gini",
        )
    )


INDEX_BY_GINI_QUARTILE_SCHEMA = (
    "gini_quartile int, household_income_rank string, households bigint, mean_index double, "
    "sd_index double, mean_gini double"
)

INDEX_BY_GINI_QUARTILE_SQL = with_stages(
    MODEL_TABLE,
    """, used AS (SELECT * FROM model_table WHERE gini IS NOT NULL AND conspicuous_consumption IS NOT NULL),
       cuts AS (SELECT quantile_cont(gini, 0.25) AS q1, quantile_cont(gini, 0.5) AS q2,
                       quantile_cont(gini, 0.75) AS q3 FROM used)
       SELECT CAST(CASE WHEN gini <= q1 THEN 1 WHEN gini <= q2 THEN 2 WHEN gini <= q3 THEN 3 ELSE 4 END AS INTEGER)
                AS gini_quartile,
              household_income_rank, count(*) AS households, avg(conspicuous_consumption) AS mean_index,
              stddev_samp(conspicuous_consumption) AS sd_index, avg(gini) AS mean_gini
       FROM used, cuts GROUP BY 1, 2""",
)


def index_with_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index with each household's demographic row attached."""
    run = PanelRun(spark, data_dir)
    return hh.index_with_demographics(run.index, run.panel.panelists())


INDEX_WITH_DEMOGRAPHICS_SQL = with_stages(GEOGRAPHY, "SELECT * FROM demographics")


def household_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index, demographics, derived county code and county Gini. Saved."""
    return PanelRun(spark, data_dir).geography


HOUSEHOLD_GEOGRAPHY_SQL = with_stages(GEOGRAPHY, "SELECT * FROM geography")


def households_missing_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored households whose county gets no Gini value, with their location codes."""
    geography = PanelRun(spark, data_dir).geography
    return geography.where(F.col("gini").isNull()).select(
        "household_code", "fips_state_cd", "fips_county_cd", "fips_code", "panelist_zipcd"
    )


HOUSEHOLDS_MISSING_GINI_SQL = with_stages(
    GEOGRAPHY,
    """SELECT household_code, fips_state_cd, fips_county_cd, fips_code, panelist_zipcd
       FROM geography WHERE gini IS NULL""",
)


def gini_coverage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored households per state and how many of them get a county Gini.

    Shows where the inequality data is thin: per state code (missing is a
    state of its own), the households, those with a Gini, and their share.
    """
    geography = PanelRun(spark, data_dir).geography
    return geography.groupBy("fips_state_cd").agg(
        F.count(F.lit(1)).alias("households"),
        F.count("gini").alias("with_gini"),
        (F.count("gini") / F.count(F.lit(1))).alias("share_with_gini"),
    )


GINI_COVERAGE_BY_STATE_SQL = with_stages(
    GEOGRAPHY,
    """SELECT fips_state_cd, count(*) AS households, count(gini) AS with_gini,
              count(gini) / count(*) AS share_with_gini
       FROM geography GROUP BY fips_state_cd""",
)


def household_zip_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side branch: the ZIP-level Gini attached to each household by its ZIP."""
    run = PanelRun(spark, data_dir)
    zips = geo.zip_gini(run.panel.gini_zip())
    joined = lookup_join(run.geography, zips, [("panelist_zipcd", "zip")])
    return joined.select("household_code", "panelist_zipcd", "gini", "gini2")


_ZIP_JOIN = """
SELECT g.household_code, g.panelist_zipcd, g.gini, z.gini AS gini2
FROM geography g
LEFT JOIN (SELECT substr(area_name, 7) AS zip, gini FROM gini_zip) z
  ON g.panelist_zipcd IS NOT DISTINCT FROM z.zip"""

HOUSEHOLD_ZIP_GINI_SQL = with_stages(GEOGRAPHY, _ZIP_JOIN)


def zip_gini_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households (joined rows) with and without a ZIP-level Gini on the side branch."""
    return audit.missing_counts(household_zip_gini(spark, data_dir), "gini2")


ZIP_GINI_MISSING_COUNTS_SQL = with_stages(
    GEOGRAPHY,
    f"SELECT gini2 IS NULL AS missing, CAST(count(*) AS BIGINT) AS n FROM ({_ZIP_JOIN}) GROUP BY ALL",
)


def household_income_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """County median income, dollar income estimate and Low/High rank. Saved."""
    return PanelRun(spark, data_dir).income_position


HOUSEHOLD_INCOME_POSITION_SQL = with_stages(INCOME_POSITION, "SELECT * FROM income_position")


def income_estimate_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households lacking an income estimate or a county median, per column."""
    return audit.missing_counts_by_column(
        PanelRun(spark, data_dir).income_position, ["household_income_estimate", "county_median_income"]
    )


INCOME_ESTIMATE_MISSING_COUNTS_SQL = with_stages(
    INCOME_POSITION,
    """SELECT 'household_income_estimate' AS "column", household_income_estimate IS NULL AS missing,
              CAST(count(*) AS BIGINT) AS n FROM income_position GROUP BY ALL
       UNION ALL
       SELECT 'county_median_income', county_median_income IS NULL, CAST(count(*) AS BIGINT)
       FROM income_position GROUP BY ALL""",
)


def income_rank_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households per level of the income rank, once relabelled from numbers and once from its names.

    The rank becomes a two-level category before the interaction model is
    fitted.  Levels that match nothing turn every household into a missing value,
    which shows here as a single row.
    """
    labels = [codes.LOW_INCOME, codes.HIGH_INCOME]
    ranks = PanelRun(spark, data_dir).income_position.select("household_income_rank")
    level_sets = {"numbered": [1, 2], "named": labels}
    relabelled = [
        F.struct(F.lit(name).alias("level_set"), codes.relabel_levels("household_income_rank", levels, labels).alias("household_income_rank"))
        for name, levels in level_sets.items()
    ]
    each = ranks.select(F.inline(F.array(*relabelled)))
    return each.groupBy("level_set", "household_income_rank").agg(F.count("*").alias("n"))


INCOME_RANK_LEVELS_SQL = with_stages(
    INCOME_POSITION,
    """SELECT 'numbered' AS level_set, CAST(NULL AS VARCHAR) AS household_income_rank, count(*) AS n FROM income_position
       HAVING count(*) > 0
       UNION ALL
       SELECT 'named', household_income_rank, count(*) FROM income_position GROUP BY household_income_rank""",
)


def standardized_county_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score of county median income over the scored households (sample deviation)."""
    position = PanelRun(spark, data_dir).income_position.select("household_code", "county_median_income")
    return standardize(position, "county_median_income", "county_median_income_std")


STANDARDIZED_COUNTY_INCOME_SQL = with_stages(
    MODEL_TABLE, "SELECT household_code, county_median_income, county_median_income_std FROM model_table"
)


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table both models read, with the derived controls. Saved; read from the copy."""
    return PanelRun(spark, data_dir).model_table


MODEL_TABLE_SQL = with_stages(MODEL_TABLE, "SELECT * FROM model_table")


def control_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-table rows lacking each derived control."""
    return audit.missing_counts_by_column(PanelRun(spark, data_dir).model_table, hh.CONTROL_COLUMNS)


CONTROL_MISSING_COUNTS_SQL = with_stages(
    MODEL_TABLE,
    "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS "column", {c} IS NULL AS missing, CAST(count(*) AS BIGINT) AS n
            FROM model_table GROUP BY ALL"""
        for c in hh.CONTROL_COLUMNS
    ),
)

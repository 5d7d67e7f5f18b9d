"""Comparisons beside the linear models: what households pay for like goods, and like households in unlike counties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.codes import HIGH_INCOME, LOW_INCOME
from panelkit.jobs.sql_stages import FIRST_PRODUCTS, MODEL_TABLE, with_stages
from panelkit.operators.joins import skew_safe_left_join
from panelkit.operators.quantiles import exact_quantiles
from panelkit.plans.catalogue import first_listed_products
from panelkit.plans.pipeline import PanelRun
from panelkit.sources.panel import load_panel
from panelkit.sources.workspace import Workspace

#: Households are alike if they agree in all of these.
CELL_COLUMNS = ["household_income_rank", "household_income", "household_size", "race", "household_college", "household_employed"]
ALL_RANKS = "All"


def household_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each household pays against what the panel pays for the same quantities of the same kinds of goods.

    Category ratings can't see that one household buys the dearer coffee.  A
    product module's average price is all that was paid for it divided by the
    number of units; price_ratio compares a household's spend with the cost of
    its units at these prices.  Lines count if they have a positive price and
    quantity, a known trip and a product with a module.  Lines are summed per
    household and module first, and only these sums are joined with the prices.
    """
    panel, workspace = load_panel(spark, data_dir), Workspace(spark)
    modules = first_listed_products(panel.products(with_order=True)).select("upc", "product_module_descr")
    modules = workspace.save(modules.where("product_module_descr IS NOT NULL"), "modules")
    lines = panel.purchases().where("total_price_paid > 0 AND quantity > 0")
    lines = skew_safe_left_join(lines, modules, "upc").where("product_module_descr IS NOT NULL")
    trips = panel.trips().select("trip_code_uc", "household_code").dropDuplicates(["trip_code_uc"])
    bought = lines.join(trips, "trip_code_uc").groupBy("household_code", "product_module_descr")
    bought = bought.agg(F.count("*").alias("lines"), F.sum("total_price_paid").alias("spend"), F.sum("quantity").alias("units"))
    bought = workspace.save(bought, "household-modules")
    prices = bought.groupBy("product_module_descr").agg((F.sum("spend") / F.sum("units")).alias("price"))
    return (
        bought.join(prices, "product_module_descr")
        .groupBy("household_code")
        .agg(F.sum("lines").alias("lines"), F.sum("spend").alias("spend"), F.sum(F.col("units") * F.col("price")).alias("average_spend"))
        .withColumn("price_ratio", F.col("spend") / F.col("average_spend"))
    )


HOUSEHOLD_PRICE_PREMIUM_SQL = with_stages(
    FIRST_PRODUCTS
    + """,
bought AS (
  SELECT t.household_code, p.product_module_descr AS module, pu.total_price_paid AS paid, pu.quantity
  FROM purchases pu
  JOIN first_products p ON pu.upc = p.upc AND p.product_module_descr IS NOT NULL
  JOIN (SELECT trip_code_uc, any_value(household_code) AS household_code FROM trips GROUP BY trip_code_uc) t
    ON pu.trip_code_uc = t.trip_code_uc
  WHERE pu.total_price_paid > 0 AND pu.quantity > 0
),
prices AS (SELECT module, sum(paid) / sum(quantity) AS price FROM bought GROUP BY module)""",
    """SELECT household_code, count(*) AS lines, sum(paid) AS spend, sum(quantity * price) AS average_spend,
              sum(paid) / sum(quantity * price) AS price_ratio
       FROM bought JOIN prices USING (module) GROUP BY household_code""",
)


def matched_gini_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index in more unequal counties minus that in less unequal ones, among households that are otherwise alike.

    Households above the median county Gini are compared with the others in
    cells of equal income, size, race, education and employment.  The gap is the
    mean over the cells that have both kinds, weighted by their households in
    unequal counties.  It needs no linear model.  Returns a row for each income
    rank and one for all: household_income_rank, gap, cells, unequal_rows,
    equal_rows and unmatched_rows (households without a counterpart).
    """
    table = PanelRun(spark, data_dir).model_table
    used = table.dropna(subset=["conspicuous_consumption", "gini", *CELL_COLUMNS])
    _, _, _, (median,) = exact_quantiles(used, "gini", [0.5])
    unequal, index = F.col("gini") > F.lit(median), F.col("conspicuous_consumption")
    cells = used.groupBy(*CELL_COLUMNS).agg(
        F.count_if(unequal).alias("unequal"),
        F.count_if(~unequal).alias("equal"),
        (F.avg(F.when(unequal, index)) - F.avg(F.when(~unequal, index))).alias("gap"),
    )
    matched = F.col("gap").isNotNull()
    when_matched = lambda column: F.coalesce(F.sum(F.when(matched, F.col(column))), F.lit(0)).alias(f"{column}_rows")
    ranks = F.explode(F.array("household_income_rank", F.lit(ALL_RANKS))).alias("household_income_rank")
    sums = cells.select(ranks, "unequal", "equal", "gap").groupBy("household_income_rank").agg(
        F.try_divide(F.sum(F.col("gap") * F.col("unequal")), F.sum(F.when(matched, F.col("unequal")))).alias("gap"),
        F.count("gap").alias("cells"),
        when_matched("unequal"),
        when_matched("equal"),
        F.coalesce(F.sum(F.when(~matched, F.col("unequal") + F.col("equal"))), F.lit(0)).alias("unmatched_rows"),
    )
    names = spark.createDataFrame([(LOW_INCOME,), (HIGH_INCOME,), (ALL_RANKS,)], "household_income_rank string")
    counts = ["cells", "unequal_rows", "equal_rows", "unmatched_rows"]
    return names.join(sums, "household_income_rank", "left").fillna(0, subset=counts)


MATCHED_GINI_GAP_SQL = with_stages(
    MODEL_TABLE
    + f""",
used AS (
  SELECT *, gini > median(gini) OVER () AS unequal FROM model_table
  WHERE {' AND '.join(f'{c} IS NOT NULL' for c in ['conspicuous_consumption', 'gini', *CELL_COLUMNS])}
),
cells AS (
  SELECT household_income_rank AS cell_rank, count(*) FILTER (unequal) AS u, count(*) FILTER (NOT unequal) AS e,
         avg(conspicuous_consumption) FILTER (unequal) - avg(conspicuous_consumption) FILTER (NOT unequal) AS gap
  FROM used GROUP BY {', '.join(CELL_COLUMNS)}
)""",
    f"""SELECT r.name AS household_income_rank, sum(gap * u) / sum(u) FILTER (gap IS NOT NULL) AS gap, count(gap) AS cells,
               CAST(coalesce(sum(u) FILTER (gap IS NOT NULL), 0) AS BIGINT) AS unequal_rows,
               CAST(coalesce(sum(e) FILTER (gap IS NOT NULL), 0) AS BIGINT) AS equal_rows,
               CAST(coalesce(sum(u + e) FILTER (gap IS NULL), 0) AS BIGINT) AS unmatched_rows
        FROM (VALUES ('{LOW_INCOME}'), ('{HIGH_INCOME}'), ('{ALL_RANKS}')) r(name)
        LEFT JOIN cells ON r.name IN ('{ALL_RANKS}', cell_rank) GROUP BY r.name""",
)

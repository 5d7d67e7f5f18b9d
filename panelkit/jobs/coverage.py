"""What the analysis covers: where lines and households drop out, and which missing ratings cost most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.jobs.sql_stages import FIRST_PRODUCTS, MODEL_TABLE, with_stages
from panelkit.operators.joins import skew_safe_left_join
from panelkit.plans import catalogue as cat
from panelkit.plans import models
from panelkit.plans.pipeline import PanelRun

STAGES = [
    "purchases",
    "product_listed",
    "product_rated",
    "trip_known",
    "household_scored",
    "demographics_known",
    "county_gini_known",
    "model_complete",
]


def _trip_households(trips: DataFrame) -> DataFrame:
    """One row per trip, however often it is listed."""
    return trips.groupBy("trip_code_uc").agg(F.min("household_code").alias("household_code"), F.lit(True).alias("known"))


def rating_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product modules without a rating, ranked by the spend that the analysis loses with them.

    Products without a module form one row with a null module, and modules
    that nobody bought stay with zeros.  Equal spend, to the cent, shares a rank.
    Lines are summed by (module, trip) and by (module, household) before they
    reach a module, so a popular module doesn't fill one task.
    """
    run = PanelRun(spark, data_dir)
    rated = run.panel.product_ratings().where("rating_avg IS NOT NULL").select("product_module_descr")
    products = cat.first_listed_products(run.panel.products(with_order=True)).select("upc", "product_module_descr")
    missing = products.join(rated, "product_module_descr", "left_anti").withColumn("missing", F.lit(True))
    missing = run.workspace.save(missing.select("upc", "product_module_descr", "missing"), "unrated_upcs")

    lines = skew_safe_left_join(run.panel.purchases().select("upc", "trip_code_uc", "total_price_paid"), missing, "upc")
    sums = [F.sum("lines").alias("lines"), F.sum("spend").alias("spend")]
    by_trip = (
        lines.where("missing")
        .groupBy("product_module_descr", "trip_code_uc")
        .agg(F.count("*").alias("lines"), F.coalesce(F.sum("total_price_paid"), F.lit(0.0)).alias("spend"))
    )
    by_household = (
        by_trip.join(_trip_households(run.panel.trips()), "trip_code_uc", "left")
        .groupBy("product_module_descr", "household_code")
        .agg(*sums)
    )
    bought = by_household.groupBy("product_module_descr").agg(*sums, F.count("household_code").alias("households"))
    listed = missing.groupBy("product_module_descr").agg(F.count("*").alias("products"))

    same = listed["product_module_descr"].eqNullSafe(bought["product_module_descr"])
    table = listed.join(bought, same, "left").select(
        listed["product_module_descr"],
        "products",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.coalesce("households", F.lit(0)).alias("households"),
    )
    # One row per module by now, so ranking them in one task is cheap.
    rank = F.rank().over(Window.orderBy(F.desc(F.round("spend", 2))))
    return table.withColumn("spend_rank", rank.cast("bigint"))


RATING_WORKLIST_SQL = with_stages(
    FIRST_PRODUCTS,
    """, missing AS (
      SELECT upc, product_module_descr AS module FROM first_products p
      WHERE NOT EXISTS (SELECT 1 FROM product_ratings r
                        WHERE r.product_module_descr = p.product_module_descr AND r.rating_avg IS NOT NULL)
    ),
    visits AS (SELECT DISTINCT trip_code_uc, household_code FROM trips),
    bought AS (
      SELECT m.module, count(*) AS lines, coalesce(sum(pu.total_price_paid), 0) AS spend,
             count(DISTINCT v.household_code) AS households
      FROM purchases pu JOIN missing m ON pu.upc = m.upc LEFT JOIN visits v ON pu.trip_code_uc = v.trip_code_uc
      GROUP BY m.module
    ),
    listed AS (SELECT module, count(*) AS products FROM missing GROUP BY module)
    SELECT l.module AS product_module_descr, products, coalesce(lines, 0) AS lines,
           coalesce(CAST(spend AS DOUBLE), 0) AS spend, coalesce(households, 0) AS households,
           rank() OVER (ORDER BY round(coalesce(spend, 0), 2) DESC) AS spend_rank
    FROM listed l LEFT JOIN bought b ON l.module IS NOT DISTINCT FROM b.module""",
)


def _line_stages(run: PanelRun) -> DataFrame:
    """Sums of all purchase lines per household, product class and the last stage (1 to 4) that the line itself reaches.

    A UPC with two ratings and a trip listed twice repeat a line in the index,
    but not in the report.  ``once`` marks the rows in which each line occurs
    once; their ``lines`` and ``spend`` are the report's, and the other sums, as of
    :func:`line_sums`, are the index's.
    """
    classes = run.product_classes[0].withColumn("nth", F.row_number().over(Window.partitionBy("upc").orderBy("class_id")))
    upcs = run.panel.products().select("upc").distinct().join(classes, "upc", "left").select(
        "upc", "class_id", F.when(F.col("class_id").isNotNull(), 3).otherwise(2).alias("of_upc"), (F.coalesce("nth", F.lit(1)) == 1).alias("first_upc")
    )
    upcs = run.workspace.save(upcs, "upc_stages")
    visits = run.panel.trips().groupBy("trip_code_uc", "household_code").agg(F.count("*").alias("copies"))
    first = F.row_number().over(Window.partitionBy("trip_code_uc").orderBy(F.col("household_code").asc_nulls_last())) == 1
    visits = visits.withColumn("first_trip", first)

    lines = skew_safe_left_join(run.panel.purchases().select("upc", "trip_code_uc", "total_price_paid"), upcs, "upc").drop("upc")
    lines = lines.join(visits, "trip_code_uc", "left")
    of_upc, copies, price = F.coalesce("of_upc", F.lit(1)), F.coalesce("copies", F.lit(1)), F.col("total_price_paid")
    return lines.groupBy(
        "household_code",
        "class_id",
        F.when((of_upc == 3) & F.col("copies").isNotNull(), 4).otherwise(of_upc).alias("reached"),
        (F.coalesce("first_upc", F.lit(True)) & F.coalesce("first_trip", F.lit(True))).alias("once"),
    ).agg(
        F.count("*").alias("lines"),
        F.sum(price).alias("spend"),
        F.sum(price * copies).alias("spend_sum"),
        F.sum(F.when(price.isNotNull(), copies).otherwise(0)).alias("spend_known"),
        F.sum(copies).alias("n_lines"),
    )


def sample_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, spend and households that survive each step from the raw purchases to the additive model.

    Every line gets the last stage that it reaches.  Lines are summed by
    household, product class and stage; the index and the report are both made
    from these sums, so the lines are joined once.
    """
    run = PanelRun(spark, data_dir)
    line_stages = run.workspace.save(_line_stages(run), "line_stages")
    run.class_spend = line_stages.where("class_id IS NOT NULL AND reached >= 3")

    used = F.lit(True)
    for column in (models.RESPONSE, *models.ADDITIVE_PREDICTORS):
        used = used & F.col(column).isNotNull()
    scored = run.model_table.withColumn("used", used)
    panelists = run.panel.panelists().select(F.col("household_cd").alias("household_code")).distinct()
    households = (
        scored.join(panelists.withColumn("listed", F.lit(True)), "household_code", "left")
        .groupBy("household_code")
        .agg(
            F.max(
                F.when(F.col(models.RESPONSE).isNull(), 4)
                .when(F.col("listed").isNull(), 5)
                .when(F.col("gini").isNull(), 6)
                .when(~F.col("used"), 7)
                .otherwise(8)
            ).alias("household_stage")
        )
    )

    sums = line_stages.where("once").groupBy("household_code", "reached").agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend")
    )
    last = F.when(F.col("reached") == 4, F.coalesce("household_stage", F.lit(4))).otherwise(F.col("reached"))
    by_household = (
        sums.join(households, "household_code", "left")
        .withColumn("last", last)
        .groupBy("household_code")
        .agg(
            F.max("last").alias("last"),
            *[F.sum(F.when(F.col("last") >= k, F.col(c)).otherwise(0)).alias(f"{c}_{k}") for k in range(1, 9) for c in ("lines", "spend")],
        )
    )
    known = F.col("household_code").isNotNull()
    totals = by_household.agg(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("stage_no"),
                    F.lit(stage).alias("stage"),
                    F.coalesce(F.sum(f"lines_{k}"), F.lit(0)).alias("lines"),
                    F.coalesce(F.sum(f"spend_{k}"), F.lit(0.0)).alias("spend"),
                    F.count_if(known & (F.col("last") >= k)).alias("households"),
                )
                for k, stage in enumerate(STAGES, 1)
            ]
        ).alias("stages")
    )
    return totals.select(F.inline("stages"))


SAMPLE_FLOW_REPORT_SQL = with_stages(
    MODEL_TABLE,
    """, visits AS (SELECT DISTINCT trip_code_uc, household_code FROM trips),
    scored AS (SELECT household_code FROM model_table WHERE conspicuous_consumption IS NOT NULL),
    with_gini AS (SELECT household_code FROM model_table WHERE gini IS NOT NULL),
    complete AS (
      SELECT household_code FROM model_table
      WHERE conspicuous_consumption + gini + household_income + household_age + household_college + household_employed
            + race + household_size + county_median_income_std IS NOT NULL
    ),
    lines AS (
      SELECT pu.total_price_paid AS price, v.household_code AS hh,
             pu.upc IN (SELECT upc FROM products) AS c2,
             pu.upc IN (SELECT upc FROM rated_catalogue) AS c3,
             v.trip_code_uc IS NOT NULL AS c4,
             v.household_code IN (SELECT household_code FROM scored WHERE household_code IS NOT NULL) AS c5,
             v.household_code IN (SELECT household_cd FROM panelists WHERE household_cd IS NOT NULL) AS c6,
             v.household_code IN (SELECT household_code FROM with_gini WHERE household_code IS NOT NULL) AS c7,
             v.household_code IN (SELECT household_code FROM complete WHERE household_code IS NOT NULL) AS c8
      FROM purchases pu LEFT JOIN visits v ON pu.trip_code_uc = v.trip_code_uc
    )
    """
    + " UNION ALL ".join(
        f"SELECT {k} AS stage_no, '{stage}' AS stage, count(*) AS lines, "
        f"coalesce(CAST(sum(price) AS DOUBLE), 0) AS spend, count(DISTINCT hh) AS households FROM lines WHERE {' AND '.join(['true', *(f'c{i}' for i in range(2, k + 1))])}"
        for k, stage in enumerate(STAGES, 1)
    ),
)

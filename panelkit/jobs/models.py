"""Model results: coefficient tests, fit summaries, residual quartiles, slopes and predictions.

All of them start from the saved model table; each fit is one aggregation
pass over it, and residual quartiles are selected on the cluster.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.grouped_regression import CATEGORICAL_SCHEMA, clustered_tests
from panelkit.operators.moderation import interaction_predictions as predictions_over_grid
from panelkit.operators.moderation import simple_slopes as slopes_by_level
from panelkit.operators.quantiles import approx_quantiles, exact_quantiles
from panelkit.operators.random_intercept import fit_random_intercept
from panelkit.operators.regression import (
    COEFFICIENT_SCHEMA,
    FIT_SUMMARY_SCHEMA,
    INTERCEPT,
    OlsFit,
    coefficient_rows,
    coefficient_table,
    fit_summary,
    fit_summary_row,
)
from panelkit.plans import geography as geo
from panelkit.plans import models
from panelkit.plans.pipeline import PanelRun

log = logging.getLogger(__name__)

QUARTILES = [0.25, 0.5, 0.75]
RESIDUAL_SCHEMA = "min_residual double, q1 double, median double, q3 double, max_residual double"
GRID_POINTS = 100
BAND = 0.95


def _fits(spark: SparkSession, data_dir: str) -> tuple[PanelRun, DataFrame]:
    run = PanelRun(spark, data_dir)
    return run, run.model_table


def ols_additive_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient tests of the additive model."""
    _, table = _fits(spark, data_dir)
    return coefficient_table(spark, models.fit_additive(table))


def ols_interaction_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient tests of the interaction model."""
    _, table = _fits(spark, data_dir)
    return coefficient_table(spark, models.fit_interaction(table))


def ols_additive_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows used and dropped, residual error, R squared and F test of the additive model."""
    _, table = _fits(spark, data_dir)
    return fit_summary(spark, models.fit_additive(table))


def ols_interaction_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows used and dropped, residual error, R squared and F test of the interaction model."""
    _, table = _fits(spark, data_dir)
    return fit_summary(spark, models.fit_interaction(table))


def _residual_quartiles(spark: SparkSession, fit: OlsFit, table: DataFrame) -> DataFrame:
    residuals = fit.residuals(table)
    _, lo, hi, (q1, q2, q3) = exact_quantiles(residuals, "residual", QUARTILES)
    return spark.createDataFrame([(lo, q1, q2, q3, hi)], RESIDUAL_SCHEMA)


def ols_additive_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact min, quartiles and max of the additive model's residuals."""
    _, table = _fits(spark, data_dir)
    return _residual_quartiles(spark, models.fit_additive(table), table)


def ols_interaction_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact min, quartiles and max of the interaction model's residuals."""
    _, table = _fits(spark, data_dir)
    return _residual_quartiles(spark, models.fit_interaction(table), table)


def residual_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction-model residual quartiles from a mergeable sketch (rank error under 1%)."""
    _, table = _fits(spark, data_dir)
    residuals = models.fit_interaction(table).residuals(table)
    row = approx_quantiles(residuals, "residual", QUARTILES)
    return row.select(
        F.col("min").alias("min_residual"),
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
        F.col("max").alias("max_residual"),
    )


def simple_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope of the index on Gini within each income rank, from the pooled fit."""
    _, table = _fits(spark, data_dir)
    fit = models.fit_interaction(table)
    return slopes_by_level(spark, fit, "gini", models.RANK_LEVELS, level_name=models.RANK)


def interaction_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted index over the observed Gini range per income rank, controls at their means."""
    _, table = _fits(spark, data_dir)
    fit = models.fit_interaction(table)
    return predictions_over_grid(spark, fit, "gini", models.RANK_LEVELS, level_name=models.RANK, points=GRID_POINTS)


def interaction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction predictions with a 95% confidence band for the mean response."""
    _, table = _fits(spark, data_dir)
    fit = models.fit_interaction(table)
    return predictions_over_grid(
        spark, fit, "gini", models.RANK_LEVELS, level_name=models.RANK, points=GRID_POINTS, interval=BAND
    )


def conspicuous_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models fitted from the saved model table; coefficient tests per (model, term).

    The rows used and dropped by each model are saved next to the report as
    the ``regression_fit_summary`` table and logged.
    """
    run, table = _fits(spark, data_dir)
    fits = {"additive": models.fit_additive(table), "interaction": models.fit_interaction(table)}
    summary = spark.createDataFrame(
        [(name, *fit_summary_row(fit)) for name, fit in fits.items()], "model string, " + FIT_SUMMARY_SCHEMA
    )
    # Both tables hold a few rows; one file each keeps the term order on reading.
    run.workspace.save(summary.coalesce(1), "regression_fit_summary")
    for name, fit in fits.items():
        log.info("model %s: %d rows used, %d dropped", name, fit.n, fit.n_dropped)
    rows = [(name, *r) for name, fit in fits.items() for r in coefficient_rows(fit)]
    report = spark.createDataFrame(rows, "model string, " + COEFFICIENT_SCHEMA)
    return run.workspace.save(report.coalesce(1), "regression_report")


def zip_gini_additive_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The additive model with the ZIP-level Gini in place of the county Gini.

    Compares the two inequality measures on the same households: each
    model-table row gets the Gini of its household's ZIP (one value per ZIP,
    the first listed with a value), and the fit and tests are those of the
    additive model with ``gini2`` as the first predictor.
    """
    run, table = _fits(spark, data_dir)
    zips = geo.clean_zip_gini(run.panel.gini_zip(with_order=True))
    fit = models.fit_zip_additive(models.with_zip_gini(table, run.geography, zips))
    return coefficient_table(spark, fit)


def ols_categorical_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The additive model with income bracket and race as categories.

    Codes need not act in even steps, so each has its own coefficient against
    the lowest code, and an F test tells whether the predictor matters as a whole.
    """
    _, table = _fits(spark, data_dir)
    return spark.createDataFrame(models.categorical_additive(table), CATEGORICAL_SCHEMA)


def gini_effect_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """The additive model refitted on the index within each department.

    Shows whether inequality goes with conspicuous spending on, say, food as
    much as on other goods.  A department without complete households keeps
    its terms, with null statistics.
    """
    run = PanelRun(spark, data_dir)
    # Both the model table and the departments' indexes are made from these sums, and the fit reads its input twice.
    run.class_spend = run.workspace.save(run.class_spend, "household_class_spend")
    index = run.workspace.save(run.department_index, "department_index")
    rows = []
    for department, fit in models.fit_additive_by_department(index, run.model_table).items():
        if fit is None:
            terms = [(term, None, None, None, None) for term in (INTERCEPT, *models.ADDITIVE_PREDICTORS)]
        else:
            terms = coefficient_rows(fit)
        rows += [(department, *term, fit.n if fit else 0) for term in terms]
    return spark.createDataFrame(rows, f"department_descr string, {COEFFICIENT_SCHEMA}, n_used bigint")


def county_clustered_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' coefficients with errors clustered by county.

    All households of a county share one Gini value, so plain errors make its
    effect look more certain than it is.
    """
    _, table = _fits(spark, data_dir)
    fits = {"additive": models.fit_additive(table), "interaction": models.fit_interaction(table)}
    rows = [(name, *row) for name, fit in fits.items() for row in clustered_tests(table, fit, "fips_code")]
    return spark.createDataFrame(rows, f"model string, {COEFFICIENT_SCHEMA}, n_counties bigint")


def county_multilevel_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction model with an effect for each county.

    It separates differences between counties from those between households, so
    the county Gini is tested at the level where it varies.  Returns a row for each
    term, with the counties' share of the variance and their number.
    """
    fit = fit_random_intercept(PanelRun(spark, data_dir).model_table, models.RESPONSE, models.interaction_predictors(), "fips_code")
    rows = []
    for term in fit.ols.terms:
        estimate, error = fit.estimates[term], fit.errors[term]
        rows.append((term, estimate, error, estimate / error if error else None, fit.share, fit.n_groups))
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double, county_share double, n_counties bigint")

"""The panel's two regression models of the conspicuous-consumption index.

* additive:    index ~ gini + household_income + controls
* interaction: index ~ gini * income rank + controls, with 'High-Income' as
               the baseline: a dummy for 'Low-Income' and its product with gini.

Codes (income bracket, race) enter as numbers, and as categories in the
categorical form of the additive model.  All are fitted from the saved model
table by aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.codes import HIGH_INCOME, LOW_INCOME
from panelkit.operators.grouped_regression import categorical_tests, fit_by_group
from panelkit.operators.joins import lookup_join
from panelkit.operators.regression import OlsFit, fit_ols

RESPONSE = "conspicuous_consumption"
CONTROLS = [
    "household_age",
    "household_college",
    "household_employed",
    "race",
    "household_size",
    "county_median_income_std",
]
ADDITIVE_PREDICTORS = ["gini", "household_income", *CONTROLS]
ZIP_ADDITIVE_PREDICTORS = ["gini2", "household_income", *CONTROLS]

CATEGORIES = ["household_income", "race"]

RANK = "household_income_rank"
RANK_DUMMY = "household_income_rank_low"
GINI_X_RANK = "gini_x_household_income_rank_low"

# Moderator levels of the interaction model: baseline first.
RANK_LEVELS = {HIGH_INCOME: None, LOW_INCOME: (RANK_DUMMY, GINI_X_RANK)}


def interaction_predictors(low: str = LOW_INCOME) -> dict:
    """Term name -> column expression for the interaction model, in report order."""
    dummy = F.when(F.col(RANK).isNotNull(), (F.col(RANK) == F.lit(low)).cast("double"))
    terms = {"gini": F.col("gini"), RANK_DUMMY: dummy}
    terms.update({c: F.col(c) for c in CONTROLS})
    terms[GINI_X_RANK] = F.col("gini").cast("double") * dummy
    return terms


def fit_additive(model_table: DataFrame) -> OlsFit:
    return fit_ols(model_table, RESPONSE, ADDITIVE_PREDICTORS)


def fit_interaction(model_table: DataFrame) -> OlsFit:
    return fit_ols(model_table, RESPONSE, interaction_predictors())


def with_zip_gini(model_table: DataFrame, geography: DataFrame, zip_gini: DataFrame) -> DataFrame:
    """Model-table rows with the household's ZIP-level Gini (``gini2``), one row per row.

    The household's ZIP comes from the geography table (one row per
    household) and ``zip_gini`` must hold one row per ZIP.
    """
    zips = geography.select("household_code", "panelist_zipcd")
    with_zip = lookup_join(model_table, zips, "household_code")
    return lookup_join(with_zip, zip_gini, [("panelist_zipcd", "zip")])


def fit_zip_additive(table: DataFrame) -> OlsFit:
    return fit_ols(table, RESPONSE, ZIP_ADDITIVE_PREDICTORS)


def categorical_additive(model_table: DataFrame) -> list[tuple]:
    """Tests of the additive model with income bracket and race as categories."""
    return categorical_tests(model_table, RESPONSE, ADDITIVE_PREDICTORS, CATEGORIES)


def fit_additive_by_department(department_index: DataFrame, model_table: DataFrame) -> dict[str | None, OlsFit | None]:
    """The additive model of the index within each department; None where no household is complete.

    A department in which a household spent nothing, to the cent, gives it no index.
    """
    spent = F.when(F.round("department_spend", 2) != 0, F.col(RESPONSE))
    scores = department_index.select("household_code", "department_descr", spent.alias(RESPONSE))
    table = scores.join(model_table.select("household_code", *ADDITIVE_PREDICTORS), "household_code", "left")
    return fit_by_group(table, RESPONSE, ADDITIVE_PREDICTORS, "department_descr")

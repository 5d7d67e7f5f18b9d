"""Model jobs against direct least squares on the collected model table."""

from __future__ import annotations

import numpy as np
import pytest
from panelkit.jobs import models as jobs
from panelkit.plans import models
from panelkit.plans.pipeline import PanelRun


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    run = PanelRun(spark, data_dir)
    table = run.model_table
    pdf = table.toPandas()
    pdf[models.RANK_DUMMY] = (pdf[models.RANK] == "Low-Income").astype(float)
    pdf[models.GINI_X_RANK] = pdf["gini"] * pdf[models.RANK_DUMMY]
    return data_dir, pdf


def _lstsq(pdf, predictors):
    sub = pdf[[models.RESPONSE, *predictors]].dropna().astype(float)
    X = np.column_stack([np.ones(len(sub)), *[sub[p].to_numpy() for p in predictors]])
    y = sub[models.RESPONSE].to_numpy()
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    res = y - X @ beta
    s2 = res @ res / (len(y) - X.shape[1])
    V = s2 * np.linalg.inv(X.T @ X)
    return X, y, beta, V, res


INTERACTION_ORDER = ["gini", models.RANK_DUMMY, *models.CONTROLS, models.GINI_X_RANK]


def test_additive_coefficients(spark, fitted):
    data_dir, pdf = fitted
    _, _, beta, V, res = _lstsq(pdf, models.ADDITIVE_PREDICTORS)
    rows = jobs.ols_additive_coefficients(spark, data_dir).collect()
    assert [r.term for r in rows] == ["intercept", *models.ADDITIVE_PREDICTORS]
    assert [r.estimate for r in rows] == pytest.approx(list(beta), rel=1e-8)
    assert [r.std_error for r in rows] == pytest.approx(list(np.sqrt(np.diag(V))), rel=1e-8)
    q = jobs.ols_additive_residual_quantiles(spark, data_dir).first()
    assert list(q) == pytest.approx(list(np.quantile(res, [0, 0.25, 0.5, 0.75, 1])), abs=1e-12)


def test_interaction_fit_summary(spark, fitted):
    data_dir, pdf = fitted
    X, y, beta, V, res = _lstsq(pdf, INTERACTION_ORDER)
    s = jobs.ols_interaction_fit_summary(spark, data_dir).first()
    n, p = X.shape
    rss = res @ res
    tss = ((y - y.mean()) ** 2).sum()
    assert s.n_used == n and s.n_used + s.n_dropped == len(pdf)
    assert s.df_residual == n - p and s.f_df1 == p - 1 and s.f_df2 == n - p
    assert s.r_squared == pytest.approx(1 - rss / tss, rel=1e-8)
    assert s.residual_std_error == pytest.approx(np.sqrt(rss / (n - p)), rel=1e-8)
    assert s.f_statistic == pytest.approx(((tss - rss) / (p - 1)) / (rss / (n - p)), rel=1e-8)
    assert 0.0 <= s.f_p_value <= 1.0


def test_simple_slopes_equal_refit_with_other_baseline(spark, fitted):
    data_dir, pdf = fitted
    slopes = {r.household_income_rank: r for r in jobs.simple_slopes(spark, data_dir).collect()}
    # Refit with 'Low-Income' as the baseline: its slope is then the plain gini term.
    alt = pdf.copy()
    alt["high"] = 1.0 - alt[models.RANK_DUMMY]
    alt["gini_x_high"] = alt["gini"] * alt["high"]
    _, _, beta, V, _ = _lstsq(alt, ["gini", "high", *models.CONTROLS, "gini_x_high"])
    assert slopes["Low-Income"].slope == pytest.approx(beta[1], rel=1e-8)
    assert slopes["Low-Income"].std_error == pytest.approx(np.sqrt(V[1, 1]), rel=1e-8)
    _, _, beta0, V0, _ = _lstsq(pdf, INTERACTION_ORDER)
    assert slopes["High-Income"].slope == pytest.approx(beta0[1], rel=1e-8)


def test_regression_report_has_both_models(spark, fitted):
    data_dir, _ = fitted
    rows = jobs.conspicuous_regression_report(spark, data_dir).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r.model, []).append(r.term)
    assert by_model["additive"] == ["intercept", *models.ADDITIVE_PREDICTORS]
    assert by_model["interaction"] == ["intercept", *INTERACTION_ORDER]


def test_zip_gini_model_matches_lstsq(spark, data_root):
    import pandas as pd
    import pyarrow.parquet as pq

    data_dir = data_root / "sf0.01"
    rows = jobs.zip_gini_additive_coefficients(spark, str(data_dir)).collect()
    run = PanelRun(spark, str(data_dir))
    table = run.model_table.toPandas()
    geo = run.geography.select("household_code", "panelist_zipcd").toPandas()
    zips = pq.read_table(data_dir / "gini_zip.parquet").to_pandas()
    zips = zips[zips["gini"].notna()].assign(zip=lambda z: z["area_name"].str.slice(6))
    zips = zips.drop_duplicates("zip", keep="first")[["zip", "gini"]].rename(columns={"gini": "gini2"})
    merged = table.merge(geo, on="household_code", how="left").merge(
        zips, left_on="panelist_zipcd", right_on="zip", how="left"
    )
    assert isinstance(merged, pd.DataFrame)
    _, _, beta, V, _ = _lstsq(merged, models.ZIP_ADDITIVE_PREDICTORS)
    assert [r.term for r in rows] == ["intercept", *models.ZIP_ADDITIVE_PREDICTORS]
    assert [r.estimate for r in rows] == pytest.approx(list(beta), rel=1e-8)
    assert [r.std_error for r in rows] == pytest.approx(list(np.sqrt(np.diag(V))), rel=1e-8)

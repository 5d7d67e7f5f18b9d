"""The model with group effects against the likelihood written out with whole matrices, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from panelkit.operators.random_intercept import fit_random_intercept


def made_up(between, n_groups=25):
    rng = np.random.default_rng(7)
    group = rng.integers(0, n_groups, 300)
    x = rng.normal(3, 1, (300, 2)) + rng.normal(0, 1, n_groups)[group, None]
    y = 2 + x @ [0.5, -1] + between * rng.normal(0, 1, n_groups)[group] + rng.normal(0, 1, 300)
    return group, x, y


def restricted_loss(ratio, group, x, y):
    v = np.eye(len(y)) + ratio * (group[:, None] == group[None, :])
    w = np.linalg.inv(v)
    xx = x.T @ w @ x
    beta = np.linalg.solve(xx, x.T @ w @ y)
    free = len(y) - x.shape[1]
    variance = (y - x @ beta) @ w @ (y - x @ beta) / free
    return free * np.log(variance) + np.linalg.slogdet(v)[1] + np.linalg.slogdet(xx)[1], beta, np.sqrt(np.diag(np.linalg.inv(xx)) * variance)


def test_estimates_maximise_the_restricted_likelihood(spark):
    group, x, y = made_up(0.8)
    rows = [(f"g{g}", *map(float, r), float(2 * r[0]), float(v)) for g, r, v in zip(group, x, y)] + [("g1", None, 1.0, 1.0, 1.0)]
    fit = fit_random_intercept(spark.createDataFrame(rows, "g string, a double, b double, twice double, y double"), "y", ["a", "b", "twice"], "g")
    full = np.column_stack([np.ones(300), x])
    ratio = fit.share / (1 - fit.share)
    best, beta, errors = restricted_loss(ratio, group, full, y)
    assert all(restricted_loss(ratio * f, group, full, y)[0] > best for f in (0.98, 1.02)) and fit.n_groups == 25
    np.testing.assert_allclose([fit.estimates[t] for t in ("intercept", "a", "b")], beta, rtol=1e-8)
    np.testing.assert_allclose([fit.errors[t] for t in ("intercept", "a", "b")], errors, rtol=1e-8)
    assert fit.estimates["twice"] is fit.errors["twice"] is None


def test_without_differences_between_groups_it_is_least_squares(spark):
    group, x, y = made_up(0.0)
    y -= np.array([y[group == g].mean() for g in range(25)])[group]
    x -= np.array([x[group == g].mean(axis=0) for g in range(25)])[group]
    rows = [(int(g), *map(float, r), float(v)) for g, r, v in zip(group, x, y)]
    fit = fit_random_intercept(spark.createDataFrame(rows, "g int, a double, b double, y double"), "y", ["a", "b"], "g")
    assert fit.share == 0 and fit.estimates["a"] == pytest.approx(fit.ols.coef["a"]) and fit.errors["a"] == pytest.approx(fit.ols.std_error("a"))

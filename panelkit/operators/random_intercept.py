"""A linear model with a random effect for each group, fitted by restricted maximum likelihood.

Households of one county share its conditions, so part of what sets them apart
lies between counties.  The model ``y = X b + u + e`` gives each group a normal
effect u of its own.  For a given ratio of the two variances, everything that the
likelihood needs follows from the number, sums and products of each group's
variables.  One aggregation by group delivers them, a row for each group reaches
the driver, and the best ratio is searched there.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.operators.regression import INTERCEPT, OlsFit, fit_ols

#: Shares of the group variance below this count as none.
LEAST_SHARE = 1e-6
#: Ratios of the variances that are tried before the search narrows down, as powers of 10.
RATIOS = np.linspace(-7, 6, 261)


@dataclass
class RandomInterceptFit:
    """Estimates and standard errors by term, the groups' share of the variance, and the least-squares fit beside it."""

    ols: OlsFit
    estimates: dict[str, float | None]
    errors: dict[str, float | None]
    share: float | None
    n_groups: int


@dataclass
class _GroupSums:
    """Per group: the number of rows and the sums of (1, x.., y); over all: their products."""

    n: np.ndarray
    sums: np.ndarray
    products: np.ndarray

    def solve(self, ratio: float) -> tuple[float, np.ndarray, np.ndarray]:
        """-2 log restricted likelihood but for a constant, coefficients and their covariance at a ratio of variances."""
        weight = ratio / (1 + self.n * ratio)
        moments = self.products - (self.sums * weight[:, None]).T @ self.sums
        xx, xy, yy = moments[:-1, :-1], moments[:-1, -1], moments[-1, -1]
        beta = np.linalg.solve(xx, xy)
        free = int(self.n.sum()) - len(xy)
        variance = max(yy - beta @ xy, 0.0) / free
        loss = free * math.log(max(variance, 1e-300)) + np.log1p(self.n * ratio).sum() + np.linalg.slogdet(xx)[1]
        return float(loss), beta, variance * np.linalg.inv(xx)


def _best_ratio(groups: _GroupSums) -> float:
    """The ratio of the variances with the highest likelihood; the smallest of equal ones."""
    loss = lambda power: groups.solve(10.0**power)[0]
    losses = [loss(power) for power in RATIOS]
    at = int(np.argmin(losses))
    if groups.solve(0.0)[0] <= losses[at]:
        return 0.0
    low, high = RATIOS[max(at - 1, 0)], RATIOS[min(at + 1, len(RATIOS) - 1)]
    golden = (math.sqrt(5) - 1) / 2
    low, high = float(low), float(high)
    while high - low > 1e-9:
        a, b = high - golden * (high - low), low + golden * (high - low)
        low, high = (low, b) if loss(a) <= loss(b) else (a, high)
    return 10.0 ** ((low + high) / 2)


def fit_random_intercept(
    df: DataFrame, response: str, predictors: Sequence[str] | Mapping[str, Column | str], group: str
) -> RandomInterceptFit:
    """Fit ``response ~ intercept + predictors`` with a random intercept for each value of ``group``.

    Uses the complete cases of the plain model; a missing group is one group.
    Predictors that are collinear there are left out and have no estimate.  The
    number of groups must be moderate, as that of counties is.  Raises
    ``ValueError`` if no row is complete.
    """
    ols = fit_ols(df, response, predictors)
    kept = [name for name in ols.predictors if ols.coef[name] is not None]
    used = df.where(ols.complete_cases())
    centred = [ols.expressions[v] - F.lit(ols.means[v]) for v in (*kept, ols.response)]
    rows = used.select(F.col(group).alias("g"), F.lit(1.0).alias("v0"), *[c.alias(f"v{i}") for i, c in enumerate(centred, 1)])
    k = len(centred) + 1
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = [F.sum(f"v{i}") for i in range(k)] + [F.sum(F.col(f"v{i}") * F.col(f"v{j}")) for i, j in pairs]
    table = np.array([tuple(r)[1:] for r in rows.groupBy("g").agg(*sums).collect()], float)
    products = np.zeros((k, k))
    for (i, j), value in zip(pairs, table[:, k:].sum(axis=0)):
        products[i, j] = products[j, i] = value
    groups = _GroupSums(table[:, 0], table[:, :k], products)

    estimates, errors = dict(ols.coef), {term: ols.std_error(term) for term in ols.terms}
    if ols.df_residual <= 0:
        return RandomInterceptFit(ols, estimates, dict.fromkeys(errors), None, len(table))
    ratio = _best_ratio(groups)
    share = ratio / (1 + ratio)
    if share < LEAST_SHARE:
        return RandomInterceptFit(ols, estimates, errors, 0.0, len(table))
    _, beta, covariance = groups.solve(ratio)
    # Back from centred variables: only the intercept changes.
    turn = np.eye(len(beta))
    turn[0, 1:] = [-ols.means[name] for name in kept]
    beta, covariance = turn @ beta, turn @ covariance @ turn.T
    beta[0] += ols.means[ols.response]
    for i, term in enumerate([INTERCEPT, *kept]):
        estimates[term], errors[term] = float(beta[i]), math.sqrt(covariance[i, i])
    return RandomInterceptFit(ols, estimates, errors, share, len(table))

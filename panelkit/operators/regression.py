"""Ordinary least squares from two distributed passes of sufficient statistics.

A linear model ``y = b0 + sum_j b_j x_j`` is fitted without moving rows:

1. Two aggregations over the table return, for the complete cases (rows with
   no null among the response and predictors): the row count, the mean of
   every variable and the range of every predictor, plus the total row
   count (first pass); then the sum of products of every pair of variables
   centred on those means (second pass), giving the sample covariances.
   These are a few dozen numbers whatever the table size, and Spark combines
   them partially per partition.  Centring on the exact means is the
   accurate two-pass covariance; plain sums keep the aggregation small, so
   it plans and compiles far faster than one running covariance per pair.
2. The driver solves the p x p normal equations on the centred covariances
   (which cancel far less than raw cross-products).  A predictor with almost
   no variance of its own beside the earlier ones can't be judged from them:
   rounding hides what is left.  Such predictors are replaced by what the
   clear ones before them don't explain, computed row by row, and one more
   pass over the table gives covariances that are accurate again.  A
   predictor whose own part is below ``COLLINEAR`` of its standard deviation
   is collinear: its estimate and tests are null and it does not count
   towards p.

From the covariances C (k x k), c_xy and var_y with n rows:

    beta = C^-1 c_xy,   b0 = mean_y - mean_x' beta
    RSS = (n - 1) (var_y - beta' c_xy),   TSS = (n - 1) var_y
    sigma^2 = RSS / (n - p),   Var(beta) = sigma^2 C^-1 / (n - 1)
    Var(b0) = sigma^2 / n + mean_x' Var(beta) mean_x,  Cov(b0, beta) = -Var(beta) mean_x

Residuals and fitted values are column expressions, so residual summaries
run on the cluster as well.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.distributions import f_upper_tail, t_quantile, t_two_sided_p

INTERCEPT = "intercept"
# Own part of a predictor, as a share of its standard deviation, below which it counts as collinear.
COLLINEAR = 1e-7
# Share of variance below which covariances alone can't tell a predictor's own part from rounding.
DOUBTFUL = 1e-8
# Standard deviation, as a share of the mean, that rounding can leave in a constant.
CONSTANT = 1e-12

COEFFICIENT_SCHEMA = "term string, estimate double, std_error double, t_value double, p_value double"
FIT_SUMMARY_SCHEMA = (
    "n_used bigint, n_dropped bigint, df_residual bigint, residual_std_error double, r_squared double, "
    "adj_r_squared double, f_statistic double, f_df1 bigint, f_df2 bigint, f_p_value double"
)


@dataclass
class OlsFit:
    """A fitted linear model: what the reports, slopes and predictions need."""

    response: str
    predictors: list[str]
    expressions: dict[str, Column] = field(repr=False)
    n: int
    n_total: int
    aliased: list[bool]
    coef: dict[str, float | None]
    cov: dict[tuple[str, str], float]
    rss: float
    tss: float
    means: dict[str, float]
    mins: dict[str, float | None]
    maxs: dict[str, float | None]

    @property
    def terms(self) -> list[str]:
        return [INTERCEPT, *self.predictors]

    @property
    def p(self) -> int:
        return 1 + sum(1 for a in self.aliased if not a)

    @property
    def df_residual(self) -> int:
        return self.n - self.p

    @property
    def sigma2(self) -> float | None:
        return self.rss / self.df_residual if self.df_residual > 0 else None

    @property
    def n_dropped(self) -> int:
        return self.n_total - self.n

    def variance(self, a: str, b: str) -> float:
        return self.cov.get((a, b), 0.0)

    def std_error(self, term: str) -> float | None:
        if self.coef.get(term) is None or self.sigma2 is None:
            return None
        v = self.variance(term, term)
        return math.sqrt(v) if v >= 0 else None

    def linear_combination(self, weights: Mapping[str, float]) -> tuple[float, float]:
        """Estimate and variance of sum_t w_t b_t (collinear terms count as 0)."""
        est = sum(w * (self.coef.get(t) or 0.0) for t, w in weights.items())
        var = sum(
            wa * wb * self.variance(a, b)
            for a, wa in weights.items()
            for b, wb in weights.items()
            if self.coef.get(a) is not None and self.coef.get(b) is not None
        )
        return est, var

    def fitted(self) -> Column:
        """The fitted value as a column expression over the model's input table."""
        out = F.lit(self.coef[INTERCEPT] or 0.0)
        for name in self.predictors:
            b = self.coef.get(name)
            if b is not None:
                out = out + F.lit(b) * self.expressions[name]
        return out

    def complete_cases(self) -> Column:
        cond = self.expressions[self.response].isNotNull()
        for name in self.predictors:
            cond = cond & self.expressions[name].isNotNull()
        return cond

    def residuals(self, df: DataFrame, name: str = "residual") -> DataFrame:
        """Observed minus fitted value over the rows the model used."""
        return df.where(self.complete_cases()).select((self.expressions[self.response] - self.fitted()).alias(name))


def _expr(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def fit_ols(
    df: DataFrame,
    response: str | Column,
    predictors: Sequence[str] | Mapping[str, Column | str],
    *,
    response_name: str | None = None,
) -> OlsFit:
    """Fit ``response ~ intercept + predictors`` by least squares on complete cases.

    ``predictors`` is a list of column names or a mapping of term name to
    column expression (dummies and products are ordinary expressions).
    Raises ``ValueError`` if no row is complete.
    """
    if isinstance(predictors, Mapping):
        named = {k: _expr(v) for k, v in predictors.items()}
    else:
        named = {k: _expr(k) for k in predictors}
    yname = response_name or (response if isinstance(response, str) else "response")
    exprs = {yname: _expr(response), **named}
    names = list(named)
    variables = [yname, *names]
    complete = F.lit(True)
    for e in exprs.values():
        complete = complete & e.isNotNull()
    # v0 is the response, v1.. the predictors; values of incomplete rows are masked.
    values = df.select(
        complete.alias("_complete"),
        *[F.when(complete, exprs[v]).alias(f"v{i}") for i, v in enumerate(variables)],
    )

    aggs = [F.count(F.lit(1)).alias("n_total"), F.count_if("_complete").alias("n")]
    aggs += [F.avg(f"v{i}").alias(f"m{i}") for i in range(len(variables))]
    for i in range(1, len(variables)):
        aggs += [F.min(f"v{i}").alias(f"lo{i - 1}"), F.max(f"v{i}").alias(f"hi{i - 1}")]
    row = values.agg(*aggs).first()

    n, n_total = int(row["n"]), int(row["n_total"])
    if n == 0:
        raise ValueError("no row has a value for the response and every predictor")
    k = len(variables)
    means = {v: float(row[f"m{i}"]) for i, v in enumerate(variables)}
    centred = values.where("_complete").select(
        *[(F.col(f"v{i}") - F.lit(means[v])).alias(f"d{i}") for i, v in enumerate(variables)]
    )
    cov = _covariances(centred, k, n)
    given = {
        "n": n,
        "n_total": n_total,
        "expressions": exprs,
        "mins": {v: row[f"lo{i}"] for i, v in enumerate(names)},
        "maxs": {v: row[f"hi{i}"] for i, v in enumerate(names)},
    }
    shares = unexplained_parts(cov, [means[v] for v in names])
    if not shares:
        return solve_ols(variables, means=means, cov=cov, **given)

    # Column j of `change` holds how the j-th replaced predictor is made from the centred ones.
    change = np.eye(k - 1)
    for j, (earlier, weights) in shares.items():
        change[earlier, j] = -weights
    replaced = centred
    for j in shares:
        own = sum((F.col(f"d{i + 1}") * F.lit(float(change[i, j])) for i in range(j) if change[i, j]), F.col(f"d{j + 1}"))
        replaced = replaced.withColumn(f"own{j + 1}", own)
    replaced = replaced.select(*[F.col(f"own{i}" if i - 1 in shares else f"d{i}").alias(f"d{i}") for i in range(k)])
    own_cov = _covariances(replaced, k, n)
    for j in shares:
        if own_cov[j + 1, j + 1] <= COLLINEAR**2 * cov[j + 1, j + 1]:
            own_cov[j + 1, :] = own_cov[:, j + 1] = 0.0
    x_means = np.array([means[v] for v in names]) @ change
    fit = solve_ols(variables, means={yname: means[yname], **dict(zip(names, x_means.tolist()))}, cov=own_cov, **given)
    return _in_given_predictors(fit, change, means)


def _covariances(centred: DataFrame, k: int, n: int) -> np.ndarray:
    """Sample covariances of the centred columns d0 to d(k-1), in one pass."""
    sums = centred.agg(
        *[F.sum(F.col(f"d{i}") * F.col(f"d{j}")).alias(f"s{i}_{j}") for i in range(k) for j in range(i, k)]
    ).first()
    cov = np.zeros((k, k))
    if n > 1:
        for i in range(k):
            for j in range(i, k):
                val = sums[f"s{i}_{j}"]
                val = 0.0 if val is None or math.isnan(val) else float(val) / (n - 1)
                cov[i, j] = cov[j, i] = val
    return cov


def unexplained_parts(cov: np.ndarray, means: Sequence[float]) -> dict[int, tuple[list[int], np.ndarray]]:
    """The doubtful predictors, each with the clear ones before it and its weights on them."""
    sd = np.sqrt(np.diag(cov)[1:])
    clear: list[int] = []
    doubtful = {}
    for j in np.flatnonzero(sd > CONSTANT * np.abs(means)).tolist():
        corr = cov[1:, 1:][np.ix_([*clear, j], [*clear, j])] / np.outer(sd[[*clear, j]], sd[[*clear, j]])
        weights = np.linalg.solve(corr[:-1, :-1], corr[:-1, -1])
        if 1.0 - corr[:-1, -1] @ weights < DOUBTFUL:
            doubtful[j] = (list(clear), weights * sd[j] / sd[clear])
        else:
            clear.append(j)
    return doubtful


def _in_given_predictors(fit: OlsFit, change: np.ndarray, means: Mapping[str, float]) -> OlsFit:
    """The fit on replaced predictors, restated for the predictors as they were given."""
    names = fit.predictors
    beta = change @ np.array([fit.coef[v] or 0.0 for v in names])
    to_given = np.eye(len(names) + 1)
    to_given[1:, 1:] = change
    cov = to_given @ np.array([[fit.variance(a, b) for b in fit.terms] for a in fit.terms]) @ to_given.T
    kept = [t for t in fit.terms if fit.coef[t] is not None]
    coef = {v: float(b) if v in kept else None for v, b in zip(names, beta)}
    place = {t: i for i, t in enumerate(fit.terms)}
    return replace(
        fit,
        coef={**coef, INTERCEPT: fit.coef[INTERCEPT]},
        cov={(a, b): float(cov[place[a], place[b]]) for a in kept for b in kept} if fit.cov else {},
        means=dict(means),
    )


def solve_ols(
    variables: Sequence[str],
    *,
    n: int,
    n_total: int,
    means: Mapping[str, float],
    cov: np.ndarray,
    expressions: Mapping[str, Column] | None = None,
    mins: Mapping[str, float | None] | None = None,
    maxs: Mapping[str, float | None] | None = None,
    tol: float = 1e-11,
) -> OlsFit:
    """The fit of the first variable on the others from their means and sample covariances."""
    yname, *names = variables
    # Scaled to correlations, so that predictors in very different units are solved equally well.
    # A constant may keep a trace of variance from rounding its mean; it counts as none.
    cov = np.array(cov)
    flat = np.diag(cov) <= (CONSTANT * np.array([means[v] for v in variables])) ** 2
    flat[0] = False
    cov[flat, :] = cov[:, flat] = 0.0
    scale = np.sqrt(np.diag(cov)[1:])
    scale[scale == 0] = 1.0
    var_y = cov[0, 0]
    cxx = cov[1:, 1:] / np.outer(scale, scale)
    cxy = cov[1:, 0] / scale

    accepted: list[int] = []
    aliased = []
    for j in range(len(names)):
        own = cxx[j, j]
        if own <= 0:
            aliased.append(True)
            continue
        if accepted:
            a = np.array(accepted)
            sub = cxx[np.ix_(a, a)]
            cross = cxx[a, j]
            left = own - cross @ np.linalg.solve(sub, cross)
        else:
            left = own
        if left <= tol * own:
            aliased.append(True)
        else:
            aliased.append(False)
            accepted.append(j)

    coef: dict[str, float | None] = {name: None for name in names}
    covariance: dict[tuple[str, str], float] = {}
    if accepted:
        a = np.array(accepted)
        caa = cxx[np.ix_(a, a)]
        beta = np.linalg.solve(caa, cxy[a])
        explained = float(beta @ cxy[a])
        beta = beta / scale[a]
    else:
        a = np.array([], dtype=int)
        caa = np.zeros((0, 0))
        beta = np.zeros(0)
        explained = 0.0
    rss = float(max((n - 1) * (var_y - explained), 0.0))
    tss = float((n - 1) * var_y)
    xbar = np.array([means[names[j]] for j in accepted])
    b0 = means[yname] - float(xbar @ beta) if accepted else means[yname]
    coef[INTERCEPT] = float(b0)
    for idx, j in enumerate(accepted):
        coef[names[j]] = float(beta[idx])

    p = 1 + len(accepted)
    if n - p > 0:
        sigma2 = rss / (n - p)
        vb = sigma2 * np.linalg.inv(caa) / np.outer(scale[a], scale[a]) / (n - 1) if accepted else np.zeros((0, 0))
        v0 = sigma2 / n + (float(xbar @ vb @ xbar) if accepted else 0.0)
        covariance[(INTERCEPT, INTERCEPT)] = float(v0)
        c0 = -(vb @ xbar) if accepted else np.zeros(0)
        for idx, j in enumerate(accepted):
            covariance[(INTERCEPT, names[j])] = covariance[(names[j], INTERCEPT)] = float(c0[idx])
            for jdx, jj in enumerate(accepted):
                covariance[(names[j], names[jj])] = float(vb[idx, jdx])

    return OlsFit(
        response=yname,
        predictors=names,
        expressions=dict(expressions or {}),
        n=n,
        n_total=n_total,
        aliased=aliased,
        coef=coef,
        cov=covariance,
        rss=rss,
        tss=tss,
        means=dict(means),
        mins=dict(mins or {}),
        maxs=dict(maxs or {}),
    )


def coefficient_rows(fit: OlsFit) -> list[tuple]:
    """(term, estimate, std_error, t_value, p_value) for every term, in order."""
    rows = []
    for term in fit.terms:
        est = fit.coef.get(term)
        se = fit.std_error(term)
        t = est / se if est is not None and se not in (None, 0.0) else None
        p = t_two_sided_p(t, fit.df_residual) if t is not None else None
        rows.append((term, est, se, t, p))
    return rows


def coefficient_table(spark: SparkSession, fit: OlsFit) -> DataFrame:
    """Coefficient tests as a DataFrame (one row per term)."""
    return spark.createDataFrame(coefficient_rows(fit), COEFFICIENT_SCHEMA)


def fit_summary_row(fit: OlsFit) -> tuple:
    n, p = fit.n, fit.p
    dfr = n - p
    sigma2 = fit.sigma2
    rse = math.sqrt(sigma2) if sigma2 is not None else None
    r2 = 1.0 - fit.rss / fit.tss if fit.tss > 0 else None
    adj = 1.0 - (1.0 - r2) * (n - 1) / dfr if r2 is not None and dfr > 0 else None
    if p > 1 and sigma2:
        f = ((fit.tss - fit.rss) / (p - 1)) / sigma2
        fp = f_upper_tail(f, p - 1, dfr)
    else:
        f, fp = None, None
    return (n, fit.n_dropped, dfr, rse, r2, adj, f, p - 1, dfr, fp)


def fit_summary(spark: SparkSession, fit: OlsFit) -> DataFrame:
    """Rows used and dropped, residual error, R squared, adjusted R squared and F test."""
    return spark.createDataFrame([fit_summary_row(fit)], FIT_SUMMARY_SCHEMA)


def t_critical(fit: OlsFit, level: float = 0.95) -> float | None:
    return t_quantile(0.5 + level / 2.0, fit.df_residual)

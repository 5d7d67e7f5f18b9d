"""Operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators import audit
from panelkit.operators.dedup import keep_first
from panelkit.operators.density import histogram, kernel_density
from panelkit.operators.joins import estimated_bytes, fits_broadcast, frequent_first_join, left_join, lookup_join, skew_safe_left_join, split_join, split_keys
from panelkit.operators.quantiles import approx_quantiles, exact_quantiles, order_statistics
from panelkit.operators.regression import coefficient_rows, fit_ols
from panelkit.operators.scaling import standardize
from panelkit.operators.spending import category_spend, conspicuous_index, with_household_total
from panelkit.operators.summaries import group_size_stats, sort_nulls_last, sort_then_look_up, strict_column_summary, top_k


def _rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_left_join_null_safe_suffixes_and_multiplicity(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "k int, name string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "k int, name string")
    got = sorted(_rows(left_join(left, right, "k")), key=str)
    assert got == sorted([(1, "a", "x"), (1, "a", "y"), (None, "b", "z"), (3, "c", None)], key=str)
    assert left_join(left, right, "k").columns == ["k", "name_x", "name_y"]
    sql_like = _rows(left_join(left, right, "k", null_safe=False).where(F.col("k").isNull()))
    assert sql_like == [(None, "b", None)]


def test_left_join_with_differently_named_keys(spark):
    left = spark.createDataFrame([(1, 10), (2, 20)], "household_code long, v int")
    right = spark.createDataFrame([(1, 5)], "household_cd long, size int")
    assert _rows(left_join(left, right, [("household_code", "household_cd")]), "household_code") == [(1, 10, 5), (2, 20, None)]


def test_keep_first_follows_order_and_keeps_null_key(spark):
    df = spark.createDataFrame(
        [("u1", 2, 0), ("u1", 1, 1), ("u2", 1, 2), (None, 1, 3), (None, 2, 4), ("u2", 3, 5)],
        "upc string, ver int, pos int",
    )
    got = sorted(_rows(keep_first(df, "upc", "pos").select("upc", "ver")), key=str)
    assert got == sorted([("u1", 2), ("u2", 1), (None, 1)], key=str)


@pytest.mark.parametrize("mode", ["broadcast", "just_too_large", "split", "plain"])
def test_skew_safe_join_equals_plain_join(spark, mode):
    rnd = random.Random(7)
    # One key holds a third of the facts; others are spread; some keys and a null are unmatched.
    keys = ["hot"] * 300 + [f"k{rnd.randrange(40)}" for _ in range(600)] + [None] * 5 + ["missing"] * 4
    fact = spark.createDataFrame([(k, float(i)) for i, k in enumerate(keys)], "upc string, paid double")
    dim_rows = [("hot", "H")] + [(f"k{i}", f"G{i}") for i in range(0, 40, 2)] + [(None, "N"), ("k2", "dup")]
    dim = spark.createDataFrame(dim_rows, "upc string, grp string")
    expected = sorted(_rows(left_join(fact, dim, "upc")), key=str)
    kwargs = {
        "broadcast": dict(),
        "just_too_large": dict(max_broadcast_bytes=estimated_bytes(dim) - 1, part_rows=50),
        "split": dict(max_broadcast_bytes=0, part_rows=10),
        "plain": dict(max_broadcast_bytes=0, part_rows=10_000),
    }[mode]
    got = sorted(_rows(skew_safe_left_join(fact, dim, "upc", **kwargs)), key=str)
    assert got == expected


@pytest.mark.parametrize("join", [lookup_join, skew_safe_left_join])
def test_large_sides_are_sorted_only_if_they_dont_fit_in_memory(spark, monkeypatch, join):
    fact, dim = spark.range(200).selectExpr("id % 9 AS k", "id AS v"), spark.range(7).selectExpr("id AS k", "2 * id AS w")
    joined = {}
    for most in (1 << 20, 0):
        monkeypatch.setattr("panelkit.operators.joins.MOST_HASHED_BYTES", most)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        try:
            found = join(fact, dim, "k", max_broadcast_bytes=0)
            assert ("SortMergeJoin" in found._jdf.queryExecution().toString()) == (most == 0)
            joined[most] = sorted(_rows(found), key=str)
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert joined[0] == joined[1 << 20] and len(joined[0]) == 200


def test_keys_are_split_by_their_size(spark, monkeypatch):
    fact = spark.createDataFrame([("a",)] * 50 + [(None,)] * 30 + [(str(i),) for i in range(20)], "k string")
    assert sorted(_rows(split_keys(fact, "k", part_rows=20)), key=str) == [("a", 3), (None, 2)]
    assert _rows(split_keys(fact, "k", part_rows=60)) == []
    monkeypatch.setattr("panelkit.operators.joins.MOST_SPLIT_KEYS", 2)
    assert _rows(split_keys(fact, "k", part_rows=1)) == []  # at most two keys: those above half of the rows


def test_a_key_with_few_rows_in_a_thousand_is_spread_over_tasks(spark):
    rows = [(f"k{i % 5000}", i) for i in range(100_000)] + [("hot", i) for i in range(200)]
    fact = spark.createDataFrame(rows, "k string, i int").repartition(4)
    dim = spark.createDataFrame([("hot", 1), ("k7", 2)], "k string, v int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = split_join(fact, dim, "k", split_keys(fact, "k", part_rows=50))
        tasks = joined.where("k = 'hot'").groupBy(F.spark_partition_id()).count().collect()
        matched = joined.where("v IS NOT NULL").groupBy("k").count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(tasks) > 1 and sum(r[1] for r in tasks) == 200
    assert sorted(map(tuple, matched)) == [("hot", 200), ("k7", 20)]


def test_fits_broadcast_measures(spark):
    df = spark.createDataFrame([("x" * 100,)] * 10, "s string")
    assert estimated_bytes(df) >= 1000
    assert fits_broadcast(df, 10_000)
    assert not fits_broadcast(df, 100)


def test_audits(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), (None, "b"), ("c", None), ("c", "c")], "x string, y string")
    assert _rows(audit.duplicate_keys(df, "x"), "x") == [("a", 2), ("c", 2)]
    assert audit.mismatch_count(df, "x", "y").first()[0] == 1
    assert _rows(audit.mismatch_rows(df, "x", "y")) == [("a", "b")]
    assert _rows(audit.missing_counts(df, "x"), "missing") == [(False, 4), (True, 1)]
    assert audit.distinct_count(df, "x").first()[0] == 3
    none_missing = spark.createDataFrame([(1,)], "v int")
    assert _rows(audit.missing_counts(none_missing, "v")) == [(False, 1)]
    by_col = _rows(audit.missing_counts_by_column(df, ["x", "y"]), "column", "missing")
    assert by_col == [("x", False, 4), ("x", True, 1), ("y", False, 4), ("y", True, 1)]
    empty = audit.mismatch_count(df.where("false"), "x", "y")
    assert empty.first()[0] == 0


def test_table_profile(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 3)], "s string, n int")
    got = _rows(audit.table_profile({"t": df}), "position")
    assert got == [("t", "s", "string", 1, 3, 1), ("t", "n", "int", 2, 3, 1)]


def test_summaries(spark):
    df = spark.createDataFrame([("g1", 1.0), ("g1", None), ("g2", 3.0), (None, 5.0), ("g3", 2.0)], "g string, v double")
    top = _rows(top_k(df, "v", 3, tie_breakers=["g"]))
    assert top == [(None, 5.0), ("g2", 3.0), ("g3", 2.0)]
    bottom = _rows(top_k(df, "v", 10, descending=False, tie_breakers=["g"]))
    assert bottom[-1] == ("g1", None)
    assert _rows(sort_nulls_last(df, ["g", "v"]))[-1] == (None, 5.0)
    sizes = group_size_stats(df, "g").first()
    assert (sizes["avg_trips"], sizes["min_trips"], sizes["max_trips"]) == (1.25, 1, 2)
    summary = dict(_rows(strict_column_summary(df, {"v": "v"})))
    assert summary == {"min_v": None, "max_v": None, "mean_v": None}


def test_standardize(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x double")
    got = [r[1] for r in standardize(df, "x").collect()]
    assert got[:3] == pytest.approx([-1.0, 0.0, 1.0]) and got[3] is None
    const = spark.createDataFrame([(4.0,), (4.0,)], "x double")
    assert [r[1] for r in standardize(const, "x").collect()] == [None, None]


def test_index_hand_checked_case(spark):
    # household, group, rating, paid: lines after the joins.
    lines = spark.createDataFrame(
        [
            (1, "WINE", 6.0, 30.0),
            (1, "WINE", 4.0, 10.0),
            (1, "SOAP", 1.0, 10.0),
            (2, "SOAP", 1.0, 0.0),
            (3, "WINE", 6.0, None),
            (3, "SOAP", 1.0, 5.0),
            (None, "WINE", 4.0, 8.0),
        ],
        "household_code long, product_group_descr string, rating_avg double, total_price_paid double",
    )
    expenses = with_household_total(category_spend(lines))
    index = dict(_rows(conspicuous_index(expenses)))
    assert index[1] == pytest.approx(4.2)
    assert index[2] is None
    assert index[3] is None
    assert index[None] == pytest.approx(4.0)
    assert 4 not in index


def _numpy_quantile(values, q):
    return float(np.quantile(np.array(values), q))


def test_exact_quantiles_match_sorting(spark):
    rnd = random.Random(3)
    values = [rnd.gauss(0, 1) for _ in range(3000)] + [0.5] * 500 + [1e6, -1e6]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "r double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0, 0.013]
    for kwargs in (dict(), dict(buckets=8, collect_limit=50)):
        n, lo, hi, qs = exact_quantiles(df, "r", probs, **kwargs)
        assert n == len(values) and lo == min(values) and hi == max(values)
        assert qs == pytest.approx([_numpy_quantile(values, q) for q in probs], rel=1e-12, abs=1e-12)


def test_exact_quantiles_with_values_on_bucket_edges(spark):
    # Small integers repeat and fall on bucket boundaries; a bucket's count
    # must still be the number of values between its min and max.
    values = [float(i % 29) for i in range(2000)] + [-3.0, 57.0]
    df = spark.createDataFrame([(v,) for v in values], "r double")
    probs = [0.1, 0.25, 0.5, 0.75, 0.9, 0.999]
    for kwargs in (dict(buckets=7, collect_limit=5), dict(buckets=2, collect_limit=1)):
        n, _, _, qs = exact_quantiles(df, "r", probs, **kwargs)
        assert n == len(values)
        assert qs == pytest.approx([_numpy_quantile(values, q) for q in probs], rel=1e-12, abs=1e-12)


def test_quantiles_take_two_scans_however_many_are_asked_for(spark):
    values = np.random.default_rng(4).lognormal(size=60_000).round(4)
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    df = spark.createDataFrame([(float(v),) for v in values], "r double").mapInPandas(counted, "r double")
    probs = [i / 20 for i in range(21)]
    _, _, _, got = exact_quantiles(df, "r", probs, collect_limit=1000)
    assert got == pytest.approx(np.quantile(values, probs).tolist(), rel=1e-12)
    assert reads.value == 2 * len(values)


def test_ranks_outside_their_bracket_are_still_found(spark):
    df = spark.createDataFrame([(float(i),) for i in range(500)], "x double")
    wrong = [10.0, 20.0, 400.0, 410.0]
    got = order_statistics(df, "x", [0, 15, 250, 499], n=500, vmin=0.0, vmax=499.0, marks=wrong, collect_limit=10)
    assert got == {0: 0.0, 15: 15.0, 250: 250.0, 499: 499.0}


def test_approx_quantiles_rank_error(spark):
    values = list(range(10_000))
    df = spark.createDataFrame([(float(v),) for v in values], "r double")
    row = approx_quantiles(df, "r", [0.25, 0.5, 0.75]).first()
    assert row["min"] == 0.0 and row["max"] == 9999.0
    for q, got in zip([0.25, 0.5, 0.75], row["q"]):
        assert abs(got - q * 10_000) <= 0.01 * 10_000


def test_histogram_against_brute_force(spark):
    values = [3, 3, 4, 8, 8, 8, 19, 27, 27, 30, None]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = _rows(histogram(df, "x", bins=30), "bin")
    vals = [v for v in values if v is not None]
    lo, hi = min(vals), max(vals)
    w = (hi - lo) / 29
    origin = w / 2 + math.floor((lo - w / 2) / w) * w
    assert got[0][1] == pytest.approx(origin)
    assert sum(r[3] for r in got) == len(vals)
    for b, xmin, xmax, count in got:
        brute = sum(1 for v in vals if (xmin < v <= xmax) or (b == 1 and v == xmin))
        assert count == brute
    assert got[-1][1] < hi <= got[-1][2]
    const = spark.createDataFrame([(5,), (5,)], "x int")
    assert [r[3] for r in histogram(const, "x").collect()] == [2]


def test_kernel_density_against_brute_force(spark):
    rnd = random.Random(11)
    values = [rnd.choice([3, 4, 6, 8, 19, 27]) for _ in range(500)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = _rows(kernel_density(df, "x", points=64), "point")
    vals = np.array([v for v in values if v is not None], float)
    n = len(vals)
    sd = vals.std(ddof=1)
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    h = 0.9 * min(sd, (q3 - q1) / 1.34) * n ** -0.2
    xs = np.linspace(vals.min(), vals.max(), 64)
    dens = [np.exp(-0.5 * ((x - vals) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi)) for x in xs]
    assert [r[0] for r in got] == list(range(1, 65))
    assert [r[1] for r in got] == pytest.approx(list(xs), rel=1e-12)
    assert [r[2] for r in got] == pytest.approx(dens, rel=1e-9)


def test_ols_matches_lstsq_and_flags_collinear_terms(spark):
    rnd = np.random.default_rng(5)
    n = 400
    x1 = rnd.normal(size=n)
    x2 = rnd.integers(1, 5, size=n).astype(float)
    x3 = 2 * x1 - x2  # exactly collinear with earlier terms
    y = 1.5 + 0.7 * x1 - 0.2 * x2 + rnd.normal(scale=0.5, size=n)
    rows = [(float(a), float(b), float(c), float(d)) for a, b, c, d in zip(x1, x2, x3, y)]
    rows += [(None, 1.0, 1.0, 1.0), (1.0, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y double")
    fit = fit_ols(df, "y", ["x1", "x2", "x3"])
    assert fit.n == n and fit.n_dropped == 2 and fit.p == 3
    X = np.column_stack([np.ones(n), x1, x2])
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    res = y - X @ beta
    s2 = res @ res / (n - 3)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(X.T @ X)))
    table = coefficient_rows(fit)
    assert [r[0] for r in table] == ["intercept", "x1", "x2", "x3"]
    assert [r[1] for r in table[:3]] == pytest.approx(list(beta), rel=1e-9)
    assert [r[2] for r in table[:3]] == pytest.approx(list(se), rel=1e-9)
    assert table[3][1:] == (None, None, None, None)
    resid = [r[0] for r in fit.residuals(df).collect()]
    assert sorted(resid) == pytest.approx(sorted(res), abs=1e-9)


def test_ols_without_complete_rows_is_an_error(spark):
    df = spark.createDataFrame([(None, 1.0), (2.0, None)], "x double, y double")
    with pytest.raises(ValueError):
        fit_ols(df, "y", ["x"])


def test_skew_safe_join_with_hot_null_key(spark):
    keys = [None] * 200 + ["a"] * 10 + ["b"] * 5
    fact = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i int")
    dim = spark.createDataFrame([(None, "N"), ("a", "A")], "k string, v string")
    expected = sorted(_rows(left_join(fact, dim, "k")), key=str)
    got = sorted(_rows(skew_safe_left_join(fact, dim, "k", max_broadcast_bytes=0, part_rows=50)), key=str)
    assert got == expected


def test_only_rows_of_rare_keys_are_shuffled(spark):
    keys = [None] * 200 + ["a"] * 90 + ["b"] * 5 + ["c"] * 60 + ["d"] * 7
    fact = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i int")
    dim = spark.createDataFrame([(None, "N"), ("a", "A"), ("a", "B"), ("b", "B"), ("e", "E")], "k string, v string")
    expected = sorted(_rows(left_join(fact, dim, "k", how="inner")), key=str)
    for bound in (0, None):
        assert sorted(_rows(frequent_first_join(fact, dim, "k", max_broadcast_bytes=bound)), key=str) == expected
    assert len(expected) == 200 + 2 * 90 + 5


def test_sort_spreads_a_hot_key_over_partitions(spark):
    from pyspark.sql import functions as F

    rows = [(1, "x")] * 3000 + [(i, "y") for i in range(2, 200)]
    df = spark.createDataFrame(rows, "t int, u string").repartition(8)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sorted_df = sort_nulls_last(df, ["t", "u"])
        sizes = sorted_df.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(r[1] for r in sizes) < 3000
    assert [r.t for r in sorted_df.collect()] == sorted(r[0] for r in rows)


def test_tied_rows_keep_their_order_when_the_input_order_changes(spark):
    rows = [(i % 3, f"v{i % 40}") for i in range(400)] + [(None, None)] * 5
    forward = spark.createDataFrame(rows, "k int, v string")
    backward = spark.createDataFrame(rows[::-1], "k int, v string").repartition(5)
    got = _rows(sort_nulls_last(forward, ["k"]))
    assert got == _rows(sort_nulls_last(backward, ["k"]))
    assert sorted(got, key=str) == sorted(rows, key=str)


def test_density_with_one_far_outlier(spark):
    values = np.append(np.random.default_rng(2).normal(10, 3, size=4000), 1e7)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    found = kernel_density(df, "x", points=64).orderBy("point").collect()
    q1, q3 = np.quantile(values, [0.25, 0.75])
    h = 0.9 * min(values.std(ddof=1), (q3 - q1) / 1.34) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 64)
    z = (grid[:, None] - values) / h
    expected = np.exp(-0.5 * z * z).sum(axis=1) / (len(values) * h * math.sqrt(2 * math.pi))
    assert [r.density for r in found] == pytest.approx(expected.tolist(), rel=1e-9, abs=1e-300)


def test_nearly_collinear_predictors_are_both_fitted(spark):
    rng = np.random.default_rng(6)
    x1 = rng.normal(size=500)
    x2 = x1 + 1e-4 * rng.normal(size=500)
    y = 1 + x1 + 2 * x2 + 1e-6 * rng.normal(size=500)
    rows = [(float(a), float(b), float(c), float(a + b)) for a, b, c in zip(x1, x2, y)]
    fit = fit_ols(spark.createDataFrame(rows, "x1 double, x2 double, y double, both double"), "y", ["x1", "x2", "both"])
    expected = np.linalg.lstsq(np.column_stack([np.ones(500), x1, x2]), y, rcond=None)[0]
    assert [fit.coef[t] for t in ("intercept", "x1", "x2")] == pytest.approx(expected.tolist(), rel=1e-4)
    assert fit.coef["both"] is None


@pytest.mark.parametrize("gap", [1e-5, 1e-6])
def test_predictors_a_millionth_apart_match_a_direct_solution(spark, gap):
    rng = np.random.default_rng(8)
    x1, x3 = 50 + rng.normal(size=400), rng.normal(size=400)
    x2 = x1 + gap * rng.normal(size=400)
    y = 3 + x1 + x2 - x3 + 1e-3 * rng.normal(size=400)
    columns = {"x1": x1, "same": 2 * x1 + 1, "x2": x2, "x3": x3, "sum": x2 + x3, "y": y}
    rows = [tuple(float(v) for v in r) for r in zip(*columns.values())]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` double" for c in columns))
    fit = fit_ols(df, "y", ["x1", "same", "x2", "x3", "sum"])
    design = np.column_stack([np.ones(400), x1 - x1.mean(), x2 - x1, x3])  # the same model, well conditioned
    b, rss, _, _ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rss[0] / 396)
    assert [fit.coef[t] for t in ("x1", "x2", "x3")] == pytest.approx([b[1] - b[2], b[2], b[3]], rel=1e-4)
    assert fit.coef["same"] is None and fit.coef["sum"] is None and fit.df_residual == 396
    assert [fit.std_error(t) for t in ("x2", "x3")] == pytest.approx(errors[2:].tolist(), rel=1e-4)
    assert fit.rss == pytest.approx(rss[0], rel=1e-4)


def test_density_grid_ends_exactly_at_the_maximum(spark):
    df = spark.createDataFrame([(0.1,), (0.7,), (2.3,), (0.3,)], "x double")
    xs = [r[1] for r in kernel_density(df, "x", points=512).orderBy("point").collect()]
    assert xs[0] == 0.1 and xs[-1] == 2.3


def test_histogram_edges_keep_to_a_boundary(spark):
    df = spark.createDataFrame([(float(x),) for x in (3, 4, 4, 7, 12)], "x double")
    rows = histogram(df, "x", bins=10, boundary=0.25).orderBy("bin").collect()
    edges = [r.xmin for r in rows] + [rows[-1].xmax]
    assert edges[0] <= 3 < edges[1] and edges[-2] < 12 <= edges[-1] and sum(r["count"] for r in rows) == 5
    assert all(abs(e - 0.25 - round(e - 0.25)) < 1e-9 for e in edges)


@pytest.mark.parametrize("bound", ["10485760b", "-1"])
def test_sorted_rows_get_their_texts_in_place(spark, bound):
    names = spark.createDataFrame([(0, None), (1, "a"), (2, "b")], "number bigint, name string")
    rows = spark.range(300).select((F.col("id") % 7).alias("k"), (F.col("id") % 3).alias("number"), "id").repartition(5)
    rows = rows.withColumn("k", F.when(F.col("k") > 0, F.col("k")))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", bound)
    try:
        got = sort_then_look_up(rows, ["k"], {"number": names}).select("k", "id", "name").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [r.k for r in got] == sorted((r.k for r in got), key=lambda k: (k is None, k or 0))
    assert sorted(r.id for r in got) == list(range(300))
    assert all(r.name == (None, "a", "b")[r.id % 3] for r in got)

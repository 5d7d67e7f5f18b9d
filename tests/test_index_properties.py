"""The index path against a plain-Python computation on random lines with odd values."""

from __future__ import annotations

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelkit.operators.spending import category_spend, conspicuous_index, with_household_total

HOUSEHOLDS = st.one_of(st.none(), st.integers(1, 4))
GROUPS = st.one_of(st.none(), st.sampled_from(["WINE", "SOAP", "CAVIAR"]))
PRICES = st.one_of(st.none(), st.sampled_from([0.0, -2.5, 1.0, 3.25, 10.0, 100.5]))
RATINGS = st.sampled_from([1.0, 2.5, 4.0, 6.0, 7.0])
LINES = st.lists(st.tuples(HOUSEHOLDS, GROUPS, RATINGS, PRICES), min_size=1, max_size=25)


def brute_force(lines):
    groups = defaultdict(list)
    for h, g, r, p in lines:
        groups[(h, g)].append((r, p))
    spend, rating = {}, {}
    for key, rows in groups.items():
        prices = [p for _, p in rows]
        spend[key] = None if any(p is None for p in prices) else sum(prices)
        rating[key] = sum(r for r, _ in rows) / len(rows)
    totals = {}
    for (h, _), s in spend.items():
        if h not in totals:
            totals[h] = 0.0
        totals[h] = None if totals[h] is None or s is None else totals[h] + s
    index = {}
    for h in totals:
        terms = []
        for (hh, g), s in spend.items():
            if hh != h:
                continue
            t = totals[h]
            share = None if s is None or t is None or t == 0 else s / t
            terms.append(None if share is None else share * rating[(hh, g)])
        index[h] = None if any(t is None for t in terms) else sum(terms)
    return index


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_index_matches_brute_force(spark, lines):
    df = spark.createDataFrame(
        lines, "household_code long, product_group_descr string, rating_avg double, total_price_paid double"
    )
    got = {r[0]: r[1] for r in conspicuous_index(with_household_total(category_spend(df))).collect()}
    expected = brute_force(lines)
    assert set(got) == set(expected)
    for h, v in expected.items():
        if v is None:
            assert got[h] is None
        else:
            assert got[h] is not None and math.isclose(got[h], v, rel_tol=1e-9, abs_tol=1e-9)

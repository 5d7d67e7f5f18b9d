"""Hard negatives against brute force with whole numbers of any size, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import hard_negatives
from panelkit.llm.hard_negatives import PackedVectors, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string, positives int"


def expected(rows, is_anchor, positives=5, negatives=3):
    known = {}
    for i, v, label in rows:
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            known[i] = min(known.get(i, (label, v)), (label, v))
    whole = {i: [math.floor(256 * x) for x in v] for i, (_, v) in known.items()}
    out = set()
    for a in filter(is_anchor, known):
        scored = sorted((-sum(x * y for x, y in zip(whole[a], whole[j])), j) for j in known if j != a)
        same = [(-s, j) for s, j in scored if known[j][0] == known[a][0]][:positives]
        for p_score, p in same:
            good = [(-s, j) for s, j in scored if known[j][0] != known[a][0] and 50 * p_score <= -100 * s <= 95 * p_score]
            out |= {(a, p, k, j, p_score, s) for k, (s, j) in enumerate(good[:negatives], 1)}
    return out


def mined(spark, rows, every=3):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % every == 0).collect()]


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors near a few centres, with ties, copies and rows that can't take part."""
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((5, 12)) + 0.8
    made = []
    for i in range(150):
        v = centres[i % 5] + 0.6 * rng.standard_normal(12)
        made.append((i, np.float32(v / np.linalg.norm(v)).tolist(), i % 4))
    made += [(150 + i, made[i][1], i % 3) for i in range(6)]
    odd = [(200, None, 1), (201, [], 1), (202, [float("nan")] * 12, 1), (203, [None] + [1.0] * 11, 1), (204, made[0][1], None), (None, made[0][1], 1)]
    return [*made, *odd, (205, [0.0] * 12, 2), (206, [1.0, 0.5], 0)]


@pytest.mark.parametrize("tile", [16_384, 40])
def test_negatives_equal_brute_force(spark, rows, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "TILE_CANDIDATES", tile)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", tile)
    found, wanted = mined(spark, rows), expected(rows, lambda i: i % 3 == 0)
    assert len(wanted) > 300 and len(found) == len(wanted) and set(found) == wanted


def test_a_repeated_id_counts_once_with_its_least_row(spark, rows):
    again = [*rows[:60], *rows[:9], (3, rows[40][1], 0), (6, rows[41][1], 3)]
    found = mined(spark, again)
    assert len(found) == len(set(found)) and set(found) == expected(again, lambda i: i % 3 == 0)


def test_large_components_take_part(spark):
    big = [(0, [2.0**20, 1.0], 1), (1, [2.0**20, -1.0], 1), (2, [2.0**19, 5.0], 2), (3, [0.5, 0.5], 2), (4, [0.7, 0.4], 1), (5, [3000.0, 0.0], 2), (6, [0.4, 0.4], 1)]
    assert set(mined(spark, big)) == expected(big, lambda i: i % 3 == 0) != set()


def test_packed_fields_give_exact_scores():
    rng = np.random.default_rng(1)
    for most, dims, fields in ((3, 8, 5), (256, 64, 2), (300, 5_000, 1), (2**26, 64, 0)):
        x, y = (rng.integers(-most, most + 1, (n, dims)).astype(float) for n in (7, 4))
        x[0, 0] = y[0, 0] = -most
        packed = PackedVectors(x, most)
        assert packed.fields == fields
        assert (packed.scores(y) == y.astype(np.int64) @ x.T.astype(np.int64)).all()


def test_an_empty_table_has_no_negatives(spark):
    assert mined(spark, []) == []

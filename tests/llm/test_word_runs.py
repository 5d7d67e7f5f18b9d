"""Periodic runs against a comparison of all places at all distances, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from panelkit.llm import word_runs
from panelkit.llm.word_runs import PRIME, find_word_runs, transform


def all_runs(words):
    """(start, length, smallest period) of every run, found by trying each period at each place."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            start = at
            while at + q < len(words) and words[at] == words[at + q]:
                at += 1
            if at - start + q >= max(12, 2 * q):
                found.setdefault((start, at - start + q), q)
            at += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def report(text):
    words = text.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if text else []
    words = [w for w in words if w]
    runs = all_runs(words)
    best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
    kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
    lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    return (len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None, sha(lines), sha(" ".join(kept)))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that fall into repetition, some of them several times over, with odd ones between."""
    draw, out = random.Random(3), [None, "", " \t\n", "word", "a " * 500, "ab\tab\n" * 40, "é x " * 9, "Go go " * 20]
    for size in [5, 11, 12, 13, 40, 90, 300, 700] * 8:
        words = [draw.choice("a b c über Δ don't".split() if draw.random() < 0.3 else [f"w{k}" for k in range(90)]) for _ in range(size)]
        for _ in range(draw.randrange(4)):
            start, period = draw.randrange(size), draw.randrange(1, size // 2 + 1)
            stop = min(size, start + period * draw.randrange(2, 6) + draw.randrange(3))
            words[start:stop] = [words[start + (i - start) % period] for i in range(start, stop)]
        out.append("  ".join(words))
    return [*out, out[-1], out[-1], out[-2] + "\x0b" + out[-2]]


@pytest.mark.parametrize("batch_bytes", [1 << 20, 1_000])
def test_runs_equal_brute_force(spark, texts, monkeypatch, batch_bytes):
    monkeypatch.setattr(word_runs, "BATCH_BYTES", batch_bytes)
    rows = [(i if i != 9 else None, "x", text, i) for i, text in enumerate(texts)] + [(5, "y", texts[5], 0)]
    found = find_word_runs(spark.createDataFrame(rows, "doc_id bigint, start string, text string, period int").repartition(3)).collect()
    assert {tuple(r) for r in found} == {(doc_id, *report(text)) for doc_id, _, text, _ in rows}
    assert len(found) == len(rows)


def test_long_blocks_are_found_by_their_beginning(monkeypatch):
    monkeypatch.setattr(word_runs, "MOST_POINTS", 64)
    rng = np.random.default_rng(2)
    words = np.concatenate([rng.integers(0, 900, 50), np.tile(rng.integers(0, 900, 400), 3), rng.integers(0, 900, 70)])
    assert word_runs.find_runs(words, np.array([0, len(words)])).tolist() == [[s, s + n, q] for s, n, q in all_runs(words.tolist())] != []


@pytest.mark.parametrize("points", [8, 64, 128, 8192])
def test_the_transform_is_exact(points):
    x = np.random.default_rng(points).integers(-PRIME // 2, PRIME // 2, (2, points))
    back = transform(transform(x.astype(float), points), points, inverse=True).astype(np.int64)
    assert ((back - x * points) % PRIME == 0).all()


def test_an_empty_table_gives_no_rows(spark):
    assert find_word_runs(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0

"""Repeated strings against a dictionary of all strings, on made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from panelkit.llm import repeated_text
from panelkit.llm.repeated_text import LENGTH, remove_repeated_text


def expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        out.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages of all lengths around 200 bytes, with copies, loops and odd ones."""
    draw = random.Random(11)
    words = [f"w{k}é" if k % 9 == 0 else f"word{k}" for k in range(400)]
    say = lambda n: " ".join(draw.choice(words) for _ in range(n))
    shared = [say(n) for n in (20, 30, 33, 36, 60, 200)]
    made = []
    for i in range(120):
        parts = [say(draw.randrange(1, 60)) for _ in range(3)]
        for passage in draw.sample(shared, draw.randrange(3)):
            cut = draw.randrange(8)
            parts.insert(draw.randrange(4), passage[cut:] if i % 2 else passage[: len(passage) - cut])
        made.append(" ".join(parts))
    edited = made[3][:150] + "#" + made[3][150:420] + "#" + made[3][421:]
    return [*made, edited, made[3], made[5], made[5], "a" * 500, "ab" * 300, "x" * 199, "y" * 200, "y" * 200, None, "", "z" * 200, shared[5] * 3]


@pytest.mark.parametrize("limits", [{}, {"MOST_KINDS": 3}, {"SORTED_SUFFIXES": 1}])
def test_what_is_left_equals_brute_force(spark, texts, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(repeated_text, name, value)
    rows = [(i if i % 50 else None, text, i, "x") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, row bigint, lead string").repartition(5)
    found = [tuple(r) for r in remove_repeated_text(table).collect()]
    wanted = [(r[0], *e) for r, e in zip(rows, expected(texts))]
    assert sorted(found, key=str) == sorted(wanted, key=str)


def test_a_text_longer_than_a_segment(spark, monkeypatch):
    draw = random.Random(5)
    long = "".join(draw.choice("abcdefgh ") for _ in range(repeated_text.SEGMENT + 5_000))
    texts = [long, long[repeated_text.SEGMENT - 700 : repeated_text.SEGMENT + 300], long[-300:], "-" + long[:250]]
    found = remove_repeated_text(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == [
        (len(long), 1_000 + 300 + 250, 3, hashlib.sha256((long[250 : repeated_text.SEGMENT - 700] + long[repeated_text.SEGMENT + 300 : -300]).encode()).hexdigest()),
        (1_000, 1_000, 1, hashlib.sha256().hexdigest()),
        (300, 300, 1, hashlib.sha256().hexdigest()),
        (251, 250, 1, hashlib.sha256(b"-").hexdigest()),
    ]


def test_an_empty_table_gives_no_rows(spark):
    assert remove_repeated_text(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0

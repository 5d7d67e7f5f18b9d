"""Runs of words that repeat with a period, as stuck generators and copied list items leave them.

A run is a stretch of words in which every word equals the one ``period`` places
before it, for at least two periods.  Periods may be as long as half a text, so
comparing all pairs of places is out of the question.  Instead, for each
doubling of the period, the text is cut into blocks half as long.  A block lies
in a run if it occurs again a period later, that is, if the sum of squared
differences between the block and the text there is zero.  A convolution gives
these sums for all distances at once.  It is calculated in whole numbers modulo
a prime (a number-theoretic transform), so a real repetition is never missed;
the distances found are seeds, which are then extended word by word.

The texts of a batch are joined with marks between them that equal nothing, so
thousands of short texts are searched together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelkit.llm.words import text_words

#: Transforms work modulo this prime, which has roots of unity for every power of two up to 2^20.
PRIME, ROOT, MOST_POINTS = 7 * 2**20 + 1, 3, 1 << 20
#: Points of a transform that is done as one matrix product; longer ones are put together from those.
MATRIX_POINTS = 64
#: Numbers that are transformed at once, and texts that are searched at once, in bytes.
BATCH_POINTS, BATCH_BYTES = 1 << 15, 1 << 20
LEAST_LENGTH = 12

_REPORT = (
    "doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
    "runs_sha256 string, collapsed_sha256 string"
)


def _reduced(x: np.ndarray) -> np.ndarray:
    """Whole numbers below 2^53 modulo PRIME, from about -PRIME / 2 to PRIME / 2; multiples of PRIME give exactly 0."""
    x -= np.rint(x * (1.0 / PRIME)) * PRIME
    return x


@lru_cache(maxsize=64)
def _powers(points: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """The matrix of w^(row * column), w being a root of unity of order ``points``."""
    w = pow(ROOT, (PRIME - 1) // points * (-1 if inverse else 1), PRIME)
    powers = np.array([pow(w, k, PRIME) for k in range(min(points, (rows - 1) * (columns - 1) + 1))], float)
    return _reduced(powers[np.outer(np.arange(rows), np.arange(columns)) % points])


def transform(x: np.ndarray, n: int, *, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row, filled up to ``n`` points; the inverse isn't divided by ``n``."""
    if n <= MATRIX_POINTS:
        return _reduced(x @ _powers(n, n, n, inverse)[: x.shape[1]])
    x = np.pad(x, ((0, 0), (0, n - x.shape[1])))
    a, b = MATRIX_POINTS, n // MATRIX_POINTS
    first = _reduced(np.tensordot(x.reshape(-1, a, b), _powers(a, a, a, inverse), (1, 0)))  # row, place in b, frequency in a
    turned = _reduced(first.transpose(0, 2, 1) * _powers(n, a, b, inverse))
    return transform(turned.reshape(-1, b), b, inverse=inverse).reshape(-1, a, b).transpose(0, 2, 1).reshape(-1, n)


def block_matches(values: np.ndarray, block: int, stride: int, nearest: int, farthest: int) -> tuple[np.ndarray, np.ndarray]:
    """(distance, start) of all blocks that occur again ``nearest`` to ``farthest`` places later, in this order.

    Blocks start at every ``stride``-th place.  ``values`` are below PRIME / 2 in size.
    """
    n, found = len(values), []
    size = min(block, MOST_POINTS // 4)  # of a longer block, the beginning has to do
    points = 1 << int(size + min(2 * size, farthest - nearest + 1) - 1).bit_length()
    step = points - size + 1
    padded = np.concatenate([values, np.zeros(farthest + points + size)])
    squares = np.concatenate([[0.0], np.cumsum(_reduced(padded * padded))])
    starts = np.arange(0, max(0, n - block - nearest + 1), stride)
    rows = max(1, BATCH_POINTS // points)
    for first in range(0, len(starts), rows):
        at = starts[first : first + rows]
        # The inverse transform is that of the block backwards, so that the product correlates.
        blocks = transform(padded[at[:, None] + np.arange(size)], points, inverse=True)
        own = squares[at + size] - squares[at]
        for near in range(nearest, farthest + 1, step):
            windows = padded[at[:, None] + near + np.arange(points)]
            products = transform(_reduced(transform(windows, points) * blocks), points, inverse=True)
            distances = np.arange(near, min(near + step, farthest + 1))
            to = at[:, None] + distances
            there = squares[to + size] - squares[to]
            # Sum of (x - y)^2; the inverse transform is too large by the number of points.
            sums = _reduced(_reduced(own[:, None] + there) * points - 2 * products[:, : len(distances)])
            row, shift = np.nonzero((sums == 0) & (to < n))
            found.append((distances[shift], at[row]))
    distances, at = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
    order = np.lexsort((at, distances))
    return distances[order], at[order]


def _equal_steps(words: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
    """How many words in a row, from ``at`` in steps of 1 or -1, equal those ``distance`` later."""
    count, active, width = np.zeros(len(at), np.int64), np.arange(len(at)), 4
    while len(active):
        places = (at[active] + step * count[active])[:, None] + step * np.arange(width)
        later = places + distance[active][:, None]
        inside = (places >= 0) & (later < len(words))
        same = inside & (words[np.where(inside, places, 0)] == words[np.where(inside, later, 0)])
        run = np.where(same.all(axis=1), width, np.argmin(same, axis=1))
        count[active] += run
        active = active[run == width]
        width = min(2 * width, max(4, BATCH_POINTS // max(1, len(active))))
    return count


def find_runs(words: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """(start, end, period) of all runs of at least LEAST_LENGTH words, sorted by start, end and period.

    ``words`` holds a number for each word, equal for equal words; text i has
    ``words[cuts[i]:cuts[i + 1]]``, and no run crosses a cut.
    """
    sizes = np.diff(cuts)
    found = np.zeros((0, 3), np.int64)
    # Blocks of 4 words find periods to 6 if they overlap, as a run is at least 12 words long.
    scales, block = [(4, 2, 1, 6)], 4
    while 2 * (2 * block - 1) <= sizes.max(initial=0):
        scales.append((block, block, 2 * block - 1, 4 * block - 2))
        block *= 2
    for block, stride, nearest, farthest in scales:
        texts = np.flatnonzero(sizes >= max(LEAST_LENGTH, 2 * nearest))
        if not len(texts):
            continue
        lengths = sizes[texts] + 1
        ends = np.cumsum(lengths)
        shift = np.repeat(cuts[texts] - (ends - lengths), lengths)
        places = np.arange(ends[-1]) + shift
        own = words[np.minimum(places, len(words) - 1)].copy()
        own[ends - 1] = -1 - np.arange(len(ends))  # the marks between texts
        draws = (own.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)
        values = draws.astype(float) - 2.0**21
        distance, at = block_matches(values, block, stride, nearest, min(farthest, int(sizes.max()) // 2))
        # Blocks next to each other that match at one distance belong together.
        opens = np.ones(len(at), bool)
        opens[1:] = (distance[1:] != distance[:-1]) | (at[1:] != at[:-1] + stride)
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(at)) - 1
        period, low, high = distance[first], at[first], at[last[: len(first)]] + block
        likely = high - low + 2 * (stride - 1) >= np.maximum(period, LEAST_LENGTH - period)
        likely &= ~_inside_multiples(found, places[low], places[np.minimum(high, len(places) - 1)] + period, period)
        period, low = period[likely], low[likely]
        before = _equal_steps(own, low - 1, period, -1)
        start, end = low - before, low + _equal_steps(own, low, period, 1) + period
        long = end - start >= np.maximum(2 * period, LEAST_LENGTH)
        start, end, period = start[long], end[long], period[long]
        found = np.concatenate([found, np.stack([places[start], places[start] + end - start, period], axis=1)])
        found = found[np.lexsort(found.T[::-1])]
        # A stretch found again with a multiple of its period is the same run.
        keep = np.ones(len(found), bool)
        keep[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
        found = found[keep]
    return found


def _inside_multiples(runs: np.ndarray, low: np.ndarray, high: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether each stretch lies in a known run whose period divides its own, so that it can't be a new run."""
    if not len(runs):
        return np.zeros(len(low), bool)
    farthest = np.maximum.accumulate(runs[:, 1])
    holder = np.flatnonzero(runs[:, 1] == farthest)  # the run that reaches farthest, for each place in the list
    at = np.searchsorted(runs[:, 0], low, "right") - 1
    run = runs[holder[np.maximum(np.searchsorted(holder, at, "right") - 1, 0)]]
    return (at >= 0) & (run[:, 0] <= low) & (run[:, 1] >= high) & (period % run[:, 2] == 0)


def _report(column: pa.Array) -> dict[str, list]:
    """The runs and the collapsed text of each text."""
    words = text_words(column)
    runs = find_runs(words.ids, words.cuts)
    drops = np.zeros(len(words.ids) + 1, np.int64)
    np.add.at(drops, runs[:, 0] + runs[:, 2], 1)
    np.add.at(drops, runs[:, 1], -1)
    kept = np.cumsum(drops)[:-1] == 0
    out: dict[str, list] = {name.split()[0]: [] for name in _REPORT.split(", ")[1:]}
    bounds = np.searchsorted(runs[:, 0], words.cuts)
    for i, text in enumerate(words.joined(kept)):
        own = runs[bounds[i] : bounds[i + 1]] - [words.cuts[i], words.cuts[i], 0]
        own[:, 1] -= own[:, 0]
        own = own[np.lexsort((own[:, 2], own[:, 0]))]
        best = own[np.lexsort((own[:, 2], own[:, 0], -own[:, 1]))[0]].tolist() if len(own) else [None] * 3
        lines = "".join("%d,%d,%d\n" % tuple(run) for run in own.tolist())
        values = (len(own), *best, 1000 * best[1] // best[2] if len(own) else None, _sha256(lines.encode()), _sha256(text))
        for column_values, value in zip(out.values(), values, strict=True):
            column_values.append(value)
    return out


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def find_word_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every whole text, and a digest of the text without the repetitions.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are ignored.
    Words are what lies between the ASCII blanks.  A run has at least 12 words
    and at least two periods, its period is the smallest one, and no word next to
    it would continue it.  Collapsing keeps the first period of each run.

    Returns one row per input row: doc_id, n_runs; start (word number from 0),
    length, period and exponent_milli (1000 lengths a period) of the longest run,
    ties to the first and then to the shorter period, null without a run;
    runs_sha256, of a line ``start,length,period`` for each run; and
    collapsed_sha256, of the words kept, joined by a space.  A text that is null,
    empty or blank has no words.  Repeated rows and null ids are returned like
    any others.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("")
            first, held = 0, 0
            for i, size in enumerate(pa.compute.binary_length(texts).to_pylist() + [None]):
                if i > first and (size is None or held + size > BATCH_BYTES):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[first:i], *map(pa.array, (report := _report(texts[first:i])).values(), _TYPES)],
                        names=["doc_id", *report],
                    )
                    first, held = i, 0
                held += size or 0

    return docs.select("doc_id", "text").mapInArrow(search, _REPORT)


_TYPES = [pa.int64()] * 5 + [pa.string()] * 2

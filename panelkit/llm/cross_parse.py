"""Language identification by cross-parsing with suffix automata.

For each language a suffix automaton of labelled text knows every string that
occurs in it.  A new text is parsed greedily into the longest phrases that the
automaton knows; the language that needs the fewest phrases for a character
explains the text best.

The automata are stored as dense transition tables.  A character that doesn't
continue the phrase leads to a marked copy of the state in which a new phrase
starts, so parsing is one table lookup a character and counting marked states.
Texts are cut into runs of equal length, and thousands of runs advance
together.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that are learned from at most for a language, and characters of each: a longer one gives
#: SAMPLE_PIECES pieces, spread from its beginning to its end.
SAMPLE_DOCS, SAMPLE_CHARS, SAMPLE_PIECES = 40, 2_000, 4
UNKNOWN = "und"

_PAD, _GAP, _OTHER, _FIRST = 0, 1, 2, 3
_RUN, _RUNS = 1024, 4096
#: Texts that a task decodes and codes at a time, so that its memory doesn't grow with Spark's batches.
TEXTS_AT_ONCE = 500
_SPLIT = "\n"


class LetterCodes:
    """Maps texts to small codes: one for each UTF-8 byte of a letter, one for all that lies between words.

    Every letter of ``texts`` keeps a spelling of its own, however many there
    are; all other letters share one code.
    """

    def __init__(self, texts: tuple[str, ...]):
        letters = {c for text in texts for c in text.lower() if c.isalpha()}
        self._points = np.full(sys.maxunicode + 1, _GAP, "<u4")
        self._points[[i for i in range(sys.maxunicode + 1) if chr(i).isalpha()]] = _OTHER
        known = [ord(c) for c in letters]
        self._points[known] = known
        spelled = sorted(set("".join(letters).encode()))
        self._codes = np.arange(256, dtype=np.uint8)  # gaps and unknown letters are bytes by now and stay as they are
        self._codes[spelled] = np.arange(_FIRST, _FIRST + len(spelled))
        self.size = _FIRST + len(spelled)
        self._begins = np.ones(self.size, bool)
        self._begins[[self._codes[b] for b in spelled if b & 0xC0 == 0x80]] = False

    def __call__(self, text: str) -> np.ndarray:
        """Codes of a text in lower case, with one gap code for each run of other characters."""
        points = self._points[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")]
        keep = points != _GAP
        keep[1:] |= points[:-1] != _GAP
        return self._codes[np.frombuffer(points[keep].tobytes().decode("utf-32-le").encode(), np.uint8)]

    def characters(self, codes: np.ndarray) -> int:
        """How many letters and gaps the codes spell."""
        return int(np.count_nonzero(self._begins[codes]))


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The transitions of the automaton that accepts exactly the substrings of ``codes``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at, last = last, new
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = link[at]
        if at < 0:
            continue
        to = moves[at][code]
        if length[to] == length[at] + 1:
            link[new] = to
            continue
        copy = len(moves)
        moves.append(dict(moves[to]))
        link.append(link[to])
        length.append(length[at] + 1)
        link[to] = link[new] = copy
        while at >= 0 and moves[at].get(code) == to:
            moves[at][code] = copy
            at = link[at]
    return moves


class PhraseCounter:
    """Counts the phrases of many coded runs at once against one language's text; all codes are below ``size``."""

    def __init__(self, codes: np.ndarray, size: int = 256):
        moves = suffix_automaton(codes.tolist())
        n = len(moves)
        # Rows: the states, one for the end of a run, one after an unknown letter, a marked copy for each first letter.
        table = np.empty((n + 1 + size, size), np.int32)
        starts = np.full(size, n + 1, np.int32)
        for code in moves[0]:
            starts[code] = n + 1 + code
        table[:] = starts
        for state, known in enumerate(moves):
            table[state, list(known)] = list(known.values())
        for code, state in moves[0].items():
            table[n + 1 + code] = table[state]
        table[n] = n
        table[:, _PAD] = n
        self._marked = (n + 1) * size  # also the state in which any letter starts a phrase
        self._table = (table * size).ravel()

    def __call__(self, runs: np.ndarray) -> np.ndarray:
        """Phrases of each column of ``runs`` (position, run), which ends in padding."""
        state = np.full(runs.shape[1], self._marked, np.int32)
        count = np.zeros(runs.shape[1], np.int32)
        for codes in runs:
            state += codes
            state = self._table.take(state)
            count += state >= self._marked
        return count


class LanguageModel:
    """The automata of all learned languages."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in samples]
        self._codes = LetterCodes(tuple(text for _, text in samples))
        self._counters = [PhraseCounter(self._codes(text), self._codes.size) for _, text in samples]

    def phrases(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases a character by text and language, and whether each text has a letter."""
        coded = [self._codes(text or "") for text in texts]
        sizes = np.array([len(c) if (c > _GAP).any() else 0 for c in coded], np.int64)
        totals = np.zeros((len(texts), len(self._counters)))
        runs = [(i, a) for i, n in enumerate(sizes.tolist()) for a in range(0, n, _RUN)]
        for first in range(0, len(runs), _RUNS):
            part = runs[first : first + _RUNS]
            matrix = np.zeros((len(part), _RUN), np.uint8)
            for row, (i, a) in zip(matrix, part):
                piece = coded[i][a : a + _RUN]
                row[: len(piece)] = piece
            longest = min(_RUN, max(sizes[i] - a for i, a in part))
            columns = np.ascontiguousarray(matrix.T[:longest])
            owners = np.array([i for i, _ in part])
            for k, counter in enumerate(self._counters):
                totals[:, k] += np.bincount(owners, counter(columns), len(texts))
        characters = np.array([self._codes.characters(c) for c in coded], np.int64)
        return totals / np.maximum(characters, 1)[:, None], sizes > 0


def sample_languages(docs: DataFrame, learn: Column) -> tuple[tuple[str, str], ...]:
    """Texts of each language, from at most SAMPLE_DOCS labelled rows where ``learn`` holds, none longer than SAMPLE_CHARS."""
    rows = docs.where(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    size = SAMPLE_CHARS // SAMPLE_PIECES
    at = [1 + F.floor((F.length("text") - size) * k / (SAMPLE_PIECES - 1)).cast("int") for k in range(SAMPLE_PIECES)]
    pieces = F.concat_ws(_SPLIT, *[F.substr("text", place, F.lit(size)) for place in at])
    text = F.when(F.length("text") <= SAMPLE_CHARS, F.col("text")).otherwise(pieces).alias("text")
    rows = rows.select("lang", F.xxhash64("doc_id").alias("draw"), text)
    nth = F.expr("row_number() OVER (PARTITION BY lang ORDER BY draw, text)")
    texts: dict[str, list[str]] = {}
    for row in sorted(rows.withColumn("nth", nth).where(F.col("nth") <= SAMPLE_DOCS).collect()):
        texts.setdefault(row.lang, []).append(row.text)
    return tuple((lang, _SPLIT.join(parts)) for lang, parts in texts.items())


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that the models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = TEXTS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` has doc_id, text and lang; other columns are ignored.  Returns one
    row per document: doc_id, held_out, lang_pred (``und`` for a text without
    letters, or if no language could be learned), score (how many phrases fewer
    than by the second-best language, from 0 to 1) and phrase_chars (the mean
    length of a phrase).  Ties go to the first language by name.  Repeated rows
    are returned like any others.
    """
    samples = sample_languages(docs, ~held_out())
    # Bounded by the samples: about 15 MB a language.
    shared = docs.sparkSession.sparkContext.broadcast(LanguageModel(samples) if samples else None)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in in_parts(batches):
            rates, lettered = model.phrases(batch.column(2).to_pylist()) if model else (None, np.zeros(batch.num_rows, bool))
            names, score, chars = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for i in np.flatnonzero(lettered):
                best = int(np.argmin(rates[i]))
                others = np.delete(rates[i], best)
                names[i] = model.languages[best]
                score[i] = 1 - rates[i, best] / others.min() if len(others) else 1.0
                chars[i] = 1 / rates[i, best]
            yield pa.record_batch({"doc_id": batch.column(0), "held_out": batch.column(1), "lang_pred": names, "score": score, "phrase_chars": chars})

    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return rows.mapInArrow(predict, "doc_id bigint, held_out boolean, lang_pred string, score double, phrase_chars double")

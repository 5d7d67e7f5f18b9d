"""Words and word n-grams of whole Arrow text columns as 64-bit hashes, without Python strings.

A word is a maximal run of bytes other than the ASCII blanks (space and 0x09
to 0x0D); A to Z are lower-cased first.  Every step is one NumPy pass over the
UTF-8 buffer of a column, so a batch costs a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in runs of about this many bytes, which bounds the working memory of a task.
CHUNK_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


@dataclass(frozen=True)
class WordHashes:
    """The word hashes of some texts: text i holds ``hashes[bounds[i]:bounds[i + 1]]``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close values end up far apart."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The byte offsets (one more than rows) and the bytes of a string column."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64, count=len(column) + 1, offset=8 * column.offset) if len(column) else np.zeros(1, np.int64)
    return ends, np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def hash_words(column: pa.Array) -> Iterator[WordHashes]:
    """Word hashes of every text of a column, a run of texts at a time; a null counts as empty."""
    column = column.fill_null("")
    offsets, data = _buffers(column)
    first, rows = 0, len(column)
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        cuts = offsets[first : last + 1] - offsets[first]
        text = data[offsets[first] : offsets[last]]
        yield WordHashes(first, *_hash_run(text, cuts))
        first = last


def _hash_run(text: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = ~_BLANK.take(text)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = cuts[:-1][cuts[:-1] < len(text)]
    opens[edges] = inside[edges]
    starts = np.flatnonzero(opens)
    bounds = np.searchsorted(starts, cuts)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    # A word's value is the sum of byte * base^position in the word: blanks add nothing.
    lengths = np.diff(np.append(starts, len(text)))
    place = np.arange(len(text), dtype=np.int64)[starts[0] :] - np.repeat(starts, lengths)
    values = _LOWER.take(text[starts[0] :]).astype(np.uint64) + np.uint64(1)
    values *= inside[starts[0] :]
    values *= _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0])), bounds


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive hashes of all runs of ``size`` words; entry i starts at word i."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    factor = 1
    for k in range(size):
        total += words[k : k + count] * np.uint64(factor)
        factor = factor * 0xD6E8FEB86659FD93 % (1 << 64)
    return mix(total)


@dataclass(frozen=True)
class TextWords:
    """The words of some texts, in full: text i has the words ``cuts[i]`` to ``cuts[i + 1]``."""

    ids: np.ndarray
    cuts: np.ndarray
    spaced: np.ndarray
    starts: np.ndarray

    def joined(self, kept: np.ndarray) -> Iterator[bytes]:
        """Each text's kept words, joined by a space."""
        sizes = np.diff(self.starts)
        data = self.spaced[np.repeat(kept, sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes * kept)])[self.cuts].tolist()
        for start, end in zip(ends, ends[1:]):
            yield data[start : max(start, end - 1)]


def text_words(column: pa.Array) -> TextWords:
    """The exact words of every text of a column, case kept; equal words have equal ids from 0 on."""
    offsets, data = _buffers(column.fill_null(""))
    text, cuts = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    inside = ~_BLANK.take(text)
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = cuts[:-1][cuts[:-1] < len(text)]
    opens[edges] = inside[edges]
    first = np.flatnonzero(opens)
    number = np.cumsum(opens)[inside] - 1  # of the word that each byte belongs to
    sizes = np.bincount(number, minlength=len(first))
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    letters = np.ascontiguousarray(text[inside])
    words = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    spaced = np.full(len(letters) + len(first), 0x20, np.uint8)
    spaced[np.arange(len(letters)) + number] = letters
    ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    return TextWords(ids, np.searchsorted(first, cuts), spaced, ends + np.arange(len(first) + 1))

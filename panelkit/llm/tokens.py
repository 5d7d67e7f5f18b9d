"""Token ids of whole texts, with each distinct word encoded once per worker.

Running a subword tokenizer over every occurrence of every word costs about a
microsecond a character.  Its rules never join characters across a single space
between two words, so a text is cut at those spaces, each distinct piece is
encoded once by the tokenizer itself, and the ids are put together.  Texts in
which other white space stands before a space, or which spell out one of the
tokenizer's special tokens, are encoded whole.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
from tokenizers import Tokenizer

#: Characters of distinct words that a worker remembers before it starts afresh.
REMEMBERED_CHARS = 8_000_000

_BLANK_BEFORE_SPACE = re.compile(r"\s ")


def read_tokenizer(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file; by default ``name`` in the folder that TOKENIZER_DIR names.

    It is read once where the job starts and travels with the tasks, so the
    executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _KnownWords(dict):
    """Words with their ids; a new word is encoded when it is first looked up."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self._encode(word)
        return found


class TextEncoder:
    """Encodes texts to the ids of a byte-level BPE tokenizer, adding no special tokens to them.

    Its pieces are runs of letters, perhaps with the space before them, runs of
    punctuation, and white space.  A word of letters that ends in full stops or
    commas, or several such words on lines of their own, is therefore put
    together from the ids of its parts; all else is encoded by the full tokenizer.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task a core
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._normalizer, self._model = self._tokenizer.normalizer, self._tokenizer.model
        self._lowers = self._normalizer is not None and self._normalizer.normalize_str("Az") == "az"
        self._code = "H" if self._tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(self._code)
        ((letter, _),) = self._tokenizer.pre_tokenizer.pre_tokenize_str(" a")
        self._space = letter[:-1]  # how the model writes the space before a word, if at all
        # Byte-level models write printable bytes as themselves and the others as characters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self._marks = dict(zip((b for b in range(256) if b not in printable), range(256, 512)))
        self._known = {after: _KnownWords(partial(self._word, after_space=after)) for after in (True, False)}
        self._chars = 0

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; a null counts as empty."""
        if not text:
            return np.zeros(0, self.dtype)
        if _BLANK_BEFORE_SPACE.search(text) or any(token in text for token in self._added):
            return np.frombuffer(self._whole(text), self.dtype)
        first, *rest = text.split(" ")
        if self._chars > REMEMBERED_CHARS:
            self.forget()
        return np.frombuffer(b"".join([self._known[False][first], *map(self._known[True].__getitem__, rest)]), self.dtype)

    def forget(self) -> None:
        """Drop the remembered words, whose memory other work in this process can then use."""
        for known in self._known.values():
            known.clear()
        self._chars = 0

    def _word(self, word: str, after_space: bool) -> bytes:
        """The ids of a word, put together from those of its parts where it can be."""
        self._chars += len(word)
        core, plain = word.rstrip(".,"), self._known[False]
        if core.isalpha() and (letters := self._normal(core)).isalpha():
            found = self._letters(letters, after_space)
            return found if core == word else found + plain[word[len(core) :]]
        if "\n" in word and (lines := word.split("\n")) == word.split():
            return plain["\n"].join([self._known[after_space][lines[0]], *(plain[line] for line in lines[1:])])
        return self._whole(" " + word if after_space else word)

    def _normal(self, word: str) -> str:
        """The word as the model sees it; a lower-case form may hold a combining mark and so not be all letters."""
        if self._lowers and word.isascii():
            return word.lower()
        return word if self._normalizer is None else self._normalizer.normalize_str(word)

    def _letters(self, word: str, after_space: bool) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self._marks)
        tokens = self._model.tokenize(self._space + word if after_space else word)
        return array(self._code, [token.id for token in tokens]).tobytes()

    def _whole(self, text: str) -> bytes:
        return array(self._code, self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> TextEncoder:
    """The encoder of this worker process for a tokenizer file's text."""
    return TextEncoder(tokenizer)


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))

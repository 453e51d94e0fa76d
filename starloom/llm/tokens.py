"""Token counts and token ids by a fixed tokenizer file.

A pre-token is a run of text between ASCII white space; no piece of the
word-level vocabulary spans two of them.  Within a task every distinct
pre-token is handed to the tokenizer once.  Its piece count is then joined to
each document's pre-token frequencies and summed, so no document's ids exist.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable
from functools import cache
from operator import mul
from typing import Any
from unicodedata import is_normalized

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from starloom.llm.words import Memo, append_columns

SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

MEMO_PIECES = 400_000


def _byte_letters() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte: itself if visible, else one from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 256 + i for i, b in enumerate(hidden)}


class Pieces(Memo):
    """What a tokenizers JSON file makes of single pre-tokens, without added special tokens.

    The value of a pre-token is ``encode`` of its ids, which must add up over
    parts (a length, bytes).  The file's tokenizer must lower-case, drop white
    space and split letters from signs, as word-level vocabularies do.  A
    plain word, with or without signs after it, then goes to the vocabulary
    directly; anything else (digits, apostrophes, marks, special strings)
    takes the whole way.
    """

    def __init__(self, path: str, encode: Callable[[list[int]], Any] | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        super().__init__(self._value, MEMO_PIECES)
        self.tokenizer = Tokenizer.from_file(path if os.path.exists(path) else SparkFiles.get(os.path.basename(path)))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.encode = encode or list
        self.letters = _byte_letters()
        self.split = self.tokenizer.model.tokenize
        self.parts = Memo(self._part, MEMO_PIECES)

    def _part(self, part: bytes):
        text = part.decode() if part.isascii() else part.decode("latin-1").translate(self.letters)
        return self.encode([token.id for token in self.split(text)])

    def _value(self, word: bytes):
        core = word.rstrip(SIGNS)
        plain = core.lower()
        if plain.isalpha() or (core and self._is_plain(plain)):
            return self.parts[plain] + self.parts[word[len(core) :]] if len(core) < len(word) else self.parts[plain]
        if not core:
            return self.parts[word]
        return self.encode(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids)

    @staticmethod
    def _is_plain(core: bytes) -> bool:
        """Whether lower-casing and normalisation leave a word of letters alone."""
        text = core.decode("utf-8", "replace")
        return text.isalpha() and text.lower() == text and is_normalized("NFC", text)


@cache
def _lengths(path: str) -> Pieces:
    """Piece counts, kept for all tasks of a worker."""
    return Pieces(path, len)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, keep: list[str] | None = None) -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) to every document.

    ``tokenizer`` is the path of a tokenizers JSON file with word-level
    pre-tokens, on every machine or shipped with ``SparkContext.addFile``.
    Null and empty texts have no tokens.  Special strings inside a text count
    as the tokenizer treats them by default.
    """

    def start():
        counted = _lengths(tokenizer)

        def work(texts: list[bytes]) -> dict[str, np.ndarray]:
            frequencies = [Counter(text.split()) for text in texts]
            counts = np.array([sum(map(mul, f.values(), map(counted.__getitem__, f))) for f in frequencies], np.int64)
            return {"n_bytes": np.array([len(t) for t in texts], np.int64), "n_tokens": counts, "over_limit": counts > limit}

        return work

    return append_columns(docs, start, "n_bytes bigint, n_tokens bigint, over_limit boolean", keep)

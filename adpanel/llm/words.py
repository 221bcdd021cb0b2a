"""Cached per-word results for operators that treat a text word by word.

A corpus repeats its words far more often than it invents new ones, so the
operators compute each distinct word once per Python worker and look the rest
up.  The cache is bounded: it starts afresh once it holds ``limit`` words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np

DEFAULT_LIMIT = 600_000


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated index ranges ``start .. start + length``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


class _Index(dict):
    """Numbers words in order of first appearance and remembers the new ones."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number


class WordArena:
    """Variable-length integer results per word, stored end to end.

    ``encode(words)`` returns the values of all words, concatenated, and the
    number of values of each word."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = DEFAULT_LIMIT):
        self._encode, self._limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self._index = _Index()
        self._values = np.empty(1 << 16, np.int32)
        self._starts = np.zeros(1 << 14, np.int64)
        self._lengths = np.zeros(1 << 14, np.int64)
        self._used = 0

    @staticmethod
    def _room(a: np.ndarray, size: int) -> np.ndarray:
        if size <= len(a):
            return a
        grown = np.zeros(max(size, len(a) * 3 // 2), a.dtype)
        grown[: len(a)] = a
        return grown

    def lookup(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The values of all words of all texts, concatenated, and the number
        of values of each text."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        values, lengths = self.each(chain.from_iterable(texts), int(sizes.sum()))
        ends = np.concatenate([[0], np.cumsum(lengths)])
        text_ends = np.cumsum(sizes)
        return values, ends[text_ends] - ends[text_ends - sizes]

    def each(self, words: Iterable[str], n: int) -> tuple[np.ndarray, np.ndarray]:
        """The values of ``n`` words, concatenated, and the number of values of each word."""
        if len(self._index) > self._limit:
            self._clear()
        index = self._index
        found = np.fromiter(map(index.__getitem__, words), np.int64, n)
        if index.fresh:
            values, lengths = self._encode(index.fresh)
            first, size = len(index) - len(index.fresh), len(index)
            self._values = self._room(self._values, self._used + len(values))
            self._starts, self._lengths = self._room(self._starts, size), self._room(self._lengths, size)
            self._values[self._used : self._used + len(values)] = values
            self._lengths[first:size] = lengths
            self._starts[first:size] = self._used + np.cumsum(lengths) - lengths
            self._used += len(values)
            index.fresh = []
        lengths = self._lengths[found]
        return self._values[ranges(self._starts[found], lengths)], lengths


def batches(texts: list[str | None], max_chars: int = 4_000_000):
    """Consecutive runs of texts of about ``max_chars`` characters, null as
    empty, so that working arrays stay small whatever the batch holds."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= max_chars:
            yield run
            run, size = [], 0
    if run:
        yield run

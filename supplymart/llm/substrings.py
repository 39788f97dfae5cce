"""Hashes of all substrings of many words at once, in numpy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base ** 2, ... modulo 2 ** 64."""
    values = np.full(n, base % (1 << 64), dtype=np.uint64)
    values[:1] = 1
    return np.multiply.accumulate(values)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class WordChars:
    """Characters of words laid end to end, each word behind a mark of its start.

    ``word`` gives each character's word, ``starts`` and ``lengths`` each word's
    first character and size, the mark included. Characters equal to the mark
    are replaced by ``escaped``.
    """

    def __init__(self, words: list[str], mark: int, escaped: int):
        self.lengths = np.array([len(w) for w in words], dtype=np.int64) + 1
        ends = np.cumsum(self.lengths)
        self.starts = ends - self.lengths
        chars = code_points("".join(words)).copy()
        chars[chars == mark] = escaped
        self.chars = np.insert(chars, self.starts - np.arange(len(words)), mark).astype(np.uint64)
        self.word = np.repeat(np.arange(len(words)), self.lengths)
        self._left = ends[self.word] - np.arange(len(self.chars))
        sums = np.cumsum(self.chars * powers(_BASE, len(self.chars)), dtype=np.uint64)
        self._sums = np.concatenate([np.zeros(1, np.uint64), sums])
        self._inverse = powers(pow(_BASE, -1, 1 << 64), len(self.chars))

    def substrings(self, length: int, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Where substrings of this length begin (if given, only ``among`` some places),
        and their hashes; none crosses a word's end."""
        at = np.flatnonzero(self._left >= length) if among is None else among[self._left[among] >= length]
        return at, (self._sums[at + length] - self._sums[at]) * self._inverse[at]

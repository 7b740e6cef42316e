"""Token ids of words, looked up in a table that encodes each different word once.

A full table forgets the words that did not come again, so memory is bounded
however many different words a corpus has, and common words are encoded once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, islice

import numpy as np


def flat(ids: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids one after another, and how many each entry has."""
    counts = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum())), counts


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes | str) -> int:
        number = self[word] = len(self)
        return number


class WordTable:
    """``encode`` gives the ids of a list of words, one after another, and how many each word has.

    ``flags`` holds what ``flag`` says of each word.
    """

    def __init__(
        self,
        encode: Callable[[list], tuple[np.ndarray, np.ndarray]],
        max_words: int = 300_000,
        flag: Callable[[bytes | str], bool] = bool,
    ) -> None:
        self._encode, self._max_words, self._flag = encode, max_words, flag
        self._clear()

    def _clear(self) -> None:
        self._index = _Numbers()
        self._n_ids = 0
        self._ids = np.zeros(1 << 16, np.uint32)
        self.counts, self._first = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)
        self.flags, self._again = np.zeros(1 << 14, bool), np.zeros(1 << 14, bool)

    def _forget(self) -> None:
        """Keeps the words asked for again since the last time, at most half of a full table."""
        kept = np.flatnonzero(self._again[: len(self._index)])[: self._max_words // 2]
        words = list(self._index)
        ids, counts, flags = self.ids(kept), self.counts[kept], self.flags[kept]
        self._clear()
        self._index.update(zip(map(words.__getitem__, kept.tolist()), range(len(kept))))
        self._store(ids, counts, flags)

    @staticmethod
    def _room(values: np.ndarray, n: int) -> np.ndarray:
        """``values`` with space for ``n`` entries; doubling keeps the copying in proportion."""
        return values if n <= len(values) else np.concatenate([values, np.zeros(max(n, len(values)), values.dtype)])

    def _store(self, ids: np.ndarray, counts: np.ndarray, flags: np.ndarray) -> None:
        """Fills the rows of the words numbered last."""
        low, high = len(self._index) - len(counts), len(self._index)
        end = self._n_ids + len(ids)
        self.counts, self._first = self._room(self.counts, high), self._room(self._first, high)
        self.flags, self._again = self._room(self.flags, high), self._room(self._again, high)
        self._ids = self._room(self._ids, end)
        self.counts[low:high], self.flags[low:high] = counts, flags
        self._first[low:high] = self._n_ids + np.cumsum(counts) - counts
        self._ids[self._n_ids : end] = ids
        self._n_ids = end

    def codes(self, words: list) -> np.ndarray:
        """The rows of the words in the table, adding words that are new; valid until the next call."""
        if len(self._index) > self._max_words:
            self._forget()
        known = len(self._index)
        codes = np.fromiter(map(self._index.__getitem__, words), np.int64, len(words))
        if len(self._index) > known:
            try:
                new = list(islice(reversed(self._index), len(self._index) - known))[::-1]
                self._store(*self._encode(new), np.fromiter(map(self._flag, new), bool, len(new)))
            except BaseException:
                self._clear()
                raise
        self._again[codes[codes < known]] = True
        return codes

    def ids(self, codes: np.ndarray) -> np.ndarray:
        """The ids of all these words, one after another."""
        counts = self.counts[codes]
        shift = self._first[codes] - (np.cumsum(counts) - counts)
        return self._ids[np.repeat(shift, counts) + np.arange(counts.sum())]

"""Minimal perfect hashing: every key of a fixed set gets a number of its own, from 0 on, without gaps.

Keys are spread over a row of bits.  Those that have a bit to themselves are
placed; the others go on to the next, smaller row.  A key's number is the
number of set bits before its own.  The rows take about four bits per key.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.hashed_words import mix

_STEP = 0x9E3779B97F4A7C15


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where the keys fall in a row of bits; each level scatters them anew."""
    shift = np.uint64(_STEP * (level + 1) % (1 << 64))
    return (mix(keys.astype(np.uint64) + shift) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[bytes]:
    """The rows of bits for distinct ``keys``."""
    levels = []
    while len(keys):
        size = 8 * (len(keys) // 4 + 1)
        places = _places(keys, len(levels), size)
        alone = np.bincount(places, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        keys = keys[~alone[places]]
    return levels


class PerfectHash:
    """The function that ``build`` describes."""

    def __init__(self, levels: list[bytes]) -> None:
        self._bits = [np.unpackbits(np.frombuffer(level, np.uint8)).view(bool) for level in levels]
        self._ranks, self.size = [], 0
        for bits in self._bits:
            ranks = self.size + np.cumsum(bits)
            self._ranks.append(ranks - 1)
            self.size = int(ranks[-1])

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key.  A key that was not in the set gets -1 or the number of another."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self._bits, self._ranks, strict=True)):
            places = _places(keys[left], level, len(bits))
            here = bits[places]
            found[left[here]] = ranks[places[here]]
            left = left[~here]
            if not len(left):
                break
        return found

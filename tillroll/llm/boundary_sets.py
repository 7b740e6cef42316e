"""Sets of rising positions in compressed containers, with selection of the k-th position.

Positions are grouped by their upper bits.  Each group is stored in the smallest
of three forms: an array of lower bits, a bitmap, or runs of neighbours.
Cumulative sizes of the containers lead a search to the right one.
"""

from __future__ import annotations

import numpy as np

BITS = 16
#: Bytes of a bitmap over all lower bits.
BITMAP = (1 << BITS) // 8


class _Array:
    def __init__(self, low: np.ndarray) -> None:
        self.values = low.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.values[k])


class _Bitmap:
    def __init__(self, low: np.ndarray) -> None:
        marked = np.zeros(1 << BITS, bool)
        marked[low] = True
        self.words = np.packbits(marked, bitorder="little").view(np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, "right"))
        left = k - (int(self.before[word - 1]) if word else 0)
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[left])


class _Runs:
    def __init__(self, low: np.ndarray, breaks: np.ndarray) -> None:
        self.first = low[np.concatenate([[0], breaks])].astype(np.uint16)
        self.ends = np.append(breaks, len(low))  # positions in this run and all before it

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.ends, k, "right"))
        return int(self.first[run]) + k - (int(self.ends[run - 1]) if run else 0)


def _container(low: np.ndarray) -> _Array | _Bitmap | _Runs:
    breaks = np.flatnonzero(np.diff(low) != 1) + 1
    if 4 * (len(breaks) + 1) < min(2 * len(low), BITMAP):
        return _Runs(low, breaks)
    return _Array(low) if 2 * len(low) <= BITMAP else _Bitmap(low)


class BoundarySet:
    """An ordered set built from strictly rising positions."""

    def __init__(self, positions: np.ndarray) -> None:
        high = positions >> BITS
        starts = np.flatnonzero(np.diff(high, prepend=-1))
        self._high = high[starts].tolist()
        self._ends = np.append(starts[1:], len(positions))
        self._containers = [_container(part & ((1 << BITS) - 1)) for part in np.split(positions, starts[1:])]

    def __len__(self) -> int:
        return int(self._ends[-1])

    def select(self, k: int) -> int:
        """The position that has ``k`` smaller ones in the set."""
        at = int(np.searchsorted(self._ends, k, "right"))
        before = int(self._ends[at - 1]) if at else 0
        return (self._high[at] << BITS) + self._containers[at].select(k - before)

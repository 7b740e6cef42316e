"""Word hashes of whole texts, computed on arrays of bytes.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
word's 64-bit hash depends on its bytes alone, so it is the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE = 1 << 20
_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, list(b" \t\n\x0b\x0c\r"))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random number per byte; capitals share that of their small letter.
_CODE = mix(np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64) * _STEP + _STEP)
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class WordHasher:
    """Hashes the words of texts piece by piece, so that working memory does not grow with the text."""

    def __init__(self) -> None:
        self._up, self._down = _powers(_BASE, PIECE), _powers(_INVERSE, PIECE)

    def _piece(self, data: bytes) -> np.ndarray:
        codes = np.frombuffer(data, np.uint8)
        if len(codes) > len(self._up):  # a single word longer than a piece
            self._up, self._down = _powers(_BASE, len(codes)), _powers(_INVERSE, len(codes))
        blank = np.concatenate([[True], _SPACE[codes], [True]])
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_CODE[codes] * self._up[: len(codes)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._down[starts])

    def words(self, text: bytes) -> np.ndarray:
        """Hashes of the words of one text, in order."""
        pieces, start = [], 0
        while len(text) - start > PIECE:
            end = max(text.rfind(blank, start, start + PIECE) for blank in (b" ", b"\n"))
            if end <= start:
                found = [i for blank in (b" ", b"\n") if (i := text.find(blank, start + PIECE)) >= 0]
                end = min(found, default=len(text))
            pieces.append(self._piece(text[start:end]))
            start = end
        pieces.append(self._piece(text[start:]))
        return np.concatenate(pieces) if len(pieces) > 1 else pieces[0]


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct runs of ``width`` words, sorted; a shorter text is one run; no words, no runs."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    runs = words[:n].copy()
    for k in range(1, width):
        runs = mix(runs * _STEP + words[k : k + n])
    return np.unique(runs)


def texts_of(column) -> Iterator[bytes]:
    """The UTF-8 bytes of an Arrow string column; null is empty."""
    for value in column.cast("binary"):
        yield value.as_py() or b""

"""A linear-chain conditional random field on word shapes, trained and decoded in numpy batches."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

_RUNS = ((re.compile(r"[a-z]+"), "x"), (re.compile(r"[A-Z]+"), "X"), (re.compile(r"[^\x00-\x7F]+"), "u"))
#: Letters and digits with the marks that keys have between them, and base64 padding.
_KEY = re.compile(r"[A-Za-z0-9_./+~-]++(?:={1,2}(?![A-Za-z0-9=]))?")
_UUID = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Where letters, digits and cases take turns inside a part; a capital at its start does not count.
_TURN = re.compile(r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[0-9]|(?<=[0-9])[A-Za-z]|(?<=[A-Z][A-Z])[a-z]")
KEY_LENGTH = 15
N_FEATURES = 5
#: What a feature that no example has adds to ordinary text: forms never seen are not marked.
UNSEEN = 1.5


def _looks_random(part: str) -> bool:
    if len(part) < KEY_LENGTH or not re.search("[0-9]", part) or not re.search("[A-Za-z]", part):
        return False
    if part.isalnum() or _UUID.fullmatch(part):
        return True
    # Names, dates, paths and addresses with such marks rarely change between letters and digits.
    return not part.startswith("//") and len(_TURN.findall(part)) >= max(4, 0.1 * len(part))


def keys(word: str) -> list[tuple[int, int]]:
    """Start and end of every part of ``word`` that looks like a key, without quotes, names and full stops around it."""
    if len(word) < KEY_LENGTH:
        return []
    found = []
    for m in _KEY.finditer(word):
        part = m[0].strip(".")
        if _looks_random(part):
            start = m.start() + m[0].index(part)
            found.append((start, start + len(part)))
    return found


def shape(word: str) -> str:
    """The form of a word: letters collapse, digits keep their number up to five, long mixtures are one form."""
    core = word.rpartition('="')[2].strip("\"'.,;:!?#*$%&|<>=()")
    if len(core) >= KEY_LENGTH and core.isalnum() and not core.isalpha() and not core.isdigit():
        starts_coded = core[:2].isupper() and core[2:4].isdigit()
        return "CODED" if starts_coded else "MIXED"
    if keys(word):
        return "MIXED"
    for pattern, mark in _RUNS:
        word = pattern.sub(mark, word)
    return re.sub(r"\d", "d", re.sub(r"\d{6,}", "ddddd", word))


def features(words: list[str]) -> list[tuple[str, ...]]:
    """Per word: its shape, its shape without marks around it, and the shapes beside it."""
    shapes = ["^", *map(shape, words), "$"]
    return [
        (
            f"is {here}",
            f"core {here.strip(chr(34) + '.,;:!?#*$%&|')}",
            f"after {shapes[i]}",
            f"before {shapes[i + 2]}",
            f"pair {shapes[i]} {here}",
        )
        for i, here in enumerate(shapes[1:-1])
    ]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


@dataclass
class ChainField:
    """Weights per feature and tag, and per pair of neighbouring tags.  Row 0 stands for features never seen."""

    tags: list[str]
    index: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def _codes(self, sequences: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(s) for s in sequences])
        codes = np.zeros((len(sequences), lengths.max(), N_FEATURES), np.int64)
        for row, words in zip(codes, sequences, strict=True):
            row[: len(words)] = [[self.index.get(f, 0) for f in found] for found in features(words)]
        return codes, lengths

    def decode(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """The best tags of each sequence (Viterbi), all sequences advancing together."""
        if not sequences:
            return []
        codes, lengths = self._codes(sequences)
        scores = self.weights[codes].sum(2)
        best, back = scores[:, 0], np.zeros(scores.shape, np.int8)
        stay = np.arange(len(self.tags))
        for t in range(1, scores.shape[1]):
            options = best[:, :, None] + self.moves
            on = (t < lengths)[:, None]
            back[:, t] = np.where(on, options.argmax(1), stay)
            best = np.where(on, options.max(1) + scores[:, t], best)
        path = np.zeros(scores.shape[:2], np.int8)
        path[:, -1] = best.argmax(1)
        for t in range(scores.shape[1] - 1, 0, -1):
            path[:, t - 1] = back[np.arange(len(path)), t, path[:, t]]
        return [p[:n] for p, n in zip(path, lengths, strict=True)]


def train(labelled: list[list[tuple[str, str]]], steps: int = 200, rate: float = 0.3, decay: float = 1e-3) -> ChainField:
    """Fit a field to sequences of ``(word, tag)`` by gradient ascent on their likelihood; tag "" is ordinary text."""
    words = [[w for w, _ in s] for s in labelled]
    tags = ["", *sorted({t for s in labelled for _, t in s} - {""})]
    names = dict.fromkeys(f for s in words for found in features(s) for f in found)
    field = ChainField(
        tags, {f: i for i, f in enumerate(names, 1)}, np.zeros((len(names) + 1, len(tags))), np.zeros((len(tags),) * 2)
    )
    codes, lengths = field._codes(words)
    n, size = codes.shape[:2]
    on = np.arange(size) < lengths[:, None]
    gold = np.zeros((n, size, len(tags)))
    for i, s in enumerate(labelled):
        gold[i, range(len(s)), [tags.index(t) for _, t in s]] = 1
    gold_moves = np.einsum("nta,ntb->ab", gold[:, :-1], gold[:, 1:])
    seen_w, seen_m = np.full_like(field.weights, 1e-6), np.full_like(field.moves, 1e-6)
    for _ in range(steps):
        scores = np.where(on[..., None], field.weights[codes].sum(2), 0)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, size):
            ahead = _log_sum(forward[:, t - 1, :, None] + field.moves, 1) + scores[:, t]
            forward[:, t] = np.where(on[:, t, None], ahead, forward[:, t - 1])
        for t in range(size - 2, -1, -1):
            behind = _log_sum(field.moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(on[:, t + 1, None], behind, 0)
        total = _log_sum(forward[:, -1], 1)
        single = np.exp(forward + backward - total[:, None, None]) * on[..., None]
        double = forward[:, :-1, :, None] + field.moves + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
        expected = (np.exp(double) * on[:, 1:, None, None]).sum((0, 1))
        grad_w = np.zeros_like(field.weights)
        np.add.at(grad_w, codes, (gold - single)[:, :, None, :])
        grad_w[0] = 0
        for weights, grad, seen in (
            (field.weights, grad_w - decay * field.weights, seen_w),
            (field.moves, gold_moves - expected - decay * field.moves, seen_m),
        ):
            seen += grad**2
            weights += rate * grad / np.sqrt(seen)
    field.weights[0, 0] = UNSEEN
    return field

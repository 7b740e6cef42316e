"""Quality scores from a factorisation machine.

Every document is a short row of numbers: how often it has the words of each
hash bin, the structure of its text and its size.  Besides a weight per number
the model has a small vector per number, and each pair counts with the product
of its vectors.  The sum over all pairs needs no pairs: it is half of the
squared sum less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashed_words import WordHasher, texts_of

BINS = 2048
CLASSES = {"capitals": range(65, 91), "digits": range(48, 58), "symbols": b"#*$%&|<>", "marks": b"!?", "stops": b".,;:", "lines": b"\n"}
N_FEATURES = BINS + len(CLASSES) + 3
_CLASS_OF = np.full(256, len(CLASSES))
for _i, _members in enumerate(CLASSES.values()):
    _CLASS_OF[list(_members)] = _i


def describe(text: bytes, hasher: WordHasher) -> np.ndarray:
    """The numbers of one text; an empty text is all zeros."""
    row = np.zeros(N_FEATURES, np.float32)
    words = hasher.words(text)
    if len(words):
        bins = np.bincount((words >> np.uint64(53)).astype(np.int64), minlength=BINS)
        row[:BINS] = np.sqrt(bins / len(words))
        marks = sum(
            np.bincount(_CLASS_OF[np.frombuffer(text, np.uint8, min(1 << 20, len(text) - at), at)], minlength=len(CLASSES) + 1)
            for at in range(0, len(text), 1 << 20)
        )
        row[BINS : BINS + len(CLASSES)] = np.minimum(marks[:-1] / len(words), 2)
        row[-3] = len(np.unique(words)) / len(words)
        row[-2] = min(len(text) / len(words) / 10, 2)
        row[-1] = np.log1p(len(text)) / 10
    return row


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        pairs = ((x @ self.vectors) ** 2 - (x**2) @ (self.vectors**2)).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, rank: int = 8, epochs: int = 30, rate: float = 0.05, seed: int = 11) -> FactorisationMachine:
    """Fit by mini-batches with a step size per parameter."""
    random = np.random.default_rng(seed)
    share = (y.sum() + 1) / (len(y) + 2)
    model = FactorisationMachine(
        float(np.log(share / (1 - share))), np.zeros(x.shape[1], np.float32), random.normal(0, 0.05, (x.shape[1], rank)).astype(np.float32)
    )
    seen = [np.full_like(p, 1e-4) for p in (model.weights, model.vectors)]
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(y)), max(1, len(y) // 128)):
            part = x[rows]
            error = (y[rows] - model.score(part)).astype(np.float32)
            summed = part @ model.vectors
            grads = (
                error @ part / len(rows) - 1e-5 * model.weights,
                (part.T @ (error[:, None] * summed) - ((part**2).T @ error)[:, None] * model.vectors) / len(rows) - 1e-4 * model.vectors,
            )
            model.bias += rate * float(error.mean())
            for parameter, grad, square in zip((model.weights, model.vectors), grads, seen, strict=True):
                square += grad**2
                parameter += rate * grad / np.sqrt(square)
    return model


def held_out() -> F.Column:
    """A fifth of all documents, chosen by their id, that no model is trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 6_000) -> FactorisationMachine:
    """Train on at most ``max_rows`` labelled documents, those with the smallest hashes of their id.

    Held-out documents and null labels take no part.  Without labelled
    documents every score is one half.
    """
    usable = labels.where(~held_out() & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = [describe(t, hasher).astype(np.float16).tobytes() for t in texts_of(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["quality"].cast(pa.int32()), pa.array(found, pa.binary())], names=["quality", "x"])

    table = rows.mapInArrow(run, "quality int, x binary").collect()
    if not table:
        return FactorisationMachine(0.0, np.zeros(N_FEATURES, np.float32), np.zeros((N_FEATURES, 1), np.float32))
    x = np.stack([np.frombuffer(r.x, np.float16) for r in table]).astype(np.float32)
    return train(x, np.array([r.quality for r in table], np.float32))


def score(docs: DataFrame, model: FactorisationMachine, threshold: float = 0.3) -> DataFrame:
    """Per row: ``doc_id, held_out, score, predicted``.  A null text is empty; a missing id is not held out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            texts, scores = texts_of(batch["text"]), []
            for low in range(0, batch.num_rows, 256):
                rows = [describe(next(texts), hasher) for _ in range(min(256, batch.num_rows - low))]
                scores.append(model.score(np.stack(rows)).astype(np.float64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.concatenate(scores) if scores else [], pa.float64())], names=["doc_id", "score"]
            )

    scored = docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )

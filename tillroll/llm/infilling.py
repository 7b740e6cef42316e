"""Rearranging documents for fill-in-the-middle training.

A document is cut at two line ends into prefix, middle and suffix, and the
middle is moved to the end, so that a model learns to write it from both sides.
The ends of a text's lines form a boundary set, which is asked for both cuts.
Cuts and form follow from the document's id, so a rerun gives the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.boundary_sets import BoundarySet
from tillroll.llm.hashed_words import texts_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Output text that a task collects before it passes the rows on.
BATCH_BYTES = 1 << 24


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four 32-bit numbers for a document; rows without an id share theirs."""
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]


def line_ends(text: bytes) -> np.ndarray:
    """The end of every line: after its line feed, or at the end of the text."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if text.endswith(b"\n") else np.append(ends, len(text))


def _arrange(text: bytes, chance: list[int], percent: int, spm_percent: int) -> tuple:
    """Number of lines, form, code points of prefix and middle, and the new text."""
    if not text:
        return 0, "plain", None, None, text
    ends = BoundarySet(line_ends(text))
    n = len(ends)
    prefix, suffix, middle = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    if chance[2] % 100 >= percent or any(mark in text for mark in (prefix, suffix, middle)):
        return n, "plain", None, None, text
    first, second = (ends.select(k - 1) if k else 0 for k in sorted(draw % (n + 1) for draw in chance[:2]))
    before, between, after = text[:first], text[first:second], text[second:]
    if chance[3] % 100 < spm_percent:
        form, parts = "spm", (suffix, after, prefix, before, middle, between)
    else:
        form, parts = "psm", (prefix, before, suffix, after, middle, between)
    return n, form, len(before.decode()), len(between.decode()), b"".join(parts)


def move_middles(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Per row: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``percent`` of the documents are rearranged, ``spm_percent`` of these with
    the suffix first.  The form is ``plain``, and the text unchanged, for the
    others, for empty texts and for texts that hold a marker.  A null text is empty.
    """
    fields = [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string())]
    fields += [("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.binary())]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, kind) for c, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)]
        columns[-1] = columns[-1].cast(pa.string())
        return pa.RecordBatch.from_arrays(columns, names=[name for name, _ in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts_of(batch["text"]), strict=True):
                rows.append((doc_id, *_arrange(text, draws(seed, doc_id), percent, spm_percent)))
                size += len(text)
                if size >= BATCH_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column, form: Column) -> Column:
    """The original text.  Every marker stands once in a rearranged text, so the parts can be read off."""

    def part(text: Column, mark: str, number: int) -> Column:
        return F.split_part(text, F.lit(mark), F.lit(number))

    head, middle = part(output, MIDDLE, 1), part(output, MIDDLE, 2)
    psm = F.concat(part(part(head, SUFFIX, 1), PREFIX, 2), middle, part(head, SUFFIX, 2))
    spm = F.concat(part(head, PREFIX, 2), middle, part(part(head, PREFIX, 1), SUFFIX, 2))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)

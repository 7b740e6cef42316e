"""Documents rearranged for fill-in-the-middle training, against a plain version in Python."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.llm.boundary_sets import BoundarySet
from tillroll.llm.infilling import move_middles, restored

# Made-up texts.
TEXTS = [
    None,
    "",
    "one line",
    "a\nb\nc\n",
    "\n\n\n",
    "ñandú\n漢字\r\nlast",
    "has a <M> marker\nin it",
    "<\nS>\n<P\n>",
    "x\n" * 70_000 + "\n" * 5000 + "end",
]


def plainly(doc_id, text, percent, spm_percent):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digits[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or c % 100 >= percent or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    low, high = sorted([a % (len(lines) + 1), b % (len(lines) + 1)])
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if d % 100 < spm_percent:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_rearranged_and_restored(spark):
    rows = [(None if i == 40 else i, TEXTS[i % len(TEXTS)], "mine") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    for percent, spm_percent in ((100, 50), (50, 10)):
        moved = move_middles(docs, percent=percent, spm_percent=spm_percent)
        found = moved.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
        by_id = {r.doc_id: r for r in found}
        assert len(found) == len(rows)
        for doc_id, text, _ in rows:
            row = by_id[doc_id]
            assert tuple(row)[1:6] == plainly(doc_id, text, percent, spm_percent)
            assert row.back == (text or "")
    assert move_middles(docs.where("false")).count() == 0


@given(st.sets(st.integers(0, 400_000), min_size=1), st.integers(0, 300_000), st.integers(1, 70_000), st.integers(1, 7))
def test_positions_are_selected_in_order(scattered, first, length, step):
    """Sparse positions, dense ones and runs, which are stored in different ways."""
    positions = np.union1d(np.array(list(scattered)), np.arange(first, first + length * step, step))
    found = BoundarySet(positions)
    assert len(found) == len(positions)
    for k in {0, len(positions) // 3, len(positions) // 2, len(positions) - 1}:
        assert found.select(k) == positions[k]

"""Links between the tokens of two vocabularies, against comparing all token ranges of each text."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import alignment
from tillroll.llm.perfect_hashing import PerfectHash, build

# Made-up texts; the third last holds the character that the second vocabulary uses for a space.
TEXTS = [
    None,
    "",
    " ",
    "Hello world",
    "hello  world,\n\n  it's  fine \n",
    "\tñandú 漢字かな 🎉 naïve",
    "the the the of the",
    "the same words again and again, the same",
    "x" * 3000 + " " + "ab" * 2000,
    "under▁score here",
    "<|endoftext|> </s> <0x41>\x00\x1c end",
    "a b   c\r\n d",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def overlaps(aligner, text):
    """All pairs of token numbers whose byte ranges overlap, or None; and the ids."""
    a = aligner._a.encode(" " + text, add_special_tokens=False).ids
    b = aligner._b.encode(text)
    tokens = [[aligner._a_bytes[i] for i in a], [aligner._b_bytes[i] for i in b]]
    if any(b"".join(own) != b" " + text.encode() for own in tokens):
        return None
    ends = [np.cumsum([len(t) for t in own]) for own in tokens]
    starts = [own - [len(t) for t in side] for own, side in zip(ends, tokens, strict=True)]
    low = np.maximum.outer(starts[0], starts[1])
    high = np.minimum.outer(ends[0], ends[1])
    return a, b, np.argwhere(low < high), len(np.intersect1d(*ends))


def test_links_equal_those_from_comparing_all_ranges(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", 100)  # several passes
    monkeypatch.setattr(alignment, "BRANCHES", 2)  # several levels of sums
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a long").repartition(5)
    found = {r.doc_id: r for r in alignment.align_vocabularies(docs, *files).collect()}
    assert len(found) == len(TEXTS)

    known = {i: overlaps(aligner, text) for i, text in enumerate(TEXTS) if text}
    linked = {i: [(k[0][x], k[1][y]) for x, y in k[2]] for i, k in known.items() if k}
    assert 9 not in linked
    counts = Counter(pair for pairs in linked.values() for pair in set(pairs))
    highest = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    for i, row in found.items():
        if i not in linked:
            assert tuple(row)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        a, b, pairs, n_groups = known[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), n_groups, len(pairs))
        assert row.count_sum == sum(counts[p] for p in linked[i])
        assert row.n_best == sum(counts[p] == highest[p[0]] for p in linked[i])
        sides = [group.split("|") for group in row.groups.split(";")]
        assert [int(t) for left, _ in sides for t in left.split(",")] == a
        assert [int(t) for _, right in sides for t in right.split(",")] == b


def test_no_documents(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_vocabularies(docs, *files).count() == 0


def test_perfect_hash_numbers_every_key_once():
    for n in (0, 1, 7, 50_000):
        keys = np.random.default_rng(n).choice(1 << 40, n, replace=False)
        index = PerfectHash(build(keys))
        assert sorted(index.numbers(keys)) == list(range(n)) and index.size == n


def test_ids_equal_those_of_the_libraries_on_whole_texts(files):
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    rng = np.random.default_rng(5)
    parts = ["it's", "I'LL", " ", "  ", "\n", "\t", " ", "42", "x1", "é", "漢字", "🎉", "<|endoftext|>", "...", "-", "the", "ing"]
    texts = ["".join(rng.choice(parts, 3000)) for _ in range(20)] + [" ".join(rng.choice(parts, 1500)) for _ in range(20)]
    for text in [*texts, *filter(None, TEXTS), "a" + " " * 1_000_000 + "b"]:
        assert aligner._a_ids(text) == aligner._a.encode(text, add_special_tokens=False).ids
        assert aligner._b_ids(text) == aligner._b.encode(text)

"""The stages from raw documents to packed sequences, and repeated texts and lines against plain Python."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

import corpus_pipeline
from tests.conftest import data_root
from tillroll.llm import exact_duplicates, repeated_lines
from tillroll.plans.tables import read_table

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
BLANKS = "\t\n\x0b\x0c\r "
TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed, n_words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n_words))


def test_pipeline_keeps_one_of_each_text_and_packs_all_of_it(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    # Made-up documents; the address belongs to nobody.
    texts = {i: prose(i) for i in range(1, 13)}
    texts |= {20: texts[1].upper(), 21: texts[2] + " ending", 22: prose(22) + " ann@mail7.example.com"}
    texts |= {30: None, 31: "", 32: "too short", 33: "same words " * 40, None: prose(99)}
    rows = [(i, t, "en", "made", len(t or "")) for i, t in texts.items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1), (33, 0), (2, None)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")

    docs, left = read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id: r for r in docs.collect()}
    assert set(left["quality rules"]) == set(texts) - {30, 31, 32, 33}
    assert set(left["quality rules"]) - set(left["exact copies"]) == {1}
    near = set(left["exact copies"]) - set(left["near copies"])
    assert len(near) == 1 and near < {2, 21}
    assert set(left["personal data"]) == set(left["near copies"])
    redacted = left["personal data"][22]
    assert "ann@" not in redacted.text and redacted.n_chars == len(redacted.text)
    assert left["personal data"][5].text == texts[5]

    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens))
    assert set(pieces) == set(left["personal data"])
    for own in pieces.values():
        at = 0
        for start, length, _ in sorted(own):
            assert start == at
            at += length
        assert at == own[0][2]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return read_table(spark, f"{data_root()}/odd", "documents").select("doc_id", "text").cache()


def test_repeated_lines_equal_those_counted_one_by_one(odd_docs):
    rows = [tuple(r) for r in odd_docs.collect()]
    holders = defaultdict(set)

    def key(line):
        return line.strip(BLANKS).translate(TO_LOWER)

    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 40:
                holders[key(line)].add(doc_id)
    shared = {k: max(ids) for k, ids in holders.items() if len(ids) >= 5}
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or shared.get(key(x), doc_id) == doc_id]
        expected.append((str(doc_id), len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = repeated_lines.without_repeated_lines(odd_docs).select("doc_id", "n_lines", "n_dropped", "text").collect()
    assert shared and sorted((str(r[0]), *r[1:]) for r in found) == sorted(expected)


def test_exact_copies_equal_those_grouped_in_one_place(odd_docs):
    groups = defaultdict(list)
    for doc_id, text in odd_docs.collect():
        groups[(text or "").translate(TO_LOWER)].append(doc_id)
    expected = []
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(str(i), str(keep), len(ids), i == keep) for i in ids]
    found = exact_duplicates.find_copies(odd_docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert max(map(len, groups.values())) > 1
    assert sorted((str(a), str(b), n, kept) for a, b, n, kept in found) == sorted(expected)

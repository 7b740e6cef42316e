"""Every text operator on small odd rows: nulls, blanks, ties, repeated rows, empty tables and clashing columns."""

from __future__ import annotations

import base64
import os
import random
import string
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import (
    byte_pairs,
    decision_lists,
    exact_duplicates,
    licences,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    quality_scores,
    repeated_lines,
    token_counts,
    word_tokens,
)

LONG = " ".join(f"word{i}" for i in range(300))
SHARED = "This line of more than forty characters is in many of the documents."
# Made-up texts; the address, numbers and key belong to nobody.
TEXTS = {
    1: "Hello  World ñandú\n x",
    2: "hello  world ñandú\n X",
    3: None,
    4: "",
    5: " \t\n",
    6: LONG,
    7: LONG.replace("word150", "other"),
    8: f"a\n{SHARED}\nb\n  {SHARED.upper()}\t",
    9: f"{SHARED}\n5",
    10: f"{SHARED}\n6",
    11: f"{SHARED}\n7",
    12: f"{SHARED}\n8",
    13: "write to ann@mail7.example.com or 10.0.0.7, card 4111 1111 1111 1111, +1 (974) 555-3436, ssn 219-09-9999",
    14: "Released under the MIT License.\nMore text.",
    15: "x" * 3000,
    16: "one two three four five six one two three four five",
}


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with columns whose names the operators use themselves."""
    rows = [(i, t, "mine", i) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words long").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def _file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_copies(docs, empty):
    found = _by_id(exact_duplicates.find_copies(docs, bucket_bytes=500))
    assert len(found) == len(TEXTS)
    assert (found[1].keep_id, found[1].group_size, found[1].kept) == (2, 2, False)
    assert [found[i].keep_id for i in (3, 4, 5)] == [4, 4, 5]
    kept = exact_duplicates.drop_copies(docs.unionAll(docs))
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == {i: 2 for i in TEXTS if i not in (1, 3)}
    assert exact_duplicates.find_copies(empty).count() == 0


def test_copies_are_dropped_row_by_row(spark):
    rows = [(None, "alone"), (None, "copy"), (7, "copy"), (1, "a"), (1, "b"), (2, "b")]
    kept = exact_duplicates.drop_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {(None, "alone"), (7, "copy"), (1, "a"), (2, "b")}


def test_near_copies_are_dropped_row_by_row(spark):
    """Document 5 has a text of its own and a near copy of document 3's."""
    alone = " ".join(f"other{i}" for i in range(300))
    rows = [(5, alone), (5, LONG.replace("word150", "new")), (3, LONG), (None, LONG)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {(5, alone), (3, LONG), (None, LONG)}


def test_buckets_split_until_they_fit():
    assert exact_duplicates.split_buckets(np.array([5, 5, 0, 1]), 6) == [(0, 1), (1, 2), (2, 4)]


def test_near_copies(docs, empty):
    found = _by_id(near_duplicates.near_duplicates(docs.unionAll(docs.where("doc_id = 6")), width=2))
    assert (found[7].component_id, found[7].kept, found[6].kept) == (6, False, True)
    assert [found[i].n_shingles for i in (3, 4, 5, 15)] == [0, 0, 0, 1]
    assert all(found[i].kept for i in (3, 4, 5))
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_copies_around_one_text_are_found_without_all_pairs(spark):
    """Each copy changes other words, so copies are like the original and less like each other."""
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base)] + [" ".join(w if i % 23 != k else f"c{k}x{i}" for i, w in enumerate(base)) for k in range(23)]
    frame = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(frame, width=2)
    assert {r.component_id for r in found.collect()} == {100}


@pytest.mark.parametrize("pivot_rounds", [0, 2])
def test_near_copies_agree_with_comparing_all_pairs(spark, pivot_rounds):
    draw = np.random.default_rng(7)
    texts = []
    for i in range(120):  # copies of one text with 0 to 20 words changed or added, around the limit of similarity
        words = [f"w{k}" for k in range(100)]
        for k in draw.integers(0, 100, draw.integers(0, 21)):
            words[k] = f"v{draw.integers(0, 40)}"
        texts.append(" ".join(words + [f"u{i % 9}"] * (i % 3)))
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert 1 < len(set(label)) < len(label)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(frame, width=2, pivot_rounds=pivot_rounds)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(label))


def test_personal_data(docs, empty):
    found = _by_id(personal_data.find_personal_data(docs))
    row = found[13]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    assert row.spans.split(",")[0] == "email:9:30" and "id_number" in row.spans
    assert found[3].spans == found[6].spans == ""
    clean = _by_id(personal_data.redact(docs))
    assert clean[13].text == "write to <email> or <ip>, card <card>, <phone>, ssn <id_number>"
    assert clean[3].text is None and clean[13].kept == "mine"
    assert personal_data.find_personal_data(empty).count() == 0


def test_keys_of_forms_outside_the_examples_are_found():
    """Keys and sentences are drawn at random for this test; none opens anything."""
    draw = random.Random(11)
    plain = string.ascii_letters + string.digits
    some = lambda n, chars=plain: "".join(draw.choices(chars, k=n))
    forms = [
        lambda: str(uuid.UUID(int=draw.getrandbits(128))),
        lambda: f"pk_test_{some(24)}",
        lambda: f"github_pat_{some(22)}_{some(59)}",
        lambda: f"xoxb-{some(12, string.digits)}-{some(12, string.digits)}-{some(24)}",
        lambda: f"SG.{some(22)}.{some(43, plain + '-_')}",
        lambda: f"AIza{some(35, plain + '-_')}",
        lambda: base64.b64encode(draw.randbytes(32)).decode(),
    ]
    places = ["the new credential is {} since Monday", "{}", "api_key={}", '{{"key":"{}"}}', "Please rotate {}, it leaked."]
    held_out = [(form(), place) for form in forms for place in places for _ in range(20)]
    found = personal_data.find_spans([place.format(key) for key, place in held_out], personal_data.default_model())
    hits = sum(key not in personal_data.redacted(p.format(key), spans) for (key, p), (_, spans) in zip(held_out, found))
    assert hits >= 0.97 * len(held_out)
    ordinary = [
        "see https://www.example.com/news/2021/05/17/some-article-12345 now",
        "at 2024-05-17T10:30:00Z we met",
        "open src/main/java/com/x1/Abc2Test.java or IMG_20240517_103000.jpg",
    ]
    assert all(not spans for _, spans in personal_data.find_spans(ordinary, personal_data.default_model()))


def test_long_lines_of_numbers_are_labelled_in_bounded_batches(monkeypatch):
    """The id numbers are made up."""
    model, sizes = personal_data.default_model(), []
    decode = type(model).decode

    def watched(self, sequences):
        sizes.append(len(sequences) * max(map(len, sequences), default=0))
        return decode(self, sequences)

    monkeypatch.setattr(type(model), "decode", watched)
    words = [f"ssn 321-54-{1000 + i} and" if i % 7 == 0 else "12" for i in range(9000)]
    spans, *short = personal_data.model_spans([" ".join(words), *["ssn 321-54-9876 and"] * 3000], model)
    assert len([s for s in spans if s[2] == "id_number"]) == len(range(0, 9000, 7))
    assert short == [[(4, 15, "id_number")]] * 3000
    assert max(sizes) <= personal_data.PADDED
    spans = personal_data.model_spans([" ".join(["321-54-9876"] * 5000)], model)[0]
    assert sum(end - start + 1 for start, end, _ in spans) == 5000 * 12


def test_quality_statistics_and_rules(docs, empty, spark):
    found = {r.document.doc_id: r for r in quality_rules.judge(docs, []).collect()}
    assert (found[16].n_words, found[16].n_repeat_words, found[16].kept) == (11, 10, False)
    assert (found[3].n_words, found[8].n_dup_lines, found[6].kept) == (0, 0, True)
    labels = spark.createDataFrame([(6, None), (None, 1)], "doc_id long, quality int")
    assert quality_rules.learn_rules(docs, labels) == []
    kept = quality_rules.keep_good(docs, [])
    assert kept.columns == docs.columns and {r.kept for r in kept.collect()} == {"mine"}
    assert quality_rules.judge(empty, []).count() == 0


def test_rules_are_learned_where_a_threshold_separates():
    random = np.random.default_rng(3)
    table = {"noise": random.random(600), "share": random.random(600)}
    bad = table["share"] > 0.8
    rules = decision_lists.learn(table, bad)
    hit = np.logical_or.reduce([decision_lists.covered(r, table, 600) for r in rules])
    assert (hit == bad).mean() > 0.93


def test_token_counts_match_the_library(docs, empty):
    from sentencepiece import SentencePieceProcessor

    path = _file("piece_bpe_32k.model")
    processor = SentencePieceProcessor(model_file=path)
    found = _by_id(token_counts.count_tokens(docs, path))
    assert {i: r.n_tokens for i, r in found.items()} == {i: len(processor.encode(t or "")) for i, t in TEXTS.items()}
    for text in ("  a", "a  ", " ", "   ", "a ▁ b", "a\n b"):
        parts = token_counts.parts(text.encode())
        assert sum(len(processor.encode(p.decode())) if p else 1 for p in parts) == len(processor.encode(text)), text
    assert token_counts.count_tokens(empty, path).count() == 0


def test_repeated_lines(docs, empty):
    found = _by_id(repeated_lines.without_repeated_lines(docs))
    assert (found[8].text, found[8].n_lines, found[8].n_dropped, found[8].keep) == ("a\nb", 4, 2, [0b101])
    assert (found[9].text, found[12].text) == ("5", TEXTS[12])
    assert (found[3].text, found[3].n_lines) == ("", 1)
    assert repeated_lines.without_repeated_lines(empty).count() == 0


def test_byte_pairs_match_the_library(docs, empty):
    import hashlib

    import tiktoken

    path = _file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = byte_pairs.read_ranks(f.read())
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, row in _by_id(byte_pairs.encode_and_decode(docs, path)).items():
        ids = np.array(encoding.encode_ordinary(TEXTS[i] or ""), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest()), i
        assert row.decoded_sha256 == hashlib.sha256((TEXTS[i] or "").encode()).hexdigest()
    assert byte_pairs.encode_and_decode(empty, path).count() == 0


def test_packing_loses_no_token(docs, empty):
    from tokenizers import Tokenizer

    path = _file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(docs, path, capacity=256).collect()
    for i, text in TEXTS.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : at].tobytes())
        assert at == len(ids)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256
    assert packing.pack(empty, path).count() == 0


def test_accented_words_go_straight_to_the_merges():
    from types import SimpleNamespace

    from tokenizers import Tokenizer

    tokenizer, texts = Tokenizer.from_file(_file("word_bpe_49k.json")), []

    def encode_batch_fast(batch, **options):
        texts.extend(batch)
        return tokenizer.encode_batch_fast(batch, **options)

    watched = SimpleNamespace(
        encode_batch_fast=encode_batch_fast, pre_tokenizer=tokenizer.pre_tokenizer, model=tokenizer.model
    )
    words = ["\u00e9t\u00e9.", "\u00e0", "stra\u00dfe,", "\u00ff\u00f1###", "word", "a).", "n\u00f6"]
    ids, counts = packing.word_encoder(watched)([word.encode() for word in words])
    expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected
    assert texts == ["\0"]


def test_a_full_word_table_keeps_words_that_came_again():
    encoded = []

    def encode(words):
        encoded.extend(words)
        return word_tokens.flat([[len(word), int(word[1:])] for word in words])

    table = word_tokens.WordTable(encode, max_words=8, flag=lambda word: word.endswith(b"0"))
    for n in range(50):
        words = [b"w7", b"w%d" % (100 + n), b"w20"]
        codes = table.codes(words)
        assert table.ids(codes).tolist() == [2, 7, 4, 100 + n, 3, 20]
        assert table.flags[codes].tolist() == [False, n % 10 == 0, True]
    assert len(encoded) == len(set(encoded)) == 52


def test_cuts_prefer_document_ends():
    assert packing.choose_cuts([0, 90, 100, 190, 200], [0, 64, 0, 64, 0], 100) == [0, 2, 4]


def test_factorisation_identity():
    random = np.random.default_rng(5)
    x, v = random.random((4, 6)), random.random((6, 3))
    pairs = [sum(r[i] * r[j] * v[i] @ v[j] for i in range(6) for j in range(i)) for r in x]
    model = quality_scores.FactorisationMachine(0.0, np.zeros(6), v)
    assert np.allclose(model.score(x), 1 / (1 + np.exp(-np.array(pairs))))


def test_quality_scores(docs, empty, spark):
    labels = spark.createDataFrame([(i, int(i != 15)) for i in TEXTS], "doc_id long, quality int")
    model = quality_scores.learn(docs, labels)
    found = _by_id(quality_scores.score(docs, model))
    assert len(found) == len(TEXTS) and all(0 <= r.score <= 1 for r in found.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items())
    assert quality_scores.score(empty, quality_scores.learn(docs, labels.where("false"))).count() == 0


def test_licences(docs, empty):
    found = _by_id(licences.find_licences(docs))
    assert found[14].licences == ["MIT"] and found[14].matches[0].line == 0
    assert all(r.licences == [] for i, r in found.items() if i != 14)
    assert licences.find_licences(empty).count() == 0


def test_licences_in_full_wrapped_and_embedded(spark):
    mit, bsd = licences.TEXTS["MIT"][0], licences.TEXTS["BSD-3-Clause"][0]
    texts = {
        ("MIT",): f"A tool\n\nCopyright 2020 Ann\n\n{mit}\nThe end.",
        ("BSD-3-Clause",): bsd.replace(" ", "\n"),
        ("Apache-2.0",): "All of this is licensed\nunder the Apache\nLicense, Version 2.0, as we said before.",
        ("GPL-3.0", "MIT"): f"This project is licensed under the MIT License.\n\n{licences.TEXTS['GPL-3.0'][0]}",
        (): "It was done under the terms of the contract, and released under the MIT flag. A license is needed.",
    }
    found = _by_id(licences.find_licences(spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")))
    assert [tuple(found[i].licences) for i in range(len(texts))] == list(texts)
    assert [m.line for m in found[0].matches] == [5] and [m.line for m in found[2].matches] == [0]

"""The mix of sources: targets, whole blocks, an even spread, and a result that does not change."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tillroll.llm import mixing

# Words of each document by source; one source holds over a third of all words, and one document is very long.
SIZES = {"big": [9000, *range(1, 60)], "b": [300] * 5, "ç": [0, 40, 60], "z": [2000], None: [500, 1], "empty": [0]}


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with repeated rows, null texts and a column named like one of the result."""
    rows = [(s, " word\n" * n) for s, sizes in SIZES.items() for n in sizes]
    rows = [(i, text, source, "mine") for i, (source, text) in enumerate(rows)]
    rows += [(1000, "twice the same row", "b", "mine")] * 2 + [(1001, None, "z", "mine"), (None, "no id here", "b", "mine")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(5)


def expected_targets(sizes, weights, percent, repeats):
    """Shares by weight; whoever is above the most it may give is held there, and the rest is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    held: dict = {}
    while True:
        rest = sum(sizes.values()) * percent / 100 - sum(held.values())
        free = sum(weight[s] for s in sizes if s not in held)
        above = [s for s in sizes if s not in held and rest * weight[s] / free > repeats * sizes[s]]
        if not above:
            return {s: held.get(s, rest * weight[s] / free if free else 0.0) for s in sizes}
        held |= {s: repeats * sizes[s] for s in above}


def test_each_source_reaches_its_target(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "SLOT", 100)
    monkeypatch.setattr(mixing, "CHUNK", 7)
    pieces = mixing.mix_sources(docs).collect()
    sizes = Counter()
    for source, own in SIZES.items():
        sizes[source] += sum(own)
    sizes["b"] += 2 * 4 + 3
    targets = expected_targets(sizes, (5, 2, 1), 150, 2)
    taken, last = Counter(), defaultdict(list)
    for p in pieces:
        assert p.target == pytest.approx(targets[p.source]) and p.source_size == sizes[p.source]
        taken[p.source] += p.length
        if p.place is not None:
            last[p.place].append(p)
    for source, target in targets.items():
        assert taken[source] == round(target)

    # Every word of a document is taken at most twice, and no piece reaches over its document's end.
    times = Counter()
    for p in pieces:
        assert 0 <= p.start and p.start + p.length <= p.size
        times.update((p.row_id, word) for word in range(p.start, p.start + p.length))
    assert max(times.values()) == 2

    # Slots of one source are equal but for its last one, and each stretch of the mix holds its share.
    slots = {place: sum(p.length for p in own) for place, own in last.items()}
    assert max(slots.values()) < 250
    places = sorted(slots)
    for low in range(4):
        part = places[low * len(places) // 4 : (low + 1) * len(places) // 4]
        words = sum(slots[place] for place in part if last[place][0].source == "big")
        assert words == pytest.approx(taken["big"] / 4, rel=0.1)


def test_one_row_per_document_and_the_same_result_again(spark, docs):
    rows = [sorted(map(str, mixing.taken_per_document(mixing.mix_sources(d)).collect())) for d in (docs, docs.repartition(3))]
    assert rows[0] == rows[1] and len(rows[0]) == docs.count()


def test_no_documents_and_no_words(docs):
    assert mixing.taken_per_document(mixing.mix_sources(docs.where("false"))).count() == 0
    silent = mixing.taken_per_document(mixing.mix_sources(docs.where("text is null"))).collect()
    assert [(r.doc_id, r.size, r.target, r.taken) for r in silent] == [(1001, 0, 0.0, 0)]

"""How the tokens of two vocabularies overlap in the same texts.

Two tokens are linked where their byte ranges overlap.  The first pass aligns
all documents and counts, for every pair of ids, the documents that hold it
linked.  A minimal perfect hash numbers the distinct pairs, so that counts are
plain vectors, which are added up in a tree.  The second pass aligns the
documents again and looks the counts up; stored keys confirm each find.

Neither vocabulary may have tokens that reach over a single space between two
words.  A word is then aligned by itself, once for all its occurrences.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tillroll.llm.perfect_hashing import PerfectHash, build
from tillroll.llm.storage import stored
from tillroll.llm.word_tokens import WordTable

#: Pairs are dealt over this many tables by their first id, so a table's size is bounded by the vocabularies.
TABLES = 64
#: Count vectors that one task adds up.
BRANCHES = 64
#: Pairs whose counts are sent to the tasks at once.  More pairs take further passes.
PAIRS_AT_ONCE = 8_000_000
#: Pairs that a task holds before it passes their counts on, words that it remembers, and texts it takes together.
HELD_PAIRS, KNOWN_WORDS, TEXTS = 4_000_000, 300_000, 512
#: Words that the sentencepiece vocabulary encodes at once.
TOGETHER = 256

_CUT = re.compile(r"(?<=\S) (?=\S)")


def words_of(text: str) -> list[str]:
    """The text cut at each space between two visible characters."""
    words = text.split(" ")
    # In most texts each space is one, which is quicker to find out than to search for all cuts.
    return words if all(words) and " ".join(map(str.strip, words)) == text else _CUT.split(text)


def _byte_level() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


#: How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The faster library gives up on runs of blanks of some hundred thousand characters.
LONG_BLANKS = re.compile(r"\s{10000}")


def _by_ranks(definition: str, entries: list[bytes]) -> Encoding | None:
    """The vocabulary in a faster library, or None if it does more than merge bytes in the order of its ids."""
    parts = json.loads(definition)
    split, model = parts["pre_tokenizer"] or {}, parts["model"]
    plain = (
        parts["normalizer"] is None
        and (split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True)) == ("ByteLevel", False, True)
        and model["type"] == "BPE"
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and all(token["special"] for token in parts["added_tokens"])
    )
    if not plain:
        return None
    merges = (merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"])
    merged = [model["vocab"]["".join(merge)] for merge in merges]
    if merged != list(range(256, 256 + len(merged))):
        return None
    ranks = {entries[i]: i for i in range(256 + len(merged))}
    return Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order; sorting makes use of parts that are sorted already."""
    values = np.sort(values, kind="stable")
    return values[np.flatnonzero(np.diff(values, prepend=values[:1] - 1))]


class Aligner:
    """Links between a byte-level vocabulary (A) and a sentencepiece vocabulary (B)."""

    def __init__(self, a_definition: str, b_model: bytes) -> None:
        self._a = Tokenizer.from_str(a_definition)
        self._a.encode_special_tokens = True
        self._lossless = self._a.normalizer is None
        self._b = SentencePieceProcessor(model_proto=b_model)
        byte_of = _byte_level()
        entries = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        self._a_bytes = [bytes(byte_of[c] for c in e) if all(c in byte_of for c in e) else e.encode() for e in entries]
        pieces = [(i, self._b.id_to_piece(i)) for i in range(self._b.get_piece_size())]
        self._b_bytes = [
            bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces
        ]
        self._a_ranks = _by_ranks(a_definition, self._a_bytes)
        self._lengths = [np.array(list(map(len, tokens)), np.int64) for tokens in (self._a_bytes, self._b_bytes)]
        self.sizes = len(self._a_bytes), len(self._b_bytes)

    def _a_ids(self, text: str) -> list[int]:
        if self._a_ranks is None or LONG_BLANKS.search(text):
            return self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return self._a_ranks.encode_ordinary(text)

    def _b_ids(self, text: str) -> list[int]:
        """The ids of the text, taken in parts of some words each, as the library slows down on long texts."""
        words = words_of(text)
        if len(words) <= TOGETHER:
            return self._b.encode(text)
        parts = [" ".join(words[low : low + TOGETHER]) for low in range(0, len(words), TOGETHER)]
        return list(chain.from_iterable(self._b.encode(parts, num_threads=1)))

    def align(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Per link, in order: A id, B id, what ends with it (1: the A token, 2: the B token, 3: both), and where.

        None if the tokens' bytes are not those of the text after one space.
        """
        a, b = np.array(self._a_ids(" " + text), np.int64), np.array(self._b_ids(text), np.int64)
        whole = b" " + text.encode()
        # Without a normaliser, byte-level tokens always give the text back.
        sides = [(self._b_bytes, b)] if self._lossless else [(self._a_bytes, a), (self._b_bytes, b)]
        if any(b"".join(map(own.__getitem__, ids.tolist())) != whole for own, ids in sides):
            return None
        a_ends, b_ends = np.cumsum(self._lengths[0][a]), np.cumsum(self._lengths[1][b])
        # Between two neighbouring ends lies one A token and one B token, and no pair of tokens shares two such ranges.
        ends = _distinct(np.concatenate([a_ends, b_ends]))
        i, j = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        return a[i], b[j], (a_ends[i] == ends) + 2 * (b_ends[j] == ends), ends

    def links(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Rows of A id, B id and what ends there, for all words, and the number of rows of each.

        A word that the vocabularies don't give back unchanged has none.
        """
        # Words with visible ends can share one text.  Others, found at the ends of documents, are aligned alone.
        together = [i for i, word in enumerate(words) if word and word == word.strip()]
        alone = set(range(len(words))).difference(together)
        counts, first = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        rows, n_rows = [np.zeros((0, 3), np.uint32)], 0
        todo = [together, *([i] for i in sorted(alone))]
        while todo:
            group = todo.pop()
            if not group:
                continue
            own = [words[i] for i in group]
            text = " ".join(own)
            *columns, ends = self.align(text) or [np.zeros(1, np.int64)]
            sizes = map(len, own if text.isascii() else map(str.encode, own))
            word_ends = np.cumsum(np.fromiter(sizes, np.int64, len(own)) + 1)
            cuts = np.searchsorted(ends, word_ends) + 1
            if ends[-1] != word_ends[-1] or (ends[cuts - 1] != word_ends).any():
                half = len(group) // 2
                todo += [group[:half], group[half:]] if half else []
                continue
            counts[group] = np.diff(cuts, prepend=0)
            first[group] = n_rows + cuts - counts[group]
            rows.append(np.stack(columns, 1).astype(np.uint32))
            n_rows += len(ends)
        shift = first - (np.cumsum(counts) - counts)
        return np.concatenate(rows)[np.repeat(shift, counts) + np.arange(counts.sum())], counts


@lru_cache(maxsize=1)
def _aligner(a_definition: str, b_model: bytes) -> tuple[Aligner, WordTable]:
    """The vocabularies and known words, kept for the later tasks of the same Python process."""
    aligner = Aligner(a_definition, b_model)

    def pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        links, counts = aligner.links(words)
        return links[:, :2].ravel(), 2 * counts

    return aligner, WordTable(pairs, KNOWN_WORDS)


def _texts(column: pa.Array) -> Iterator[list[list[str]]]:
    """The words of some texts at a time; a null or empty text has none."""
    for low in range(0, len(column), TEXTS):
        yield [words_of(text) if text else [] for text in column[low : low + TEXTS].to_pylist()]


def _added(keys: list[np.ndarray], amounts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(amounts), len(distinct)).astype(np.int64)


def _pair_counts(docs: DataFrame, a_definition: str, b_model: bytes) -> DataFrame:
    """Per task and pair of ids: the number of its documents that hold the pair linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, table = _aligner(a_definition, b_model)
        keys, amounts, size = [], [], 0
        for batch in batches:
            for texts in _texts(batch["text"]):
                codes = table.codes([word for words in texts for word in words])
                for own in np.split(codes, np.cumsum([len(words) for words in texts])[:-1]):
                    own = _distinct(own)
                    if len(own) and table.counts[own].all():
                        linked = table.ids(own).reshape(-1, 2).astype(np.int64)
                        keys.append(_distinct(linked[:, 0] * aligner.sizes[1] + linked[:, 1]))
                        amounts.append(np.ones(len(keys[-1]), np.int64))
                        size += len(keys[-1])
                if size >= HELD_PAIRS:
                    keys, amounts = ([part] for part in _added(keys, amounts))
                    size = len(keys[0])
                    if size >= HELD_PAIRS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(keys[0]), pa.array(amounts[0])], names=["pair", "n"])
                        keys, amounts, size = [], [], 0
        if keys:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _added(keys, amounts))), names=["pair", "n"])

    return docs.select("text").mapInArrow(run, "pair long, n long").withColumn("task", F.spark_partition_id())


def _functions(pairs: DataFrame) -> DataFrame:
    """Per table: the hash function of its distinct pairs, and the pairs in the order of their numbers."""

    def run(rows: pa.Table) -> pa.Table:
        keys = rows["pair"].to_numpy()
        levels = build(keys)
        placed = np.empty_like(keys)
        placed[PerfectHash(levels).numbers(keys)] = keys
        row = {"part": rows["part"][:1], "levels": pa.array([levels], pa.list_(pa.binary()))}
        return pa.table(row | {"pairs": pa.array([placed.tobytes()], pa.binary()), "size": pa.array([len(keys)], pa.int64())})

    distinct = pairs.select("part", "pair").distinct()
    return distinct.groupBy("part").applyInArrow(run, "part long, levels array<binary>, pairs binary, size long")


def _totals(pairs: DataFrame, functions: DataFrame) -> DataFrame:
    """Per table: the vector of its pairs' counts over all tasks, summed in a tree."""
    schema = "part long, branch long, counts binary"

    def row(rows: pa.Table, counts: np.ndarray) -> pa.Table:
        group = {name: rows[name][:1] for name in ("part", "branch")}
        return pa.table(group | {"counts": pa.array([counts.tobytes()], pa.binary())})

    def vector(rows: pa.Table, function: pa.Table) -> pa.Table:
        index = PerfectHash(function["levels"][0].as_py())
        numbers = index.numbers(rows["pair"].to_numpy())
        counts = np.bincount(numbers, rows["n"].to_numpy(), index.size).astype(np.int64)
        return row(rows, counts)

    def add(rows: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(vector.as_py(), np.int64) for vector in rows["counts"])
        return row(rows, counts)

    tasks = (pairs.agg(F.max("task")).first()[0] or 0) + 1
    branches = -(-tasks // BRANCHES)
    leaves = pairs.withColumn("branch", F.expr(f"task div {BRANCHES}"))
    wanted = leaves.select("part", "branch").distinct().join(functions.select("part", "levels"), "part")
    wanted = wanted.selectExpr("part own_part", "branch own_branch", "levels").groupBy("own_part", "own_branch")
    sums = leaves.groupBy("part", "branch").cogroup(wanted).applyInArrow(vector, schema)
    while branches > 1:
        branches = -(-branches // BRANCHES)
        sums = sums.withColumn("branch", F.expr(f"branch div {BRANCHES}")).groupBy("part", "branch").applyInArrow(add, schema)
    return sums.select("part", "counts")


class PairCounts:
    """Document counts of id pairs, for the tables in ``rows`` (part, levels, pairs, counts)."""

    def __init__(self, rows: list, width: int) -> None:
        self._width, self._tables = width, {}
        for row in rows:
            pairs, counts = np.frombuffer(row.pairs, np.int64), np.frombuffer(row.counts, np.int64)
            # All pairs of an A id are in one table, so its highest count is found here.
            own = pairs // width
            highest = np.zeros(own.max() + 1, np.int64)
            np.maximum.at(highest, own, counts)
            self._tables[row.part] = PerfectHash(row.levels), pairs, counts, counts == highest[own]

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count, and whether it is the highest of its A id.

        Pairs of other tables get 0, and so do those found only in documents without tokens, which were not counted.
        """
        counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        part = pairs // self._width % TABLES
        order = np.argsort(part, kind="stable")
        for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            if len(at) and part[at[0]] in self._tables:
                index, keys, own, highest = self._tables[part[at[0]]]
                numbers = index.numbers(pairs[at])
                counted = keys[numbers] == pairs[at]
                counts[at], best[at] = own[numbers] * counted, highest[numbers] * counted
        return counts, best


class _GroupTexts:
    """Writes groups of ids: ``a1,a2|b1;a3|b2``, each group the ids of its A tokens, then those of its B tokens."""

    def __init__(self, n_ids: int) -> None:
        self._names = np.array([[f"{i}{mark}" for mark in ",|;"] for i in range(n_ids)], object)
        self._sizes = np.array([len(name) for name in self._names[:, 0]], np.int64)

    def write(self, links: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each word, given the links of all words and their number per word."""
        ended = links[:, 2]
        a, b = np.flatnonzero(ended & 1), np.flatnonzero(ended & 2)
        # Groups end where both do: the links up to there tell how many tokens of either kind come first.
        group = np.cumsum(ended == 3) - (ended == 3)
        ids = np.concatenate([links[a, 0], links[b, 1]])
        order = np.argsort(np.concatenate([2 * group[a], 2 * group[b] + 1]), kind="stable")
        mark = np.concatenate([ended[a] == 3, 2 * (ended[b] == 3)])
        written = "".join(self._names[ids[order], mark[order]].tolist())
        sizes = np.bincount(group[a], self._sizes[links[a, 0]], len(links)) + np.bincount(group[b], self._sizes[links[b, 1]], len(links))
        group_ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        n_groups = np.concatenate([[0], np.cumsum(ended == 3)])
        ends = np.cumsum(counts)
        return [
            written[low:high]
            for low, high in zip(group_ends[n_groups[ends - counts]].tolist(), group_ends[n_groups[ends]].tolist(), strict=True)
        ]


FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def _sums(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Column sums of successive parts of ``rows``, which have the given sizes."""
    running = np.zeros((len(rows) + 1, rows.shape[1]), np.int64)
    np.cumsum(rows, 0, out=running[1:])
    ends = np.cumsum(sizes)
    return running[ends] - running[ends - sizes]


def _look_up(docs: DataFrame, a_definition: str, b_model: bytes, rows: list, last: bool) -> DataFrame:
    """Aligns the documents again; adds to ``n_best`` and ``count_sum`` what the pairs in ``rows`` give.

    The ``last`` pass leaves the texts out.
    """
    sent = docs.sparkSession.sparkContext.broadcast(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, _ = _aligner(a_definition, b_model)
        table = PairCounts(sent.value, aligner.sizes[1])
        writer = _GroupTexts(max(aligner.sizes))
        # Words met so far: their numbers, and by number their figures and groups.
        known: dict[str, int] = {}
        figures, written = np.zeros((0, len(FIGURES)), np.int64), []

        def learn(words: list[str]) -> tuple[np.ndarray, list[str]]:
            links, sizes = aligner.links(words)
            counts, best = table.find(links[:, 0].astype(np.int64) * aligner.sizes[1] + links[:, 1])
            ended = links[:, 2]
            columns = [ended & 1 > 0, ended & 2 > 0, ended == 3, np.ones(len(links), np.int64), best, counts]
            return _sums(np.stack(columns, 1), sizes), writer.write(links, sizes)

        for batch in batches:
            before = np.stack([batch[name].to_numpy() for name in FIGURES[4:]], 1)
            low = 0
            for texts in _texts(batch["text"]):
                if len(known) > KNOWN_WORDS:
                    known.clear()
                    figures, written = figures[:0], []
                words = [word for own in texts for word in own]
                new = [word for word in dict.fromkeys(words) if word not in known]
                if new:
                    added, groups = learn(new)
                    figures, written = np.concatenate([figures, added]), written + groups
                    known.update(zip(new, range(len(known), len(written)), strict=True))
                codes = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                sizes = np.array([len(own) for own in texts])
                own = figures[codes]
                whole = (sizes > 0) & (_sums(own[:, 3:4] == 0, sizes)[:, 0] == 0)
                totals = _sums(own, sizes) * whole[:, None]
                totals[:, 4:] += before[low : low + len(texts)]
                # Every group ends with a semicolon, which the last one of a text goes without.
                groups = [
                    "".join(map(written.__getitem__, part.tolist()))[:-1] if good else ""
                    for part, good in zip(np.split(codes, np.cumsum(sizes)[:-1]), whole, strict=True)
                ]
                kept = pa.nulls(len(texts), pa.string()) if last else batch["text"][low : low + len(texts)]
                columns = [batch["doc_id"][low : low + len(texts)], kept]
                columns += [pa.array(column) for column in totals.T] + [pa.array(groups, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", *FIGURES, "groups"])
                low += len(texts)

    figures = ", ".join(f"{name} long" for name in FIGURES)
    return docs.mapInArrow(run, f"doc_id long, text string, {figures}, groups string")


def align_vocabularies(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Per row: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.

    ``n_a`` and ``n_b`` count tokens.  Groups end where tokens of both
    vocabularies end; ``groups`` lists their ids.  ``count_sum`` adds up, over
    all links, the number of documents with that pair of ids, and ``n_best``
    counts the links whose pair is the most frequent of its A id.  Texts that
    are null, empty or not given back unchanged by both vocabularies have no tokens.
    """
    with open(a_file, encoding="utf-8") as f:
        a_definition = f.read()
    with open(b_file, "rb") as f:
        b_model = f.read()
    width = SentencePieceProcessor(model_proto=b_model).get_piece_size()
    pairs = _pair_counts(docs, a_definition, b_model).withColumn("part", F.expr(f"pair div {width} % {TABLES}"))
    pairs = stored(pairs, "linked-pairs")
    functions = stored(_functions(pairs), "pair-functions")
    tables = stored(functions.join(_totals(pairs, functions), "part"), "pair-counts")

    rounds, size = [[]], 0
    for part, n in tables.select("part", "size").sort("part").collect():
        if rounds[-1] and size + n > PAIRS_AT_ONCE:
            rounds, size = [*rounds, []], 0
        rounds[-1].append(part)
        size += n
    found = docs.selectExpr("cast(doc_id as long) doc_id", "text", "0L n_best", "0L count_sum")
    for number, parts in enumerate(rounds):
        if number:
            found = stored(found.select("doc_id", "text", "n_best", "count_sum"), "counted-links")
        counts = tables.where(F.col("part").isin(parts)).collect()
        found = _look_up(found, a_definition, b_model, counts, last=number == len(rounds) - 1)
    return found.drop("text")

"""Packing documents into training sequences without changing their order.

Each task turns its documents into one stream of tokens, in the order it reads
them, and chooses where to cut the stream into sequences.  Dynamic programming
over the possible cuts (ends of documents, ends of sentences, and points inside
very long sentences) minimises padding plus a penalty for each document cut in
two.  Padding is linear in a sequence's length, so the best earlier cut within
reach is the front of a monotone queue.  Sequences whose length is a power of
two need no padding, and the choice makes use of that.

A null text is empty: it consists of the end token alone.
"""

from __future__ import annotations

import re
import zlib
from array import array
from codecs import charmap_decode
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillroll.llm.hashed_words import texts_of
from tillroll.llm.word_tokens import WordTable, flat

END = 1
#: Costs in padded tokens: a sequence of its own, and a document cut after a sentence or within one.
PER_SEQUENCE, AFTER_SENTENCE, IN_SENTENCE = 64, 8, 64
#: Bytes of text whose words are looked up together.
TOGETHER = 1 << 20
#: Per line: small Latin letters, accented ones included, then any marks but an apostrophe, which can begin a part
#: of its own; both are empty if the line holds anything else.
_SIMPLE = re.compile(rb"^(?:((?:[a-z]++|\xc3[\x9f-\xb6\xb8-\xbf])++)([!-&(-/:-@\[-`{-~]*+)|.*)$", re.MULTILINE)
#: Parts of words whose ids are kept.
KEPT_PARTS = 1 << 18
#: The character that stands for each byte in a byte-level vocabulary.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = [byte for byte in range(256) if byte not in _PRINTED]
_CHARACTERS = "".join(chr(byte if byte in _PRINTED else 256 + _OTHERS.index(byte)) for byte in range(256))
SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def choose_cuts(positions: list[int], penalties: list[int], capacity: int) -> list[int]:
    """Indexes of the chosen cuts, from the first (always 0) to the last position.

    ``positions`` rise from 0 in steps of at most ``capacity``.
    """
    worth, back = [0], [0]  # per cut, the least cost up to it plus its position, and the cut before it
    places = np.array(positions)
    exact = defaultdict(list)  # per cut, the earlier cuts at a distance that needs no padding
    for length in (1 << k for k in range(capacity.bit_length()) if PER_SEQUENCE < 1 << k < capacity):
        at = np.searchsorted(places, places - length)
        hits = np.flatnonzero(places[at] == places - length)
        for j, i in zip(hits.tolist(), at[hits].tolist(), strict=True):
            exact[j].append(i)
    reach: deque[int] = deque()  # cuts within reach, their worth rising
    for j in range(1, len(positions)):
        here, latest = positions[j], worth[-1]
        while reach and worth[reach[-1]] >= latest:
            reach.pop()
        reach.append(j - 1)
        while here - positions[reach[0]] > capacity:
            reach.popleft()
        best = reach[0]
        least = worth[best] + capacity - here
        if j in exact:
            for i in exact[j]:
                if worth[i] - positions[i] < least:
                    best, least = i, worth[i] - positions[i]
        worth.append(least + PER_SEQUENCE + penalties[j] + here)
        back.append(best)
    cuts = [len(positions) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


def lowers_case(tokenizer: Tokenizer) -> bool:
    return tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("Ab") == "ab"


def word_encoder(tokenizer: Tokenizer) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]:
    """Encodes words by themselves, at less cost per word than one text each, and without starting threads.

    Small Latin letters with marks behind them, which most words are, go
    straight to the vocabulary's merges if the tokenizer parts the two.  Other
    words are encoded as one text: a zero byte between blanks marks the end of
    each, if the vocabulary has a token for it.  Words that hold a zero byte
    themselves are encoded alone.
    """

    def ids_of(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    mark = ids_of("\0")
    sample = tokenizer.pre_tokenizer.pre_tokenize_str("w\u00f6rd).") if tokenizer.pre_tokenizer else []
    parted = [part for part, _ in sample] == [charmap_decode("w\u00f6rd".encode(), "strict", _CHARACTERS)[0], ")."]
    merges = tokenizer.model

    class Parts(dict):  # the same letters come with different marks
        def __missing__(self, part: bytes) -> bytes:
            text = charmap_decode(part, "strict", _CHARACTERS)[0]
            ids = self[part] = array("I", [token.id for token in merges.tokenize(text)]).tobytes()
            return ids

    parts = Parts()

    def joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text = b" \0 ".join(words) + b" \0"
        if len(mark) != 1 or text.count(b"\0") != len(words):
            return flat([ids_of(word.decode()) for word in words])
        ids = np.array(ids_of(text.decode()), np.uint32)
        ends = np.flatnonzero(ids == mark[0])
        return ids[ids != mark[0]], np.diff(ends, prepend=-1) - 1

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if not parted:
            return joined(words)
        if len(parts) > KEPT_PARTS:
            parts.clear()
        found = _SIMPLE.findall(b"\n".join(words))
        ids = [parts[letters] + parts[marks] if marks else parts[letters] if letters else b"" for letters, marks in found]
        others = [i for i, (letters, _) in enumerate(found) if not letters]
        if others:
            own, counts = joined([words[i] for i in others])
            for i, part in zip(others, np.split(own, np.cumsum(counts)[:-1]), strict=True):
                ids[i] = part.astype(np.uint32, copy=False).tobytes()
        return np.frombuffer(b"".join(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids)) // 4

    return encode


@lru_cache(maxsize=1)
def _word_table(definition: str) -> tuple[WordTable, bool]:
    """The table of a tokenizer, kept for the later tasks of the same Python process, and whether case matters not."""
    tokenizer = Tokenizer.from_str(definition)
    return WordTable(word_encoder(tokenizer), flag=lambda word: word[-1] in b".!?"), lowers_case(tokenizer)


def _together(doc_ids: list, texts: Iterator[bytes]) -> Iterator[list[tuple[int | None, bytes]]]:
    """Documents whose words are looked up together: many short ones, or a long one."""
    group, size = [], 0
    for doc in zip(doc_ids, texts, strict=True):
        group.append(doc)
        size += len(doc[1])
        if size >= TOGETHER:
            yield group
            group, size = [], 0
    if group:
        yield group


class _Stream:
    """Tokens waiting to be cut: whole or partial documents, in order."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity, self.sequence, self.size = capacity, first_sequence, 0
        self.parts: list[tuple[int, int, int, np.ndarray, np.ndarray]] = []  # id, start, doc_tokens, ids, sentence ends

    def add(self, doc_id: int | None, ids: np.ndarray, ends: np.ndarray) -> None:
        step = 64 * self.capacity  # a very long document passes through in slices
        for low in range(0, len(ids), step):
            inside = ends[(ends > low) & (ends <= low + step)] - low
            self.parts.append((doc_id, low, len(ids), ids[low : low + step], inside))
            self.size += len(self.parts[-1][3])

    def cut(self, last: bool) -> Iterator[tuple]:
        """Pieces of the sequences chosen; unless it is the ``last`` time, the final two sequences stay in the stream."""
        penalties = np.full(self.size + 1, -1, np.int8)  # of a cut at each place; below 0 where none may be
        base, bounds = 0, [(0, 0)]
        for _, start, total, ids, ends in self.parts:
            size = len(ids)
            penalties[base : base + size : self.capacity // 8] = IN_SENTENCE
            penalties[ends + base] = AFTER_SENTENCE
            base += size
            bounds.append((base, 0 if start + size == total else IN_SENTENCE))
        at, price = np.array(bounds).T
        penalties[at] = price
        places = np.flatnonzero(penalties >= 0)
        cuts = choose_cuts(places.tolist(), penalties[places].tolist(), self.capacity)
        chosen = places[cuts].tolist()
        if not last:
            chosen = chosen[:-2]
        parts, self.parts, self.size = self.parts, [], 0
        k, base = 0, 0
        for doc_id, start, total, ids, ends in parts:
            done = 0
            while done < len(ids) and base + done < chosen[-1]:
                while base + done >= chosen[k + 1]:
                    k += 1
                piece = ids[done : chosen[k + 1] - base]
                crc = zlib.crc32(piece.astype("<u4", copy=False))
                yield doc_id, start + done, len(piece), crc, total, self.sequence + k, base + done - chosen[k]
                done += len(piece)
            if done < len(ids):
                self.parts.append((doc_id, start + done, total, ids[done:], ends[ends > done] - done))
                self.size += len(ids) - done
            base += len(ids)
        self.sequence += len(chosen) - 1


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Per piece of a document: where it starts, its length and checksum, and its place in a sequence.

    Sequence numbers are unique over the whole result and rise within a task.
    Sequences hold at most ``capacity`` tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, lower = _word_table(definition)
        stream = _Stream(capacity, TaskContext.get().partitionId() << 40)
        fields = [name for name, _ in (column.split() for column in SCHEMA.split(", "))]

        def batch_of(pieces: Iterator[tuple]) -> pa.RecordBatch:
            rows = list(pieces)
            columns = list(zip(*rows, strict=True)) or [()] * len(fields)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=fields)

        for batch in batches:
            for group in _together(batch["doc_id"].to_pylist(), texts_of(batch["text"])):
                # The tokenizer drops white space and never joins what it separates.
                texts = [(text.lower() if lower else text).split() for _, text in group]
                codes = table.codes([word for words in texts for word in words])
                for (doc_id, _), own in zip(group, np.split(codes, np.cumsum([len(t) for t in texts])[:-1]), strict=True):
                    ends = np.cumsum(table.counts[own])[table.flags[own]]
                    stream.add(doc_id, np.append(table.ids(own), np.uint32(END)), ends)
                if stream.size >= 128 * capacity:
                    yield batch_of(stream.cut(last=False))
        if stream.parts:
            yield batch_of(stream.cut(last=True))

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)

"""Personal data in whole texts: fixed patterns for e-mail, IP, card and phone, and a trained model for the rest.

The model labels secrets, id numbers, local phone numbers and bank accounts
from the shapes of words.  It looks at the words of each line that have a digit
and two words to either side.  Where a model's span overlaps one found by
pattern, the pattern's stays alone.

Spans are in code points, with the end exclusive.  A null text has none.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm import sequence_labels
from tillroll.llm.personal_data_examples import EXAMPLES

Span = tuple[int, int, str]
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "id_number", "local_phone", "secret")

# Possessive runs, and matches that can only start where a run starts: time stays linear in the text.
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^ \t-\r]+")
_DIGIT = re.compile(r"[0-9]")
_MARK = re.compile(r"\[(\w+):([^\]]+)\]")
CONTEXT = 2
#: A run of more words is labelled in blocks that share twice MARGIN words, so that each word has its surroundings.
BLOCK, MARGIN = 1024, 32
#: Words held for labelling at a time, and words labelled together, with those that pad short runs.
HELD, PADDED = 1 << 17, 1 << 14


def luhn(digits: str) -> bool:
    """Whether the card check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    last = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and _LOCAL.match(text, start - 1):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            last = found.end()
            yield start, last, "email"
        else:
            last = at + 1
        at = text.find("@", max(last, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by start and then by kind."""
    spans = list(_emails(text))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                spans.append((*m.span(), "ip"))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((*m.span(), "card"))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                spans.append((*m.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def labelled_words(line: str) -> list[tuple[str, str]]:
    """``(word, tag)`` of one example line."""
    plain, marked, shift = "", [], 0
    for m in _MARK.finditer(line):
        plain += line[shift : m.start()]
        marked.append((len(plain), len(plain) + len(m[2]), m[1]))
        plain += m[2]
        shift = m.end()
    plain += line[shift:]
    tag = lambda m: next((k for a, b, k in marked if a < m.end() and m.start() < b), "")
    return [(m[0], tag(m)) for m in _WORD.finditer(plain)]


@lru_cache(1)
def default_model() -> sequence_labels.ChainField:
    return sequence_labels.train([labelled_words(line) for line in EXAMPLES])


def _stretches(text: str) -> Iterator[tuple[list[re.Match], int, int]]:
    """Runs of words around words with a digit, and from where to where in the text each run decides."""
    position = 0
    while found := _DIGIT.search(text, position):
        start = text.rfind("\n", position, found.start()) + 1 or position
        end = text.find("\n", found.start())
        end = len(text) if end < 0 else end
        run, since, low = [], CONTEXT + 1, start
        for m in _WORD.finditer(text, start, end):
            run.append(m)
            since = 0 if _DIGIT.search(m[0]) else since + 1
            if since == CONTEXT and len(run) > CONTEXT:
                yield run, low, end
                run = run[-CONTEXT:]
                since, low = CONTEXT + 1, start
            elif since > CONTEXT:
                run = run[-CONTEXT:]
            elif len(run) == BLOCK:
                border = run[-MARGIN].start()
                yield run, low, border
                run, low = run[-2 * MARGIN :], border
        if since < CONTEXT:
            yield run, low, end
        position = end


def _label_spans(text: str, run: list[re.Match], tags: list[str]) -> Iterator[Span]:
    """Neighbouring words with one tag, without the punctuation around them; of secrets, each key."""
    i = 0
    while i < len(tags):
        j = i + 1
        while j < len(tags) and tags[j] == tags[i]:
            j += 1
        words = run[i:j] if tags[i] == "secret" else []
        found = [(m.start() + a, m.start() + b, "secret") for m in words for a, b in sequence_labels.keys(m[0])]
        yield from found
        if tags[i] and not found:
            end = run[j - 1].end()
            piece = text[run[i].start() : end].rpartition('="')[2]
            inner = re.search(r"[A-Za-z0-9(](?:.*[A-Za-z0-9])?", piece, re.S)
            if inner and _DIGIT.search(inner[0]):
                start = end - len(piece) + inner.start()
                yield start, start + len(inner[0]), tags[i]
        i = j


def _batches(runs: list[tuple]) -> Iterator[list[tuple]]:
    """The runs by length, in parts of at most PADDED words when all are as long as the longest."""
    part: list[tuple] = []
    for item in sorted(runs, key=lambda item: len(item[1])):
        if part and (len(part) + 1) * len(item[1]) > PADDED:
            yield part
            part = []
        part.append(item)
    if part:
        yield part


def _joined(spans: set[Span]) -> list[Span]:
    """The spans in order; what two blocks found of one span is one again."""
    out: list[Span] = []
    for start, end, kind in sorted(spans):
        if out and start < out[-1][1] and kind == out[-1][2]:
            out[-1] = (out[-1][0], max(end, out[-1][1]), kind)
        else:
            out.append((start, end, kind))
    return out


def model_spans(texts: list[str], model: sequence_labels.ChainField) -> list[list[Span]]:
    """Per text: the spans that the model labels."""
    out: list[set[Span]] = [set() for _ in texts]

    def label(runs: list[tuple]) -> None:
        for part in _batches(runs):
            for (i, run, low, high), tags in zip(part, model.decode([[m[0] for m in x[1]] for x in part]), strict=True):
                spans = _label_spans(texts[i], run, [model.tags[t] for t in tags])
                out[i].update(s for s in spans if s[0] < high and low < s[1])

    held, n_words = [], 0
    for i, text in enumerate(texts):
        for run, low, high in _stretches(text):
            held.append((i, run, low, high))
            n_words += len(run)
            if n_words >= HELD:
                label(held)
                held, n_words = [], 0
    label(held)
    return [_joined(spans) for spans in out]


def find_spans(texts: list[str], model: sequence_labels.ChainField) -> list[tuple[list[Span], list[Span]]]:
    """Per text: the spans found by pattern, and all spans."""
    result = []
    for text, more in zip(texts, model_spans(texts, model), strict=True):
        base = pattern_spans(text)
        added = [s for s in more if not any(s[0] < b[1] and b[0] < s[1] for b in base)] if base else more
        result.append((base, sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2])))))
    return result


def written(spans: list[Span]) -> str:
    """``kind:start:end`` of every span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [t or "" for t in batch["text"].to_pylist()]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, spans found by pattern per kind, their SHA-256, and all spans as text."""
    model = default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_spans(_texts(batch), model)
            counts = [pa.array([sum(s[2] == k for s in base) for base, _ in found], pa.int64()) for k in BASE_KINDS]
            digests = [hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found]
            spans = [written(spans) for _, spans in found]
            columns = [batch["doc_id"], *counts, pa.array(digests, pa.string()), pa.array(spans, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *names, "base_sha256", "spans"])

    names = [f"n_{k}" for k in BASE_KINDS]
    schema = ", ".join(["doc_id long", *(f"{n} long" for n in names), "base_sha256 string", "spans string"])
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind, as in ``<email>``; of overlapping spans the first names them all."""
    parts, last = [], 0
    for start, end, kind in spans:
        if start >= last:
            parts += [text[last:start], f"<{kind}>"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; null texts stay null and other columns as they are."""
    model = default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = find_spans([t or "" for t in texts], model)
            clean = [t if t is None else redacted(t, spans) for t, (_, spans) in zip(texts, found, strict=True)]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)

"""Token counts of whole texts for a sentencepiece vocabulary, without making the tokens.

No piece of such a vocabulary reaches over a space, so a text's count is the
sum over its space-separated parts.  Each different part is counted once and
joined to the number of times the document has it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.hashed_words import texts_of

SPACE_MARK = "▁".encode()
_PART = re.compile(rb" ( *[^ ]*)")
#: A task forgets the parts it has counted when it has seen this many, which bounds its memory.
MAX_PARTS = 300_000


def parts(text: bytes) -> list[bytes]:
    """The text's parts without the one space before each; further spaces belong to the part they precede."""
    if not text:
        return []
    text = text.replace(SPACE_MARK, b" ")
    return _PART.findall(b" " + text) if b"  " in text or text[:1] == b" " else text.split(b" ")


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Per row: ``doc_id, n_bytes, n_tokens, over_limit`` (more than ``limit`` tokens).  A null text is empty."""
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        sizes: dict[bytes, int] = {}
        for batch in batches:
            n_bytes, n_tokens = [], []
            for text in texts_of(batch["text"]):
                frequencies = Counter(parts(text))
                if len(sizes) > MAX_PARTS:
                    sizes.clear()
                new = [part for part in frequencies if part not in sizes]
                found = processor.encode([p.decode() for p in new], num_threads=1)
                # A part without anything in it is a lone space, which is one token.
                sizes.update((p, len(ids) if p else 1) for p, ids in zip(new, found, strict=True))
                n_bytes.append(len(text))
                n_tokens.append(sum(n * sizes[p] for p, n in frequencies.items()))
            columns = [batch["doc_id"], pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_tokens"])

    counted = docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

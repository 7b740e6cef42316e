"""Byte-level BPE with the merging done by recursive queries, one small database per task.

A text is split into pieces by the vocabulary's pattern.  Each different piece
becomes rows of place (piece and position) and token.  A recursive query joins neighbouring
tokens to the merge table and contracts each piece's leftmost pair of lowest
rank until none is left.  Decoding joins ids to the vocabulary's bytes and puts
them together in order.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tillroll.llm.word_tokens import WordTable, flat

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Steps of one recursion.  Its rows add up over the steps; a longer piece goes on in the next recursion.
STEPS = 24
#: Bytes of the pieces that one recursion merges together, but for a single longer piece.
SHARE = 1 << 18
#: Tokens decoded at a time.
DECODE = 1 << 20
#: Low bits of a token's place, which hold its position; those above hold the number of its piece.
PLACE = 32

MERGE = f"""
WITH RECURSIVE parts AS (
    SELECT place, token, 0::TINYINT AS step FROM state
    UNION ALL
    (
        WITH pairs AS (
            SELECT place, token, step, lag(place) OVER ordered AS before,
                   lead(place) OVER ordered AS next_place, lead(token) OVER ordered AS next_token
            FROM parts WHERE step < {STEPS}
            WINDOW ordered AS (ORDER BY place)
        ), chosen AS (
            SELECT place >> {PLACE} AS piece, min((merged::BIGINT << {PLACE}) | (place & {(1 << PLACE) - 1})) AS pair
            FROM pairs JOIN merges ON token = left_token AND next_token = right_token
            WHERE place >> {PLACE} = next_place >> {PLACE}
            GROUP BY 1
        ), chosen_places AS (
            SELECT piece, (piece << {PLACE}) | (pair & {(1 << PLACE) - 1}) AS chosen_place, (pair >> {PLACE})::INTEGER AS merged FROM chosen
        )
        SELECT place, CASE WHEN place = chosen_place THEN merged ELSE token END, (step + 1)::TINYINT
        FROM pairs JOIN chosen_places ON piece = place >> {PLACE} WHERE before IS DISTINCT FROM chosen_place
    )
), last AS (SELECT place >> {PLACE} AS piece, max(step) AS step FROM parts GROUP BY 1)
SELECT place, token, step FROM parts JOIN last USING (step) WHERE piece = place >> {PLACE}
"""


class BytePairs:
    """Encoder and decoder over one in-memory database."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        pairs = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        merges = pa.table(dict(zip(("left_token", "right_token", "merged"), map(pa.array, zip(*pairs, strict=True)), strict=True)))
        vocabulary = pa.table({"token": pa.array(ranks.values(), pa.int64()), "hex": [token.hex() for token in ranks]})
        merges = merges.cast(pa.schema([(name, pa.int32()) for name in merges.column_names]))
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self._db.register("given", table)
            self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self._db.unregister("given")
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece; a piece that is itself a token is that token."""
        out = [[self._ranks[p]] if p in self._ranks else [] for p in pieces]
        # Pieces of like length take about as many steps.
        todo = sorted((i for i, ids in enumerate(out) if not ids), key=lambda i: len(pieces[i]))
        lengths = np.array([len(pieces[i]) for i in todo], np.int64)
        shares = np.flatnonzero(np.diff(np.cumsum(lengths) // SHARE, prepend=-1)).tolist()
        for low, high in zip(shares, [*shares[1:], len(todo)], strict=True):
            part, sizes = todo[low:high], lengths[low:high]
            positions = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            state = pa.table(
                {
                    "place": (np.repeat(np.array(part, np.int64), sizes) << PLACE) + positions,
                    "token": self._bytes[np.frombuffer(b"".join(pieces[i] for i in part), np.uint8)],
                }
            )
            while len(state):
                self._db.register("state", state)
                merged = self._db.sql(MERGE).to_arrow_table()
                going = np.asarray(merged["step"]) == STEPS
                done = merged.filter(pa.array(~going)).sort_by("place")
                piece = np.asarray(done["place"]) >> PLACE
                starts = np.flatnonzero(np.diff(piece, prepend=-1))
                # Without any piece, there is still one part, an empty one.
                for own, ids in zip(piece[starts].tolist(), np.split(np.asarray(done["token"]), starts[1:]), strict=False):
                    out[own] = ids.tolist()
                state = merged.filter(pa.array(going)).select(["place", "token"])
        return out

    def decode(self, documents: list[np.ndarray]) -> list[bytes]:
        """The bytes that each document's ids stand for."""
        out = [b""] * len(documents)
        sizes = [len(ids) for ids in documents]
        if not sum(sizes):
            return out
        ids = pa.table(
            {
                "document": np.repeat(np.arange(len(documents)), sizes),
                "position": np.arange(sum(sizes)),
                "token": np.concatenate(documents).astype(np.int64),
            }
        )
        self._db.register("ids", ids)
        query = "SELECT document, string_agg(hex, '' ORDER BY position) FROM ids JOIN vocabulary USING (token) GROUP BY document"
        for document, digits in self._db.execute(query).fetchall():
            out[document] = bytes.fromhex(digits)
        return out


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@lru_cache(maxsize=1)
def _coder(lines: bytes) -> tuple[BytePairs, WordTable]:
    """The database and piece table of a vocabulary, kept for the later tasks of the same Python process."""
    coder = BytePairs(read_ranks(lines))
    return coder, WordTable(lambda pieces: flat(coder.encode([p.encode() for p in pieces])), 200_000)


def encode_and_decode(docs: DataFrame, rank_file: str, pattern: str = PATTERN) -> DataFrame:
    """Per row: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.  A null text is empty.

    Ids are hashed as little-endian unsigned 32-bit numbers.
    """
    with open(rank_file, "rb") as f:
        lines = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, table = _coder(lines)
        split = regex.compile(pattern)
        for batch in batches:
            pending: list[tuple[int | None, np.ndarray]] = []
            texts = batch["text"].to_pylist()
            size = 0

            def rows() -> pa.RecordBatch:
                decoded = coder.decode([ids for _, ids in pending])
                columns = [
                    pa.array([i for i, _ in pending], pa.int64()),
                    pa.array([len(ids) for _, ids in pending], pa.int64()),
                    pa.array([hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest() for _, ids in pending], pa.string()),
                    pa.array([hashlib.sha256(d).hexdigest() for d in decoded], pa.string()),
                ]
                return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

            for low in range(0, len(texts), 256):
                split_texts = [split.findall(t or "") for t in texts[low : low + 256]]
                codes = table.codes([p for pieces in split_texts for p in pieces])
                ends = np.cumsum([len(pieces) for pieces in split_texts])
                for doc_id, own in zip(batch["doc_id"][low : low + 256].to_pylist(), np.split(codes, ends[:-1]), strict=True):
                    pending.append((doc_id, table.ids(own)))
                    size += len(pending[-1][1])
                if size >= DECODE:
                    yield rows()
                    pending, size = [], 0
            if pending:
                yield rows()

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, schema)

"""Lines that many documents share, dropped everywhere but in the last document that has them.

Digests of long lines are range-partitioned by line and document.  Each range
sums up its lines (how many documents, and the last of them), and the summaries
of a line that spreads over several ranges combine, so a line held by very many
documents is never one task's work.  Documents then learn the digests they lose
and turn them into a bitmap of the lines they keep.

Lines are compared without ASCII white space at their ends and with A-Z
lower-cased.  A null text is one empty line.  Rows sharing a ``doc_id`` are one
document; rows without one keep all their lines and count for none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.exact_duplicates import lower_ascii
from tillroll.llm.quality_rules import BLANKS

BITS = 32


def _line_digests(lines: Column, min_chars: int) -> Column:
    """Per line the 128-bit digest of its key, or null for a short line.

    Among a trillion different lines, 64 bits would make some look equal.
    """

    def hashed(line: Column) -> Column:
        key = F.btrim(line, F.lit(BLANKS))
        return F.when(F.char_length(key) >= min_chars, F.unhex(F.md5(lower_ascii(key).cast("binary"))))

    return F.transform(lines, hashed)


def lines_to_drop(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Per document that loses lines: ``loser_id`` and the digests of those lines."""
    lines = F.split(F.col("text"), "\n")
    rows = docs.where("doc_id is not null").select(
        "doc_id", F.explode(F.array_distinct(F.array_compact(_line_digests(lines, min_chars)))).alias("line")
    )
    shared = (
        rows.repartitionByRange("line", "doc_id")
        .groupBy("line")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
    )
    losing = rows.join(shared, "line").where("doc_id < keeper")
    return losing.groupBy(F.col("doc_id").alias("loser_id")).agg(F.collect_set("line").alias("dropped"))


def _bitmap(kept: Column) -> Column:
    """Booleans packed into numbers of BITS bits, the first line in the lowest bit."""
    word = lambda w: F.aggregate(
        F.transform(
            F.slice(kept, w * BITS + 1, BITS), lambda keep, i: F.when(keep, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
        ),
        F.lit(0).cast("long"),
        lambda total, bit: total + bit,
    )
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(kept) - 1) / BITS).cast("int")), word)


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Per row of ``docs``: ``doc_id, lines`` and ``keep``, the bitmap of lines that stay (null: all of them)."""
    drops = lines_to_drop(docs, min_chars, min_docs)
    split = docs.select("doc_id", F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"))
    marked = split.join(drops, split["doc_id"] == drops["loser_id"], "left")
    stays = F.transform(
        _line_digests(F.col("lines"), min_chars), lambda h: ~F.coalesce(F.array_contains("dropped", h), F.lit(False))
    )
    return marked.select("doc_id", "lines", F.when(F.col("dropped").isNotNull(), _bitmap(stays)).alias("keep"))


def kept_lines(lines: Column, keep: Column) -> Column:
    """The lines whose bit is set."""
    bit = lambda i: F.call_function(
        "shiftright", F.get(keep, F.floor(i / BITS).cast("int")), (i % BITS).cast("int")
    ).bitwiseAND(F.lit(1))
    return F.when(keep.isNull(), lines).otherwise(F.filter(lines, lambda line, i: bit(i) == 1))


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_lines, n_dropped, text`` (what is left) and ``keep``."""
    maps = keep_bitmaps(docs, min_chars, min_docs).withColumn("left", kept_lines(F.col("lines"), F.col("keep")))
    return maps.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("left")).cast("long").alias("n_dropped"),
        F.array_join("left", "\n").alias("text"),
        "keep",
    )

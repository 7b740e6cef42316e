"""Exact duplicates: equal texts are grouped, and the links to what stays are stored in buckets.

Copies are found by grouping on the whole text, which combines them before the
shuffle.  The links, one per different text, are written to the shared folder in
the order of an extendible-hash directory: addressed by the leading bits of a
64-bit key, it starts with one bucket and splits those that hold more than
``bucket_bytes`` of different texts.  The directory orders the stored links and
does not decide which texts are equal.  Documents look up theirs by key and digest.

Texts are equal when they agree after lower-casing A-Z.  A null text counts as
empty.  Each row stays or goes by its own text, whatever other rows bear its
``doc_id``; rows equal in id and text stay or go together.  A row without an id
never outranks one with an id, and a group in which no row has an id stays
whole.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The directory has at most 2^MAX_DEPTH entries, so it can be broadcast whatever the number of documents.
MAX_DEPTH = 16


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    # lower() is much faster than translate() and does the same to pure ASCII.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _slot(key: Column) -> Column:
    """The leading MAX_DEPTH bits of the key."""
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def split_buckets(slot_bytes: np.ndarray, bucket_bytes: int) -> list[tuple[int, int]]:
    """Ranges of slots, in order: halved until each holds at most ``bucket_bytes`` or is a single slot."""
    before = np.concatenate([[0], np.cumsum(slot_bytes)])
    ranges, open_ranges = [], [(0, len(slot_bytes))]
    while open_ranges:
        low, high = open_ranges.pop()
        if before[high] - before[low] > bucket_bytes and high - low > 1:
            middle = (low + high) // 2
            open_ranges += [(middle, high), (low, middle)]
        else:
            ranges.append((low, high))
    return ranges


def directory(entries: DataFrame, bucket_bytes: int) -> DataFrame:
    """``slot, bucket`` for every slot; copies of a text count once towards the size of their bucket."""
    texts = entries.groupBy("key", "text_sha256").agg(F.max("n_bytes").alias("n_bytes"))
    sizes = np.zeros(1 << MAX_DEPTH, np.int64)
    for slot, n_bytes in texts.groupBy(_slot(F.col("key"))).agg(F.sum("n_bytes")).collect():
        sizes[slot] = n_bytes
    rows = [(s, b) for b, (low, high) in enumerate(split_buckets(sizes, bucket_bytes)) for s in range(low, high)]
    return entries.sparkSession.createDataFrame(rows, "slot int, bucket int")


def _normal(text: Column) -> Column:
    """What two equal texts have in common, byte for byte."""
    return lower_ascii(F.coalesce(text, F.lit("")))


def _digest(normal: Column) -> Column:
    return F.sha2(normal.cast("binary"), 256)


def find_copies(docs: DataFrame, bucket_bytes: int = 64 << 20) -> DataFrame:
    """Per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the largest id among the rows with an equal text, the one
    that stays.
    """
    keyed = docs.select("doc_id", _normal(F.col("text")).alias("normal")).withColumn("key", F.xxhash64("normal"))
    digest = _digest(F.col("normal")).alias("text_sha256")
    entries = stored(
        keyed.select("doc_id", "key", digest, F.octet_length("normal").cast("long").alias("n_bytes")), "copy-entries"
    )
    buckets = F.broadcast(directory(entries, bucket_bytes))
    placed = keyed.withColumn("slot", _slot(F.col("key"))).join(buckets, "slot")
    # Copies combine before the shuffle, so a text that a third of all documents share is one row per task.
    links = (
        placed.groupBy("bucket", "key", "normal")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("bucket", "key", digest, "keep_id", "group_size")
    )
    index = stored(links.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"), "copy-index")
    return entries.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, bucket_bytes: int = 64 << 20) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns unchanged."""
    dropped = find_copies(docs, bucket_bytes).where(~F.col("kept")).select("doc_id", "text_sha256")
    rows = docs.select(F.struct("*").alias("row"), _digest(_normal(F.col("text"))).alias("digest"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("digest") == F.col("text_sha256"))
    return rows.join(dropped, same, "left_anti").select("row.*")

"""Mixing sources so that each gets its share of the training words, evenly spread over the mix.

Every source has a weight.  Its target is its share of the words to take, up to
a number of repetitions of the source.  The mix is a row of slots of about
equal size.  The points of a van der Corput sequence, mapped through the
sources' cumulative numbers of slots, say which source each slot serves, so
that every stretch of the mix has about the right shares.  A source's documents
are shuffled, laid end to end and cut into blocks of equal numbers of words; its
slots, ranked by their place in the mix, are joined to these blocks.

Only sizes are shuffled, never texts, and sums over a source are taken by
ranges, so that a source with a third of all documents is no single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Words that a slot of the mix takes, about.
SLOT = 4096
#: Slots that are written out together.
CHUNK = 4096


def _running(rows: DataFrame, order: Sequence[Column], **amounts: Column) -> DataFrame:
    """``rows`` with each amount's sum over all earlier rows, in the given order.

    The rows are sorted by ranges.  A task sums up one range, and the ranges'
    totals, one row per shuffle partition, are put before them.
    """
    ranges = rows.repartitionByRange(*order).withColumn("range_id", F.spark_partition_id())
    ranges = stored(ranges.withColumns({f"own_{name}": amount for name, amount in amounts.items()}), "ranges")
    totals = ranges.groupBy("range_id").agg(*(F.sum(f"own_{name}").alias(f"range_{name}") for name in amounts))
    earlier = Window.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("range_id", *(F.sum(f"range_{n}").over(earlier).alias(f"range_{n}") for n in amounts))
    within = Window.partitionBy("range_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = {
        name: F.coalesce(F.sum(f"own_{name}").over(within), F.lit(0)) + F.coalesce(f"range_{name}", F.lit(0))
        for name in amounts
    }
    joined = ranges.join(F.broadcast(starts), "range_id").withColumns(sums)
    return joined.drop("range_id", *(f"{kind}_{name}" for kind in ("own", "range") for name in amounts))


def set_targets(sources: DataFrame, weights: Sequence[int], percent: int, repeats: int) -> DataFrame:
    """Adds ``target`` to ``sources`` (source, source_size, number): the words that the mix should take of each.

    ``percent`` of all words are shared by weight.  Weights repeat in the order
    of ``number``.  No target is above ``repeats`` times its source; what it
    would have had beyond that is shared among the others, again by weight.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight.cast("double"))
    most = F.col("source_size") * F.lit(float(repeats))
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * percent / 100
    level, full = 0.0, -1
    while True:  # the words per weight rise each time that sources reach their most
        reached = most <= F.col("weight") * F.lit(level)
        count, taken, left = sources.agg(
            F.count_if(reached), F.sum(F.when(reached, most)), F.sum(F.when(~reached, F.col("weight")))
        ).first()
        if count == full or not left:
            return sources.withColumn("target", F.least(most, F.col("weight") * F.lit(level)) if left else most)
        level, full = (total - (taken or 0.0)) / left, count


def _slots(sources: DataFrame) -> DataFrame:
    """Per slot: its source's ``number``, its ``place`` in the mix (0 to 1) and its ``rank`` among the source's slots."""
    ends = F.col("first_slot") + F.col("n_slots")
    chunk = F.lit(CHUNK).cast("long")
    chunks = sources.where("n_slots > 0").select(
        "number", "first_slot", ends.alias("end"), F.explode(F.sequence("first_slot", ends - 1, chunk)).alias("low")
    )
    # A given number of partitions stays as it is, however small the rows are before they are multiplied.
    chunks = chunks.repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "low")
    slot = F.explode(F.sequence("low", F.least(F.col("low") + chunk, F.col("end")) - 1)).alias("slot")
    # The van der Corput point of a number: its binary digits in reverse, after the point.
    digits = F.reverse(F.lpad(F.bin("slot"), 52, "0"))
    place = F.conv(digits, 2, 10).cast("double") / F.lit(2.0**52)
    slots = chunks.select("number", "first_slot", slot).withColumn("place", place)
    ranked = _running(slots, [F.col("number"), F.col("place")], before=F.lit(1))
    return ranked.select("number", "place", (F.col("before") - F.col("first_slot")).alias("rank"))


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), percent: int = 150, repeats: int = 2, seed: int = 0
) -> DataFrame:
    """Which words of which documents the mix takes, and where they come in it.

    Per piece: ``row_id, doc_id, size, source, source_size, target, place, start, length``.
    Sorted by ``place``, the pieces make up the mix; a piece takes ``length``
    words of its document from word ``start`` on.  A document of which nothing
    is taken has one row with a null place and length 0.  ``row_id`` tells rows
    with the same id apart.

    Sources are ordered by code point, null last, and take the weights in turn.
    A null text has no words.  A document is taken ``repeats`` times at most.
    """
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("shuffled"),
    )
    sized = stored(sized.withColumn("row_id", F.monotonically_increasing_id()), "sizes")

    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _running(sources, [F.col("source").asc_nulls_last()], number=F.lit(1), first_word=F.col("source_size"))
    sources = set_targets(stored(sources, "sources"), weights, percent, repeats)
    # Blocks of a source have the same length, close to that of a slot, but for the last.
    sources = sources.withColumn("words", F.round("target").cast("long"))
    sources = sources.withColumn("block", F.expr(f"cast(ceil(words / greatest(1, words div {SLOT})) as long)"))
    sources = sources.withColumn("n_slots", F.expr("if(words = 0, 0L, (words + block - 1) div greatest(1, block))"))
    sources = stored(_running(sources, [F.col("number")], first_slot=F.col("n_slots")), "source-slots")

    # Documents in random order, end to end, source by source.
    own = sources.drop("weight", "first_slot", "n_slots").withColumnRenamed("source", "own_source")
    laid = sized.join(own, F.col("source").eqNullSafe(F.col("own_source"))).drop("own_source")
    laid = _running(laid, [F.col("number"), F.col("shuffled"), F.col("doc_id")], at=F.col("size"))
    laid = stored(laid.withColumn("at", F.col("at") - F.col("first_word")), "shuffled-documents")
    document = ["row_id", "doc_id", "size", "source", "source_size", "target"]

    # The source's words are gone through again until its target is reached.
    taken = laid.where("size > 0 and at < words")
    taken = taken.withColumn("pass", F.explode(F.expr("sequence(0L, (words - 1) div source_size)")))
    taken = taken.withColumn("low", F.col("pass") * F.col("source_size") + F.col("at")).where("low < words")
    taken = taken.withColumn("high", F.least(F.col("low") + F.col("size"), "words"))
    blocks = taken.withColumn("rank", F.explode(F.expr("sequence(low div block, (high - 1) div block)")))
    start = F.greatest("low", F.col("rank") * F.col("block"))
    end = F.least("high", (F.col("rank") + 1) * F.col("block"))
    pieces = blocks.join(_slots(sources), ["number", "rank"]).select(
        *document, "place", (start - F.col("low")).alias("start"), (end - start).alias("length")
    )
    left = laid.where("size = 0 or at >= words")
    return pieces.unionByName(left.selectExpr(*document, "double(null) place", "0L start", "0L length"))


def taken_per_document(pieces: DataFrame) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target, taken``, the last the words that the mix takes, repeats counted."""
    rows = pieces.groupBy("row_id", "doc_id", "size", "source_size", "target").agg(F.sum("length").alias("taken"))
    return rows.drop("row_id")

"""Near-duplicate documents by circulant MinHash, banding and exact verification.

A document is its set of word shingles.  Each shingle goes through one fixed
permutation; a second permutation, shifted circularly by one more step for each
coordinate, gives the whole signature.  Documents agreeing in all coordinates
of a band are candidates.  A candidate pair is a link only if its full sets are
similar enough.

Documents with equal sets are one class from the start.  Within a band's
bucket, members are compared with a pivot rather than with each other: first
with the most central one, then with another for those still in different
components.  What is left apart is compared through each document's rarest
shingles, which any two linked documents must share.  So large groups of copies
cost one comparison per member and round, and no link between components is
missed.

With ``rows`` coordinates in each of ``bands`` bands, a pair of similarity s
escapes with probability (1 - s^rows)^bands: under 2 in 10 million at 0.8 for
the defaults.

A null or blank text has no shingles and is linked with nothing.  Each row is
judged by its own text, also where several rows bear one ``doc_id``.  Rows
without an id are left out of the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hashed_words import WordHasher, mix, shingles, texts_of
from tillroll.llm.storage import stored
from tillroll.operators.components import connected_components

BANDS, ROWS = 40, 5
#: Coordinates are computed for this many shingles at a time, which fit in a core's cache.
BLOCK = 1 << 15


def _shuffled(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates per non-empty set."""
    out = np.full((len(sets), size), np.iinfo(np.uint32).max, np.uint32)
    first = np.cumsum([0] + [len(s) for s in sets])
    # The first permutation: the shingles' hashes, mixed again and cut to 32 bits.
    placed = (mix(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    for low in range(0, len(placed), BLOCK):
        part = placed[low : low + BLOCK]
        a = np.searchsorted(first, low, "right") - 1
        b = np.searchsorted(first, low + len(part), "left")
        cuts = np.maximum(first[a:b] - low, 0)
        for k in range(size):
            least = np.minimum.reduceat(_shuffled(part - np.uint32(k)), cuts)
            np.minimum(out[a:b, k], least, out=out[a:b, k])
    return out


def _sketches(width: int, bands: int, rows: int):
    """Per row: id, key of the text, number of shingles, digest of the set, and one hash per band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sets = [shingles(hasher.words(t), width) for t in texts_of(batch["text"])]
            full = [s for s in sets if len(s)]
            bands_of = iter(())
            if full:
                coordinates = signatures(full, bands * rows).reshape(len(full), bands, rows)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(full), bands))
                for r in range(rows):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + coordinates[:, :, r])
                bands_of = iter(keys.view(np.int64).tolist())
            digests = [f"{len(s)}:{mix(s).sum():x}:{mix(s ^ np.uint64(1)).sum():x}" for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["text_key"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digests, pa.string()),
                    pa.array([next(bands_of) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "text_key", "n_shingles", "digest", "bands"],
            )

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sets = [shingles(hasher.words(t), width).view(np.int64) for t in texts_of(batch["text"])]
            lists = pa.array(sets, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["node"], lists], names=["node", "shingles"])

    return run


def _similar(percent: int):
    """Keeps the pairs whose intersection is at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left_set"], batch["right_set"], strict=True):
                both = np.concatenate([left.values.to_numpy(), right.values.to_numpy()])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``src, dst`` whose full sets are similar."""
    left = sets.select(F.col("node").alias("src"), F.col("shingles").alias("left_set"))
    right = sets.select(F.col("node").alias("dst"), F.col("shingles").alias("right_set"))
    both = pairs.join(left, "src").join(right, "dst").select("src", "dst", "left_set", "right_set")
    return both.mapInArrow(_similar(percent), pairs.select("src", "dst").schema)


def _could_match(n: Column, m: Column, percent: int) -> Column:
    """Sets of these sizes can reach the similarity at all."""
    return (100 * F.least(n, m)) >= (percent * F.greatest(n, m))


def _across(members: DataFrame, others: DataFrame, key: str, percent: int, also: Column | None = None) -> DataFrame:
    """Pairs ``src, dst`` that share ``key`` and lie in different components, each once."""
    others = others.toDF(*[c if c == key else f"{c}_b" for c in others.columns])
    apart = (F.col("label") != F.col("label_b")) & _could_match(F.col("n"), F.col("n_b"), percent)
    apart = apart if also is None else apart & also
    ends = F.least("node", "node_b").alias("src"), F.greatest("node", "node_b").alias("dst")
    return members.join(others, key).where(apart).select(*ends).distinct()


def _rarest_shingles(open_nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Per document the rare shingles of which it shares at least one with every document it can be linked with.

    A link leaves out fewer than ``n - percent * n / 100 + 1`` of a document's
    shingles.  So the first that many in a common order, rarest first, meet
    those of the other document.  Shingles that no other document has match
    nothing; they come first and count in each shingle's ``place``.
    """
    held = sets.join(open_nodes, "node").select("node", "label", "n", F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    ranked = held.join(common, "shingle").groupBy("node", "label", "n").agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("shared")
    )
    alone = F.col("n") - F.size("shared")
    left_out = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    first = F.greatest(left_out - alone, F.lit(0)).cast("int")
    prefix = F.posexplode(F.slice(F.col("shared")["shingle"], F.lit(1), first)).alias("earlier", "shingle")
    return ranked.select("node", "label", "n", alone.alias("alone"), prefix).select(
        "node", "label", "n", "shingle", (F.col("alone") + F.col("earlier")).alias("place")
    )


def _sharing_rare(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs ``src, dst`` in different components whose rare shingles leave room for a link.

    At the first shingle that two documents share, all that they have in common
    is still to come.  So a pair is worth comparing only if, at some shared
    shingle, both have as many left as a link needs.  One side of a pair is
    always outside the shingle's most frequent component, so the members of a
    large component do not meet each other.
    """
    counted = rare.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("members"))
    main = counted.groupBy("shingle").agg(F.max_by("label", F.struct("members", "label")).alias("main"), F.count(F.lit(1)).alias("labels"))
    mixed = rare.join(main.where("labels > 1").select("shingle", "main"), "shingle")
    left = F.least(F.col("n") - F.col("place"), F.col("n_b") - F.col("place_b"))
    enough = (100 + percent) * left >= percent * (F.col("n") + F.col("n_b"))
    return _across(mixed.where("label <> main").drop("main"), mixed.drop("main"), "shingle", percent, enough)


def _text_key() -> Column:
    """Tells the texts of one ``doc_id`` apart."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _judged(docs: DataFrame, width: int, percent: int, bands: int, rows: int, pivot_rounds: int) -> DataFrame:
    """Per row with an id: ``doc_id, text_key, n_shingles, component_id``."""
    texts = docs.select(F.col("doc_id").cast("long"), _text_key().alias("text_key"), "text").where("doc_id is not null")
    schema = "doc_id long, text_key long, n_shingles long, digest string, bands array<long>"
    sketches = stored(texts.mapInArrow(_sketches(width, bands, rows), schema), "sketches")
    # Equal sets are one class with a number of its own, since one id can have several texts.
    full = sketches.where("n_shingles > 0")
    first = F.min(F.struct("doc_id", "text_key")).alias("first")
    classes = stored(
        full.groupBy("digest")
        .agg(first, F.max("n_shingles").alias("n"))
        .select("digest", "first.*", "n", F.monotonically_increasing_id().alias("node")),
        "shingle-classes",
    )
    banded = full.join(classes.select("doc_id", "text_key", "node", "n"), ["doc_id", "text_key"]).select(
        "node", "n", F.explode("bands").alias("bucket")
    )
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    met = banded.join(shared, "bucket")
    # A document that meets many others is likely the one that they are copies of: the best pivot.
    central = met.groupBy("node").agg(F.sum("members").alias("meets"))
    members = stored(met.select("bucket", "node", "n").join(central, "node").distinct(), "band-members")
    wanted = classes.join(members.select("node").distinct(), "node").select("doc_id", "text_key", "node")
    candidates = texts.join(wanted, ["doc_id", "text_key"]).select("node", "text").dropDuplicates(["node"])
    sets = stored(candidates.mapInArrow(_full_sets(width), "node long, shingles array<long>"), "shingle-sets")
    nodes = sets.select("node")
    links = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst")).where("false")
    labels = nodes.select("node", F.col("node").alias("label"))
    for attempt in range(pivot_rounds + 1):
        placed = members.join(labels, "node")
        spread = placed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
        members_open = stored(placed.join(spread.where("low < high").select("bucket"), "bucket"), "open-members")
        if members_open.isEmpty():
            break
        if attempt < pivot_rounds:
            order = F.xxhash64("node", F.lit(attempt)) if attempt else -F.col("meets")
            one = F.min(F.struct(order.alias("order"), "label", "node", "n")).alias("pivot")
            pivots = members_open.groupBy("bucket").agg(one).select("bucket", "pivot.label", "pivot.node", "pivot.n")
            pairs = _across(members_open.select("bucket", "label", "node", "n"), pivots, "bucket", percent)
        else:
            rare = stored(_rarest_shingles(members_open.select("node", "label", "n").distinct(), sets, percent), "rare-shingles")
            pairs = _sharing_rare(rare, percent)
        found = _links(pairs, sets, percent)
        links = stored(links.unionByName(found), "links")
        labels = connected_components(nodes, links).withColumnRenamed("group_id", "label")
    placed = classes.join(labels, "node", "left").select("digest", "doc_id", F.coalesce("label", "node").alias("label"))
    smallest = placed.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(smallest, "label").select("digest", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sketches.join(named, "digest", "left").select("doc_id", "text_key", "n_shingles", component.alias("component_id"))


def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS, pivot_rounds: int = 2
) -> DataFrame:
    """Per row with an id: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id reachable through links; the document
    bearing it is the one kept.
    """
    found = _judged(docs, width, percent, bands, rows, pivot_rounds).drop("text_key")
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose document is kept, and those without an id, with their columns unchanged."""
    found = _judged(docs, width, percent, BANDS, ROWS, 2)
    dropped = found.where("doc_id <> component_id").select("doc_id", "text_key")
    rows = docs.select(F.struct("*").alias("row"), _text_key().alias("key"))
    same = (F.col("row.doc_id") == F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    return rows.join(dropped, same, "left_anti").select("row.*")

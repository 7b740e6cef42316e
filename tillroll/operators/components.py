"""Connected components of a graph held in DataFrames.

Each round hooks every component to its smallest neighbour, follows the hooks
to their end by doubling, and contracts the links to what is left between
components.  At least half of the components that still have links disappear in
each round, so the number of rounds grows with the logarithm of the longest
chain.  There is no limit on rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import run_dir


def _stored(df: DataFrame) -> DataFrame:
    path = run_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _follow(df: DataFrame, column: str, hooks: DataFrame) -> DataFrame:
    """``df`` with ``column`` replaced by what it hooks to, where it does."""
    step = hooks.select(F.col("node").alias("hooked"), F.col("root").alias("target"))
    moved = df.join(step, F.col(column) == F.col("hooked"), "left")
    return moved.withColumn(column, F.coalesce("target", column)).drop("hooked", "target")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest reachable node (``group_id``) per ``node``.

    ``edges`` has ``src, dst``, taken as undirected; loops and repeated edges
    do no harm.  Nodes without edges are their own group.
    """
    between = lambda df: df.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where("src <> dst").distinct()
    links = _stored(between(edges))
    roots = None
    while not links.isEmpty():
        hooks = _stored(links.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("root")))
        while not hooks.join(hooks.select(F.col("node").alias("root")), "root", "left_semi").isEmpty():
            hooks = _stored(_follow(hooks, "root", hooks))
        # Nodes hooked in earlier rounds move on with their root.
        roots = hooks if roots is None else _stored(_follow(roots, "root", hooks).unionByName(hooks))
        links = _stored(between(_follow(_follow(links, "src", hooks), "dst", hooks)))
    labels = nodes.select("node").distinct().withColumn("group_id", F.col("node"))
    return labels if roots is None else _follow(labels, "group_id", roots)

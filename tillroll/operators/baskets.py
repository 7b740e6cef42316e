"""Products bought together: frequent pairs and co-purchase groups.

A basket is the set of distinct products on one sales invoice.  Pairs are
counted by joining the basket table with itself on the invoice, keeping
``a < b``.  Because baskets are sets of distinct codes, an invoice contributes
at most (distinct products on it)^2 / 2 pairs however many lines it has, and
the pair counts combine on the map side before the shuffle.  For frequent
pairs the products below the support threshold are removed first: a pair
cannot be more frequent than either of its products.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import exclude_cancellations
from tillroll.operators.components import connected_components


def baskets(landing: DataFrame) -> DataFrame:
    """Distinct (invoice_no, stock_code) pairs of sales lines."""
    return exclude_cancellations(landing).select("invoice_no", "stock_code").distinct()


def pair_counts(basket_rows: DataFrame) -> DataFrame:
    """Number of baskets holding both products, per pair ``a < b``."""
    left = basket_rows.select("invoice_no", F.col("stock_code").alias("stock_code_a"))
    right = basket_rows.select("invoice_no", F.col("stock_code").alias("stock_code_b"))
    return (
        left.join(right, "invoice_no")
        .where(F.col("stock_code_a") < F.col("stock_code_b"))
        .groupBy("stock_code_a", "stock_code_b")
        .agg(F.count(F.lit(1)).alias("n_invoices"))
    )


def frequent_product_pairs(landing: DataFrame, min_share: float = 0.01, min_count: int = 2) -> DataFrame:
    """Pairs on at least ``max(min_count, ceil(min_share * N))`` of the N sales baskets.

    Returns support, both confidences and lift for each pair.
    """
    return frequent_pairs_of(baskets(landing), min_share, min_count)


def frequent_pairs_of(b: DataFrame, min_share: float = 0.01, min_count: int = 2) -> DataFrame:
    """``frequent_product_pairs`` over basket rows (``invoice_no, stock_code``, distinct).

    The basket rows are read four times (basket count, product counts, the
    pair join and its inputs); materialise them once when they are costly.
    """
    n_baskets = b.agg(F.count_distinct("invoice_no").cast("long")).scalar()
    # Exact decimal arithmetic: 0.01 * N in floating point can land just above an integer.
    share = F.lit(Decimal(str(min_share)))
    threshold = F.greatest(F.lit(min_count).cast("long"), F.ceil(n_baskets.cast("decimal(20,0)") * share).cast("long"))
    item_counts = b.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n_item"))
    frequent = item_counts.where(F.col("n_item") >= threshold)
    kept = b.join(frequent.select("stock_code"), "stock_code", "left_semi")
    pairs = pair_counts(kept).where(F.col("n_invoices") >= threshold)
    na = frequent.select(F.col("stock_code").alias("stock_code_a"), F.col("n_item").alias("n_a"))
    nb = frequent.select(F.col("stock_code").alias("stock_code_b"), F.col("n_item").alias("n_b"))
    n = n_baskets.cast("double")
    return (
        pairs.join(na, "stock_code_a")
        .join(nb, "stock_code_b")
        .select(
            "stock_code_a",
            "stock_code_b",
            F.col("n_invoices").cast("long"),
            (F.col("n_invoices") / n).alias("support"),
            (F.col("n_invoices") / F.col("n_a")).alias("confidence_ab"),
            (F.col("n_invoices") / F.col("n_b")).alias("confidence_ba"),
            (F.col("n_invoices") * n / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
        )
    )


def product_co_purchase_groups(landing: DataFrame, min_invoices: int = 5) -> DataFrame:
    """Connected components of the graph linking products on at least ``min_invoices`` common invoices.

    Returns ``stock_code, group_id, group_size``; group_id is the smallest
    code of the component.
    """
    return co_purchase_groups_of(baskets(landing), min_invoices)


def co_purchase_groups_of(b: DataFrame, min_invoices: int = 5) -> DataFrame:
    """``product_co_purchase_groups`` over basket rows (``invoice_no, stock_code``, distinct)."""
    item_counts = b.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n_item"))
    # A product on fewer invoices than the link threshold can have no link.
    linkable = b.join(item_counts.where(F.col("n_item") >= min_invoices).select("stock_code"), "stock_code", "left_semi")
    links = pair_counts(linkable).where(F.col("n_invoices") >= min_invoices)
    nodes = b.select(F.col("stock_code").alias("node")).distinct()
    groups = connected_components(nodes, links.select(F.col("stock_code_a").alias("src"), F.col("stock_code_b").alias("dst")))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).cast("long").alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("node").alias("stock_code"), "group_id", "group_size")

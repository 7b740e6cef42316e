"""Whom to contact and what to offer: chances of a repeat purchase, and products a customer lacks."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.baskets import pair_counts
from tillroll.operators.cleaning import exclude_cancellations, partitions_for

_FEATURES = ["_orders", "_recent_orders", "_recency", "_tenure"]
#: Candidate products to expect for each product that a customer has, for dealing them over tasks.
LINKED_PER_OWNED = 10


def owned_products(landing: DataFrame) -> DataFrame:
    """Distinct (customer_id, stock_code) of identified customers; a returned product counts as known to them."""
    return landing.where(F.col("customer_id").isNotNull()).select("customer_id", "stock_code").distinct()


def product_links(basket_rows: DataFrame, neighbours: int = 50, min_invoices: int = 5) -> DataFrame:
    """For each product, those bought with it clearly more often than chance: ``stock_code, other, gain``.

    ``gain`` is the share of the product's invoices that hold the other one,
    beyond what two unrelated products reach within three standard deviations.
    Each product keeps its ``neighbours`` strongest links.
    """
    n_invoices = basket_rows.agg(F.count_distinct("invoice_no").cast("double")).scalar()
    counts = basket_rows.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_invoices)
    linkable = basket_rows.join(counts.select("stock_code"), "stock_code", "left_semi")
    pairs = pair_counts(linkable).where(F.col("n_invoices") >= min_invoices)
    a, b = F.col("stock_code_a"), F.col("stock_code_b")
    both_ways = pairs.select(
        F.explode(
            F.array(F.struct(a.alias("stock_code"), b.alias("other")), F.struct(b.alias("stock_code"), a.alias("other")))
        ).alias("link"),
        "n_invoices",
    ).select("link.*", "n_invoices")
    by_chance = F.col("n") * F.col("n_other") / n_invoices
    gains = (
        both_ways.join(counts, "stock_code")
        .join(counts.select(F.col("stock_code").alias("other"), F.col("n").alias("n_other")), "other")
        .withColumn("gain", (F.col("n_invoices") - by_chance - 3 * F.sqrt(by_chance)) / F.col("n"))
        .where(F.col("gain") > 0)
    )
    strongest = Window.partitionBy("stock_code").orderBy(F.col("gain").desc(), "other")
    return (
        gains.withColumn("place", F.row_number().over(strongest))
        .where(F.col("place") <= neighbours)
        .select("stock_code", "other", "gain")
    )


def recommendations_of(owned: DataFrame, basket_rows: DataFrame, k: int = 10, popular: int = 5000) -> DataFrame:
    """The ``k`` products each customer most likely wants next: ``customer_id, rank, stock_code, score``.

    A product scores its share of all sales invoices, plus the gains of its
    links to products that the customer has.  So customers whose products have
    no links get the most popular ones they lack.  Those are taken from the
    ``popular`` best-selling products; a customer who has nearly all of them
    may get fewer than ``k`` products.

    ``owned`` is read four times and ``basket_rows`` four times; materialise both.
    """
    n_invoices = basket_rows.agg(F.count_distinct("invoice_no").cast("double")).scalar()
    shares = basket_rows.groupBy("stock_code").agg((F.count(F.lit(1)) / n_invoices).alias("share"))
    best_sellers = (
        shares.orderBy(F.col("share").desc(), "stock_code")
        .limit(popular)
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("share")).alias("order"), "stock_code"))).alias("best"))
        .select(F.col("best.stock_code"))
        .scalar()
    )
    lacking = owned.groupBy("customer_id").agg(F.collect_set("stock_code").alias("has")).select(
        "customer_id",
        F.explode(F.slice(F.array_except(best_sellers, F.col("has")), 1, k)).alias("stock_code"),
        F.lit(0.0).alias("gain"),
    )
    # A customer's gains are added up in one task, and tasks hold a bounded number of customers' products.
    # The links are a few per product of the catalogue, so they go to every task.
    tasks = partitions_for(owned.sparkSession, LINKED_PER_OWNED * owned.count())
    linked = (
        owned.repartition(tasks, "customer_id")
        .join(F.broadcast(product_links(basket_rows)), "stock_code")
        .groupBy("customer_id", F.col("other").alias("stock_code"))
        .agg(F.sum("gain").alias("gain"))
    )
    scored = (
        linked.unionByName(lacking)
        .repartition(tasks, "customer_id", "stock_code")
        .groupBy("customer_id", "stock_code")
        .agg(F.sum("gain").alias("gain"))
        .join(owned, ["customer_id", "stock_code"], "left_anti")
        .join(shares, "stock_code")
        .withColumn("score", F.col("gain") + F.col("share"))
    )
    best_first = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "stock_code")
    return (
        scored.withColumn("rank", F.row_number().over(best_first).cast("long"))
        .where(F.col("rank") <= k)
        .select("customer_id", "rank", "stock_code", "score")
    )


def purchase_history(landing: DataFrame, horizon_days: int = 30, past_windows: int = 3) -> DataFrame:
    """What was known of each customer on the last day, and one, two, ... horizons before it.

    ``windows_back`` is 0 for the last day of the data.  For earlier cutoffs,
    ``bought`` (1.0 or 0.0) says whether the customer bought within the horizon
    after it.  Customers appear from their first sales invoice on.
    """
    as_of = landing.agg(F.max("invoice_date").cast("date")).scalar()
    orders = (
        exclude_cancellations(landing)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "invoice_no")
        .agg(F.min("invoice_date").cast("date").alias("day"))
    )
    seen_from = orders.select(
        "customer_id", "day", F.explode(F.sequence(F.lit(0), F.lit(past_windows))).alias("windows_back")
    ).withColumn("age", F.datediff(as_of, F.col("day")) - F.col("windows_back") * horizon_days)
    known = F.col("age") >= 0
    return (
        seen_from.groupBy("customer_id", "windows_back")
        .agg(
            F.log1p(F.count_if(known)).alias("_orders"),
            F.log1p(F.count_if(known & (F.col("age") < horizon_days))).alias("_recent_orders"),
            F.log1p(F.min(F.when(known, F.col("age")))).alias("_recency"),
            F.log1p(F.max(F.when(known, F.col("age")))).alias("_tenure"),
            F.max(F.when(F.col("age").between(-horizon_days, -1), 1.0).otherwise(0.0)).alias("bought"),
        )
        .where(F.col("_recency").isNotNull())
    )


def propensities_of(history: DataFrame) -> DataFrame:
    """Each customer's chance of buying again within the horizon: ``customer_id, buy_probability``.

    A logistic regression learns from the earlier cutoffs, whose outcomes are
    known, and scores the last day.  Without any earlier cutoff nothing can be
    learned, and every chance is 0.5.  ``history`` is read several times;
    materialise it.
    """
    now = history.where(F.col("windows_back") == 0)
    past = history.where(F.col("windows_back") > 0)
    if past.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("buy_probability"))
    features = VectorAssembler(inputCols=_FEATURES, outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="bought", regParam=0.001).fit(features.transform(past))
    # Scored from the coefficients: the fitted model holds on to its session, which cannot always be sent to tasks.
    margin = F.lit(float(model.intercept))
    for name, weight in zip(_FEATURES, model.coefficients):
        margin = margin + F.col(name) * F.lit(float(weight))
    return now.select("customer_id", (1 / (1 + F.exp(-margin))).alias("buy_probability"))

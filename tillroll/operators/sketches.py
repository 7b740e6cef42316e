"""Approximate aggregates for cheap monitoring: distinct customers, price quantiles, top products.

All are single grouped aggregates whose per-group state is bounded
(HyperLogLog++ registers, a quantile summary, a counter), so they combine on
the map side and a hot product or customer costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import exclude_cancellations


def approx_distinct_customers_by_month(landing: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct identified customers per year and month (HyperLogLog++, relative error ``rsd``)."""
    return (
        landing.where(F.col("customer_id").isNotNull())
        .groupBy(
            F.year("invoice_date").cast("long").alias("year"),
            F.month("invoice_date").cast("long").alias("month"),
        )
        .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("n_customers"))
    )


def approx_price_quantiles(landing: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product: number of priced sales lines and approximate median and 90th percentile price.

    ``percentile_approx`` returns values taken from the data, with a rank
    error of at most ``n / accuracy``.
    """
    priced = exclude_cancellations(landing).where(F.col("unit_price").isNotNull())
    q = F.percentile_approx("unit_price", [0.5, 0.9], accuracy)
    return (
        priced.groupBy("stock_code")
        .agg(F.count(F.lit(1)).cast("long").alias("n_lines"), q.alias("_q"))
        .select("stock_code", "n_lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_top_products(landing: DataFrame, n: int = 20) -> DataFrame:
    """The n products with the most sales lines, with their line counts.

    The per-product count is a map-side combined aggregate whose state is one
    counter per product seen by a task, so the shuffle carries at most
    (tasks x products) rows; the counts it returns are exact, which is within
    any error bound.  The top n is then taken per partition and merged.
    """
    counts = exclude_cancellations(landing).groupBy("stock_code").agg(F.count(F.lit(1)).cast("long").alias("n_lines"))
    return counts.orderBy(F.col("n_lines").desc(), F.col("stock_code").asc()).limit(n)

"""Load and run figures: rows per file, duplicates, late lines, null rate, revenue, table sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    exact_sum,
    invoice_day,
    is_cancellation,
    line_amount,
    money,
    parse_invoice_time,
    parse_price,
    parse_quantity,
)
from tillroll.operators.cleaning import dedup_with_counts, partitions_for
from tillroll.schema import LINEAGE, SOURCE_COLUMNS
from tillroll.sources.landing import late_line_days, list_raw_files


def rows_per_file(listing: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Data lines of every listed data file before de-duplication; 0 for empty and header-only files.

    Lines are counted per file first (one row per file), then joined to the listing.
    """
    counts = raw_lines.groupBy(F.col(LINEAGE).alias("file_path")).agg(F.count(F.lit(1)).alias("n_rows"))
    return list_raw_files(listing).join(counts, "file_path", "left").select(
        "file_path", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )


def null_rate(landing: DataFrame) -> DataFrame:
    """One row: lines, lines without a customer, and their percentage (null on no lines)."""
    counts = landing.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("n_null_customer"),
    )
    return counts.select(
        F.col("n_rows").cast("long"),
        F.col("n_null_customer").cast("long"),
        F.try_divide(F.col("n_null_customer") * F.lit(100.0), F.col("n_rows").cast("double")).alias("pct_null"),
    )


def load_stats(scanned: DataFrame) -> DataFrame:
    """One row: rows read, rows kept after de-duplication, rows dropped, files with data.

    The copies are counted by the same aggregate that removes them; the file
    count is a second, small aggregate read as a scalar subquery.
    """
    groups = dedup_with_counts(scanned).agg(
        F.sum("n_copies").cast("long").alias("n_rows_raw"),
        F.count(F.lit(1)).cast("long").alias("n_rows_loaded"),
    )
    files = scanned.agg(F.count_distinct(LINEAGE).cast("long"))
    return groups.select(
        F.coalesce("n_rows_raw", F.lit(0)).cast("long").alias("n_rows_raw"),
        "n_rows_loaded",
        (F.coalesce("n_rows_raw", F.lit(0)) - F.col("n_rows_loaded")).cast("long").alias("n_duplicates_removed"),
        files.scalar().alias("n_source_files"),
    )


def duplicate_report(scanned: DataFrame, landing: DataFrame) -> DataFrame:
    """Per scanned file: rows read, rows kept by the load, rows dropped as copies."""
    read = scanned.groupBy(LINEAGE).agg(F.count(F.lit(1)).alias("n_rows"))
    kept = landing.groupBy(LINEAGE).agg(F.count(F.lit(1)).alias("n_kept"))
    return read.join(kept, LINEAGE, "left").select(
        F.col(LINEAGE),
        F.col("n_rows").cast("long"),
        F.coalesce("n_kept", F.lit(0)).cast("long").alias("n_kept"),
        (F.col("n_rows") - F.coalesce("n_kept", F.lit(0))).cast("long").alias("n_dropped"),
    )


def late_rows_report(scanned: DataFrame) -> DataFrame:
    """Per file: rows, rows whose invoice day is before the file's own day, and the largest delay."""
    days = late_line_days(scanned)
    late = F.col("invoice_day") < F.col("file_day")
    return days.groupBy(LINEAGE).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(late).cast("long").alias("n_late"),
        F.coalesce(F.max(F.when(late, F.datediff("file_day", "invoice_day"))), F.lit(0)).cast("long").alias(
            "max_days_late"
        ),
    )


def net_revenue(stg: DataFrame) -> DataFrame:
    """One row: exact sum of line amounts over sales lines, as a double; 0 without sales."""
    sales = stg.where(~F.col("is_cancellation"))
    return sales.agg(F.coalesce(exact_sum("line_amount"), F.lit(0).cast("decimal(28,2)")).cast("double").alias("net_revenue"))


def run_summary(landing: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Published figures: rows per warehouse table, distinct countries, cancelled lines; one row each."""
    parts = [landing.agg(F.count(F.lit(1)).alias("value")).select(F.lit("rows_landing").alias("metric"), "value")]
    for name in ["stg_lines", "dim_customers", "dim_products", "dim_date", "fact_order_lines"]:
        parts.append(
            tables[name].agg(F.count(F.lit(1)).alias("value")).select(F.lit(f"rows_{name}").alias("metric"), "value")
        )
    figures = landing.agg(
        F.count_distinct("country").alias("n_countries"),
        F.count_if(F.col("is_cancellation")).alias("n_cancellations"),
    )
    parts.append(figures.unpivot([], ["n_countries", "n_cancellations"], "metric", "value"))
    return reduce(DataFrame.unionByName, [p.select("metric", F.col("value").cast("long")) for p in parts])


def sales_amount(c: str = "line_amount"):
    """Exact amount of a line when it is a sale, else null (for conditional sums)."""
    return F.when(~F.col("is_cancellation"), money(c))


def cancelled_amount(c: str = "line_amount"):
    """Exact amount of a line when it is a cancellation, else null."""
    return F.when(F.col("is_cancellation"), money(c))


def revenue_restatements(scanned: DataFrame, listing: DataFrame) -> DataFrame:
    """Per invoice day, its revenue as known one day later, a week later, and now.

    A line arrives on the UTC date of the first file that held it, so a copy
    sent again changes nothing.  ``n_late_lines`` counts lines that arrived
    more than one day after their own day.  Cancellations are left out.
    """
    arrived = F.convert_timezone(None, F.lit("UTC"), F.col("modified_at")).cast("date")
    files = listing.select(F.col("file_path").alias(LINEAGE), arrived.alias("arrived"))
    sales = scanned.where(~is_cancellation("InvoiceNo")).join(F.broadcast(files), LINEAGE)
    # Copies are rare: dealing the lines out first, over enough tasks, keeps every grouping small.
    dealt = sales.repartition(partitions_for(scanned.sparkSession, scanned.count()), *SOURCE_COLUMNS)
    lines = dealt.groupBy(*SOURCE_COLUMNS).agg(F.min("arrived").alias("arrived"))
    typed = lines.select(
        invoice_day(parse_invoice_time("InvoiceDate")).alias("date_day"),
        line_amount(parse_quantity("Quantity"), parse_price("UnitPrice")).alias("line_amount"),
        "arrived",
    ).withColumn("delay", F.datediff("arrived", "date_day"))

    def revenue(known=None):
        amount = F.col("line_amount") if known is None else F.when(known, F.col("line_amount"))
        return F.coalesce(exact_sum(amount), F.lit(0)).cast("double")

    return typed.groupBy("date_day").agg(
        revenue(F.col("delay") <= 1).alias("revenue_next_day"),
        revenue(F.col("delay") <= 7).alias("revenue_week"),
        revenue().alias("revenue_final"),
        F.count_if(F.col("delay") > 1).cast("long").alias("n_late_lines"),
    )

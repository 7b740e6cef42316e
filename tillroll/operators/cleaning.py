"""From raw file rows to landing rows: rename, de-duplicate, type, strip and flag.

The order matters.  Lines are de-duplicated on their raw text, before any
cast, strip or parse, so that two lines differing only in description padding
stay two lines.  Types are applied afterwards, and a quantity or time that
does not parse fails the job rather than turning into a null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    customer_id_is_bad,
    invoice_time_is_bad,
    is_cancellation,
    parse_customer_id,
    parse_invoice_time,
    parse_price,
    parse_quantity,
    price_is_bad,
    quantity_is_bad,
    strip_whitespace,
)
from tillroll.schema import LANDING_COLUMNS, LANDING_NAMES, LINEAGE, SOURCE_COLUMNS


def rename_columns(df: DataFrame, mapping: dict[str, str] = LANDING_NAMES) -> DataFrame:
    """Source names to snake case; other columns pass through, order unchanged."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


# Lines that one task sorts or groups at once; at some 500 bytes a line, about 250 MB.
LINES_PER_PARTITION = 500_000


def partitions_for(spark: SparkSession, n_lines: int) -> int:
    """Partitions to deal lines over: the session's shuffle partitions, or more where those would grow too large."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_lines // LINES_PER_PARTITION))


def dedup_exact(df: DataFrame, keys: list[str] | None = None, lineage: str = LINEAGE) -> DataFrame:
    """One row per group of rows equal on ``keys`` (nulls equal), keeping the smallest lineage.

    ``keys`` defaults to every column but the lineage column.  Rows are
    hash-partitioned on all key columns, so a hot value in any one column does
    not skew the work.  Copies are rare, so combining on the map side would not
    shrink the shuffle; the rows are shuffled first and grouped once, in the
    reducers.
    """
    keys = keys or [c for c in df.columns if c != lineage]
    return df.repartition(*keys).groupBy(*keys).agg(F.min(lineage).alias(lineage)).select(*df.columns)


def cast_columns(df: DataFrame) -> DataFrame:
    """Quantity to a long (must be an integer), price to a double, customer to a nullable long."""
    return df.withColumns(
        {
            "quantity": parse_quantity("quantity"),
            "unit_price": parse_price("unit_price"),
            "customer_id": parse_customer_id("customer_id"),
        }
    )


def parse_timestamps(df: DataFrame) -> DataFrame:
    """Invoice time text to a zone-less timestamp."""
    return df.withColumn("invoice_date", parse_invoice_time("invoice_date"))


def strip_descriptions(df: DataFrame) -> DataFrame:
    """Description without surrounding white space of any kind."""
    return df.withColumn("description", strip_whitespace("description"))


def flag_cancellations(df: DataFrame) -> DataFrame:
    """Add ``is_cancellation``: the invoice number starts with upper-case C.  No row is dropped."""
    return df.withColumn("is_cancellation", is_cancellation("invoice_no"))


def exclude_cancellations(df: DataFrame) -> DataFrame:
    """Sales lines only."""
    return df.where(~F.col("is_cancellation"))


def union_files(*batches: DataFrame) -> DataFrame:
    """Append batches by column name, keeping duplicates; absent columns are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def type_lines(raw: DataFrame) -> DataFrame:
    """Rename, type, strip and flag raw rows, without de-duplicating them."""
    return (
        raw.transform(rename_columns)
        .transform(cast_columns)
        .transform(parse_timestamps)
        .transform(strip_descriptions)
        .transform(flag_cancellations)
        .select(*LANDING_COLUMNS)
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Landing rows from raw file rows (eight source columns as text plus ``source_file``).

    Exact copies (equal in all eight fields) collapse to one line whose
    ``source_file`` is the smallest path among the copies.
    """
    return type_lines(dedup_exact(raw.select(*SOURCE_COLUMNS, LINEAGE), SOURCE_COLUMNS))


def with_bad_columns(raw: DataFrame) -> DataFrame:
    """Raw rows with ``bad_columns``: the names of the columns whose text cannot be typed, in file order."""
    checks = {
        "Quantity": quantity_is_bad("Quantity"),
        "InvoiceDate": invoice_time_is_bad("InvoiceDate"),
        "UnitPrice": price_is_bad("UnitPrice"),
        "CustomerID": customer_id_is_bad("CustomerID"),
    }
    return raw.withColumn("bad_columns", F.array_compact(F.array(*(F.when(bad, F.lit(c)) for c, bad in checks.items()))))


def erase_inactive_customers(lines: DataFrame, keep_days: int = 90) -> DataFrame:
    """Landing rows without the numbers of customers whose latest line is over ``keep_days`` days before the last day.

    Lines and amounts stay, as those of a guest.  Cancellations count as
    activity.  Guest lines take no part in the join, so they form no hot key;
    the others are looked up by hash, which needs no sort of all lines.
    """
    last_day = lines.agg(F.max("invoice_date").cast("date").alias("last_day"))
    known = lines.where(F.col("customer_id").isNotNull())
    seen = known.groupBy("customer_id").agg(F.max("invoice_date").cast("date").alias("seen"))
    inactive = seen.join(F.broadcast(last_day), F.col("seen") < F.date_sub("last_day", keep_days))
    marked = known.join(inactive.select("customer_id", F.lit(True).alias("gone")).hint("shuffle_hash"), "customer_id", "left")
    kept = marked.withColumn("customer_id", F.when(F.col("gone").isNull(), F.col("customer_id")))
    return kept.select(*lines.columns).unionByName(lines.where(F.col("customer_id").isNull()))


# The columns a landing table is clustered on: the staging window's partition columns.
LINE_GROUP = ["invoice_no", "stock_code", "invoice_date"]


def clustered_clean_lines(raw: DataFrame, partitions: int) -> DataFrame:
    """``clean_lines`` laid out in ``partitions`` hash partitions of (invoice_no, stock_code, invoice_date).

    Copies of a line agree on invoice, product and time, so the copies can be
    brought together by hashing those three alone; the time is parsed first
    (a strict, one-to-one format, so grouping on the parsed value is grouping
    on the text).  The result is partitioned exactly as a table bucketed on
    ``LINE_GROUP`` into ``partitions`` buckets, and as the staging window
    wants: writing it bucketed adds no shuffle, and reading it back feeds
    the window without one.  Carries ``n_copies`` for the load counts.
    """
    timed = raw.select(*SOURCE_COLUMNS, LINEAGE, parse_invoice_time("InvoiceDate").alias("_time"))
    together = timed.repartition(partitions, "InvoiceNo", "StockCode", "_time")
    groups = together.groupBy("InvoiceNo", "StockCode", "_time", *[c for c in SOURCE_COLUMNS if c not in ("InvoiceNo", "StockCode")]).agg(
        F.min(LINEAGE).alias(LINEAGE), F.count(F.lit(1)).alias("n_copies")
    )
    typed = (
        groups.drop("InvoiceDate")
        .withColumnRenamed("_time", "InvoiceDate")
        .transform(rename_columns)
        .transform(cast_columns)
        .transform(strip_descriptions)
        .transform(flag_cancellations)
    )
    return typed.select(*LANDING_COLUMNS, "n_copies")


# A hash of a line's invoice and time, never null: lines equal in all fields have it in common.
# The lines of an invoice stay side by side under it, and so compress well when they are moved.
LINE_HASH = "_line_hash"


def hashed_clean_lines(raw: DataFrame) -> DataFrame:
    """``clean_lines`` with ``LINE_HASH``, and partitioned by it.

    A join with other lines by that hash moves only those.  As in
    ``clustered_clean_lines``, the hash is taken of the parsed time.
    """
    invoice = F.xxhash64("InvoiceNo", parse_invoice_time("InvoiceDate"))
    together = raw.select(*SOURCE_COLUMNS, LINEAGE, invoice.alias(LINE_HASH)).repartition(LINE_HASH)
    lines = together.groupBy(LINE_HASH, *SOURCE_COLUMNS).agg(F.min(LINEAGE).alias(LINEAGE))
    typed = lines.transform(rename_columns).transform(cast_columns).transform(parse_timestamps)
    return typed.transform(strip_descriptions).transform(flag_cancellations).select(*LANDING_COLUMNS, LINE_HASH)


def dedup_with_counts(raw: DataFrame) -> DataFrame:
    """``dedup_exact`` on the eight source columns, also counting the copies of each line.

    Lets the load report how many rows it read and dropped from the same
    aggregate that removes the copies.
    """
    return (
        raw.repartition(*SOURCE_COLUMNS)
        .groupBy(*SOURCE_COLUMNS)
        .agg(F.min(LINEAGE).alias(LINEAGE), F.count(F.lit(1)).alias("n_copies"))
    )

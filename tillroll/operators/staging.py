"""The staging model: one row per landing row with day, amount, sequence and line key.

Each derived column has one definition, as a Spark SQL expression.  The
DataFrame functions and the published view both use it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tells apart lines that share invoice, product and time.  All three columns
# partition the window, so no group is large whatever the customer or product.
LINE_SEQ = """CAST(row_number() OVER (
    PARTITION BY invoice_no, stock_code, invoice_date
    ORDER BY unit_price NULLS LAST, quantity NULLS LAST, trim(description) NULLS LAST,
             customer_id NULLS LAST, country NULLS LAST) AS BIGINT)"""

# The time is written as it stands, without a time zone; null if any part is null.
ORDER_LINE_ID = "md5(invoice_no || stock_code || CAST(invoice_date AS STRING) || CAST(line_seq AS STRING))"

# Scaled before rounding, so that the double itself decides and not its shortest text.
LINE_AMOUNT = "round(CAST(quantity AS DOUBLE) * unit_price * 100D, 0) / 100D"

# The model's columns in order, over landing rows that have their line_seq.
MODEL = {
    "invoice_no": "invoice_no",
    "stock_code": "stock_code",
    "description": "trim(description)",
    "quantity": "quantity",
    "invoice_date": "invoice_date",
    "invoice_date_day": "CAST(invoice_date AS DATE)",
    "unit_price": "unit_price",
    "customer_id": "customer_id",
    "country": "country",
    "is_cancellation": "is_cancellation",
    "line_amount": LINE_AMOUNT,
    "line_seq": "line_seq",
    "order_line_id": ORDER_LINE_ID,
}


def with_line_seq(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``line_seq``: 1, 2, ... within each group of equal invoice, product and time.

    ``within`` names columns on which the lines of a group agree anyway.  Rows
    that are partitioned by one of them are then numbered where they are.
    """
    return df.withColumn("line_seq", F.expr(LINE_SEQ.replace("PARTITION BY ", "PARTITION BY " + "".join(f"{c}, " for c in within))))


def with_surrogate_key(df: DataFrame) -> DataFrame:
    """Add ``order_line_id`` from invoice, product, time and ``line_seq``."""
    return df.withColumn("order_line_id", F.expr(ORDER_LINE_ID))


def stg_lines(landing: DataFrame, within: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Staging rows of a landing DataFrame; of its other columns, ``within`` (see ``with_line_seq``) and ``keep`` follow."""
    return with_line_seq(landing, within).select(*[F.expr(sql).alias(name) for name, sql in MODEL.items()], *within, *keep)


# Lines of a day that one task stages and writes as one file.
LINES_PER_FILE = 100_000


def files_per_day(lines: DataFrame) -> DataFrame:
    """Each invoice day (``date_day``) with its number of lines and of the files that they fill."""
    days = lines.groupBy(F.col("invoice_date").cast("date").alias("date_day")).agg(F.count(F.lit(1)).alias("n_lines"))
    return days.withColumn("n_files", F.ceil(F.col("n_lines") / LINES_PER_FILE))


def by_day_part(rows: DataFrame, days: DataFrame, tasks: int, how: str = "inner") -> DataFrame:
    """Rows with a ``date_day`` dealt over tasks by ``part``, their part of that day; ``days`` as from ``files_per_day``.

    A day's rows come to the few tasks that write them, and those of an invoice
    stay side by side, where they compress well.  The part follows from
    invoice, product and day, so rows with one ``order_line_id`` share it.
    """
    part = F.xxhash64("date_day", F.pmod(F.hash(F.concat("invoice_no", "stock_code")), "n_files"))
    dealt = rows.join(F.broadcast(days.select("date_day", "n_files")), "date_day", how).withColumn("part", part)
    return dealt.drop("n_files").repartition(tasks, "part")


def staging_view_sql(view_name: str, landing_table: str) -> str:
    """The statement that publishes the model as a view, which follows a replaced landing table."""
    columns = ", ".join(f"{sql} AS {name}" for name, sql in MODEL.items())
    return (
        f"CREATE OR REPLACE VIEW {view_name} AS "
        f"SELECT {columns} FROM (SELECT *, {LINE_SEQ} AS line_seq FROM {landing_table})"
    )

"""The star schema: customer, product and calendar dimensions and the invoice-line fact.

Every mart reads only the staging rows.  The dimensions are single grouped
aggregates (partial on the map side, so the guest member and large accounts
cost no more than small ones); the calendar is generated from two bounds; the
fact is a projection of staging, with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import calendar_parts, exact_sum, is_weekend, latest_value, unknown_member
from tillroll.operators.cleaning import exclude_cancellations
from tillroll.schema import FACT_COLUMNS


def dim_customers(stg: DataFrame) -> DataFrame:
    """One row per customer key (guest lines under UNKNOWN), cancellations included.

    Latest non-null country (ties: greatest text), first and last invoice
    time, and the number of distinct invoices.
    """
    return stg.groupBy(unknown_member("customer_id").alias("customer_id")).agg(
        latest_value("country", "invoice_date").alias("country"),
        F.min("invoice_date").alias("first_seen_at"),
        F.max("invoice_date").alias("last_seen_at"),
        F.count_distinct("invoice_no").alias("n_orders"),
    )


def dim_products(stg: DataFrame) -> DataFrame:
    """One row per stock code sold: latest description, price range and number of sales lines."""
    return (
        exclude_cancellations(stg)
        .groupBy("stock_code")
        .agg(
            latest_value("description", "invoice_date").alias("description"),
            F.min("unit_price").alias("min_unit_price"),
            F.max("unit_price").alias("max_unit_price"),
            F.count(F.lit(1)).alias("n_times_sold"),
        )
    )


def date_bounds(df: DataFrame, day_col: str = "invoice_date_day") -> DataFrame:
    """One row: earliest and latest day (both null on empty input)."""
    return df.agg(F.min(day_col).alias("min_date"), F.max(day_col).alias("max_date"))


def date_spine(bounds: DataFrame) -> DataFrame:
    """One row per day from ``min_date`` to ``max_date``; none when the bounds are null.

    Its size is the length of the calendar span, not of the data.
    """
    return bounds.where(F.col("min_date") <= F.col("max_date")).select(
        F.explode(F.sequence("min_date", "max_date")).alias("date_day")
    )


def with_calendar_parts(spine: DataFrame) -> DataFrame:
    """Year, month, day, weekday (Sunday 0) and ISO week of each ``date_day``."""
    return spine.withColumns(calendar_parts("date_day"))


def dim_date(stg: DataFrame) -> DataFrame:
    """Gap-free calendar over all lines, cancellations included, with parts and a weekend flag."""
    spine = date_spine(date_bounds(stg.select("invoice_date_day")))
    return with_calendar_parts(spine).withColumn("is_weekend", is_weekend("date_day"))


def fiscal_calendar(calendar: DataFrame, first_month: int = 4, holidays: Sequence[str] = ()) -> DataFrame:
    """Fiscal year, quarter and month of each ``date_day``, and whether it is one of the listed holidays.

    A fiscal year is named for the calendar year in which it starts.
    """
    day = F.col("date_day")
    shifted = F.add_months(day, 1 - first_month)  # the fiscal year's first month becomes January
    return calendar.select(
        "date_day",
        F.year(shifted).cast("long").alias("fiscal_year"),
        F.quarter(shifted).cast("long").alias("fiscal_quarter"),
        F.month(shifted).cast("long").alias("fiscal_month"),
        F.date_format(day, "yyyy-MM-dd").isin(list(holidays)).alias("is_holiday"),
    )


def fact_order_lines(stg: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Invoice-line fact: staging rows, customer key as text, cancellations kept as negative lines.

    The columns ``keep`` of the staging rows follow those of the fact.
    """
    return stg.select(
        "order_line_id",
        "invoice_no",
        "stock_code",
        unknown_member("customer_id").alias("customer_id"),
        F.col("invoice_date_day").alias("date_day"),
        "invoice_date",
        "quantity",
        "unit_price",
        "line_amount",
        "is_cancellation",
        *keep,
    ).select(*FACT_COLUMNS, *keep)


def dim_products_history(stg: DataFrame) -> DataFrame:
    """One row per product and period of unchanged description and price, over the days it was sold.

    A day's description is its latest one, and its price the highest, so that
    discounts on large orders do not count.  A day without a value keeps the one
    before.  Periods have no gaps: each lasts until the day before the next one
    starts, and a value that returns later starts a new period.

    Lines are first reduced to one row per product and day, so no window holds
    more rows than the calendar has days.
    """
    days = (
        exclude_cancellations(stg)
        .groupBy("stock_code", "invoice_date_day")
        .agg(latest_value("description", "invoice_date").alias("description"), F.max("unit_price").alias("unit_price"))
    )
    in_order = Window.partitionBy("stock_code").orderBy("invoice_date_day")
    carried = days.withColumns({c: F.last(c, ignorenulls=True).over(in_order) for c in ("description", "unit_price")})
    values = F.struct("description", "unit_price")
    changed = F.lag("invoice_date_day").over(in_order).isNull() | ~F.lag(values).over(in_order).eqNullSafe(values)
    starts = carried.withColumn("changed", changed).where("changed")
    next_start = F.lead("invoice_date_day").over(in_order)
    return starts.select(
        "stock_code",
        F.col("invoice_date_day").alias("valid_from"),
        F.date_sub(next_start, 1).alias("valid_to"),
        "description",
        "unit_price",
        next_start.isNull().alias("is_current"),
    )


def fact_invoices(stg: DataFrame) -> DataFrame:
    """One row per invoice, cancellations included as invoices of their own: who, when, how much."""
    return stg.groupBy("invoice_no").agg(
        unknown_member(F.max("customer_id")).alias("customer_id"),
        F.min("invoice_date").cast("date").alias("date_day"),
        F.min("invoice_date").alias("invoice_date"),
        F.bool_or("is_cancellation").alias("is_cancellation"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("stock_code").alias("n_products"),
        F.sum("quantity").alias("units"),
        F.coalesce(exact_sum("line_amount"), F.lit(0)).cast("double").alias("amount"),
    )


def fact_customer_months(stg: DataFrame) -> DataFrame:
    """Each identified customer at every month's end, from their first sale to the last month of the data.

    Orders and revenue so far, days since the latest order, and the country
    that ``dim_customers`` would have shown.  Later lines never change earlier
    months.

    An active month's figures hold until the customer's next active month, so
    idle months are filled in without joining a calendar.  Windows per customer
    hold one row per month, whatever the customer's volume.
    """
    last_month = stg.agg(F.trunc(F.max("invoice_date_day"), "month")).scalar()
    sale = ~F.col("is_cancellation")
    seen_in = F.when(F.col("country").isNotNull(), F.struct(F.col("invoice_date").alias("at"), "country"))
    per_invoice = (
        stg.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "invoice_no", F.trunc("invoice_date_day", "month").alias("month"))
        .agg(
            F.min(F.when(sale, F.trunc("invoice_date_day", "month"))).alias("sale_month"),
            exact_sum(F.when(sale, F.col("line_amount"))).alias("revenue"),
            F.max(F.when(sale, F.col("invoice_date_day"))).alias("last_order"),
            F.max(seen_in).alias("seen_in"),
        )
        .withColumn("first_month", F.min("sale_month").over(Window.partitionBy("customer_id", "invoice_no")))
    )
    per_month = per_invoice.groupBy("customer_id", "month").agg(
        F.count_if(F.col("sale_month") == F.col("first_month")).alias("n_orders"),
        F.sum("revenue").alias("revenue"),
        F.max("last_order").alias("last_order"),
        F.max("seen_in").alias("seen_in"),
    )
    in_order = Window.partitionBy("customer_id").orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    standing = per_month.select(
        "customer_id",
        "month",
        F.coalesce(F.add_months(F.lead("month").over(in_order), -1), last_month).alias("until"),
        F.sum("n_orders").over(so_far).alias("n_orders"),
        F.sum("revenue").over(so_far).alias("revenue"),
        F.max("last_order").over(so_far).alias("last_order"),
        F.max("seen_in").over(so_far).alias("seen_in"),
    ).where(F.col("last_order").isNotNull())
    months = F.sequence("month", "until", F.make_ym_interval(F.lit(0), F.lit(1)))
    every_month = standing.withColumn("held", F.explode(months)).withColumn("month_end", F.last_day("held"))
    return every_month.select(
        "customer_id",
        "month_end",
        F.col("n_orders").cast("long"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.datediff("month_end", "last_order").cast("long").alias("days_since_order"),
        F.col("seen_in.country").alias("country"),
    )

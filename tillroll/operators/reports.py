"""Sales reports over the staging rows and the marts.

Joins of the fact table to a dimension aggregate the fact to the join key
first, so that each side holds one row per key: the guest member and the large
accounts then cost one row in the shuffle instead of a third of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import exact_sum, latest_value, money
from tillroll.operators.cleaning import exclude_cancellations
from tillroll.operators.metrics import cancelled_amount, sales_amount


def _as_money_double(c):
    """An exact sum as a double, 0 when there was nothing to sum."""
    return F.coalesce(c, F.lit(0).cast("decimal(28,2)")).cast("double")


def revenue_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue excluding cancellations by the customer's latest country (from the dimension)."""
    per_customer = fact.groupBy("customer_id").agg(
        F.sum(sales_amount()).alias("revenue"),
        F.count_if(~F.col("is_cancellation")).alias("n_sales"),
    )
    return (
        per_customer.join(customers.select("customer_id", "country"), "customer_id")
        .groupBy("country")
        .agg(
            _as_money_double(F.sum("revenue")).alias("net_revenue"),
            F.sum("n_sales").cast("long").alias("n_lines"),
        )
    )


def daily_sales(fact: DataFrame) -> DataFrame:
    """Per day with sales lines: exact revenue, sales lines and distinct sales invoices."""
    return (
        exclude_cancellations(fact)
        .groupBy("date_day")
        .agg(
            exact_sum("line_amount").alias("revenue"),
            F.count(F.lit(1)).alias("n_sales"),
            F.count_distinct("invoice_no").alias("n_invoices"),
        )
    )


def revenue_by_day(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every calendar day with its revenue excluding cancellations and sales invoices (0 without sales)."""
    return calendar.select("date_day").join(daily_sales(fact), "date_day", "left").select(
        "date_day",
        _as_money_double(F.col("revenue")).alias("net_revenue"),
        F.coalesce("n_invoices", F.lit(0)).cast("long").alias("n_invoices"),
    )


def revenue_by_month(stg: DataFrame) -> DataFrame:
    """Per month with lines: revenue excluding cancellations, cancelled amount, sales invoices."""
    return (
        stg.groupBy(
            F.year("invoice_date_day").cast("long").alias("year"),
            F.month("invoice_date_day").cast("long").alias("month"),
        )
        .agg(
            _as_money_double(F.sum(sales_amount())).alias("net_revenue"),
            _as_money_double(F.sum(cancelled_amount())).alias("cancelled_amount"),
            F.count_distinct(F.when(~F.col("is_cancellation"), F.col("invoice_no"))).cast("long").alias("n_invoices"),
        )
    )


def top_products_by_revenue(stg: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest revenue excluding cancellations, ranked, with their description.

    Revenue and the product dimension's description come from one aggregate
    over sales lines; the top n is taken per partition, then merged.
    """
    ranked = (
        exclude_cancellations(stg)
        .groupBy("stock_code")
        .agg(
            latest_value("description", "invoice_date").alias("description"),
            exact_sum("line_amount").cast("double").alias("net_revenue"),
        )
    )
    order = [F.col("net_revenue").desc_nulls_last(), F.col("stock_code").asc()]
    top = ranked.orderBy(*order).limit(n)
    # The window runs over the n rows kept, not over the data.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        "stock_code",
        "description",
        "net_revenue",
    )


def cancellation_rate_by_product(landing: DataFrame) -> DataFrame:
    """Per product sold: units sold, units cancelled, cancellation lines and their ratio."""
    cancel = F.col("is_cancellation")
    grouped = landing.groupBy("stock_code").agg(
        F.count_if(~cancel).alias("n_sales"),
        F.sum(F.when(~cancel, F.col("quantity"))).alias("units_sold"),
        (-F.coalesce(F.sum(F.when(cancel, F.col("quantity"))), F.lit(0))).alias("units_cancelled"),
        F.count_if(cancel).alias("n_cancel_lines"),
    )
    return grouped.where(F.col("n_sales") > 0).select(
        "stock_code",
        F.col("units_sold").cast("long"),
        F.col("units_cancelled").cast("long"),
        F.col("n_cancel_lines").cast("long"),
        F.try_divide(F.col("units_cancelled").cast("double"), F.col("units_sold").cast("double")).alias("cancel_rate"),
    )


def weekday_sales_profile(calendar: DataFrame, fact: DataFrame) -> DataFrame:
    """Per weekday of the calendar: days, trading days, revenue and revenue per trading day."""
    days = calendar.select("date_day", "day_of_week").join(daily_sales(fact), "date_day", "left")
    grouped = days.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("n_sales") > 0).alias("n_trading_days"),
        _as_money_double(F.sum("revenue")).alias("net_revenue"),
    )
    return grouped.select(
        F.col("day_of_week").cast("long"),
        F.col("n_days").cast("long"),
        F.col("n_trading_days").cast("long"),
        "net_revenue",
        F.try_divide(F.col("net_revenue"), F.col("n_trading_days").cast("double")).alias("avg_daily_revenue"),
    )


def cancellation_only_products(stg: DataFrame) -> DataFrame:
    """Products seen only on cancellation lines (and so absent from the product dimension)."""
    cancel = F.col("is_cancellation")
    grouped = stg.groupBy("stock_code").agg(
        F.count_if(cancel).alias("n_cancel"),
        F.count_if(~cancel).alias("n_sales"),
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        exact_sum("line_amount").cast("double").alias("total_amount"),
        F.min("invoice_date").alias("first_seen_at"),
    )
    return grouped.where((F.col("n_cancel") > 0) & (F.col("n_sales") == 0)).select(
        "stock_code", "n_lines", "total_amount", "first_seen_at"
    )


def unknown_customer_share(stg: DataFrame) -> DataFrame:
    """One row: sales lines and revenue in total and for guest lines, and the guest share of revenue."""
    guest = F.col("customer_id").isNull()
    sums = exclude_cancellations(stg).agg(
        F.count(F.lit(1)).cast("long").alias("n_lines_total"),
        F.count_if(guest).cast("long").alias("n_lines_unknown"),
        _as_money_double(exact_sum("line_amount")).alias("revenue_total"),
        _as_money_double(F.sum(F.when(guest, money("line_amount")))).alias("revenue_unknown"),
    )
    return sums.withColumn("revenue_share", F.try_divide(F.col("revenue_unknown"), F.col("revenue_total")))


def customer_rfm(stg: DataFrame) -> DataFrame:
    """Recency (days to the day after the last invoice day), frequency and monetary value per customer."""
    as_of = stg.agg(F.date_add(F.max("invoice_date_day"), 1)).scalar()
    sales = exclude_cancellations(stg).where(F.col("customer_id").isNotNull())
    per_customer = sales.groupBy("customer_id").agg(
        F.max("invoice_date_day").alias("last_day"),
        F.count_distinct("invoice_no").cast("long").alias("frequency"),
        exact_sum("line_amount").cast("double").alias("monetary"),
    )
    return per_customer.select(
        "customer_id",
        F.datediff(as_of, F.col("last_day")).cast("long").alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_cohorts(landing: DataFrame) -> DataFrame:
    """Customers per first-purchase month and month offset, with the cohort's size.

    Works on distinct (customer, month) pairs: the window per customer holds
    at most one row per month, whatever the customer's volume.
    """
    active = (
        exclude_cancellations(landing)
        .where(F.col("customer_id").isNotNull())
        .select("customer_id", F.trunc(F.col("invoice_date").cast("date"), "month").alias("month"))
        .distinct()
    )
    cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    offset = (F.year("month") - F.year("cohort_month")) * 12 + (F.month("month") - F.month("cohort_month"))
    counts = cohort.groupBy("cohort_month", offset.cast("long").alias("month_offset")).agg(
        F.count(F.lit(1)).cast("long").alias("n_customers")
    )
    size = F.max(F.when(F.col("month_offset") == 0, F.col("n_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size.cast("long"))


def product_description_history(landing: DataFrame) -> DataFrame:
    """For products with two or more descriptions: each description's first and last time and lines."""
    per_text = (
        landing.where(F.col("description").isNotNull())
        .groupBy("stock_code", "description")
        .agg(
            F.min("invoice_date").alias("first_seen_at"),
            F.max("invoice_date").alias("last_seen_at"),
            F.count(F.lit(1)).cast("long").alias("n_lines"),
        )
    )
    n_texts = F.count(F.lit(1)).over(Window.partitionBy("stock_code"))
    return per_text.withColumn("_n", n_texts).where(F.col("_n") >= 2).drop("_n")


def group_min_max(landing: DataFrame) -> DataFrame:
    """Per product, cancellations included: price range and first and last invoice time."""
    return landing.groupBy("stock_code").agg(
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.min("invoice_date").alias("first_seen_at"),
        F.max("invoice_date").alias("last_seen_at"),
    )


def group_count(landing: DataFrame) -> DataFrame:
    """Sales lines per product (not units)."""
    return exclude_cancellations(landing).groupBy("stock_code").agg(F.count(F.lit(1)).cast("long").alias("n_times_sold"))


def latest_country(landing: DataFrame) -> DataFrame:
    """Each identified customer's latest non-null country."""
    return (
        landing.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(latest_value("country", "invoice_date").alias("country"))
    )


def customer_country_history(landing: DataFrame) -> DataFrame:
    """For identified customers seen in two or more countries: each country's first and last time and lines.

    Customers move; the dimension keeps only the latest country, and this
    report shows the moves behind it.  Works on one row per (customer,
    country), so the window per customer holds a handful of rows.
    """
    per_country = (
        landing.where(F.col("customer_id").isNotNull() & F.col("country").isNotNull())
        .groupBy("customer_id", "country")
        .agg(
            F.min("invoice_date").alias("first_seen_at"),
            F.max("invoice_date").alias("last_seen_at"),
            F.count(F.lit(1)).cast("long").alias("n_lines"),
        )
    )
    n_countries = F.count(F.lit(1)).over(Window.partitionBy("customer_id"))
    return per_country.withColumn("_n", n_countries).where(F.col("_n") >= 2).drop("_n")


def basket_size_by_month(landing: DataFrame) -> DataFrame:
    """Per month: sales invoices, and the mean lines, distinct products and units per sales invoice."""
    per_invoice = (
        exclude_cancellations(landing)
        .groupBy("invoice_no")
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("stock_code").alias("n_products"),
            F.sum("quantity").alias("units"),
        )
    )
    return per_invoice.groupBy(
        F.year("invoice_date").cast("long").alias("year"), F.month("invoice_date").cast("long").alias("month")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("n_invoices"),
        F.avg("n_lines").alias("avg_lines"),
        F.avg("n_products").alias("avg_products"),
        F.avg("units").alias("avg_units"),
    )

"""Queries over the landing table: staging, the marts, their building blocks and checks.

Each function takes a session and a folder of input tables and returns a
DataFrame over its ``retail_landing`` table.  DuckDB statements beside them
state the same results for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.operators import cleaning, marts, metrics, quality, reports
from tillroll.operators.quality import WAREHOUSE_CHECKS
from tillroll.operators.staging import stg_lines as staging_model
from tillroll.operators.staging import with_line_seq, with_surrogate_key
from tillroll.plans.tables import retail_landing
from tillroll.session import shared_dir


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging_model(retail_landing(spark, data_dir))


def warehouse_tables(stg: DataFrame) -> dict[str, DataFrame]:
    """The staging rows and the four marts built from them."""
    return {
        "stg_lines": stg,
        "dim_customers": marts.dim_customers(stg),
        "dim_products": marts.dim_products(stg),
        "dim_date": marts.dim_date(stg),
        "fact_order_lines": marts.fact_order_lines(stg),
    }


def stg_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir)


def line_seq(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_line_seq(retail_landing(spark, data_dir)).select(
        "invoice_no", "stock_code", "invoice_date", "unit_price", "quantity", "line_seq"
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = with_surrogate_key(with_line_seq(retail_landing(spark, data_dir)))
    return keyed.select("invoice_no", "stock_code", "invoice_date", "line_seq", "order_line_id")


def invoice_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_landing(spark, data_dir).select("invoice_date", C.invoice_day("invoice_date").alias("invoice_date_day"))


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_landing(spark, data_dir).select(
        "quantity", "unit_price", C.line_amount("quantity", "unit_price").alias("line_amount")
    )


def unknown_member(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_landing(spark, data_dir).select(C.unknown_member("customer_id").alias("customer_id"))


def exclude_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.exclude_cancellations(retail_landing(spark, data_dir))


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_customers(staged(spark, data_dir))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_products(staged(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_date(staged(spark, data_dir))


def fact_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fact_order_lines(staged(spark, data_dir))


def dim_products_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_products_history(staged(spark, data_dir))


# Public holidays in England within the span of the data.
HOLIDAYS = [
    "2021-04-02",
    "2021-04-05",
    "2021-05-03",
    "2021-05-31",
    "2021-08-30",
    "2021-12-27",
    "2021-12-28",
    "2022-01-03",
]


def fact_customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every identified customer's standing at each month's end."""
    return marts.fact_customer_months(staged(spark, data_dir))


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar by fiscal years that start in April."""
    return marts.fiscal_calendar(marts.dim_date(staged(spark, data_dir)), first_month=4, holidays=HOLIDAYS)


def fact_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fact_invoices(staged(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    days = retail_landing(spark, data_dir).select(C.invoice_day("invoice_date").alias("invoice_date_day"))
    return marts.date_bounds(days)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.date_spine(date_bounds(spark, data_dir))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.with_calendar_parts(date_spine(spark, data_dir))


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_spine(spark, data_dir).select("date_day", C.is_weekend("date_day").alias("is_weekend"))


def latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identified customer's latest non-null country."""
    return reports.latest_country(retail_landing(spark, data_dir))


def group_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's price range and first and last invoice time, cancellations included."""
    return reports.group_min_max(retail_landing(spark, data_dir))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines per product."""
    return reports.group_count(retail_landing(spark, data_dir))


def group_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invoices per customer key (guest lines under UNKNOWN), cancellations included."""
    landing = retail_landing(spark, data_dir)
    return landing.groupBy(C.unknown_member("customer_id").alias("customer_id")).agg(
        F.count_distinct("invoice_no").cast("long").alias("n_orders")
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows without a customer."""
    return quality.check_not_null(retail_landing(spark, data_dir), "customer_id")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice numbers on more than one landing row, with their row counts."""
    return quality.check_unique(retail_landing(spark, data_dir), "invoice_no")


def preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first n fact rows in key order."""
    return fact_order_lines(spark, data_dir).orderBy("order_line_id").limit(n)


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.net_revenue(staged(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    landing = retail_landing(spark, data_dir)
    return metrics.run_summary(landing, warehouse_tables(staging_model(landing)))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 checks' results over marts built from the landing table, without writing them (no gate).

    The staging rows feed the five marts and ten checks, so they are computed
    once and checkpointed to shared storage.
    """
    shared_dir(spark)
    return quality.quality_report(warehouse_tables(staged(spark, data_dir).checkpoint()))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the view retail_landing
# ---------------------------------------------------------------------------

# Staging rows; "+ 0.0" turns DuckDB's negative zero into zero.
STAGING_ROWS_SQL = """
SELECT *, md5(invoice_no || stock_code || strftime(invoice_date, '%Y-%m-%d %H:%M:%S') || CAST(line_seq AS VARCHAR))
          AS order_line_id
FROM (
    SELECT invoice_no, stock_code, trim(description, ' ') AS description, quantity, invoice_date,
           CAST(invoice_date AS DATE) AS invoice_date_day, unit_price, customer_id, country, is_cancellation,
           round(CAST(quantity AS DOUBLE) * unit_price * 100.0, 0) / 100.0 + 0.0 AS line_amount,
           CAST(row_number() OVER (
               PARTITION BY invoice_no, stock_code, invoice_date
               ORDER BY unit_price ASC NULLS LAST, quantity ASC NULLS LAST, trim(description, ' ') ASC NULLS LAST,
                        customer_id ASC NULLS LAST, country ASC NULLS LAST) AS BIGINT) AS line_seq
    FROM retail_landing
)
"""

STG_LINES_SQL = STAGING_ROWS_SQL

LINE_SEQ_SQL = f"SELECT invoice_no, stock_code, invoice_date, unit_price, quantity, line_seq FROM ({STAGING_ROWS_SQL})"

SURROGATE_KEY_SQL = f"SELECT invoice_no, stock_code, invoice_date, line_seq, order_line_id FROM ({STAGING_ROWS_SQL})"

INVOICE_DAY_SQL = "SELECT invoice_date, CAST(invoice_date AS DATE) AS invoice_date_day FROM retail_landing"

LINE_AMOUNT_SQL = """
SELECT quantity, unit_price, round(CAST(quantity AS DOUBLE) * unit_price * 100.0, 0) / 100.0 + 0.0 AS line_amount
FROM retail_landing
"""

UNKNOWN_MEMBER_SQL = "SELECT coalesce(CAST(customer_id AS VARCHAR), 'UNKNOWN') AS customer_id FROM retail_landing"

EXCLUDE_CANCELLATIONS_SQL = "SELECT * FROM retail_landing WHERE NOT is_cancellation"

DIM_CUSTOMERS_SQL = f"""
SELECT coalesce(CAST(customer_id AS VARCHAR), 'UNKNOWN') AS customer_id,
       struct_extract(max({{'at': invoice_date, 'v': country}}) FILTER (WHERE country IS NOT NULL), 'v') AS country,
       min(invoice_date) AS first_seen_at, max(invoice_date) AS last_seen_at,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS n_orders
FROM ({STAGING_ROWS_SQL}) GROUP BY 1
"""

DIM_PRODUCTS_SQL = f"""
SELECT stock_code,
       struct_extract(max({{'at': invoice_date, 'v': description}}) FILTER (WHERE description IS NOT NULL), 'v') AS description,
       min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
       CAST(count(*) AS BIGINT) AS n_times_sold
FROM ({STAGING_ROWS_SQL}) WHERE NOT is_cancellation GROUP BY 1
"""

DATE_BOUNDS_SQL = """
SELECT CAST(min(invoice_date) AS DATE) AS min_date, CAST(max(invoice_date) AS DATE) AS max_date FROM retail_landing
"""

DATE_SPINE_SQL = f"""
SELECT CAST(d AS DATE) AS date_day
FROM ({DATE_BOUNDS_SQL}) b, generate_series(b.min_date, b.max_date, INTERVAL 1 DAY) t(d)
WHERE b.min_date IS NOT NULL
"""

CALENDAR_PARTS_SQL = f"""
SELECT date_day, CAST(year(date_day) AS BIGINT) AS year, CAST(month(date_day) AS BIGINT) AS month,
       CAST(day(date_day) AS BIGINT) AS day, CAST(dayofweek(date_day) AS BIGINT) AS day_of_week,
       CAST(week(date_day) AS BIGINT) AS iso_week
FROM ({DATE_SPINE_SQL})
"""

IS_WEEKEND_SQL = f"SELECT date_day, dayofweek(date_day) IN (0, 6) AS is_weekend FROM ({DATE_SPINE_SQL})"

DIM_DATE_SQL = f"""
SELECT date_day, CAST(year(date_day) AS BIGINT) AS year, CAST(month(date_day) AS BIGINT) AS month,
       CAST(day(date_day) AS BIGINT) AS day, CAST(dayofweek(date_day) AS BIGINT) AS day_of_week,
       CAST(week(date_day) AS BIGINT) AS iso_week, dayofweek(date_day) IN (0, 6) AS is_weekend
FROM ({DATE_SPINE_SQL})
"""

FACT_ORDER_LINES_SQL = f"""
SELECT order_line_id, invoice_no, stock_code, coalesce(CAST(customer_id AS VARCHAR), 'UNKNOWN') AS customer_id,
       invoice_date_day AS date_day, invoice_date, quantity, unit_price, line_amount, is_cancellation
FROM ({STAGING_ROWS_SQL})
"""

LATEST_VALUE_SQL = """
SELECT customer_id, struct_extract(max({'at': invoice_date, 'v': country}) FILTER (WHERE country IS NOT NULL), 'v') AS country
FROM retail_landing WHERE customer_id IS NOT NULL GROUP BY 1
"""

GROUP_MIN_MAX_SQL = """
SELECT stock_code, min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
       min(invoice_date) AS first_seen_at, max(invoice_date) AS last_seen_at
FROM retail_landing GROUP BY 1
"""

GROUP_COUNT_SQL = """
SELECT stock_code, CAST(count(*) AS BIGINT) AS n_times_sold FROM retail_landing WHERE NOT is_cancellation GROUP BY 1
"""

GROUP_COUNT_DISTINCT_SQL = """
SELECT coalesce(CAST(customer_id AS VARCHAR), 'UNKNOWN') AS customer_id,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS n_orders
FROM retail_landing GROUP BY 1
"""

CHECK_NOT_NULL_SQL = "SELECT * FROM retail_landing WHERE customer_id IS NULL"

CHECK_UNIQUE_SQL = """
SELECT invoice_no AS unique_field, CAST(count(*) AS BIGINT) AS n_records
FROM retail_landing WHERE invoice_no IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

PREVIEW_SQL = f"SELECT * FROM ({FACT_ORDER_LINES_SQL}) ORDER BY order_line_id LIMIT 10"

NET_REVENUE_SQL = f"""
SELECT CAST(coalesce(sum(CAST(line_amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS net_revenue
FROM ({STAGING_ROWS_SQL}) WHERE NOT is_cancellation
"""

RUN_SUMMARY_SQL = f"""
SELECT 'rows_landing' AS metric, CAST(count(*) AS BIGINT) AS value FROM retail_landing
UNION ALL SELECT 'rows_stg_lines', CAST(count(*) AS BIGINT) FROM retail_landing
UNION ALL SELECT 'rows_dim_customers', CAST(count(*) AS BIGINT) FROM ({DIM_CUSTOMERS_SQL})
UNION ALL SELECT 'rows_dim_products', CAST(count(*) AS BIGINT) FROM ({DIM_PRODUCTS_SQL})
UNION ALL SELECT 'rows_dim_date', CAST(count(*) AS BIGINT) FROM ({DATE_SPINE_SQL})
UNION ALL SELECT 'rows_fact_order_lines', CAST(count(*) AS BIGINT) FROM retail_landing
UNION ALL SELECT 'n_countries', CAST(count(DISTINCT country) AS BIGINT) FROM retail_landing
UNION ALL SELECT 'n_cancellations', CAST(count(*) FILTER (WHERE is_cancellation) AS BIGINT) FROM retail_landing
"""


def _quality_suite_sql() -> str:
    tables = {
        "stg_lines": STG_LINES_SQL,
        "dim_customers": DIM_CUSTOMERS_SQL,
        "dim_products": DIM_PRODUCTS_SQL,
        "dim_date": DIM_DATE_SQL,
        "fact_order_lines": FACT_ORDER_LINES_SQL,
    }
    rows = []
    for c in WAREHOUSE_CHECKS:
        child = tables[c.table]
        if c.kind == "not_null":
            failures = f"SELECT count(*) FROM ({child}) WHERE {c.column} IS NULL"
        elif c.kind == "unique":
            failures = (
                f"SELECT count(*) FROM (SELECT {c.column} FROM ({child}) WHERE {c.column} IS NOT NULL "
                f"GROUP BY 1 HAVING count(*) > 1)"
            )
        else:
            where = f" AND {c.where}" if c.where else ""
            failures = (
                f"SELECT count(*) FROM ({child}) x WHERE x.{c.column} IS NOT NULL{where} AND NOT EXISTS "
                f"(SELECT 1 FROM ({tables[c.parent]}) p WHERE p.{c.parent_column} = x.{c.column})"
            )
        rows.append(
            f"SELECT '{c.name}' AS check_name, '{c.kind}' AS kind, '{c.table}' AS table_name, "
            f"'{c.column}' AS column_name, CAST(({failures}) AS BIGINT) AS failures"
        )
    union = "\nUNION ALL\n".join(rows)
    return f"SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({union})"


QUALITY_REPORT_SQL = _quality_suite_sql()

DIM_PRODUCTS_HISTORY_SQL = f"""
WITH days AS (
    SELECT stock_code, invoice_date_day AS day, max(unit_price) AS price,
           struct_extract(max({{'at': invoice_date, 'v': description}}) FILTER (WHERE description IS NOT NULL), 'v') AS text
    FROM ({STG_LINES_SQL}) WHERE NOT is_cancellation GROUP BY 1, 2),
carried AS (
    SELECT stock_code, day, last_value(text IGNORE NULLS) OVER w AS description,
           last_value(price IGNORE NULLS) OVER w AS unit_price, lag(day) OVER w AS before
    FROM days WINDOW w AS (PARTITION BY stock_code ORDER BY day)),
marked AS (
    SELECT *, before IS NULL OR lag(description) OVER w IS DISTINCT FROM description
           OR lag(unit_price) OVER w IS DISTINCT FROM unit_price AS starts
    FROM carried WINDOW w AS (PARTITION BY stock_code ORDER BY day))
SELECT stock_code, day AS valid_from, CAST(lead(day) OVER w - 1 AS DATE) AS valid_to, description, unit_price,
       lead(day) OVER w IS NULL AS is_current
FROM marked WHERE starts WINDOW w AS (PARTITION BY stock_code ORDER BY day)
"""

FACT_INVOICES_SQL = f"""
SELECT invoice_no, coalesce(CAST(max(customer_id) AS VARCHAR), 'UNKNOWN') AS customer_id,
       CAST(min(invoice_date) AS DATE) AS date_day, min(invoice_date) AS invoice_date,
       bool_or(is_cancellation) AS is_cancellation, count(*) AS n_lines, count(DISTINCT stock_code) AS n_products,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(CAST(line_amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS amount
FROM ({STG_LINES_SQL}) GROUP BY invoice_no
"""

FISCAL_CALENDAR_SQL = f"""
WITH d AS (SELECT date_day, CAST(year(date_day) AS BIGINT) AS y, CAST(month(date_day) AS BIGINT) AS m FROM ({DIM_DATE_SQL}))
SELECT date_day, CASE WHEN m >= 4 THEN y ELSE y - 1 END AS fiscal_year, (m + 8) % 12 // 3 + 1 AS fiscal_quarter,
       (m + 8) % 12 + 1 AS fiscal_month, strftime(date_day, '%Y-%m-%d') IN {tuple(HOLIDAYS)} AS is_holiday
FROM d
"""

FACT_CUSTOMER_MONTHS_SQL = f"""
WITH l AS (SELECT * FROM ({STAGING_ROWS_SQL}) WHERE customer_id IS NOT NULL),
     s AS (SELECT * FROM l WHERE NOT is_cancellation),
     ends AS (
    SELECT customer_id, last_day(CAST(m AS DATE)) AS month_end
    FROM (SELECT customer_id, date_trunc('month', min(invoice_date)) AS first_month FROM s GROUP BY 1) c,
         generate_series(c.first_month, (SELECT date_trunc('month', max(invoice_date)) FROM retail_landing),
                         INTERVAL 1 MONTH) t(m)),
     o AS (
    SELECT e.customer_id, e.month_end, CAST(count(DISTINCT invoice_no) AS BIGINT) AS n_orders,
           CAST(coalesce(sum(CAST(line_amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS revenue,
           CAST(date_diff('day', max(invoice_date_day), e.month_end) AS BIGINT) AS days_since_order
    FROM ends e JOIN s ON s.customer_id = e.customer_id AND s.invoice_date_day <= e.month_end GROUP BY 1, 2),
     c AS (
    SELECT e.customer_id, e.month_end, struct_extract(max({{'at': invoice_date, 'v': country}}), 'v') AS country
    FROM ends e JOIN l ON l.customer_id = e.customer_id AND l.invoice_date_day <= e.month_end
    WHERE country IS NOT NULL GROUP BY 1, 2)
SELECT o.*, c.country FROM o LEFT JOIN c USING (customer_id, month_end)
"""

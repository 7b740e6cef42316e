"""Sales reports and analytics over the landing table and the marts built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, marts, matching, recommendations, reports, segments, sketches
from tillroll.plans.tables import retail_landing
from tillroll.plans.warehouse import STAGING_ROWS_SQL, staged
from tillroll.session import shared_dir


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = staged(spark, data_dir)
    return reports.revenue_by_country(marts.fact_order_lines(stg), marts.dim_customers(stg))


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = staged(spark, data_dir)
    return reports.revenue_by_day(marts.fact_order_lines(stg), marts.dim_date(stg))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_month(staged(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products_by_revenue(staged(spark, data_dir), 10)


def cancellation_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancellation_rate_by_product(retail_landing(spark, data_dir))


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = staged(spark, data_dir)
    return reports.weekday_sales_profile(marts.dim_date(stg), marts.fact_order_lines(stg))


def cancellation_only_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancellation_only_products(staged(spark, data_dir))


def unknown_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unknown_customer_share(staged(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_rfm(staged(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_cohorts(retail_landing(spark, data_dir))


def product_description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_description_history(retail_landing(spark, data_dir))


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_country_history(retail_landing(spark, data_dir))


def basket_size_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.basket_size_by_month(retail_landing(spark, data_dir))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_month(retail_landing(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_price_quantiles(retail_landing(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products with the most sales lines."""
    return sketches.approx_top_products(retail_landing(spark, data_dir), 20)


def keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed lines of identified customers, computed once and checkpointed to shared storage."""
    shared_dir(spark)
    return matching.keyed_lines(staged(spark, data_dir)).checkpoint()


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identified cancellation's latest earlier sale of the same product within 90 days."""
    return matching.match_cancellations(keyed_lines(spark, data_dir), window_days=90)


def allocate_cancellations_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled units allocated to earlier purchases, oldest first."""
    return matching.allocate_cancellations_fifo(keyed_lines(spark, data_dir))


def returns_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each identified customer bought and cancelled, and how much of it has a sale within 90 days before."""
    shared_dir(spark)
    lines = staged(spark, data_dir).where("customer_id IS NOT NULL").select(*matching.KEYED_COLUMNS, "line_amount")
    return matching.returns_by_customer(lines.checkpoint(), window_days=90)


def basket_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (invoice, product) pairs of sales lines, computed once and checkpointed to shared storage."""
    shared_dir(spark)
    return baskets.baskets(retail_landing(spark, data_dir)).checkpoint()


def frequent_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs on at least 1% of sales invoices (and at least two)."""
    return baskets.frequent_pairs_of(basket_rows(spark, data_dir), min_share=0.01, min_count=2)


def product_co_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of products linked by at least five common sales invoices."""
    return baskets.co_purchase_groups_of(basket_rows(spark, data_dir), min_invoices=5)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four customer segments from recency, frequency and monetary value."""
    return segments.customer_segments(reports.customer_rfm(staged(spark, data_dir)), k=4)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product forecast for each of the four weeks after the data."""
    return segments.demand_forecast(retail_landing(spark, data_dir), horizon=4)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each identified customer that they have not bought yet, likeliest first."""
    baskets_once = basket_rows(spark, data_dir)
    owned = recommendations.owned_products(retail_landing(spark, data_dir)).checkpoint()
    return recommendations.recommendations_of(owned, baskets_once, k=10)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identified customer's chance of buying again within 30 days after the last day of the data."""
    shared_dir(spark)
    return recommendations.propensities_of(
        recommendations.purchase_history(retail_landing(spark, data_dir), horizon_days=30).checkpoint()
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the view retail_landing
# ---------------------------------------------------------------------------

_FACT_SQL = f"""
SELECT order_line_id, invoice_no, stock_code, coalesce(CAST(customer_id AS VARCHAR), 'UNKNOWN') AS customer_id,
       invoice_date_day AS date_day, invoice_date, quantity, unit_price, line_amount, is_cancellation
FROM ({STAGING_ROWS_SQL})
"""

_CALENDAR_SQL = """
SELECT CAST(d AS DATE) AS date_day, CAST(dayofweek(CAST(d AS DATE)) AS BIGINT) AS day_of_week
FROM (SELECT CAST(min(invoice_date) AS DATE) AS lo, CAST(max(invoice_date) AS DATE) AS hi FROM retail_landing) b,
     generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(d)
WHERE b.lo IS NOT NULL
"""

REVENUE_BY_COUNTRY_SQL = f"""
WITH fact AS ({_FACT_SQL}),
     customers AS (
         SELECT coalesce(CAST(customer_id AS VARCHAR), 'UNKNOWN') AS customer_id,
                struct_extract(max({{'at': invoice_date, 'v': country}}) FILTER (WHERE country IS NOT NULL), 'v')
                    AS country
         FROM ({STAGING_ROWS_SQL}) GROUP BY 1)
SELECT c.country,
       CAST(coalesce(sum(CAST(f.line_amount AS DECIMAL(18, 2))) FILTER (WHERE NOT f.is_cancellation), 0) AS DOUBLE)
           AS net_revenue,
       CAST(count(*) FILTER (WHERE NOT f.is_cancellation) AS BIGINT) AS n_lines
FROM fact f JOIN customers c USING (customer_id)
GROUP BY c.country
"""

REVENUE_BY_DAY_SQL = f"""
WITH fact AS ({_FACT_SQL})
SELECT c.date_day,
       CAST(coalesce(sum(CAST(f.line_amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS net_revenue,
       CAST(count(DISTINCT f.invoice_no) AS BIGINT) AS n_invoices
FROM ({_CALENDAR_SQL}) c LEFT JOIN fact f ON f.date_day = c.date_day AND NOT f.is_cancellation
GROUP BY c.date_day
"""

REVENUE_BY_MONTH_SQL = f"""
SELECT CAST(year(invoice_date_day) AS BIGINT) AS year, CAST(month(invoice_date_day) AS BIGINT) AS month,
       CAST(coalesce(sum(CAST(line_amount AS DECIMAL(18, 2))) FILTER (WHERE NOT is_cancellation), 0) AS DOUBLE)
           AS net_revenue,
       CAST(coalesce(sum(CAST(line_amount AS DECIMAL(18, 2))) FILTER (WHERE is_cancellation), 0) AS DOUBLE)
           AS cancelled_amount,
       CAST(count(DISTINCT invoice_no) FILTER (WHERE NOT is_cancellation) AS BIGINT) AS n_invoices
FROM ({STAGING_ROWS_SQL}) GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH p AS (
    SELECT stock_code,
           struct_extract(max({{'at': invoice_date, 'v': description}}) FILTER (WHERE description IS NOT NULL), 'v')
               AS description,
           CAST(sum(CAST(line_amount AS DECIMAL(18, 2))) AS DOUBLE) AS net_revenue
    FROM ({STAGING_ROWS_SQL}) WHERE NOT is_cancellation GROUP BY stock_code)
SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC NULLS LAST, stock_code ASC) AS BIGINT) AS rank,
       stock_code, description, net_revenue
FROM p ORDER BY rank LIMIT 10
"""

CANCELLATION_RATE_BY_PRODUCT_SQL = """
SELECT stock_code,
       CAST(sum(quantity) FILTER (WHERE NOT is_cancellation) AS BIGINT) AS units_sold,
       CAST(-coalesce(sum(quantity) FILTER (WHERE is_cancellation), 0) AS BIGINT) AS units_cancelled,
       CAST(count(*) FILTER (WHERE is_cancellation) AS BIGINT) AS n_cancel_lines,
       CASE WHEN sum(quantity) FILTER (WHERE NOT is_cancellation) = 0 THEN NULL
            ELSE CAST(-coalesce(sum(quantity) FILTER (WHERE is_cancellation), 0) AS DOUBLE)
                 / CAST(sum(quantity) FILTER (WHERE NOT is_cancellation) AS DOUBLE) END AS cancel_rate
FROM retail_landing GROUP BY stock_code HAVING count(*) FILTER (WHERE NOT is_cancellation) > 0
"""

WEEKDAY_SALES_PROFILE_SQL = f"""
WITH fact AS ({_FACT_SQL}),
     daily AS (SELECT date_day, sum(CAST(line_amount AS DECIMAL(18, 2))) AS revenue, count(*) AS n_sales
               FROM fact WHERE NOT is_cancellation GROUP BY date_day),
     days AS (SELECT c.day_of_week, d.revenue, d.n_sales FROM ({_CALENDAR_SQL}) c LEFT JOIN daily d USING (date_day))
SELECT day_of_week, CAST(count(*) AS BIGINT) AS n_days,
       CAST(count(*) FILTER (WHERE n_sales > 0) AS BIGINT) AS n_trading_days,
       CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS net_revenue,
       CASE WHEN count(*) FILTER (WHERE n_sales > 0) = 0 THEN NULL
            ELSE CAST(coalesce(sum(revenue), 0) AS DOUBLE) / count(*) FILTER (WHERE n_sales > 0) END
           AS avg_daily_revenue
FROM days GROUP BY day_of_week
"""

CANCELLATION_ONLY_PRODUCTS_SQL = f"""
SELECT stock_code, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(CAST(line_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_amount,
       min(invoice_date) AS first_seen_at
FROM ({STAGING_ROWS_SQL}) GROUP BY stock_code
HAVING count(*) FILTER (WHERE is_cancellation) > 0 AND count(*) FILTER (WHERE NOT is_cancellation) = 0
"""

UNKNOWN_CUSTOMER_SHARE_SQL = f"""
WITH s AS (
    SELECT CAST(count(*) AS BIGINT) AS n_lines_total,
           CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS n_lines_unknown,
           CAST(coalesce(sum(CAST(line_amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS revenue_total,
           CAST(coalesce(sum(CAST(line_amount AS DECIMAL(18, 2))) FILTER (WHERE customer_id IS NULL), 0) AS DOUBLE)
               AS revenue_unknown
    FROM ({STAGING_ROWS_SQL}) WHERE NOT is_cancellation)
SELECT *, CASE WHEN revenue_total = 0 THEN NULL ELSE revenue_unknown / revenue_total END AS revenue_share FROM s
"""

CUSTOMER_RFM_SQL = f"""
WITH stg AS ({STAGING_ROWS_SQL}),
     a AS (SELECT max(invoice_date_day) + 1 AS as_of FROM stg)
SELECT customer_id,
       CAST(date_diff('day', max(invoice_date_day), (SELECT as_of FROM a)) AS BIGINT) AS recency_days,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
       CAST(sum(CAST(line_amount AS DECIMAL(18, 2))) AS DOUBLE) AS monetary
FROM stg WHERE NOT is_cancellation AND customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_COHORTS_SQL = """
WITH active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
    FROM retail_landing WHERE NOT is_cancellation AND customer_id IS NOT NULL),
     c AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM active),
     g AS (SELECT cohort_month,
                  CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS BIGINT)
                      AS month_offset,
                  CAST(count(*) AS BIGINT) AS n_customers
           FROM c GROUP BY ALL)
SELECT *, CAST(max(n_customers) FILTER (WHERE month_offset = 0) OVER (PARTITION BY cohort_month) AS BIGINT)
              AS cohort_size
FROM g
"""

PRODUCT_DESCRIPTION_HISTORY_SQL = """
WITH t AS (
    SELECT stock_code, description, min(invoice_date) AS first_seen_at, max(invoice_date) AS last_seen_at,
           CAST(count(*) AS BIGINT) AS n_lines
    FROM retail_landing WHERE description IS NOT NULL GROUP BY ALL)
SELECT * FROM t WHERE stock_code IN (SELECT stock_code FROM t GROUP BY stock_code HAVING count(*) >= 2)
"""

MATCH_CANCELLATIONS_SQL = f"""
WITH stg AS ({STAGING_ROWS_SQL}),
     c AS (SELECT order_line_id, customer_id, stock_code, invoice_date FROM stg
           WHERE is_cancellation AND customer_id IS NOT NULL),
     s AS (SELECT order_line_id, customer_id, stock_code, invoice_date FROM stg
           WHERE NOT is_cancellation AND customer_id IS NOT NULL),
     m AS (SELECT c.order_line_id AS cancel_order_line_id, s.order_line_id AS sale_order_line_id,
                  c.invoice_date AS ci, s.invoice_date AS si,
                  row_number() OVER (PARTITION BY c.order_line_id
                                     ORDER BY s.invoice_date DESC, s.order_line_id DESC) AS rn
           FROM c JOIN s ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code
                        AND s.invoice_date <= c.invoice_date AND s.invoice_date >= c.invoice_date - INTERVAL 90 DAY)
SELECT c.order_line_id AS cancel_order_line_id, m.sale_order_line_id,
       CAST(date_diff('day', CAST(m.si AS DATE), CAST(m.ci AS DATE)) AS BIGINT) AS days_between
FROM c LEFT JOIN m ON m.cancel_order_line_id = c.order_line_id AND m.rn = 1
"""

RETURNS_BY_CUSTOMER_SQL = f"""
WITH matches AS ({MATCH_CANCELLATIONS_SQL}),
     l AS (SELECT s.*, CAST(line_amount AS DECIMAL(18, 2)) AS amount, m.sale_order_line_id IS NOT NULL AS is_matched
           FROM ({STAGING_ROWS_SQL}) s LEFT JOIN matches m ON m.cancel_order_line_id = s.order_line_id
           WHERE customer_id IS NOT NULL)
SELECT customer_id,
       CAST(coalesce(sum(quantity) FILTER (WHERE NOT is_cancellation), 0) AS BIGINT) AS units_bought,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT is_cancellation), 0) AS DOUBLE) AS amount_bought,
       CAST(coalesce(-sum(quantity) FILTER (WHERE is_cancellation), 0) AS BIGINT) AS units_cancelled,
       CAST(coalesce(-sum(amount) FILTER (WHERE is_cancellation), 0) AS DOUBLE) AS amount_cancelled,
       coalesce(-sum(quantity) FILTER (WHERE is_matched), 0) / CAST(nullif(units_cancelled, 0) AS DOUBLE) AS matched_share
FROM l GROUP BY customer_id
"""

FREQUENT_PRODUCT_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT invoice_no, stock_code FROM retail_landing WHERE NOT is_cancellation),
     n AS (SELECT count(DISTINCT invoice_no) AS n FROM b),
     t AS (SELECT greatest(2, CAST(ceil(CAST(n AS DECIMAL(20, 0)) * 0.01) AS BIGINT)) AS s FROM n),
     i AS (SELECT stock_code, count(*) AS c FROM b GROUP BY stock_code),
     p AS (SELECT x.stock_code AS a, y.stock_code AS b, count(*) AS n_ab
           FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code < y.stock_code GROUP BY 1, 2)
SELECT p.a AS stock_code_a, p.b AS stock_code_b, CAST(p.n_ab AS BIGINT) AS n_invoices,
       p.n_ab / CAST((SELECT n FROM n) AS DOUBLE) AS support,
       p.n_ab / CAST(ia.c AS DOUBLE) AS confidence_ab,
       p.n_ab / CAST(ib.c AS DOUBLE) AS confidence_ba,
       p.n_ab * CAST((SELECT n FROM n) AS DOUBLE) / (CAST(ia.c AS DOUBLE) * ib.c) AS lift
FROM p JOIN i ia ON ia.stock_code = p.a JOIN i ib ON ib.stock_code = p.b
WHERE p.n_ab >= (SELECT s FROM t)
"""

CUSTOMER_COUNTRY_HISTORY_SQL = """
WITH t AS (
    SELECT customer_id, country, min(invoice_date) AS first_seen_at, max(invoice_date) AS last_seen_at,
           CAST(count(*) AS BIGINT) AS n_lines
    FROM retail_landing WHERE customer_id IS NOT NULL AND country IS NOT NULL GROUP BY ALL)
SELECT * FROM t WHERE customer_id IN (SELECT customer_id FROM t GROUP BY customer_id HAVING count(*) >= 2)
"""

BASKET_SIZE_BY_MONTH_SQL = """
WITH i AS (
    SELECT invoice_no, min(invoice_date) AS invoice_date, count(*) AS n_lines,
           count(DISTINCT stock_code) AS n_products, sum(quantity) AS units
    FROM retail_landing WHERE NOT is_cancellation GROUP BY invoice_no)
SELECT CAST(year(invoice_date) AS BIGINT) AS year, CAST(month(invoice_date) AS BIGINT) AS month,
       CAST(count(*) AS BIGINT) AS n_invoices, avg(n_lines) AS avg_lines, avg(n_products) AS avg_products,
       avg(CAST(units AS DOUBLE)) AS avg_units
FROM i GROUP BY 1, 2
"""

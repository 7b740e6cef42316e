"""Queries over the landing folder: its listing and the raw rows of its files.

Each function takes a session and a folder of input tables and returns a
DataFrame.  Beside each query whose result SQL can state exactly is a DuckDB
statement over the same tables (registered as views under their names) that
the tests compare it with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import columns as C
from tillroll.operators import cleaning, metrics, quality
from tillroll.operators.marts import dim_products
from tillroll.operators.staging import stg_lines
from tillroll.plans.tables import invoice_lines, landed_files, retail_landing
from tillroll.schema import LINEAGE, SOURCE_COLUMNS
from tillroll.sources import landing


def raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned data rows with lineage; fails when the folder lists no data file."""
    return landing.scan_rows(invoice_lines(spark, data_dir), landed_files(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows computed from the raw rows of the folder's data files."""
    return cleaning.clean_lines(raw_scan(spark, data_dir))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_csv(invoice_lines(spark, data_dir), landed_files(spark, data_dir))


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.file_lineage(invoice_lines(spark, data_dir), landed_files(spark, data_dir))


def list_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.list_raw_files(landed_files(spark, data_dir))


def validate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.validate_headers(landed_files(spark, data_dir))


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rows_per_file(landed_files(spark, data_dir), invoice_lines(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.late_rows_report(raw_scan(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How complete each day's revenue was the next day and a week later."""
    return metrics.revenue_restatements(raw_scan(spark, data_dir), landed_files(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rename_columns(invoice_lines(spark, data_dir))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row, renamed, with missing-value tokens nulled and the numeric columns typed."""
    raw = invoice_lines(spark, data_dir)
    tokens_nulled = raw.select(*[C.missing_to_null(c).alias(c) for c in SOURCE_COLUMNS], LINEAGE)
    return cleaning.cast_columns(cleaning.rename_columns(tokens_nulled))


def flag_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's invoice number with its cancellation flag."""
    renamed = cleaning.rename_columns(invoice_lines(spark, data_dir))
    return cleaning.flag_cancellations(renamed).select("invoice_no", "is_cancellation")


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's description without surrounding white space of any kind."""
    return invoice_lines(spark, data_dir).select(C.strip_whitespace("Description").alias("description"))


def trim_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's description without surrounding ordinary spaces."""
    return invoice_lines(spark, data_dir).select(C.trim_spaces("Description").alias("description"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's invoice time as a zone-less timestamp; malformed text fails."""
    return invoice_lines(spark, data_dir).select(C.parse_invoice_time("InvoiceDate").alias("invoice_date"))


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct raw line of the data files, with the smallest file path among its copies."""
    return cleaning.dedup_exact(raw_scan(spark, data_dir), SOURCE_COLUMNS)


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir)


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    scanned = raw_scan(spark, data_dir)
    return metrics.duplicate_report(scanned, cleaning.clean_lines(scanned))


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.load_stats(raw_scan(spark, data_dir))


def null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.null_rate(cleaned(spark, data_dir))


def pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store days from 2021-09-01 to 2022-02-28 with no day file in the landing folder yet."""
    return landing.pending_days(landed_files(spark, data_dir), "2021-09-01", "2022-02-28", overwrite=False)


def union_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing table's rows followed by the rows cleaned from the landed files, all kept."""
    return cleaning.union_files(retail_landing(spark, data_dir), cleaned(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of customers that are new since the landing table."""
    return quality.check_relationships(
        cleaned(spark, data_dir), "customer_id", retail_landing(spark, data_dir), "customer_id"
    )


def check_relationships_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines of new files whose product has no row in the landing table's product dimension."""
    products = dim_products(stg_lines(retail_landing(spark, data_dir)))
    return quality.check_relationships_where(
        cleaned(spark, data_dir), "stock_code", products, "stock_code", ~F.col("is_cancellation")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the views invoice_lines, landed_files, retail_landing
# ---------------------------------------------------------------------------

# Unicode white space as an RE2 class (tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

MISSING_LIST_SQL = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')"


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN {MISSING_LIST_SQL} THEN NULL ELSE {c} END AS {c}"


SCANNED_ROWS_SQL = (
    "SELECT "
    + ", ".join(_nulled(c) for c in SOURCE_COLUMNS)
    + ", source_file FROM invoice_lines WHERE ends_with(source_file, '.csv')"
)

SCAN_CSV_SQL = f"SELECT {', '.join(SOURCE_COLUMNS)} FROM ({SCANNED_ROWS_SQL})"

FILE_LINEAGE_SQL = SCANNED_ROWS_SQL

DEDUP_EXACT_SQL = f"""
SELECT {', '.join(SOURCE_COLUMNS)}, min(source_file) AS source_file
FROM ({SCANNED_ROWS_SQL}) GROUP BY ALL
"""

def _strip_sql(c: str) -> str:
    return "regexp_replace(" + c + ", '^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$', '', 'g')"

CLEAN_LINES_SQL = f"""
SELECT
    InvoiceNo AS invoice_no,
    StockCode AS stock_code,
    {_strip_sql("Description")} AS description,
    CAST(Quantity AS BIGINT) AS quantity,
    strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS invoice_date,
    CAST(UnitPrice AS DOUBLE) AS unit_price,
    CAST(CAST(CustomerID AS DECIMAL(38, 6)) AS BIGINT) AS customer_id,
    Country AS country,
    source_file,
    coalesce(starts_with(InvoiceNo, 'C'), false) AS is_cancellation
FROM ({DEDUP_EXACT_SQL})
"""

LIST_RAW_FILES_SQL = "SELECT file_path, n_bytes FROM landed_files WHERE ends_with(file_path, '.csv')"

VALIDATE_HEADERS_SQL = f"""
SELECT file_path,
       CAST(CASE WHEN header IS NULL THEN 0 ELSE len(string_split(header, ',')) END AS BIGINT) AS n_columns,
       coalesce(list_transform(string_split(header, ','),
                               lambda x: regexp_replace(x, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'))
                = ['InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice', 'CustomerID', 'Country'],
                false) AS is_valid
FROM landed_files WHERE ends_with(file_path, '.csv')
"""

ROWS_PER_FILE_SQL = """
SELECT f.file_path, CAST(count(l.source_file) AS BIGINT) AS n_rows
FROM landed_files f LEFT JOIN invoice_lines l ON l.source_file = f.file_path
WHERE ends_with(f.file_path, '.csv')
GROUP BY f.file_path
"""

LATE_ROWS_REPORT_SQL = f"""
WITH d AS (
    SELECT source_file,
           CAST(strptime(substr(split_part(source_file, '/', -1), 1, 10), '%Y-%m-%d') AS DATE) AS file_day,
           CAST(strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS DATE) AS invoice_day
    FROM ({SCANNED_ROWS_SQL})
)
SELECT source_file,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE invoice_day < file_day) AS BIGINT) AS n_late,
       CAST(coalesce(max(date_diff('day', invoice_day, file_day)) FILTER (WHERE invoice_day < file_day), 0) AS BIGINT)
           AS max_days_late
FROM d GROUP BY source_file
"""

REVENUE_RESTATEMENTS_SQL = f"""
WITH first_copies AS (
    SELECT {', '.join(SOURCE_COLUMNS)}, min(CAST(f.modified_at AT TIME ZONE 'UTC' AS DATE)) AS arrived
    FROM ({SCANNED_ROWS_SQL}) r JOIN landed_files f ON f.file_path = r.source_file GROUP BY ALL),
     l AS (
    SELECT CAST(strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS DATE) AS date_day, arrived,
           CAST(round(CAST(Quantity AS DOUBLE) * CAST(UnitPrice AS DOUBLE) * 100.0, 0) / 100.0 AS DECIMAL(18, 2)) AS amount
    FROM first_copies WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false))
SELECT date_day,
       CAST(coalesce(sum(amount) FILTER (WHERE arrived <= date_day + 1), 0) AS DOUBLE) AS revenue_next_day,
       CAST(coalesce(sum(amount) FILTER (WHERE arrived <= date_day + 7), 0) AS DOUBLE) AS revenue_week,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue_final,
       CAST(count(*) FILTER (WHERE arrived > date_day + 1) AS BIGINT) AS n_late_lines
FROM l GROUP BY date_day
"""

RENAME_COLUMNS_SQL = """
SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, Description AS description, Quantity AS quantity,
       InvoiceDate AS invoice_date, UnitPrice AS unit_price, CustomerID AS customer_id, Country AS country,
       source_file
FROM invoice_lines
"""

CAST_COLUMNS_SQL = f"""
WITH t AS (SELECT {', '.join(_nulled(c) for c in SOURCE_COLUMNS)}, source_file FROM invoice_lines)
SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, Description AS description,
       CAST(Quantity AS BIGINT) AS quantity, InvoiceDate AS invoice_date,
       CAST(UnitPrice AS DOUBLE) AS unit_price,
       CAST(CAST(CustomerID AS DECIMAL(38, 6)) AS BIGINT) AS customer_id,
       Country AS country, source_file
FROM t
"""

FLAG_CANCELLATIONS_SQL = """
SELECT InvoiceNo AS invoice_no, coalesce(starts_with(InvoiceNo, 'C'), false) AS is_cancellation FROM invoice_lines
"""

STRIP_WHITESPACE_SQL = f"SELECT {_strip_sql("Description")} AS description FROM invoice_lines"

TRIM_SPACES_SQL = "SELECT trim(Description, ' ') AS description FROM invoice_lines"

PARSE_TIMESTAMP_SQL = "SELECT strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS invoice_date FROM invoice_lines"

DUPLICATE_REPORT_SQL = f"""
WITH r AS (SELECT source_file, count(*) AS n_rows FROM ({SCANNED_ROWS_SQL}) GROUP BY source_file),
     k AS (SELECT source_file, count(*) AS n_kept FROM ({DEDUP_EXACT_SQL}) GROUP BY source_file)
SELECT r.source_file, CAST(r.n_rows AS BIGINT) AS n_rows, CAST(coalesce(k.n_kept, 0) AS BIGINT) AS n_kept,
       CAST(r.n_rows - coalesce(k.n_kept, 0) AS BIGINT) AS n_dropped
FROM r LEFT JOIN k USING (source_file)
"""

LOAD_STATS_SQL = f"""
SELECT CAST((SELECT count(*) FROM ({SCANNED_ROWS_SQL})) AS BIGINT) AS n_rows_raw,
       CAST((SELECT count(*) FROM ({DEDUP_EXACT_SQL})) AS BIGINT) AS n_rows_loaded,
       CAST((SELECT count(*) FROM ({SCANNED_ROWS_SQL})) - (SELECT count(*) FROM ({DEDUP_EXACT_SQL})) AS BIGINT)
           AS n_duplicates_removed,
       CAST((SELECT count(DISTINCT source_file) FROM ({SCANNED_ROWS_SQL})) AS BIGINT) AS n_source_files
"""

NULL_RATE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS n_null_customer,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE customer_id IS NULL) / CAST(count(*) AS DOUBLE) END AS pct_null
FROM ({CLEAN_LINES_SQL})
"""

PENDING_DAYS_SQL = """
WITH stores AS (SELECT DISTINCT split_part(file_path, '/', 1) AS store FROM landed_files),
     days AS (SELECT CAST(d AS DATE) AS day
              FROM generate_series(DATE '2021-09-01', DATE '2022-02-28', INTERVAL 1 DAY) t(d))
SELECT s.store, d.day FROM stores s, days d
WHERE NOT EXISTS (SELECT 1 FROM landed_files f
                  WHERE f.file_path = s.store || '/' || strftime(d.day, '%Y-%m-%d') || '.csv')
"""

UNION_FILES_SQL = f"SELECT * FROM retail_landing UNION ALL SELECT * FROM ({CLEAN_LINES_SQL})"

CHECK_RELATIONSHIPS_SQL = f"""
SELECT c.customer_id AS from_field FROM ({CLEAN_LINES_SQL}) c
WHERE c.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM retail_landing p WHERE p.customer_id = c.customer_id)
"""

CHECK_RELATIONSHIPS_WHERE_SQL = f"""
SELECT c.stock_code AS from_field FROM ({CLEAN_LINES_SQL}) c
WHERE NOT c.is_cancellation AND c.stock_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM retail_landing p WHERE NOT p.is_cancellation AND p.stock_code = c.stock_code)
"""

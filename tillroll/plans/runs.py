"""Jobs run against a folder of input tables, each writing into a fresh folder of the shared work area.

Input tables are never written: a job that needs the existing landing table
registers its Parquet files as a read-only table of a new warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import marts
from tillroll.operators.staging import stg_lines
from tillroll.plans import jobs
from tillroll.plans.incremental import GrowingLanding, changes_frame, update_marts
from tillroll.plans.landing import CLEAN_LINES_SQL, SCANNED_ROWS_SQL, VALIDATE_HEADERS_SQL
from tillroll.plans.tables import invoice_lines, landed_files, retail_landing
from tillroll.plans.warehouse import (
    DIM_CUSTOMERS_SQL,
    DIM_DATE_SQL,
    DIM_PRODUCTS_SQL,
    FACT_ORDER_LINES_SQL,
    QUALITY_REPORT_SQL,
    STG_LINES_SQL,
)
from tillroll.schema import FACT_COLUMNS
from tillroll.session import run_dir
from tillroll.sinks import warehouse as wh
from tillroll.sinks.warehouse import Warehouse


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, run_dir(spark, purpose))


def with_existing_landing(spark: SparkSession, data_dir: str, purpose: str) -> Warehouse:
    """A new warehouse whose ``landing`` table is the folder's ``retail_landing`` files (read-only)."""
    warehouse = new_warehouse(spark, purpose)
    warehouse.register("landing", f"{data_dir.rstrip('/')}/retail_landing.parquet")
    return warehouse


def load_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = new_warehouse(spark, "load")
    return jobs.load_raw_files(warehouse, invoice_lines(spark, data_dir), landed_files(spark, data_dir)).landing


def load_valid_files(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = new_warehouse(spark, "validated-load")
    return jobs.load_valid_files(warehouse, invoice_lines(spark, data_dir), landed_files(spark, data_dir)).landing


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = with_existing_landing(spark, data_dir, "build")
    return jobs.counts_frame(warehouse, jobs.build_warehouse(warehouse, "landing"))


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = with_existing_landing(spark, data_dir, "checks")
    jobs.build_warehouse(warehouse, "landing")
    return jobs.quality_suite(warehouse)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = new_warehouse(spark, "refresh")
    counts = jobs.full_refresh(warehouse, invoice_lines(spark, data_dir), landed_files(spark, data_dir))
    return jobs.counts_frame(warehouse, counts)


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace, replace again, append, then a refused fail-if-exists write; the table ends with two copies."""
    warehouse = new_warehouse(spark, "write")
    rows = retail_landing(spark, data_dir)
    written = [wh.write_table(warehouse, rows, "landing_copy", mode) for mode in ("replace", "replace", "append")]
    try:
        wh.write_table(warehouse, rows, "landing_copy", "fail")
    except AnalysisException:
        pass
    else:
        raise RuntimeError("a fail-if-exists write to an existing table was not refused")
    if len(set(written)) != 1:
        raise RuntimeError(f"writes of the same rows returned different counts: {written}")
    return warehouse.read("landing_copy")


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = new_warehouse(spark, "materialize")
    products = marts.dim_products(stg_lines(retail_landing(spark, data_dir)))
    wh.materialize_table(warehouse, products, "dim_products")
    return wh.materialize_table(warehouse, products, "dim_products")


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = with_existing_landing(spark, data_dir, "view")
    return warehouse.publish_staging_view("stg_lines", "landing")


# Monthly sales by country, as an analyst would ask it of the landing table.
READ_SQL_QUERY = """
SELECT country,
       CAST(year(invoice_date) AS BIGINT) AS year,
       CAST(month(invoice_date) AS BIGINT) AS month,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS n_invoices,
       CAST(sum(CASE WHEN NOT is_cancellation THEN quantity ELSE 0 END) AS BIGINT) AS units_sold
FROM retail_landing
GROUP BY 1, 2, 3
"""


def read_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = new_warehouse(spark, "sql")
    warehouse.register("retail_landing", f"{data_dir.rstrip('/')}/retail_landing.parquet")
    return warehouse.sql(READ_SQL_QUERY)


def jdbc_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the landing table through an embedded, in-process database (Derby in memory)."""
    url = f"jdbc:derby:memory:tillroll_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = retail_landing(spark, data_dir)
    wh.write_jdbc(rows, url, "landing", "replace", props)
    back = wh.read_jdbc(spark, url, "landing", props)
    return back.select(*[back[c].cast(rows.schema[c].dataType).alias(c) for c in rows.columns])


def _growing_landing(spark: SparkSession, data_dir: str, purpose: str) -> GrowingLanding:
    """A new warehouse whose landing table starts as the folder's ``retail_landing`` files (read-only)."""
    warehouse = new_warehouse(spark, purpose)
    warehouse.register("landing_base", f"{data_dir.rstrip('/')}/retail_landing.parquet")
    return GrowingLanding(warehouse)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing table after the files that it lacks were merged into it."""
    table = _growing_landing(spark, data_dir, "incremental")
    table.merge(invoice_lines(spark, data_dir), landed_files(spark, data_dir))
    return table.table()


def resume_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same, for a load that stopped after staging its lines and was started again."""
    raw, listing = invoice_lines(spark, data_dir), landed_files(spark, data_dir)
    stopped = _growing_landing(spark, data_dir, "resumed")
    stopped.stage(raw, listing)
    restarted = GrowingLanding(stopped.warehouse)
    restarted.merge(raw, listing)
    return restarted.table()


def incremental_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a daily update changed in each mart, after new files were merged into the landing table."""
    table = _growing_landing(spark, data_dir, "marts")
    jobs.build_warehouse(table.warehouse, "landing", partition_by={"fact_order_lines": ["date_day"]})
    table.merge(invoice_lines(spark, data_dir), landed_files(spark, data_dir))
    return changes_frame(table.warehouse, update_marts(table))


def erase_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing table after customers not seen for 90 days were made guests in it and in the marts."""
    warehouse = with_existing_landing(spark, data_dir, "erase")
    jobs.erase_inactive_customers(warehouse, keep_days=90)
    return warehouse.read("landing")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

READ_SQL_SQL = READ_SQL_QUERY

WRITE_TABLE_SQL = "SELECT * FROM retail_landing UNION ALL SELECT * FROM retail_landing"

JDBC_TABLE_SQL = "SELECT * FROM retail_landing"

LOAD_RAW_FILES_SQL = CLEAN_LINES_SQL

_NEW_FILE_ROWS_SQL = f"""
SELECT * FROM ({SCANNED_ROWS_SQL}) s
WHERE s.source_file NOT IN (SELECT DISTINCT source_file FROM retail_landing WHERE source_file IS NOT NULL)
"""

INCREMENTAL_LOAD_SQL = (
    "WITH cleaned AS ("
    + CLEAN_LINES_SQL.replace(f"FROM ({SCANNED_ROWS_SQL})", f"FROM ({_NEW_FILE_ROWS_SQL})")
    + """)
SELECT * FROM retail_landing
UNION ALL
SELECT * FROM cleaned c
WHERE NOT EXISTS (
    SELECT 1 FROM retail_landing r
    WHERE r.invoice_no IS NOT DISTINCT FROM c.invoice_no AND r.stock_code IS NOT DISTINCT FROM c.stock_code
      AND r.description IS NOT DISTINCT FROM c.description AND r.quantity IS NOT DISTINCT FROM c.quantity
      AND r.invoice_date IS NOT DISTINCT FROM c.invoice_date AND r.unit_price IS NOT DISTINCT FROM c.unit_price
      AND r.customer_id IS NOT DISTINCT FROM c.customer_id AND r.country IS NOT DISTINCT FROM c.country)
"""
)

RESUME_INCREMENTAL_LOAD_SQL = INCREMENTAL_LOAD_SQL

MATERIALIZE_TABLE_SQL = DIM_PRODUCTS_SQL

MATERIALIZE_VIEW_SQL = STG_LINES_SQL

_VALID_ROWS_SQL = f"""
SELECT * FROM ({SCANNED_ROWS_SQL}) s
WHERE s.source_file IN (SELECT file_path FROM ({VALIDATE_HEADERS_SQL}) WHERE is_valid)
"""

LOAD_VALID_FILES_SQL = CLEAN_LINES_SQL.replace(f"FROM ({SCANNED_ROWS_SQL})", f"FROM ({_VALID_ROWS_SQL})")


def _over(sql: str, landing_sql: str) -> str:
    """A warehouse statement over another landing relation than ``retail_landing``."""
    return sql.replace("FROM retail_landing", f"FROM ({landing_sql})")


def _mart_counts_sql(landing_sql: str) -> str:
    parts = [
        ("stg_lines", f"SELECT count(*) FROM ({landing_sql})"),
        ("dim_customers", f"SELECT count(*) FROM ({_over(DIM_CUSTOMERS_SQL, landing_sql)})"),
        ("dim_products", f"SELECT count(*) FROM ({_over(DIM_PRODUCTS_SQL, landing_sql)})"),
        ("dim_date", f"SELECT count(*) FROM ({_over(DIM_DATE_SQL, landing_sql)})"),
        ("fact_order_lines", f"SELECT count(*) FROM ({landing_sql})"),
    ]
    return "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, CAST(({q}) AS BIGINT) AS n_rows" for n, q in parts)


BUILD_WAREHOUSE_SQL = _mart_counts_sql("SELECT * FROM retail_landing")

FULL_REFRESH_SQL = (
    f"SELECT 'landing' AS table_name, CAST((SELECT count(*) FROM ({CLEAN_LINES_SQL})) AS BIGINT) AS n_rows\n"
    "UNION ALL\n" + _mart_counts_sql(CLEAN_LINES_SQL)
)


QUALITY_SUITE_SQL = QUALITY_REPORT_SQL


def _changes_sql(table: str, key: str, mart_sql: str, columns: list[str]) -> str:
    """Rows of a mart after the incremental load, by what became of the row with the same key before it."""
    differs = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in columns if c != key)
    return f"""
SELECT '{table}' AS table_name, count(*) AS n_rows,
       count(*) FILTER (b.{key} IS NULL) AS n_inserted,
       count(*) FILTER (b.{key} IS NOT NULL AND ({differs})) AS n_updated,
       count(*) FILTER (b.{key} IS NOT NULL AND NOT ({differs})) AS n_unchanged
FROM ({_over(mart_sql, "SELECT * FROM merged_landing")}) a LEFT JOIN ({mart_sql}) b ON a.{key} = b.{key}"""


INCREMENTAL_MARTS_SQL = f"WITH merged_landing AS MATERIALIZED ({INCREMENTAL_LOAD_SQL})" + "\nUNION ALL".join(
    [
        _changes_sql(
            "dim_customers",
            "customer_id",
            DIM_CUSTOMERS_SQL,
            ["country", "first_seen_at", "last_seen_at", "n_orders"],
        ),
        _changes_sql(
            "dim_products",
            "stock_code",
            DIM_PRODUCTS_SQL,
            ["description", "min_unit_price", "max_unit_price", "n_times_sold"],
        ),
        _changes_sql("dim_date", "date_day", DIM_DATE_SQL, ["year", "month", "day", "is_weekend"]),
        _changes_sql("fact_order_lines", "order_line_id", FACT_ORDER_LINES_SQL, FACT_COLUMNS),
    ]
)

ERASE_INACTIVE_CUSTOMERS_SQL = """
WITH seen AS (SELECT customer_id AS gone, CAST(max(invoice_date) AS DATE) AS day FROM retail_landing GROUP BY 1)
SELECT * EXCLUDE (gone) REPLACE (CASE WHEN gone IS NULL THEN customer_id END AS customer_id)
FROM retail_landing LEFT JOIN (
    SELECT gone FROM seen WHERE date_diff('day', day, (SELECT CAST(max(invoice_date) AS DATE) FROM retail_landing)) > 90
) ON gone = customer_id
"""

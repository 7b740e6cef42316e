"""Reading the warehouse's input tables from a folder of Parquet files.

A folder holds ``invoice_lines`` (raw rows of every landed file),
``landed_files`` (the listing of the landing folder) and ``retail_landing``
(the landing table of an earlier load), one ``<name>.parquet`` each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import LANDING_COLUMNS, LINEAGE, SOURCE_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of every landed file: the eight source columns as text plus ``source_file``."""
    return read_table(spark, data_dir, "invoice_lines").select(*SOURCE_COLUMNS, LINEAGE)


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of the landing folder: ``file_path, header, n_bytes, modified_at``."""
    return read_table(spark, data_dir, "landed_files").select("file_path", "header", "n_bytes", "modified_at")


def retail_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing table written by an earlier load."""
    return read_table(spark, data_dir, "retail_landing").select(*LANDING_COLUMNS)

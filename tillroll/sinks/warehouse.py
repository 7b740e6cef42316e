"""The warehouse: a catalog database whose tables are Parquet folders under one root.

Writes return the number of rows written, counted by an ``observe`` on the
written plan itself, so counting costs no second pass over the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.staging import staging_view_sql
from tillroll.sources import fs

# Write modes by the names the load jobs use.
MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


class Warehouse:
    """Named tables and views in one catalog database, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"tillroll_{uuid.uuid4().hex[:10]}"
        self._written: dict[str, str] = {}  # folder of each table that this object wrote
        self._outdated: list[str] = []  # folders of tables that were replaced since
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'")

    def name(self, table: str) -> str:
        """Qualified catalog name of a table or view."""
        return f"`{self.database}`.`{table}`"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(table, self.database)

    def write(
        self,
        df: DataFrame,
        table: str,
        mode: str = "replace",
        partition_by: list[str] | None = None,
        bucket_by: tuple[int, list[str]] | None = None,
    ) -> int:
        """Write ``df`` as a table (``replace``, ``append`` or ``fail`` if it exists); return rows written.

        A replaced table keeps its rows until the new ones are written in full
        to a folder of their own; if writing fails, the old table stands.  The
        old folder stays until ``remove_outdated``, or is left to the storage's
        own clean-up if another process wrote it.

        ``bucket_by`` = (n, columns) stores the table in n hash buckets of the
        columns, so that joins, aggregates and windows on exactly those
        columns read it without a shuffle.
        """
        if mode not in MODES:
            raise ValueError(f"mode must be one of {sorted(MODES)}, not {mode!r}")
        observation = Observation(f"rows_{table}_{uuid.uuid4().hex[:6]}")
        counted = df.observe(observation, F.count(F.lit(1)).alias("n"))
        target = f"{table}_{uuid.uuid4().hex[:8]}" if mode == "replace" else table
        path = self.location(target)
        if mode == "append" and self.exists(table):
            path = self.folder_of(table)
        writer = counted.write.format("parquet").mode(MODES[mode]).option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            n, columns = bucket_by
            writer = writer.bucketBy(n, *columns).sortBy(*columns)
        writer.saveAsTable(self.name(target))
        if target != table:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
            self.spark.sql(f"ALTER TABLE {self.name(target)} RENAME TO {self.name(table)}")
            if table in self._written:
                self._outdated.append(self._written[table])
            self._written[table] = path
        return int(observation.get["n"])

    def folder_of(self, table: str) -> str:
        """Where the table's files lie."""
        return self.spark.sql(f"DESCRIBE FORMATTED {self.name(table)}").where("col_name = 'Location'").first()[1]

    def remove_outdated(self) -> None:
        """Delete the folders of replaced tables that this object wrote itself."""
        while self._outdated:
            fs.delete_tree(self.spark, self._outdated.pop())

    def overwrite_partitions(self, df: DataFrame, table: str) -> None:
        """Replace the partitions that ``df`` has rows for; the table's other partitions stay."""
        setting = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(setting)
        self.spark.conf.set(setting, "dynamic")
        try:
            df.select(*self.read(table).columns).write.insertInto(self.name(table), overwrite=True)
        finally:
            self.spark.conf.set(setting, before)
        self.refresh(table)

    def register(self, table: str, path: str, fmt: str = "parquet") -> None:
        """Register existing files as a table of the warehouse, without copying them."""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} USING {fmt} LOCATION '{path}'")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def refresh(self, table: str) -> None:
        self.spark.catalog.refreshTable(self.name(table))

    def publish_staging_view(self, view: str = "stg_lines", landing: str = "landing") -> DataFrame:
        """Publish the staging model as a view over the landing table; it stores nothing."""
        self.spark.sql(staging_view_sql(self.name(view), self.name(landing)))
        return self.read(view)

    def sql(self, query: str) -> DataFrame:
        """Run SQL with this warehouse as the current database; the session's own current database is kept.

        ``spark.sql`` resolves table names when it is called, so switching back
        right after does not change what the returned DataFrame reads.
        """
        previous = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query)
        finally:
            self.spark.catalog.setCurrentDatabase(previous)


def write_table(warehouse: Warehouse, df: DataFrame, table: str, mode: str = "replace") -> int:
    """Write a DataFrame as a named table and return the number of rows written."""
    return warehouse.write(df, table, mode)


def materialize_table(warehouse: Warehouse, df: DataFrame, table: str) -> DataFrame:
    """Rebuild a model as a stored table, replacing its earlier contents; return the stored rows."""
    warehouse.write(df, table, "replace")
    return warehouse.read(table)


def read_sql(spark: SparkSession, query: str) -> DataFrame:
    """Any SQL statement over the registered tables and views, in Spark's dialect."""
    return spark.sql(query)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "replace", properties: dict | None = None) -> None:
    """Write a DataFrame to a database table through a JDBC connection."""
    df.write.jdbc(url, table, mode=MODES[mode], properties=properties or {})


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a database table through JDBC; zone-less timestamps come back as ``timestamp_ntz``.

    With a numeric ``partition_column`` and bounds, the read is split into
    ``num_partitions`` range queries that run in parallel.
    """
    reader = spark.read.option("preferTimestampNTZ", "true")
    props = properties or {}
    if partition_column:
        return reader.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return reader.jdbc(url, table, properties=props)

"""Incremental loads: merge newly landed files into the landing table, then bring the marts up to date.

The landing table is a view over its *base*, the table as a full load left it,
and the lines *added* since, one folder per run.  Whatever reads the landing
table by name, such as the staging view, sees both.  A run

1. finds the new files: data files that no line of the table and no earlier run names;
2. cleans their rows together, exactly as a full load would, so that copies
   shared by two new files keep the smaller path;
3. drops every cleaned row equal to a row already in the table, comparing only
   rows of the invoice days that the new rows touch, where cleaning left them;
4. stages the rest and the list of merged files, each in one Spark job;
5. commits the whole run by renaming its one folder.

A run stopped before the last step has changed nothing; the next run commits
what was staged, then looks for newer files.  The marts keep a list of the runs
that they include, so a stop between load and marts loses nothing either.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import parse_invoice_time, unknown_member
from tillroll.operators import marts
from tillroll.operators.cleaning import LINE_HASH, hashed_clean_lines, partitions_for
from tillroll.operators.staging import by_day_part, files_per_day, stg_lines
from tillroll.schema import FACT_COLUMNS, LANDING_COLUMNS, LANDING_SCHEMA, LINE_FIELDS, LINEAGE
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources import fs, landing

MERGED_FILES = "file_path string, modified_at timestamp, n_rows long"


def same_line(left: DataFrame, right: DataFrame):
    """Equal in all eight line fields, nulls equal.

    Lines are looked up by ``LINE_HASH`` alone, so both sides may stay in its
    partitions; the fields are then compared one by one.  They are not compared
    with ``eqNullSafe``, which would make them keys of the join as well.
    """
    condition = left[LINE_HASH] == right[LINE_HASH]
    for c in LINE_FIELDS:
        condition = condition & F.coalesce(left[c] == right[c], left[c].isNull() & right[c].isNull())
    return condition


class GrowingLanding:
    """The landing table ``name`` of a warehouse: the table ``base``, which is only read, plus added lines."""

    def __init__(self, warehouse: Warehouse, base: str = "landing_base", name: str = "landing"):
        self.warehouse, self.spark, self.base, self.name = warehouse, warehouse.spark, base, name
        root = warehouse.location(f"{name}_merges")
        self.lines, self.files, self.staging = f"{root}/lines", f"{root}/files", f"{root}/staging"
        self.in_marts = f"{root}/in_marts"
        self.added = f"{name}_added"
        for folder in (self.lines, self.files, self.in_marts):
            fs.mkdirs(self.spark, folder)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANDING_SCHEMA.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {warehouse.name(self.added)} ({columns}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION '{self.lines}'"
        )
        names = ", ".join(LANDING_COLUMNS)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.name(name)} AS SELECT {names} FROM {warehouse.name(base)} "
            f"UNION ALL SELECT {names} FROM {warehouse.name(self.added)}"
        )

    def table(self) -> DataFrame:
        """The landing table's current rows."""
        self.warehouse.refresh(self.added)
        return self.warehouse.read(self.name)

    def runs(self) -> list[str]:
        """Names of the committed runs."""
        return sorted(fs.list_names(self.spark, self.lines))

    def lines_of(self, runs: list[str]) -> DataFrame:
        """The lines that these runs added."""
        return self.spark.read.schema(LANDING_SCHEMA).parquet(*(f"{self.lines}/{run}" for run in runs))

    def merged_files(self) -> DataFrame:
        """Files merged so far and the number of lines each added: ``file_path, modified_at, n_rows``."""
        paths = [f"{self.files}/{run}" for run in self.runs()]
        return self.spark.read.schema(MERGED_FILES).parquet(*paths) if paths else self.spark.createDataFrame([], MERGED_FILES)

    def _new_files(self, raw_lines: DataFrame, listing: DataFrame) -> DataFrame:
        loaded = self.table().select(F.col(LINEAGE).alias("file_path"))
        loaded = loaded.unionByName(self.merged_files().select("file_path")).distinct()
        files = raw_lines.where(landing.is_data_file(LINEAGE)).select(F.col(LINEAGE).alias("file_path")).distinct()
        arrived = listing.select("file_path", F.col("modified_at").cast("timestamp").alias("modified_at"))
        return files.join(loaded, "file_path", "left_anti").join(arrived, "file_path", "left")

    def _new_lines(self, fresh: DataFrame) -> DataFrame:
        """The cleaned rows that the table does not hold yet."""
        cleaned = hashed_clean_lines(landing.scan_rows(fresh))
        current = self.table().withColumn("day", F.col("invoice_date").cast("date"))
        # One row per day of the calendar: small whatever the number of lines.  Taken from the rows
        # as they were read, so that they are not cleaned twice.
        days = landing.scan_rows(fresh).select(parse_invoice_time("InvoiceDate").cast("date").alias("day")).distinct()
        near = current.join(F.broadcast(days), "day", "left_semi").withColumn(LINE_HASH, F.xxhash64("invoice_no", "invoice_date"))
        return cleaned.join(near, same_line(cleaned, near), "left_anti")

    def lines_in(self, raw_lines: DataFrame, files: DataFrame) -> DataFrame:
        """The raw lines of the given files.  Files are few beside their lines: only their names are sent around."""
        return raw_lines.join(F.broadcast(files.select(F.col("file_path").alias(LINEAGE))), LINEAGE, "left_semi")

    def stage(self, raw_lines: DataFrame, listing: DataFrame) -> str | None:
        """Write what a run adds where no reader sees it; the run's name, or None without new files."""
        files = self._new_files(raw_lines, listing).checkpoint()
        if files.isEmpty():
            return None
        run = uuid.uuid4().hex[:12]
        fresh = self.lines_in(raw_lines, files)
        self._new_lines(fresh).select(*LANDING_COLUMNS).write.parquet(f"{self.staging}/{run}")
        added = self.spark.read.schema(LANDING_SCHEMA).parquet(f"{self.staging}/{run}").groupBy(F.col(LINEAGE).alias("file_path"))
        counted = files.join(added.agg(F.count(F.lit(1)).alias("n_rows")), "file_path", "left").fillna(0, "n_rows")
        # Spark writes the success marker last: a list with one stands for lines that are staged in full.
        counted.write.parquet(f"{self.files}/{run}")
        return run

    def commit(self, run: str) -> None:
        """Add all lines of a staged run to the table at once."""
        if not fs.rename(self.spark, f"{self.staging}/{run}", f"{self.lines}/{run}"):
            raise OSError(f"could not commit run {run}: renaming its folder was refused")
        self.warehouse.refresh(self.added)

    def merge(self, raw_lines: DataFrame, listing: DataFrame) -> list[str]:
        """Commit what a stopped run left staged, then merge all newer files; the runs committed."""
        staged = set(fs.list_names(self.spark, self.staging)).intersection(fs.list_names(self.spark, self.files))
        committed = sorted(run for run in staged if fs.exists(self.spark, f"{self.files}/{run}/_SUCCESS"))
        for run in committed:
            self.commit(run)
        run = self.stage(raw_lines, listing)
        if run:
            self.commit(run)
            committed.append(run)
        return committed


@dataclass
class MartChange:
    """What an update did to one mart."""

    table_name: str
    n_rows: int
    n_inserted: int
    n_updated: int

    @property
    def n_unchanged(self) -> int:
        return self.n_rows - self.n_inserted - self.n_updated


def _compare(new: DataFrame, old: DataFrame, key: str) -> tuple[int, int]:
    """How many rows of ``new`` have a key that ``old`` lacks, and how many differ from the old row with their key."""
    others = [c for c in new.columns if c != key]
    before = old.select(F.col(key).alias("old_key"), F.struct(*others).alias("old_row"))
    both = new.select(key, F.struct(*others).alias("new_row")).join(before, F.col(key) == F.col("old_key"), "left")
    inserted = F.col("old_key").isNull()
    changed = ~inserted & ~F.col("new_row").eqNullSafe(F.col("old_row"))
    counts = both.agg(F.count_if(inserted), F.count_if(changed)).first()
    return int(counts[0]), int(counts[1])


def _merge_rows(warehouse: Warehouse, table: str, key: str, rows: DataFrame) -> MartChange:
    """Put ``rows`` into a stored table in place of those with the same keys."""
    rows, old = rows.checkpoint(), warehouse.read(table)
    inserted, updated = _compare(rows, old, key)
    if inserted or updated:
        kept = old.join(rows.select(key), key, "left_anti").select(*old.columns)
        warehouse.write(kept.unionByName(rows), table, "replace")
    return MartChange(table, warehouse.read(table).count(), inserted, updated)


def _replace_days(warehouse: Warehouse, table: str, rows: DataFrame, days: DataFrame) -> MartChange:
    """Make the facts of the given days again from their landing rows; other days' partitions are not touched.

    The stored facts are dealt out together with the landing rows, so one
    shuffle serves to number the lines, to compare them with what was stored
    and to write them by day.
    """
    stored = warehouse.read(table)
    before = stored.join(F.broadcast(days.select("date_day")), "date_day", "left_semi")
    before = before.select("date_day", "invoice_no", "stock_code", F.struct(*FACT_COLUMNS).alias("stored"))
    both = rows.withColumn("date_day", F.col("invoice_date").cast("date")).unionByName(before, allowMissingColumns=True)
    tasks = partitions_for(warehouse.spark, days.agg(F.sum("n_lines")).first()[0] or 0)
    dealt = by_day_part(both.withColumn("is_stored", F.col("stored").isNotNull()), days, tasks)
    within = ["part", "is_stored"]
    facts = marts.fact_order_lines(stg_lines(dealt, within, ["stored"]), [*within, "stored"])

    key = F.coalesce("stored.order_line_id", "order_line_id")
    same_key = F.max("stored").over(Window.partitionBy("part", key))
    old = F.when(F.col("order_line_id").isNotNull(), same_key)
    compared = facts.withColumn("old", old).where("not is_stored")
    inserted = F.col("old").isNull()
    changed = ~inserted & ~F.struct(*FACT_COLUMNS).eqNullSafe(F.col("old"))
    observation = Observation(f"changes_{uuid.uuid4().hex[:6]}")
    counts = [F.count_if(inserted).alias("inserted"), F.count_if(changed).alias("updated")]
    warehouse.overwrite_partitions(compared.observe(observation, *counts), table)
    found = observation.get
    return MartChange(table, warehouse.read(table).count(), int(found["inserted"]), int(found["updated"]))


def update_marts(landing_table: GrowingLanding) -> list[MartChange]:
    """Bring the stored marts up to date with the lines merged since they were last built or updated.

    Only what the new lines can change is computed again: customers and
    products that they name, days added to the calendar, and the facts of
    their invoice days, since a new line can renumber others of its invoice.
    ``fact_order_lines`` must be stored by ``date_day``.  The result equals a
    full rebuild.  An update that was stopped is simply repeated.
    """
    warehouse, spark = landing_table.warehouse, landing_table.spark
    known = set(fs.list_names(spark, landing_table.in_marts))
    runs = [run for run in landing_table.runs() if run not in known]
    keys = {"dim_customers": "customer_id", "dim_products": "stock_code", "dim_date": "date_day", "fact_order_lines": "order_line_id"}
    if not runs:
        return [MartChange(table, warehouse.read(table).count(), 0, 0) for table in keys]

    new, rows = landing_table.lines_of(runs), landing_table.table()
    # Lines are summed up before the customers and products in question are picked: only sums are moved.
    named = new.select(unknown_member("customer_id").alias("customer_id")).distinct()
    customers = marts.dim_customers(stg_lines(rows)).join(named, "customer_id", "left_semi")
    products = marts.dim_products(stg_lines(rows)).join(new.select("stock_code").distinct(), "stock_code", "left_semi")
    touched = new.select(F.col("invoice_date").cast("date").alias("date_day")).distinct()
    days = files_per_day(rows).join(F.broadcast(touched), "date_day", "left_semi").checkpoint()
    calendar = warehouse.read("dim_date").select("date_day").unionByName(days.select("date_day"))

    changes = [
        _merge_rows(warehouse, "dim_customers", keys["dim_customers"], customers),
        _merge_rows(warehouse, "dim_products", keys["dim_products"], products),
        _merge_rows(warehouse, "dim_date", keys["dim_date"], marts.dim_date(calendar.withColumnRenamed("date_day", "invoice_date_day"))),
        _replace_days(warehouse, "fact_order_lines", rows, days),
    ]
    for run in runs:
        fs.mkdirs(spark, f"{landing_table.in_marts}/{run}")
    return changes


def changes_frame(warehouse: Warehouse, changes: list[MartChange]) -> DataFrame:
    """One row per mart: its rows after the update, and how many were inserted, updated and left as they were."""
    return warehouse.spark.createDataFrame(
        [(c.table_name, c.n_rows, c.n_inserted, c.n_updated, c.n_unchanged) for c in changes],
        "table_name string, n_rows long, n_inserted long, n_updated long, n_unchanged long",
    )

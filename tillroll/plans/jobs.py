"""Jobs that write the warehouse: load, build, check, and the end-to-end refresh.

* ``load_raw_files``  raw rows of the landing folder -> cleaned landing table
* ``build_warehouse`` landing table -> staging view and the four marts
* ``quality_suite``   the 19 data checks, stored as a report; raises on failure
* ``full_refresh``    the three in sequence, rereading the whole folder
* ``load_valid_files`` a load that quarantines files whose header is not the expected one
* ``load_good_lines``  a load that quarantines single lines that cannot be typed

Marts are written concurrently from a small thread pool: Spark runs jobs from
several threads side by side, so short mart builds overlap instead of queueing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import cleaning, marts, quality
from tillroll.operators.quality import QualityCheckFailed
from tillroll.operators.staging import by_day_part, files_per_day, stg_lines
from tillroll.schema import LINEAGE
from tillroll.session import run_dir, shared_dir
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources import fetch, fs, landing

MART_TABLES = ["dim_customers", "dim_products", "dim_date", "fact_order_lines"]
MART_BUILDERS = {
    "dim_customers": marts.dim_customers,
    "dim_products": marts.dim_products,
    "dim_date": marts.dim_date,
    "fact_order_lines": marts.fact_order_lines,
}


@dataclass
class LoadResult:
    landing: DataFrame
    n_rows_raw: int
    n_rows_loaded: int
    n_duplicates_removed: int
    n_source_files: int
    n_written: int

    def stats(self) -> dict:
        return {
            "n_rows_raw": self.n_rows_raw,
            "n_rows_loaded": self.n_rows_loaded,
            "n_duplicates_removed": self.n_duplicates_removed,
            "n_source_files": self.n_source_files,
        }


def load_rows(warehouse: Warehouse, scanned: DataFrame, table: str = "landing", buckets: int | None = None) -> LoadResult:
    """Clean and de-duplicate scanned rows and replace the landing table with them.

    The table is stored bucketed on invoice, product and time (see
    ``cleaning.clustered_clean_lines``): the load shuffles once and every later
    staging window reads the table without a shuffle.  Without ``buckets``,
    their number follows from the number of rows, so that a bucket's rows
    fit in a task's memory however large the load is.  Rows read and rows
    kept are counted by an observation on the write itself.
    """
    n_files, n_scanned = scanned.agg(F.count_distinct(LINEAGE), F.count(F.lit(1))).first()
    buckets = buckets or cleaning.partitions_for(warehouse.spark, n_scanned)
    observation = Observation(f"load_{warehouse.database}_{table}")
    metrics_of = [F.sum("n_copies").alias("n_raw"), F.count(F.lit(1)).alias("n_groups")]
    rows = cleaning.clustered_clean_lines(scanned, buckets).observe(observation, *metrics_of).drop("n_copies")
    n_written = warehouse.write(rows, table, "replace", bucket_by=(buckets, cleaning.LINE_GROUP))
    metrics = observation.get
    n_raw = int(metrics["n_raw"] or 0)
    return LoadResult(
        landing=warehouse.read(table),
        n_rows_raw=n_raw,
        n_rows_loaded=int(metrics["n_groups"]),
        n_duplicates_removed=n_raw - int(metrics["n_groups"]),
        n_source_files=int(n_files),
        n_written=n_written,
    )


def load_raw_files(
    warehouse: Warehouse,
    raw_lines: DataFrame,
    listing: DataFrame,
    table: str = "landing",
    buckets: int | None = None,
) -> LoadResult:
    """Load job: every data file's rows, cleaned and de-duplicated, replace the landing table.

    Fails, writing nothing, when the listing holds no ``.csv`` file.  Files are
    not rejected for their header here; their rows were aligned by name when
    scanned.  The table is bucketed for the staging window (see ``load_rows``).
    """
    scanned = landing.scan_rows(raw_lines, listing)
    result = load_rows(warehouse, scanned, table, buckets)
    stats = warehouse.spark.createDataFrame([result.stats()]).select(
        *[F.col(c).cast("long") for c in ["n_rows_raw", "n_rows_loaded", "n_duplicates_removed", "n_source_files"]]
    )
    warehouse.write(stats, "load_stats", "replace")
    return result


def load_valid_files(warehouse: Warehouse, raw_lines: DataFrame, listing: DataFrame, table: str = "landing") -> LoadResult:
    """Load only files whose header is exactly the expected one; list the others in ``quarantine``."""
    landing.require_data_files(listing)
    verdicts = landing.validate_headers(listing)
    quarantine = verdicts.where(~F.col("is_valid")).join(listing.select("file_path", "header"), "file_path").select(
        "file_path", "header"
    )
    warehouse.write(quarantine, "quarantine", "replace")
    # Rejected files are few: remove their rows with an anti-join (AQE broadcasts it when small).
    rejected = verdicts.where(~F.col("is_valid")).select(F.col("file_path").alias(LINEAGE))
    scanned = landing.scan_rows(raw_lines).join(rejected, LINEAGE, "left_anti")
    return load_rows(warehouse, scanned, table)


def load_good_lines(warehouse: Warehouse, raw_lines: DataFrame, listing: DataFrame, table: str = "landing") -> LoadResult:
    """Load every line that can be typed; keep the others, as text, in ``quarantined_lines`` with their bad columns.

    The raw rows are checked once and stored with the outcome, unsorted; the
    landing table and the quarantine are then written from them.  ``load_report``
    says what became of the rows: loaded, quarantined or dropped as copies.
    """
    checked = cleaning.with_bad_columns(landing.scan_rows(raw_lines, listing))
    path = run_dir(warehouse.spark, "checked-lines")
    checked.withColumn("is_good", F.size("bad_columns") == 0).write.parquet(path)
    schema = T.StructType([*checked.schema.fields, T.StructField("is_good", T.BooleanType())])
    stored = warehouse.spark.read.schema(schema).parquet(path)
    n_quarantined = warehouse.write(stored.where("not is_good").drop("is_good"), "quarantined_lines", "replace")
    good = stored.where("is_good").drop("is_good", "bad_columns")
    loaded = load_rows(warehouse, good, table)
    report = {
        "n_rows_raw": loaded.n_rows_raw + n_quarantined,
        "n_rows_loaded": loaded.n_written,
        "n_rows_quarantined": n_quarantined,
        "n_duplicates_removed": loaded.n_duplicates_removed,
    }
    fields = ", ".join(f"{name} long" for name in report)
    warehouse.write(warehouse.spark.createDataFrame([tuple(report.values())], fields), "load_report", "replace")
    return loaded


def staged_by_day(lines: DataFrame) -> DataFrame:
    """Staging rows of landing rows, each day's in the few tasks that write them to its partition."""
    tasks = cleaning.partitions_for(lines.sparkSession, lines.count())
    dated = lines.withColumn("date_day", F.col("invoice_date").cast("date"))
    return stg_lines(by_day_part(dated, files_per_day(lines), tasks, "left"), ["part"])


def build_warehouse(
    warehouse: Warehouse,
    landing_table: str = "landing",
    threads: int = 4,
    partition_by: dict[str, list[str]] | None = None,
) -> dict[str, int]:
    """Publish the staging view over the landing table and rebuild the four marts (replacing them).

    ``partition_by`` names partition columns per mart, for example
    ``{"fact_order_lines": ["date_day"]}`` on a large warehouse, so that day
    filters prune files; small warehouses are better unpartitioned (no tiny
    files).  Returns the row count of every published object.
    """
    stg = warehouse.publish_staging_view("stg_lines", landing_table)
    layout = partition_by or {}

    def build(name: str) -> tuple[str, int]:
        by_day = name == "fact_order_lines" and layout.get(name) == ["date_day"]
        rows = staged_by_day(warehouse.read(landing_table)) if by_day else stg
        return name, warehouse.write(MART_BUILDERS[name](rows), name, "replace", layout.get(name))

    with ThreadPoolExecutor(max_workers=threads) as pool:
        counts = dict(pool.map(build, MART_TABLES))
    # The view adds no filter to the landing table, so counting it reads only row counts.
    counts = {"stg_lines": warehouse.read("stg_lines").count(), **counts}
    return counts


def erase_inactive_customers(warehouse: Warehouse, keep_days: int = 90, table: str = "landing") -> list[str]:
    """Remove inactive customers' numbers from the landing table, and rebuild all that is made from it.

    Folders that held the replaced tables are deleted if this warehouse object
    wrote them.  Those of earlier runs are returned, for whoever runs the job to delete: they
    still hold the erased numbers.
    """
    tables = [table, *(name for name in MART_TABLES if warehouse.exists(name))]
    before = [warehouse.folder_of(name) for name in tables]
    lines = warehouse.read(table)
    buckets = cleaning.partitions_for(warehouse.spark, lines.count())
    rows = cleaning.erase_inactive_customers(lines, keep_days).repartition(buckets, *cleaning.LINE_GROUP)
    warehouse.write(rows, table, "replace", bucket_by=(buckets, cleaning.LINE_GROUP))
    build_warehouse(warehouse, table)
    warehouse.remove_outdated()
    return [folder for folder in before if fs.exists(warehouse.spark, folder)]


def warehouse_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: warehouse.read(name) for name in ["stg_lines", *MART_TABLES]}


def quality_suite(warehouse: Warehouse, raise_on_failure: bool = True) -> DataFrame:
    """Run the 19 checks on the published tables, store the report, then fail if any check failed."""
    report = quality.quality_report(warehouse_tables(warehouse))
    warehouse.write(report, "quality_report", "replace")
    stored = warehouse.read("quality_report")
    if raise_on_failure:
        quality.enforce([r.asDict() for r in stored.collect()])  # 19 rows
    return stored


def full_refresh(
    warehouse: Warehouse, raw_lines: DataFrame, listing: DataFrame, buckets: int | None = None
) -> dict[str, int]:
    """Reread every landed file, replace the landing table, rebuild staging and marts, run the checks.

    Raises ``QualityCheckFailed`` (after storing the report) when a check fails.
    """
    loaded = load_raw_files(warehouse, raw_lines, listing, "landing", buckets)
    counts = build_warehouse(warehouse, "landing")
    quality_suite(warehouse)
    return {"landing": loaded.n_written, **counts}


def take_listing(spark: SparkSession, landing_root: str) -> DataFrame:
    """The landing folder's listing as it is now; whatever reads it later opens no file again."""
    listing = landing.list_landing_folder(spark, landing_root)
    shared_dir(spark)  # sets the checkpoint folder if the session has none yet
    return listing.checkpoint()


def fetch_days(
    warehouse: Warehouse,
    wanted: DataFrame,
    base_url: str,
    landing_root: str,
    overwrite: bool = False,
    fetcher_factory=fetch.url_fetcher,
) -> DataFrame:
    """Fetch the wanted files (store, day) into the landing folder, which may be new, and report on every one.

    The outcomes are stored as ``fetch_manifest``.  Then the run fails with
    ``FilesRejected`` if a file was turned down for its header; missing days are no error.
    """
    fs.mkdirs(warehouse.spark, landing_root)
    listing = take_listing(warehouse.spark, landing_root)
    manifest = fetch.fetch_days(wanted, listing, base_url, landing_root, overwrite, fetcher_factory)
    warehouse.write(manifest, "fetch_manifest", "replace")
    manifest = warehouse.read("fetch_manifest")
    fetch.require_accepted(manifest)
    return manifest


def daily_run(
    warehouse: Warehouse,
    day,
    base_url: str,
    landing_root: str,
    retries: int = 2,
    fetcher_factory=None,
    stores: DataFrame | None = None,
) -> dict[str, int]:
    """The scheduled run for one day: fetch that day's files (a missing day is fine), then a full refresh.

    ``stores`` names the stores to fetch, new ones included; by default those
    with a folder already.  The whole run is retried up to ``retries`` times
    on failure, as a scheduler would; the fetch skips files already landed, so
    a retry only fetches what is still missing.  A rejected file does not keep
    the others from being loaded, but the run fails with ``FilesRejected`` at its end.
    """
    spark = warehouse.spark
    attempt = 0
    while True:
        try:
            listing = take_listing(spark, landing_root) if stores is None else None
            wanted = fetch.days_of(stores if stores is not None else fetch.stores_of(listing), day, day)
            rejected = None
            try:
                fetch_days(warehouse, wanted, base_url, landing_root, fetcher_factory=fetcher_factory or fetch.url_fetcher)
            except fetch.FilesRejected as error:
                rejected = error
            listing = take_listing(spark, landing_root)
            raw = landing.read_landing_folder(spark, landing_root, listing)
            counts = full_refresh(warehouse, raw, listing)
            if rejected:
                raise rejected
            return counts
        except (QualityCheckFailed, landing.NoDataFilesError, fetch.FilesRejected):
            raise  # trying again would end the same way
        except Exception:
            attempt += 1
            if attempt > retries:
                raise


def counts_frame(warehouse: Warehouse, counts: dict[str, int]) -> DataFrame:
    """The row counts of a run as a (table_name, n_rows) DataFrame."""
    return warehouse.spark.createDataFrame(
        [(k, int(v)) for k, v in counts.items()], "table_name string, n_rows bigint"
    )

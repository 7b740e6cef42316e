"""The landing folder: its listing, header checks and the rows of its data files.

A landing folder holds one CSV file per store and trading day
(``sNNNNNN/YYYY-MM-DD.csv``), plus re-sent copies (``.r1.csv``), unfinished
downloads and other names that are not data files.  Two representations are
supported:

* a *listing* DataFrame (``file_path, header, n_bytes, modified_at``) and the
  *raw rows* of every file (the eight source columns as text plus
  ``source_file``), as kept in a catalogue; or
* the folder itself, read with Spark's CSV reader (``read_landing_folder``).

Both lead to the same raw-row DataFrame, which the cleaning step consumes.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import missing_to_null, parse_invoice_time
from tillroll.schema import DATA_FILE_SUFFIX, LINEAGE, SOURCE_COLUMNS

# Unicode white space around a header name; a byte-order mark is not white space.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+\z"


class NoDataFilesError(FileNotFoundError):
    """The landing folder holds no data file."""


def is_data_file(path: Column | str) -> Column:
    """True for names ending exactly in ``.csv`` (``.csv.part``, ``.csv~``, ``.txt`` are not data)."""
    path = F.col(path) if isinstance(path, str) else path
    return F.coalesce(path.endswith(DATA_FILE_SUFFIX), F.lit(False))


def date_range(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from start to end inclusive (column ``day``); no rows if start > end."""
    bounds = spark.range(1).select(F.to_date(F.lit(str(start))).alias("lo"), F.to_date(F.lit(str(end))).alias("hi"))
    return bounds.where(F.col("lo") <= F.col("hi")).select(F.explode(F.sequence("lo", "hi")).alias("day"))


def list_raw_files(listing: DataFrame) -> DataFrame:
    """Data files of the folder with their sizes; empty and header-only files included."""
    return listing.where(is_data_file("file_path")).select("file_path", "n_bytes")


def require_data_files(listing: DataFrame) -> None:
    """Fail when the listing names no data file, instead of silently loading nothing."""
    if listing.where(is_data_file("file_path")).select("file_path").isEmpty():
        raise NoDataFilesError("the landing folder holds no .csv data file")


def header_names(header: Column | str) -> Column:
    """The header line split on commas, each name stripped of surrounding white space."""
    header = F.col(header) if isinstance(header, str) else header
    return F.transform(F.split(header, ","), lambda name: F.regexp_replace(name, _EDGE_WHITESPACE, ""))


def validate_headers(listing: DataFrame, expected: list[str] = SOURCE_COLUMNS) -> DataFrame:
    """One verdict per data file: its number of header names and whether they are exactly the expected list."""
    names = header_names("header")
    expected_names = F.array(*[F.lit(c) for c in expected])
    return listing.where(is_data_file("file_path")).select(
        "file_path",
        F.when(F.col("header").isNull(), F.lit(0)).otherwise(F.size(names)).cast("long").alias("n_columns"),
        F.coalesce(names == expected_names, F.lit(False)).alias("is_valid"),
    )


def scan_rows(raw_lines: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """Rows of the data files as text in the eight source columns plus ``source_file``.

    Rows of names that are not data files are left out; empty fields and
    missing-value tokens become null; every other text is kept as written.
    """
    if listing is not None:
        require_data_files(listing)
    return raw_lines.where(is_data_file(LINEAGE)).select(
        *[missing_to_null(c).alias(c) for c in SOURCE_COLUMNS], F.col(LINEAGE)
    )


def scan_csv(raw_lines: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """The eight source columns of every data row (lineage dropped)."""
    return scan_rows(raw_lines, listing).select(*SOURCE_COLUMNS)


def file_lineage(raw_lines: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """Every scanned data row tagged with the path of its file, relative to the folder root."""
    return scan_rows(raw_lines, listing)


def file_day(path: Column | str) -> Column:
    """The day a file is named for: the ``yyyy-MM-dd`` that starts its base name."""
    path = F.col(path) if isinstance(path, str) else path
    return F.try_to_date(F.substring(F.substring_index(path, "/", -1), 1, 10), "yyyy-MM-dd")


def store_of(path: Column | str) -> Column:
    """The store folder: the part of the path before the first slash."""
    path = F.col(path) if isinstance(path, str) else path
    return F.substring_index(path, "/", 1)


def pending_days(listing: DataFrame, start: dt.date | str, end: dt.date | str, overwrite: bool = False) -> DataFrame:
    """Store folders and days in [start, end] that have no ``store/yyyy-MM-dd.csv`` file yet.

    Every store's days are generated from its own row (no join of stores with
    days); the files present are then removed with an anti-join on (store, day).
    """
    stores = listing.select(store_of("file_path").alias("store")).distinct()
    lo, hi = F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end)))
    wanted = stores.select("store", F.explode(F.sequence(lo, hi)).alias("day")).where(lo <= hi)
    if overwrite:
        return wanted
    present = listing.select(
        store_of("file_path").alias("store"),
        F.col("file_path"),
    ).where(F.col("file_path").rlike(r"^[^/]+/\d{4}-\d{2}-\d{2}\.csv$")).select(
        "store", F.to_date(F.substring(F.substring_index("file_path", "/", -1), 1, 10)).alias("day"), "file_path"
    )
    exact = present.where(
        F.col("file_path") == F.concat(F.col("store"), F.lit("/"), F.date_format("day", "yyyy-MM-dd"), F.lit(".csv"))
    ).select("store", "day")
    return wanted.join(exact, ["store", "day"], "left_anti")


def late_line_days(rows: DataFrame) -> DataFrame:
    """Per row: the file's own day and the invoice's day (both dates)."""
    return rows.select(
        F.col(LINEAGE),
        file_day(LINEAGE).alias("file_day"),
        parse_invoice_time("InvoiceDate").cast("date").alias("invoice_day"),
    )


# ---------------------------------------------------------------------------
# Reading a real landing folder
# ---------------------------------------------------------------------------


def relative_path(path_col: Column, root: str) -> Column:
    """Path relative to the folder root, whatever URI scheme the reader reports."""
    root_name = root.rstrip("/").split("://")[-1].lstrip("/")
    return F.regexp_replace(path_col, r"^.*?\Q" + root_name + r"\E/", "")


def _first_lines(batches):
    """Executor side: the first line of each file, read from its first bytes only."""
    import pandas as pd
    import pyarrow.fs as pafs

    from tillroll.sources.fs import as_url

    for batch in batches:
        headers = []
        for path, length in zip(batch["path"], batch["length"]):
            if length == 0:
                headers.append(None)
                continue
            filesystem, inner = pafs.FileSystem.from_uri(as_url(path))
            head = b""
            with filesystem.open_input_stream(inner) as stream:
                while b"\n" not in head and len(head) < length:
                    chunk = stream.read(1 << 16)
                    if not chunk:
                        break
                    head += chunk
            headers.append(head.split(b"\n", 1)[0].decode("utf-8", errors="replace"))
        yield batch.assign(header=headers)


def list_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Listing of a landing folder: relative path, first line, size and arrival time of every file.

    File names, sizes and times come from the ``binaryFile`` source without
    its content column, so no file is read in full; the first line of each
    file is then read on the executors from the file's first bytes.  Files of
    every name are listed, so that the data-file rule applies in one place.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    headed = files.mapInPandas(_first_lines, "path string, length long, modificationTime timestamp, header string")
    return headed.select(
        relative_path(F.col("path"), root).alias("file_path"),
        F.col("header"),
        F.col("length").cast("long").alias("n_bytes"),
        F.col("modificationTime").cast("timestamp").alias("modified_at"),
    )


def _canonical(name: str) -> str | None:
    """Source column a header name stands for: compared without case, spaces, underscores or a BOM."""
    key = name.replace("\ufeff", "").strip().lower().replace(" ", "").replace("_", "")
    for c in SOURCE_COLUMNS:
        if c.lower() == key:
            return c
    return None


def _csv_reader(spark: SparkSession, columns: list[str], multiline: bool) -> DataFrameReader:
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.schema(schema).options(
        header=True, escape='"', quote='"', multiLine=multiline, mode="PERMISSIVE", encoding="UTF-8"
    )


def read_landing_folder(
    spark: SparkSession, root: str, listing: DataFrame | None = None, multiline: bool = False
) -> DataFrame:
    """Raw rows of every data file in a landing folder, aligned to the source columns by name.

    Files whose header is the expected one (nearly all) are read in one
    parallel CSV scan of the whole folder.  The few files with another header
    are removed from that scan by an anti-join on the file path and read again,
    per header variant, with columns mapped by name; columns a file lacks are
    null and extra columns are dropped.  Quoted fields may hold commas and
    doubled quotes; empty fields and missing-value tokens become null.  With
    ``multiline`` they may hold line breaks too, which come back unchanged; a
    file is then read by one task, since a break inside a field can't be told
    from the end of a record without reading from the start.
    """
    listing = listing if listing is not None else list_landing_folder(spark, root)
    require_data_files(listing)
    expected = F.array(*[F.lit(c) for c in SOURCE_COLUMNS])
    data_files = listing.where(is_data_file("file_path") & F.col("header").isNotNull())
    other = data_files.where(~F.coalesce(header_names("header") == expected, F.lit(False)))
    lineage = relative_path(F.col("_metadata.file_path"), root).alias(LINEAGE)

    main = (
        _csv_reader(spark, SOURCE_COLUMNS, multiline)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*" + DATA_FILE_SUFFIX)
        .csv(root)
        .select(*SOURCE_COLUMNS, lineage)
        .join(other.select(F.col("file_path").alias(LINEAGE)), LINEAGE, "left_anti")
    )
    parts = [main]
    base = root.rstrip("/")
    # Files with an unexpected header are few; their paths are grouped per header line.
    for row in other.groupBy("header").agg(F.collect_list("file_path").alias("paths")).collect():
        names = row["header"].split(",")
        reader = _csv_reader(spark, [f"_c{i}" for i in range(len(names))], multiline)
        frame = reader.csv([f"{base}/{p}" for p in row["paths"]])
        picked = {}
        for i, n in enumerate(names):
            c = _canonical(n)
            if c is not None and c not in picked:
                picked[c] = F.col(f"_c{i}")
        parts.append(
            frame.select(
                *[(picked[c] if c in picked else F.lit(None).cast("string")).alias(c) for c in SOURCE_COLUMNS],
                lineage,
            )
        )
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select(*[missing_to_null(c).alias(c) for c in SOURCE_COLUMNS], F.col(LINEAGE))

"""Jobs that write: write modes, the staging view, the quality gate and restartable incremental loads."""

from __future__ import annotations

import uuid
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import rows_of_spark
from tillroll.operators.staging import stg_lines
from tillroll.plans import jobs
from tillroll.plans.incremental import GrowingLanding, update_marts
from tillroll.plans.tables import invoice_lines, landed_files, retail_landing
from tillroll.schema import SOURCE_COLUMNS
from tillroll.session import run_dir
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources import fs


def new_warehouse(spark):
    return Warehouse(spark, run_dir(spark, "test"))


def test_write_modes(spark, small_dir):
    warehouse = new_warehouse(spark)
    rows = retail_landing(spark, small_dir).limit(50)
    n = rows.count()
    assert warehouse.write(rows, "t", "replace") == n
    assert warehouse.write(rows, "t", "replace") == n
    assert warehouse.read("t").count() == n
    assert warehouse.write(rows, "t", "append") == n
    with pytest.raises(AnalysisException):
        warehouse.write(rows, "t", "fail")
    assert warehouse.read("t").count() == 2 * n


def test_staging_view_follows_a_replaced_landing_table(spark, small_dir):
    warehouse = new_warehouse(spark)
    landing = retail_landing(spark, small_dir)
    warehouse.write(landing, "landing")
    view = warehouse.publish_staging_view("stg_lines", "landing")
    assert view.count() == landing.count()
    warehouse.write(landing.where(~F.col("is_cancellation")), "landing")
    assert warehouse.read("stg_lines").count() == landing.where(~F.col("is_cancellation")).count()


def test_incremental_load_and_marts_survive_stops(spark, small_dir):
    raw, listing = invoice_lines(spark, small_dir), landed_files(spark, small_dir)
    warehouse = new_warehouse(spark)
    warehouse.register("landing_base", f"{small_dir}/retail_landing.parquet")
    table = GrowingLanding(warehouse)
    jobs.build_warehouse(warehouse, "landing", partition_by={"fact_order_lines": ["date_day"]})
    # One run stops before its list of files is complete, the next before its commit.
    run = table.stage(raw, listing)
    fs.rename(spark, f"{table.files}/{run}/_SUCCESS", f"{table.files}/{run}/_unfinished")
    half = listing.where("modified_at < '2021-12-01'")
    some = raw.join(half.select(F.col("file_path").alias("source_file")), "source_file", "left_semi")
    staged = table.stage(some, half)
    assert table.table().count() == retail_landing(spark, small_dir).count()

    restarted = GrowingLanding(warehouse)
    committed = restarted.merge(raw, listing)
    assert committed[0] == staged and len(committed) == 2
    assert restarted.merge(raw, listing) == []
    merged = restarted.merged_files()
    new_files = raw.where("source_file like '%.csv'").select("source_file").distinct()
    loaded = retail_landing(spark, small_dir).select("source_file").distinct()
    assert merged.count() == new_files.subtract(loaded).count() == merged.select("file_path").distinct().count()
    assert merged.agg(F.sum("n_rows")).first()[0] == restarted.lines_of(restarted.runs()).count()

    changes = {c.table_name: c for c in update_marts(restarted)}
    assert all(c.n_inserted for c in changes.values())
    rebuilt = stg_lines(restarted.table())
    for name, build in jobs.MART_BUILDERS.items():
        expected = build(rebuilt)
        assert rows_of_spark(warehouse.read(name).select(*expected.columns)) == rows_of_spark(expected)
        assert changes[name].n_rows == expected.count()
    assert all((c.n_inserted, c.n_updated) == (0, 0) for c in update_marts(restarted))


def test_load_valid_files_quarantines_bad_headers(spark, small_dir):
    warehouse = new_warehouse(spark)
    listing = landed_files(spark, small_dir)
    jobs.load_valid_files(warehouse, invoice_lines(spark, small_dir), listing)
    quarantined = {r["file_path"] for r in warehouse.read("quarantine").collect()}
    loaded_files = {r[0] for r in warehouse.read("landing").select("source_file").distinct().collect()}
    assert quarantined and not (quarantined & loaded_files)


def test_jdbc_round_trip_keeps_text_and_nulls(spark):
    from tillroll.sinks.warehouse import read_jdbc, write_jdbc

    # Made-up rows: padded, accented and missing values.
    rows = spark.createDataFrame(
        [(" Côte d'Ivoire ", None, 1.5), (None, 7, None), ("ÉTÉ\t", -3, 0.0)], "country string, quantity bigint, price double"
    )
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    write_jdbc(rows, url, "t", "replace", props)
    back = read_jdbc(spark, url, "t", props)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)


def test_partitioned_fact_reads_back_whole(spark, small_dir):
    warehouse = new_warehouse(spark)
    warehouse.register("landing", f"{small_dir}/retail_landing.parquet")
    counts = jobs.build_warehouse(warehouse, "landing", partition_by={"fact_order_lines": ["date_day"]})
    fact = warehouse.read("fact_order_lines")
    assert fact.count() == counts["fact_order_lines"] == counts["stg_lines"]
    one_day = fact.select("date_day").first()[0]
    plan = fact.where(F.col("date_day") == F.lit(one_day))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_day" in plan


def test_bucketed_landing_feeds_the_staging_window_without_a_shuffle(spark, small_dir):
    warehouse = new_warehouse(spark)
    loaded = jobs.load_raw_files(warehouse, invoice_lines(spark, small_dir), landed_files(spark, small_dir), buckets=4)
    files = [n for n in fs.list_names(spark, warehouse.location("landing")) if n.endswith(".parquet")]
    assert len(files) <= 4
    stg = warehouse.publish_staging_view("stg_lines", "landing")
    plan = stg._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Exchange" not in plan
    assert stg.count() == loaded.n_rows_loaded


@pytest.mark.parametrize(("error", "attempts"), [(OSError("unreachable"), 3)])
def test_daily_run_repeats_only_errors_that_can_pass(monkeypatch, error, attempts):
    calls = []

    def failing(*_):
        calls.append(1)
        raise error

    monkeypatch.setattr(jobs.landing, "list_landing_folder", failing)
    with pytest.raises(type(error)):
        jobs.daily_run(SimpleNamespace(spark=None), "2021-11-02", "file:///none", "none", retries=2)
    assert len(calls) == attempts


def test_lines_that_cannot_be_typed_are_quarantined(spark):
    """Made-up lines: every kind of bad value, beside good lines of the same file and a copy of one."""
    good = ["1", "A", " cup", "2", "2021-11-02 10:15:00", "2.5", "7.0", "France"]
    bad = {
        "Quantity": [None, "two", "1.5"],
        "InvoiceDate": [None, "2021-02-30 10:00:00", "2021-11-02", "02/11/2021 10:15:00"],
        "UnitPrice": ["1,5", "free"],
        "CustomerID": ["7.5", "x"],
    }
    rows = [good, good, [*good[:3], "-3", good[4], None, None, None]]
    for column, values in bad.items():
        at = SOURCE_COLUMNS.index(column)
        rows += [[*good[:at], value, *good[at + 1 :]] for value in values]
    rows += [rows[-1], [*good[:3], "", "", "", "", "NA"]]
    names = [*SOURCE_COLUMNS, "source_file"]
    raw = spark.createDataFrame([(*r, "s/2021-11-02.csv") for r in rows], ", ".join(f"{c} string" for c in names))
    listing = spark.createDataFrame([("s/2021-11-02.csv",)], "file_path string")
    warehouse = new_warehouse(spark)
    loaded = jobs.load_good_lines(warehouse, raw, listing)
    assert sorted((r.quantity, r.description) for r in loaded.landing.collect()) == [(-3, "cup"), (2, "cup")]
    held = warehouse.read("quarantined_lines")
    assert held.columns == [*names, "bad_columns"]
    found = sorted((",".join(r.bad_columns), str(r[r.bad_columns[0]])) for r in held.collect())
    expected = [(c, str(v)) for c, values in bad.items() for v in values]
    assert found == sorted([*expected, ("CustomerID", "x"), ("Quantity,InvoiceDate", "None")])
    assert tuple(warehouse.read("load_report").first()) == (len(rows), 2, len(found), 1)


def test_erased_numbers_are_in_no_file_and_revenue_stays(spark, small_dir):
    warehouse = new_warehouse(spark)
    warehouse.write(retail_landing(spark, small_dir), "landing")
    jobs.build_warehouse(warehouse, "landing")
    revenue = "sum(if(is_cancellation, 0, cast(line_amount as decimal(18, 2))))"
    before = warehouse.read("fact_order_lines").selectExpr("count(*)", revenue).first()
    known = {r[0] for r in warehouse.read("dim_customers").select("customer_id").collect()}
    assert jobs.erase_inactive_customers(warehouse) == []
    assert warehouse.read("fact_order_lines").selectExpr("count(*)", revenue).first() == before
    left = {r[0] for r in warehouse.read("dim_customers").select("customer_id").collect()}
    assert left < known and "UNKNOWN" in left
    files = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true")
    stored = [n for n in fs.list_names(spark, warehouse.root) if n.startswith(("landing", "dim_customers", "fact_order_lines"))]
    for folder in stored:
        numbers = files.parquet(f"{warehouse.root}/{folder}").selectExpr("cast(customer_id as string)").distinct().collect()
        assert {r[0] or "UNKNOWN" for r in numbers} <= left
    rows = rows_of_spark(warehouse.read("landing"))
    jobs.erase_inactive_customers(warehouse)
    assert rows_of_spark(warehouse.read("landing")) == rows

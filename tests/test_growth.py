"""What keeps a task's memory and a batch's cost level as tables grow."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning
from tillroll.operators.metrics import revenue_restatements
from tillroll.plans import jobs
from tillroll.plans.incremental import GrowingLanding, update_marts
from tillroll.schema import LANDING_SCHEMA, SOURCE_COLUMNS
from tillroll.sinks.warehouse import Warehouse
from tillroll.sources import fs

FILE = "s1/2021-11-02.csv"


def _raw_lines(spark, n):
    """``n`` made-up lines of one file, each on an invoice of its own."""
    line = {"StockCode": "48213A", "Description": "cup", "Quantity": "2", "InvoiceDate": "2021-11-02 10:15:00"}
    line |= {"UnitPrice": "2.5", "CustomerID": "7.0", "Country": "France", "source_file": FILE}
    numbers = spark.range(n).select(F.col("id").cast("string").alias("InvoiceNo"))
    return numbers.select("InvoiceNo", *[F.lit(value).alias(name) for name, value in line.items()])


def _listing(spark):
    return spark.sql(f"select '{FILE}' file_path, '{','.join(SOURCE_COLUMNS)}' header, 9L n_bytes, timestamp'2021-11-03' modified_at")


def _buckets(warehouse, table):
    described = warehouse.spark.sql(f"DESCRIBE FORMATTED {warehouse.name(table)}")
    return int(described.where("col_name = 'Num Buckets'").first()[1])


@pytest.fixture
def few_lines_a_task(monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_PARTITION", 10)


def test_a_large_load_gets_more_buckets(spark, tmp_path, few_lines_a_task):
    warehouse = Warehouse(spark, str(tmp_path))
    assert jobs.load_good_lines(warehouse, _raw_lines(spark, 200), _listing(spark)).n_written == 200
    assert _buckets(warehouse, "landing") == 20


def test_erasing_in_a_large_table_gets_more_buckets(spark, tmp_path, few_lines_a_task):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write(cleaning.clean_lines(_raw_lines(spark, 200)), "landing")
    jobs.erase_inactive_customers(warehouse)
    assert _buckets(warehouse, "landing") == 20 and warehouse.read("landing").count() == 200


def test_restatements_of_many_lines_are_dealt_over_more_tasks(spark, few_lines_a_task):
    report = revenue_restatements(_raw_lines(spark, 200), _listing(spark))
    assert ", 20), REPARTITION_BY_NUM" in report._jdf.queryExecution().toString()
    assert [r.revenue_final for r in report.collect()] == [1000.0]


def test_lines_of_new_files_are_found_without_a_shuffle(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write(spark.createDataFrame([], LANDING_SCHEMA), "landing_base")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = GrowingLanding(warehouse).lines_in(_raw_lines(spark, 3), _listing(spark))
        assert "hashpartitioning" not in fresh._jdf.queryExecution().toString() and fresh.count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_cleaned_lines_are_compared_with_the_table_where_they_lie(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    known = _raw_lines(spark, 3).withColumns({"Description": F.lit(None).cast("string"), "CustomerID": F.lit(None).cast("string")})
    warehouse.write(cleaning.clean_lines(known), "landing_base")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = GrowingLanding(warehouse)._new_lines(known.unionByName(_raw_lines(spark, 5)).unionByName(_raw_lines(spark, 5)))
        plan = new._jdf.queryExecution().executedPlan().toString()
        moved = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "(day" not in line]
        assert len(moved) == 2, plan  # the new lines once, the table's once
        assert new.count() == 5 and new.where("description is null").isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_moved_files_get_their_names_and_times(spark, tmp_path):
    (tmp_path / "a").write_text("made up for the test")
    fs.move_files(spark, str(tmp_path / "new"), [(str(tmp_path / "a"), str(tmp_path / "new" / "b, c"), 1_600_000_000_000)])
    assert fs.list_names(spark, str(tmp_path / "new")) == ["b, c"]
    assert (tmp_path / "new" / "b, c").stat().st_mtime == 1_600_000_000
    with pytest.raises(Exception, match="could not move|does not exist"):
        fs.move_files(spark, str(tmp_path / "new"), [(str(tmp_path / "none"), str(tmp_path / "new" / "d"), 0)])


def _fact_files(warehouse):
    return len(warehouse.read("fact_order_lines").inputFiles())


def test_facts_of_a_day_are_written_and_updated_by_few_tasks(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write(cleaning.clean_lines(_raw_lines(spark, 50)), "landing_base")
    table = GrowingLanding(warehouse)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.build_warehouse(warehouse, "landing", partition_by={"fact_order_lines": ["date_day"]})
        assert _fact_files(warehouse) == 1
        # A cheaper line of every invoice, which comes before the one that is there, and ten new invoices.
        more = _raw_lines(spark, 60).withColumns({"UnitPrice": F.lit("1.5"), "source_file": F.lit("s1/2021-11-03.csv")})
        table.merge(more, _listing(spark))
        facts = update_marts(table)[-1]
        assert (facts.n_rows, facts.n_inserted, facts.n_updated) == (110, 60, 50)
        assert _fact_files(warehouse) == 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_listing_opens_each_file_once(spark, tmp_path):
    (tmp_path / "s1").mkdir()
    (tmp_path / FILE).write_text("InvoiceNo,StockCode\n")
    listing = jobs.take_listing(spark, str(tmp_path))
    (tmp_path / FILE).write_text("StockCode,InvoiceNo\n")
    assert listing.first().header == "InvoiceNo,StockCode"

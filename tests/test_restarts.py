"""What must survive a late file, a failed write and another time zone; and groups of any length."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.operators.staging import stg_lines
from tillroll.plans.incremental import GrowingLanding
from tillroll.schema import LANDING_SCHEMA, SOURCE_COLUMNS
from tillroll.sinks.warehouse import Warehouse


def _batch(spark, lines):
    """Arrived rows from ``(description, file time, path)``; the other fields are the same made-up values."""
    rows = [("1", "48213A", d, "2", "2021-11-02 10:15:00", "2.5", "7.0", "France", (at, path)) for d, at, path in lines]
    fields = ", ".join(f"{c} string" for c in SOURCE_COLUMNS)
    return spark.createDataFrame(rows, f"{fields}, arrival struct<at: long, path: string>")


def test_a_stopped_merge_adds_the_lines_it_staged(spark, tmp_path):
    """Lines that differ only in padding are two lines, whether or not the merge stopped before its commit."""
    fields = ", ".join(f"{c} string" for c in [*SOURCE_COLUMNS, "source_file"])
    line = ["1", "48213A", "cup", "2", "2021-11-02 10:15:00", "2.5", "7.0", "France"]
    padded = [*line[:2], " cup", *line[3:]]
    first, second, third = "s/2021-11-02.csv", "s/2021-11-03.csv", "s/2021-11-04.csv"
    raw = spark.createDataFrame([(*line, first), (*padded, second)], fields)
    listing = spark.createDataFrame([(f, "2021-12-01") for f in (first, second, third)], "file_path string, modified_at string")
    later = raw.unionByName(spark.createDataFrame([("2", *line[1:], third)], fields))
    rows = []
    for stops in (False, True):
        warehouse = Warehouse(spark, str(tmp_path / str(stops)))
        warehouse.write(spark.createDataFrame([], LANDING_SCHEMA), "landing_base")
        table = GrowingLanding(warehouse)
        table.stage(raw, listing) if stops else table.merge(raw, listing)
        assert table.table().count() == (0 if stops else 2)
        assert len(GrowingLanding(warehouse).merge(later, listing)) == (2 if stops else 1)
        rows.append(sorted(map(str, table.table().collect())))
    assert rows[0] == rows[1] and len(rows[0]) == 3


def test_a_failed_replacement_leaves_the_old_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write(spark.range(3), "numbers")
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("bad row")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="bad row"):
        warehouse.write(bad, "numbers")
    assert warehouse.read("numbers").count() == 3
    assert warehouse.write(warehouse.read("numbers").where("id > 0"), "numbers") == 2
    assert warehouse.write(spark.range(1), "numbers", "append") == 1
    assert warehouse.read("numbers").count() == 3


def test_line_key_does_not_depend_on_the_time_zone(spark):
    row = "select '1', '48213A', 'cup', 2L, timestamp_ntz'2021-03-28 01:30:00', 2.5D, 7L, 'France', 's/f.csv', false"
    keys = []
    for zone in ("UTC", "Europe/London"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        keys.append(stg_lines(spark.sql(row).toDF(*LANDING_SCHEMA.fieldNames())).first().order_line_id)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert keys[0] == keys[1]


def test_a_long_chain_is_one_group(spark):
    nodes = spark.range(502).withColumnRenamed("id", "node")
    edges = spark.range(500).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    groups = {r.node: r.group_id for r in connected_components(nodes, edges).collect()}
    assert groups == {n: 0 if n <= 500 else n for n in range(502)}

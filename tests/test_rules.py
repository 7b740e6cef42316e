"""Edge cases of cleaning, staging, marts and checks, on small rows built here.

Invoice numbers, products and customers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tillroll.functions import columns as C
from tillroll.operators import cleaning, marts, metrics
from tillroll.operators.staging import stg_lines
from tillroll.schema import LANDING_SCHEMA, RAW_SCHEMA
from tillroll.sources import landing

TS = dt.datetime(2021, 9, 1, 10, 0)


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def landing_rows(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def line(inv="100", code="20001", desc="MUG", qty=1, ts=TS, price=2.0, cust=7, country="UK", src="s/2021-09-01.csv"):
    return (inv, code, desc, qty, ts, price, cust, country, src, inv is not None and inv.startswith("C"))


# -- R1, R2: reading files ---------------------------------------------------------


def write_file(folder, relative, text):
    path = os.path.join(folder, relative)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_dialect_and_header_alignment(spark, tmp_path):
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    write_file(tmp_path, "s1/2021-09-01.csv", header + '\n1,A,"7"" X, Y",2,2021-09-01 10:00:00,1.5,42.0,UK\n1,B,NA,1,2021-09-01 10:00:00,,,\n')
    write_file(tmp_path, "s1/2021-09-02.csv", header.lower() + "\n2,C,cup,1,2021-09-02 10:00:00,2.0,43.0,FR\n")
    write_file(
        tmp_path,
        "s1/2021-09-03.csv",
        "StockCode,InvoiceNo,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,Channel\n"
        "D,3,plate,1,2021-09-03 10:00:00,3.0,,DE,web\n",
    )
    write_file(tmp_path, "s1/2021-09-04.csv.part", header + "\n9,Z,x,1,2021-09-04 10:00:00,1.0,,UK\n")
    write_file(tmp_path, "s1/2021-09-05.csv", header + "\n")
    root = str(tmp_path)
    rows = landing.read_landing_folder(spark, root)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        ("1", "A", '7" X, Y', "2", "2021-09-01 10:00:00", "1.5", "42.0", "UK", "s1/2021-09-01.csv"),
        ("1", "B", None, "1", "2021-09-01 10:00:00", None, None, None, "s1/2021-09-01.csv"),
        ("2", "C", "cup", "1", "2021-09-02 10:00:00", "2.0", "43.0", "FR", "s1/2021-09-02.csv"),
        ("3", "D", "plate", "1", "2021-09-03 10:00:00", "3.0", None, "DE", "s1/2021-09-03.csv"),
    ]
    listing = landing.list_landing_folder(spark, root)
    verdicts = {r["file_path"]: (r["n_columns"], r["is_valid"]) for r in landing.validate_headers(listing).collect()}
    assert verdicts == {
        "s1/2021-09-01.csv": (8, True),
        "s1/2021-09-02.csv": (8, False),
        "s1/2021-09-03.csv": (9, False),
        "s1/2021-09-05.csv": (8, True),
    }


def test_header_verdicts(spark):
    good = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    files = [
        ("s/a.csv", good + "\r", 10),
        ("s/b.csv", "  InvoiceNo , StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country ", 10),
        ("s/c.csv", "\ufeff" + good, 10),
        ("s/d.csv", good.replace("CustomerID", "CustomerId"), 10),
        ("s/e.csv", None, 0),
        ("s/f.txt", "file,rows", 5),
    ]
    listing = spark.createDataFrame(files, "file_path string, header string, n_bytes long")
    got = {r["file_path"]: (r["n_columns"], r["is_valid"]) for r in landing.validate_headers(listing).collect()}
    assert got == {
        "s/a.csv": (8, True),
        "s/b.csv": (8, True),
        "s/c.csv": (8, False),
        "s/d.csv": (8, False),
        "s/e.csv": (0, False),
    }


def test_no_data_file_fails(spark):
    listing = spark.createDataFrame([("s/index.txt", "file,rows", 5)], "file_path string, header string, n_bytes long")
    with pytest.raises(landing.NoDataFilesError):
        landing.scan_rows(raw(spark, []), listing)


# -- R3: casts -----------------------------------------------------------------------


def test_customer_number_with_fraction_zero(spark):
    df = raw(spark, [("1", "A", "x", "3", "2021-09-01 10:00:00", "2.55", "42.0", "UK", "s/f.csv")])
    row = cleaning.clean_lines(df).first()
    assert (row["customer_id"], row["quantity"], row["unit_price"]) == (42, 3, 2.55)
    assert row["invoice_date"] == TS


@pytest.mark.parametrize(
    "quantity,when",
    [(None, "2021-09-01 10:00:00"), ("1.5", "2021-09-01 10:00:00"), ("2", "2021-9-1 10:00:00")],
)
def test_bad_quantity_or_time_fails(spark, quantity, when):
    df = raw(spark, [("1", "A", "x", quantity, when, "1.0", None, "UK", "s/f.csv")])
    with pytest.raises(Exception):
        cleaning.clean_lines(df).collect()


# -- R4: de-duplication ----------------------------------------------------------------


def test_copies_keep_the_earliest_file_and_padding_differs(spark):
    copy = ("1", "A", "x", "1", "2021-09-01 10:00:00", "1.0", None, "UK")
    rows = [
        copy + ("s/2021-09-02.csv",),
        copy + ("s/2021-09-01.csv",),
        ("1", "B", "cup", "1", "2021-09-01 10:00:00", "1.0", None, "UK", "s/2021-09-01.csv"),
        ("1", "B", " cup", "1", "2021-09-01 10:00:00", "1.0", None, "UK", "s/2021-09-01.csv"),
    ]
    cleaned = cleaning.clean_lines(raw(spark, rows))
    got = sorted((r["stock_code"], r["description"], r["source_file"]) for r in cleaned.collect())
    assert got == [("A", "x", "s/2021-09-01.csv"), ("B", "cup", "s/2021-09-01.csv"), ("B", "cup", "s/2021-09-01.csv")]
    seqs = sorted(r["line_seq"] for r in stg_lines(cleaned).where("stock_code = 'B'").collect())
    assert seqs == [1, 2]
    assert cleaning.dedup_exact(cleaning.dedup_exact(raw(spark, rows))).count() == 3


# -- R5, R6: whitespace and cancellations ------------------------------------------------


def test_whitespace_rules(spark):
    df = spark.createDataFrame([("\t MUG  RED  ",), ("\tX ",), (None,), (" \t ",)], "d string")
    got = [tuple(r) for r in df.select(C.strip_whitespace("d"), C.trim_spaces("d")).collect()]
    assert got == [("MUG  RED", "\t MUG  RED  "), ("X", "\tX"), (None, None), ("", "\t")]


def test_cancellation_flag(spark):
    df = spark.createDataFrame([("C1",), ("c1",), ("A1",), (None,), ("1",)], "invoice_no string")
    assert [r[0] for r in df.select(C.is_cancellation("invoice_no")).collect()] == [True, False, False, False, False]


# -- R7, R8, R9: staging ------------------------------------------------------------------


def test_line_amount_rounding(spark):
    df = spark.createDataFrame([(1, 1.005), (1, 0.285), (-1, 0.125), (3, 2.55), (2, None)], "q long, p double")
    got = [r[0] for r in df.select(C.line_amount("q", "p")).collect()]
    assert got == [1.0, 0.28, -0.13, 7.65, None]


# -- R10, R11: dimensions -------------------------------------------------------------------


def test_latest_value_skips_missing_and_breaks_ties_upwards(spark):
    later = TS + dt.timedelta(days=1)
    rows = [
        line(code="P1", desc="a", ts=TS),
        line(code="P1", desc=None, ts=later),
        line(code="P2", desc="a", ts=later),
        line(code="P2", desc="b", ts=later),
    ]
    got = {r["stock_code"]: r["description"] for r in marts.dim_products(stg_lines(landing_rows(spark, rows))).collect()}
    assert got == {"P1": "a", "P2": "b"}


def test_unknown_member_only_when_needed(spark):
    stg = stg_lines(landing_rows(spark, [line(cust=1), line(cust=2, inv="101")]))
    assert sorted(r["customer_id"] for r in marts.dim_customers(stg).collect()) == ["1", "2"]
    stg = stg_lines(landing_rows(spark, [line(cust=None), line(cust=27182, inv="101")]))
    assert sorted(r["customer_id"] for r in marts.dim_customers(stg).collect()) == ["27182", "UNKNOWN"]


# -- R12: calendar ------------------------------------------------------------------------------


def test_calendar_fills_gaps(spark):
    rows = [line(ts=dt.datetime(2021, 1, 1, 9)), line(ts=dt.datetime(2021, 1, 4, 9), inv="101")]
    cal = {r["date_day"]: r for r in marts.dim_date(stg_lines(landing_rows(spark, rows))).collect()}
    assert sorted(cal) == [dt.date(2021, 1, d) for d in (1, 2, 3, 4)]
    jan3 = cal[dt.date(2021, 1, 3)]
    assert (jan3["day_of_week"], jan3["iso_week"], jan3["year"], jan3["is_weekend"]) == (0, 53, 2021, True)
    assert marts.dim_date(stg_lines(landing_rows(spark, []))).count() == 0


# -- R13: revenue ---------------------------------------------------------------------------------


def test_net_revenue_leaves_cancellations_out(spark):
    rows = [line(qty=1, price=10.0), line(inv="C200", qty=-1, price=4.0)]
    assert metrics.net_revenue(stg_lines(landing_rows(spark, rows))).first()[0] == 10.0
    assert metrics.net_revenue(stg_lines(landing_rows(spark, [line(inv="C1", qty=-1)]))).first()[0] == 0.0


# -- planted violations -------------------------------------------------------------------------


def keys(spark, values):
    return spark.createDataFrame([(v,) for v in values], "k string")


def test_command_line_full_refresh(spark, tmp_path, capsys):
    from tillroll.__main__ import main

    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    write_file(tmp_path / "landing", "s1/2021-09-01.csv", header + "\n1,A,mug,2,2021-09-01 10:00:00,1.5,42.0,UK\n1,A,mug,2,2021-09-01 10:00:00,1.5,42.0,UK\n")
    write_file(tmp_path / "landing", "s1/2021-09-02.csv", header + "\nC2,A,mug,-1,2021-09-02 10:00:00,1.5,42.0,UK\n")
    status = main(
        ["full-refresh", "--landing", str(tmp_path / "landing"), "--warehouse", str(tmp_path / "wh"), "--database", "cli_test"],
        spark=spark,
    )
    counts = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert status == 0
    assert counts == {
        "landing": "2",
        "stg_lines": "2",
        "dim_customers": "1",
        "dim_products": "1",
        "dim_date": "2",
        "fact_order_lines": "2",
    }


def test_command_line_reports_a_failed_check(spark, tmp_path, capsys):
    from tillroll.__main__ import main

    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    # A made-up line without a product code: the staging and fact not-null checks fail.
    write_file(tmp_path / "landing", "s1/2021-09-01.csv", header + "\n1,,mug,2,2021-09-01 10:00:00,1.5,42.0,UK\n")
    status = main(
        ["full-refresh", "--landing", str(tmp_path / "landing"), "--warehouse", str(tmp_path / "wh"), "--database", "cli_fail"],
        spark=spark,
    )
    failed = capsys.readouterr().err
    assert status == 1
    assert "not_null__stg_lines__stock_code" in failed and "not_null__fact_order_lines__stock_code" in failed

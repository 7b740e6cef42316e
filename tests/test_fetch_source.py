"""Fetching daily files from a remote folder: outcomes per day and aborting on other errors.

The remote files below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from tillroll.sources import landing

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def put(folder, relative, text):
    path = os.path.join(folder, relative)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def failing_fetcher():
    def fetch_one(url):
        raise ConnectionError(f"server error for {url}")

    return fetch_one


HEADERS = {
    "good": HEADER,
    "padded": " " + HEADER.replace(",", " , ") + "\r",
    "no-break space": HEADER.replace(",", "\xa0,"),
    "lower case": HEADER.lower(),
    "byte-order mark": "\ufeff" + HEADER,
    "blank first line": "\n" + HEADER,
    "broken over lines": HEADER.replace(",Country", ",\nCountry"),
    "blank": "",
}


def test_records_that_span_lines_are_read_by_column_name(spark, tmp_path):
    text = 'a "b",\r\n c'
    quoted = '"' + text.replace('"', '""') + '"'
    put(str(tmp_path), "s1/2021-09-01.csv", f"{HEADER}\n1,A,{quoted},1,2021-09-01 10:00:00,1.0,,UK\n")
    names = HEADER.replace("InvoiceNo,StockCode", "StockCode,InvoiceNo")
    put(str(tmp_path), "s1/2021-09-02.csv", f"{names}\nB,2,{quoted},1,2021-09-02 10:00:00,1.0,,UK\n")
    rows = landing.read_landing_folder(spark, str(tmp_path), multiline=True).sort("InvoiceNo").collect()
    assert [(r.InvoiceNo, r.StockCode, r.Description, r.source_file) for r in rows] == [
        ("1", "A", text, "s1/2021-09-01.csv"),
        ("2", "B", text, "s1/2021-09-02.csv"),
    ]


def test_date_range_is_inclusive_and_empty_when_reversed(spark):
    days = [str(r["day"]) for r in landing.date_range(spark, "2021-12-30", "2022-01-02").orderBy("day").collect()]
    assert days == ["2021-12-30", "2021-12-31", "2022-01-01", "2022-01-02"]
    assert landing.date_range(spark, "2022-01-02", "2021-12-30").count() == 0

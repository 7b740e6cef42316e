"""Names, types and fixed values shared by every step."""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of the daily CSV export, in file order.
SOURCE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

# Landing names of the source columns, in the same order.
LANDING_NAMES = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

# Field values that stand for a missing value, besides the empty field.
# They are compared exactly: case-sensitive and not trimmed.
MISSING_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"]

# Name of the column that records which landed file a line came from.
LINEAGE = "source_file"

# Customer key given to lines without a customer (guest orders).
UNKNOWN_MEMBER = "UNKNOWN"

# How invoice times are written in the files, and how keys render them.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Only file names with this exact suffix are data files.
DATA_FILE_SUFFIX = ".csv"

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in SOURCE_COLUMNS]
    + [T.StructField(LINEAGE, T.StringType(), True)]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType(), True),
        T.StructField("stock_code", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("invoice_date", T.TimestampNTZType(), True),
        T.StructField("unit_price", T.DoubleType(), True),
        T.StructField("customer_id", T.LongType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField(LINEAGE, T.StringType(), True),
        T.StructField("is_cancellation", T.BooleanType(), True),
    ]
)

LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]

# The eight typed columns that identify a landing line (everything but lineage and the flag).
LINE_FIELDS = [LANDING_NAMES[c] for c in SOURCE_COLUMNS]

STG_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "invoice_date_day",
    "unit_price",
    "customer_id",
    "country",
    "is_cancellation",
    "line_amount",
    "line_seq",
    "order_line_id",
]

FACT_COLUMNS = [
    "order_line_id",
    "invoice_no",
    "stock_code",
    "customer_id",
    "date_day",
    "invoice_date",
    "quantity",
    "unit_price",
    "line_amount",
    "is_cancellation",
]

# Exact money: line amounts have two decimals, so sums are taken in this type.
MONEY = T.DecimalType(18, 2)

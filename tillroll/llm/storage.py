"""Intermediate tables in the session's shared folder, which every executor and a restarted driver can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet and read back: later steps neither recompute it nor depend on an executor."""
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

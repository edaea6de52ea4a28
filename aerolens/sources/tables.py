"""Reading the input tables.

Each input table is one Parquet dataset named ``<table>.parquet`` inside a
data directory.  Callers pass the columns they need so the scan reads only
those (the Parquet ``ReadSchema`` shows the pruning).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read input table ``name`` from ``data_dir``, optionally projected."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def staged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_reviews")


def review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_pages")


def review_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_messages")


def airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "airlines")


def complaint_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "complaint_keywords")

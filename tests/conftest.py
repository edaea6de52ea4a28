"""Shared fixtures: one local Spark session and DuckDB views of the inputs.

The folder holding the sf0.001, sf0.01 and sf0.1 data sets (and ``odd``, a
small copy with nulls, repeated rows and repeated keys) comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

INPUT_TABLES = ("staged_reviews", "review_pages", "review_messages",
                "airlines", "complaint_keywords")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder
               .master("local[*]")
               .appName("aerolens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .config("spark.driver.extraJavaOptions",
                       f"-Dderby.system.home={scratch}/derby")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "shared"))
    yield session
    session.stop()


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql, ordered=False):
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    if ordered:
        assert got == want
        return
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())[:5]
    extra = list((cg - cw).elements())[:5]
    assert cg == cw, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"

"""Staged review records as CSV files.

Records are written with a header line, quotes doubled inside quoted values,
and leading and trailing spaces kept.  Reading uses the declared schema (no
type inference pass over the data) and silently drops malformed rows.

Which rows a CSV scan drops can depend on the columns it parses; the reader
therefore always parses full rows, and callers that need several projections
of the same files should store the read result once (see ``read_staged_csv``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STAGED_SCHEMA = ("review_id BIGINT, staged_at TIMESTAMP_NTZ, airline STRING, "
                 "header STRING, name STRING, country STRING, "
                 "published_text STRING, rating STRING, verify STRING, "
                 "review_value STRING, comment STRING")

STAGED_COLUMNS = ("review_id", "staged_at", "airline", "header", "name",
                  "country", "published_text", "rating", "verify",
                  "review_value", "comment")

_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# On reading, an unquoted empty field comes back as this marker, which is
# then turned into NULL, while a quoted empty field ("") stays an empty
# string.  The marker contains control characters no staged text holds.
_NULL_MARKER = "\u0000\u0001null\u0001\u0000"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _TIME,
    "timestampFormat": _TIME,
    "encoding": "UTF-8",
}


def write_staged_csv(records: DataFrame, path: str) -> None:
    """Write staged records as CSV files with a header; replaces ``path``.

    An empty string is written as ``""`` and NULL as an empty field, so the
    two stay apart.
    """
    (records.select(*STAGED_COLUMNS).write.mode("overwrite")
     .options(**_COMMON).option("nullValue", "").option("emptyValue", '""')
     .csv(path))


def read_staged_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read staged CSV files with the declared schema, dropping bad rows.

    Spark parses only the columns a query uses, so which rows count as
    malformed can change with the projection; use :func:`load_staged_csv`
    when several consumers must see the same rows.
    """
    return (spark.read.schema(STAGED_SCHEMA).options(**_COMMON)
            .option("nullValue", _NULL_MARKER).option("emptyValue", "")
            .option("multiLine", "true")
            .option("mode", "DROPMALFORMED")
            .csv(path))


def load_staged_csv(spark: SparkSession, path: str, store: str) -> DataFrame:
    """Parse staged CSV files once, full width, and store the rows as Parquet.

    Every consumer of the returned DataFrame sees the same rows, whatever
    columns it reads, and reads them from a columnar copy.  ``store`` is
    replaced.
    """
    read_staged_csv(spark, path).write.mode("overwrite").parquet(store)
    return spark.read.parquet(store)

"""Phrase-count files: one CSV data set per keyword.

Each keyword's counts are written as a CSV data set named
``nums_word_<keyword>_comment.csv`` with the header ``Word,Number``.  Spark
writes a data set as a folder of part files, so a large keyword can be
written and read by many tasks.  Leading spaces of phrases are kept and a
NULL phrase is written as an empty field.

Reading accepts such folders as well as single flat files of the same name;
the keyword is the third ``_``-separated part of the data set name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PHRASE_FILE_SCHEMA = "Word STRING, Number BIGINT"

_CSV_WRITE = {"header": "true",
              "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false",
              "nullValue": "",
              "emptyValue": '""',
              "quote": '"',
              "escape": '"'}

_CSV_READ = {"header": "true",
             "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false",
             "nullValue": "",
             "emptyValue": "",
             "quote": '"',
             "escape": '"',
             "mode": "PERMISSIVE"}


def phrase_file_name(keyword: str) -> str:
    return f"nums_word_{keyword}_comment.csv"


def write_phrase_files(counts: DataFrame, folder: str,
                       keywords: Sequence[str]) -> list[str]:
    """Write ``counts(keyword, phrase, n)`` as one CSV data set per keyword.

    ``counts`` should be materialised (a stored table or checkpoint): each
    keyword's write scans it once.  Existing data sets of the same names are
    replaced.
    """
    paths = []
    for kw in keywords:
        path = f"{folder.rstrip('/')}/{phrase_file_name(kw)}"
        (counts.where(F.col("keyword") == kw)
         .select(F.col("phrase").alias("Word"), F.col("n").alias("Number"))
         .write.mode("overwrite").options(**_CSV_WRITE).csv(path))
        paths.append(path)
    return paths


def read_phrase_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every phrase data set in ``folder`` into ``(keyword, phrase, n)``."""
    df = (spark.read.schema(PHRASE_FILE_SCHEMA).options(**_CSV_READ)
          .option("recursiveFileLookup", "true")
          .csv(folder))
    path = F.col("_metadata.file_path")
    in_folder = path.rlike(r"\.csv/[^/]+$")
    name = F.when(in_folder, F.regexp_extract(path, r"([^/]+)/[^/]+$", 1)) \
            .otherwise(F.regexp_extract(path, r"([^/]+)$", 1))
    return df.select(F.get(F.split(name, "_"), 2).alias("keyword"),
                     F.col("Word").alias("phrase"),
                     F.col("Number").alias("n"))

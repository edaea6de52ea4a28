"""Merge the records of several sources into one row per review."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.operators.base_tables import clean_comment, reviewers

IDENTITY = ("airline", "name", "published_text", "header")
LATEST = ("country", "rating", "verify", "comment")


def merge_sources(**sources: DataFrame) -> DataFrame:
    """One row per review, in the latest version that any source has.

    Every source has ``airline``, ``seen_at``, ``part``, ``review_id`` and the
    fields of a review.  Records are cleaned, then those equal in airline,
    name, publication text and header (NULLs are equal) are one review.  The
    record seen last gives the other fields; among equal times, the source
    named last, then the largest ``part`` and ``review_id``.  Each review keeps
    one running maximum, so a review with very many records is no large group.
    """
    def cleaned(place: int, records: DataFrame) -> DataFrame:
        no_time = F.lit(None).cast("timestamp_ntz")
        rows = reviewers(records, no_time, carry=("airline", "seen_at", "part", "comment"))
        return rows.drop("processed_at").withColumn("comment", clean_comment(F.col("comment"))).withColumn(
            "source", F.lit(place))

    rows = reduce(DataFrame.unionByName, (cleaned(i, df) for i, df in enumerate(sources.values())))
    latest = F.max(F.struct("seen_at", "source", "part", "review_id", *LATEST))
    return rows.groupBy(*IDENTITY).agg(
        latest.alias("last"), F.min("seen_at").alias("first_seen_at"),
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("source")))).alias("n_sources")).select(
        *IDENTITY, *(f"last.{c}" for c in LATEST), "first_seen_at",
        F.col("last.seen_at").alias("last_seen_at"), "n_sources")

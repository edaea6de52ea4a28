"""Count reports over the base tables (the ten published report views).

Every report is one aggregation whose partial counts are combined map-side,
so a hot group (one route, one country holding a third of all rows) costs no
more than any other: each task ships one partial count per group it saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.operators.base_tables import status_label


def traveller_seat_counts(valid_trip_rows: DataFrame) -> DataFrame:
    """Valid trips counted by traveller type and seat type."""
    return (valid_trip_rows.groupBy("traveller_type", "seat_type")
            .agg(F.count(F.lit(1)).alias("n")))


def seat_rank_by_traveller(counts: DataFrame) -> DataFrame:
    """Rank seat types by count within each traveller type.

    Ties share a rank and leave a gap.  The input holds one row per
    (traveller, seat) pair, so each window partition is tiny.
    """
    w = Window.partitionBy("traveller_type").orderBy(F.desc("n"))
    return counts.select("traveller_type", "seat_type", "n",
                         F.rank().over(w).cast("int").alias("seat_rank"))


def endpoint_counts(valid_trip_rows: DataFrame) -> DataFrame:
    """Valid trips counted by origin and, separately, by destination.

    One pass: each trip emits its two endpoints tagged with their side, then
    a single aggregation counts both sides.
    """
    ends = F.explode(F.array(
        F.struct(F.lit("origin").alias("side"), F.col("origin").alias("city")),
        F.struct(F.lit("destination").alias("side"),
                 F.col("destination").alias("city"))))
    return (valid_trip_rows.select(ends.alias("e"))
            .groupBy(F.col("e.side").alias("side"), F.col("e.city").alias("city"))
            .agg(F.count(F.lit(1)).alias("n")))


def city_traffic(valid_trip_rows: DataFrame) -> DataFrame:
    """Cities seen both as an origin and a destination, with both counts.

    Computed as one aggregation over the exploded endpoints rather than a
    join of two aggregates: a city kept needs a count on each side.
    """
    ends = endpoint_counts(valid_trip_rows).where(F.col("city").isNotNull())
    return (ends.groupBy("city")
            .agg(F.sum(F.when(F.col("side") == "origin", F.col("n"))).alias("n_from"),
                 F.sum(F.when(F.col("side") == "destination", F.col("n"))).alias("n_to"))
            .where(F.col("n_from").isNotNull() & F.col("n_to").isNotNull()))


def route_label(origin: str = "origin", destination: str = "destination"):
    """``origin to destination``; NULL when either end is NULL."""
    return F.concat(F.col(origin), F.lit(" to "), F.col(destination))


def route_counts(valid_trip_rows: DataFrame) -> DataFrame:
    """Valid trips per directed route label."""
    return (valid_trip_rows.where(F.col("destination").isNotNull())
            .groupBy(route_label().alias("route"))
            .agg(F.count(F.lit(1)).alias("n")))


def ordered_route_report(counts: DataFrame) -> DataFrame:
    """Route counts busiest first, ties by route."""
    return counts.orderBy(F.desc("n"), F.asc("route"))


def monthly_counts(date_rows: DataFrame) -> DataFrame:
    """All reviews by publication year and month; unknown parts are groups."""
    return (date_rows.groupBy("review_year", "review_month")
            .agg(F.count(F.lit(1)).alias("n")))


def verification_counts(reviewer_rows: DataFrame) -> DataFrame:
    """All reviews by verification label; a NULL label is a group."""
    return reviewer_rows.groupBy("verify").agg(F.count(F.lit(1)).alias("n"))


def rating_counts(reviewer_rows: DataFrame) -> DataFrame:
    """Rated reviews by rating."""
    return (reviewer_rows.where(F.col("rating").isNotNull())
            .groupBy("rating").agg(F.count(F.lit(1)).alias("n")))


def country_counts(reviewer_rows: DataFrame) -> DataFrame:
    """Reviews by country, leaving out reviews without one."""
    return (reviewer_rows.where(F.col("country").isNotNull())
            .groupBy("country").agg(F.count(F.lit(1)).alias("n")))


def feedback_counts(reviewer_rows: DataFrame, threshold: int = 5,
                    good: str = "Good", bad: str = "Bad") -> DataFrame:
    """All reviews counted as good or bad; unrated reviews are bad."""
    return (reviewer_rows
            .groupBy(status_label("rating", threshold, good, bad, "feedback"))
            .agg(F.count(F.lit(1)).alias("n")))


def first_rows(df: DataFrame, n: int = 10, key: str = "review_id") -> DataFrame:
    """The ``n`` rows with the smallest ``key``: a preview.

    Spark plans ``orderBy(...).limit(n)`` as a top-k: each task keeps its own
    best ``n`` and only those reach the final merge.
    """
    return df.orderBy(F.asc(key)).limit(n)

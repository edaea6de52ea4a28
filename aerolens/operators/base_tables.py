"""Staged reviews to the four base tables.

Staged records are validated (a rating must be NULL, empty or ASCII digits),
de-duplicated by ``review_id`` (a record loaded twice is an exact copy), and
split into 1:1 vertical slices keyed by ``review_id``:

* reviewers     header, name, country, verification, date text, rating
* review_dates  the publication text split into day, month and year
* trips         the trip cells decoded into aircraft, traveller, seat, route
* comments      the review body with rating and verification

All four come from the same validated rows, so any of them can be projected
straight from :func:`valid_reviews` without re-joining the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aerolens.functions.text import (
    digits_to_int,
    leading_int,
    month_number,
    python_list_items,
    rating_is_valid,
    rating_value,
    trim_spaces,
)

REVIEWER_COLUMNS = ("review_id", "header", "name", "country", "verify",
                    "published_text", "rating", "processed_at")
DATE_COLUMNS = ("review_id", "published_text", "day_text", "month_text",
                "review_year", "review_day", "review_month")
TRIP_COLUMNS = ("review_id", "aircraft", "traveller_type", "seat_type",
                "date_flown", "origin", "destination")
COMMENT_COLUMNS = ("review_id", "rating", "verify", "comment")

# The four traveller types the review site offers.
TRAVELLER_TYPES = ("Business", "Couple Leisure", "Family Leisure",
                   "Solo Leisure")

# Mis-decoded right single quote found in crawled headers, and its repair.
MOJIBAKE_APOSTROPHE = "â€™"


def valid_reviews(staged: DataFrame, columns: Sequence[str] | None = None,
                  ) -> DataFrame:
    """Valid, distinct staged reviews with ``rating`` as int.

    Keeps rows whose rating text is NULL, empty or only ASCII digits, and one
    row per ``review_id``.  Rows sharing a ``review_id`` are whole copies of
    one load, so a plain ``distinct`` over the carried columns keeps one per
    id: it plans as a hash aggregation with no buffers, where de-duplicating
    on the id alone would keep ``first`` of every string column and force a
    sort of each partition.  Pass ``columns`` to carry only what the caller
    needs; the Parquet scan then reads just those.
    """
    if columns is not None:
        wanted = list(dict.fromkeys(["review_id", "rating", *columns]))
        staged = staged.select(*wanted)
    return (staged
            .where(rating_is_valid("rating"))
            .distinct()
            .withColumn("rating", rating_value("rating")))


def invalid_reviews(staged: DataFrame) -> DataFrame:
    """Distinct staged rows whose rating is not usable, with the reason."""
    return (staged
            .where(~rating_is_valid("rating"))
            .distinct()
            .withColumn("reason", F.lit("rating is not an integer")))


def default_run_time(staged: DataFrame) -> Column:
    """The processing time stamped on reviewer rows when none is given.

    The latest staging time of the input: reruns on the same input then
    write identical tables.
    """
    return staged.select(F.max("staged_at")).scalar()


def run_time_column(staged: DataFrame, run_time: datetime | Column | None = None) -> Column:
    """``run_time`` as a column; without one, :func:`default_run_time`."""
    if run_time is None:
        return default_run_time(staged)
    return run_time if isinstance(run_time, Column) else F.lit(run_time).cast("timestamp_ntz")


def reviewers(valid: DataFrame, run_time: Column,
              carry: Sequence[str] = ()) -> DataFrame:
    """Reviewer table: repaired header, space-trimmed fields, run time.

    ``carry`` names extra input columns to pass through after the others.
    """
    header = F.replace(F.col("header"), F.lit(MOJIBAKE_APOSTROPHE), F.lit("'"))
    header = F.replace(header, F.lit(";"), F.lit(","))
    return valid.select(
        "review_id",
        header.alias("header"),
        trim_spaces("name").alias("name"),
        trim_spaces("country").alias("country"),
        "verify",
        trim_spaces("published_text").alias("published_text"),
        F.col("rating").cast("int").alias("rating"),
        run_time.alias("processed_at"),
        *carry,
    )


def date_parts(published_text: Column) -> dict[str, Column]:
    """Day, month and year parts of a publication text.

    The text is trimmed and split at every single space.  The year must be
    all digits and the month an exact English month name (or ``Jan``); the
    day is the leading digits of the first token.  Parts are not checked
    against a calendar.
    """
    text = F.trim(published_text)
    parts = F.split(text, " ", -1)
    day_text = F.get(parts, 0)
    month_text = F.get(parts, 1)
    return {
        "published_text": text,
        "day_text": day_text,
        "month_text": month_text,
        "review_year": digits_to_int(F.get(parts, 2)),
        "review_day": leading_int(day_text),
        "review_month": month_number(month_text),
    }


def review_dates(valid: DataFrame) -> DataFrame:
    """Publication text split into day, month and year parts."""
    parts = date_parts(F.col("published_text"))
    return valid.select("review_id",
                        *[parts[c].alias(c) for c in DATE_COLUMNS[1:]])


def with_trip_items(reviews: DataFrame) -> DataFrame:
    """Adds ``trip_items``, the parsed and trimmed list of trip cells.

    ``review_value`` is the text of a list, as staged, or a list already, as
    crawled.  The result stands behind a generator of one row: a filter on
    decoded fields is then not pushed below it, where it would parse the cells
    again for every field.
    """
    cells = F.col("review_value")
    if isinstance(reviews.schema["review_value"].dataType, StringType):
        cells = python_list_items(cells)
    items = F.transform(cells, lambda x: F.trim(x))
    return reviews.select("*", F.explode(F.array(items)).alias("trip_items"))


def trip_fields() -> dict[str, Column]:
    """Decode ``trip_items``, the list of trip cells, by its length.

    Five items: aircraft, traveller, seat, route, date flown.  Four: the same
    without the aircraft.  Any other length: the first item is the seat.
    Items lose outer spaces; the route splits at the exact ``" to "``.
    """
    items = F.col("trip_items")
    n = F.size(items)
    five, four = n == 5, n == 4
    route = F.when(five, F.get(items, 3)).when(four, F.get(items, 2))
    legs = F.split(route, " to ", -1)
    return {
        "aircraft": F.when(five, F.get(items, 0)),
        "traveller_type": F.when(five, F.get(items, 1))
                           .when(four, F.get(items, 0)),
        "seat_type": F.when(five, F.get(items, 2))
                      .when(four, F.get(items, 1))
                      .otherwise(F.get(items, 0)),
        "date_flown": F.when(five, F.get(items, 4))
                       .when(four, F.get(items, 3)),
        "origin": F.get(legs, 0),
        "destination": F.get(legs, 1),
    }


def trips(valid: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Trip table: aircraft, traveller and seat type, date flown, route ends.

    ``carry`` names extra input columns to pass through after the others.
    """
    fields = trip_fields()
    return with_trip_items(valid).select(
        "review_id", *[fields[c].alias(c) for c in TRIP_COLUMNS[1:]], *carry)


def clean_comment(c: Column) -> Column:
    """Comment body with every pipe deleted and outer spaces trimmed."""
    return F.trim(F.replace(c, F.lit("|"), F.lit("")))


def comments(valid: DataFrame) -> DataFrame:
    """Comment table, carrying rating and verification for complaint filters."""
    return valid.select(
        "review_id",
        F.col("rating").cast("int").alias("rating"),
        "verify",
        clean_comment(F.col("comment")).alias("comment"),
    )


def display_headers(reviewer_rows: DataFrame) -> DataFrame:
    """Header rewritten for display: backslash to apostrophe, full stop to comma."""
    return reviewer_rows.withColumn(
        "header", F.translate(F.col("header"), "\\.", "',"))


def label_ratings(reviewer_rows: DataFrame, threshold: int = 5,
                  good: str = "Good", bad: str = "Bad") -> DataFrame:
    """Label each review good at or above ``threshold``; unrated is bad."""
    return reviewer_rows.select(
        "review_id", "rating", status_label("rating", threshold, good, bad))


def status_label(rating: str | Column, threshold: int = 5,
                 good: str = "Good", bad: str = "Not Good",
                 name: str = "status") -> Column:
    rating = F.col(rating) if isinstance(rating, str) else rating
    return (F.when(rating >= threshold, F.lit(good))
            .otherwise(F.lit(bad)).alias(name))


def valid_trips(trip_rows: DataFrame,
                traveller_types: Sequence[str] = TRAVELLER_TYPES,
                carry: Sequence[str] = ()) -> DataFrame:
    """Trips with an origin and a known traveller type.

    This is the population of the route and cabin reports.  The destination
    may be NULL.
    """
    return (trip_rows
            .where(F.col("origin").isNotNull()
                   & F.col("traveller_type").isin(*traveller_types))
            .select("review_id", "traveller_type", "seat_type", "origin",
                    "destination", *carry))

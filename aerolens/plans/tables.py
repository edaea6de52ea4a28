"""Jobs that build the base tables from a directory of input tables.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds the input tables as
``<name>.parquet``.  Each job reads only the columns it needs from
``staged_reviews``, validates and de-duplicates them once (one shuffle, a
hash aggregation over the carried columns), and projects its table.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the input
tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.functions.text import rating_is_valid
from aerolens.operators import base_tables as bt
from aerolens.operators.reports import first_rows
from aerolens.sources.tables import staged_reviews


def staged_valid(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Valid, distinct staged reviews carrying only ``columns``."""
    return bt.valid_reviews(staged_reviews(spark, data_dir), columns)


REVIEWER_INPUT = ("header", "name", "country", "verify", "published_text")


def reviewers_table(spark: SparkSession, data_dir: str, run_time: datetime | Column | None = None) -> DataFrame:
    """Reviewer table: repaired headers, trimmed fields, stamped with ``run_time``.

    Without a run time the latest staging time of the input stands in.
    """
    staged = staged_reviews(spark, data_dir)
    return bt.reviewers(bt.valid_reviews(staged, REVIEWER_INPUT), bt.run_time_column(staged, run_time))


def review_dates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication dates split into day, month and year parts."""
    return bt.review_dates(staged_valid(spark, data_dir, "published_text"))


def trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip cells decoded into aircraft, traveller and seat type, route ends and date flown."""
    return bt.trips(staged_valid(spark, data_dir, "review_value"))


def comments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments with pipes removed, carrying rating and verification."""
    return bt.comments(staged_valid(spark, data_dir, "verify", "comment"))


def display_headers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer rows with headers rewritten for display."""
    return bt.display_headers(reviewers_table(spark, data_dir))


def label_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review labelled Good (rating at least 5) or Bad."""
    return bt.label_ratings(staged_valid(spark, data_dir))


def valid_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with an origin and a known traveller type."""
    return bt.valid_trips(trips_table(spark, data_dir))


def first_reviewer_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` reviewer rows in review_id order.

    The ids are picked first, so copies are removed from those rows only.
    """
    staged = staged_reviews(spark, data_dir)
    ids = first_rows(staged.where(rating_is_valid("rating")).select("review_id").distinct(), n)
    few = staged.join(F.broadcast(ids), "review_id", "left_semi")
    return first_rows(bt.reviewers(bt.valid_reviews(few, REVIEWER_INPUT), bt.run_time_column(staged)), n)


# Valid, distinct staged reviews with an integer rating.
VALID_REVIEWS_SQL = """
valid AS (
  SELECT DISTINCT review_id, staged_at, airline, header, name, country,
         published_text,
         TRY_CAST(NULLIF(rating, '') AS INTEGER) AS rating,
         verify, review_value, comment
  FROM staged_reviews
  WHERE rating IS NULL OR rating = '' OR regexp_full_match(rating, '[0-9]+')
)"""

# Reviewer rows; the run time is the latest staging time of the input.
REVIEWERS_SQL_BODY = """
reviewers AS (
  SELECT review_id,
         replace(replace(header, 'â€™', ''''), ';', ',') AS header,
         trim(name, ' ') AS name,
         trim(country, ' ') AS country,
         verify,
         trim(published_text, ' ') AS published_text,
         rating,
         (SELECT max(staged_at) FROM staged_reviews) AS processed_at
  FROM valid
)"""

# Publication date parts.
REVIEW_DATES_SQL_BODY = """
date_tokens AS (
  SELECT review_id, trim(published_text, ' ') AS published_text,
         string_split(trim(published_text, ' '), ' ') AS parts
  FROM valid
),
review_dates AS (
  SELECT review_id, published_text,
         parts[1] AS day_text,
         parts[2] AS month_text,
         CASE WHEN regexp_full_match(parts[3], '[0-9]+')
              THEN TRY_CAST(parts[3] AS INTEGER) END AS review_year,
         TRY_CAST(NULLIF(regexp_extract(parts[1], '^([0-9]+)', 1), '') AS INTEGER)
             AS review_day,
         CASE parts[2]
           WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3
           WHEN 'April' THEN 4 WHEN 'May' THEN 5 WHEN 'June' THEN 6
           WHEN 'July' THEN 7 WHEN 'August' THEN 8 WHEN 'September' THEN 9
           WHEN 'October' THEN 10 WHEN 'November' THEN 11
           WHEN 'December' THEN 12 WHEN 'Jan' THEN 1 END AS review_month
  FROM date_tokens
)"""

# Trip cells read as a list of quoted strings and decoded by length.
TRIPS_SQL_BODY = """
trip_items AS (
  SELECT review_id,
         list_transform(
           regexp_extract_all(review_value,
             '''(?:[^''\\\\]|\\\\.)*''|"(?:[^"\\\\]|\\\\.)*"'),
           lambda x: trim(replace(replace(replace(replace(
                  x[2:-2], '\\xa0', chr(160)), '\\''', ''''), '\\"', '"'),
                  '\\\\', '\\'), ' ')) AS items
  FROM valid
),
trip_cols AS (
  SELECT review_id,
         CASE WHEN len(items) = 5 THEN items[1] END AS aircraft,
         CASE len(items) WHEN 5 THEN items[2] WHEN 4 THEN items[1] END
             AS traveller_type,
         CASE len(items) WHEN 5 THEN items[3] WHEN 4 THEN items[2]
              ELSE items[1] END AS seat_type,
         CASE len(items) WHEN 5 THEN items[5] WHEN 4 THEN items[4] END
             AS date_flown,
         CASE len(items) WHEN 5 THEN items[4] WHEN 4 THEN items[3] END AS route
  FROM trip_items
),
trips AS (
  SELECT review_id, aircraft, traveller_type, seat_type, date_flown,
         string_split(route, ' to ')[1] AS origin,
         string_split(route, ' to ')[2] AS destination
  FROM trip_cols
)"""

# Comment rows.
COMMENTS_SQL_BODY = """
comments AS (
  SELECT review_id, rating, verify,
         trim(replace(comment, '|', ''), ' ') AS comment
  FROM valid
)"""

# Valid trips: an origin and a known traveller type.
VALID_TRIPS_SQL_BODY = """
valid_trips AS (
  SELECT review_id, traveller_type, seat_type, origin, destination
  FROM trips
  WHERE origin IS NOT NULL
    AND traveller_type IN ('Business', 'Couple Leisure', 'Family Leisure',
                           'Solo Leisure')
)"""


def with_tables(*bodies: str) -> str:
    """A WITH clause over the valid reviews and the given table bodies."""
    return "WITH " + ",\n".join((VALID_REVIEWS_SQL, *bodies)) + "\n"


REVIEWERS_SQL = with_tables(REVIEWERS_SQL_BODY) + "SELECT * FROM reviewers"
REVIEW_DATES_SQL = with_tables(REVIEW_DATES_SQL_BODY) + "SELECT * FROM review_dates"
TRIPS_SQL = with_tables(TRIPS_SQL_BODY) + "SELECT * FROM trips"
COMMENTS_SQL = with_tables(COMMENTS_SQL_BODY) + "SELECT * FROM comments"
DISPLAY_HEADERS_SQL = with_tables(REVIEWERS_SQL_BODY) + """
SELECT review_id, translate(header, '\\.', ''',') AS header, name, country,
       verify, published_text, rating, processed_at
FROM reviewers"""
LABEL_RATINGS_SQL = with_tables() + """
SELECT review_id, rating,
       CASE WHEN rating >= 5 THEN 'Good' ELSE 'Bad' END AS status
FROM valid"""
VALID_TRIPS_SQL = (with_tables(TRIPS_SQL_BODY, VALID_TRIPS_SQL_BODY)
                   + "SELECT * FROM valid_trips")
FIRST_ROWS_SQL = (with_tables(REVIEWERS_SQL_BODY)
                  + "SELECT * FROM reviewers ORDER BY review_id LIMIT 10")

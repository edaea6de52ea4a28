"""Jobs that look for the causes of good and bad ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.operators import base_tables as bt
from aerolens.operators import causes as cs
from aerolens.operators.keywords import CORE_KEYWORDS, VERIFIED
from aerolens.plans.tables import COMMENTS_SQL_BODY, staged_valid, with_tables


def word_contrast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that set complaints apart from other verified, rated reviews.

    The totals come from a second scan that leaves the comments out.
    """
    rated = (F.col("verify") == VERIFIED) & F.col("rating").isNotNull()
    reviews = bt.comments(staged_valid(spark, data_dir, "verify", "comment")).where(rated)
    return cs.word_contrast(reviews, cs.review_totals(staged_valid(spark, data_dir, "verify").where(rated)))


def rating_driver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of airline, cabin, traveller type and complaint keywords on the rating."""
    valid = staged_valid(spark, data_dir, "airline", "review_value", "comment").where("rating IS NOT NULL")
    carry = ("rating", "airline", "comment")
    trips = bt.valid_trips(bt.trips(valid, carry=carry), carry=carry)
    return cs.rating_effects(
        trips.withColumn("comment", bt.clean_comment(F.col("comment")))
        .select("rating", cs.review_terms(CORE_KEYWORDS).alias("terms")))


WORD_CONTRAST_SQL = with_tables(COMMENTS_SQL_BODY) + """,
rated AS (
  SELECT rating, comment FROM comments
  WHERE verify = 'Trip Verified' AND rating IS NOT NULL
),
totals AS (
  SELECT count(*) AS reviews, count(*) FILTER (rating < 5) AS complaints FROM rated
),
words AS (
  SELECT rating, unnest(list_distinct(string_split(
           lower(regexp_replace(comment, '[^a-zA-Z0-9 ]', '', 'g')), ' '))) AS word
  FROM rated
),
counts AS (
  SELECT word, count(*) AS n_reviews, count(*) FILTER (rating < 5) AS n_complaints
  FROM words WHERE word <> '' GROUP BY word
)
SELECT word, n_reviews, n_complaints,
       (n_complaints / nullif(complaints, 0)) / (n_reviews / reviews) AS lift
FROM counts, totals"""

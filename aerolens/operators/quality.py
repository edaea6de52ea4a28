"""Data-quality reports over the staged records.

The staging flow loads some runs twice (exact copies under the same id) and
re-crawls some reviews (same content under a new id).  These reports count
both, along with unusable ratings, missing countries and unreadable dates,
and measure how long reviews took to reach staging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions.text import rating_is_valid, trim_spaces
from aerolens.operators.base_tables import date_parts


def staging_quality(staged: DataFrame) -> DataFrame:
    """Per staging run: rows, replayed copies, bad ratings, no country, bad dates.

    Copies of a review share its id and every value, so one count per
    distinct row (keeping the copy count) feeds a small aggregation per run.
    """
    per_review = (staged.select("review_id", "staged_at", "rating", "country",
                                "published_text")
                  .groupBy("review_id", "staged_at", "rating", "country",
                           "published_text")
                  .agg(F.count(F.lit(1)).alias("copies")))
    parts = date_parts(F.col("published_text"))
    valid = rating_is_valid("rating")
    bad_date = parts["review_year"].isNull() | parts["review_month"].isNull()
    return (per_review.groupBy("staged_at")
            .agg(F.sum("copies").alias("n_rows"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("n_replayed"),
                 F.count_if(~valid).alias("n_bad_rating"),
                 F.count_if(F.col("country").isNull()).alias("n_no_country"),
                 F.count_if(valid & bad_date).alias("n_bad_date")))


IDENTITY_COLUMNS = ("airline", "name", "published_text", "header", "comment")


def recrawl_report(staged: DataFrame) -> DataFrame:
    """Per airline: distinct ids, distinct review identities and repeats.

    The identity is airline, trimmed name, publication text, header and
    comment, compared exactly.  Copies of one id are identical, so rows are
    first made distinct (a shuffle spread by id and content); the count
    per identity then merges partial counts map-side, so an identity shared
    by a large share of all ids never lands whole in one task.
    """
    ids = (staged.select("review_id", "airline",
                         trim_spaces("name").alias("name"),
                         "published_text", "header", "comment")
           .distinct())
    per_identity = (ids.groupBy(*IDENTITY_COLUMNS)
                    .agg(F.count(F.lit(1)).alias("ids")))
    return (per_identity.groupBy("airline")
            .agg(F.sum("ids").alias("n_reviews"),
                 F.count(F.lit(1)).alias("n_identities"))
            .withColumn("n_repeats", F.col("n_reviews") - F.col("n_identities")))


def calendar_date(year, month, day):
    """The date of year, month and day parts; NULL unless a real date."""
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    ok = (year.between(1, 9999) & month.isNotNull() & day.isNotNull()
          & day.between(1, 31))
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def staging_lag(reviews: DataFrame) -> DataFrame:
    """Days from publication to staging per airline: count, lower median, max.

    ``reviews`` carries ``airline, published_text, staged_at``.  The lower
    median is ``percentile_disc(0.5)``: the value at position ceil(n/2).  It
    keeps one counter per distinct lag value of a group, not the rows, so a
    hot airline does not gather its reviews in one task.
    """
    parts = date_parts(F.col("published_text"))
    published = calendar_date(parts["review_year"], parts["review_month"],
                              parts["review_day"])
    lag = F.datediff(F.to_date("staged_at"), published)
    rows = (reviews.select("airline", lag.alias("lag_days"))
            .where(F.col("lag_days").isNotNull()))
    return (rows.groupBy("airline")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_days)")
                  .cast("int").alias("median_lag"),
                 F.max("lag_days").cast("int").alias("max_lag")))

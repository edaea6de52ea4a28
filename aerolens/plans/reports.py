"""Report jobs: the ten report views, the fact table and satisfaction trends.

Each job takes ``(spark, data_dir)`` and reads only ``staged_reviews`` (and
for a few, the airline lookup).  Reports over trips read just
``review_id, rating, review_value`` and shuffle once to de-duplicate reviews;
the count itself adds one small shuffle of partial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.operators import base_tables as bt
from aerolens.operators import facts as fx
from aerolens.operators import reports as rp
from aerolens.plans.tables import (
    COMMENTS_SQL_BODY,
    REVIEW_DATES_SQL_BODY,
    REVIEWERS_SQL_BODY,
    TRIPS_SQL_BODY,
    VALID_TRIPS_SQL_BODY,
    reviewers_table,
    staged_valid,
    with_tables,
)
from aerolens.storage import job_dir
from aerolens.storage import table_name as qualified_table


def valid_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips, the population of the trip reports."""
    return bt.valid_trips(bt.trips(staged_valid(spark, data_dir, "review_value")))


def traveller_seat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips counted by traveller type and seat type."""
    return rp.traveller_seat_counts(valid_trip_rows(spark, data_dir))


def seat_rank_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat types ranked by review count within each traveller type."""
    return rp.seat_rank_by_traveller(traveller_seat_report(spark, data_dir))


def endpoint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips counted by origin and, separately, by destination."""
    return rp.endpoint_counts(valid_trip_rows(spark, data_dir))


def city_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities seen as both origin and destination, with both counts."""
    return rp.city_traffic(valid_trip_rows(spark, data_dir))


def route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips per directed route label."""
    return rp.route_counts(valid_trip_rows(spark, data_dir))


def ordered_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route counts, busiest first."""
    return rp.ordered_route_report(route_report(spark, data_dir))


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reviews counted by publication year and month."""
    return rp.monthly_counts(
        bt.review_dates(staged_valid(spark, data_dir, "published_text")))


def verification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reviews counted by verification label."""
    return rp.verification_counts(staged_valid(spark, data_dir, "verify"))


def rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated reviews counted by rating."""
    return rp.rating_counts(staged_valid(spark, data_dir))


def country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews counted by reviewer country."""
    valid = staged_valid(spark, data_dir, "country")
    return rp.country_counts(valid.withColumn("country", bt.trim_spaces("country")))


def feedback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reviews counted as Good or Bad."""
    return rp.feedback_counts(staged_valid(spark, data_dir))


# --- facts and trends -------------------------------------------------------

FACT_SOURCE_COLUMNS = ("country", "verify", "published_text", "review_value")


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review facts projected from the validated staged reviews."""
    return fx.facts_from_reviews(staged_valid(spark, data_dir, *FACT_SOURCE_COLUMNS))


def store_fact_table(facts: DataFrame, path: str,
                     table_name: str = "review_facts") -> DataFrame:
    """Drop and recreate the stored fact table at ``path``; return it.

    The table lives in the package's own database (see ``storage``).

    The table is partitioned by publication year, so the trend reports
    (which keep years after 2015) read only the partitions they need.
    """
    spark = facts.sparkSession
    name = qualified_table(spark, table_name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    (facts.write.mode("overwrite").partitionBy("review_year")
     .option("path", path).saveAsTable(name))
    return spark.table(name).select(*fx.FACT_COLUMNS)


def build_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store (partitioned by year) and return the review fact table."""
    return store_fact_table(fact_rows(spark, data_dir),
                            job_dir(spark, "review_facts", data_dir))


def cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified facts published after 2015, labelled Good or Not Good."""
    return fx.verified_cohort(fact_rows(spark, data_dir))


def verification_share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts by verification label with the share of each label."""
    return fx.verification_share(fact_rows(spark, data_dir))


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort counted as Good or Not Good."""
    return fx.status_counts(cohort_rows(spark, data_dir))


def yearly_satisfaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort year: good, not-good and rated counts."""
    return fx.yearly_satisfaction(cohort_rows(spark, data_dir))


def traveller_pivot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort counts by year and status, one column per traveller type."""
    return fx.traveller_pivot(cohort_rows(spark, data_dir))


def seat_pivot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort counts by year and status, one column per seat type."""
    return fx.seat_pivot(cohort_rows(spark, data_dir))


def cabin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort reviews per airline and seat type, with the share of good ones."""
    valid = staged_valid(spark, data_dir, *FACT_SOURCE_COLUMNS, "airline")
    cohort = fx.verified_cohort(fx.facts_from_reviews(valid, ("airline",)),
                                carry=("airline",))
    return (cohort.where(F.col("seat_type").isNotNull())
            .groupBy("airline", "seat_type")
            .agg(F.count(F.lit(1)).alias("n"), F.count("rating").alias("n_rated"),
                 F.try_divide(F.count_if(F.col("status") == "Good").cast("double"),
                              F.count("rating")).alias("good_share")))


def observed_seat_pivot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort counts by year and status, one column per seat type found."""
    return fx.observed_pivot(cohort_rows(spark, data_dir), "seat_type")


def status_slice_report(spark: SparkSession, data_dir: str,
                        status: str = "Not Good") -> DataFrame:
    """Traveller pivot rows of one status."""
    return fx.status_slice(traveller_pivot_report(spark, data_dir), status)


def report_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The ten named report views, in their display order."""
    trips = valid_trip_rows(spark, data_dir)
    reviewers = reviewers_table(spark, data_dir)
    display = bt.display_headers(reviewers)
    seat_counts = rp.traveller_seat_counts(trips)
    return {
        "valid_trips": trips,
        "seat_rank_by_traveller": rp.seat_rank_by_traveller(seat_counts)
                                    .orderBy("traveller_type", "seat_type"),
        "city_traffic": rp.city_traffic(trips)
                          .orderBy(F.desc("n_from"), "city"),
        "route_counts": rp.ordered_route_report(rp.route_counts(trips)),
        "monthly_counts": rp.monthly_counts(
            bt.review_dates(staged_valid(spark, data_dir, "published_text")))
            .orderBy("review_year", "review_month"),
        "display_headers": display,
        "verification_counts": rp.verification_counts(display)
                                 .orderBy(F.desc("n"), "verify"),
        "rating_counts": rp.rating_counts(display)
                           .orderBy(F.desc("n"), "rating"),
        "country_counts": rp.country_counts(display)
                            .orderBy(F.desc("n"), "country"),
        "feedback_counts": rp.feedback_counts(reviewers)
                             .orderBy(F.desc("n"), "feedback"),
    }


def stored_report_views(spark: SparkSession) -> dict[str, DataFrame]:
    """The report views over base tables stored by ``load_base_tables``.

    Reads the stored reviewer, date, trip and comment tables, so nothing is
    validated or de-duplicated again; the fact join runs bucket against
    bucket without a shuffle.
    """
    def stored(name: str) -> DataFrame:
        return spark.table(qualified_table(spark, name))

    reviewers = stored("reviewers")
    trips = bt.valid_trips(stored("trips"))
    display = bt.display_headers(reviewers)
    facts = fx.facts_from_tables(reviewers, stored("review_dates"),
                                 stored("trips"), stored("comments"))
    return {
        "valid_trips": trips,
        "seat_rank_by_traveller": rp.seat_rank_by_traveller(
            rp.traveller_seat_counts(trips)),
        "city_traffic": rp.city_traffic(trips),
        "route_counts": rp.route_counts(trips),
        "monthly_counts": rp.monthly_counts(stored("review_dates")),
        "display_headers": display,
        "verification_counts": rp.verification_counts(display),
        "rating_counts": rp.rating_counts(display),
        "country_counts": rp.country_counts(display),
        "feedback_counts": rp.feedback_counts(reviewers),
        "review_facts": facts,
        "verified_cohort": fx.verified_cohort(facts),
    }


def publish_report_views(spark: SparkSession, data_dir: str,
                         select_view: str = "seat_rank_by_traveller") -> DataFrame:
    """Register the report views as temporary views and select from one."""
    for name, df in report_views(spark, data_dir).items():
        df.createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM {select_view}")


# --- SQL statements of the same results --------------------------------------

_TRIP_TABLES = (TRIPS_SQL_BODY, VALID_TRIPS_SQL_BODY)

TRAVELLER_SEAT_COUNTS_SQL = with_tables(*_TRIP_TABLES) + """
SELECT traveller_type, seat_type, count(*) AS n
FROM valid_trips GROUP BY traveller_type, seat_type"""

SEAT_RANK_BY_TRAVELLER_SQL = with_tables(*_TRIP_TABLES) + """
SELECT traveller_type, seat_type, n,
       CAST(rank() OVER (PARTITION BY traveller_type ORDER BY n DESC) AS INTEGER)
         AS seat_rank
FROM (SELECT traveller_type, seat_type, count(*) AS n
      FROM valid_trips GROUP BY traveller_type, seat_type)"""

ENDPOINT_COUNTS_SQL = with_tables(*_TRIP_TABLES) + """
SELECT 'origin' AS side, origin AS city, count(*) AS n
FROM valid_trips GROUP BY origin
UNION ALL
SELECT 'destination' AS side, destination AS city, count(*) AS n
FROM valid_trips GROUP BY destination"""

CITY_TRAFFIC_SQL = with_tables(*_TRIP_TABLES) + """
SELECT o.city, o.n_from, d.n_to
FROM (SELECT origin AS city, count(*) AS n_from FROM valid_trips GROUP BY origin) o
JOIN (SELECT destination AS city, count(*) AS n_to FROM valid_trips
      WHERE destination IS NOT NULL GROUP BY destination) d
  ON o.city = d.city"""

ROUTE_COUNTS_SQL = with_tables(*_TRIP_TABLES) + """
SELECT origin || ' to ' || destination AS route, count(*) AS n
FROM valid_trips WHERE destination IS NOT NULL
GROUP BY origin || ' to ' || destination"""

ORDERED_ROUTE_REPORT_SQL = (ROUTE_COUNTS_SQL
                            + "\nORDER BY n DESC, route")

MONTHLY_COUNTS_SQL = with_tables(REVIEW_DATES_SQL_BODY) + """
SELECT review_year, review_month, count(*) AS n
FROM review_dates GROUP BY review_year, review_month"""

VERIFICATION_COUNTS_SQL = with_tables(REVIEWERS_SQL_BODY) + """
SELECT verify, count(*) AS n FROM reviewers GROUP BY verify"""

RATING_COUNTS_SQL = with_tables(REVIEWERS_SQL_BODY) + """
SELECT rating, count(*) AS n FROM reviewers
WHERE rating IS NOT NULL GROUP BY rating"""

COUNTRY_COUNTS_SQL = with_tables(REVIEWERS_SQL_BODY) + """
SELECT country, count(*) AS n FROM reviewers
WHERE country IS NOT NULL GROUP BY country"""

FEEDBACK_COUNTS_SQL = with_tables(REVIEWERS_SQL_BODY) + """
SELECT CASE WHEN rating >= 5 THEN 'Good' ELSE 'Bad' END AS feedback,
       count(*) AS n
FROM reviewers GROUP BY 1"""

# The fact table as the join of the four base tables.
FACTS_SQL_BODY = """
facts AS (
  SELECT r.review_id AS header_id, r.review_id AS name_id, r.country, r.verify,
         r.rating, d.review_day, d.review_month, d.review_year,
         t.traveller_type, t.seat_type, t.origin, t.destination,
         c.review_id AS comment_id
  FROM reviewers r
  LEFT JOIN review_dates d ON r.review_id = d.review_id
  LEFT JOIN trips t ON r.review_id = t.review_id
  LEFT JOIN comments c ON r.review_id = c.review_id
  WHERE t.origin IS NOT NULL AND t.destination IS NOT NULL
)"""

COHORT_SQL_BODY = """
cohort AS (
  SELECT header_id, rating, review_year, review_month, traveller_type,
         seat_type,
         CASE WHEN rating >= 5 THEN 'Good' ELSE 'Not Good' END AS status
  FROM facts
  WHERE verify = 'Trip Verified' AND review_year > 2015
)"""

_FACT_TABLES = (REVIEWERS_SQL_BODY, REVIEW_DATES_SQL_BODY, TRIPS_SQL_BODY,
                COMMENTS_SQL_BODY, FACTS_SQL_BODY)

BUILD_FACT_TABLE_SQL = with_tables(*_FACT_TABLES) + "SELECT * FROM facts"

VERIFIED_COHORT_SQL = (with_tables(*_FACT_TABLES, COHORT_SQL_BODY)
                       + "SELECT * FROM cohort")

VERIFICATION_SHARE_SQL = with_tables(*_FACT_TABLES) + """
SELECT verify, n, round(100.0 * n / sum(n) OVER (), 1) AS percent
FROM (SELECT verify, count(*) AS n FROM facts
      WHERE verify IS NOT NULL GROUP BY verify)"""

CABIN_SATISFACTION_SQL = with_tables(*_FACT_TABLES, COHORT_SQL_BODY) + """
SELECT airline, seat_type, count(*) AS n, count(rating) AS n_rated,
       count(*) FILTER (status = 'Good') / nullif(count(rating), 0) AS good_share
FROM cohort
JOIN (SELECT DISTINCT review_id, airline FROM staged_reviews) ON review_id = header_id
WHERE seat_type IS NOT NULL GROUP BY ALL"""

STATUS_COUNTS_SQL = with_tables(*_FACT_TABLES, COHORT_SQL_BODY) + """
SELECT status, count(*) AS n FROM cohort GROUP BY status"""

YEARLY_SATISFACTION_SQL = with_tables(*_FACT_TABLES, COHORT_SQL_BODY) + """
SELECT review_year,
       count(*) FILTER (WHERE status = 'Good') AS n_good,
       count(*) FILTER (WHERE status = 'Not Good') AS n_not_good,
       count(rating) AS n_rated
FROM cohort GROUP BY review_year"""

TRAVELLER_PIVOT_SQL = with_tables(*_FACT_TABLES, COHORT_SQL_BODY) + """
SELECT review_year, status,
       nullif(count(*) FILTER (WHERE traveller_type = 'Business'), 0) AS business,
       nullif(count(*) FILTER (WHERE traveller_type = 'Couple Leisure'), 0)
         AS couple_leisure,
       nullif(count(*) FILTER (WHERE traveller_type = 'Family Leisure'), 0)
         AS family_leisure,
       nullif(count(*) FILTER (WHERE traveller_type = 'Solo Leisure'), 0)
         AS solo_leisure
FROM cohort WHERE traveller_type IS NOT NULL
GROUP BY review_year, status"""

SEAT_PIVOT_SQL = with_tables(*_FACT_TABLES, COHORT_SQL_BODY) + """
SELECT review_year, status,
       nullif(count(*) FILTER (WHERE seat_type = 'Economy Class'), 0)
         AS economy_class,
       nullif(count(*) FILTER (WHERE seat_type = 'Business Class'), 0)
         AS business_class,
       nullif(count(*) FILTER (WHERE seat_type = 'Premium Economy'), 0)
         AS premium_economy,
       nullif(count(*) FILTER (WHERE seat_type = 'First Class'), 0)
         AS first_class
FROM cohort WHERE seat_type IS NOT NULL
GROUP BY review_year, status"""

STATUS_SLICE_SQL = ("SELECT * FROM (" + TRAVELLER_PIVOT_SQL
                    + ") WHERE status = 'Not Good'")

# Every choice of the columns, from none to all.
DATABASE_SATISFACTION_SQL = with_tables(*_FACT_TABLES, COHORT_SQL_BODY) + """
SELECT concat_ws(',', CASE WHEN grouping(airline) = 0 THEN 'airline' END,
                 CASE WHEN grouping(review_year) = 0 THEN 'review_year' END,
                 CASE WHEN grouping(seat_type) = 0 THEN 'seat_type' END,
                 CASE WHEN grouping(traveller_type) = 0 THEN 'traveller_type' END) AS split_by,
       airline, review_year, seat_type, traveller_type, count(*) AS n,
       count(*) FILTER (status = 'Good') AS n_good, count(c.rating) AS n_rated,
       count(*) FILTER (status = 'Good') / nullif(count(c.rating), 0) AS good_share
FROM cohort c JOIN (SELECT review_id, airline FROM valid) v ON header_id = review_id
GROUP BY CUBE (airline, review_year, seat_type, traveller_type)
HAVING count(*) > 0"""

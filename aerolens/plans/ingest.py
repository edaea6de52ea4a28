"""Crawl jobs: listing pages and scraped-item messages to review records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.operators import ingest as ig
from aerolens.sources.html_pages import extract_page_reviews
from aerolens.sources.tables import review_messages, review_pages
from aerolens.storage import job_dir

STAGED = "staged"
QUARANTINE = "quarantine"


def page_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct text nodes of every review article of every fetched page."""
    return extract_page_reviews(
        review_pages(spark, data_dir).select("page_id", "http_status", "html"))


def split_verification_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.split_verification(page_review_rows(spark, data_dir))


def write_crawl_outcome(records: DataFrame, path: str) -> None:
    """Store clean records and quarantined ones in one pass.

    The page parser runs once: both outcomes go to one data set with the
    column ``outcome``, replacing any earlier run.  A run without records
    leaves an empty table.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit(STAGED)) \
               .otherwise(F.lit(QUARANTINE))
    (records.withColumn("outcome", outcome)
     .write.mode("overwrite").parquet(path))


def read_crawl_outcome(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    df = spark.read.parquet(path).where(F.col("outcome") == outcome)
    if outcome == STAGED:
        return df.select(*ig.RECORD_COLUMNS)
    return df.select("page_id", "position", "reason", *ig.RECORD_COLUMNS[1:])


def crawl_pages(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Extract, clean and store page reviews at ``path``; return the staged rows."""
    write_crawl_outcome(ig.page_records(page_review_rows(spark, data_dir)), path)
    return read_crawl_outcome(spark, path, STAGED)


def crawl_pages_to_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl_pages(spark, data_dir, job_dir(spark, "crawled_reviews", data_dir))


def dedupe_recrawled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    path = job_dir(spark, "crawled_reviews_dedupe", data_dir)
    staged = crawl_pages(spark, data_dir, path)
    with_page = staged.withColumn(
        "page_id", F.shiftright(F.col("review_id"), ig.PAGE_ID_SHIFT))
    pages = review_pages(spark, data_dir).select("page_id", "fetched_at")
    return ig.dedupe_reviews(with_page, pages)


MESSAGE_RECORD_COLUMNS = ("topic_partition", "msg_offset", "header", "name",
                          "country", "published_text", "rating", "verify",
                          "review_value", "comment")


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean message records; unreadable or incomplete ones are quarantined."""
    path = job_dir(spark, "normalized_messages", data_dir)
    records = ig.message_records(review_messages(spark, data_dir))
    write_crawl_outcome(records, path)
    return (spark.read.parquet(path).where(F.col("outcome") == STAGED)
            .select(*MESSAGE_RECORD_COLUMNS))


# --- SQL statement of the message records -----------------------------------

NORMALIZE_MESSAGES_SQL = """
WITH readable AS (
  SELECT topic_partition, msg_offset, payload::JSON AS j
  FROM review_messages
  WHERE payload IS NOT NULL AND json_valid(payload)
    AND json_type(payload::JSON) = 'OBJECT'
),
fields AS (
  SELECT topic_partition, msg_offset,
         CASE WHEN json_type(j, '$.header') = 'ARRAY'
              THEN json_array_length(j, '$.header') ELSE 0 END AS n_header,
         CASE WHEN json_type(j, '$.name') = 'ARRAY'
              THEN json_array_length(j, '$.name') ELSE 0 END AS n_name,
         CASE WHEN json_type(j, '$.time') = 'ARRAY'
              THEN json_array_length(j, '$.time') ELSE 0 END AS n_time,
         CASE WHEN json_type(j, '$.rating') = 'ARRAY'
              THEN json_array_length(j, '$.rating') ELSE 0 END AS n_rating,
         json_type(j, '$.comment') = 'VARCHAR' AS has_comment,
         json_extract_string(j, '$.header[0]') AS header0,
         json_extract_string(j, '$.name[0]') AS name0,
         json_extract_string(j, '$.country[0]') AS country0,
         json_extract_string(j, '$.time[0]') AS time0,
         trim(json_extract_string(j, '$.rating[0]'), E' \\t\\n\\r\\f\\v') AS rating0,
         json_extract_string(j, '$.verify') AS verify,
         CAST(json_extract(j, '$.review_value') AS VARCHAR[]) AS review_value,
         json_extract_string(j, '$.comment') AS comment
  FROM readable
)
SELECT topic_partition, msg_offset,
       translate(header0, E'",\\r\\n', '') AS header,
       name0 AS name,
       nullif(trim(translate(country0, '()', ''), E' \\t\\n\\r\\f\\v'), '') AS country,
       time0 AS published_text,
       CAST(rating0 AS INTEGER) AS rating,
       verify,
       review_value,
       translate(comment, E'\\r\\n,', '') AS comment
FROM fields
WHERE n_header > 0 AND n_name > 0 AND n_time > 0 AND n_rating > 0
  AND has_comment AND regexp_full_match(rating0, '[+-]?[0-9]+')
"""

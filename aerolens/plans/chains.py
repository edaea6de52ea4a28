"""Jobs that run the whole way from raw inputs to stored tables or a report.

Each keeps all that it writes in one folder per data folder; a rerun replaces
it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.operators import base_tables as bt
from aerolens.operators import facts as fx
from aerolens.operators import ingest as ig
from aerolens.operators import keywords as kw
from aerolens.operators.merging import merge_sources
from aerolens.plans.ingest import (
    QUARANTINE,
    STAGED,
    crawl_pages,
    write_crawl_outcome,
)
from aerolens.plans.loads import build_base_tables, default_buckets, store_base_tables
from aerolens.plans.reports import store_fact_table
from aerolens.plans.tables import (
    COMMENTS_SQL_BODY,
    REVIEW_DATES_SQL_BODY,
    REVIEWERS_SQL_BODY,
    TRIPS_SQL_BODY,
    with_tables,
)
from aerolens.sources.staged_csv import load_staged_csv, write_staged_csv
from aerolens.sources.tables import review_messages, review_pages, staged_reviews
from aerolens.storage import job_dir


def load_reviews_from_csv(spark: SparkSession, data_dir: str,
                          run_time: datetime | None = None) -> DataFrame:
    """Lay staged reviews down as CSV and run the batch load from these files.

    Returns the four written tables side by side, one row per review.
    ``run_time`` stamps the rows; the latest staging time is the default.
    """
    folder = job_dir(spark, "csv_load", data_dir)
    write_staged_csv(staged_reviews(spark, data_dir), f"{folder}/csv")
    staged = load_staged_csv(spark, f"{folder}/csv", f"{folder}/staged")
    tables = build_base_tables(staged, folder, run_time)
    return (tables["reviewers"].select("review_id", "header", "name", "country", "verify", "rating", "processed_at")
            .join(tables["review_dates"].select("review_id", "review_day", "review_month", "review_year"), "review_id")
            .join(tables["trips"], "review_id")
            .join(tables["comments"].select("review_id", "comment"), "review_id")
            .select("review_id", "header", "name", "country", "verify", "rating",
                    "review_day", "review_month", "review_year", *bt.TRIP_COLUMNS[1:],
                    "comment", "processed_at"))


def _page_id() -> Column:
    return F.shiftright(F.col("review_id"), ig.PAGE_ID_SHIFT).alias("page_id")


def crawl_to_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint keyword rates of the reviews found on the fetched pages.

    Stores the crawled reviews, the base tables, the facts and the phrase
    files on the way.  Every core keyword has a row, mentioned or not.
    """
    folder = job_dir(spark, "crawl_to_keywords", data_dir)
    fetched = review_pages(spark, data_dir).select("page_id", "fetched_at")
    crawled = crawl_pages(spark, data_dir, f"{folder}/crawled")
    reviews = ig.dedupe_reviews(crawled.select("*", _page_id()), fetched, carry=("review_value",))
    buckets = default_buckets(spark)
    tables = store_base_tables(reviews.repartition(buckets, "review_id"), folder,
                               fetched.select(F.max("fetched_at")).scalar(), buckets)
    facts = store_fact_table(fx.facts_from_tables(*(tables[name] for name in (
        "reviewers", "review_dates", "trips", "comments"))), f"{folder}/review_facts")
    cohort = fx.verified_cohort(facts).select(F.count(F.lit(1))).scalar()
    counts = spark.read.parquet(f"{folder}/phrase_counts")
    mentions = F.coalesce("mentions", F.lit(0).cast("long"))
    return (spark.createDataFrame([(k,) for k in kw.CORE_KEYWORDS], "keyword string")
            .join(kw.keyword_rates(counts, cohort).select("keyword", "mentions"), "keyword", "left")
            .select("keyword", mentions.alias("mentions"), cohort.alias("cohort"),
                    kw.percent_of(mentions, cohort).alias("percent")))


def merge_review_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of pages, staged runs and messages in one stored table.

    Bad records of every source are stored beside it with the reason.
    """
    folder = job_dir(spark, "merged_sources", data_dir)
    slug = F.regexp_extract("url", r"/airline-reviews/([^/?#]+)", 1)
    fetched = review_pages(spark, data_dir).select(
        "page_id", F.when(slug != "", slug).alias("airline"), F.col("fetched_at").alias("seen_at"))
    crawled = (crawl_pages(spark, data_dir, f"{folder}/pages").select("*", _page_id())
               .join(fetched, "page_id"))
    staged = staged_reviews(spark, data_dir)
    bt.invalid_reviews(staged).write.mode("overwrite").parquet(f"{folder}/runs-{QUARANTINE}")
    runs = bt.valid_reviews(staged, ("airline", "staged_at", *ig.RECORD_COLUMNS[1:5], "verify", "comment"))
    write_crawl_outcome(ig.message_records(review_messages(spark, data_dir)), f"{folder}/messages")
    messages = spark.read.parquet(f"{folder}/messages").where(F.col("outcome") == STAGED)
    merged = merge_sources(
        messages=messages.withColumnsRenamed({"msg_key": "airline", "msg_time": "seen_at",
                                              "topic_partition": "part", "msg_offset": "review_id"}),
        runs=runs.withColumnRenamed("staged_at", "seen_at").withColumn("part", F.lit(0)),
        pages=crawled.withColumn("part", F.lit(0)))
    merged.write.mode("overwrite").parquet(f"{folder}/reviews")
    return spark.read.parquet(f"{folder}/reviews")


CSV_LOAD_SQL = with_tables(REVIEWERS_SQL_BODY, REVIEW_DATES_SQL_BODY, TRIPS_SQL_BODY, COMMENTS_SQL_BODY) + """
SELECT review_id, header, name, country, r.verify, r.rating, review_day,
       review_month, review_year, aircraft, traveller_type, seat_type,
       date_flown, origin, destination, comment, processed_at
FROM reviewers r JOIN review_dates USING (review_id) JOIN trips USING (review_id)
     JOIN comments USING (review_id)"""

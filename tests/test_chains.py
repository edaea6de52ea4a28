"""Jobs from raw inputs to stored tables, on given data and made-up rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from aerolens.operators.keywords import CORE_KEYWORDS
from aerolens.operators.merging import merge_sources
from aerolens.plans import chains
from aerolens.plans.ingest import dedupe_recrawled_reviews
from aerolens.sources.html_pages import extract_page_reviews
from aerolens.sources.staged_csv import STAGED_SCHEMA
from tests.conftest import assert_same_rows, data_dir, duck_for

PAGES = "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string"
# A made-up page with one verified complaint.
PAGE = """<article itemprop="review"><span itemprop="ratingValue">2</span>
<h2 class="text_header">Late</h2><span itemprop="name">A Reed</span>
<time itemprop="datePublished">3rd May 2021</time>
<div class="text_content ">+<em>Trip Verified</em> | The seat broke and food was cold</div>
<table><tr><td class="review-value ">Solo Leisure</td><td class="review-value ">Economy Class</td>
<td class="review-value ">Porto to London</td><td class="review-value ">May 2021</td></tr></table></article>"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_load_equals_the_tables(spark, folder):
    path = data_dir(folder)
    assert_same_rows(chains.load_reviews_from_csv(spark, path), duck_for(path), chains.CSV_LOAD_SQL)


def test_csv_load_keeps_every_value(spark, tmp_path):
    # Made-up text with everything that CSV has to quote.
    odd = ' "a" \\ b\n c,\r\nd\\" é\t '
    at = datetime(2024, 1, 2, 3, 4, 5, 678901)
    rows = [(1, at, "x", odd, "N", None, "3rd May 2021", "7", "Trip Verified", "['Economy Class']", odd),
            (2, at, "x", "", "", "", "", None, "", "[]", "")]
    spark.createDataFrame(rows, STAGED_SCHEMA).write.parquet(f"{tmp_path}/staged_reviews.parquet")
    stamp = datetime(2025, 1, 1)
    one, two = chains.load_reviews_from_csv(spark, str(tmp_path), stamp).orderBy("review_id").collect()
    assert (one["header"], one["comment"], one["country"]) == (odd, odd.strip(" "), None)
    assert (one["seat_type"], one["review_year"], one["processed_at"]) == ("Economy Class", 2021, stamp)
    assert (two["header"], two["country"], two["rating"], two["comment"]) == ("", "", None, "")


def _crawl(spark, folder, *pages):
    spark.createDataFrame([(i, f"https://example.org/airline-reviews/x/?page={i}", datetime(2024, 1, i + 1), *p)
                           for i, p in enumerate(pages)], PAGES).write.parquet(f"{folder}/review_pages.parquet")
    return {r["keyword"]: tuple(r)[1:] for r in chains.crawl_to_keyword_report(spark, str(folder)).collect()}


def test_crawl_report_counts_a_refetched_review_once(spark, tmp_path):
    none = (0, 1, 0.0)
    assert _crawl(spark, tmp_path, (200, PAGE), (200, PAGE), (404, "gone")) == {
        "service": none, "seat": (1, 1, 100.0), "food": (1, 1, 100.0), "beverage": none, "staff": none}
    assert dedupe_recrawled_reviews(spark, str(tmp_path)).count() == 1


def test_crawl_report_without_reviews(spark, tmp_path):
    assert _crawl(spark, tmp_path, (404, None)) == dict.fromkeys(CORE_KEYWORDS, (0, 0, None))


def test_extraction_leaves_session_settings(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    pages = spark.createDataFrame([(1, 200, PAGE)], "page_id long, http_status int, html string")
    assert extract_page_reviews(pages).count() == 1
    assert spark.conf.get(key) == before


def test_merge_takes_the_latest_record(spark):
    # Made-up records of one review: two at the same time, one earlier.
    schema = ("airline string, seen_at timestamp_ntz, part int, review_id long, header string, name string, "
              "country string, published_text string, rating int, verify string, comment string")
    early, late = datetime(2024, 1, 1), datetime(2024, 2, 1)
    record = lambda at, id_, country, rating: (
        "x", at, 0, id_, "Fine; thanks", " A ", country, "3rd May 2021", rating, "Trip Verified", " | ok ")
    of = lambda *rows: spark.createDataFrame(list(rows), schema)
    merged = merge_sources(messages=of(record(late, 99, "Peru", 1)),
                           runs=of(record(late, 5, None, 7), record(late, 4, "Chile", 3)),
                           pages=of(record(early, 100, "Cuba", 9))).collect()
    assert [r.asDict() for r in merged] == [{
        "airline": "x", "name": "A", "published_text": "3rd May 2021", "header": "Fine, thanks",
        "country": None, "rating": 7, "verify": "Trip Verified", "comment": "ok",
        "first_seen_at": early, "last_seen_at": late, "n_sources": 3}]

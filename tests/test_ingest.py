"""Page extraction, crawl cleaning and message normalisation."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import Row

from aerolens.operators import ingest as ig
from aerolens.plans import ingest as ij
from aerolens.sources.html_pages import (
    _extract_batches,
    extract_page_reviews,
    parse_review_page,
    parse_review_page_stdlib,
)
from tests.conftest import assert_same_rows, data_dir, duck_for, rows_of_spark

# A made-up listing page: two reviews, a rating outside any review, markup in
# a script and in a comment, entities, a <br> in a body and a cell of another
# class.
PAGE = """<!DOCTYPE html><html><head>
<script>var t = '<article itemprop="review"><span itemprop="ratingValue">1</span></article>';</script>
</head><body>
<div><span itemprop="ratingValue">9</span></div>
<!-- <article itemprop="review"><span itemprop="ratingValue">2</span></article> -->
<article class="x" itemprop="review">
<span itemprop="ratingValue">3</span>
<h2 class="text_header big">&quot;Late, again&quot;</h2>
<h3 class="text_sub_header userStatusWrapper">
<span itemprop="author"><span itemprop="name">A Reed</span></span> (Canada) <time itemprop="datePublished">3rd May 2021</time>
</h3>
<div class="text_content " itemprop="reviewBody">&#9989; <strong><em>Trip Verified</em></strong> |  Cold food.<br>Rude &amp; slow.</div>
<table><tr><td class="review-value ">A320</td><td class="review-value rating-yes">yes</td>
<td class="review-value ">Porto to London</td></tr></table>
</article>
<article itemprop="review">
<h2 class="text_header">Fine</h2>
<div class="text_content "><em>Not Verified</em> |  Ok.</div>
</article>
<article itemprop="reviews"><h2 class="text_header">not a review</h2></article>
</body></html>"""


@pytest.mark.parametrize("parse", [parse_review_page, parse_review_page_stdlib])
def test_parse_review_page_nodes(parse):
    got = parse(PAGE)
    assert len(got) == 2
    first, second = got
    assert first["rating_nodes"] == ["3"]
    assert first["header_nodes"] == ['"Late, again"']
    assert first["name_nodes"] == ["A Reed"]
    assert first["country_nodes"] == [" (Canada) "]
    assert first["time_nodes"] == ["3rd May 2021"]
    assert first["body_nodes"] == ["✅ ", " |  Cold food.", "Rude & slow."]
    assert first["review_value"] == ["A320", "Porto to London"]
    assert second["body_nodes"] == [" |  Ok."]
    assert second["rating_nodes"] == [] and second["name_nodes"] == []


def test_pages_are_returned_one_by_one():
    pages = pa.record_batch({"page_id": [7, 8, 9], "html": [PAGE, "<p>no review</p>", PAGE]})
    got = [batch.select(["page_id", "position"]).to_pydict() for batch in _extract_batches(iter([pages]))]
    assert got == [{"page_id": [7, 7], "position": [0, 1]}, {"page_id": [9, 9], "position": [0, 1]}]


def test_extract_and_clean(spark):
    pages = spark.createDataFrame(
        [Row(page_id=7, http_status=200, html=PAGE),
         Row(page_id=8, http_status=404, html=PAGE),
         Row(page_id=9, http_status=200, html=""),
         Row(page_id=10, http_status=200, html=None)],
        "page_id long, http_status int, html string")
    rows = extract_page_reviews(pages).orderBy("position").collect()
    assert [(r.page_id, r.position) for r in rows] == [(7, 0), (7, 1)]
    split = ig.split_verification(extract_page_reviews(pages)).orderBy("position").collect()
    # three body nodes: not verified, first node kept
    assert split[0].verify == "Not Verified" and split[0].comment == "✅ "
    assert split[1].verify == "Not Verified" and split[1].comment == " |  Ok."
    rec = ig.page_records(extract_page_reviews(pages)).orderBy("position").collect()
    assert rec[0].reason is None
    assert rec[0].review_id == (7 << 20)
    assert rec[0].header == "Late again" and rec[0].country == "Canada"
    assert rec[0].rating == 3
    assert rec[1].reason == "no name"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pages_extract_every_article(spark, folder):
    d = data_dir(folder)
    con = duck_for(d)
    want = con.execute("""
        SELECT coalesce(sum(len(html) - len(replace(html, 'itemprop="review"', ''))), 0)
               // len('itemprop="review"')
        FROM review_pages WHERE http_status = 200 AND html <> ''""").fetchone()[0]
    # every page's script holds no article; the comment holds one
    comments = con.execute("""
        SELECT coalesce(sum(len(regexp_extract_all(html,
               '<!--[^>]*itemprop="review"'))), 0)
        FROM review_pages WHERE http_status = 200 AND html <> ''""").fetchone()[0]
    got = ij.page_review_rows(spark, d).count()
    assert got == want - comments


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_normalize_messages_matches_sql(spark, folder):
    d = data_dir(folder)
    assert_same_rows(ij.normalize_messages(spark, d), duck_for(d),
                     ij.NORMALIZE_MESSAGES_SQL)


def test_crawl_reruns_replace_output(spark):
    d = data_dir("odd")
    first = Counter(rows_of_spark(ij.crawl_pages_to_reviews(spark, d)))
    second = Counter(rows_of_spark(ij.crawl_pages_to_reviews(spark, d)))
    assert first == second and len(first) > 0


def test_dedupe_keeps_latest_fetch(spark):
    d = data_dir("odd")
    crawled = ij.crawl_pages_to_reviews(spark, d)
    deduped = ij.dedupe_recrawled_reviews(spark, d)
    assert deduped.agg({"n_copies": "sum"}).first()[0] == crawled.count()
    keys = deduped.select("header", "name", "published_text", "comment")
    assert keys.distinct().count() == keys.count()

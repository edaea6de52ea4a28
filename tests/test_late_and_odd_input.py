"""Late runs, unusual pages and messages, and empty inputs."""

from __future__ import annotations

import datetime as dt
import json

from aerolens.operators import base_tables as bt
from aerolens.operators import ingest as ig
from aerolens.operators import keywords as kw
from aerolens.plans.ingest import read_crawl_outcome, write_crawl_outcome
from aerolens.sources.html_pages import extract_page_reviews


def page(cells: str, body: str = "b") -> str:
    return (f'<article itemprop="review"><h2 class="text_header">h</h2><div class="text_content ">{body}</div>'
            f"<table><tr>{cells}</tr></table></article>")


def test_text_nodes_keep_document_order(spark):
    # Made-up pages: cells that nothing closes, and a body inside a body.
    rows = [(1, 200, page("".join(f'<td class="review-value ">{i}' for i in (1, 2, 3)))),
            (2, 200, page("", 'a<div class="text_content ">b</div>c'))]
    got = {r.page_id: r for r in extract_page_reviews(
        spark.createDataFrame(rows, "page_id long, http_status int, html string")).collect()}
    assert list(got[1].review_value) == ["1", "2", "3"]
    assert list(got[2].body_nodes) == ["a", "b", "c"]


def test_pages_without_reviews_give_an_empty_result(spark, tmp_path):
    pages = spark.createDataFrame([(1, 404, "<html></html>")], "page_id long, http_status int, html string")
    write_crawl_outcome(ig.page_records(extract_page_reviews(pages)), str(tmp_path / "out"))
    for outcome in ("staged", "quarantine"):
        assert read_crawl_outcome(spark, str(tmp_path / "out"), outcome).count() == 0


def test_only_whole_objects_with_a_text_comment_are_messages(spark):
    # Made-up items.
    item = {"header": ["h"], "name": ["n"], "country": [], "time": ["t"], "rating": ["5"], "verify": "v",
            "review_value": [], "comment": "fine"}
    payloads = [json.dumps(item), json.dumps(item | {"comment": 5}), json.dumps(item | {"comment": {"a": 1}}),
                json.dumps(item) + " more", json.dumps(item) + json.dumps(item), json.dumps([item]), None]
    got = ig.message_records(spark.createDataFrame(list(enumerate(payloads)), "n int, payload string"))
    assert {r.n: r.reason for r in got.collect()} == {
        0: None, 1: "no comment", 2: "no comment", **dict.fromkeys((3, 4, 5, 6), "unreadable payload")}


def test_trip_cells_are_parsed_once(spark):
    rows = spark.createDataFrame([(1, r"['a\vb', 'Business', 'Economy Class', 'Porto to Madrid', 'May 2021']")],
                                 "review_id long, review_value string")
    trips = bt.valid_trips(bt.trips(rows))
    plan = trips._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert bt.trips(rows).first().aircraft == "a\vb"


def test_no_keywords_give_no_phrases(spark):
    assert kw.phrase_counts(spark.createDataFrame([("good seat",)], "comment string"), ()).count() == 0

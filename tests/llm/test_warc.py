"""WARC archives of odd rows and of whole tables of pages."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerolens.llm import jobs, warc
from aerolens.storage import fresh_dir
from tests.conftest import data_dir


def round_trip(spark, rows):
    records = spark.createDataFrame(rows, "key long, uri string, payload binary").repartition(3)
    plan = warc.plan_revisits(records.select("key", F.sha1(F.coalesce("payload", F.lit(b""))).alias("digest"),
                                             F.coalesce(F.octet_length("payload"), F.lit(0)).alias("size")))
    folder = fresh_dir(spark, "warc")
    warc.write_archives(records, plan, folder, "2024-01-01T00:00:00Z", shard_bytes=3000)
    return Counter((r.key, r.target_uri, r.record_type, r.refers_to, r.payload_bytes)
                   for r in warc.read_archives(spark, folder).collect())


def test_every_row_gives_one_record(spark):
    big, other = b"x" * 1500, b"y" * 2000
    rows = [(1, "a", big), (2, "b", big), (2, "c", other), (2, "c", other), (None, "d", big), (None, None, None),
            (7, "e", other), (8, "f", None)]
    assert round_trip(spark, rows) == Counter([
        (1, "a", "revisit", 2, 1500), (2, "b", "response", None, 1500), (2, "c", "revisit", 7, 2000),
        (2, "c", "revisit", 7, 2000), (None, "d", "revisit", 2, 1500), (None, None, "response", None, 0),
        (7, "e", "response", None, 2000), (8, "f", "response", None, 0)])


def test_empty_table(spark):
    assert not round_trip(spark, [])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pages_come_back_whole(spark, folder):
    path = data_dir(folder)
    pages = [(p.page_id, (p.html or "").encode()) for p in spark.read.parquet(f"{path}/pages.parquet").collect()]
    kept = {}
    for page, html in pages:
        if len(html) >= 1000:
            kept[html] = max(page, kept.get(html, page))
    want = Counter((page, len(html), hashlib.sha1(html).hexdigest(),
                    *(("response", None) if kept.get(html, page) == page else ("revisit", kept[html]))) for page, html in pages)
    assert Counter(map(tuple, jobs.warc_archives(spark, path).collect())) == want

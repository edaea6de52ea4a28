"""Streaming jobs: final results, and restarts over data arriving in parts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aerolens.plans import ingest as ij
from aerolens.plans import streams as st
from aerolens.sources.tables import review_messages
from aerolens.streaming import jobs as sj
from collections import Counter

from tests.conftest import data_dir, duck_for, rows_of_spark

@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_message_ingest_keeps_smallest_offset(spark, folder):
    d = data_dir(folder)
    got = Counter(rows_of_spark(st.stream_message_ingest(spark, d)))
    want = Counter(tuple(r) for r in duck_for(d).execute(st.STREAM_MESSAGE_INGEST_SQL).fetchall())
    assert got == want


def _split_into_files(df, parts, folder):
    """Write ``df`` as ``parts`` files of consecutive message-time ranges.

    Messages then arrive roughly in time order, as on the topic, and no
    message is older than the four-day lateness bound when it arrives.
    """
    ordered = df.withColumn("piece", F.ntile(parts).over(Window.orderBy("msg_time")))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        ordered.where(F.col("piece") == i + 1).drop("piece") \
            .coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, target):
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(target, os.path.basename(p) + f))


def test_restart_gives_the_same_result(spark):
    d = data_dir("odd")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pieces = _split_into_files(review_messages(spark, d), 4, f"{scratch}/pieces")
    src = f"{scratch}/src"
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    pout, pchk = f"{scratch}/pout", f"{scratch}/pchk"
    hout, hchk = f"{scratch}/hout", f"{scratch}/hchk"
    for i in range(4):
        _arrive(pieces[i:i + 1], src)
        stream = sj.read_stream(spark, src, sj.MESSAGE_SCHEMA, files_per_trigger=1)
        sj.ingest_messages(stream, out, chk)
        stream = sj.read_stream(spark, src, sj.MESSAGE_SCHEMA, files_per_trigger=1)
        sj.stream_phrase_counts(stream, pout, pchk)
        stream = sj.read_stream(spark, src, sj.MESSAGE_SCHEMA, files_per_trigger=1)
        sj.stream_hourly_counts(stream, hout, hchk)
    once = Counter(rows_of_spark(st.stream_message_ingest(spark, d)))
    assert Counter(rows_of_spark(sj.kept_messages(spark, out))) == once
    once_counts = Counter(rows_of_spark(st.stream_phrase_counts(spark, d)))
    assert Counter(rows_of_spark(sj.phrase_counts_of_records(spark, pout))) == once_counts
    # the live table, updated batch by batch, ends at the same counts
    assert Counter(rows_of_spark(sj.live_phrase_counts(spark, pout))) == once_counts
    final = Counter(rows_of_spark(sj.hourly_counts(spark, hout)))
    assert final == Counter(rows_of_spark(st.stream_hourly_counts(spark, d)))
    # windows emitted as they closed carry their final counts
    closed = Counter(rows_of_spark(sj.closed_windows(spark, hout)))
    assert closed and not (closed - final)


def test_phrase_counts_match_batch(spark):
    d = data_dir("odd")
    want = Counter(tuple(r) for r in duck_for(d).execute(st.STREAM_PHRASE_COUNTS_SQL).fetchall())
    assert Counter(rows_of_spark(st.stream_phrase_counts(spark, d))) == want


def test_hourly_counts_match_batch(spark):
    d = data_dir("odd")
    want = Counter(tuple(r) for r in duck_for(d).execute(st.STREAM_HOURLY_COUNTS_SQL).fetchall())
    assert Counter(rows_of_spark(st.stream_hourly_counts(spark, d))) == want


def test_page_stream_equals_batch_dedupe(spark):
    d = data_dir("odd")
    got = Counter(rows_of_spark(st.stream_page_extract(spark, d)))
    want = Counter(rows_of_spark(ij.dedupe_recrawled_reviews(spark, d)))
    assert got == want and len(got) > 0


def test_page_stream_restarts_over_arriving_fetches(spark):
    d = data_dir("odd")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages = spark.read.parquet(os.path.join(d, "review_pages.parquet"))
    ordered = pages.withColumn("piece", F.ntile(3).over(Window.orderBy("fetched_at")))
    src, out, chk = f"{scratch}/src", f"{scratch}/out", f"{scratch}/chk"
    for i in range(3):
        path = f"{scratch}/pieces/part{i}"
        ordered.where(F.col("piece") == i + 1).drop("piece").coalesce(1).write.parquet(path)
        _arrive([path], src)
        sj.extract_page_stream(sj.read_stream(spark, src, sj.PAGE_SCHEMA,
                                              files_per_trigger=1), out, chk)
    got = Counter(rows_of_spark(sj.kept_page_reviews(spark, out)))
    assert got == Counter(rows_of_spark(ij.dedupe_recrawled_reviews(spark, d)))


def test_message_quarantine_keeps_every_rejected_message(spark):
    d = data_dir("odd")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(d, "review_messages.parquet")
    stream = sj.read_stream(spark, d, sj.MESSAGE_SCHEMA,
                            name_pattern=os.path.basename(src))
    sj.ingest_messages(stream, f"{scratch}/out", f"{scratch}/chk")
    con = duck_for(d)
    total = con.execute("SELECT count(*) FROM review_messages").fetchone()[0]
    clean = con.execute("SELECT count(*) FROM (" + ij.NORMALIZE_MESSAGES_SQL + ")").fetchone()[0]
    rejected = sj.quarantined_messages(spark, f"{scratch}/out")
    assert rejected.count() == total - clean
    assert rejected.where(F.col("reason").isNull()).count() == 0

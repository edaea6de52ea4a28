"""Complaint surge alerts, against SQL, hand-made reviews and late arrivals."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aerolens.plans import streams as st
from aerolens.sources.tables import review_messages
from aerolens.streaming import jobs as sj
from aerolens.streaming import surges
from tests.conftest import assert_same_rows, data_dir, duck_for, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_sql(spark, folder):
    path = data_dir(folder)
    assert_same_rows(st.complaint_surge_alerts(spark, path), duck_for(path), st.COMPLAINT_SURGE_ALERTS_SQL)


def alerts_of(spark, complaints):
    """Places of the alerts for made-up reviews, one every 25 minutes."""
    rows = spark.createDataFrame([(i, c == "x") for i, c in enumerate(complaints)], "i long, complaint boolean").selectExpr(
        "'a' airline", "timestamp_ntz'2024-01-01 00:00:00' + i * interval '25' minute msg_time", "0 topic_partition",
        "i msg_offset", "complaint")
    return [tuple(r) for r in surges.surge_alerts(rows).orderBy("msg_offset").select(
        "msg_offset", "n_complaints", "earlier_share").collect()]


def test_share_must_be_clearly_higher(spark):
    # After 30 reviews 3 of the latest 10 are complaints and 4 of 20 before: exactly 1.5 times as many.
    assert alerts_of(spark, "xxxx" + "." * 16 + "xxx" + "." * 7) == []
    assert alerts_of(spark, "xxxx" + "." * 16 + "xxxx" + "." * 6) == [(25, 4, 0.25)]


def test_a_surge_gives_one_alert_and_needs_ten_earlier_reviews(spark):
    assert alerts_of(spark, "." * 9 + "x" * 10) == []
    assert alerts_of(spark, "." * 10 + "x" * 10) == [(19, 10, 0.0)]


def test_late_reviews_correct_earlier_alerts(spark):
    path = data_dir("sf0.01")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    messages = review_messages(spark, path)
    # Every third message comes last, however old it is.
    for part, rows in enumerate((messages.where("msg_offset % 3 <> 0"), messages.where("msg_offset % 3 = 0"))):
        rows.coalesce(1).write.parquet(f"{scratch}/part{part}")
    os.makedirs(f"{scratch}/src")
    seen = []
    for part in range(2):
        for name in os.listdir(f"{scratch}/part{part}"):
            if name.endswith(".parquet"):
                os.link(f"{scratch}/part{part}/{name}", f"{scratch}/src/{part}-{name}")
        stream = sj.read_stream(spark, f"{scratch}/src", sj.MESSAGE_SCHEMA, files_per_trigger=1)
        surges.watch_complaints(stream, f"{scratch}/out", f"{scratch}/chk")
        seen.append(Counter(rows_of_spark(surges.current_alerts(spark, f"{scratch}/out"))))
    whole = Counter(rows_of_spark(st.complaint_surge_alerts(spark, path)))
    assert seen[1] == whole and seen[0] - whole


def test_no_messages_no_alerts(spark):
    assert surges.current_alerts(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")).count() == 0


def test_filtered_records_parse_each_message_once(spark):
    from aerolens.operators.ingest import message_records
    rows = message_records(review_messages(spark, data_dir("sf0.001"))).where(F.col("reason").isNull())
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1

"""Streaming jobs run over the stored topic and page tables until caught up.

Each job keeps its output and progress in a folder of its own per data folder.
A call processes what has arrived since the last one, in this session or an
earlier one, and returns the final result read from the stored output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aerolens.plans.ingest import NORMALIZE_MESSAGES_SQL
from aerolens.sources.tables import table_path
from aerolens.storage import job_dir
from aerolens.streaming import jobs as sj
from aerolens.streaming import surges


def table_stream(spark: SparkSession, data_dir: str, table: str,
                 schema: str) -> DataFrame:
    """Stream an input table: its folder of files, or its single file."""
    path = table_path(data_dir, table)
    local = "://" not in path or path.startswith("file:")
    if local and os.path.isfile(path.removeprefix("file:")):
        return sj.read_stream(spark, data_dir, schema,
                              name_pattern=os.path.basename(path))
    return sj.read_stream(spark, path, schema)


def _folders(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    root = job_dir(spark, name, data_dir)
    return f"{root}/out", f"{root}/checkpoint"


def stream_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out, chk = _folders(spark, "message_ingest", data_dir)
    stream = table_stream(spark, data_dir, "review_messages",
                          sj.MESSAGE_SCHEMA)
    sj.ingest_messages(stream, out, chk)
    return sj.kept_messages(spark, out)


def stream_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, chk = _folders(spark, "message_phrases", data_dir)
    stream = table_stream(spark, data_dir, "review_messages",
                          sj.MESSAGE_SCHEMA)
    sj.stream_phrase_counts(stream, out, chk)
    return sj.phrase_counts_of_records(spark, out)


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, chk = _folders(spark, "message_hourly", data_dir)
    stream = table_stream(spark, data_dir, "review_messages",
                          sj.MESSAGE_SCHEMA)
    sj.stream_hourly_counts(stream, out, chk)
    return sj.hourly_counts(spark, out)


def stream_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    out, chk = _folders(spark, "page_stream", data_dir)
    stream = table_stream(spark, data_dir, "review_pages", sj.PAGE_SCHEMA)
    sj.extract_page_stream(stream, out, chk)
    return sj.kept_page_reviews(spark, out)


def complaint_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts where an airline's latest reviews hold clearly more complaints than before."""
    out, chk = _folders(spark, "complaint_surges", data_dir)
    stream = table_stream(spark, data_dir, "review_messages",
                          sj.MESSAGE_SCHEMA)
    surges.watch_complaints(stream, out, chk)
    return surges.current_alerts(spark, out)


# --- SQL statements of the final results -------------------------------------

# Clean messages, one per (airline key, payload): smallest (partition, offset).
STREAM_MESSAGE_INGEST_SQL = """
WITH recs AS (""" + NORMALIZE_MESSAGES_SQL + """),
keyed AS (
  SELECT r.*, m.msg_key, m.msg_time,
         row_number() OVER (PARTITION BY m.msg_key, m.payload
                            ORDER BY r.topic_partition, r.msg_offset) AS rn
  FROM recs r JOIN review_messages m USING (topic_partition, msg_offset)
)
SELECT topic_partition, msg_offset, msg_key AS airline, header, name, country,
       published_text, rating, verify, comment
FROM keyed WHERE rn = 1"""

STREAM_HOURLY_COUNTS_SQL = """
WITH kept AS (""" + STREAM_MESSAGE_INGEST_SQL + """)
SELECT k.airline, date_trunc('hour', m.msg_time) AS window_start, count(*) AS n,
       count(*) FILTER (WHERE k.verify = 'Trip Verified') AS n_verified
FROM kept k JOIN review_messages m USING (topic_partition, msg_offset)
GROUP BY 1, 2"""

STREAM_PHRASE_COUNTS_SQL = """
WITH kept AS (""" + STREAM_MESSAGE_INGEST_SQL + """),
complaints AS (
  SELECT trim(replace(comment, '|', ''), ' ') AS comment
  FROM kept WHERE verify = 'Trip Verified' AND rating < 5
),
keyword_forms AS (
  SELECT keyword, form FROM (VALUES
    ('service', 'service'), ('service', 'services'),
    ('seat', 'seat'), ('seat', 'seats'),
    ('food', 'food'), ('food', 'foods'),
    ('beverage', 'beverage'), ('beverage', 'beverages'),
    ('staff', 'staff'), ('staff', 'staffs')) AS t(keyword, form)
),
toks AS (
  SELECT string_split(lower(regexp_replace(comment, '[^a-zA-Z0-9 ]', '', 'g')),
                      ' ') AS tokens
  FROM complaints
),
pos AS (
  SELECT keyword, form, tokens, coalesce(list_position(tokens, form), 0) AS p
  FROM toks CROSS JOIN keyword_forms
)
SELECT keyword,
       CASE WHEN p = 0 THEN '0' WHEN p = 1 THEN NULL
            ELSE tokens[p - 1] || ' ' || form END AS phrase,
       count(*) AS n
FROM pos GROUP BY 1, 2"""


COMPLAINT_SURGE_ALERTS_SQL = """
WITH kept AS (""" + STREAM_MESSAGE_INGEST_SQL + """),
reviews AS (
  SELECT k.airline, m.msg_time, topic_partition, msg_offset,
         CASE WHEN k.rating < 5 THEN 1 ELSE 0 END AS bad
  FROM kept k JOIN review_messages m USING (topic_partition, msg_offset)
  WHERE k.verify = 'Trip Verified'
),
counted AS (
  SELECT *, row_number() OVER so_far AS place,
         sum(bad) OVER (so_far ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS latest,
         sum(bad) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 10 PRECEDING) AS earlier
  FROM reviews
  WINDOW so_far AS (PARTITION BY airline ORDER BY msg_time, topic_partition, msg_offset)
),
judged AS (
  SELECT *, place >= 20 AND 2 * latest * (place - 10) > 30 * earlier AS surge FROM counted
)
SELECT topic_partition, msg_offset, airline, msg_time AS alert_time,
       CAST(latest AS INTEGER) AS n_complaints, earlier / (place - 10) AS earlier_share
FROM judged
QUALIFY surge AND NOT coalesce(lag(surge) OVER (
  PARTITION BY airline ORDER BY msg_time, topic_partition, msg_offset), false)"""

"""Structured Streaming jobs over the scraped-item topic and fetched pages.

Sources are Parquet streams with declared schemas.  Every job keeps its
progress in a checkpoint folder, so a stopped job resumes exactly where it
left off, and writes each micro-batch to a folder named after the batch id.
A replayed batch (after a crash between writing and committing) rewrites the
same folder with the same rows, so nothing is counted twice.

* ``ingest_messages``  clean records and quarantined messages per batch; the
  kept review of a redelivered message is chosen when reading
  (``kept_messages``): the copy with the smallest (partition, offset).
* ``stream_phrase_counts``  a streaming aggregation of complaint phrases over
  de-duplicated messages, emitted in update mode, plus the record store the
  final counts come from.
* ``stream_hourly_counts``  per airline and hour of message time, with a
  four-day watermark; each window is emitted once the watermark passes it,
  and final counts come from the stored records (``hourly_counts``).
* ``extract_page_stream``  page reviews per batch of fetches; re-fetched
  reviews collapse when reading (``kept_page_reviews``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.operators import base_tables as bt
from aerolens.operators import ingest as ig
from aerolens.operators import keywords as kw
from aerolens.sources.html_pages import extract_page_reviews

MESSAGE_SCHEMA = ("topic_partition INT, msg_offset BIGINT, msg_key STRING, "
                  "msg_time TIMESTAMP_NTZ, payload STRING")
PAGE_SCHEMA = ("page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, "
               "http_status INT, html STRING")

KEPT_MESSAGE_COLUMNS = ("topic_partition", "msg_offset", "airline", "header",
                        "name", "country", "published_text", "rating", "verify",
                        "comment")


def read_stream(spark: SparkSession, folder: str, schema: str,
                files_per_trigger: int | None = None,
                name_pattern: str | None = None) -> DataFrame:
    """A Parquet stream of the files arriving in ``folder``.

    ``name_pattern`` (a glob on file names) picks one data set's files when
    the folder holds several.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if name_pattern:
        reader = reader.option("pathGlobFilter", name_pattern)
    return reader.parquet(folder)


def message_key(df: DataFrame) -> DataFrame:
    """Adds ``message_key``: a digest of the airline key and the payload.

    Redeliveries share key and payload; the 256-bit digest stands for both
    in de-duplication state and stored records.
    """
    return df.withColumn("message_key", F.sha2(
        F.concat_ws("\u0000", F.col("msg_key"), F.coalesce("payload", F.lit(""))),
        256))


def write_records(df: DataFrame, path: str) -> None:
    """Store a batch's records, marked as staged or quarantined."""
    outcome = F.when(F.col("reason").isNull(), F.lit("staged")) \
               .otherwise(F.lit("quarantine"))
    (df.withColumn("outcome", outcome)
     .write.mode("overwrite").parquet(path))


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- messages to records -----------------------------------------------------

def ingest_messages(messages: DataFrame, out: str, checkpoint: str) -> None:
    """Append each batch's clean records and quarantined messages under ``out``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        recs = ig.message_records(message_key(batch)).drop("payload")
        write_records(recs, f"{out}/batch_id={batch_id}")

    run_until_caught_up(messages.writeStream.foreachBatch(write), checkpoint)


def kept_message_rows(spark: SparkSession, out: str, airlines: DataFrame | None = None) -> DataFrame:
    """The kept copy of each message, with its message time.

    ``airlines`` (``msg_key``) limits them to those airlines.
    """
    recs = spark.read.parquet(out).where(F.col("outcome") == "staged")
    if airlines is not None:
        recs = recs.join(airlines, "msg_key", "left_semi")
    best = F.min(F.struct("topic_partition", "msg_offset", "msg_key", "msg_time",
                          "header", "name", "country", "published_text", "rating",
                          "verify", "comment"))
    return (recs.groupBy("message_key").agg(best.alias("k"))
            .select("k.*").withColumnRenamed("msg_key", "airline"))


def kept_messages(spark: SparkSession, out: str) -> DataFrame:
    """One record per message kept: the smallest (partition, offset) of a key."""
    return kept_message_rows(spark, out).select(*KEPT_MESSAGE_COLUMNS)


def quarantined_messages(spark: SparkSession, out: str) -> DataFrame:
    return (spark.read.parquet(out).where(F.col("outcome") == "quarantine")
            .select("topic_partition", "msg_offset", "msg_key", "reason"))


# --- phrase counts -----------------------------------------------------------

def clean_message_stream(messages: DataFrame, delay: str) -> DataFrame:
    """Clean, de-duplicated records of a message stream.

    Message times carry no zone; they are read in the session time zone
    (UTC for the review topic) as ``event_time``.

    Redeliveries arrive within ``delay`` of each other in message time, so
    de-duplication state is kept for ``delay`` behind the latest message.
    """
    recs = (ig.message_records(message_key(messages))
            .where(F.col("reason").isNull())
            .withColumn("event_time", F.col("msg_time").cast("timestamp")))
    return (recs.withWatermark("event_time", delay)
            .dropDuplicatesWithinWatermark(["message_key"]))


def stream_phrase_counts(messages: DataFrame, out: str, checkpoint: str,
                         keywords=kw.CORE_KEYWORDS, delay: str = "4 days") -> None:
    """Keep complaint phrase counts current as messages arrive.

    The live query aggregates de-duplicated messages and writes each batch's
    updated counts (``{out}/live``; :func:`live_phrase_counts` reads the
    current table).  A second query stores the clean records of every batch
    (``{out}/records``); :func:`phrase_counts_of_records` counts the kept
    messages from them, which does not depend on how late a redelivery is.
    """
    recs = clean_message_stream(messages, delay)
    complaints = kw.verified_complaints(
        recs.select("rating", "verify",
                    bt.clean_comment(F.col("comment")).alias("comment")))
    counts = (kw.phrase_entries(complaints, keywords)
              .groupBy("keyword", "phrase").agg(F.count(F.lit(1)).alias("n")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/live/batch_id={batch_id}")

    run_until_caught_up(counts.writeStream.outputMode("update")
                        .foreachBatch(write), f"{checkpoint}/live")
    ingest_messages(messages, f"{out}/records", f"{checkpoint}/records")


def live_phrase_counts(spark: SparkSession, out: str) -> DataFrame:
    """The phrase counts table as the live query last updated it."""
    return latest_updates(spark, f"{out}/live", ["keyword", "phrase"], ["n"])


def phrase_counts_of_records(spark: SparkSession, out: str,
                             keywords=kw.CORE_KEYWORDS) -> DataFrame:
    """Phrase counts over the kept messages of the stored records."""
    kept = kept_message_rows(spark, f"{out}/records")
    complaints = kw.verified_complaints(
        kept.select("rating", "verify",
                    bt.clean_comment(F.col("comment")).alias("comment")))
    return kw.phrase_counts(complaints, keywords)


def latest_updates(spark: SparkSession, out: str, keys: list[str],
                   values: list[str]) -> DataFrame:
    """The last written value of each key across update batches."""
    ups = spark.read.parquet(out)
    last = F.max(F.struct("batch_id", *values))
    return (ups.groupBy(*keys).agg(last.alias("v"))
            .select(*keys, *[F.col(f"v.{v}").alias(v) for v in values]))


# --- hourly counts -----------------------------------------------------------

def stream_hourly_counts(messages: DataFrame, out: str, checkpoint: str,
                         delay: str = "4 days") -> None:
    """Reviews per airline and hour of message time, messages up to ``delay`` late.

    Two streaming queries share the source.  The live one counts
    de-duplicated messages per airline and hour with a ``delay`` watermark in
    append mode, so each window is written once, when the watermark passes
    its end (``{out}/closed``).  The other stores the clean records of every
    batch (``{out}/records``), from which :func:`hourly_counts` gives the
    final counts, each redelivered message counted once in the hour of its
    kept copy, including windows still open when the input ends.
    """
    recs = clean_message_stream(messages, delay)
    counts = (recs.groupBy(F.col("msg_key").alias("airline"),
                           F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(F.col("verify") == ig.VERIFIED).alias("n_verified"))
              .select("airline",
                      F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      "n", "n_verified"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/closed/batch_id={batch_id}")

    run_until_caught_up(counts.writeStream.outputMode("append").foreachBatch(write),
                        f"{checkpoint}/closed")
    ingest_messages(messages, f"{out}/records", f"{checkpoint}/records")


def closed_windows(spark: SparkSession, out: str) -> DataFrame:
    """Windows the live query has emitted so far."""
    return spark.read.parquet(f"{out}/closed").drop("batch_id")


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """Final counts per airline and hour from the stored records."""
    kept = kept_message_rows(spark, f"{out}/records")
    return (kept.groupBy("airline",
                         F.date_trunc("hour", F.col("msg_time")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("verify") == ig.VERIFIED).alias("n_verified")))


# --- pages -------------------------------------------------------------------

def extract_page_stream(pages: DataFrame, out: str, checkpoint: str) -> None:
    """Extract and clean the reviews of each batch of fetched pages."""
    def write(batch: DataFrame, batch_id: int) -> None:
        recs = ig.page_records(extract_page_reviews(batch))
        times = batch.select("page_id", "fetched_at")
        write_records(recs.join(times, "page_id"), f"{out}/batch_id={batch_id}")

    run_until_caught_up(pages.writeStream.foreachBatch(write), checkpoint)


def kept_page_reviews(spark: SparkSession, out: str) -> DataFrame:
    """Page reviews with re-fetched copies collapsed (latest fetch kept)."""
    recs = spark.read.parquet(out).where(F.col("outcome") == "staged")
    return ig.dedupe_reviews(recs)

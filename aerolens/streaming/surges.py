"""Alerts when an airline's latest reviews hold clearly more complaints than before.

Every batch of messages is stored, then the airlines in it are looked at again:
reviews may arrive late and push themselves in front of others, which changes
alerts that were raised already.  The alerts of an airline are those written
with the last batch that named it, so corrections replace them and a batch that
runs again leaves no second copy.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.operators.ingest import VERIFIED, message_records
from aerolens.streaming.jobs import kept_message_rows, message_key, run_until_caught_up, write_records

ALERT_SCHEMA = ("topic_partition int, msg_offset bigint, airline string, alert_time timestamp_ntz, "
                "n_complaints int, earlier_share double")


def surge_alerts(reviews: DataFrame, latest: int = 10, factor: tuple[int, int] = (3, 2)) -> DataFrame:
    """Reviews at which an airline's complaints begin to surge.

    ``reviews`` has ``airline``, ``msg_time``, ``topic_partition``,
    ``msg_offset`` and ``complaint``.  In that order, the ``latest`` reviews are
    compared with all before them, of which there must be as many at least.
    There is a surge if their share of complaints is more than ``factor`` (a
    fraction) times the earlier share; an alert is its first review.

    Reviews are numbered within each hour and the hours added up, so that no
    task has to put all reviews of a large airline in order.  The complaints
    before the latest reviews then stand ``latest`` places back.
    """
    timed = reviews.withColumns({"hour": F.date_trunc("hour", F.col("msg_time")), "bad": F.col("complaint").cast("long")})
    before = Window.partitionBy("airline").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = timed.groupBy("airline", "hour").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("n_bad")).select(
        "airline", "hour", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("n", "n_bad")))
    within = Window.partitionBy("airline", "hour").orderBy("msg_time", "topic_partition", "msg_offset")
    numbered = timed.select("*", F.row_number().over(within).alias("nth"),
                            F.sum("bad").over(within).alias("bad_here")).join(hours, ["airline", "hour"]).select(
        "airline", "msg_time", "topic_partition", "msg_offset", "bad", (F.col("n") + F.col("nth")).alias("place"),
        (F.col("n_bad") + F.col("bad_here")).alias("total"))
    back = numbered.select("airline", (F.col("place") + latest).alias("place"), F.col("total").alias("earlier"),
                           F.col("bad").alias("earlier_bad"))
    above, below = factor

    def surges(count, total, earlier):
        """The latest of ``count`` reviews, ``total`` complaints, surge over ``earlier`` ones."""
        return (count >= 2 * latest) & (below * (total - earlier) * (count - latest) > above * latest * earlier)

    place, total, earlier = F.col("place"), F.col("total"), F.col("earlier")
    return (numbered.join(back, ["airline", "place"])
            .where(surges(place, total, earlier)
                   & ~surges(place - 1, total - F.col("bad"), earlier - F.col("earlier_bad")))
            .select("topic_partition", "msg_offset", "airline", F.col("msg_time").alias("alert_time"),
                    (total - earlier).cast("int").alias("n_complaints"),
                    (earlier.cast("double") / (place - latest)).alias("earlier_share")))


def watch_complaints(messages: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the alerts under ``out`` current as messages arrive."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_records(message_records(message_key(batch)).drop("payload"), f"{out}/records/batch_id={batch_id}")
        named = spark.read.parquet(f"{out}/records/batch_id={batch_id}").select("msg_key").distinct()
        kept = kept_message_rows(spark, f"{out}/records", named).where(F.col("verify") == VERIFIED)
        alerts = surge_alerts(kept.withColumn("complaint", F.coalesce(F.col("rating") < 5, F.lit(False))))
        alerts.write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")
        # Written last: until then the airlines keep their earlier alerts.
        named.write.mode("overwrite").parquet(f"{out}/watched/batch_id={batch_id}")

    run_until_caught_up(messages.writeStream.foreachBatch(write), checkpoint)


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts as they stand after the last batch; none before the first."""
    try:
        watched = spark.read.parquet(f"{out}/watched")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ALERT_SCHEMA)
    last = watched.groupBy(F.col("msg_key").alias("airline")).agg(F.max("batch_id").alias("batch_id"))
    alerts = spark.read.schema(f"{ALERT_SCHEMA}, batch_id int").parquet(f"{out}/alerts")
    return alerts.join(last, ["airline", "batch_id"]).select(*(c.split()[0] for c in ALERT_SCHEMA.split(", ")))

"""Neighbours and running totals over a whole table in the order of a key,
without gathering its rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.tables import stored


def in_order(rows: DataFrame, key: str, size: str) -> DataFrame:
    """``key``, ``previous`` (the next smaller key) and ``before`` (the sum of
    ``size`` over all smaller keys), for distinct keys.

    The smallest key has a null ``previous``.  The rows are cut into ranges of
    the key; only one row per range is put in order in a single task, and the
    result does not depend on where the cuts fall.
    """
    ranges = stored(rows.select(F.col(key).alias("key"), F.col(size).alias("size"))
                    .repartitionByRange("key")
                    .select("*", F.spark_partition_id().alias("part")), "ordering")
    parts = Window.orderBy("part")
    ends = ranges.groupBy("part").agg(F.max("key").alias("last"), F.sum("size").alias("all")).select(
        "part", F.lag("last").over(parts).alias("last"), (F.sum("all").over(parts) - F.col("all")).alias("all"))
    within = Window.partitionBy("part").orderBy("key")
    return ranges.select("part", "key", F.lag("key").over(within).alias("left"),
                         (F.sum("size").over(within) - F.col("size")).alias("sum")).join(
        ends, "part").select(F.col("key").alias(key), F.coalesce("left", "last").alias("previous"),
                             (F.col("sum") + F.col("all")).alias("before"))

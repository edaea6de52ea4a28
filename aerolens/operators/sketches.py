"""Approximate summaries: distinct counts, quantiles and frequent phrases.

These trade exactness for bounded memory per group, so a hot airline or a
very common phrase never gathers its rows in one place:

* distinct reviewers per airline with HyperLogLog++ (``approx_count_distinct``)
* rating quantiles per group with Spark's ``percentile_approx`` summaries
* frequent phrases with a count-min sketch built from DataFrame aggregations;
  the sketch has ``depth * width`` cells however many entries there are, so
  joining it to the candidate phrases is a broadcast of a bounded table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: str, value: Column,
                    rsd: float = 0.01, name: str = "approx_n") -> DataFrame:
    """Estimated distinct ``value`` per ``group`` (relative std. error ``rsd``)."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(value, rsd).cast("long").alias(name))


def approx_quantiles(df: DataFrame, keys: list[str], value: str,
                     probabilities: dict[str, float], accuracy: int = 10000,
                     ) -> DataFrame:
    """Count and approximate quantiles of ``value`` per group.

    The rank error of each quantile is at most ``n / accuracy``.
    """
    probs = list(probabilities.values())
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, probs, accuracy).alias("q"))
    return agg.select(*keys, "n", *[
        F.col("q")[i].cast("int").alias(name)
        for i, name in enumerate(probabilities)])


def heavy_hitters(items: DataFrame, item: str, share: float,
                  tracked: int = 10_000) -> DataFrame:
    """Items that may make up ``share`` of all entries, with estimated counts.

    One pass with the frequent-items sketch of Spark, which keeps ``tracked``
    items at most.  Estimates never fall below the true count, so every item
    with that share is returned.  Returns ``item`` and ``approx_n``.
    """
    most = math.ceil(1 / share) + 1
    found = items.agg(F.count(F.lit(1)).alias("total"),
                      F.expr(f"approx_top_k(`{item}`, {most}, {max(tracked, most)})").alias("top"))
    return (found.select("total", F.inline("top").alias("item", "approx_n"))
            .where(F.col("approx_n") >= F.lit(share) * F.col("total"))
            .select("item", "approx_n"))

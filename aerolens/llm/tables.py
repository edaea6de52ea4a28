"""Helpers shared by the corpus operators: inputs, stored steps, components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.storage import stored


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id that ``links`` names.

    ``links`` has two columns of ids, one row per undirected link; repeated
    rows, self-links and rows with a null id are harmless.  Returns ``node``
    and ``component``; ids without a link to another id are left out.

    Alternates two steps until the links no longer change: every node points
    its larger neighbours at its smallest one, then points all its smaller
    neighbours at the smallest.  Trees collapse into stars in a number of
    passes that grows with the logarithm of the links.  Minima are stored
    before they are joined back, so that a node with very many neighbours is
    a skewed join that Spark splits.
    """
    a, b = links.columns
    edges = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where("a > b").distinct(), "components")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] == 0 or state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
        both = edges.union(edges.select("b", "a"))
        low = stored(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low")),
                     "components")
        upper = stored(both.where("b > a").join(low, "a")
                       .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(),
                       "components")
        low = stored(upper.groupBy("a").agg(F.min("b").alias("low")), "components")
        edges = stored(
            upper.join(low, "a").where("b > low").select(F.col("b").alias("a"), "low")
            .union(low).distinct().toDF("a", "b"), "components")

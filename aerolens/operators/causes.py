"""What goes with bad ratings: words of complaints, and effects held apart.

* ``word_contrast`` compares how often each word occurs in complaints and in
  all reviews.
* ``rating_effects`` fits one additive effect per term (an airline, a cabin, a
  kind of traveller, a complaint keyword) by least squares, so that each is
  told with the others held equal.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.functions.text import comment_tokens
from aerolens.storage import cut_lineage

TERMS = "array<struct<factor:string,level:string>>"


def review_totals(reviews: DataFrame, threshold: int = 5) -> Column:
    """Number of ``reviews`` and of ``complaints`` among them, as one scalar."""
    return reviews.select(F.struct(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("rating") < threshold).alias("complaints"))).scalar()


def word_contrast(reviews: DataFrame, totals: Column, threshold: int = 5) -> DataFrame:
    """Per word, the reviews and complaints that have it, and its lift.

    A word counts once per review.  ``lift`` is the word's share of complaints
    over its share of all reviews: above 1 it leans towards complaints.  It is
    NULL when there are no complaints.
    """
    words = F.filter(F.array_distinct(comment_tokens("comment")), lambda w: w != "")
    counts = (reviews.select("rating", F.explode(words).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n_reviews"),
                                   F.count_if(F.col("rating") < threshold).alias("n_complaints")))
    return counts.select("word", "n_reviews", "n_complaints", (
        F.try_divide(F.col("n_complaints").cast("double"), totals["complaints"])
        / (F.col("n_reviews") / totals["reviews"])).alias("lift"))


def review_terms(keywords: Sequence[str]) -> Column:
    """The terms that hold for a review with its trip and comment columns.

    The comment is split into tokens once, not again for every keyword: they are
    bound to the variable of a function over a list of one.
    """
    term = lambda factor, level: F.struct(F.lit(factor).alias("factor"), level.alias("level"))
    named = [term(c, F.col(c)) for c in ("airline", "seat_type", "traveller_type")]

    def held(tokens: Column) -> Column:
        said = [term("keyword", F.when(F.arrays_overlap(tokens, F.array(F.lit(k), F.lit(k + "s"))), F.lit(k)))
                for k in keywords]
        return F.filter(F.array(*named, *said), lambda t: t["level"].isNotNull())

    return F.transform(F.array(comment_tokens("comment")), held)[0].cast(TERMS)


def rating_effects(reviews: DataFrame) -> DataFrame:
    """Effect of every term on ``rating``, with the others held equal.

    ``reviews`` has ``rating`` and ``terms``.  The effects and a common base
    minimise the squared errors plus the squared effects.  Reviews with equal
    terms are summed first, then the sums of every two terms that occur
    together.  Only these reach the driver: their number follows the airlines,
    cabins and kinds of traveller, not the reviews.
    """
    base = F.array(F.struct(F.lit("").alias("factor"), F.lit("").alias("level"))).cast(TERMS)
    alike = cut_lineage(reviews.groupBy("terms").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating"))
        .withColumn("terms", F.concat(base, "terms")))
    each = alike.select("terms", "n", "rating", F.explode("terms").alias("a"))
    sums = each.groupBy("a").agg(F.sum("n").alias("n"), F.sum("rating").alias("rating")).orderBy("a").collect()
    pairs = each.select("n", "a", F.explode("terms").alias("b")).groupBy("a", "b").agg(
        F.sum("n").alias("n")).collect()
    place = {row["a"]: i for i, row in enumerate(sums)}
    together = np.diag([float(row["a"]["factor"] != "") for row in sums])
    for row in pairs:
        together[place[row["a"]], place[row["b"]]] += row["n"]
    effects = np.linalg.solve(together, np.array([float(row["rating"]) for row in sums])) if sums else []
    return reviews.sparkSession.createDataFrame(
        [(*row["a"], row["n"], float(effect)) for row, effect in zip(sums, effects, strict=True)
         if row["a"]["factor"] != ""], "factor string, level string, n bigint, effect double")

"""How an airline's ratings stood when a review was written, and when they turned.

Both work on totals per airline and day or month.  These are few however many
reviews there are, so running over them in order is cheap, and an airline with a
third of all reviews costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Splits whose sums of squares differ by less than this share of the whole count as equal.
TIE = 1e-9


def published_on(dates: DataFrame) -> Column:
    """The publication date, NULL where the parts are missing or no day of the calendar."""
    two = lambda c: F.lpad(dates[c].cast("string"), 2, "0")
    year = F.when(dates["review_year"] < 1000, F.lpad(dates["review_year"].cast("string"), 4, "0")).otherwise(
        dates["review_year"].cast("string"))
    return F.concat(year, F.lit("-"), two("review_month"), F.lit("-"), F.when(
        dates["review_day"] < 100, two("review_day"))).try_cast("date")


def rating_before(reviews: DataFrame) -> DataFrame:
    """The mean rating of each review's airline on all earlier days.

    ``reviews`` has ``review_id``, ``airline``, ``published_on`` and
    ``rating``.  Reviews of the same day do not count, so their order does not
    matter.  ``gap`` is how far the review lies above that mean.
    """
    earlier = Window.partitionBy("airline").orderBy("published_on").rowsBetween(Window.unboundedPreceding, -1)
    days = (reviews.groupBy("airline", "published_on")
            .agg(F.count("rating").alias("n"), F.sum("rating").alias("total"))
            .select("airline", "published_on", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                    F.sum("total").over(earlier).alias("total")))
    mean = F.try_divide(F.col("total").cast("double"), F.col("n_before"))
    return (reviews.join(days, ["airline", "published_on"])
            .select("review_id", "airline", "published_on", "rating", "n_before", mean.alias("avg_before"),
                    (F.col("rating") - mean).alias("gap")))


def turning_points(reviews: DataFrame) -> DataFrame:
    """The month that splits each airline's ratings into the two most even parts.

    ``reviews`` has ``airline``, ``review_year``, ``review_month`` and
    ``rating``, none of them NULL.  The split leaves the least sum of squared
    differences from the mean of each side; the earliest of equally good months
    wins.  ``explained`` is the share of the whole sum that the split takes away,
    NULL if all ratings are equal.  Airlines with one month only are left out.

    The sum that a split takes away is ``(n1 * s2 - n2 * s1)^2 / (n1 * n2 * n)``
    for counts ``n`` and totals ``s``; whole numbers up to the division keep it exact.
    """
    big = lambda c: c.cast("decimal(19,0)")
    months = reviews.groupBy("airline", "review_year", "review_month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.sum(F.col("rating") * F.col("rating")).alias("q"))
    whole = Window.partitionBy("airline")
    earlier = whole.orderBy("review_year", "review_month").rowsBetween(Window.unboundedPreceding, -1)
    sides = months.select(
        "airline", "review_year", "review_month", F.sum("n").over(earlier).alias("n1"), F.sum("s").over(earlier).alias("s1"),
        *(F.sum(c).over(whole).alias(c) for c in "nsq")).where("n1 IS NOT NULL").withColumns(
        {"n2": F.col("n") - F.col("n1"), "s2": F.col("s") - F.col("s1")})
    apart = (big(F.col("n1")) * big(F.col("s2")) - big(F.col("n2")) * big(F.col("s1"))).cast("double")
    unsplit = (big(F.col("n")) * big(F.col("q")) - big(F.col("s")) * big(F.col("s"))).cast("double") / F.col("n")
    gains = sides.withColumns({
        "gain": apart * apart / F.col("n1") / F.col("n2") / F.col("n"), "unsplit": unsplit})
    best = gains.withColumn("best", F.max("gain").over(whole)).where(
        (F.col("gain") == F.col("best")) | (F.col("best") - F.col("gain") < TIE * F.col("unsplit")))
    turn = F.min_by(F.struct("review_year", "review_month", "n1", "s1", "n2", "s2", "gain", "unsplit"),
                    F.struct("review_year", "review_month"))
    return best.groupBy("airline").agg(turn.alias("t")).select(
        "airline", F.col("t.review_year").alias("turn_year"), F.col("t.review_month").alias("turn_month"),
        F.col("t.n1").alias("n_before"), F.col("t.n2").alias("n_after"),
        (F.col("t.s1") / F.col("t.n1")).alias("avg_before"), (F.col("t.s2") / F.col("t.n2")).alias("avg_after"),
        F.try_divide("t.gain", "t.unsplit").alias("explained"))

"""How each airline's satisfaction changed with every staging run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.operators.base_tables import date_parts
from aerolens.operators.facts import VERIFIED
from aerolens.operators.merging import IDENTITY

COUNTS = ("n_reviews", "n_new", "n_updated", "n_rated", "n_good")


def run_changes(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """What each run of ``incoming`` changes in an airline's counts.

    ``current`` is the merged table before these runs, NULL-free in
    ``staged_at``, and both have its columns.  Every run leaves a review in the
    version staged last, then with the largest ``review_id``.  Returns
    ``airline``, ``staged_at`` and by how much each of ``COUNTS`` grows or
    shrinks; ``n_new`` and ``n_updated`` count the reviews of the run itself.
    """
    version = F.struct("staged_at", "review_id", "verify", "rating")
    staged = incoming.groupBy(*IDENTITY, F.col("staged_at").alias("run")).agg(F.max(version).alias("version"))
    if current is not None:
        before = current.join(incoming.select(*IDENTITY).distinct().toDF(*(f"_{c}" for c in IDENTITY)), [
            F.col(c).eqNullSafe(F.col(f"_{c}")) for c in IDENTITY], "left_semi")
        staged = staged.unionByName(before.select(
            *IDENTITY, F.lit(None).cast("timestamp_ntz").alias("run"), version.alias("version")))
    runs = Window.partitionBy(*IDENTITY).orderBy(F.col("run").asc_nulls_first())
    year = date_parts(F.col("published_text"))["review_year"]
    counted = lambda v, least: F.coalesce(
        (v["verify"] == VERIFIED) & (year > 2015) & (v["rating"] >= least), F.lit(False)).cast("long")
    merged = staged.withColumn("now", F.max("version").over(runs)).withColumn("was", F.lag("now").over(runs))
    known = F.col("was").isNotNull().cast("long")
    change = lambda least: F.sum(counted(F.col("now"), least) - counted(F.col("was"), least))
    return merged.where("run IS NOT NULL").groupBy("airline", F.col("run").alias("staged_at")).agg(
        F.sum(1 - known).alias("n_reviews"), F.sum(1 - known).alias("n_new"), F.sum(known).alias("n_updated"),
        change(0).alias("n_rated"), change(5).alias("n_good"))


def standing_after_runs(last: DataFrame | None, changes: DataFrame, runs: Sequence[datetime]) -> DataFrame:
    """Counts of every airline as they stand after each of ``runs``.

    ``last`` has the counts before them.  An airline has a row from its first
    review on, also for runs that brought it none.
    """
    times = F.array(*(F.lit(run.isoformat()).cast("timestamp_ntz") for run in sorted(runs)))
    start = changes.limit(0) if last is None else last.select(
        "airline", F.lit(None).cast("timestamp_ntz").alias("staged_at"), *COUNTS)
    known = start.unionByName(changes)
    grid = known.groupBy("airline").agg(F.min(F.coalesce("staged_at", F.lit("0001-01-01").cast("timestamp_ntz"))).alias("first")).select(
        "airline", F.explode(F.filter(times, lambda t: t >= F.col("first"))).alias("staged_at"))
    rows = grid.join(changes, ["airline", "staged_at"], "left").unionByName(start)
    so_far = Window.partitionBy("airline").orderBy(F.col("staged_at").asc_nulls_first())
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c)
    own = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return rows.select("staged_at", "airline", total("n_reviews"), own("n_new"), own("n_updated"),
                       total("n_rated"), total("n_good")).where("staged_at IS NOT NULL")

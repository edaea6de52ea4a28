"""Satisfaction as it stood after every staging run, to trace changed figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.operators.history import run_changes, standing_after_runs
from aerolens.plans.loads import STAGED_VERSIONS_SQL, merge_log, upsert_runs
from aerolens.sources.tables import staged_reviews
from aerolens.storage import cut_lineage, job_dir


def record_satisfaction(staged: DataFrame, path: str, runs_per_merge: int | None = None,
                        max_merges: int | None = None) -> DataFrame:
    """Merge pending runs into the table at ``path`` and store the figures of each.

    Runs are merged as in :func:`~aerolens.plans.loads.upsert_runs`.  Figures
    that are stored never change: a run that arrives after later ones is
    recorded as the table stands once it is merged.
    """
    spark = staged.sparkSession

    def record(current: DataFrame | None, incoming: DataFrame, version: int) -> None:
        changes = cut_lineage(run_changes(current, incoming))
        runs = [r[0] for r in changes.select("staged_at").distinct().collect()]
        last = None
        if version:
            stored = spark.read.parquet(f"{path}/figures/version={version - 1}")
            last = stored.groupBy("airline").agg(F.max_by(F.struct(stored.columns), "staged_at").alias("f")).select("f.*")
        standing_after_runs(last, changes, runs) \
            .write.mode("overwrite").parquet(f"{path}/figures/version={version}")

    upsert_runs(staged, path, runs_per_merge, max_merges, record)
    return read_history(spark, path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored figures of all merged runs: one row per run and airline."""
    versions = [r[0] for r in merge_log(spark, path).select("version").distinct().collect()]
    schema = ("staged_at timestamp_ntz, airline string, n_reviews long, n_new long, n_updated long, "
              "n_rated long, n_good long")
    rows = spark.read.schema(schema).parquet(*(f"{path}/figures/version={v}" for v in versions)) \
        if versions else spark.createDataFrame([], schema)
    return rows.withColumn("good_share", F.try_divide(F.col("n_good").cast("double"), F.col("n_rated")))


def satisfaction_history_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's satisfaction as it stood after every staging run."""
    return record_satisfaction(staged_reviews(spark, data_dir), job_dir(spark, "satisfaction_history", data_dir))


SATISFACTION_HISTORY_SQL = STAGED_VERSIONS_SQL + """,
standing AS (
  SELECT r.run, v.*, string_split(v.published_text, ' ')[3] AS year_text,
         row_number() OVER (PARTITION BY r.run, airline, name, published_text, header
                            ORDER BY staged_at DESC, review_id DESC) AS rn,
         min(staged_at) OVER (PARTITION BY r.run, airline, name, published_text, header) AS first_staged_at
  FROM (SELECT DISTINCT staged_at AS run FROM valid) r JOIN valid v ON v.staged_at <= r.run
),
counted AS (
  SELECT *, rating IS NOT NULL AND verify = 'Trip Verified' AND regexp_full_match(year_text, '[0-9]+')
            AND TRY_CAST(year_text AS INTEGER) > 2015 AS rated
  FROM standing WHERE rn = 1
)
SELECT run AS staged_at, airline, count(*) AS n_reviews,
       count(*) FILTER (WHERE first_staged_at = run) AS n_new,
       count(*) FILTER (WHERE staged_at = run AND first_staged_at < run) AS n_updated,
       count(*) FILTER (WHERE rated) AS n_rated,
       count(*) FILTER (WHERE rated AND rating >= 5) AS n_good,
       CAST(count(*) FILTER (WHERE rated AND rating >= 5) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE rated), 0) AS good_share
FROM counted GROUP BY run, airline"""

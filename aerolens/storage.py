"""Where jobs keep their stored tables, progress and lineage cuts.

Stored outputs live under a shared folder that every executor can reach.  The
folder is the session's ``spark.checkpoint.dir`` (or the checkpoint directory
already set on the SparkContext); a cluster names it, and local runs and tests
set one themselves before calling the jobs.  A local-mode session without
one gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Taken from the session's ``spark.checkpoint.dir`` (or the checkpoint
    directory already set on the SparkContext).  A local-mode session
    without one gets a fresh folder of its own, since its executors share
    the machine; anywhere else a missing setting raises ``RuntimeError``.
    """
    sc = _context(spark)
    found = sc.getCheckpointDir() if sc is not None else None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and sc is not None:
        found = sc.getConf().get("spark.checkpoint.dir", None)
    if not found and sc is not None and sc.master.startswith("local"):
        found = tempfile.mkdtemp(prefix="aerolens-")
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "stored tables and checkpoints")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """The folder of job ``name``, the same in every session.

    Lies under the configured ``spark.checkpoint.dir``; Spark's own checkpoint
    directory has a new random name in each session, so outputs and progress
    stored there would be lost to the next one.
    """
    shared = shared_dir(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or shared
    return f"{root.rstrip('/')}/aerolens/{name}"


def job_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder where job ``name`` keeps its progress on one data folder."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return output_dir(spark, f"{name}/{source}")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/aerolens/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the shared storage and read back.

    The plan behind it runs once, later steps start from the written files,
    and the loss of an executor loses nothing.  An empty table keeps its
    columns.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Uses a reliable checkpoint, so the data survives the loss of executors,
    and later stages do not recompute the plan behind it.  The rows are
    persisted while the checkpoint is written, so the plan runs once rather
    than once to count and again to write.
    """
    shared_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


TABLE_DATABASE = "aerolens"


def table_name(spark: SparkSession, name: str) -> str:
    """Qualified name of stored table ``name`` in the package's own database.

    The database lives under the shared folder and is created on first use,
    so dropping and recreating stored tables never touches tables of other
    databases.
    """
    location = f"{shared_dir(spark)}/aerolens/warehouse"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {TABLE_DATABASE} "
              f"LOCATION '{location}'")
    return f"{TABLE_DATABASE}.{name}"

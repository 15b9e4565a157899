"""Run folders for the tables a job writes.

Jobs write their intermediate and final tables (cleaned returns, models,
flag logs, summaries) under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``. Writing a table and reading it back also cuts the
lineage, so a lost executor only recomputes from the last written table.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_ROOT_NAME = "prodassure"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    The folder comes from the session (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh temporary folder, since a
    machine-local folder is not visible to a cluster's executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="prodassure-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused, never removed here."""
    return f"{shared_root(spark).rstrip('/')}/{_ROOT_NAME}/{job}-{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)

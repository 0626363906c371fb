"""Where jobs keep the datasets they write.

Jobs write under the folder named by ``spark.checkpoint.dir``, which a cluster
sets to shared storage.  When a local session leaves it unset (as in tests and
single-machine runs), a fresh temporary folder is made and set as the
session's checkpoint folder; on a cluster an unset folder is an error, since a
machine-local folder would not be visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "barlytics"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder if unset in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running write jobs")
    folder = tempfile.mkdtemp(prefix="barlytics-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable dataset path under the work folder, e.g. ``work_path(spark, "bars")``."""
    root = checkpoint_dir(spark).rstrip("/")
    return "/".join([root, WORK_SUBDIR, *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A path unique to this call, for scratch output of one run."""
    return work_path(spark, *parts, f"run-{uuid.uuid4().hex}")


def materialize(df, name: str = "table"):
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, but computes the input only
    once, and the written table survives the loss of any executor.
    """
    path = run_path(df.sparkSession, "materialized", name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

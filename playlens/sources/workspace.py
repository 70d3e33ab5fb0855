"""Shared folder for tables that jobs write: materialised stages, sinks, checkpoints.

On a cluster the folder must be visible to every executor, so it comes from
the session setting ``spark.checkpoint.dir``. Only a local-mode session
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if not conf and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(conf or tempfile.mkdtemp(prefix="playlens-"))
    return context.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/playlens/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage.

    Used where a stage is read more than once or must survive lost executors
    without recomputing its whole history.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)

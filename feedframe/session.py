"""Where jobs keep intermediate and staged data.

Jobs that must cut lineage, stage a write or keep streaming progress use a
folder below the session's checkpoint directory, which on a cluster is a
shared, durable location (HDFS, object store, shared volume).  On a cluster
the library never invents a folder: without a checkpoint directory it
stops with an error.  Only in local mode, where the driver's disk is the
only storage there is, a session without one gets a fresh folder in the
system's temporary directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, from the context or the setting."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root and sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir (or call "
            "sparkContext.setCheckpointDir) to a shared folder first"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint directory."""
    return f"{checkpoint_root(spark)}/feedframe/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder for ``job`` and read it back.

    Later steps start from the written table, so they neither repeat the work nor
    depend on executors that may be lost, and the planner knows the table's size.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` after making sure the session has a checkpoint directory."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()

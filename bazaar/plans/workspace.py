"""Where jobs write: a fresh folder per run under the cluster's shared checkpoint folder.

The shared folder is the one named by ``spark.checkpoint.dir`` (or set with
``SparkContext.setCheckpointDir``), so outputs and streaming checkpoints
survive the loss of any executor.  Only a local-mode session without one
(a test or a laptop) gets a new temporary folder; on a cluster a missing
setting is an error, since a machine-local folder would not survive.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode a new temporary one when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder: jobs write their outputs and checkpoints there")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bazaar-"))
    return sc.getCheckpointDir()


def split_outcomes(outcomes: DataFrame, path: str) -> DataFrame:
    """Write rows that a reader accepted and rejected in one pass to a new folder; return the accepted ones as written.

    The boolean column ``rejected`` becomes a folder level, so rejects lie
    under ``<path>/rejected=true`` and neither side reads the other's files.
    """
    outcomes.write.partitionBy("rejected").parquet(path)
    return outcomes.sparkSession.read.schema(outcomes.schema).parquet(path).filter(~F.col("rejected"))


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return os.path.join(shared_root(spark), "bazaar", f"{job}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and return the written table: computed once, safe from lost executors, of known size."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""The shared folder that jobs write intermediate and result tables into.

On a cluster this is the folder named by the session's checkpoint directory
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), which every executor
can reach.  Jobs never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class NoSharedFolderError(RuntimeError):
    """The session names no shared checkpoint folder."""


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    raise NoSharedFolderError(
        "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder "
        "that all executors share"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return os.path.join(shared_dir(spark), "seaward", f"{job}-{uuid.uuid4().hex}")

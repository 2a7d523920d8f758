"""Session construction for command-line runs and tests.

Operators never create a session; only entry points do.  The defaults keep adaptive
execution on (skew-join splitting, partition coalescing) and the web UI off.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    master: str | None = "local[*]",
    app_name: str = "seaward",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the seaward jobs.

    ``checkpoint_dir`` is only applied when the cluster names none: the shared folder
    set by the cluster always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir is not None and not spark.sparkContext.getCheckpointDir():
        if not spark.conf.get("spark.checkpoint.dir", None):
            spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark

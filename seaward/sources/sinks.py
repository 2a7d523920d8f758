"""Writers for result tables.

Every writer replaces its target whole (``overwrite``), so re-running a job after a
stop leaves the same content.  Replacing a Parquet folder is not atomic: readers should
not read a target while it is being rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet folder at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def quote_name(name: str) -> str:
    """A table or namespace name with each part quoted as an identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if it is missing, optionally at a given location."""
    statement = f"CREATE NAMESPACE IF NOT EXISTS {quote_name(namespace)}"
    if location is not None:
        statement += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(statement)


def write_table(df: DataFrame, table: str, namespace_location: str | None = None) -> None:
    """Replace the named table ``namespace.table`` with ``df``, creating the namespace
    if it is missing.

    The table's folder is named explicitly, as Spark then replaces whatever a stopped
    write has left there instead of refusing the location."""
    spark = df.sparkSession
    namespace, _, name = table.rpartition(".")
    if namespace:
        ensure_namespace(spark, namespace, namespace_location)
    folder = spark.catalog.getDatabase(namespace or spark.catalog.currentDatabase()).locationUri
    df.write.mode("overwrite").format("parquet").option("path", f"{folder}/{name}").saveAsTable(table)


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Replace ``path`` with ``df`` partitioned by ``column`` (one folder per value,
    nulls included).  A rebalance on ``column`` gathers each value into few tasks, and
    adaptive execution splits a value that is too large for one task, so a value
    holding a third of the rows is still written in parallel."""
    df.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(path)


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet folder at ``path``, or None when no write to it was completed: the
    marker that Spark adds at the end of a write must be there."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    files = marker.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return spark.read.parquet(path) if files.exists(marker) else None


def stored_or_built(spark: SparkSession, path: str, build) -> DataFrame:
    """Read the Parquet folder at ``path``; when it is missing, store ``build()`` there
    first.  Lets a restarted job reuse what an earlier run already stored."""
    stored = read_if_stored(spark, path)
    if stored is None:
        write_parquet(build(), path)
        stored = spark.read.parquet(path)
    return stored

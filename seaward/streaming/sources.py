"""Streaming reads of stored tables and the common sink patterns."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seaward.schema import TABLES
from seaward.sources.tables import table_path


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``, with the declared schema.

    The table is ``<name>.parquet``: a folder of part files, or a single file.  A stream
    reads folders only, so a single file is picked out of ``folder`` by its name;
    ``file_glob`` picks several instead."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    table = table_path(folder, name)
    if file_glob is None and is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", file_glob or f"{name}.parquet").parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path``, in whichever store Spark reads it from, is a folder."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(location) and store.getFileStatus(location).isDirectory()


def snapshot_sink(target: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that replaces ``target`` with each complete result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return write


def batch_folder_sink(
    target: str, transform: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that writes each micro-batch (optionally transformed) to
    ``target/batch_id=<n>`` in overwrite mode, so a replayed batch replaces itself."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform is not None else batch
        rows.write.mode("overwrite").parquet(os.path.join(target, f"batch_id={batch_id}"))

    return write


def run_until_caught_up(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str,
) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source
    allows, then stop; progress is kept in ``checkpoint``."""
    query = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def start_stream(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Run continuously, one micro-batch per ``processing_time``; progress and state are
    kept in ``checkpoint``, so stopping and starting again resumes where it left off.
    Returns the running query (stop it with ``query.stop()``)."""
    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(processingTime=processing_time)
        .start()
    )

"""Reading text tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seaward.sources.workspace import run_dir


def read_text_table(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """The stored table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def kept(df: DataFrame, step: str) -> DataFrame:
    """``df`` written to a fresh folder in the session's shared folder and read back.

    Cuts the lineage of a result that several later steps read: they scan the stored rows
    instead of computing them again, also after an executor is lost.
    """
    path = run_dir(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""A training corpus from raw documents: five stages, each over all that the one before kept.

Toxic documents go, then near duplicates but one of each group, then documents that hold a
benchmark item; secrets are blacked out, and the rest is mixed to the sources' target weights.
Each stage takes ``(spark, docs, tables_dir)`` and returns the documents with their columns; the
last leaves out those that the mix doesn't take and adds how many words it takes of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaward.llm.contamination import without_contamination
from seaward.llm.mixing import mixed_documents
from seaward.llm.near_duplicates import without_near_duplicates
from seaward.llm.secrets import redact
from seaward.llm.tables import kept, read_text_table
from seaward.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the sentence model, learnt from the labels table, doesn't find toxic."""
    return without_toxic(docs, read_text_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark table."""
    return without_contamination(docs, read_text_table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars``, if any, brought up to date."""
    clean = redact(docs)
    if "n_chars" not in docs.columns:
        return clean
    kind = docs.schema["n_chars"].dataType
    return clean.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind)))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with their size in words, their source's target and how
    many words the mix takes of them, repeats counted."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    docs = read_text_table(spark, tables_dir)
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

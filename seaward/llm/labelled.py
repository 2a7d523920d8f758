"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, of: int) -> Column:
    """A fixed, even split of documents by id: the CRC-32 of its text modulo ``of``."""
    return F.crc32(doc_id.cast("string")) % of


def held_out(doc_id: Column, of: int = 4) -> Column:
    """True for the documents kept aside to test a model; none is learnt from."""
    return F.coalesce(remainder(doc_id, of) == 2, F.lit(False))


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, y) of the documents to learn from; of repeated ids, one label counts."""
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return usable.groupBy("doc_id").agg(F.max(label).cast("double").alias("y"))

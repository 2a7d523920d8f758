"""Token counts kept up to date by changes instead of recounts.

Each change of a document adds signed numbers to the totals of its source, language and
tokenizer version: an insert adds, a delete subtracts, and a revised text does both.  A batch is
stored as its summed changes under its own name, so committing it again changes nothing.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How the byte-level rank files split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VERSION = "byte_bpe_50k"
KEYS = ("source", "lang", "tokenizer")
CHANGE = "batch long, source string, lang string, tokenizer string, documents long, tokens long"


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def count_tokens(docs: DataFrame, texts: Sequence[str], folder: str | None = None, version: str = VERSION) -> DataFrame:
    """``docs`` with the string columns ``texts`` replaced by their numbers of tokens.

    A null or empty text has none; a long one takes time in proportion to its length.  Other
    columns and repeated rows stay as they are.  ``folder`` holds the tokenizer's file and is
    ``TOKENIZER_DIR`` by default; only the driver reads it.
    """
    ranks = read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{version}.tiktoken"))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(version, pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        size = lambda text: len(encoding.encode_ordinary(text)) if text else 0
        for batch in batches:
            columns = [
                pa.array([size(text.as_py()) for text in column], pa.int64()) if name in texts else column
                for name, column in zip(batch.schema.names, batch.columns)
            ]
            yield pa.record_batch(columns, names=batch.schema.names)

    fields = [T.StructField(f.name, T.LongType()) if f.name in texts else f for f in docs.schema.fields]
    return docs.mapInArrow(counted, T.StructType(fields))


def signed_changes(changes: DataFrame, version: str = VERSION) -> DataFrame:
    """Signed numbers of documents and tokens, summed by source, lang and tokenizer.

    ``changes`` has source, lang, ``old_tokens`` and ``new_tokens``.  A null number means that
    there is no document: before an insert, or after a delete.  Null sources and languages are
    groups of their own.  Repeated rows are changes of documents of their own; an empty table
    changes nothing.  Each task sums its own rows first.
    """
    there = lambda tokens: F.col(tokens).isNotNull().cast("long")
    size = lambda tokens: F.coalesce(F.col(tokens), F.lit(0))
    return changes.groupBy("source", "lang", F.lit(version).alias("tokenizer")).agg(
        F.sum(there("new_tokens") - there("old_tokens")).alias("documents"), F.sum(size("new_tokens") - size("old_tokens")).alias("tokens")
    )


def commit(store: str, batch: int, changes: DataFrame) -> None:
    """Store the signed changes of batch number ``batch``; doing so again replaces them.

    The sums are few rows and go into one file, which appears whole or not at all.  A batch
    that a stop left out is simply committed again.
    """
    changes.select(*KEYS, "documents", "tokens").repartition(1).write.mode("overwrite").parquet(f"{store}/batch={batch}")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, lang and tokenizer over all batches of ``store``.
    Groups that have lost all documents are left out."""
    sums = spark.read.schema(CHANGE).parquet(store).groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents <> 0 OR tokens <> 0")

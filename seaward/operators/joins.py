"""Filters by lists of keys whose size isn't known in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_keys(big: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``big`` whose ``column`` equals a value of the one-column ``keys``.

    The plan is the same for lists of any size; adaptive execution picks the join by the
    bytes it measures."""
    return big.join(keys.toDF("_key").distinct(), F.col(column) == F.col("_key"), "left_semi")

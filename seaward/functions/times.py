"""Expressions on wall-clock times, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"


def micros(moment: str) -> Column:
    """A ``timestamp_ntz`` column as whole microseconds since 1970."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(moment))

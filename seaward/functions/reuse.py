"""Expressions that use a costly value several times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed a single time.

    Catalyst merges projections and moves filters below them by copying expressions; a value
    bound here stays one expression however often the body refers to it."""
    return F.transform(F.array(value), body)[0]

"""Display formats used by the route board."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(n: Column) -> Column:
    """Whole number with comma thousands separators, e.g. ``45,200``."""
    return F.format_number(n, 0)


def day_month_year(d: Column) -> Column:
    """Date as ``dd MMM yyyy`` with English month abbreviations, e.g. ``07 Apr 2025``."""
    return F.date_format(d, "dd MMM yyyy")

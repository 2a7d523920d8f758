"""Column expressions over text that stay inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: what separates words.
SPACES = "\t\n\x0b\x0c\r "


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; a null text has none."""
    spaced = F.coalesce(text, F.lit(""))
    for space in SPACES.replace(" ", ""):
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def count_of(text: Column, char: str) -> Column:
    """How often ``char`` occurs in ``text``."""
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]

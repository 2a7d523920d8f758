"""Port names in text, and whether plans written by a model keep to the routes they were given."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seaward import schema as S


def plain(text: str) -> str:
    """``text`` without case and accents, and with single spaces for all white space."""
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return re.sub(r"\s+", " ", bare.casefold())


@F.pandas_udf(T.StringType())
def plain_text(text: pd.Series) -> pd.Series:
    """``plain`` of each text; Spark has no function that takes accents off."""
    return text.map(plain, na_action="ignore")


def named_ports(text: Column, names: Sequence[str], form: Callable[[str], str] = str) -> Column:
    """The distinct names that occur in ``text`` with no letter or digit next to them, in code
    point order.  Case doesn't matter, every other character does.  Each name is looked for
    by itself, so one inside another is found too.  ``form`` brings names into the text's form."""
    found = []
    for name in sorted(set(names)):
        pattern = rf"(?iu)(?<![\p{{L}}\p{{N}}]){re.escape(form(name))}(?![\p{{L}}\p{{N}}])"
        found.append(F.when(F.regexp_like(text, F.lit(pattern)), F.lit(name)))
    return F.array_compact(F.array(*found)).cast("array<string>")


def plan_grounding_audit(drafted: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per plan that a model wrote: the ports it names from its context, the others it names
    (the hub itself aside), and whether it names the top route's destination or any.

    ``drafted`` is ``draft_plans`` output with its routes; ``names`` is the port list, which
    is short reference data."""
    written = drafted.filter(F.col("plan_source").isin(S.PRIMARY_MODEL, S.FALLBACK_MODEL))
    given = F.transform("routes", lambda route: route["destination_port"])
    ports = written.withColumn("_named", named_ports(F.col("routing_plan"), names)).select(
        "alert_id",
        "full_context",
        "plan_source",
        F.filter("_named", lambda port: F.coalesce(F.array_contains(given, port), F.lit(False))).alias("context_ports"),
        "_named",
        "affected_hub",
        F.get("routes", 0)["destination_port"].alias("_top"),
    )
    others = F.array_except("_named", "context_ports")
    return ports.select(
        "alert_id",
        "full_context",
        "plan_source",
        "context_ports",
        F.filter(others, lambda port: ~port.eqNullSafe(F.col("affected_hub"))).alias("other_ports"),
        F.coalesce(F.array_contains("context_ports", F.col("_top")), F.lit(False)).alias("names_top_port"),
        (F.size("context_ports") > 0).alias("grounded"),
    )

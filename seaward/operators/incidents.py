"""Alerts about one disruption, joined to incidents by the gaps between them.

Alerts raised within one slot of ``gap_hours`` always belong together, so each slot is first
reduced to its earliest and latest alert.  Only these few rows per hub and type are put in
order, however many alerts a hub has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.functions.times import micros
from seaward.operators.alerts import with_alert_fields
from seaward.operators.dedup import distinct_alerts


def alert_incidents(
    alerts: DataFrame, gap_hours: float = 24, hubs: Sequence[str] = S.HUB_KEYWORDS
) -> DataFrame:
    """Per incident: hub, disruption_type, detected_at, last_raised_at, alerts and sources.

    An alert continues the incident of the one before it, with the same hub and type, if it
    was raised at most ``gap_hours`` later.  Alerts without a known hub are left out.
    """
    gap = round(gap_hours * 3_600_000_000)
    rows = distinct_alerts(
        alerts.select("alert_id", "raised_at", "disruption_alert", "model_reply", "source")
    )
    known = with_alert_fields(rows, hubs).filter(F.col("affected_hub") != F.lit("Unknown"))
    group = ["hub", "disruption_type"]
    slots = (
        known.withColumn("_slot", F.floor(micros("raised_at") / F.lit(max(gap, 1))))
        .groupBy(F.col("affected_hub").alias("hub"), "disruption_type", "_slot")
        .agg(
            F.min("raised_at").alias("first"),
            F.max("raised_at").alias("last"),
            F.count(F.lit(1)).alias("n"),
            F.collect_set("source").alias("named"),
        )
    )
    in_order = Window.partitionBy(*group).orderBy("_slot")
    pause = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_order), F.col("first"))
    begins = F.coalesce(pause > F.lit(gap), F.lit(True))
    numbered = slots.withColumn("_begins", begins.cast("int")).withColumn(
        "_incident", F.sum("_begins").over(in_order)
    )
    return numbered.groupBy(*group, "_incident").agg(
        F.min("first").alias("detected_at"),
        F.max("last").alias("last_raised_at"),
        F.sum("n").alias("alerts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("named")))).alias("sources"),
    ).drop("_incident")

"""Triage of past alerts with only the shipments known on the day each was raised.

A shipment counts on a range of days: from the day after it was recorded until its departure
is out of the window.  So it adds its figures on the first day and takes them off after the
last one.  These changes are summed per route and day, and a running sum gives the routes of
any day.  Neither shipments nor days are paired with each other, and the rows that are put in
order number at most a few per route and calendar day, whatever the number of shipments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.functions.numeric import mean_bp_to_3, risk_bp
from seaward.operators.context import attach_routes, limit_context, route_context
from seaward.operators.dedup import distinct_shipments
from seaward.operators.joins import keep_keys
from seaward.operators.models import model_successes
from seaward.operators.planning import draft_plans, guardrail_passed
from seaward.operators.ranking import top_routes_per_hub
from seaward.operators.rollups import ROUTE_MEASURE_INPUTS
from seaward.operators.triage import classify_alerts

REPLAY_COLUMNS = [
    "alert_id",
    "as_of",
    "full_context",
    "disruption_type",
    "affected_hub",
    "routes",
    "route_count",
    "routing_plan",
    "plan_source",
    "guardrail_passed",
]

# Summed figures of a route: shipments, units and how many rows have any, basis points of
# risk and how many rows have a score, disrupted shipments.
_SUMS = ["_n", "_units", "_units_n", "_bp", "_bp_n", "_disrupted"]


def daily_changes(shipments: DataFrame, days: int = S.DEFAULT_DAYS) -> DataFrame:
    """Per route and day: by how much its figures change on that day."""
    once = distinct_shipments(
        shipments.select(*S.ROUTE_KEYS, *ROUTE_MEASURE_INPUTS, "departure_date", "recorded_at")
    )
    bp = risk_bp(F.col("route_risk_score"))
    counted = once.select(
        *S.ROUTE_KEYS,
        F.date_add(F.col("recorded_at").cast("date"), 1).alias("first"),
        F.date_add(F.col("departure_date"), int(days) + 1).alias("after"),
        F.lit(1).cast("long").alias("_n"),
        F.coalesce("units", F.lit(0)).alias("_units"),
        F.col("units").isNotNull().cast("long").alias("_units_n"),
        F.coalesce(bp, F.lit(0)).alias("_bp"),
        bp.isNotNull().cast("long").alias("_bp_n"),
        F.coalesce(F.col("disruption_flag"), F.lit(False)).cast("long").alias("_disrupted"),
    ).filter(F.col("first") < F.col("after"))
    ends = F.explode(
        F.array(
            F.struct(F.col("first").alias("day"), F.lit(1).cast("long").alias("sign")),
            F.struct(F.col("after").alias("day"), F.lit(-1).cast("long").alias("sign")),
        )
    )
    signed = counted.select(*S.ROUTE_KEYS, *_SUMS, ends.alias("end"))
    return signed.groupBy(*S.ROUTE_KEYS, F.col("end.day").alias("day")).agg(
        *[F.sum(F.col(c) * F.col("end.sign")).alias(c) for c in _SUMS]
    )


def routes_by_day(shipments: DataFrame, hub_days: DataFrame, days: int = S.DEFAULT_DAYS) -> DataFrame:
    """The route rollup of each (affected_hub, as_of) of ``hub_days``, from the shipments that
    were recorded before that day."""
    changes = daily_changes(keep_keys(shipments, hub_days.select("affected_hub"), "origin_port"), days)
    asked = (
        changes.select(*S.ROUTE_KEYS)
        .distinct()
        .join(hub_days.distinct(), F.col("origin_port") == F.col("affected_hub"))
        .select(*S.ROUTE_KEYS, F.col("as_of").alias("day"), *[F.lit(0).cast("long").alias(c) for c in _SUMS], F.lit(True).alias("_asked"))
    )
    until = Window.partitionBy(*S.ROUTE_KEYS).orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("_asked", F.lit(False)).unionByName(asked).select(
        *S.ROUTE_KEYS, "day", "_asked", *[F.sum(c).over(until).alias(c) for c in _SUMS]
    )
    return running.filter(F.col("_asked") & (F.col("_n") > 0)).select(
        *S.ROUTE_KEYS,
        F.col("day").alias("as_of"),
        F.col("_n").alias("shipment_count"),
        F.when(F.col("_units_n") > 0, F.col("_units")).alias("total_units"),
        mean_bp_to_3(F.col("_bp"), F.col("_bp_n")).alias("avg_risk"),
        F.col("_disrupted").alias("disrupted_count"),
    )


def replay_triage(
    alerts: DataFrame,
    shipments: DataFrame,
    replies: DataFrame,
    days: int = S.DEFAULT_DAYS,
    k: int = S.DEFAULT_TOP_ROUTES,
    degraded_k: int = S.DEFAULT_DEGRADED_K,
    min_routes: int = S.DEFAULT_MIN_ROUTES,
) -> DataFrame:
    """Each distinct alert triaged as on the day it was raised (``as_of``)."""
    classified = classify_alerts(alerts).withColumn("as_of", F.col("raised_at").cast("date"))
    routes = routes_by_day(shipments, classified.select("affected_hub", "as_of"), days)
    context = route_context(top_routes_per_hub(routes, k, ["as_of"]), ["as_of"])
    limited = limit_context(attach_routes(classified, context, ["as_of"]), degraded_k)
    drafted = draft_plans(limited, model_successes(replies, "plan"))
    return drafted.withColumn("guardrail_passed", guardrail_passed(min_routes)).select(*REPLAY_COLUMNS)

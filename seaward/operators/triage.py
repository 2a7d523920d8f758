"""The triage job as one lazy plan over a table of alerts.

Every alert is classified, given its hub's ranked routes, limited by mode, planned and
gated in the same job.  The shipments are reduced to at most k routes per hub before
they meet the alerts, and logged model replies are resolved per alert before the join,
so no step joins alerts to raw shipments or to raw replies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.operators.alerts import with_alert_fields
from seaward.operators.context import attach_routes, limit_context, route_context, routes_json
from seaward.operators.dedup import distinct_alerts
from seaward.operators.grounding import named_ports, plain, plain_text
from seaward.operators.joins import keep_keys
from seaward.operators.models import categorize_alerts, model_successes
from seaward.operators.planning import (
    apply_guardrail,
    draft_basic_plans,
    draft_plans,
    guardrail_passed,
)
from seaward.operators.ranking import top_routes_per_hub
from seaward.operators.rollups import route_rollup

TRIAGE_COLUMNS = [
    "alert_id",
    "raised_at",
    "disruption_alert",
    "full_context",
    "disruption_type",
    "affected_hub",
    "hub_source",
    "route_count",
    "routes_json",
    "routing_plan",
    "plan_source",
    "guardrail_passed",
]

DUAL_MODE_COLUMNS = [
    "alert_id",
    "mode_full",
    "disruption_type",
    "affected_hub",
    "hub_source",
    "route_count",
    "routing_plan",
    "plan_source",
    "guardrail_passed",
]

RETRIAGE_COLUMNS = [
    "alert_id",
    "port",
    "found_in",
    "full_context",
    "route_count",
    "routing_plan",
    "plan_source",
    "guardrail_passed",
]

BASIC_COLUMNS = [
    "alert_id",
    "full_context",
    "category",
    "category_model",
    "routing_plan",
    "plan_source",
    "guardrail_passed",
]


def classify_alerts(alerts: DataFrame, hubs: Sequence[str] = S.HUB_KEYWORDS) -> DataFrame:
    """Distinct alerts with disruption_type, affected_hub, hub_source and keyword_hub."""
    return with_alert_fields(distinct_alerts(alerts), hubs)


def hub_route_context(
    shipments: DataFrame,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    k: int = S.DEFAULT_TOP_ROUTES,
    dedupe: bool = True,
) -> DataFrame:
    """Per origin hub, its k largest recent routes packed as a list (see route_context).
    ``dedupe=False`` is for shipments that are already one row each."""
    return route_context(top_routes_per_hub(route_rollup(shipments, as_of, days, dedupe), k))


def attach_hub_routes(
    classified: DataFrame,
    shipments: DataFrame,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    k: int = S.DEFAULT_TOP_ROUTES,
    dedupe: bool = True,
) -> DataFrame:
    """Classified alerts (one row each, with affected_hub) with their hub's full route
    list and route_count.

    Only the hubs the alerts name need routes, so shipments are filtered to those first.
    ``dedupe=False`` is for shipments that are already one row each."""
    relevant = keep_keys(shipments, classified.select("affected_hub"), "origin_port")
    context = hub_route_context(relevant, as_of, days, k, dedupe)
    return attach_routes(classified, context)


def attached_alerts(
    alerts: DataFrame,
    shipments: DataFrame,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    k: int = S.DEFAULT_TOP_ROUTES,
    hubs: Sequence[str] = S.HUB_KEYWORDS,
    dedupe: bool = True,
) -> DataFrame:
    """Distinct alerts, classified from their stored replies, with their hub's routes."""
    return attach_hub_routes(classify_alerts(alerts, hubs), shipments, as_of, days, k, dedupe)


def triage(
    alerts: DataFrame,
    shipments: DataFrame,
    replies: DataFrame,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    k: int = S.DEFAULT_TOP_ROUTES,
    degraded_k: int = S.DEFAULT_DEGRADED_K,
    min_routes: int = S.DEFAULT_MIN_ROUTES,
    hubs: Sequence[str] = S.HUB_KEYWORDS,
    dedupe: bool = True,
) -> DataFrame:
    """Grounded triage of every distinct alert (all intermediate columns kept)."""
    attached = attached_alerts(alerts, shipments, as_of, days, k, hubs, dedupe)
    limited = limit_context(attached, degraded_k)
    drafted = draft_plans(limited, model_successes(replies, "plan"))
    gated = apply_guardrail(drafted, min_routes)
    return gated.withColumn("routes_json", routes_json(F.col("routes")))


def retriage_unlocated_alerts(
    alerts: DataFrame,
    shipments: DataFrame,
    replies: DataFrame,
    names: Sequence[str],
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    k: int = S.DEFAULT_TOP_ROUTES,
    degraded_k: int = S.DEFAULT_DEGRADED_K,
    min_routes: int = S.DEFAULT_MIN_ROUTES,
    hubs: Sequence[str] = S.HUB_KEYWORDS,
) -> DataFrame:
    """Alerts that ``triage`` leaves without routes, triaged for every port that they name.

    ``names`` is the port list, which is short reference data.  Ports are looked for in
    affected_hub (found_in 'hub'), and in the alert's text if there are none ('text'),
    whatever their case, accents and white space.  An alert that names no port keeps one row,
    with port and found_in null.  The routes of all hubs, at most ``k`` each, are stored once
    for both passes.
    """
    context = hub_route_context(shipments, as_of, days, k).checkpoint()
    first = limit_context(attach_routes(classify_alerts(alerts, hubs), context), degraded_k)
    missed = first.filter(F.col("route_count") == 0).drop("routes", "route_count")
    named = lambda column: named_ports(plain_text(F.col(column)), names, plain)
    searched = missed.withColumns({"_hub": named("affected_hub"), "_text": named("disruption_alert")})
    in_hub = F.size("_hub") > 0
    located = searched.withColumns({
        "port": F.explode_outer(F.when(in_hub, F.col("_hub")).otherwise(F.col("_text"))),
        "found_in": F.when(in_hub, F.lit("hub")).when(F.size("_text") > 0, F.lit("text")),
    }).withColumn("affected_hub", F.coalesce("port", "affected_hub"))
    limited = limit_context(attach_routes(located, context), degraded_k)
    return apply_guardrail(draft_plans(limited, model_successes(replies, "plan")), min_routes).select(*RETRIAGE_COLUMNS)


def dual_mode_triage(
    alerts: DataFrame,
    shipments: DataFrame,
    replies: DataFrame,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    k: int = S.DEFAULT_TOP_ROUTES,
    degraded_k: int = S.DEFAULT_DEGRADED_K,
    min_routes: int = S.DEFAULT_MIN_ROUTES,
    hubs: Sequence[str] = S.HUB_KEYWORDS,
) -> DataFrame:
    """Each distinct alert triaged in both modes (``mode_full`` false and true); the
    stored full_context is ignored.  Routes are attached once, before the two modes
    are made by exploding a two-element array."""
    attached = attached_alerts(alerts, shipments, as_of, days, k, hubs)
    both = attached.withColumn("mode_full", F.explode(F.array(F.lit(False), F.lit(True))))
    limited = limit_context(both, degraded_k, mode_col="mode_full")
    drafted = draft_plans(limited, model_successes(replies, "plan"), mode_col="mode_full")
    return drafted.withColumn("guardrail_passed", guardrail_passed(min_routes, "mode_full")).select(
        *DUAL_MODE_COLUMNS
    )


def basic_triage(alerts: DataFrame, replies: DataFrame) -> DataFrame:
    """The ungrounded variant: category only, plan by mode, gate on mode alone."""
    rows = distinct_alerts(alerts.select("alert_id", "full_context"))
    categories = categorize_alerts(rows, replies).select(
        "alert_id", "category", F.col("model_name").alias("category_model")
    )
    drafted = draft_basic_plans(rows.join(categories, "alert_id", "left"), model_successes(replies, "plan"))
    return drafted.withColumn("guardrail_passed", F.col("full_context")).select(*BASIC_COLUMNS)

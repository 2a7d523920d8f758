"""Streaming triage: alerts are triaged as they arrive, each alert once.

The route context and the resolved plan replies are static inputs: they are computed
once and stored before the stream starts, so each micro-batch joins a small stored
table instead of re-reading shipments.  Repeated alerts are dropped by their id across
micro-batches; each micro-batch's results are written to their own folder, so a
replayed micro-batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.operators.alerts import with_alert_fields
from seaward.operators.context import attach_routes, limit_context, routes_json
from seaward.operators.planning import apply_guardrail, draft_plans
from seaward.operators.triage import TRIAGE_COLUMNS


def triage_batch(
    alerts: DataFrame,
    context: DataFrame,
    plan_replies: DataFrame,
    degraded_k: int = S.DEFAULT_DEGRADED_K,
    min_routes: int = S.DEFAULT_MIN_ROUTES,
) -> DataFrame:
    """Triage a batch of distinct alerts against a stored route context and stored
    resolved plan replies (``models.model_successes`` for step 'plan')."""
    classified = with_alert_fields(alerts)
    limited = limit_context(attach_routes(classified, context), degraded_k)
    gated = apply_guardrail(draft_plans(limited, plan_replies), min_routes)
    return gated.withColumn("routes_json", routes_json(F.col("routes"))).select(*TRIAGE_COLUMNS)


def distinct_alert_stream(alerts: DataFrame) -> DataFrame:
    """Alerts with repeats dropped across micro-batches (state: alert ids seen)."""
    return alerts.dropDuplicates(["alert_id"])

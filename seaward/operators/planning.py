"""Triage decisions per alert: prompts, plans, the guardrail, cost and the audit log.

All of these are column expressions over one row per alert; nothing here shuffles
except the join of logged plan replies, which is keyed by alert_id like the alerts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.functions.numeric import cents, int_div
from seaward.functions.text import render, strip_ws
from seaward.operators.context import routes_json

# Plan texts used when no model reply is available, exactly as issued to operators:
# no routes at all; degraded context without a fallback reply; the grounded diversion
# template (units, hub, destination); and the basic variant's fixed diversion order.
HALT_ALL_PLAN = (
    "Data was truncated during CPU processing. Exact alternative routes cannot be "
    "calculated. Halt all outbound shipments."
)
HALT_PARTIAL_PLAN = (
    "Insufficient data to plan reroute. Halt outbound shipments pending full data recovery."
)
DIVERT_TOP_ROUTE_TEMPLATE = "EMERGENCY: Divert %s units from %s → %s via air freight immediately."
DIVERT_ALL_PLAN = (
    "EMERGENCY ROUTE: Divert all 5 million active records to expedited air freight immediately."
)

# Cost tiers: (base, rate per second of fetch plus planning time).
FULL_TIER = (12000, 15)
DEGRADED_TIER = (145000, 750)

# For each kind of prompt, the fields it shows and the task it sets.
PROMPTS = {
    "extraction": (
        ("Alert",),
        'Which port or city does it hit, and with what? Answer in JSON only, as '
        '{"disruption_type": one word, "affected_hub": place name}.',
    ),
    "category": (("Alert",), "Name its category. One word."),
    "grounded": (
        ("Alert", "Type", "Hub", "Route count", "Routes"),
        "Reroute the cargo of this hub. Pick from the listed routes; state destinations, units and transport.",
    ),
    "partial": (
        ("Alert", "Route count", "Routes wanted", "Routes"),
        "Routes are missing. Advise briefly, and say what the advice lacks.",
    ),
    "alert_only": (("Alert",), "No route data exists. Send the cargo by air: give the order in one line."),
}
PROMPT_KINDS = tuple(PROMPTS)


def _text(*parts) -> Column:
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])


def prompt_for(kind: str, k: int = S.DEFAULT_TOP_ROUTES) -> Column:
    """The prompt of one kind for each row: a line for each field, then the task.  Rows carry
    disruption_alert and, for the plan kinds, disruption_type, affected_hub, routes and
    route_count."""
    if kind not in PROMPTS:
        raise ValueError(f"unknown prompt kind {kind!r}; expected one of {PROMPT_KINDS}")
    values = {
        "Alert": lambda: F.col("disruption_alert"),
        "Type": lambda: F.col("disruption_type"),
        "Hub": lambda: F.col("affected_hub"),
        "Route count": lambda: F.col("route_count"),
        "Routes wanted": lambda: F.lit(int(k)),
        "Routes": lambda: routes_json(F.col("routes")),
    }
    fields, task = PROMPTS[kind]
    lines = [part for name in fields for part in (f"{name}: ", render(values[name]()), "\n")]
    return _text(*lines, f"Task: {task}")


def build_prompts(rows: DataFrame, kind: str, k: int = S.DEFAULT_TOP_ROUTES) -> DataFrame:
    """One prompt of the given kind per row: alert_id, kind, prompt."""
    return rows.select("alert_id", F.lit(kind).alias("kind"), prompt_for(kind, k).alias("prompt"))


def draft_plans(
    limited: DataFrame,
    plan_replies: DataFrame,
    mode_col: str = "full_context",
    on: Sequence[str] = ("alert_id",),
) -> DataFrame:
    """Add routing_plan and plan_source.

    ``plan_replies`` holds per alert (or other key ``on``) ``primary_reply`` and
    ``fallback_reply`` (see ``models.model_successes``).  No routes: halt everything.  Full context: the primary
    model's reply, else the fallback's, else a diversion of the top route.  Degraded:
    only the fallback model's reply counts, else a halt pending full data.
    """
    rows = limited.join(plan_replies, list(on), "left")
    full, count = F.col(mode_col), F.col("route_count")
    primary, fallback = strip_ws(F.col("primary_reply")), strip_ws(F.col("fallback_reply"))
    top = F.get(F.col("routes"), 0)
    units = F.coalesce(top["total_units"].cast("string"), F.lit("all"))
    divert = F.format_string(
        DIVERT_TOP_ROUTE_TEMPLATE, units, render(F.col("affected_hub")),
        F.coalesce(top["destination_port"], F.lit("alternate port")),
    )
    plan = (
        F.when(count == 0, F.lit(HALT_ALL_PLAN))
        .when(full, F.coalesce(primary, fallback, divert))
        .otherwise(F.coalesce(fallback, F.lit(HALT_PARTIAL_PLAN)))
    )
    source = (
        F.when(count == 0, F.lit("halt_all"))
        .when(full & primary.isNotNull(), F.lit(S.PRIMARY_MODEL))
        .when(fallback.isNotNull(), F.lit(S.FALLBACK_MODEL))
        .when(full, F.lit("divert_top_route"))
        .otherwise(F.lit("halt_partial"))
    )
    return rows.withColumns({"routing_plan": plan, "plan_source": source}).drop(
        "primary_reply", "fallback_reply"
    )


def draft_basic_plans(rows: DataFrame, plan_replies: DataFrame) -> DataFrame:
    """Plans without route grounding: full context takes the primary, then the fallback
    reply, else a fixed divert-all order; degraded halts with no model consulted."""
    joined = rows.join(plan_replies, "alert_id", "left")
    full = F.col("full_context")
    reply = F.coalesce(strip_ws(F.col("primary_reply")), strip_ws(F.col("fallback_reply")))
    source = (
        F.when(~full, F.lit("halt_all"))
        .when(strip_ws(F.col("primary_reply")).isNotNull(), F.lit(S.PRIMARY_MODEL))
        .when(strip_ws(F.col("fallback_reply")).isNotNull(), F.lit(S.FALLBACK_MODEL))
        .otherwise(F.lit("divert_all"))
    )
    plan = F.when(~full, F.lit(HALT_ALL_PLAN)).otherwise(F.coalesce(reply, F.lit(DIVERT_ALL_PLAN)))
    return joined.withColumns({"routing_plan": plan, "plan_source": source}).drop(
        "primary_reply", "fallback_reply"
    )


def guardrail_passed(min_routes: int = S.DEFAULT_MIN_ROUTES, mode_col: str = "full_context") -> Column:
    """True exactly when the plan had full context and at least ``min_routes`` routes."""
    return F.col(mode_col) & (F.col("route_count") >= F.lit(int(min_routes)))


def apply_guardrail(
    limited: DataFrame, min_routes: int = S.DEFAULT_MIN_ROUTES, mode_col: str = "full_context"
) -> DataFrame:
    """Add guardrail_passed and a short guardrail_reason."""
    passed = guardrail_passed(min_routes, mode_col)
    count = render(F.col("route_count"))
    reason = (
        F.when(passed, _text("passed: full route context with ", count, " routes"))
        .when(~F.col(mode_col), _text("failed: degraded context with ", count, " routes"))
        .otherwise(_text("failed: only ", count, f" routes in context, {int(min_routes)} needed"))
    )
    return limited.withColumns({"guardrail_passed": passed, "guardrail_reason": reason})


def cost_impact(
    runs: DataFrame,
    full_tier: tuple[int, int] = FULL_TIER,
    degraded_tier: tuple[int, int] = DEGRADED_TIER,
) -> DataFrame:
    """Add tier and cost_impact: base + integer part of (fetch + planning seconds) x rate,
    computed on whole hundredths of a second; null when a latency is missing.  A run is
    in the full tier when it had full context and at least one route."""
    full = F.col("full_context") & (F.col("route_count") >= F.lit(1))
    base = F.when(full, F.lit(full_tier[0])).otherwise(F.lit(degraded_tier[0])).cast("long")
    rate = F.when(full, F.lit(full_tier[1])).otherwise(F.lit(degraded_tier[1])).cast("long")
    hundredths = cents(F.col("db_latency")) + cents(F.col("inference_time"))
    return runs.withColumns(
        {
            "tier": F.when(full, F.lit("full")).otherwise(F.lit("degraded")),
            "cost_impact": base + int_div(hundredths * rate, F.lit(100)),
        }
    )


def _log(rows: DataFrame, messages: list[tuple[str, Column]]) -> DataFrame:
    entries = F.array(
        *[F.struct(F.lit(step).alias("step"), msg.alias("message")) for step, msg in messages]
    )
    return rows.select("alert_id", F.posexplode(entries).alias("seq", "entry")).select(
        "alert_id", F.col("seq").cast("int").alias("seq"), "entry.step", "entry.message"
    )


def audit_log(triaged: DataFrame) -> DataFrame:
    """Eight ordered messages per triaged alert, two per step (classify, fetch, plan,
    gate): seq 1 names type and hub, seq 3 the route count, seq 5 the plan source and
    seq 7 the gate outcome (with the route count when it failed)."""
    count = render(F.col("route_count"))
    mode = F.when(F.col("full_context"), F.lit("full")).otherwise(F.lit("degraded"))
    gate = F.when(
        F.col("guardrail_passed"), _text("Guardrail passed with ", count, " routes in context.")
    ).otherwise(_text("Guardrail failed: ", count, " routes in ", mode, " context."))
    return _log(
        triaged,
        [
            ("classify", F.lit("Classifying the alert.")),
            (
                "classify",
                _text(
                    "Classified as ",
                    render(F.col("disruption_type")),
                    " at ",
                    render(F.col("affected_hub")),
                    " (hub from ",
                    render(F.col("hub_source")),
                    ").",
                ),
            ),
            ("fetch", _text("Fetching the top routes of ", render(F.col("affected_hub")), ".")),
            ("fetch", _text(count, " routes in ", mode, " context.")),
            ("plan", F.lit("Drafting the routing plan.")),
            ("plan", _text("Plan drafted by ", render(F.col("plan_source")), ".")),
            ("gate", F.lit("Checking the plan against the guardrail.")),
            ("gate", gate),
        ],
    )


def basic_audit_log(triaged: DataFrame) -> DataFrame:
    """Eight ordered messages per alert of the ungrounded variant."""
    mode = F.when(F.col("full_context"), F.lit("full")).otherwise(F.lit("degraded"))
    gate = F.when(F.col("guardrail_passed"), F.lit("Guardrail passed.")).otherwise(
        F.lit("Guardrail failed: degraded context.")
    )
    return _log(
        triaged,
        [
            ("classify", F.lit("Categorising the alert.")),
            ("classify", _text("Categorised as ", render(F.col("category")), ".")),
            ("fetch", _text("Fetching route data in ", mode, " mode.")),
            ("fetch", _text("Route data fetched in ", mode, " mode.")),
            ("plan", F.lit("Drafting the routing plan.")),
            ("plan", _text("Plan drafted by ", render(F.col("plan_source")), ".")),
            ("gate", F.lit("Checking the plan against the guardrail.")),
            ("gate", gate),
        ],
    )

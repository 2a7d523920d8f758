"""Triage jobs over disruption_alerts, shipments and the logged model replies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seaward import schema as S
from seaward.operators import context as ctx
from seaward.operators import grounding, models, planning
from seaward.operators import triage as ops
from seaward.operators.planning import DIVERT_ALL_PLAN as DIVERT_ALL
from seaward.operators.planning import HALT_ALL_PLAN as HALT_ALL
from seaward.operators.planning import HALT_PARTIAL_PLAN as HALT_PARTIAL
from seaward.operators.planning import PROMPTS
from seaward.operators.runs import guardrail_summary as summarize_guardrail
from seaward.plans.alerts import CLASSIFIED_ALERTS_SQL, strip_sql
from seaward.plans.reports import TOP_ROUTES_PER_HUB_SQL
from seaward.sources.sinks import write_parquet
from seaward.sources.tables import read_alerts, read_model_replies, read_ports, read_shipments
from seaward.sources.workspace import run_dir

ROUTE_CONTEXT_COLUMNS = ["alert_id", "affected_hub", "full_context", "routes", "route_count"]


def _attached(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.attached_alerts(read_alerts(spark, tables_dir), read_shipments(spark, tables_dir))


def triaged(spark: SparkSession, tables_dir: str, **rules) -> DataFrame:
    """``operators.triage.triage`` over the stored tables; ``rules`` are its parameters."""
    return ops.triage(
        read_alerts(spark, tables_dir),
        read_shipments(spark, tables_dir),
        read_model_replies(spark, tables_dir),
        **rules,
    )


def route_context(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    k: int = S.DEFAULT_TOP_ROUTES,
) -> DataFrame:
    return ops.hub_route_context(read_shipments(spark, tables_dir), as_of, days, k)


def attach_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _attached(spark, tables_dir).select(*ROUTE_CONTEXT_COLUMNS)


def limit_context(
    spark: SparkSession, tables_dir: str, degraded_k: int = S.DEFAULT_DEGRADED_K
) -> DataFrame:
    return ctx.limit_context(_attached(spark, tables_dir), degraded_k).select(*ROUTE_CONTEXT_COLUMNS)


def context_coverage(
    spark: SparkSession, tables_dir: str, degraded_k: int = S.DEFAULT_DEGRADED_K
) -> DataFrame:
    return ctx.context_coverage(_attached(spark, tables_dir), degraded_k)


def enrich_with_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.enrich_with_models(read_model_replies(spark, tables_dir))


def categorize_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.categorize_alerts(
        read_alerts(spark, tables_dir), read_model_replies(spark, tables_dir)
    )


def build_prompts(spark: SparkSession, tables_dir: str, kind: str = "grounded") -> DataFrame:
    limited = ctx.limit_context(_attached(spark, tables_dir))
    return planning.build_prompts(limited, kind)


def draft_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triaged(spark, tables_dir).select(
        "alert_id", "full_context", "route_count", "routing_plan", "plan_source"
    )


def apply_guardrail(
    spark: SparkSession, tables_dir: str, min_routes: int = S.DEFAULT_MIN_ROUTES
) -> DataFrame:
    limited = ctx.limit_context(_attached(spark, tables_dir))
    return planning.apply_guardrail(limited, min_routes).select(
        "alert_id", "full_context", "route_count", "guardrail_passed", "guardrail_reason"
    )


def triage_alerts(
    spark: SparkSession,
    tables_dir: str,
    target_dir: str | None = None,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    k: int = S.DEFAULT_TOP_ROUTES,
    degraded_k: int = S.DEFAULT_DEGRADED_K,
    min_routes: int = S.DEFAULT_MIN_ROUTES,
) -> DataFrame:
    """Grounded triage job: writes the triaged table and its audit log under
    ``target_dir`` (a fresh folder in the shared folder by default) and returns the
    triaged table as stored."""
    target = target_dir or run_dir(spark, "triage")
    triaged_path = os.path.join(target, "triaged")
    rows = triaged(spark, tables_dir, as_of=as_of, days=days, k=k, degraded_k=degraded_k, min_routes=min_routes)
    write_parquet(rows.select(*ops.TRIAGE_COLUMNS), triaged_path)
    stored = spark.read.parquet(triaged_path)
    write_parquet(planning.audit_log(stored), os.path.join(target, "audit_log"))
    return stored.select(*ops.TRIAGE_COLUMNS)


def audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.audit_log(triaged(spark, tables_dir))


def guardrail_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize_guardrail(triaged(spark, tables_dir))


def _port_names(spark: SparkSession, tables_dir: str) -> list[str]:
    return [row.port_name for row in read_ports(spark, tables_dir).select("port_name").distinct().collect()]


def plan_grounding_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ports the models' plans name, and whether these were in their context."""
    return grounding.plan_grounding_audit(triaged(spark, tables_dir), _port_names(spark, tables_dir))


def retriage_unlocated_alerts(spark: SparkSession, tables_dir: str, target_dir: str | None = None, **rules) -> DataFrame:
    """Triage the alerts that got no routes again, for the ports that they name.  Stores the
    result in ``retriaged`` inside ``target_dir`` (a fresh folder by default) and returns the
    stored table.  ``rules`` are those of ``triage_alerts``."""
    path = os.path.join(target_dir or run_dir(spark, "retriage"), "retriaged")
    tables = read_alerts(spark, tables_dir), read_shipments(spark, tables_dir), read_model_replies(spark, tables_dir)
    write_parquet(ops.retriage_unlocated_alerts(*tables, _port_names(spark, tables_dir), **rules), path)
    return spark.read.parquet(path)


def dual_mode_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dual_mode_triage(
        read_alerts(spark, tables_dir),
        read_shipments(spark, tables_dir),
        read_model_replies(spark, tables_dir),
    )


def basic_triage(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """The ungrounded variant: writes its triaged table and audit log, returns the table."""
    target = target_dir or run_dir(spark, "basic-triage")
    triaged_path = os.path.join(target, "triaged")
    write_parquet(
        ops.basic_triage(read_alerts(spark, tables_dir), read_model_replies(spark, tables_dir)),
        triaged_path,
    )
    stored = spark.read.parquet(triaged_path)
    write_parquet(planning.basic_audit_log(stored), os.path.join(target, "audit_log"))
    return stored.select(*ops.BASIC_COLUMNS)



# --- SQL statements of the same results (DuckDB dialect, default parameters) ---

_RECORD = (
    "struct_pack(origin_port := origin_port, destination_port := destination_port, "
    "vessel_type := vessel_type, shipment_count := shipment_count, "
    "total_units := total_units, avg_risk := avg_risk, disrupted_count := disrupted_count)"
)

ROUTE_CONTEXT_SQL = f"""
WITH t AS ({TOP_ROUTES_PER_HUB_SQL})
SELECT origin_port, list({_RECORD} ORDER BY route_rank) AS routes,
       count(*)::INTEGER AS route_count,
       to_json(list({_RECORD} ORDER BY route_rank))::VARCHAR AS routes_json
FROM t GROUP BY origin_port"""



_FIRST_OK = """
SELECT alert_id, step, model_name, reply FROM (
  SELECT *, row_number() OVER (PARTITION BY alert_id, step, model_name
                               ORDER BY attempt, reply_id) AS rn
  FROM (SELECT DISTINCT * FROM model_replies) WHERE reply IS NOT NULL AND error IS NULL)
WHERE rn = 1"""

_PLAN_REPLIES = f"""
SELECT alert_id,
  max(reply) FILTER (WHERE model_name = 'primary-llm') AS primary_reply,
  max(reply) FILTER (WHERE model_name = 'fallback-llm') AS fallback_reply
FROM ({_FIRST_OK}) WHERE step = 'plan' GROUP BY alert_id"""


def _attached_sql(mode: str = "full_context") -> str:
    """Classified alerts with their hub's routes; ``mode_full`` doubles each alert."""
    doubled = mode == "mode_full"
    modes = "CROSS JOIN (VALUES (false), (true)) AS m(mode_full)" if doubled else ""
    mode_col = "m.mode_full, " if doubled else ""
    return f"""
SELECT c.*, {mode_col}coalesce(r.routes, []) AS all_routes, coalesce(r.route_count, 0) AS available
FROM ({CLASSIFIED_ALERTS_SQL}) c {modes} LEFT JOIN ({ROUTE_CONTEXT_SQL}) r
  ON c.affected_hub = r.origin_port"""


def _limited_sql(mode: str = "full_context") -> str:
    return f"""
SELECT *, CASE WHEN {mode} THEN all_routes ELSE all_routes[1:2] END AS routes,
       len(CASE WHEN {mode} THEN all_routes ELSE all_routes[1:2] END)::INTEGER
         AS route_count
FROM ({_attached_sql(mode)})"""


def _drafted_sql(mode: str = "full_context") -> str:
    return planned_sql(_limited_sql(mode), mode)


def planned_sql(limited: str, mode: str = "full_context") -> str:
    """Plans and gate of the alerts with routes that the statement ``limited`` selects."""
    return f"""
WITH l AS ({limited}), p AS ({_PLAN_REPLIES}),
j AS (SELECT l.*, {strip_sql('p.primary_reply')} AS pr, {strip_sql('p.fallback_reply')} AS fr
      FROM l LEFT JOIN p ON l.alert_id = p.alert_id)
SELECT *,
  CASE WHEN route_count = 0 THEN '{HALT_ALL}'
       WHEN {mode} THEN coalesce(pr, fr,
         'EMERGENCY: Divert ' || coalesce(routes[1].total_units::VARCHAR, 'all')
         || ' units from ' || coalesce(affected_hub, '') || ' → '
         || coalesce(routes[1].destination_port, 'alternate port') || ' via air freight immediately.')
       ELSE coalesce(fr, '{HALT_PARTIAL}') END AS routing_plan,
  CASE WHEN route_count = 0 THEN 'halt_all'
       WHEN {mode} AND pr IS NOT NULL THEN 'primary-llm'
       WHEN fr IS NOT NULL THEN 'fallback-llm'
       WHEN {mode} THEN 'divert_top_route' ELSE 'halt_partial' END AS plan_source,
  coalesce({mode} AND route_count >= 3, false) AS guardrail_passed
FROM j"""


ATTACH_ROUTES_SQL = f"""
SELECT alert_id, affected_hub, full_context, all_routes AS routes,
       available::INTEGER AS route_count
FROM ({_attached_sql()})"""

LIMIT_CONTEXT_SQL = f"""
SELECT alert_id, affected_hub, full_context, routes, route_count FROM ({_limited_sql()})"""

CONTEXT_COVERAGE_SQL = f"""
SELECT alert_id, full_context, available::INTEGER AS available_routes,
       route_count AS context_routes,
       CASE WHEN available > 0 THEN route_count / available END AS coverage,
       route_count < available AS truncated
FROM ({_limited_sql()})"""

DRAFT_PLANS_SQL = f"""
SELECT alert_id, full_context, route_count, routing_plan, plan_source FROM ({_drafted_sql()})"""

APPLY_GUARDRAIL_SQL = f"""
SELECT alert_id, full_context, route_count,
       coalesce(full_context AND route_count >= 3, false) AS guardrail_passed,
  CASE WHEN full_context AND route_count >= 3
         THEN 'passed: full route context with ' || route_count || ' routes'
       WHEN NOT full_context THEN 'failed: degraded context with ' || route_count || ' routes'
       ELSE 'failed: only ' || route_count || ' routes in context, 3 needed' END
    AS guardrail_reason
FROM ({_limited_sql()})"""

DRAFTED_SQL = _drafted_sql()

TRIAGE_ALERTS_SQL = f"""
SELECT alert_id, raised_at, disruption_alert, full_context, disruption_type, affected_hub,
       hub_source, route_count, to_json(routes)::VARCHAR AS routes_json, routing_plan,
       plan_source, guardrail_passed
FROM ({DRAFTED_SQL})"""

def _names_port_sql(text: str) -> str:
    """Whether ``text`` names the port ``p``, whatever the case, accents and white space."""
    plain = lambda x: f"regexp_replace(lower(strip_accents({x})), '[\\s\\p{{Z}}]+', ' ', 'g')"
    edge = "[^\\p{L}\\p{N}]"
    return f"regexp_matches({plain(text)}, '(^|{edge})' || regexp_escape({plain('p.port_name')}) || '($|{edge})')"


_RELOCATED_SQL = f"""
WITH m AS (SELECT * EXCLUDE (routes, route_count) FROM ({_limited_sql()}) WHERE route_count = 0),
n AS (SELECT m.alert_id, p.port_name AS port, {_names_port_sql('m.affected_hub')} AS in_hub,
             {_names_port_sql('m.disruption_alert')} AS in_text FROM m, ports p),
h AS (SELECT *, bool_or(in_hub) OVER (PARTITION BY alert_id) AS by_hub FROM n),
f AS (SELECT alert_id, port, CASE WHEN by_hub THEN 'hub' ELSE 'text' END AS found_in
      FROM h WHERE CASE WHEN by_hub THEN in_hub ELSE in_text END),
r AS (SELECT m.* REPLACE (coalesce(f.port, m.affected_hub) AS affected_hub), f.port, f.found_in
      FROM m LEFT JOIN f ON m.alert_id = f.alert_id)
SELECT r.*, CASE WHEN full_context THEN coalesce(c.routes, []) ELSE coalesce(c.routes, [])[1:2] END AS routes,
       len(CASE WHEN full_context THEN coalesce(c.routes, []) ELSE coalesce(c.routes, [])[1:2] END)::INTEGER AS route_count
FROM r LEFT JOIN ({ROUTE_CONTEXT_SQL}) c ON r.affected_hub = c.origin_port"""

RETRIAGE_UNLOCATED_ALERTS_SQL = f"""
SELECT alert_id, port, found_in, full_context, route_count, routing_plan, plan_source, guardrail_passed
FROM ({planned_sql(_RELOCATED_SQL)})"""

GUARDRAIL_SUMMARY_SQL = f"""
SELECT affected_hub, full_context, count(*) AS alerts,
       count(*) FILTER (WHERE guardrail_passed) AS passed,
       count(*) FILTER (WHERE plan_source IN ('halt_all', 'halt_partial')) AS halted,
       count(*) FILTER (WHERE plan_source IN ('primary-llm', 'fallback-llm')) AS model_plans,
       avg(route_count) AS mean_route_count
FROM ({DRAFTED_SQL}) GROUP BY affected_hub, full_context"""

ENRICH_WITH_MODELS_SQL = """
WITH r AS (SELECT DISTINCT * FROM model_replies),
o AS (SELECT *, row_number() OVER (PARTITION BY alert_id, step ORDER BY attempt, reply_id)
                AS ok_rank
      FROM r WHERE reply IS NOT NULL AND error IS NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY alert_id, step
                                   ORDER BY attempt DESC, reply_id DESC) AS last_rank FROM r),
k AS (SELECT alert_id, step, count(*) AS tries FROM r GROUP BY alert_id, step)
SELECT k.alert_id, k.step, o.reply, o.model_name,
       CASE WHEN o.reply_id IS NULL THEN l.error END AS error, k.tries
FROM k LEFT JOIN o ON o.alert_id = k.alert_id AND o.step = k.step AND o.ok_rank = 1
LEFT JOIN l ON l.alert_id = k.alert_id AND l.step = k.step AND l.last_rank = 1"""

CATEGORIZE_ALERTS_SQL = f"""
WITH a AS (SELECT DISTINCT alert_id FROM disruption_alerts),
e AS (SELECT * FROM ({ENRICH_WITH_MODELS_SQL}) WHERE step = 'category')
SELECT a.alert_id, {strip_sql('e.reply')} AS category, e.model_name
FROM a LEFT JOIN e ON a.alert_id = e.alert_id"""

BASIC_TRIAGE_SQL = f"""
WITH a AS (SELECT DISTINCT alert_id, full_context FROM disruption_alerts),
c AS ({CATEGORIZE_ALERTS_SQL}), p AS ({_PLAN_REPLIES}),
j AS (SELECT a.alert_id, a.full_context, c.category, c.model_name AS category_model,
             {strip_sql('p.primary_reply')} AS pr, {strip_sql('p.fallback_reply')} AS fr
      FROM a LEFT JOIN c ON a.alert_id = c.alert_id LEFT JOIN p ON a.alert_id = p.alert_id)
SELECT alert_id, full_context, category, category_model,
  CASE WHEN NOT full_context THEN '{HALT_ALL}'
       ELSE coalesce(pr, fr, '{DIVERT_ALL}') END AS routing_plan,
  CASE WHEN NOT full_context THEN 'halt_all' WHEN pr IS NOT NULL THEN 'primary-llm'
       WHEN fr IS NOT NULL THEN 'fallback-llm' ELSE 'divert_all' END AS plan_source,
  full_context AS guardrail_passed
FROM j"""

DUAL_MODE_TRIAGE_SQL = f"""
SELECT alert_id, mode_full, disruption_type, affected_hub, hub_source, route_count,
       routing_plan, plan_source, guardrail_passed
FROM ({_drafted_sql("mode_full")})"""

_COUNT = "coalesce(route_count::VARCHAR, '')"
_MODE = "CASE WHEN full_context THEN 'full' ELSE 'degraded' END"


def _log_line(seq: int, step: str, message: str) -> str:
    return f"SELECT alert_id, {seq} AS seq, '{step}' AS step, {message} AS message FROM d"


AUDIT_LOG_SQL = "WITH d AS (" + DRAFTED_SQL + ")\n" + "\nUNION ALL ".join(
    [
        _log_line(0, "classify", "'Classifying the alert.'"),
        _log_line(
            1,
            "classify",
            "'Classified as ' || coalesce(disruption_type, '') || ' at ' || "
            "coalesce(affected_hub, '') || ' (hub from ' || coalesce(hub_source, '') || ').'",
        ),
        _log_line(2, "fetch", "'Fetching the top routes of ' || coalesce(affected_hub, '') || '.'"),
        _log_line(3, "fetch", f"{_COUNT} || ' routes in ' || {_MODE} || ' context.'"),
        _log_line(4, "plan", "'Drafting the routing plan.'"),
        _log_line(5, "plan", "'Plan drafted by ' || coalesce(plan_source, '') || '.'"),
        _log_line(6, "gate", "'Checking the plan against the guardrail.'"),
        _log_line(
            7,
            "gate",
            f"CASE WHEN guardrail_passed THEN 'Guardrail passed with ' || {_COUNT} || "
            f"' routes in context.' ELSE 'Guardrail failed: ' || {_COUNT} || ' routes in ' || "
            f"{_MODE} || ' context.' END",
        ),
    ]
)

BUILD_PROMPTS_SQL = f"""
SELECT alert_id, 'grounded' AS kind,
  concat_ws(chr(10), 'Alert: ' || coalesce(disruption_alert, ''), 'Type: ' || coalesce(disruption_type, ''),
    'Hub: ' || coalesce(affected_hub, ''), 'Route count: ' || {_COUNT},
    'Routes: ' || coalesce(to_json(routes)::VARCHAR, ''), 'Task: {PROMPTS["grounded"][1]}') AS prompt
FROM ({_limited_sql()})"""

PLAN_GROUNDING_AUDIT_SQL = f"""
WITH d AS (SELECT * FROM ({DRAFTED_SQL}) WHERE plan_source IN ('primary-llm', 'fallback-llm')),
n AS (SELECT d.alert_id, list_sort(list(port_name)) AS named FROM d JOIN ports p
      ON regexp_matches(d.routing_plan, '(^|[^\\p{{L}}\\p{{N}}])' || regexp_escape(p.port_name)
                                        || '($|[^\\p{{L}}\\p{{N}}])', 'i')
      GROUP BY d.alert_id),
c AS (SELECT d.*, coalesce(named, []) AS named, [r.destination_port FOR r IN routes] AS given
      FROM d LEFT JOIN n ON d.alert_id = n.alert_id)
SELECT alert_id, full_context, plan_source,
       [p FOR p IN named IF list_contains(given, p)] AS context_ports,
       [p FOR p IN named IF NOT list_contains(given, p) AND p <> affected_hub] AS other_ports,
       coalesce(list_contains(named, given[1]), false) AS names_top_port,
       len([p FOR p IN named IF list_contains(given, p)]) > 0 AS grounded
FROM c"""

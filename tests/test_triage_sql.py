"""Triage-family jobs checked against their SQL statements."""

from __future__ import annotations

import os

import pytest

from seaward.plans import loading, runs, streams, triage, updates
from tests.compare import assert_same_rows
from tests.conftest import duck, tables_dir

ROUTES = ["alert_id", "affected_hub", "full_context", "routes", "route_count"]

CASES = {
    "route_context": (triage.ROUTE_CONTEXT_SQL,
                      ["origin_port", "routes", "route_count", "routes_json"]),
    "attach_routes": (triage.ATTACH_ROUTES_SQL, ROUTES),
    "limit_context": (triage.LIMIT_CONTEXT_SQL, ROUTES),
    "context_coverage": (
        triage.CONTEXT_COVERAGE_SQL,
        ["alert_id", "full_context", "available_routes", "context_routes", "coverage",
         "truncated"],
    ),
    "enrich_with_models": (
        triage.ENRICH_WITH_MODELS_SQL,
        ["alert_id", "step", "reply", "model_name", "error", "tries"],
    ),
    "categorize_alerts": (triage.CATEGORIZE_ALERTS_SQL, ["alert_id", "category", "model_name"]),
    "draft_plans": (
        triage.DRAFT_PLANS_SQL,
        ["alert_id", "full_context", "route_count", "routing_plan", "plan_source"],
    ),
    "apply_guardrail": (
        triage.APPLY_GUARDRAIL_SQL,
        ["alert_id", "full_context", "route_count", "guardrail_passed", "guardrail_reason"],
    ),
    "triage_alerts": (triage.TRIAGE_ALERTS_SQL, None),
    "guardrail_summary": (
        triage.GUARDRAIL_SUMMARY_SQL,
        ["affected_hub", "full_context", "alerts", "passed", "halted", "model_plans",
         "mean_route_count"],
    ),
    "dual_mode_triage": (
        triage.DUAL_MODE_TRIAGE_SQL,
        ["alert_id", "mode_full", "disruption_type", "affected_hub", "hub_source",
         "route_count", "routing_plan", "plan_source", "guardrail_passed"],
    ),
    "audit_log": (triage.AUDIT_LOG_SQL, ["alert_id", "seq", "step", "message"]),
    "build_prompts": (triage.BUILD_PROMPTS_SQL, ["alert_id", "kind", "prompt"]),
    "basic_triage": (
        triage.BASIC_TRIAGE_SQL,
        ["alert_id", "full_context", "category", "category_model", "routing_plan",
         "plan_source", "guardrail_passed"],
    ),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_triage_job_matches_sql(spark, name, scale):
    sql, columns = CASES[name]
    folder = tables_dir(scale)
    assert_same_rows(getattr(triage, name)(spark, folder), duck(folder), sql, columns)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_other_jobs_match_sql(spark, scale, scratch_dir):
    folder = tables_dir(scale)
    con = duck(folder)
    assert_same_rows(runs.triage_cost_summary(spark, folder), con, runs.TRIAGE_COST_SUMMARY_SQL,
                     ["affected_hub", "tier", "runs", "costed_runs", "total_cost", "max_cost"])
    assert_same_rows(updates.current_route_rollup(spark, folder), con,
                     updates.CURRENT_ROUTE_ROLLUP_SQL)
    assert_same_rows(streams.streaming_hub_alert_counts(spark, folder, os.path.join(scratch_dir, "h")),
                     con, streams.STREAMING_HUB_ALERT_COUNTS_SQL)
    assert_same_rows(loading.refresh_reports(spark, folder, store_dir=os.path.join(scratch_dir, "r")),
                     con, loading.REFRESH_REPORTS_SQL)
    assert_same_rows(loading.incremental_shipment_load(spark, folder, os.path.join(scratch_dir, "i")),
                     con, loading.INCREMENTAL_SHIPMENT_LOAD_SQL)

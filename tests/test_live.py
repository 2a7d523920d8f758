"""Live-model jobs with made-up stand-in models: fallback order and grounding rules."""

from __future__ import annotations

import json
import os
import sys

from pyspark import cloudpickle

from seaward import schema as S
from seaward.operators.models import call_models
from seaward.plans import live, triage
from seaward.sources.tables import read_table
from tests.conftest import tables_dir

# Ship the made-up models in this module to the workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extractor(prompt):
    # Made-up model: names the first hub it finds in the prompt's alert line.
    alert = prompt.split("Alert: ", 1)[1].split("\n", 1)[0].lower()
    hub = next((h for h in ("Singapore", "Shanghai", "Busan") if h.lower() in alert), None)
    return json.dumps({"disruption_type": "Strike", "affected_hub": hub})


def broken(prompt):
    raise RuntimeError("made-up outage for the test")


def planner(prompt):
    return " primary plan "


def fallback_planner(prompt):
    return "fallback plan"


def test_plan_drafting_follows_mode_rules(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    plans = {r.alert_id: r for r in live.plan_drafting(
        spark, folder, [("primary-llm", planner)], [("fallback-llm", fallback_planner)],
        os.path.join(scratch_dir, "a")).collect()}
    stored = {r.alert_id: r for r in triage.limit_context(spark, folder).collect()}
    assert plans.keys() == stored.keys()
    for alert_id, row in plans.items():
        if row.route_count == 0:
            assert row.plan_source == "halt_all"
        elif row.full_context:
            assert (row.plan_source, row.routing_plan) == ("primary-llm", "primary plan")
        else:
            assert (row.plan_source, row.routing_plan) == ("fallback-llm", "fallback plan")


def test_plan_drafting_when_models_fail(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    rows = live.plan_drafting(spark, folder, [("primary-llm", broken)], [("fallback-llm", broken)],
                              os.path.join(scratch_dir, "b")).collect()
    sources = {r.plan_source for r in rows}
    assert sources <= {"halt_all", "divert_top_route", "halt_partial"}
    assert "divert_top_route" in sources and "halt_partial" in sources


def test_triage_with_live_extraction(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    rows = live.triage_with_models(
        spark, folder, [("fallback-llm", extractor)], [("primary-llm", broken)],
        [("fallback-llm", fallback_planner)], os.path.join(scratch_dir, "c")).collect()
    assert len(rows) == len({r.alert_id for r in rows})
    for r in rows:
        assert r.hub_source in ("model", "keyword", "none")
        if r.route_count > 0:
            assert r.plan_source == "fallback-llm"
    categories = live.alert_categorization(spark, folder, [("a", broken), ("b", lambda p: "  Strike\n")],
                                           os.path.join(scratch_dir, "d")).collect()
    assert {(c.category, c.model_name) for c in categories} == {("Strike", "b")}


def test_calls_are_spread_over_tasks(spark):
    def task(prompt):
        from pyspark import TaskContext

        return str(TaskContext.get().partitionId())

    prompts = spark.range(40).selectExpr("concat('prompt ', id) AS prompt")
    replies = call_models(prompts, "prompt", [("echo", task)], tasks=4).collect()
    assert len(replies) == 40
    assert {r.reply for r in replies} == {"0", "1", "2", "3"}


def moody_planner(prompt):
    # Made-up model: fails, says nothing or answers with something else than text by turns.
    kind = len(prompt) % 4
    if kind == 0:
        raise TimeoutError("made-up timeout for the test")
    return [None, 7, "  divert  "][kind - 1]


def test_recorded_runs_keep_every_try(spark, scratch_dir):
    folder = tables_dir("sf0.01")
    models = {"primary-llm": moody_planner, "fallback-llm": fallback_planner}
    runs = live.record_triage_runs(spark, folder, models, scratch_dir)
    assert runs.columns == ["run_id", "alert_id", "full_context", "started_at", "db_latency", "inference_time", "throughput",
                            "route_count", "cost_impact", "routing_plan", "plan_source", "guardrail_passed"]
    rows = {(r.alert_id, r.full_context): r for r in runs.collect()}
    expected = {(r.alert_id, r.mode_full): r for r in triage.dual_mode_triage(spark, folder).collect()}
    assert rows.keys() == expected.keys() and len({r.run_id for r in rows.values()}) == len(rows)
    tries = {}
    stored = read_table(spark, os.path.join(scratch_dir, "model_replies"), S.MODEL_REPLIES).orderBy("alert_id", "attempt").collect()
    assert len({t.reply_id for t in stored}) == len(stored)
    for t in stored:
        tries.setdefault(t.alert_id, []).append(t)
    sources = set()
    for (alert_id, full), run in rows.items():
        made = tries.get(alert_id, [])
        assert (run.route_count, run.guardrail_passed) == (expected[alert_id, full].route_count, expected[alert_id, full].guardrail_passed)
        assert [t.attempt for t in made] == list(range(1, len(made) + 1))
        sources.add(run.plan_source)
        if run.route_count == 0:
            assert run.plan_source == "halt_all" and not made and run.inference_time == 0
        elif full:
            assert [t.model_name for t in made[1:]] == ["primary-llm", "fallback-llm"][: len(made) - 1]
            assert run.routing_plan == ("divert" if len(made) == 2 else "fallback plan")
            assert len(made) == 2 or (made[1].reply is None and made[1].error != "")
        else:
            assert (made[0].model_name, run.plan_source) == ("fallback-llm", "fallback-llm")
        base, rate = (12000, 15) if full and run.route_count else (145000, 750)
        hundredths = round(run.db_latency * 100) + round(run.inference_time * 100)
        assert run.cost_impact == base + hundredths * rate // 100
        assert run.db_latency > 0 and run.inference_time >= 0 and run.throughput > 0
    assert sources == {"halt_all", "primary-llm", "fallback-llm"}
    assert any("TimeoutError" in (t.error or "") for t in stored) and any("no text" in (t.error or "") for t in stored)
    kept = read_table(spark, os.path.join(scratch_dir, "triage_runs"), S.TRIAGE_RUNS)
    assert kept.count() == len(rows) and kept.filter("accuracy IS NOT NULL").isEmpty()

"""Hand-built edge cases for filters, rollups, rankings, plans, the guardrail and costs.

All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.operators import context, filters, models, planning, ranking, rollups, runs
from seaward.operators.triage import triage
from seaward.plans import reports
from tests.conftest import tables_dir

# Ship the made-up models in this module to the workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def shipments(spark, rows):
    """Shipments from partial dicts; unspecified columns take plain valid values."""
    base = dict(shipment_id="S", origin_port="Singapore", destination_port="Rotterdam",
                vessel_type="Tanker", commodity="Textiles", units=1000, weight_kg=1.0,
                departure_date=dt.date(2025, 3, 1), eta_date=dt.date(2025, 3, 20),
                status="IN_TRANSIT", route_risk_score=0.5, carrier_id="CARRIER-1",
                disruption_flag=False, recorded_at=dt.datetime(2025, 3, 1))
    full = [tuple(dict(base, **r)[c] for c in S.SHIPMENT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, S.SHIPMENTS)


def test_window_bounds(spark):
    df = shipments(spark, [
        dict(shipment_id="a", departure_date=dt.date(2024, 12, 30)),  # 91 days before
        dict(shipment_id="b", departure_date=dt.date(2024, 12, 31)),  # 90 days before
        dict(shipment_id="c", departure_date=dt.date(2025, 4, 2)),    # after as_of
        dict(shipment_id="d", departure_date=None),
    ])
    kept = {r.shipment_id for r in filters.recent_departures(df, "2025-03-31", 90).collect()}
    assert kept == {"b", "c"}


def test_hub_is_a_value(spark):
    df = shipments(spark, [dict(shipment_id="a"), dict(shipment_id="b", origin_port=" Singapore")])
    assert filters.from_hub(df, "singapore").count() == 0
    assert filters.from_hub(df, "Singa'pore\"; --").count() == 0
    assert [r.shipment_id for r in filters.from_hub(df, "Singapore").collect()] == ["a"]


def test_average_rounds_half_away_from_zero(spark):
    df = shipments(spark, [
        dict(shipment_id="a", route_risk_score=0.5),
        dict(shipment_id="b", route_risk_score=0.501),
        dict(shipment_id="c", route_risk_score=0.501),  # copy below is the same shipment
        dict(shipment_id="c", route_risk_score=0.501),
        dict(shipment_id="n1", origin_port="Busan", route_risk_score=None, units=None,
             disruption_flag=None),
        dict(shipment_id="n2", origin_port="Busan", route_risk_score=None, units=None,
             disruption_flag=None),
        dict(shipment_id="m1", origin_port="Tokyo", route_risk_score=-0.0005),
    ])
    got = {r.origin_port: r for r in rollups.route_rollup(df, "2025-03-31").collect()}
    sg = got["Singapore"]
    assert (sg.shipment_count, sg.total_units, sg.avg_risk) == (3, 3000, 0.501)
    assert got["Busan"].avg_risk is None and got["Busan"].total_units is None
    assert got["Busan"].disrupted_count == 0 and got["Busan"].shipment_count == 2
    assert got["Tokyo"].avg_risk == -0.001
    listing = {r.shipment_id: r.risk_score for r in filters.risk_listing(df).collect()}
    assert listing["m1"] == -0.001 and listing["a"] == 0.5


def test_exact_average_of_many_scores(spark):
    n = 30001
    df = spark.range(n).select(
        F.format_string("S%06d", "id").alias("shipment_id"),
        F.lit("Singapore").alias("origin_port"), F.lit("Rotterdam").alias("destination_port"),
        F.lit("Tanker").alias("vessel_type"), F.lit(1).cast("long").alias("units"),
        F.lit(dt.date(2025, 3, 1)).alias("departure_date"),
        F.when(F.col("id") == 0, F.lit(0.9999)).otherwise(F.lit(0.5004)).alias("route_risk_score"),
        F.lit(False).alias("disruption_flag"),
    )
    # sum of basis points = 9999 + 30000 * 5004, mean = 5004.165 bp -> 0.50041665 -> 0.5
    row = rollups.route_rollup(df, "2025-03-31").first()
    assert row.avg_risk == 0.5


def test_empty_load_check(spark):
    empty = shipments(spark, []).limit(0)
    row = rollups.load_check(empty).first()
    assert (row.cnt, row.at_risk) == (0, 0)


def test_top_risk_order_and_rounding(spark):
    df = shipments(spark, [
        dict(shipment_id="b", route_risk_score=0.9996),
        dict(shipment_id="a", route_risk_score=0.9999),
        dict(shipment_id="a", route_risk_score=0.9999),
        dict(shipment_id="c", route_risk_score=None),
        dict(shipment_id="d", route_risk_score=0.9996),
    ])
    got = [(r.rank, r.shipment_id, r.risk_score) for r in
           ranking.top_risk_shipments(df, 3).orderBy("rank").collect()]
    assert got == [(1, "a", 1.0), (2, "b", 1.0), (3, "d", 1.0)]


def test_top_routes_agree_for_every_hub(spark):
    folder = tables_dir("odd")
    per_hub = reports.top_routes_per_hub(spark, folder).collect()
    hubs = sorted({r.origin_port for r in per_hub})
    for hub in hubs[:12]:
        one = [tuple(r) for r in reports.hub_top_routes(spark, folder, hub=hub).orderBy("route_rank").collect()]
        mine = sorted((r.route_rank, r.origin_port, *tuple(r)[2:]) for r in per_hub if r.origin_port == hub)
        assert one == [tuple(x) for x in mine]


def test_top_routes_tie_break(spark):
    rows = [dict(shipment_id=f"s{i}", destination_port=f"D{i:02d}", units=100) for i in range(12)]
    df = shipments(spark, rows)
    routes = rollups.route_rollup(df, "2025-03-31")
    top = ranking.top_routes_per_hub(routes, 10).orderBy("route_rank").collect()
    assert [r.destination_port for r in top] == [f"D{i:02d}" for i in range(10)]


def alerts_frame(spark, rows):
    return spark.createDataFrame(
        rows, "alert_id long, raised_at timestamp_ntz, disruption_alert string, "
              "full_context boolean, model_reply string, source string")


def test_triage_edge_cases(spark):
    ts = dt.datetime(2025, 3, 30)
    ship = shipments(spark, [dict(shipment_id=f"s{i}", destination_port=f"D{i}", units=10 * (i + 1))
                             for i in range(4)] + [
        dict(shipment_id="t0", origin_port="Tokyo", destination_port="X")])
    alerts = alerts_frame(spark, [
        (1, ts, "Strike at Rotterdam", True, None, "ops"),            # no routes
        (2, ts, "Strike at Singapore", True, None, "ops"),            # 4 routes, no reply
        (3, ts, "Strike at Singapore", False, None, "ops"),           # degraded
        (4, ts, "Strike at Tokyo", True, None, "ops"),                # 1 route
        (5, ts, "Strike at Singapore", True, None, "ops"),            # model reply
        (5, ts, "Strike at Singapore", True, None, "ops"),            # copy
        (6, ts, "Strike at Singapore", False, None, "ops"),           # fallback reply
    ])
    replies = spark.createDataFrame([
        (1, 5, "plan", "primary-llm", 1, None, "HTTP 503", 10),
        (2, 5, "plan", "fallback-llm", 2, "  Reroute via air.  ", None, 10),
        (3, 6, "plan", "primary-llm", 1, "ignored in degraded mode", None, 10),
        (4, 6, "plan", "fallback-llm", 2, "Hold cargo.", None, 10),
    ], "reply_id long, alert_id long, step string, model_name string, attempt int, "
       "reply string, error string, latency_ms long")
    got = {r.alert_id: r for r in triage(alerts, ship, replies, as_of="2025-03-31").collect()}
    assert len(got) == 6
    assert (got[1].route_count, got[1].plan_source, got[1].guardrail_passed) == (0, "halt_all", False)
    assert got[1].routing_plan == planning.HALT_ALL_PLAN and got[1].routes_json == "[]"
    assert (got[2].route_count, got[2].plan_source, got[2].guardrail_passed) == (4, "divert_top_route", True)
    assert got[2].routing_plan == "EMERGENCY: Divert 40 units from Singapore → D3 via air freight immediately."
    assert (got[3].route_count, got[3].plan_source, got[3].guardrail_passed) == (2, "halt_partial", False)
    assert got[3].routing_plan == planning.HALT_PARTIAL_PLAN
    assert (got[4].route_count, got[4].guardrail_passed) == (1, False)
    assert (got[5].plan_source, got[5].routing_plan) == ("fallback-llm", "Reroute via air.")
    assert (got[6].plan_source, got[6].routing_plan) == ("fallback-llm", "Hold cargo.")


def test_guardrail_thresholds(spark):
    rows = spark.createDataFrame([(1, True, 2), (2, True, 3), (3, False, 10)],
                                 "alert_id long, full_context boolean, route_count int")
    got = {r.alert_id: r for r in planning.apply_guardrail(rows).collect()}
    assert [got[i].guardrail_passed for i in (1, 2, 3)] == [False, True, False]
    assert got[1].guardrail_reason != got[2].guardrail_reason


def test_cost_tiers(spark):
    runs_df = spark.createDataFrame(
        [(1, 1, True, 0.75, 0.75, 3), (2, 1, False, 0.75, 0.75, 3), (3, 1, True, 1.0, None, 3),
         (4, 1, True, 1.0, 0.5, 0)],
        "run_id long, alert_id long, full_context boolean, db_latency double, "
        "inference_time double, route_count int")
    got = {r.run_id: (r.tier, r.cost_impact) for r in planning.cost_impact(runs_df).collect()}
    assert got == {1: ("full", 12022), 2: ("degraded", 146125), 3: ("full", None),
                   4: ("degraded", 146125)}


def test_limit_context_keeps_order(spark):
    attached = spark.createDataFrame(
        [(1, "H", False, [("H", f"D{i}", "T", 1, 10 - i, 0.1, 0) for i in range(5)])],
        f"alert_id long, affected_hub string, full_context boolean, routes array<{S.ROUTE_RECORD.simpleString()}>")
    limited = context.limit_context(attached.withColumn("route_count", F.size("routes"))).first()
    assert limited.route_count == 2 and [r.destination_port for r in limited.routes] == ["D0", "D1"]


def test_audit_log_shape(spark):
    triaged = spark.createDataFrame(
        [(1, True, "Strike", "Singapore", "model", 2, "primary-llm", False)],
        "alert_id long, full_context boolean, disruption_type string, affected_hub string, "
        "hub_source string, route_count int, plan_source string, guardrail_passed boolean")
    log = planning.audit_log(triaged).orderBy("seq").collect()
    assert [r.seq for r in log] == list(range(8))
    assert [r.step for r in log] == ["classify"] * 2 + ["fetch"] * 2 + ["plan"] * 2 + ["gate"] * 2
    assert "Strike" in log[1].message and "Singapore" in log[1].message
    assert "2" in log[3].message and "primary-llm" in log[5].message
    assert "failed" in log[7].message and "2" in log[7].message
    assert all(r.message for r in log)


def flaky(prompt):
    raise RuntimeError("made-up outage for the test")


def echo(prompt):
    return "reply to " + prompt


def test_model_fallback_order(spark):
    prompts = spark.createDataFrame([("p1",), ("p1",), ("p2",)], "prompt string")
    got = {r.prompt: r for r in models.call_models(prompts, "prompt", [("a", flaky), ("b", echo)]).collect()}
    assert len(got) == 2
    assert (got["p1"].reply, got["p1"].model_name, got["p1"].error) == ("reply to p1", "b", None)
    failed = models.call_models(prompts, "prompt", [("a", flaky), ("b", flaky)]).collect()
    assert all(r.reply is None and r.model_name is None and "b:" in r.error for r in failed)


def test_logged_model_resolution(spark):
    replies = spark.createDataFrame([
        (1, 7, "plan", "primary-llm", 1, None, "HTTP 429", 5),
        (2, 7, "plan", "fallback-llm", 2, "ok", None, 5),
        (2, 7, "plan", "fallback-llm", 2, "ok", None, 5),
        (3, 8, "plan", "primary-llm", 1, None, "HTTP 503", 5),
        (4, 8, "plan", "fallback-llm", 2, None, "timeout", 5),
    ], "reply_id long, alert_id long, step string, model_name string, attempt int, "
       "reply string, error string, latency_ms long")
    got = {r.alert_id: r for r in models.enrich_with_models(replies).collect()}
    assert (got[7].reply, got[7].model_name, got[7].error, got[7].tries) == ("ok", "fallback-llm", None, 2)
    assert (got[8].reply, got[8].model_name, got[8].error, got[8].tries) == (None, None, "timeout", 2)


def test_compare_runs_guards(spark):
    latest = spark.createDataFrame([
        (1, False, 10.0, 1.0, 100, 40.0, 2), (1, True, 0.0, 1.0, 900, 97.5, 5),
        (2, False, None, 1.0, 100, None, 2), (2, True, 2.0, 1.0, 900, 98.0, 5),
        (3, True, 1.0, 1.0, 900, 98.0, 5),
    ], "alert_id long, full_context boolean, db_latency double, inference_time double, "
       "throughput long, accuracy double, route_count int")
    got = {r.alert_id: r for r in runs.compare_runs(latest).collect()}
    assert set(got) == {1, 2}
    assert (got[1].speedup, got[1].latency_saved, got[1].accuracy_gain) == (0.0, 10.0, 57.5)
    assert got[1].cost_saved == (145000 + 1100 * 750 // 100) - (12000 + 100 * 15 // 100)
    assert got[2].speedup is None and got[2].latency_saved is None and got[2].accuracy_gain is None
    ties = spark.createDataFrame([
        (4, False, 2.35, 1.0, 1, 40.0, 2), (4, True, 1.0, 1.0, 1, 40.25, 5),
        (5, False, 1.0, 1.0, 1, 40.25, 2), (5, True, 1.0, 1.0, 1, 40.0, 5),
    ], latest.schema)
    tied = {r.alert_id: (r.speedup, r.accuracy_gain) for r in runs.compare_runs(ties).collect()}
    assert tied == {4: (2.4, 0.3), 5: (1.0, -0.2)}
    summary = runs.mode_comparison_summary(runs.compare_runs(latest.limit(0))).first()
    assert (summary.alerts, summary.total_cost_saved, summary.mean_speedup) == (0, 0, None)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    folder = tables_dir(scale)
    approx = {tuple(r[:3]): r.approx_shipments
              for r in reports.approx_distinct_shipments_per_route(spark, folder).collect()}
    exact = {tuple(r[:3]): r.shipment_count for r in reports.route_rollup(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, (key, approx[key], n)
        if n <= 100:
            assert approx[key] == n, (key, approx[key], n)


def test_prompts_carry_what_each_kind_needs(spark):
    # Made-up alerts: one with routes, one with null type and hub.
    record = ("Singapore", "Rotterdam", "Tanker", 3, 900, 0.5, 1)
    rows = spark.createDataFrame(
        [(1, "  Strike at Singapore  ", "Strike", "Singapore", [record], 1),
         (2, "Flood somewhere", None, None, [], 0)],
        f"alert_id long, disruption_alert string, disruption_type string, affected_hub string, "
        f"routes array<{S.ROUTE_RECORD.simpleString()}>, route_count int")
    prompts = {}
    for kind in planning.PROMPT_KINDS:
        got = {r.alert_id: r.prompt for r in planning.build_prompts(rows, kind).collect()}
        again = {r.alert_id: r.prompt for r in planning.build_prompts(rows, kind).collect()}
        assert got == again
        prompts[kind] = got
        assert "  Strike at Singapore  " in got[1] and "Flood somewhere" in got[2]
        assert "null" not in got[2] and "None" not in got[2]
    assert "disruption_type" in prompts["extraction"][1] and "affected_hub" in prompts["extraction"][1]
    assert "JSON" in prompts["extraction"][1]
    grounded = prompts["grounded"][1]
    assert "Strike" in grounded and "Singapore" in grounded and "Route count: 1" in grounded
    assert '"destination_port":"Rotterdam"' in grounded
    partial = prompts["partial"][1]
    assert "Route count: 1" in partial and "Routes wanted: 10" in partial and '"total_units":900' in partial
    with pytest.raises(ValueError):
        planning.prompt_for("unknown")


def test_keep_keys_filters_by_lists_of_any_size(spark):
    from seaward.operators.joins import keep_keys

    big = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "hub string, n int")
    keys = spark.createDataFrame([("a",), ("a",), (None,), ("c",)], "hub string")
    assert [r.n for r in keep_keys(big, keys, "hub").collect()] == [1]



def test_order_report_breaks_ties_by_keys(spark):
    df = spark.createDataFrame(
        [("b", "x", 5), ("a", "y", 5), ("a", "x", None), ("c", "z", 9)], "p string, s string, n long")
    got = [(r.p, r.s) for r in ranking.order_report(df, "n", ["p", "s"]).collect()]
    assert got == [("c", "z"), ("a", "y"), ("b", "x"), ("a", "x")]

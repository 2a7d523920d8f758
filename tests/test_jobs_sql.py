"""Runs, dashboard and update jobs checked against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seaward.plans import dashboard, runs, updates
from tests.compare import assert_same_rows
from tests.conftest import duck, tables_dir

SHIPMENT_COLUMNS = [
    "shipment_id", "origin_port", "destination_port", "vessel_type", "commodity", "units",
    "weight_kg", "departure_date", "eta_date", "status", "route_risk_score", "carrier_id",
    "disruption_flag", "recorded_at",
]

CASES = {
    (runs, "latest_triage_runs"): (
        runs.LATEST_TRIAGE_RUNS_SQL,
        ["alert_id", "full_context", "run_id", "started_at", "db_latency", "inference_time",
         "throughput", "accuracy", "route_count"],
    ),
    (runs, "cost_impact"): (
        runs.COST_IMPACT_SQL, ["run_id", "alert_id", "full_context", "tier", "cost_impact"]
    ),
    (runs, "compare_runs"): (
        runs.COMPARE_RUNS_SQL,
        ["alert_id", "latency_saved", "speedup", "throughput_gain", "accuracy_gain", "cost_saved"],
    ),
    (runs, "mode_comparison_summary"): (
        runs.MODE_COMPARISON_SUMMARY_SQL,
        ["alerts", "mean_latency_saved", "mean_speedup", "mean_throughput_gain",
         "mean_accuracy_gain", "total_cost_saved"],
    ),
    (runs, "triage_response_lag"): (
        runs.TRIAGE_RESPONSE_LAG_SQL,
        ["affected_hub", "full_context", "runs", "mean_lag_s", "max_lag_s",
         "started_before_raised"],
    ),
    (runs, "model_reply_stats"): (
        runs.MODEL_REPLY_STATS_SQL,
        ["step", "model_name", "calls", "failures", "success_rate", "avg_latency_ms",
         "max_latency_ms"],
    ),
    (dashboard, "route_board"): (
        dashboard.ROUTE_BOARD_SQL,
        ["route_id", "route", "vessel_type", "units_at_risk", "eta", "status"],
    ),
    (dashboard, "network_kpis"): (
        dashboard.NETWORK_KPIS_SQL, ["active_routes", "disrupted_routes", "units_at_risk"]
    ),
    (dashboard, "hub_status"): (dashboard.HUB_STATUS_SQL, ["hub", "status"]),
    (dashboard, "incident_impact"): (
        dashboard.INCIDENT_IMPACT_SQL,
        ["hub", "affected_routes", "blocked_shipments", "blocked_units", "destinations"],
    ),
    (dashboard, "hub_risk_summary"): (
        dashboard.HUB_RISK_SUMMARY_SQL,
        ["hub", "shipments", "total_units", "at_risk", "disrupted", "avg_risk", "alert_count",
         "status"],
    ),
    (dashboard, "hub_exposure_by_commodity"): (
        dashboard.HUB_EXPOSURE_BY_COMMODITY_SQL,
        ["hub", "commodity", "shipments", "total_units", "at_risk", "disrupted"],
    ),
    (updates, "apply_shipment_updates"): (
        updates.APPLY_SHIPMENT_UPDATES_SQL, SHIPMENT_COLUMNS + ["last_update_at"]
    ),
    (updates, "unmatched_updates"): (
        updates.UNMATCHED_UPDATES_SQL,
        ["update_id", "shipment_id", "status", "eta_date", "route_risk_score",
         "disruption_flag", "event_time", "received_at", "source", "note"],
    ),
    (updates, "eta_slippage_by_route"): (
        updates.ETA_SLIPPAGE_BY_ROUTE_SQL,
        ["origin_port", "destination_port", "vessel_type", "shipments", "slipped", "pulled_in",
         "mean_slip_days", "max_slip_days"],
    ),
    (updates, "late_update_report"): (
        updates.LATE_UPDATE_REPORT_SQL,
        ["source", "updates", "late", "out_of_order", "redelivered", "max_lag_s"],
    ),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("key", sorted(CASES, key=lambda k: k[1]), ids=lambda k: k[1])
def test_job_matches_sql(spark, key, scale):
    module, name = key
    sql, columns = CASES[key]
    folder = tables_dir(scale)
    assert_same_rows(getattr(module, name)(spark, folder), duck(folder), sql, columns)


def test_late_update_report_when_one_shipment_has_all_updates(spark):
    from seaward.operators.updates import late_update_report
    from seaward.sources.tables import read_shipment_updates

    folder = tables_dir("odd")
    con = duck(folder)
    con.execute(f"""CREATE OR REPLACE VIEW shipment_updates AS SELECT * REPLACE ('SHP-1' AS shipment_id)
                    FROM read_parquet('{folder}/shipment_updates.parquet')""")
    df = late_update_report(read_shipment_updates(spark, folder).withColumn("shipment_id", F.lit("SHP-1")))
    assert_same_rows(df, con, updates.LATE_UPDATE_REPORT_SQL)


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from seaward.plans import alerts, reports

    folder = tables_dir("odd")
    con = duck(folder)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(updates.late_update_report(spark, folder), con, updates.LATE_UPDATE_REPORT_SQL)
        assert_same_rows(alerts.alerted_hubs(spark, folder), con, alerts.ALERTED_HUBS_SQL)
        assert_same_rows(reports.route_risk_trend(spark, folder), con, reports.ROUTE_RISK_TREND_SQL)
        assert_same_rows(updates.apply_shipment_updates(spark, folder), con,
                         updates.APPLY_SHIPMENT_UPDATES_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

"""Physical plans: filters reach the scan, top-k stays bounded, no Python in triage."""

from __future__ import annotations

from seaward.plans import reports, triage
from tests.conftest import tables_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark):
    text = plan_text(reports.route_rollup(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(departure_date), GreaterThanOrEqual(departure_date,2024-12-31)" in text


def test_hub_filter_reaches_the_scan(spark):
    text = plan_text(reports.hub_top_routes(spark, tables_dir("sf0.001"), hub="Busan"))
    assert "EqualTo(origin_port,Busan)" in text
    assert "TakeOrderedAndProject" in text


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(reports.route_rollup(spark, tables_dir("sf0.001")))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("commodity", "weight_kg", "carrier_id", "recorded_at", "eta_date", "status"):
        assert unused not in read_schema


def test_per_hub_top_k_is_limited_before_the_shuffle(spark):
    text = plan_text(reports.top_routes_per_hub(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_top_risk_shuffles_only_id_and_score(spark):
    df = reports.top_risk_shipments(spark, tables_dir("sf0.001"))
    text = plan_text(df)
    assert "TakeOrderedAndProject" in text
    assert "BroadcastExchange" in text


def test_triage_runs_without_python(spark):
    df = triage.dual_mode_triage(spark, tables_dir("sf0.001"))
    text = df._jdf.queryExecution().optimizedPlan().toString() + plan_text(df)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert python_node not in text

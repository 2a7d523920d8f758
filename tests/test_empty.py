"""Every job runs on empty tables and returns the empty (or zero) answer."""

from __future__ import annotations

import os

import pytest

from seaward.plans import alerts, dashboard, loading, reports, runs, triage, updates
from seaward.schema import TABLES

JOBS = [
    (reports, "route_rollup"), (reports, "top_risk_shipments"), (reports, "hub_top_routes"),
    (reports, "top_routes_per_hub"), (reports, "ranked_route_report"),
    (reports, "approx_distinct_shipments_per_route"), (alerts, "alerted_hubs"),
    (triage, "dual_mode_triage"), (triage, "route_context"), (runs, "compare_runs"),
    (dashboard, "route_board"), (dashboard, "incident_impact"),
    (updates, "apply_shipment_updates"), (updates, "late_update_report"),
    (loading, "shipment_quarantine"), (loading, "off_form_values"),
]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j[1])
def test_job_on_empty_tables(spark, empty_tables, job):
    module, name = job
    assert getattr(module, name)(spark, empty_tables).count() == 0


def test_single_row_answers_on_empty_tables(spark, empty_tables):
    assert tuple(reports.load_check(spark, empty_tables).first()) == (0, 0)
    assert tuple(dashboard.network_kpis(spark, empty_tables).first()) == (0, 0, 0)
    summary = runs.mode_comparison_summary(spark, empty_tables).first()
    assert (summary.alerts, summary.total_cost_saved, summary.mean_speedup) == (0, 0, None)

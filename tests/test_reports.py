"""Shipment reports checked against their SQL statements on the small and odd tables."""

from __future__ import annotations

import pytest

from seaward.plans import reports
from tests.compare import assert_same_rows
from tests.conftest import duck, tables_dir

SHIPMENT_COLUMNS = [
    "shipment_id", "origin_port", "destination_port", "vessel_type", "commodity", "units",
    "weight_kg", "departure_date", "eta_date", "status", "route_risk_score", "carrier_id",
    "disruption_flag", "recorded_at",
]
ROUTE_COLUMNS = [
    "origin_port", "destination_port", "vessel_type", "shipment_count", "total_units",
    "avg_risk", "disrupted_count",
]

CASES = {
    "read_shipments_table": (reports.READ_SHIPMENTS_SQL, SHIPMENT_COLUMNS),
    "distinct_shipments": (reports.DISTINCT_SHIPMENTS_SQL, SHIPMENT_COLUMNS),
    "recent_departures": (reports.RECENT_DEPARTURES_SQL, SHIPMENT_COLUMNS),
    "from_hub": (reports.FROM_HUB_SQL, SHIPMENT_COLUMNS),
    "with_status": (reports.WITH_STATUS_SQL, SHIPMENT_COLUMNS),
    "risk_listing": (
        reports.RISK_LISTING_SQL,
        ["shipment_id", "origin_port", "destination_port", "vessel_type", "commodity",
         "units", "status", "risk_score", "eta_date"],
    ),
    "route_rollup": (reports.ROUTE_ROLLUP_SQL, ROUTE_COLUMNS),
    "port_status_rollup": (
        reports.PORT_STATUS_ROLLUP_SQL,
        ["origin_port", "status", "shipments", "total_units", "avg_risk"],
    ),
    "at_risk_by_port": (reports.AT_RISK_BY_PORT_SQL, ["origin_port", "shipments"]),
    "load_check": (reports.LOAD_CHECK_SQL, ["cnt", "at_risk"]),
    "top_risk_shipments": (
        reports.TOP_RISK_SHIPMENTS_SQL,
        ["rank", "shipment_id", "origin_port", "destination_port", "vessel_type",
         "commodity", "units", "status", "risk_score", "eta_date"],
    ),
    "ranked_route_report": (reports.RANKED_ROUTE_REPORT_SQL, ["report_rank"] + ROUTE_COLUMNS),
    "hub_top_routes": (reports.HUB_TOP_ROUTES_SQL, ["route_rank"] + ROUTE_COLUMNS),
    "top_routes_per_hub": (
        reports.TOP_ROUTES_PER_HUB_SQL,
        ["origin_port", "route_rank"] + ROUTE_COLUMNS[1:],
    ),
    "route_status_mix": (
        reports.ROUTE_STATUS_MIX_SQL,
        ["origin_port", "destination_port", "vessel_type", "at_risk", "delayed",
         "in_transit", "on_schedule", "other_status", "delayed_share"],
    ),
    "ranked_port_status_report": (
        reports.RANKED_PORT_STATUS_REPORT_SQL,
        ["origin_port", "status", "shipments", "total_units", "avg_risk", "report_rank"],
    ),
    "carrier_risk_report": (
        reports.CARRIER_RISK_REPORT_SQL,
        ["carrier_id", "shipments", "total_units", "at_risk", "disrupted", "avg_risk"],
    ),
    "route_risk_trend": (
        reports.ROUTE_RISK_TREND_SQL,
        ["origin_port", "destination_port", "vessel_type", "week", "shipment_count",
         "total_units", "avg_risk", "disrupted_count"],
    ),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, name, scale):
    sql, columns = CASES[name]
    folder = tables_dir(scale) if scale != "odd" else tables_dir("odd")
    df = getattr(reports, name)(spark, folder)
    assert_same_rows(df, duck(folder), sql, columns)

"""Relations that must hold between jobs, on the tables with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from seaward.plans import dashboard, reports, triage
from tests.conftest import tables_dir

ODD = tables_dir("odd")


def test_at_risk_counts_add_up(spark):
    per_port = reports.at_risk_by_port(spark, ODD).agg(F.sum("shipments")).first()[0]
    check = reports.load_check(spark, ODD).first()
    null_origin = (
        reports.distinct_shipments(spark, ODD)
        .filter((F.col("status") == "AT_RISK") & F.col("origin_port").isNull())
        .count()
    )
    assert per_port + null_origin == check.at_risk <= check.cnt
    from_rollup = (
        reports.port_status_rollup(spark, ODD)
        .filter((F.col("status") == "AT_RISK") & F.col("origin_port").isNotNull())
        .agg(F.sum("shipments"))
        .first()[0]
    )
    assert from_rollup == per_port


def test_status_mix_adds_up(spark):
    mix = reports.route_status_mix(spark, ODD).alias("m")
    routes = reports.route_rollup(spark, ODD).alias("r")
    keys = ["origin_port", "destination_port", "vessel_type"]
    joined = mix.join(routes, [F.col(f"m.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys])
    bad = joined.filter(
        F.col("at_risk") + F.col("delayed") + F.col("in_transit") + F.col("on_schedule")
        + F.col("other_status") != F.col("shipment_count")
    )
    assert joined.count() == routes.count() and bad.count() == 0


def test_route_counts_cover_recent_shipments(spark):
    total = reports.route_rollup(spark, ODD).agg(F.sum("shipment_count")).first()[0]
    recent = reports.recent_departures(spark, ODD).select("shipment_id").distinct().count()
    assert total == recent


def test_context_limits(spark):
    limited = triage.limit_context(spark, ODD)
    assert limited.filter(F.col("route_count") > 10).count() == 0
    assert limited.filter(~F.col("full_context") & (F.col("route_count") > 2)).count() == 0
    dual = triage.dual_mode_triage(spark, ODD)
    assert dual.filter(~F.col("mode_full") & F.col("guardrail_passed")).count() == 0
    assert dual.groupBy("alert_id").count().filter(F.col("count") != 2).count() == 0


def test_units_at_risk_agree(spark):
    kpis = dashboard.network_kpis(spark, ODD).first()
    impact = dashboard.incident_impact(spark, ODD)
    totals = impact.agg(F.sum("blocked_units"), F.sum("affected_routes")).first()
    assert kpis.units_at_risk == (totals[0] or 0)
    assert kpis.disrupted_routes == (totals[1] or 0)

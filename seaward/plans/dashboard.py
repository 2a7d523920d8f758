"""Dashboard reports: hubs under alert and the routes and cargo they affect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seaward import schema as S
from seaward.operators import dashboard as ops
from seaward.plans.alerts import ALERTED_HUBS_SQL
from seaward.plans.reports import AVG_RISK_3_SQL, ROUTE_ROLLUP_SQL
from seaward.operators.alerts import alerted_hubs
from seaward.operators.rollups import hub_exposure_by_commodity as exposure, route_rollup
from seaward.sources.tables import read_alerts, read_shipments


def _hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerted_hubs(read_alerts(spark, tables_dir))


def route_board(
    spark: SparkSession, tables_dir: str, as_of: str = S.DEFAULT_AS_OF, days: int = S.DEFAULT_DAYS
) -> DataFrame:
    return ops.route_board(read_shipments(spark, tables_dir), _hubs(spark, tables_dir), as_of, days)


def network_kpis(
    spark: SparkSession, tables_dir: str, as_of: str = S.DEFAULT_AS_OF, days: int = S.DEFAULT_DAYS
) -> DataFrame:
    routes = route_rollup(read_shipments(spark, tables_dir), as_of, days)
    return ops.network_kpis(routes, _hubs(spark, tables_dir))


def hub_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.hub_status(read_shipments(spark, tables_dir), _hubs(spark, tables_dir))


def incident_impact(
    spark: SparkSession, tables_dir: str, as_of: str = S.DEFAULT_AS_OF, days: int = S.DEFAULT_DAYS
) -> DataFrame:
    routes = route_rollup(read_shipments(spark, tables_dir), as_of, days)
    return ops.incident_impact(routes, _hubs(spark, tables_dir))


def hub_risk_summary(
    spark: SparkSession, tables_dir: str, as_of: str = S.DEFAULT_AS_OF, days: int = S.DEFAULT_DAYS
) -> DataFrame:
    return ops.hub_risk_summary(read_shipments(spark, tables_dir), _hubs(spark, tables_dir), as_of, days)


def hub_exposure_by_commodity(
    spark: SparkSession, tables_dir: str, as_of: str = S.DEFAULT_AS_OF, days: int = S.DEFAULT_DAYS
) -> DataFrame:
    return exposure(read_shipments(spark, tables_dir), _hubs(spark, tables_dir), as_of, days)


# --- SQL statements of the same results (DuckDB dialect, default parameters) ---

_HUBS = f"SELECT DISTINCT hub FROM ({ALERTED_HUBS_SQL})"
_RECENT = "SELECT DISTINCT * FROM shipments WHERE departure_date >= DATE '2025-03-31' - 90"

ROUTE_BOARD_SQL = f"""
WITH s AS ({_RECENT}),
r AS (SELECT origin_port, destination_port, vessel_type, count(*) AS n,
             sum(units)::BIGINT AS u, min(eta_date) AS eta,
             count(*) FILTER (WHERE status = 'DELAYED') AS dl
      FROM s WHERE origin_port IS NOT NULL AND destination_port IS NOT NULL
                   AND vessel_type IS NOT NULL
      GROUP BY origin_port, destination_port, vessel_type)
SELECT origin_port || '/' || destination_port || '/' || vessel_type AS route_id,
       origin_port || ' → ' || destination_port AS route, vessel_type,
       CASE WHEN u IS NOT NULL THEN format('{{:,}}', u) END AS units_at_risk,
       strftime(eta, '%d %b %Y') AS eta,
       CASE WHEN origin_port IN ({_HUBS}) THEN 'Disrupted'
            WHEN dl * 4 > n THEN 'Minor Delay' ELSE 'On Schedule' END AS status
FROM r"""

NETWORK_KPIS_SQL = f"""
WITH r AS ({ROUTE_ROLLUP_SQL}),
f AS (SELECT *, coalesce(origin_port IN ({_HUBS}), false) AS hit FROM r)
SELECT count(*) AS active_routes, count(*) FILTER (WHERE hit) AS disrupted_routes,
       coalesce(sum(total_units) FILTER (WHERE hit), 0)::BIGINT AS units_at_risk
FROM f"""

HUB_STATUS_SQL = f"""
WITH p AS (SELECT origin_port AS hub FROM shipments UNION
           SELECT destination_port FROM shipments)
SELECT hub, CASE WHEN hub IN ({_HUBS}) THEN 'Disrupted' ELSE 'Nominal' END AS status
FROM p WHERE hub IS NOT NULL"""

INCIDENT_IMPACT_SQL = f"""
WITH r AS ({ROUTE_ROLLUP_SQL})
SELECT origin_port AS hub, count(*) AS affected_routes,
       sum(shipment_count)::BIGINT AS blocked_shipments,
       coalesce(sum(total_units), 0)::BIGINT AS blocked_units,
       list_sort(list_distinct(list(destination_port))) AS destinations
FROM r WHERE origin_port IN ({_HUBS}) GROUP BY origin_port"""

HUB_EXPOSURE_BY_COMMODITY_SQL = f"""
WITH s AS ({_RECENT})
SELECT origin_port AS hub, commodity, count(*) AS shipments, sum(units)::BIGINT AS total_units,
       count(*) FILTER (WHERE status = 'AT_RISK') AS at_risk,
       count(*) FILTER (WHERE disruption_flag) AS disrupted
FROM s WHERE origin_port IN ({_HUBS}) GROUP BY origin_port, commodity"""

HUB_RISK_SUMMARY_SQL = f"""
WITH s AS ({_RECENT}), a AS ({ALERTED_HUBS_SQL})
SELECT s.origin_port AS hub, count(*) AS shipments, sum(units)::BIGINT AS total_units,
       count(*) FILTER (WHERE status = 'AT_RISK') AS at_risk,
       count(*) FILTER (WHERE disruption_flag) AS disrupted,
       {AVG_RISK_3_SQL} AS avg_risk,
       coalesce(max(a.alert_count), 0)::BIGINT AS alert_count,
       CASE WHEN max(a.alert_count) IS NOT NULL THEN 'Disrupted' ELSE 'Nominal' END AS status
FROM s LEFT JOIN a ON s.origin_port = a.hub
WHERE s.origin_port IS NOT NULL GROUP BY s.origin_port"""

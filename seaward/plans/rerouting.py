"""Rerouting jobs: options around blocked routes, orders and notices to carriers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seaward import schema as S
from seaward.operators import rerouting as ops
from seaward.operators.alerts import alerted_hubs
from seaward.operators.rollups import route_rollup
from seaward.operators.triage import classify_alerts
from seaward.operators.updates import apply_shipment_updates
from seaward.plans.alerts import ALERTED_HUBS_SQL, CLASSIFIED_ALERTS_SQL
from seaward.plans.reports import RECENT_SQL, ROUTE_ROLLUP_SQL
from seaward.plans.triage import DRAFTED_SQL, triaged
from seaward.plans.updates import APPLY_SHIPMENT_UPDATES_SQL
from seaward.sources.sinks import write_parquet
from seaward.sources.tables import read_alerts, read_ports, read_shipment_updates, read_shipments
from seaward.sources.workspace import run_dir


def reroute_options(
    spark: SparkSession, tables_dir: str, as_of: str = S.DEFAULT_AS_OF, days: int = S.DEFAULT_DAYS
) -> DataFrame:
    routes = route_rollup(read_shipments(spark, tables_dir), as_of, days)
    return ops.reroute_options(routes, alerted_hubs(read_alerts(spark, tables_dir)), read_ports(spark, tables_dir))


def reroute_allocation(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    spare_pct: int = 20,
) -> DataFrame:
    return ops.reroute_allocation(reroute_options(spark, tables_dir, as_of, days).checkpoint(), spare_pct)


def shipments_bound_for_disruption(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = apply_shipment_updates(read_shipments(spark, tables_dir), read_shipment_updates(spark, tables_dir))
    return ops.shipments_bound_for_disruption(current, classify_alerts(read_alerts(spark, tables_dir)))


def reroute_orders(
    spark: SparkSession,
    tables_dir: str,
    target_dir: str | None = None,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    k: int = S.DEFAULT_TOP_ROUTES,
) -> DataFrame:
    """Store the plans in force, an order for each affected shipment and a notice for each
    carrier and plan under ``target_dir`` (a fresh folder by default).  Running the job again
    replaces all three, so nobody is notified twice of a plan.  Returns the stored orders."""
    target = target_dir or run_dir(spark, "reroute")
    path = lambda name: os.path.join(target, name)
    write_parquet(ops.plans_in_force(triaged(spark, tables_dir, as_of=as_of, days=days, k=k)), path("plans"))
    plans = spark.read.parquet(path("plans"))
    write_parquet(ops.reroute_orders(read_shipments(spark, tables_dir), plans, as_of, days), path("orders"))
    orders = spark.read.parquet(path("orders"))
    write_parquet(ops.carrier_notices(orders, plans), path("notices"))
    return orders


# --- SQL statements of the same results (DuckDB dialect, default parameters) ---

REROUTE_OPTIONS_SQL = f"""
WITH h AS (SELECT hub FROM ({ALERTED_HUBS_SQL})),
r AS (SELECT r.*, p.region FROM ({ROUTE_ROLLUP_SQL}) r LEFT JOIN ports p ON r.origin_port = p.port_name
      WHERE origin_port IS NOT NULL AND destination_port IS NOT NULL AND vessel_type IS NOT NULL),
o AS (SELECT * FROM r WHERE origin_port NOT IN (SELECT hub FROM h))
SELECT b.origin_port, b.destination_port, b.vessel_type, b.total_units AS blocked_units,
       row_number() OVER (PARTITION BY b.origin_port, b.destination_port, b.vessel_type
         ORDER BY o.avg_risk NULLS LAST, o.total_units DESC NULLS LAST, o.origin_port)::INTEGER AS option_rank,
       CASE WHEN o.origin_port IS NULL THEN 'air freight' ELSE 'alternate sea port' END AS transport,
       o.origin_port AS option_port, o.avg_risk AS option_avg_risk, o.total_units AS option_units
FROM r b LEFT JOIN o ON o.destination_port = b.destination_port AND o.vessel_type = b.vessel_type
                    AND o.region = b.region
WHERE b.origin_port IN (SELECT hub FROM h)"""

REROUTE_ORDERS_SQL = f"""
WITH t AS (SELECT *, row_number() OVER (PARTITION BY affected_hub ORDER BY raised_at DESC, alert_id DESC) AS n
           FROM ({DRAFTED_SQL}) WHERE guardrail_passed),
r AS (SELECT alert_id, unnest(routes) AS route FROM t WHERE n = 1),
s AS (SELECT DISTINCT * FROM shipments WHERE {RECENT_SQL})
SELECT s.shipment_id, r.alert_id, s.carrier_id, s.origin_port, s.destination_port, s.vessel_type, s.units
FROM s JOIN r ON s.origin_port = r.route.origin_port
  AND s.destination_port IS NOT DISTINCT FROM r.route.destination_port
  AND s.vessel_type IS NOT DISTINCT FROM r.route.vessel_type"""

SHIPMENTS_BOUND_FOR_DISRUPTION_SQL = f"""
WITH s AS ({APPLY_SHIPMENT_UPDATES_SQL}), a AS (SELECT * FROM ({CLASSIFIED_ALERTS_SQL}) WHERE affected_hub <> 'Unknown'),
j AS (SELECT s.*, a.alert_id, a.raised_at,
             row_number() OVER (PARTITION BY s.shipment_id ORDER BY a.raised_at, a.alert_id) AS n,
             count(*) OVER (PARTITION BY s.shipment_id) AS alerts
      FROM s JOIN a ON s.destination_port = a.affected_hub
        AND a.raised_at::DATE BETWEEN s.departure_date AND s.eta_date)
SELECT shipment_id, carrier_id, origin_port, destination_port, units, eta_date, alerts,
       alert_id AS first_alert_id, raised_at AS first_raised_at,
       date_diff('day', raised_at::DATE, eta_date)::INTEGER AS days_left
FROM j WHERE n = 1"""

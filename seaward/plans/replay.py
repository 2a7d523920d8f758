"""Replaying past triage decisions without hindsight."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seaward import schema as S
from seaward.operators import replay as ops
from seaward.plans.alerts import CLASSIFIED_ALERTS_SQL
from seaward.plans.reports import AVG_RISK_3_SQL
from seaward.plans.triage import planned_sql
from seaward.sources.sinks import write_parquet
from seaward.sources.tables import read_alerts, read_model_replies, read_shipments
from seaward.sources.workspace import run_dir


def replay_triage(
    spark: SparkSession,
    tables_dir: str,
    target_dir: str | None = None,
    days: int = S.DEFAULT_DAYS,
    k: int = S.DEFAULT_TOP_ROUTES,
    degraded_k: int = S.DEFAULT_DEGRADED_K,
    min_routes: int = S.DEFAULT_MIN_ROUTES,
) -> DataFrame:
    """Store every alert's triage as of the day it was raised under ``target_dir`` (a fresh
    folder in the shared folder by default) and return the stored table."""
    target = os.path.join(target_dir or run_dir(spark, "replay"), "replayed")
    tables = read_alerts(spark, tables_dir), read_shipments(spark, tables_dir), read_model_replies(spark, tables_dir)
    write_parquet(ops.replay_triage(*tables, days, k, degraded_k, min_routes), target)
    return spark.read.parquet(target)


# --- SQL statement of the same result (DuckDB dialect, default parameters) ---

REPLAY_TRIAGE_SQL = f"""
WITH a AS (SELECT *, raised_at::DATE AS as_of FROM ({CLASSIFIED_ALERTS_SQL})),
s AS (SELECT DISTINCT * FROM shipments),
r AS (SELECT d.as_of, origin_port, destination_port, vessel_type, count(*) AS shipment_count,
             sum(units)::BIGINT AS total_units, {AVG_RISK_3_SQL} AS avg_risk,
             count(*) FILTER (WHERE disruption_flag) AS disrupted_count
      FROM s JOIN (SELECT DISTINCT affected_hub, as_of FROM a) d
        ON s.origin_port = d.affected_hub AND s.departure_date >= d.as_of - 90
           AND s.recorded_at < d.as_of::TIMESTAMP
      GROUP BY d.as_of, origin_port, destination_port, vessel_type),
k AS (SELECT *, row_number() OVER (PARTITION BY origin_port, as_of ORDER BY total_units DESC NULLS LAST,
        destination_port NULLS LAST, vessel_type NULLS LAST) AS route_rank FROM r),
c AS (SELECT origin_port, as_of, list(struct_pack(origin_port := origin_port,
        destination_port := destination_port, vessel_type := vessel_type,
        shipment_count := shipment_count, total_units := total_units, avg_risk := avg_risk,
        disrupted_count := disrupted_count) ORDER BY route_rank) AS all_routes
      FROM k WHERE route_rank <= 10 GROUP BY origin_port, as_of),
l AS (SELECT a.*, CASE WHEN a.full_context THEN coalesce(c.all_routes, [])
                       ELSE coalesce(c.all_routes, [])[1:2] END AS routes
      FROM a LEFT JOIN c ON a.affected_hub = c.origin_port AND a.as_of = c.as_of)
SELECT alert_id, as_of, full_context, disruption_type, affected_hub, routes, route_count,
       routing_plan, plan_source, guardrail_passed
FROM ({planned_sql("SELECT *, len(routes)::INTEGER AS route_count FROM l")})"""

"""Scheduled jobs that run from raw tables to decisions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seaward import schema as S
from seaward.operators import detection, planning
from seaward.operators import triage as ops
from seaward.operators.updates import apply_shipment_updates, unmatched_updates
from seaward.plans.loading import load_shipments, store_risk_reports
from seaward.sources.sinks import write_parquet
from seaward.sources.tables import read_alerts, read_model_replies, read_ports, read_shipment_updates, read_shipments
from seaward.sources.workspace import run_dir


def daily_operations_run(
    spark: SparkSession,
    tables_dir: str,
    table: str = "seaward_daily.shipments",
    work_dir: str | None = None,
    as_of: str = S.DEFAULT_AS_OF,
) -> DataFrame:
    """The day's work: load valid shipments, bring them up to date, refresh the reports and
    triage every alert on the result.

    Only shipments that pass validation count in any report or plan.  Everything is stored
    inside ``work_dir`` (a fresh folder by default): ``load`` with the quarantine, ``current``,
    ``unmatched`` updates, ``reports``, ``triaged`` and ``audit_log``.  Each step replaces what
    it wrote before, so a run after a stop leaves the same tables.  Copies of a shipment are
    dropped while loading; no later step looks for them again.  Returns the triaged table.
    """
    work = work_dir or run_dir(spark, "daily")
    path = lambda name: os.path.join(work, name)
    loaded = load_shipments(spark, tables_dir, table, path("load"))
    updates = read_shipment_updates(spark, tables_dir)
    write_parquet(apply_shipment_updates(loaded, updates, dedupe=False), path("current"))
    write_parquet(unmatched_updates(loaded, updates), path("unmatched"))
    current = spark.read.parquet(path("current")).drop("last_update_at")
    store_risk_reports(current, path("reports"), as_of, dedupe=False)
    triaged = ops.triage(read_alerts(spark, tables_dir), current, read_model_replies(spark, tables_dir), as_of, dedupe=False)
    write_parquet(triaged.select(*ops.TRIAGE_COLUMNS), path("triaged"))
    stored = spark.read.parquet(path("triaged"))
    write_parquet(planning.audit_log(stored), path("audit_log"))
    return stored


def detect_disruptions(
    spark: SparkSession, tables_dir: str, target_dir: str | None = None, min_reports: int = 5
) -> DataFrame:
    """Trouble reports per port and day.  Stores them in ``days`` and an alert for each unusual
    day in ``alerts`` inside ``target_dir`` (a fresh folder by default); running again replaces
    both, so no alert is stored twice."""
    target = target_dir or run_dir(spark, "detection")
    tables = read_shipment_updates(spark, tables_dir), read_shipments(spark, tables_dir), read_ports(spark, tables_dir)
    write_parquet(detection.trouble_by_day(*tables, min_reports), os.path.join(target, "days"))
    days = spark.read.parquet(os.path.join(target, "days"))
    write_parquet(detection.trouble_alerts(days), os.path.join(target, "alerts"))
    return days


# --- SQL statement of the same result (DuckDB dialect, default parameters) ---

DETECT_DISRUPTIONS_SQL = """
WITH u AS (SELECT DISTINCT update_id, shipment_id, event_time::DATE AS day FROM shipment_updates
           WHERE status IN ('AT_RISK', 'DELAYED') OR disruption_flag),
s AS (SELECT DISTINCT shipment_id, origin_port FROM shipments WHERE origin_port IN (SELECT port_name FROM ports)),
r AS (SELECT origin_port AS hub, day, count(*) AS reports FROM u JOIN s USING (shipment_id) GROUP BY ALL),
d AS (SELECT r.hub, r.day, r.reports, unnest(generate_series(1, 14)) AS back FROM r),
p AS (SELECT d.hub, d.day, any_value(d.reports) AS reports, sum(coalesce(b.reports, 0)) AS total,
             sum(coalesce(b.reports, 0) ** 2)::BIGINT AS squares
      FROM d LEFT JOIN r b ON b.hub = d.hub AND b.day = d.day - d.back::INTEGER GROUP BY d.hub, d.day),
j AS (SELECT *, day >= (SELECT min(event_time)::DATE + 14 FROM shipment_updates) AS judged FROM p)
SELECT hub, day, reports, CASE WHEN judged THEN total / 14 END AS expected,
       judged AND reports >= 5 AND 14 * reports > total
         AND (14 * reports - total) ** 2 > 9 * (14 * squares - total ** 2) AS unusual
FROM j"""

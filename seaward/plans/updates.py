"""Status-update jobs: current shipment state, unmatched updates and feed health."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seaward import schema as S
from seaward.operators import forecast, history
from seaward.operators import updates as ops
from seaward.plans.reports import AVG_RISK_3_SQL, RECENT_SQL
from seaward.operators.filters import recent_departures
from seaward.operators.rollups import ROUTE_MEASURE_INPUTS, route_rollup
from seaward.sources.sinks import write_parquet
from seaward.sources.tables import read_shipment_updates, read_shipments
from seaward.sources.workspace import run_dir


def apply_shipment_updates(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the current state of every shipment in ``current`` and the updates that match
    no shipment in ``unmatched``, both inside ``work_dir``.  Returns the current table."""
    work = work_dir or run_dir(spark, "updates")
    shipments, updates = read_shipments(spark, tables_dir), read_shipment_updates(spark, tables_dir)
    current = os.path.join(work, "current")
    write_parquet(ops.apply_shipment_updates(shipments, updates), current)
    write_parquet(ops.unmatched_updates(shipments, updates), os.path.join(work, "unmatched"))
    return spark.read.parquet(current)


def shipment_history(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Store all versions of every shipment's state in ``history`` inside ``target_dir`` (a
    fresh folder by default) and return the stored table."""
    target = os.path.join(target_dir or run_dir(spark, "history"), "history")
    write_parquet(history.shipment_history(read_shipments(spark, tables_dir), read_shipment_updates(spark, tables_dir)), target)
    return spark.read.parquet(target)


def arrival_delay_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each shipment is to arrive later than planned, and whether it did."""
    return forecast.arrival_delay_forecast(read_shipments(spark, tables_dir), read_shipment_updates(spark, tables_dir))


def unmatched_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.unmatched_updates(
        read_shipments(spark, tables_dir), read_shipment_updates(spark, tables_dir)
    )


def late_update_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.late_update_report(read_shipment_updates(spark, tables_dir))


def current_route_rollup(
    spark: SparkSession, tables_dir: str, as_of: str = S.DEFAULT_AS_OF, days: int = S.DEFAULT_DAYS
) -> DataFrame:
    """Route rollup over the current state.  Departure dates are never updated, so the
    window filter is applied to the shipments before the updates are merged."""
    columns = [*S.ROUTE_KEYS, *ROUTE_MEASURE_INPUTS, "departure_date"]
    shipments = recent_departures(read_shipments(spark, tables_dir).select(*columns), as_of, days)
    updates = read_shipment_updates(spark, tables_dir).select(
        "update_id", "shipment_id", "event_time", "route_risk_score", "disruption_flag"
    )
    current = ops.apply_shipment_updates(shipments, updates)
    return route_rollup(current, as_of, days, dedupe=False)


def eta_slippage_by_route(
    spark: SparkSession, tables_dir: str, as_of: str = S.DEFAULT_AS_OF, days: int = S.DEFAULT_DAYS
) -> DataFrame:
    return ops.eta_slippage_by_route(
        read_shipments(spark, tables_dir), read_shipment_updates(spark, tables_dir), as_of, days
    )


# --- SQL statements of the same results (DuckDB dialect) ---

_LATEST_FIELD = """
(SELECT shipment_id, {f} AS v FROM (
   SELECT shipment_id, {f}, row_number() OVER (PARTITION BY shipment_id
          ORDER BY event_time DESC, update_id DESC) AS rn
   FROM u WHERE {f} IS NOT NULL) WHERE rn = 1) AS l_{f}"""

APPLY_SHIPMENT_UPDATES_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM shipments), u AS (SELECT DISTINCT * FROM shipment_updates),
last AS (SELECT shipment_id, max(event_time) AS last_update_at FROM u GROUP BY shipment_id)
SELECT s.shipment_id, s.origin_port, s.destination_port, s.vessel_type, s.commodity, s.units,
       s.weight_kg, s.departure_date, coalesce(l_eta_date.v, s.eta_date) AS eta_date,
       coalesce(l_status.v, s.status) AS status,
       coalesce(l_route_risk_score.v, s.route_risk_score) AS route_risk_score,
       s.carrier_id, coalesce(l_disruption_flag.v, s.disruption_flag) AS disruption_flag,
       s.recorded_at, last.last_update_at
FROM s
LEFT JOIN {_LATEST_FIELD.format(f="status")} ON l_status.shipment_id = s.shipment_id
LEFT JOIN {_LATEST_FIELD.format(f="eta_date")} ON l_eta_date.shipment_id = s.shipment_id
LEFT JOIN {_LATEST_FIELD.format(f="route_risk_score")}
  ON l_route_risk_score.shipment_id = s.shipment_id
LEFT JOIN {_LATEST_FIELD.format(f="disruption_flag")}
  ON l_disruption_flag.shipment_id = s.shipment_id
LEFT JOIN last ON last.shipment_id = s.shipment_id"""

UNMATCHED_UPDATES_SQL = """
SELECT DISTINCT * FROM shipment_updates
WHERE shipment_id NOT IN (SELECT shipment_id FROM shipments WHERE shipment_id IS NOT NULL)"""

LATE_UPDATE_REPORT_SQL = """
WITH c AS (SELECT update_id, count(*) AS copies FROM shipment_updates GROUP BY update_id),
u AS (SELECT DISTINCT * FROM shipment_updates),
o AS (SELECT u.update_id, EXISTS (SELECT 1 FROM u AS v WHERE v.shipment_id = u.shipment_id
        AND v.event_time > u.event_time AND v.received_at < u.received_at) AS ooo FROM u)
SELECT u.source, count(*) AS updates,
       count(*) FILTER (WHERE epoch_us(u.received_at) - epoch_us(u.event_time) > 86400000000)
         AS late,
       count(*) FILTER (WHERE o.ooo) AS out_of_order,
       count(*) FILTER (WHERE c.copies > 1) AS redelivered,
       floor(max(epoch_us(u.received_at) - epoch_us(u.event_time)) / 1000000)::BIGINT
         AS max_lag_s
FROM u JOIN c USING (update_id) JOIN o USING (update_id) GROUP BY u.source"""

CURRENT_ROUTE_ROLLUP_SQL = f"""
WITH s AS ({APPLY_SHIPMENT_UPDATES_SQL})
SELECT origin_port, destination_port, vessel_type,
       count(*) AS shipment_count,
       sum(units)::BIGINT AS total_units,
       {AVG_RISK_3_SQL} AS avg_risk,
       count(*) FILTER (WHERE disruption_flag) AS disrupted_count
FROM s WHERE {RECENT_SQL} GROUP BY origin_port, destination_port, vessel_type"""

ETA_SLIPPAGE_BY_ROUTE_SQL = f"""
WITH s AS (SELECT DISTINCT shipment_id, origin_port, destination_port, vessel_type, eta_date
           FROM shipments WHERE {RECENT_SQL}),
u AS (SELECT DISTINCT update_id, shipment_id, eta_date, event_time FROM shipment_updates
      WHERE eta_date IS NOT NULL),
l AS (SELECT shipment_id, eta_date AS new_eta FROM (
        SELECT *, row_number() OVER (PARTITION BY shipment_id
                                     ORDER BY event_time DESC, update_id DESC) AS rn FROM u)
      WHERE rn = 1),
j AS (SELECT s.*, date_diff('day', s.eta_date, l.new_eta) AS slip
      FROM s LEFT JOIN l ON s.shipment_id = l.shipment_id)
SELECT origin_port, destination_port, vessel_type, count(*) AS shipments,
       count(*) FILTER (WHERE slip > 0) AS slipped,
       count(*) FILTER (WHERE slip < 0) AS pulled_in,
       avg(slip) FILTER (WHERE slip > 0) AS mean_slip_days,
       max(slip)::INTEGER AS max_slip_days
FROM j GROUP BY origin_port, destination_port, vessel_type"""

_STATE = ops.UPDATABLE
_MOMENT = "PARTITION BY shipment_id ORDER BY event_time NULLS FIRST"

SHIPMENT_HISTORY_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM shipments), u AS (SELECT DISTINCT * FROM shipment_updates),
m AS (SELECT shipment_id, NULL::TIMESTAMP AS event_time, {", ".join(_STATE)} FROM s
      UNION ALL
      SELECT shipment_id, event_time,
             {", ".join(f"arg_max({f}, update_id) FILTER (WHERE {f} IS NOT NULL)" for f in _STATE)}
      FROM u WHERE shipment_id IN (SELECT shipment_id FROM s) GROUP BY shipment_id, event_time),
c AS (SELECT shipment_id, event_time, {", ".join(f"last_value({f} IGNORE NULLS) OVER w AS {f}" for f in _STATE)}
      FROM m WINDOW w AS ({_MOMENT} ROWS UNBOUNDED PRECEDING)),
d AS (SELECT *, {" OR ".join(f"{f} IS DISTINCT FROM lag({f}) OVER w" for f in _STATE)} AS changed
      FROM c WINDOW w AS ({_MOMENT}))
SELECT shipment_id, (row_number() OVER w - 1)::INTEGER AS version, event_time AS valid_from,
       lead(event_time) OVER w AS valid_to, {", ".join(_STATE)}
FROM d WHERE changed OR event_time IS NULL WINDOW w AS ({_MOMENT})"""

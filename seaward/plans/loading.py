"""Loading and storing shipments, and the stored report job behind the dashboard.

Every job here replaces its targets whole or writes to a folder named after its input
(an append batch is named after the cutoff it starts from), so re-running after a stop
rewrites the same files instead of adding copies.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.functions.text import WHITESPACE_CHARS, WHITESPACE_CLASS, ZERO_WIDTH_CHARS
from seaward.operators import ranking, rollups, validation
from seaward.operators.dedup import distinct_shipments
from seaward.plans.reports import PORT_STATUS_ROLLUP_SQL
from seaward.sources.sinks import read_if_stored, write_parquet, write_partitioned, write_table
from seaward.sources.tables import read_ports, read_shipments, read_table
from seaward.sources.workspace import run_dir

DEFAULT_CUTOFF = "2025-03-01 00:00:00"

# Shipment columns the stored reports use; snapshots carry only these.
SNAPSHOT_COLUMNS = [
    c for c in S.SHIPMENT_COLUMNS if c not in ("weight_kg", "carrier_id", "recorded_at")
]
DEFAULT_NOW = "2025-03-31 00:00:00"
REPORT_TTL_S = 300


def shipment_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.shipment_quarantine(read_shipments(spark, tables_dir), read_ports(spark, tables_dir))


def off_form_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.off_form_values(read_shipments(spark, tables_dir), read_ports(spark, tables_dir))


def load_shipments(
    spark: SparkSession,
    tables_dir: str,
    table: str = "seaward_load.shipments",
    work_dir: str | None = None,
) -> DataFrame:
    """Validate raw shipments, keep one copy of each, replace ``table`` with the valid
    rows and the quarantine with the rest, then record the load check of the stored
    table.  Returns the stored table.

    A new namespace is placed in ``work_dir`` if given, else in the warehouse.  The raw rows are checked and de-duplicated once into a staging folder; the clean
    table and the quarantine are both written from it, so the input is scanned once.
    """
    work = work_dir or run_dir(spark, "load")
    checked = distinct_shipments(
        validation.with_reason(read_shipments(spark, tables_dir), read_ports(spark, tables_dir))
    )
    staging = os.path.join(work, "staging")
    write_parquet(checked, staging)
    staged = spark.read.parquet(staging)
    write_table(
        staged.filter(F.col("reason").isNull()).select(*S.SHIPMENT_COLUMNS),
        table,
        namespace_location=work_dir and os.path.join(work_dir, "warehouse"),
    )
    write_parquet(staged.filter(F.col("reason").isNotNull()), os.path.join(work, "quarantine"))
    stored = spark.read.table(table)
    write_parquet(rollups.load_check(stored, dedupe=False), os.path.join(work, "load_check"))
    return stored


def repair_shipments(
    spark: SparkSession,
    tables_dir: str,
    table: str = "seaward_repair.shipments",
    work_dir: str | None = None,
) -> DataFrame:
    """Mend the text of quarantined shipments and add those that are valid then to the clean
    ``table``, which is loaded first if it doesn't exist.

    Those that still break a rule are stored in ``quarantine`` inside ``work_dir``, with the
    reason that now applies.  Shipments already in the table aren't added, so the job can be
    run again, also after a stop while it was adding.  Returns the repaired shipments.
    """
    work = work_dir or run_dir(spark, "repair")
    if not spark.catalog.tableExists(table):
        load_shipments(spark, tables_dir, table, work_dir and os.path.join(work_dir, "load"))
    ports = read_ports(spark, tables_dir)
    invalid = validation.shipment_quarantine(read_shipments(spark, tables_dir), ports).drop("reason")
    checked = os.path.join(work, "checked")
    write_parquet(validation.with_reason(validation.repair_text(invalid, ports), ports), checked)
    staged = spark.read.parquet(checked)
    write_parquet(staged.filter(F.col("reason").isNotNull()), os.path.join(work, "quarantine"))
    repaired = staged.filter(F.col("reason").isNull()).select(*S.SHIPMENT_COLUMNS, "repaired")
    stored = spark.read.table(table).select("shipment_id")
    added = repaired.join(stored, "shipment_id", "left_anti").select(*S.SHIPMENT_COLUMNS)
    added.write.mode("append").format("parquet").saveAsTable(table)
    return repaired


def write_shipments(
    spark: SparkSession,
    tables_dir: str,
    table: str = "seaward_store.shipments",
    work_dir: str | None = None,
) -> DataFrame:
    """Replace ``table`` with the shipments as they are and return it as stored.  A new
    namespace is placed in ``work_dir`` if given, else in the warehouse."""
    location = work_dir and os.path.join(work_dir, "warehouse")
    write_table(read_shipments(spark, tables_dir), table, location)
    return spark.read.table(table)


def write_shipments_by_departure(
    spark: SparkSession, tables_dir: str, target: str | None = None
) -> DataFrame:
    """Replace ``target`` with the shipments partitioned by departure_date (one folder
    per date, nulls included) and return the folder as read back."""
    path = target or os.path.join(run_dir(spark, "by-departure"), "shipments")
    write_partitioned(read_shipments(spark, tables_dir), path, "departure_date")
    return spark.read.schema(S.SHIPMENTS).parquet(path).select(*S.SHIPMENT_COLUMNS)


def _ntz(moment: dt.datetime):
    """A wall-clock timestamp literal, independent of any time zone setting."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def _stored_cutoff(spark: SparkSession, path: str, default: str) -> dt.datetime:
    stored = read_if_stored(spark, path)
    row = stored.agg(F.max("cutoff").alias("cutoff")).first() if stored is not None else None
    if row is not None and row["cutoff"] is not None:
        return row["cutoff"]
    return dt.datetime.fromisoformat(default)


def incremental_shipment_load(
    spark: SparkSession,
    tables_dir: str,
    target_dir: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Append shipments recorded after the stored cutoff (``cutoff`` on the first run)
    to the table at ``target_dir/shipments`` and advance the cutoff to the latest
    recorded_at appended.  Returns the rows appended by this run.

    Each run's rows go to a batch folder named after the cutoff it starts from, in
    overwrite mode: a run stopped before it advanced the cutoff is repeated whole into
    the same folder, so no shipment is appended twice.  Cutoffs are appended too and the
    latest one counts, so a stop while one is written never loses those before it.
    """
    target = target_dir or run_dir(spark, "incremental")
    cutoff_path = os.path.join(target, "cutoff")
    start = _stored_cutoff(spark, cutoff_path, cutoff)
    fresh = distinct_shipments(
        read_shipments(spark, tables_dir).filter(F.col("recorded_at") > _ntz(start))
    )
    batch = os.path.join(target, "shipments", f"batch={start.strftime('%Y%m%dT%H%M%S%f')}")
    write_parquet(fresh, batch)
    appended = read_table(spark, batch, S.SHIPMENTS)
    latest = appended.agg(F.max("recorded_at").alias("cutoff"))
    advanced = latest.select(F.coalesce(F.col("cutoff"), _ntz(start)).alias("cutoff"))
    advanced.write.mode("append").parquet(cutoff_path)
    return appended


def risk_report_job(
    spark: SparkSession,
    tables_dir: str,
    target_dir: str | None = None,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    k: int = S.DEFAULT_TOP_RISK,
) -> DataFrame:
    """The dashboard's report job.  One scan of the shipments, de-duplicated and pruned
    to the reported columns, is stored as a snapshot; the ranked route report, the
    top-risk listing, the port-status rollup and the AT_RISK counts per port are all
    computed from that snapshot and stored.  Returns the ranked route report."""
    return store_risk_reports(read_shipments(spark, tables_dir), target_dir or run_dir(spark, "risk-report"), as_of, days, k)


def store_risk_reports(
    shipments: DataFrame,
    target: str,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    k: int = S.DEFAULT_TOP_RISK,
    dedupe: bool = True,
) -> DataFrame:
    """The reports of ``risk_report_job`` over any shipments, stored under ``target``.
    ``dedupe=False`` is for shipments that are already one row each."""
    spark = shipments.sparkSession
    snapshot_path = os.path.join(target, "snapshot")
    reported = shipments.select(*SNAPSHOT_COLUMNS)
    write_parquet(distinct_shipments(reported) if dedupe else reported, snapshot_path)
    snapshot = spark.read.parquet(snapshot_path)
    routes = ranking.ranked_route_report(rollups.route_rollup(snapshot, as_of, days, dedupe=False))
    write_parquet(routes, os.path.join(target, "route_report"))
    write_parquet(ranking.top_risk_shipments(snapshot, k, dedupe=False), os.path.join(target, "top_risk"))
    port_status_path = os.path.join(target, "port_status")
    write_parquet(rollups.port_status_rollup(snapshot, dedupe=False), port_status_path)
    write_parquet(
        rollups.at_risk_from_port_status(spark.read.parquet(port_status_path)),
        os.path.join(target, "at_risk_by_port"),
    )
    return spark.read.parquet(os.path.join(target, "route_report"))


def refresh_reports(
    spark: SparkSession,
    tables_dir: str,
    now: str = DEFAULT_NOW,
    ttl_s: int = REPORT_TTL_S,
    store_dir: str | None = None,
) -> DataFrame:
    """Stored top-risk listing and port-status rollup, rebuilt only when the stored
    port-status report is missing or older than ``ttl_s`` seconds at ``now``.  Only the
    two reports are stored, the port-status report last, so that a stopped rebuild is
    repeated.  Returns the stored port-status report with its refreshed_at."""
    store = store_dir or run_dir(spark, "reports")
    port_status_path = os.path.join(store, "port_status")
    moment = dt.datetime.fromisoformat(now)
    stored = read_if_stored(spark, port_status_path)
    if stored is not None:
        row = stored.agg(F.max("refreshed_at").alias("at")).first()
        if row["at"] is not None and (moment - row["at"]).total_seconds() <= ttl_s:
            return stored
    stamp = _ntz(moment).alias("refreshed_at")
    shipments = read_shipments(spark, tables_dir)
    write_parquet(
        ranking.top_risk_shipments(shipments).select("*", stamp), os.path.join(store, "top_risk")
    )
    write_parquet(rollups.port_status_rollup(shipments).select("*", stamp), port_status_path)
    return spark.read.parquet(port_status_path)


# --- SQL statements of the same results (DuckDB dialect) ---

_VESSELS = ", ".join(f"'{v}'" for v in S.VESSEL_TYPES)
_STATUSES = ", ".join(f"'{v}'" for v in S.STATUSES)

_CHECKED = f"""
WITH s AS (SELECT DISTINCT * FROM shipments)
SELECT s.*, CASE
  WHEN origin_port IS NULL OR destination_port IS NULL OR vessel_type IS NULL OR status IS NULL
    OR units IS NULL OR route_risk_score IS NULL OR departure_date IS NULL
    OR disruption_flag IS NULL THEN 'missing_field'
  WHEN origin_port NOT IN (SELECT port_name FROM ports)
    OR destination_port NOT IN (SELECT port_name FROM ports) THEN 'unknown_port'
  WHEN vessel_type NOT IN ({_VESSELS}) THEN 'bad_vessel'
  WHEN status NOT IN ({_STATUSES}) THEN 'bad_status'
  WHEN units <= 0 THEN 'bad_units'
  WHEN route_risk_score < 0 OR route_risk_score > 1 THEN 'bad_risk'
  WHEN eta_date < departure_date THEN 'eta_before_departure' END AS reason
FROM s"""

SHIPMENT_QUARANTINE_SQL = f"SELECT * FROM ({_CHECKED}) WHERE reason IS NOT NULL"
LOAD_SHIPMENTS_SQL = f"SELECT * EXCLUDE (reason) FROM ({_CHECKED}) WHERE reason IS NULL"

_SPACE = WHITESPACE_CLASS
_EDGE = f"[{WHITESPACE_CHARS}{ZERO_WIDTH_CHARS}]"


def _normal(expr: str) -> str:
    trimmed = f"regexp_replace({expr}, '^{_EDGE}+|{_EDGE}+$', '', 'g')"
    return f"lower(regexp_replace({trimmed}, '{_SPACE}+', ' ', 'g'))"


OFF_FORM_VALUES_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM shipments),
cells AS (
  SELECT 'origin_port' AS column_name, origin_port AS value, shipment_id FROM s
  UNION ALL SELECT 'destination_port', destination_port, shipment_id FROM s
  UNION ALL SELECT 'vessel_type', vessel_type, shipment_id FROM s
  UNION ALL SELECT 'status', status, shipment_id FROM s),
canon AS (
  SELECT 'origin_port' AS column_name, port_name AS canonical FROM ports
  UNION ALL SELECT 'destination_port', port_name FROM ports
  UNION ALL SELECT 'vessel_type', unnest([{_VESSELS}])
  UNION ALL SELECT 'status', unnest([{_STATUSES}])),
off AS (
  SELECT column_name, value, count(DISTINCT shipment_id) AS shipments FROM cells c
  WHERE value IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM canon k WHERE k.column_name = c.column_name AND k.canonical = c.value)
  GROUP BY column_name, value)
SELECT off.column_name, off.value, off.shipments, k.canonical AS canonical_match
FROM off LEFT JOIN canon k
  ON k.column_name = off.column_name AND {_normal('k.canonical')} = {_normal('off.value')}"""

_CANONICAL = f"""
SELECT value, column_name, canonical_match FROM ({OFF_FORM_VALUES_SQL}) WHERE canonical_match IS NOT NULL"""

_MENDED = ["origin_port", "destination_port", "vessel_type", "status"]
_MATCHES = " ".join(
    f"LEFT JOIN m AS m_{c} ON m_{c}.column_name = '{c}' AND m_{c}.value = q.{c}" for c in _MENDED
)

REPAIR_SHIPMENTS_SQL = f"""
WITH q AS (SELECT * EXCLUDE (reason) FROM ({SHIPMENT_QUARANTINE_SQL})), m AS ({_CANONICAL}),
shipments AS (
  SELECT q.* REPLACE ({", ".join(f"coalesce(m_{c}.canonical_match, q.{c}) AS {c}" for c in _MENDED)}),
         list_filter([{", ".join(f"CASE WHEN m_{c}.value IS NOT NULL THEN '{c}' END" for c in _MENDED)}],
                     lambda c: c IS NOT NULL) AS repaired
  FROM q {_MATCHES})
SELECT * EXCLUDE (reason) FROM ({_CHECKED}) WHERE reason IS NULL"""

INCREMENTAL_SHIPMENT_LOAD_SQL = """
SELECT DISTINCT * FROM shipments WHERE recorded_at > TIMESTAMP '2025-03-01 00:00:00'"""

REFRESH_REPORTS_SQL = f"""
SELECT *, TIMESTAMP '2025-03-31 00:00:00' AS refreshed_at FROM ({PORT_STATUS_ROLLUP_SQL})"""

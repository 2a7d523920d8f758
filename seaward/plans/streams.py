"""Streaming jobs over a folder of tables, run until caught up.

Each job streams its input table's files, keeps state and progress under
``checkpoint`` and stores its result under ``target``; calling it again with the same
folders resumes from the checkpoint.  By default both live in a fresh folder inside the
session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seaward import schema as S
from seaward.operators.alerts import alerted_hubs
from seaward.operators.dashboard import format_board
from seaward.operators.models import model_successes
from seaward.operators.triage import TRIAGE_COLUMNS, hub_route_context
from seaward.plans.alerts import CLASSIFIED_ALERTS_SQL
from seaward.sources.sinks import stored_or_built
from seaward.sources.tables import read_alerts, read_model_replies, read_shipments
from seaward.sources.workspace import run_dir
from seaward.streaming import rollups, triage, upserts
from seaward.streaming.sources import (
    batch_folder_sink,
    run_until_caught_up,
    snapshot_sink,
    stream_table,
)


def _folders(spark: SparkSession, job: str, work_dir: str | None) -> tuple[str, str]:
    work = work_dir or run_dir(spark, job)
    return os.path.join(work, "result"), os.path.join(work, "checkpoint")


def streaming_route_rollup(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
) -> DataFrame:
    target, checkpoint = _folders(spark, "stream-routes", work_dir)
    stream = stream_table(spark, tables_dir, "shipments", file_glob, max_files_per_trigger)
    run_until_caught_up(
        rollups.route_rollup_stream(stream, as_of, days), snapshot_sink(target), checkpoint, "complete"
    )
    return spark.read.parquet(target)


def streaming_at_risk_by_port(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    target, checkpoint = _folders(spark, "stream-at-risk", work_dir)
    stream = stream_table(spark, tables_dir, "shipments", file_glob, max_files_per_trigger)
    run_until_caught_up(
        rollups.at_risk_by_port_stream(stream), snapshot_sink(target), checkpoint, "complete"
    )
    return spark.read.parquet(target)


def streaming_hub_alert_counts(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    target, checkpoint = _folders(spark, "stream-hub-alerts", work_dir)
    stream = stream_table(spark, tables_dir, "disruption_alerts", file_glob, max_files_per_trigger)
    run_until_caught_up(
        rollups.hub_alert_counts_stream(stream), snapshot_sink(target), checkpoint, "complete"
    )
    return spark.read.parquet(target)


def streaming_alert_triage(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    static_dir: str | None = None,
) -> DataFrame:
    """Alerts stream in from ``tables_dir``; shipments and model replies are read from
    ``static_dir`` (default: the same folder) and stored once as the route context and
    the resolved plan replies before the stream starts.  A restart with the same
    ``work_dir`` reuses those stored inputs, so replayed micro-batches see the same
    context; start with a new ``work_dir`` (and checkpoint) to take newer shipments."""
    work = work_dir or run_dir(spark, "stream-triage")
    static = static_dir or tables_dir
    context_path = os.path.join(work, "route_context")
    plans_path = os.path.join(work, "plan_replies")
    context = stored_or_built(
        spark, context_path, lambda: hub_route_context(read_shipments(spark, static))
    )
    plans = stored_or_built(
        spark, plans_path, lambda: model_successes(read_model_replies(spark, static), "plan")
    )
    target = os.path.join(work, "triaged")
    stream = stream_table(spark, tables_dir, "disruption_alerts", file_glob, max_files_per_trigger)
    run_until_caught_up(
        triage.distinct_alert_stream(stream),
        batch_folder_sink(target, lambda batch: triage.triage_batch(batch, context, plans)),
        os.path.join(work, "checkpoint"),
        "append",
    )
    return spark.read.parquet(target).select(*TRIAGE_COLUMNS)


def streaming_shipment_upsert(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    shipments_dir: str | None = None,
) -> DataFrame:
    """Updates stream in from ``tables_dir``; the starting shipments table is read from
    ``shipments_dir`` (default: the same folder).

    Each micro-batch is merged into the table ``current`` before the next one starts; its
    updates that match no stored shipment are set aside in ``unmatched``, all columns kept.
    Returns the current table as stored."""
    work = work_dir or run_dir(spark, "stream-upsert")
    stream = stream_table(spark, tables_dir, "shipment_updates", file_glob, max_files_per_trigger)
    shipments = read_shipments(spark, shipments_dir or tables_dir)
    run_until_caught_up(stream, upserts.merging_sink(shipments, work), os.path.join(work, "checkpoint"), "append")
    return spark.read.parquet(os.path.join(work, "current"))


def streaming_route_board(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    alerts_dir: str | None = None,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
) -> DataFrame:
    """The route board kept current while shipments stream in from ``tables_dir``.
    Each micro-batch re-reads the alerts table in ``alerts_dir`` (default: the same
    folder), so new alerts mark their hubs Disrupted at the next micro-batch."""
    target, checkpoint = _folders(spark, "stream-board", work_dir)
    alerts_folder = alerts_dir or tables_dir

    def write_board(groups: DataFrame, batch_id: int) -> None:
        hubs = alerted_hubs(read_alerts(spark, alerts_folder))
        format_board(groups, hubs).write.mode("overwrite").parquet(target)

    stream = stream_table(spark, tables_dir, "shipments", file_glob, max_files_per_trigger)
    run_until_caught_up(
        rollups.board_groups_stream(stream, as_of, days), write_board, checkpoint, "complete"
    )
    return spark.read.parquet(target)


# --- SQL statements of the same final results (DuckDB dialect) ---

STREAMING_HUB_ALERT_COUNTS_SQL = f"""
SELECT affected_hub, raised_at::DATE AS day, count(*) AS alerts,
       count(*) FILTER (WHERE full_context) AS full_context_alerts
FROM ({CLASSIFIED_ALERTS_SQL}) GROUP BY affected_hub, raised_at::DATE"""

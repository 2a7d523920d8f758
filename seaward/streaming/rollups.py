"""Streaming rollups kept current as shipments and alerts arrive.

A repeated delivery is dropped by ``dropDuplicates`` on its key, whose state remembers
every key already seen, so a copy arriving in a later micro-batch is not counted again.
Filters run before the de-duplication, so only the keys that can count are remembered.
The aggregates are written whole (complete mode) after each micro-batch; their size is
bounded by the number of groups, not by the rows streamed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.functions.numeric import mean_bp_to_3, risk_bp
from seaward.operators.alerts import with_alert_fields
from seaward.operators.dashboard import BOARD_INPUTS, board_groups
from seaward.operators.filters import recent_columns, recent_departures


def route_rollup_stream(
    shipments: DataFrame, as_of: str = S.DEFAULT_AS_OF, days: int = S.DEFAULT_DAYS
) -> DataFrame:
    """The route rollup over a shipments stream (complete output mode)."""
    recent = recent_departures(
        shipments.select(*S.ROUTE_KEYS, "departure_date", "shipment_id", "units",
                         "route_risk_score", "disruption_flag"),
        as_of,
        days,
    ).dropDuplicates(["shipment_id"])
    bp = risk_bp(F.col("route_risk_score"))
    return (
        recent.groupBy(*S.ROUTE_KEYS)
        .agg(
            F.count(F.lit(1)).alias("shipment_count"),
            F.sum("units").alias("total_units"),
            F.sum(bp).alias("_bp_sum"),
            F.count(bp).alias("_bp_n"),
            F.count_if(F.col("disruption_flag")).alias("disrupted_count"),
        )
        .select(
            *S.ROUTE_KEYS,
            "shipment_count",
            "total_units",
            mean_bp_to_3(F.col("_bp_sum"), F.col("_bp_n")).alias("avg_risk"),
            "disrupted_count",
        )
    )


def at_risk_by_port_stream(shipments: DataFrame) -> DataFrame:
    """Distinct AT_RISK shipments per origin over a shipments stream (complete mode)."""
    at_risk = shipments.select("origin_port", "status", "shipment_id").filter(
        (F.col("status") == F.lit("AT_RISK")) & F.col("origin_port").isNotNull()
    )
    return (
        at_risk.dropDuplicates(["shipment_id"])
        .groupBy("origin_port")
        .agg(F.count(F.lit(1)).alias("shipments"))
    )


def hub_alert_counts_stream(alerts: DataFrame) -> DataFrame:
    """Distinct alerts per (affected_hub, day raised) over an alerts stream."""
    once = alerts.dropDuplicates(["alert_id"])
    classified = with_alert_fields(once)
    return classified.groupBy("affected_hub", F.to_date("raised_at").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("full_context")).alias("full_context_alerts"),
    )


def board_groups_stream(
    shipments: DataFrame, as_of: str = S.DEFAULT_AS_OF, days: int = S.DEFAULT_DAYS
) -> DataFrame:
    """The route board's per-route figures over a shipments stream (complete mode);
    ``dashboard.format_board`` turns each result into display rows."""
    recent = recent_columns(shipments, BOARD_INPUTS, as_of, days).dropDuplicates(["shipment_id"])
    return board_groups(recent)

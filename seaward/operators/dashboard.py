"""Dashboard reports computed from shipments and the hubs named by open alerts.

``hubs`` is ``alerts.alerted_hubs`` output (one row per hub).  Joins against it keep the
route or shipment side whole and are left to adaptive execution, which broadcasts the
hub list when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.functions.formats import day_month_year, thousands
from seaward.functions.numeric import mean_bp_to_3, risk_bp
from seaward.operators.dedup import distinct_shipments
from seaward.operators.filters import recent_columns
from seaward.operators.rollups import ROUTE_MEASURE_INPUTS


def _alerted(hubs: DataFrame) -> DataFrame:
    return hubs.select(F.col("hub").alias("origin_port"), F.lit(True).alias("_alerted")).distinct()


BOARD_INPUTS = [*S.ROUTE_KEYS, "eta_date", "status", *ROUTE_MEASURE_INPUTS]


def board_groups(rows: DataFrame) -> DataFrame:
    """Per route with all three keys present: shipments, units, earliest ETA and
    delayed shipments (rows are taken as already distinct)."""
    keyed = rows.filter(
        F.col("origin_port").isNotNull()
        & F.col("destination_port").isNotNull()
        & F.col("vessel_type").isNotNull()
    )
    return keyed.groupBy(*S.ROUTE_KEYS).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("units").alias("_units"),
        F.min("eta_date").alias("_eta"),
        F.count_if(F.col("status") == F.lit("DELAYED")).alias("_delayed"),
    )


def format_board(groups: DataFrame, hubs: DataFrame) -> DataFrame:
    """Display rows from ``board_groups`` output and the alerted hubs."""
    flagged = groups.join(_alerted(hubs), "origin_port", "left")
    status = (
        F.when(F.col("_alerted"), F.lit("Disrupted"))
        .when(F.col("_delayed") * 4 > F.col("_n"), F.lit("Minor Delay"))
        .otherwise(F.lit("On Schedule"))
    )
    return flagged.select(
        F.concat_ws("/", *S.ROUTE_KEYS).alias("route_id"),
        F.concat(F.col("origin_port"), F.lit(" → "), F.col("destination_port")).alias("route"),
        "vessel_type",
        thousands(F.col("_units")).alias("units_at_risk"),
        day_month_year(F.col("_eta")).alias("eta"),
        status.alias("status"),
    )


def route_board(
    shipments: DataFrame,
    hubs: DataFrame,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
) -> DataFrame:
    """One display row per recent route with all three keys present."""
    recent = distinct_shipments(recent_columns(shipments, BOARD_INPUTS, as_of, days))
    return format_board(board_groups(recent), hubs)


def network_kpis(routes: DataFrame, hubs: DataFrame) -> DataFrame:
    """One row: active routes, routes out of alerted hubs and the units on them."""
    flagged = routes.join(_alerted(hubs), "origin_port", "left")
    disrupted = F.coalesce(F.col("_alerted"), F.lit(False))
    return flagged.agg(
        F.count(F.lit(1)).alias("active_routes"),
        F.count_if(disrupted).alias("disrupted_routes"),
        F.coalesce(F.sum(F.when(disrupted, F.col("total_units"))), F.lit(0))
        .cast("long")
        .alias("units_at_risk"),
    )


def hub_status(shipments: DataFrame, hubs: DataFrame) -> DataFrame:
    """Every port value seen as an origin or destination, Disrupted or Nominal.

    Each task first reduces its rows to distinct port values, so only those shuffle."""
    ports = (
        shipments.select(F.explode(F.array("origin_port", "destination_port")).alias("hub"))
        .filter(F.col("hub").isNotNull())
        .distinct()
    )
    alerted = hubs.select("hub", F.lit(True).alias("_alerted")).distinct()
    return ports.join(alerted, "hub", "left").select(
        "hub",
        F.when(F.col("_alerted"), F.lit("Disrupted")).otherwise(F.lit("Nominal")).alias("status"),
    )


def incident_impact(routes: DataFrame, hubs: DataFrame) -> DataFrame:
    """Per alerted hub with routes: routes, shipments and units blocked, destinations."""
    hit = routes.join(hubs.select(F.col("hub").alias("origin_port")).distinct(), "origin_port", "left_semi")
    return hit.groupBy(F.col("origin_port").alias("hub")).agg(
        F.count(F.lit(1)).alias("affected_routes"),
        F.sum("shipment_count").cast("long").alias("blocked_shipments"),
        F.coalesce(F.sum("total_units"), F.lit(0)).cast("long").alias("blocked_units"),
        F.sort_array(F.collect_set("destination_port")).alias("destinations"),
    )


def hub_risk_summary(
    shipments: DataFrame,
    hubs: DataFrame,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
) -> DataFrame:
    """Per origin hub (exact text, non-null): recent distinct shipments, units, AT_RISK
    and disrupted shipments, exact average risk, and the alerts naming the hub."""
    recent = distinct_shipments(
        recent_columns(
            shipments,
            ["origin_port", "shipment_id", "units", "status", "route_risk_score", "disruption_flag"],
            as_of,
            days,
        )
    ).filter(F.col("origin_port").isNotNull())
    bp = risk_bp(F.col("route_risk_score"))
    per_hub = recent.groupBy(F.col("origin_port").alias("hub")).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("units").alias("total_units"),
        F.count_if(F.col("status") == F.lit("AT_RISK")).alias("at_risk"),
        F.count_if(F.col("disruption_flag")).alias("disrupted"),
        F.sum(bp).alias("_bp_sum"),
        F.count(bp).alias("_bp_n"),
    )
    alerts = hubs.select("hub", "alert_count")
    joined = per_hub.join(alerts, "hub", "left")
    return joined.select(
        "hub",
        "shipments",
        "total_units",
        "at_risk",
        "disrupted",
        mean_bp_to_3(F.col("_bp_sum"), F.col("_bp_n")).alias("avg_risk"),
        F.coalesce(F.col("alert_count"), F.lit(0)).cast("long").alias("alert_count"),
        F.when(F.col("alert_count").isNotNull(), F.lit("Disrupted"))
        .otherwise(F.lit("Nominal"))
        .alias("status"),
    )

"""Route and port rollups over shipments.

Every rollup counts a repeated delivery once.  Copies of a shipment are exact, so the
date filter runs before the de-duplication (pushed into the Parquet scan), only the
columns a rollup needs are carried through the de-duplicating shuffle, and the
per-route aggregation is partial before its own (small) shuffle.  Risk averages are
computed on integer basis points and rounded once, so they are exact at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.functions.numeric import mean_bp_to_3, risk_bp
from seaward.operators.dedup import distinct_shipments
from seaward.operators.filters import recent_columns, recent_departures
from seaward.operators.joins import keep_keys

ROUTE_MEASURE_INPUTS = ["shipment_id", "units", "route_risk_score", "disruption_flag"]


def _once(df: DataFrame, dedupe: bool) -> DataFrame:
    return distinct_shipments(df) if dedupe else df


def route_measures(shipments: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """shipment_count, total_units, avg_risk and disrupted_count per group of ``keys``
    (rows are taken as already distinct)."""
    keys = keys or S.ROUTE_KEYS
    bp = risk_bp(F.col("route_risk_score"))
    return (
        shipments.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("shipment_count"),
            F.sum("units").alias("total_units"),
            F.sum(bp).alias("_bp_sum"),
            F.count(bp).alias("_bp_n"),
            F.count_if(F.col("disruption_flag")).alias("disrupted_count"),
        )
        .select(
            *keys,
            "shipment_count",
            "total_units",
            mean_bp_to_3(F.col("_bp_sum"), F.col("_bp_n")).alias("avg_risk"),
            "disrupted_count",
        )
    )


def route_rollup(
    shipments: DataFrame,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    dedupe: bool = True,
) -> DataFrame:
    """Per exact (origin, destination, vessel) over departures since ``as_of - days``."""
    recent = recent_columns(shipments, [*S.ROUTE_KEYS, *ROUTE_MEASURE_INPUTS], as_of, days)
    return route_measures(_once(recent, dedupe))


def port_status_rollup(shipments: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per exact (origin_port, status) over all dates: shipments, total_units, avg_risk."""
    rows = _once(
        shipments.select("origin_port", "status", "shipment_id", "units", "route_risk_score"),
        dedupe,
    )
    bp = risk_bp(F.col("route_risk_score"))
    return (
        rows.groupBy("origin_port", "status")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.sum("units").alias("total_units"),
            F.sum(bp).alias("_bp_sum"),
            F.count(bp).alias("_bp_n"),
        )
        .select(
            "origin_port",
            "status",
            "shipments",
            "total_units",
            mean_bp_to_3(F.col("_bp_sum"), F.col("_bp_n")).alias("avg_risk"),
        )
    )


def at_risk_by_port(shipments: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct AT_RISK shipments per non-null origin; ports with none are absent."""
    at_risk = shipments.select("origin_port", "status", "shipment_id").filter(
        (F.col("status") == F.lit("AT_RISK")) & F.col("origin_port").isNotNull()
    )
    return _once(at_risk, dedupe).groupBy("origin_port").agg(F.count(F.lit(1)).alias("shipments"))


def at_risk_from_port_status(rollup: DataFrame) -> DataFrame:
    """The AT_RISK counts per port read off a port-status rollup (no rescan)."""
    return (
        rollup.filter((F.col("status") == F.lit("AT_RISK")) & F.col("origin_port").isNotNull())
        .groupBy("origin_port")
        .agg(F.sum("shipments").cast("long").alias("shipments"))
    )


def load_check(shipments: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row: distinct shipments and distinct exactly-AT_RISK shipments (0, 0 if empty)."""
    rows = _once(shipments.select("shipment_id", "status"), dedupe)
    return rows.agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(F.col("status") == F.lit("AT_RISK")).alias("at_risk"),
    )


def route_status_mix(
    shipments: DataFrame,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    dedupe: bool = True,
) -> DataFrame:
    """Per recent route: shipments in each canonical status, the rest, and the share
    delayed (the figure behind the board's Minor Delay label)."""
    recent = recent_columns(shipments, [*S.ROUTE_KEYS, "shipment_id", "status"], as_of, days)
    counts = [
        F.count_if(F.col("status") == F.lit(status)).alias(status.lower())
        for status in S.STATUSES
    ]
    grouped = _once(recent, dedupe).groupBy(*S.ROUTE_KEYS).agg(
        F.count(F.lit(1)).alias("_n"), *counts
    )
    named = [s.lower() for s in S.STATUSES]
    other = F.col("_n")
    for name in named:
        other = other - F.col(name)
    return grouped.select(
        *S.ROUTE_KEYS,
        *named,
        other.alias("other_status"),
        (F.col("delayed") / F.col("_n")).cast("double").alias("delayed_share"),
    )


def approx_distinct_shipments_per_route(
    shipments: DataFrame,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    lg_config_k: int = 14,
) -> DataFrame:
    """HyperLogLog estimate of distinct recent shipments per route.

    Repeats never raise the estimate, so no de-duplicating shuffle is needed: each task
    merges its rows into one sketch per route and only the sketches are shuffled.  The
    sketch keeps exact hashed entries while a group is small, so small groups are
    counted exactly; with 2^14 buckets the relative standard error is about 0.8%, which
    puts a 5% error six deviations away.
    """
    recent = recent_columns(shipments, [*S.ROUTE_KEYS, "shipment_id"], as_of, days)
    sketches = recent.groupBy(*S.ROUTE_KEYS).agg(
        F.hll_sketch_agg("shipment_id", lg_config_k).alias("_sketch")
    )
    return sketches.select(
        *S.ROUTE_KEYS, F.hll_sketch_estimate("_sketch").cast("double").alias("approx_shipments")
    )


def hub_exposure_by_commodity(
    shipments: DataFrame,
    hubs: DataFrame,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
) -> DataFrame:
    """Recent shipments and units per (alerted hub, commodity).

    ``hubs`` has a ``hub`` column; an ordinary semi-join keeps the shipments of its hubs.
    """
    recent = recent_columns(
        shipments,
        ["shipment_id", "origin_port", "commodity", "units", "status", "disruption_flag"],
        as_of,
        days,
    )
    kept = keep_keys(recent, hubs.select("hub"), "origin_port")
    exposed = distinct_shipments(kept)
    return exposed.groupBy(F.col("origin_port").alias("hub"), "commodity").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("units").alias("total_units"),
        F.count_if(F.col("status") == F.lit("AT_RISK")).alias("at_risk"),
        F.count_if(F.col("disruption_flag")).alias("disrupted"),
    )


def carrier_risk_report(shipments: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per carrier_id as stored (null its own group), over all dates: distinct
    shipments, units, AT_RISK and disrupted shipments and the exact average risk."""
    rows = _once(
        shipments.select(
            "carrier_id", "shipment_id", "units", "status", "route_risk_score", "disruption_flag"
        ),
        dedupe,
    )
    bp = risk_bp(F.col("route_risk_score"))
    return (
        rows.groupBy("carrier_id")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.sum("units").alias("total_units"),
            F.count_if(F.col("status") == F.lit("AT_RISK")).alias("at_risk"),
            F.count_if(F.col("disruption_flag")).alias("disrupted"),
            F.sum(bp).alias("_bp_sum"),
            F.count(bp).alias("_bp_n"),
        )
        .select(
            "carrier_id",
            "shipments",
            "total_units",
            "at_risk",
            "disrupted",
            mean_bp_to_3(F.col("_bp_sum"), F.col("_bp_n")).alias("avg_risk"),
        )
    )


def route_risk_trend(
    shipments: DataFrame,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    dedupe: bool = True,
) -> DataFrame:
    """Per route and departure week (weeks start on Monday) in the window: shipments,
    units, exact average risk and disruptions, to show a route's risk moving."""
    recent = recent_departures(
        shipments.select(*S.ROUTE_KEYS, "departure_date", *ROUTE_MEASURE_INPUTS), as_of, days
    )
    weekly = _once(recent, dedupe).withColumn(
        "week", F.date_trunc("week", F.col("departure_date")).cast("date")
    )
    return route_measures(weekly, S.ROUTE_KEYS + ["week"])

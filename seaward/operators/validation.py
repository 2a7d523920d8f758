"""Validation of raw shipments against the canonical vocabularies.

Rules are checked in a fixed order and a row's reason is the first rule it breaks.
Ports are matched exactly (case, spaces and invisible characters count) by joining the
port list; adaptive execution broadcasts it when its measured size is small, and otherwise
splits the partitions of frequent ports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.functions.text import normalize_form
from seaward.operators.dedup import distinct_shipments

REQUIRED = [
    "origin_port",
    "destination_port",
    "vessel_type",
    "status",
    "units",
    "route_risk_score",
    "departure_date",
    "disruption_flag",
]

REASONS = [
    "missing_field",
    "unknown_port",
    "bad_vessel",
    "bad_status",
    "bad_units",
    "bad_risk",
    "eta_before_departure",
]


def _known_port(shipments: DataFrame, ports: DataFrame, column: str, flag: str) -> DataFrame:
    names = ports.select(F.col("port_name").alias(f"_{flag}_name"), F.lit(True).alias(flag)).distinct()
    joined = shipments.join(names, shipments[column] == names[f"_{flag}_name"], "left")
    return joined.drop(f"_{flag}_name")


def with_reason(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Add ``reason``: the first broken rule, or null for a valid row."""
    with_origin = _known_port(shipments, ports, "origin_port", "_origin_ok")
    checked = _known_port(with_origin, ports, "destination_port", "_dest_ok")
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | F.col(c).isNull()
    rules: list[tuple[str, Column]] = [
        ("missing_field", missing),
        ("unknown_port", F.col("_origin_ok").isNull() | F.col("_dest_ok").isNull()),
        ("bad_vessel", ~F.col("vessel_type").isin(*S.VESSEL_TYPES)),
        ("bad_status", ~F.col("status").isin(*S.STATUSES)),
        ("bad_units", F.col("units") <= 0),
        ("bad_risk", (F.col("route_risk_score") < 0) | (F.col("route_risk_score") > 1)),
        ("eta_before_departure", F.col("eta_date") < F.col("departure_date")),
    ]
    reason = F.lit(None).cast("string")
    for name, broken in reversed(rules):
        reason = F.when(F.coalesce(broken, F.lit(False)), F.lit(name)).otherwise(reason)
    return checked.withColumn("reason", reason).drop("_origin_ok", "_dest_ok")


def valid_shipments(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """One row per distinct shipment_id among rows that break no rule."""
    checked = with_reason(shipments, ports)
    return distinct_shipments(checked.filter(F.col("reason").isNull()).select(*S.SHIPMENT_COLUMNS))


def shipment_quarantine(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """One row per distinct shipment_id that breaks a rule, with the first reason."""
    checked = with_reason(shipments, ports)
    return distinct_shipments(checked.filter(F.col("reason").isNotNull())).select(
        *S.SHIPMENT_COLUMNS, "reason"
    )


def off_form_values(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Stored port, vessel and status values outside the canonical vocabularies, with
    the distinct shipments carrying each and the canonical value they normalise to."""
    port_names = ports.select(F.col("port_name").alias("canonical"))
    canon = (
        port_names.select(F.lit("origin_port").alias("column_name"), "canonical")
        .unionByName(port_names.select(F.lit("destination_port").alias("column_name"), "canonical"))
        .unionByName(
            ports.sparkSession.createDataFrame(
                [("vessel_type", v) for v in S.VESSEL_TYPES] + [("status", s) for s in S.STATUSES],
                "column_name string, canonical string",
            )
        )
    )
    cells = shipments.select(
        "shipment_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                    for c in ["origin_port", "destination_port", "vessel_type", "status"]
                ]
            )
        ).alias("cell"),
    ).select("shipment_id", "cell.column_name", "cell.value").filter(F.col("value").isNotNull())
    exact = canon.select("column_name", F.col("canonical").alias("value"))
    off = cells.join(exact, ["column_name", "value"], "left_anti")
    counted = off.groupBy("column_name", "value").agg(
        F.count_distinct("shipment_id").alias("shipments")
    )
    keyed_canon = canon.select(
        "column_name", normalize_form(F.col("canonical")).alias("_key"), "canonical"
    )
    matched = counted.withColumn("_key", normalize_form(F.col("value"))).join(
        keyed_canon, ["column_name", "_key"], "left"
    )
    return matched.select(
        "column_name", "value", "shipments", F.col("canonical").alias("canonical_match")
    )


def repair_text(shipments: DataFrame, ports: DataFrame) -> DataFrame:
    """Replace off-form port, vessel and status text by the canonical value it normalises to,
    and add ``repaired``: the names of the columns changed.  Text without such a value, nulls
    and all other columns stay."""
    names = ports.select(normalize_form(F.col("port_name")).alias("_key"), F.col("port_name").alias("_name")).distinct()
    rows = shipments
    for column in ("origin_port", "destination_port"):
        match = names.toDF(f"_key_{column}", f"_new_{column}")
        rows = rows.join(match, normalize_form(F.col(column)) == F.col(f"_key_{column}"), "left")
    for column, canonical in (("vessel_type", S.VESSEL_TYPES), ("status", S.STATUSES)):
        form = normalize_form(F.col(column))
        rows = rows.withColumn(f"_new_{column}", F.coalesce(*[F.when(form == value.lower(), value) for value in canonical]))
    mended = {c: F.coalesce(f"_new_{c}", c) for c in ("origin_port", "destination_port", "vessel_type", "status")}
    changed = F.array_compact(F.array(*[F.when(value != F.col(c), c) for c, value in mended.items()]))
    return rows.withColumn("repaired", changed).withColumns(mended).select(*shipments.columns, "repaired")

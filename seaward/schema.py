"""Declared schemas and canonical vocabularies of the shipment-risk tables.

Every table is read against one of these schemas (see ``seaward.sources.tables``);
a stored file whose column types differ makes the read fail instead of being cast.
"""

from __future__ import annotations

from pyspark.sql import types as T

SHIPMENTS = T.StructType(
    [
        T.StructField("shipment_id", T.StringType()),
        T.StructField("origin_port", T.StringType()),
        T.StructField("destination_port", T.StringType()),
        T.StructField("vessel_type", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("units", T.LongType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("departure_date", T.DateType()),
        T.StructField("eta_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("route_risk_score", T.DoubleType()),
        T.StructField("carrier_id", T.StringType()),
        T.StructField("disruption_flag", T.BooleanType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

SHIPMENT_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("shipment_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("eta_date", T.DateType()),
        T.StructField("route_risk_score", T.DoubleType()),
        T.StructField("disruption_flag", T.BooleanType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

DISRUPTION_ALERTS = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField("raised_at", T.TimestampNTZType()),
        T.StructField("disruption_alert", T.StringType()),
        T.StructField("full_context", T.BooleanType()),
        T.StructField("model_reply", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

TRIAGE_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("alert_id", T.LongType()),
        T.StructField("full_context", T.BooleanType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("db_latency", T.DoubleType()),
        T.StructField("inference_time", T.DoubleType()),
        T.StructField("throughput", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("route_count", T.IntegerType()),
    ]
)

MODEL_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("alert_id", T.LongType()),
        T.StructField("step", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("reply", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("latency_ms", T.LongType()),
    ]
)

PORTS = T.StructType(
    [
        T.StructField("port_name", T.StringType()),
        T.StructField("port_code", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("is_origin", T.BooleanType()),
        T.StructField("is_destination", T.BooleanType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "shipments": SHIPMENTS,
    "shipment_updates": SHIPMENT_UPDATES,
    "disruption_alerts": DISRUPTION_ALERTS,
    "triage_runs": TRIAGE_RUNS,
    "model_replies": MODEL_REPLIES,
    "ports": PORTS,
}

# One ranked route as it travels through the triage context.
ROUTE_RECORD = T.StructType(
    [
        T.StructField("origin_port", T.StringType()),
        T.StructField("destination_port", T.StringType()),
        T.StructField("vessel_type", T.StringType()),
        T.StructField("shipment_count", T.LongType()),
        T.StructField("total_units", T.LongType()),
        T.StructField("avg_risk", T.DoubleType()),
        T.StructField("disrupted_count", T.LongType()),
    ]
)
ROUTE_FIELDS = [f.name for f in ROUTE_RECORD.fields]
ROUTE_KEYS = ["origin_port", "destination_port", "vessel_type"]

SHIPMENT_COLUMNS = [f.name for f in SHIPMENTS.fields]
UPDATE_COLUMNS = [f.name for f in SHIPMENT_UPDATES.fields]
ALERT_COLUMNS = [f.name for f in DISRUPTION_ALERTS.fields]
RUN_COLUMNS = [f.name for f in TRIAGE_RUNS.fields]

# Canonical vessel types, exactly as stored.
VESSEL_TYPES = ["Container", "Bulk Carrier", "Tanker", "RoRo"]

# Canonical shipment statuses, exactly as stored.
STATUSES = ["AT_RISK", "DELAYED", "IN_TRANSIT", "ON_SCHEDULE"]

# Hubs the keyword scan looks for, in priority order (first listed wins).
HUB_KEYWORDS = ["Singapore", "Rotterdam", "Shanghai", "Hamburg", "Tokyo", "Busan"]

# Model names in fallback order: the primary model is tried before the fallback.
PRIMARY_MODEL = "primary-llm"
FALLBACK_MODEL = "fallback-llm"

# Default report parameters.
DEFAULT_AS_OF = "2025-03-31"
DEFAULT_DAYS = 90
DEFAULT_TOP_ROUTES = 10
DEFAULT_TOP_RISK = 100
DEFAULT_DEGRADED_K = 2
DEFAULT_MIN_ROUTES = 3

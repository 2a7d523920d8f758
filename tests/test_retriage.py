"""Second triage of alerts whose hub isn't a port name."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.operators.triage import retriage_unlocated_alerts
from seaward.plans import triage
from seaward.sources.tables import read_model_replies
from tests.compare import assert_same_rows
from tests.conftest import duck, tables_dir

COLUMNS = ["alert_id", "port", "found_in", "full_context", "route_count", "routing_plan", "plan_source", "guardrail_passed"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_retriage_matches_sql(spark, scale, scratch_dir):
    folder = tables_dir(scale)
    found = triage.retriage_unlocated_alerts(spark, folder, scratch_dir)
    assert_same_rows(found, duck(folder), triage.RETRIAGE_UNLOCATED_ALERTS_SQL, COLUMNS)
    assert os.path.exists(os.path.join(scratch_dir, "retriaged", "_SUCCESS"))
    first = triage.triage_alerts(spark, folder)
    missed = {r.alert_id for r in first.filter("route_count = 0").collect()}
    assert {r.alert_id for r in found.collect()} == missed


def test_ports_are_found_whatever_their_form(spark):
    # Made-up alerts; hubs as a model may write them.
    day = dt.datetime(2025, 3, 1)
    hubs = [
        "Tokyo",  # has routes, so it isn't triaged again
        "singapore Hub", "Tōkyō", "tokyo and SINGAPORE", "Port  \tKlang", "Tokyoite", "9Tokyo", "Unknown", "", "Klang",
    ]
    texts = ["Storm."] * 7 + ["Fire at Tōkyō!", "", "Storm near Tokyo"]
    rows = [(i, day, text, True, f'{{"disruption_type": "Storm", "affected_hub": "{hub}"}}'.replace("\t", "\\t"), "test")
            for i, (hub, text) in enumerate(zip(hubs, texts))]
    alerts = spark.createDataFrame(rows, S.DISRUPTION_ALERTS)
    shipment = {"shipment_id": "A", "origin_port": "Tokyo", "destination_port": "Osaka", "vessel_type": "Tanker", "units": 5, "departure_date": dt.date(2025, 3, 1)}
    shipments = spark.createDataFrame([tuple(shipment.get(f.name) for f in S.SHIPMENTS)], S.SHIPMENTS)
    shipments = shipments.union(shipments).withColumn("recorded_at", F.lit(day).cast("timestamp_ntz"))
    replies = read_model_replies(spark, tables_dir("sf0.001")).limit(0)
    found = retriage_unlocated_alerts(alerts.union(alerts), shipments, replies, ["Tokyo", "Singapore", "Port Klang"]).collect()
    assert sorted((r.alert_id, r.port or "", r.found_in or "", r.route_count) for r in found) == [
        (1, "Singapore", "hub", 0), (2, "Tokyo", "hub", 1), (3, "Singapore", "hub", 0), (3, "Tokyo", "hub", 1),
        (4, "Port Klang", "hub", 0), (5, "", "", 0), (6, "", "", 0), (7, "Tokyo", "text", 1), (8, "", "", 0), (9, "Tokyo", "text", 1),
    ]
    assert {r.routing_plan for r in found if r.port == "Tokyo"} == {"EMERGENCY: Divert 5 units from Tokyo → Osaka via air freight immediately."}

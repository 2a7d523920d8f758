"""Triage as of the day of each alert: the SQL statement, made-up rows and later rows."""

from __future__ import annotations

import datetime as dt

import pytest

from seaward import schema as S
from seaward.operators.replay import replay_triage
from seaward.plans import replay
from seaward.sources.tables import read_alerts, read_model_replies, read_shipments
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_matches_sql(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(replay.replay_triage(spark, folder), duck(folder), replay.REPLAY_TRIAGE_SQL, [
        "alert_id", "as_of", "full_context", "disruption_type", "affected_hub", "routes",
        "route_count", "routing_plan", "plan_source", "guardrail_passed"])


def test_only_shipments_known_on_the_day_count(spark):
    # Made-up shipments around an alert of 10 March and its window of 5 days.
    day = lambda n, hour=12: dt.datetime(2025, 3, n, hour)
    ship = lambda name, departed, recorded, units: (
        name, "Busan", "Tokyo", "Tanker", None, units, None, departed, None, None, 0.5, None, False, recorded)
    rows = [
        ship("counts", day(5).date(), day(9, 23), 10),
        ship("counts", day(5).date(), day(9, 23), 10),
        ship("departs later", day(20).date(), day(1), None),
        ship("too old", day(4).date(), day(4), 100),
        ship("recorded on the day", day(9).date(), day(10, 0), 1000),
        ship("recorded after it left the window", day(1).date(), day(28), 1000),
        ship("no date", None, day(1), 1000),
    ]
    alerts = spark.createDataFrame(
        [(n, day(n, 8), "Made-up strike at Busan", True, None, None) for n in (1, 10, 11, 30)], S.DISRUPTION_ALERTS)
    found = replay_triage(alerts, spark.createDataFrame(rows, S.SHIPMENTS), spark.createDataFrame([], S.MODEL_REPLIES), days=5)
    figures = {r.alert_id: [(x.shipment_count, x.total_units) for x in r.routes] for r in found.collect()}
    assert figures == {1: [], 10: [(2, 10)], 11: [(2, 1000)], 30: []}


def test_later_shipments_change_nothing(spark):
    from pyspark.sql import functions as F

    folder = tables_dir("sf0.001")
    alerts, shipments, replies = read_alerts(spark, folder), read_shipments(spark, folder), read_model_replies(spark, folder)
    past = shipments.filter(F.col("recorded_at") < F.lit("2025-02-28").cast("timestamp_ntz"))
    known = alerts.filter("raised_at < timestamp_ntz'2025-02-28 00:00:00'")
    assert sorted(spark_rows(replay_triage(known, shipments, replies)), key=str) == sorted(
        spark_rows(replay_triage(known, past, replies)), key=str)

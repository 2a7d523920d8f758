"""Daily run, detection, allocation and threatened shipments."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.operators import dedup
from seaward.operators.detection import trouble_by_day
from seaward.operators.rerouting import reroute_allocation
from seaward.plans import operations, rerouting, triage
from seaward.sources.tables import read_table
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_threatened_shipments_and_detection_match_sql(spark, scale, scratch_dir):
    folder = tables_dir(scale)
    con = duck(folder)
    assert_same_rows(rerouting.shipments_bound_for_disruption(spark, folder), con, rerouting.SHIPMENTS_BOUND_FOR_DISRUPTION_SQL,
                     ["shipment_id", "carrier_id", "origin_port", "destination_port", "units", "eta_date", "alerts",
                      "first_alert_id", "first_raised_at", "days_left"])
    days = operations.detect_disruptions(spark, folder, scratch_dir)
    assert_same_rows(days, con, operations.DETECT_DISRUPTIONS_SQL, ["hub", "day", "reports", "expected", "unusual"])
    days = operations.detect_disruptions(spark, folder, scratch_dir)
    alerts = read_table(spark, os.path.join(scratch_dir, "alerts"), S.DISRUPTION_ALERTS)
    assert alerts.count() == alerts.select("alert_id").distinct().count() == days.filter("unusual").count()


def test_a_day_is_unusual_beyond_three_deviations(spark):
    # Made-up reports from Busan: 7 days with 2 and 7 without give mean 1 and deviation 1.
    ship = [("A", "Busan"), ("A", "Busan")]
    ship = spark.createDataFrame(ship, "shipment_id string, origin_port string")
    ports = spark.createDataFrame([("Busan",)], "port_name string")
    reports = [0] * 14 + [2, 0] * 7

    def judged(last):
        days = [day for day, n in enumerate([1, *reports[1:], last]) for _ in range(n)]
        rows = [(i, "A", "DELAYED", None, dt.datetime(2025, 1, 1, 5) + dt.timedelta(days=d)) for i, d in enumerate(days)]
        updates = spark.createDataFrame(rows, "update_id long, shipment_id string, status string, disruption_flag boolean, event_time timestamp_ntz")
        found = trouble_by_day(updates.union(updates), ship, ports, min_reports=4).orderBy("day").collect()
        assert found[0].expected is None and not found[0].unusual
        return found[-1]

    assert (judged(4).expected, judged(4).unusual, judged(5).unusual) == (1.0, False, True)


def test_allocation_serves_the_largest_route_first(spark):
    # Made-up options: two ports with room for 20 and 10 units; a lane without any.
    rows = [(origin, "Tokyo", "Tanker", units, rank, "alternate sea port", port, 0.1, own)
            for origin, units in (("Busan", 25), ("Ulsan", 15), ("Mokpo", None), ("Pusan", -3))
            for rank, port, own in ((1, "Osaka", 104), (2, "Kobe", None), (3, "Nagoya", 50))]
    rows += [("Busan", "Hamburg", "Tanker", 9, 1, "air freight", None, None, None)]
    columns = "origin_port string, destination_port string, vessel_type string, blocked_units long, option_rank int, transport string, option_port string, option_avg_risk double, option_units long"
    found = reroute_allocation(spark.createDataFrame(rows, columns)).collect()
    assert {(r.origin_port, r.destination_port, r.option_port): r.units for r in found} == {
        ("Busan", "Tokyo", "Osaka"): 20, ("Busan", "Tokyo", "Nagoya"): 5, ("Ulsan", "Tokyo", "Nagoya"): 5,
        ("Ulsan", "Tokyo", None): 10, ("Busan", "Hamburg", None): 9}


def test_allocation_adds_up(spark):
    folder = tables_dir("sf0.01")
    options = rerouting.reroute_options(spark, folder)
    found = rerouting.reroute_allocation(spark, folder)
    total = found.groupBy(*S.ROUTE_KEYS).agg(F.sum("units"))
    blocked = options.filter("blocked_units > 0").select(*S.ROUTE_KEYS, "blocked_units").distinct()
    assert sorted(spark_rows(total)) == sorted(spark_rows(blocked))
    room = {(r.option_port, r.destination_port, r.vessel_type): r.option_units or 0 for r in options.filter("option_port IS NOT NULL").collect()}
    taken = found.filter("option_port IS NOT NULL").groupBy("option_port", *S.ROUTE_KEYS[1:]).agg(F.sum("units").alias("u")).collect()
    assert taken and all(r.u <= room[tuple(r)[:3]] * 20 // 100 for r in taken)


def test_daily_run_uses_only_valid_current_shipments(spark, scratch_dir, monkeypatch):
    folder = tables_dir("sf0.01")
    searched, drop_copies = [], dedup.drop_copies
    monkeypatch.setattr(dedup, "drop_copies", lambda df: searched.append(df.columns) or drop_copies(df))
    rows = operations.daily_operations_run(spark, folder, "daily_test.shipments", scratch_dir)
    # All shipments are searched for copies while loading only, then the few riskiest.
    assert len([columns for columns in searched if {"shipment_id", "units"} <= set(columns)]) == 2
    before = sorted(spark_rows(rows), key=str)
    current = spark.read.parquet(os.path.join(scratch_dir, "current"))
    con = duck(folder)
    con.execute(f"CREATE OR REPLACE VIEW shipments AS SELECT * EXCLUDE (last_update_at) FROM read_parquet('{scratch_dir}/current/*.parquet')")
    assert_same_rows(rows.drop("routes_json"), con, f"SELECT * EXCLUDE (routes_json) FROM ({triage.TRIAGE_ALERTS_SQL})")
    assert current.count() == spark.read.table("daily_test.shipments").count()
    report = spark.read.parquet(os.path.join(scratch_dir, "reports", "route_report"))
    recent = spark.read.table("daily_test.shipments").filter("departure_date >= date'2025-03-31' - interval 90 days").count()
    assert report.agg(F.sum("shipment_count")).first()[0] == recent
    again = operations.daily_operations_run(spark, folder, "daily_test.shipments", scratch_dir)
    assert sorted(spark_rows(again), key=str) == before

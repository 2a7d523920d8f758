"""Rerouting, history, repair and the audit of plans: SQL statements, laws and made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.operators.grounding import named_ports, plan_grounding_audit
from seaward.operators.history import shipment_history
from seaward.operators.rerouting import reroute_options
from seaward.plans import loading, rerouting, triage, updates
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck, tables_dir

OPTIONS = ["origin_port", "destination_port", "vessel_type", "blocked_units", "option_rank",
           "transport", "option_port", "option_avg_risk", "option_units"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_options_and_audit_match_sql(spark, scale):
    folder = tables_dir(scale)
    con = duck(folder)
    assert_same_rows(rerouting.reroute_options(spark, folder), con, rerouting.REROUTE_OPTIONS_SQL, OPTIONS)
    assert_same_rows(triage.plan_grounding_audit(spark, folder), con, triage.PLAN_GROUNDING_AUDIT_SQL,
                     ["alert_id", "full_context", "plan_source", "context_ports", "other_ports",
                      "names_top_port", "grounded"])


def test_options_are_ranked_by_risk_then_units(spark):
    # Made-up routes to Tokyo; Busan and Osaka are alerted.
    route = lambda origin, units, risk, to="Tokyo": (origin, to, "Tanker", 1, units, risk, 0)
    routes = spark.createDataFrame(
        [route("Busan", 70, 0.9), route("Osaka", 1, 0.0), route("Ulsan", 5, 0.2), route("Incheon", 9, 0.2),
         route("Pohang", None, 0.2), route("Mokpo", 99, None), route("Rotterdam", 9, 0.1),
         route("ulsan", 9, 0.0), route("Busan", None, 0.5, "Hamburg"), route("Busan", 3, 0.5, None)], S.ROUTE_RECORD)
    ports = [(p, None, "East", True, True) for p in ("Busan", "Osaka", "Ulsan", "Incheon", "Pohang", "Mokpo")]
    ports = spark.createDataFrame([*ports, ("Rotterdam", None, "West", True, True)], S.PORTS)
    found = reroute_options(routes, spark.createDataFrame([("Busan",), ("Osaka",)], "hub string"), ports)
    busan = found.filter("origin_port = 'Busan'").orderBy("destination_port", "option_rank")
    assert [tuple(r)[1:2] + tuple(r)[3:7] for r in busan.collect()] == [
        ("Hamburg", None, 1, "air freight", None), ("Tokyo", 70, 1, "alternate sea port", "Incheon"),
        ("Tokyo", 70, 2, "alternate sea port", "Ulsan"), ("Tokyo", 70, 3, "alternate sea port", "Pohang"),
        ("Tokyo", 70, 4, "alternate sea port", "Mokpo")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_orders_match_sql_and_add_up_to_their_routes(spark, scale, scratch_dir):
    folder = tables_dir(scale)
    orders = rerouting.reroute_orders(spark, folder, scratch_dir)
    assert_same_rows(orders, duck(folder), rerouting.REROUTE_ORDERS_SQL,
                     ["shipment_id", "alert_id", "carrier_id", "origin_port", "destination_port", "vessel_type", "units"])
    assert orders.count() == orders.select("shipment_id").distinct().count() > 0
    plans = spark.read.parquet(os.path.join(scratch_dir, "plans"))
    planned = plans.select("alert_id", F.explode("routes").alias("r")).select("alert_id", "r.*")
    keys = ["alert_id", *S.ROUTE_KEYS]
    figures = [tuple(r) for r in planned.select(*keys, "shipment_count", "total_units").collect()]
    counted = orders.groupBy(*keys).agg(F.count("*"), F.sum("units"))
    assert sorted(figures, key=str) == sorted(map(tuple, counted.collect()), key=str)
    notices = spark.read.parquet(os.path.join(scratch_dir, "notices"))
    assert notices.agg(F.sum("shipments")).first()[0] == orders.count()
    assert notices.select("carrier_id", "alert_id").distinct().count() == notices.count()
    before = sorted(spark_rows(notices), key=str)
    rerouting.reroute_orders(spark, folder, scratch_dir)
    assert sorted(spark_rows(spark.read.parquet(os.path.join(scratch_dir, "notices"))), key=str) == before


def test_names_count_only_as_whole_words(spark):
    names = ["Port A.B", "Busan", "Busan New Port", "São Luís", "Koper"]
    texts = ["via BUSAN new port.", "xBusan Busan2 Busané", "Port AxB", "(port a.b)", "SÃO LUÍS/busan", "Sao Luis", ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "at int, text string").repartition(1)
    found = {r.at: r.ports for r in rows.select("at", named_ports(F.col("text"), names).alias("ports")).collect()}
    assert [found[i] for i in range(len(texts))] == [["Busan", "Busan New Port"], [], [], ["Port A.B"], ["Busan", "São Luís"], [], []]
    # A made-up plan that names its hub, one destination it was given and one it wasn't.
    route = lambda to: ("Busan", to, "Tanker", 1, 1, 0.1, 0)
    plans = [(1, True, "primary-llm", "From Busan to Koper or São Luís", "Busan", [route(None), route("Koper")]),
             (2, False, "fallback-llm", "Wait.", "Busan", [route("Koper")]),
             (3, True, "divert_top_route", "To Koper", "Busan", [route("Koper")])]
    schema = "alert_id long, full_context boolean, plan_source string, routing_plan string, affected_hub string, routes array<" + S.ROUTE_RECORD.simpleString() + ">"
    audit = plan_grounding_audit(spark.createDataFrame(plans, schema), names).orderBy("alert_id").collect()
    assert [tuple(r)[3:] for r in audit] == [(["Koper"], ["São Luís"], False, True), ([], [], False, False)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_sql_and_ends_in_the_current_state(spark, scale):
    folder = tables_dir(scale)
    history = updates.shipment_history(spark, folder)
    state = ["status", "eta_date", "route_risk_score", "disruption_flag"]
    assert_same_rows(history, duck(folder), updates.SHIPMENT_HISTORY_SQL,
                     ["shipment_id", "version", "valid_from", "valid_to", *state])
    last = history.filter(F.col("valid_to").isNull()).select("shipment_id", *state)
    current = updates.apply_shipment_updates(spark, folder).select("shipment_id", *state)
    assert sorted(spark_rows(last), key=str) == sorted(spark_rows(current), key=str)


def test_history_of_one_shipment(spark):
    # Made-up updates: two at one time, one that changes nothing, one delivered twice, late ones.
    at = lambda h, m=0: dt.datetime(2025, 3, 1, h, m)
    ship = spark.createDataFrame([("A", None, "X")] * 2, "shipment_id string, status string, other string").select(
        *[F.col(f.name) if f.name in ("shipment_id", "status") else F.lit(None).cast(f.dataType).alias(f.name) for f in S.SHIPMENTS.fields])
    rows = [(4, "DELAYED", None, at(5)), (3, "AT_RISK", 0.5, at(5)), (5, "DELAYED", None, at(5, 10)), (1, None, 0.25, at(1)),
            (6, None, 0.5, at(5, 20)), (7, "AT_RISK", None, at(9)), (7, "AT_RISK", None, at(9)), (8, None, None, at(10))]
    changes = [(i, "A", s, None, r, None, t, t, "x", None) for i, s, r, t in rows] + [(9, "B", "X", None, None, None, at(1), at(1), "x", None)]
    found = shipment_history(ship, spark.createDataFrame(changes, S.SHIPMENT_UPDATES)).orderBy("version").collect()
    assert [(r.version, r.valid_from, r.valid_to, r.status, r.route_risk_score) for r in found] == [
        (0, None, at(1), None, None), (1, at(1), at(5), None, 0.25), (2, at(5), at(9), "DELAYED", 0.5), (3, at(9), None, "AT_RISK", 0.5)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repairs_match_sql_and_are_added_once(spark, scale, scratch_dir):
    folder, table = tables_dir(scale), f"repair_{scale.replace('.', '_')}.shipments"
    loaded = {r.shipment_id for r in loading.load_shipments(spark, folder, table, scratch_dir).select("shipment_id").collect()}
    columns = [*S.SHIPMENT_COLUMNS, "repaired"]
    for _ in range(2):
        repaired = loading.repair_shipments(spark, folder, table, scratch_dir)
        assert_same_rows(repaired.select(*columns), duck(folder), loading.REPAIR_SHIPMENTS_SQL, columns)
        mended = {r.shipment_id for r in repaired.collect()}
        assert mended and not mended & loaded
        stored = [r.shipment_id for r in spark.read.table(table).collect()]
        assert len(stored) == len(set(stored)) and set(stored) == loaded | mended
    left = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    raw = loading.shipment_quarantine(spark, folder)
    assert left.filter("reason IS NULL").count() == 0 and left.count() == raw.count() - len(mended)

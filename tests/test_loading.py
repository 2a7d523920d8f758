"""Loading, storing and the stored report job: round trips, re-runs and SQL checks."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from seaward.plans import loading, reports, updates
from seaward.sources.tables import SchemaMismatchError, read_table
from seaward.schema import SHIPMENTS
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck, tables_dir


def test_load_and_quarantine_partition_the_ids(spark, scratch_dir):
    folder = tables_dir("odd")
    stored = loading.load_shipments(spark, folder, table="t_load.shipments",
                                    work_dir=os.path.join(scratch_dir, "a"))
    quarantine = loading.shipment_quarantine(spark, folder)
    clean_ids = {r.shipment_id for r in stored.select("shipment_id").collect()}
    bad_ids = {r.shipment_id for r in quarantine.select("shipment_id").collect()}
    all_ids = {r.shipment_id for r in reports.distinct_shipments(spark, folder).collect()}
    assert stored.count() == len(clean_ids)
    assert quarantine.count() == len(bad_ids)
    assert not clean_ids & bad_ids and clean_ids | bad_ids == all_ids
    first = Counter(spark_rows(stored))
    again = loading.load_shipments(spark, folder, table="t_load.shipments",
                                   work_dir=os.path.join(scratch_dir, "b"))
    assert Counter(spark_rows(again)) == first
    check = spark.read.parquet(os.path.join(scratch_dir, "b", "load_check")).first()
    assert check.cnt == len(clean_ids)


def test_quarantine_reasons(spark):
    # Made-up shipments, one per rule, built from one valid row.
    ports = spark.createDataFrame([("Singapore",), ("Rotterdam",)], "port_name string")
    base = dict(shipment_id="S", origin_port="Singapore", destination_port="Rotterdam",
                vessel_type="Tanker", commodity="x", units=5, weight_kg=1.0,
                departure_date="2025-03-01", eta_date="2025-03-10", status="DELAYED",
                route_risk_score=0.5, carrier_id="c", disruption_flag=False,
                recorded_at="2025-03-01 00:00:00")
    variants = {
        "ok": {}, "missing_field": {"units": None}, "unknown_port": {"origin_port": "singapore"},
        "bad_vessel": {"vessel_type": "tanker"}, "bad_status": {"status": " DELAYED"},
        "bad_units": {"units": 0}, "bad_risk": {"route_risk_score": 1.5},
        "eta_before_departure": {"eta_date": "2025-02-01"},
        "missing_first": {"units": None, "origin_port": "nowhere"},
    }
    rows = []
    for name, change in variants.items():
        row = dict(base, **change, shipment_id=name)
        rows.append(row)
    df = spark.createDataFrame(rows).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SHIPMENTS.fields]
    )
    from seaward.operators.validation import shipment_quarantine, valid_shipments
    reasons = {r.shipment_id: r.reason for r in shipment_quarantine(df, ports).collect()}
    expected = {n: n for n in variants if n not in ("ok", "missing_first")}
    expected["missing_first"] = "missing_field"
    assert reasons == expected
    assert [r.shipment_id for r in valid_shipments(df, ports).collect()] == ["ok"]


def test_write_round_trips(spark, scratch_dir):
    folder = tables_dir("odd")
    raw = Counter(spark_rows(reports.read_shipments_table(spark, folder)))
    stored = loading.write_shipments(spark, folder, table="t_store.shipments",
                                     work_dir=os.path.join(scratch_dir, "w"))
    assert Counter(spark_rows(stored)) == raw
    again = loading.write_shipments(spark, folder, table="t_store.shipments",
                                    work_dir=os.path.join(scratch_dir, "w"))
    assert Counter(spark_rows(again)) == raw
    target = os.path.join(scratch_dir, "by_date")
    by_date = loading.write_shipments_by_departure(spark, folder, target)
    assert Counter(spark_rows(by_date)) == raw
    by_date = loading.write_shipments_by_departure(spark, folder, target)
    assert Counter(spark_rows(by_date)) == raw
    folders = [d for d in os.listdir(target) if d.startswith("departure_date=")]
    dates = {r[0] for r in reports.read_shipments_table(spark, folder).select("departure_date").distinct().collect()}
    assert len(folders) == len(dates)


def test_strict_read_rejects_retyped_column(spark, scratch_dir):
    path = os.path.join(scratch_dir, "retyped")
    df = reports.read_shipments_table(spark, tables_dir("sf0.001"))
    df.withColumn("units", F.col("units").cast("int")).write.parquet(path)
    try:
        read_table(spark, path, SHIPMENTS)
    except SchemaMismatchError as err:
        assert "units" in str(err)
    else:
        raise AssertionError("a retyped column was accepted")


def test_incremental_load_appends_once(spark, scratch_dir):
    folder = tables_dir("odd")
    target = os.path.join(scratch_dir, "inc")
    first = loading.incremental_shipment_load(spark, folder, target)
    con = duck(folder)
    want = con.execute(
        "SELECT count(DISTINCT shipment_id), max(recorded_at) FROM shipments "
        "WHERE recorded_at > TIMESTAMP '2025-03-01 00:00:00'").fetchall()[0]
    assert first.count() == want[0]
    second = loading.incremental_shipment_load(spark, folder, target)
    assert second.count() == 0
    table = spark.read.parquet(os.path.join(target, "shipments"))
    assert table.count() == want[0]
    cutoff = spark.read.parquet(os.path.join(target, "cutoff")).first().cutoff
    assert cutoff == want[1]


def test_incremental_load_after_a_stop_while_storing_the_cutoff(spark, scratch_dir):
    folder = tables_dir("odd")
    target = os.path.join(scratch_dir, "inc-stopped")
    first = Counter(spark_rows(loading.incremental_shipment_load(spark, folder, target)))
    cutoff = os.path.join(target, "cutoff")
    for name in os.listdir(cutoff):  # what a stop before the end of the write leaves
        os.remove(os.path.join(cutoff, name))
    assert Counter(spark_rows(loading.incremental_shipment_load(spark, folder, target))) == first
    assert loading.incremental_shipment_load(spark, folder, target).count() == 0
    assert spark.read.parquet(os.path.join(target, "shipments")).count() == sum(first.values())


def test_load_replaces_what_a_stopped_write_left(spark, scratch_dir):
    folder = tables_dir("odd")
    work = os.path.join(scratch_dir, "stopped")
    os.makedirs(os.path.join(work, "warehouse", "shipments"))
    with open(os.path.join(work, "warehouse", "shipments", "part-0.parquet"), "w") as file:
        file.write("half a file, made up for this test")
    stored = loading.load_shipments(spark, folder, table="t_stopped.shipments", work_dir=work)
    assert_same_rows(stored, duck(folder), loading.LOAD_SHIPMENTS_SQL)


def test_applied_updates_are_stored_with_the_unmatched_ones(spark, scratch_dir):
    folder = tables_dir("odd")
    work = os.path.join(scratch_dir, "updates")
    current = updates.apply_shipment_updates(spark, folder, work)
    assert_same_rows(current, duck(folder), updates.APPLY_SHIPMENT_UPDATES_SQL)
    unmatched = spark.read.parquet(os.path.join(work, "unmatched"))
    assert_same_rows(unmatched, duck(folder), updates.UNMATCHED_UPDATES_SQL)


def test_refresh_reuses_then_rebuilds(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    store = os.path.join(scratch_dir, "reports")
    first = loading.refresh_reports(spark, folder, now="2025-03-31 00:00:00", store_dir=store)
    assert {r.refreshed_at.isoformat() for r in first.collect()} == {"2025-03-31T00:00:00"}
    kept = loading.refresh_reports(spark, folder, now="2025-03-31 00:04:59", store_dir=store)
    assert {r.refreshed_at.isoformat() for r in kept.collect()} == {"2025-03-31T00:00:00"}
    rebuilt = loading.refresh_reports(spark, folder, now="2025-03-31 00:05:01", store_dir=store)
    assert {r.refreshed_at.isoformat() for r in rebuilt.collect()} == {"2025-03-31T00:05:01"}
    assert_same_rows(rebuilt.drop("refreshed_at"), duck(folder), reports.PORT_STATUS_ROLLUP_SQL)
    top = spark.read.parquet(os.path.join(store, "top_risk")).drop("refreshed_at")
    assert_same_rows(top, duck(folder), reports.TOP_RISK_SHIPMENTS_SQL)


def test_risk_report_job_stores_every_report(spark, scratch_dir):
    folder = tables_dir("odd")
    target = os.path.join(scratch_dir, "rr")
    con = duck(folder)
    ranked = loading.risk_report_job(spark, folder, target)
    assert_same_rows(ranked, con, reports.RANKED_ROUTE_REPORT_SQL)
    for name, sql in [("top_risk", reports.TOP_RISK_SHIPMENTS_SQL),
                      ("port_status", reports.PORT_STATUS_ROLLUP_SQL),
                      ("at_risk_by_port", reports.AT_RISK_BY_PORT_SQL)]:
        assert_same_rows(spark.read.parquet(os.path.join(target, name)), con, sql)


def test_validation_reports_match_sql(spark, scratch_dir):
    for scale in ("sf0.001", "odd"):
        folder = tables_dir(scale)
        con = duck(folder)
        assert_same_rows(loading.shipment_quarantine(spark, folder), con,
                         loading.SHIPMENT_QUARANTINE_SQL)
        assert_same_rows(loading.off_form_values(spark, folder), con, loading.OFF_FORM_VALUES_SQL,
                         ["column_name", "value", "shipments", "canonical_match"])
        stored = loading.load_shipments(spark, folder, table=f"t_v_{scale.replace('.', '')}.s",
                                        work_dir=os.path.join(scratch_dir, scale))
        assert_same_rows(stored, con, loading.LOAD_SHIPMENTS_SQL)


def test_strict_read_rejects_files_that_disagree(spark, scratch_dir):
    df = reports.read_shipments_table(spark, tables_dir("sf0.001")).limit(20)
    df.write.parquet(os.path.join(scratch_dir, "parts", "a"))
    df.withColumn("units", F.col("units").cast("int")).write.parquet(
        os.path.join(scratch_dir, "parts", "b"))
    mixed = os.path.join(scratch_dir, "mixed")
    os.makedirs(mixed)
    for i, name in enumerate(["a", "b"]):
        folder = os.path.join(scratch_dir, "parts", name)
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(mixed, f"part-{name}-{i}-{f}"))
    try:
        read_table(spark, mixed, SHIPMENTS)
    except SchemaMismatchError:
        pass
    else:
        raise AssertionError("files with different column types were accepted")
    same = os.path.join(scratch_dir, "same")
    df.write.parquet(same)
    df.write.mode("append").parquet(same)
    assert read_table(spark, same, SHIPMENTS).count() == 40


def test_reports_over_the_clean_table_need_no_deduplication(spark, scratch_dir):
    folder = tables_dir("odd")
    clean = os.path.join(scratch_dir, "clean")
    os.makedirs(clean)
    stored = loading.load_shipments(spark, folder, table="t_clean.shipments",
                                    work_dir=os.path.join(scratch_dir, "w"))
    stored.write.parquet(os.path.join(clean, "shipments.parquet"))
    with_copies_removed = spark_rows(reports.route_rollup(spark, clean))
    assert sorted(spark_rows(reports.route_rollup(spark, clean, dedupe=False))) == sorted(with_copies_removed)
    assert tuple(reports.load_check(spark, clean, dedupe=False).first()) == (stored.count(), stored.filter("status = 'AT_RISK'").count())


def test_date_partitioned_table_prunes_days(spark, scratch_dir):
    folder = tables_dir("odd")
    partitioned = os.path.join(scratch_dir, "tables")
    loading.write_shipments_by_departure(spark, folder, os.path.join(partitioned, "shipments.parquet"))
    df = reports.route_rollup(spark, partitioned)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(departure_date" in plan
    assert_same_rows(df, duck(folder), reports.ROUTE_ROLLUP_SQL)


def test_strict_read_rejects_a_missing_column(spark, scratch_dir):
    path = os.path.join(scratch_dir, "missing")
    reports.read_shipments_table(spark, tables_dir("sf0.001")).drop("recorded_at").write.parquet(path)
    with pytest.raises(SchemaMismatchError, match="recorded_at: missing"):
        read_table(spark, path, SHIPMENTS)

"""Streaming jobs: run in two sittings from one checkpoint, with copies of rows spread
over several files, and compared with the batch results."""

from __future__ import annotations

import os

import duckdb
import pytest

from seaward.operators.updates import apply_shipment_updates
from seaward.plans import alerts as alert_jobs
from seaward.plans import reports, streams, updates
from seaward.plans.triage import triage_alerts
from seaward.sources.tables import read_shipments
from seaward.streaming import upserts
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck, tables_dir


def split(source: str, name: str, dest: str, parts: int, order: str) -> list[str]:
    """Write the table's rows, in ``order``, into ``parts`` files under ``dest``."""
    os.makedirs(dest, exist_ok=True)
    con = duckdb.connect()
    con.execute(
        f"CREATE VIEW t AS SELECT *, ntile({parts}) OVER (ORDER BY {order}) AS _part "
        f"FROM read_parquet('{os.path.join(source, name + '.parquet')}', file_row_number=true)"
    )
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(dest, f"part-{i}.parquet")
        con.execute(f"COPY (SELECT * EXCLUDE (_part, file_row_number) FROM t WHERE _part = {i}) TO '{path}'")
        paths.append(path)
    return paths


def two_sittings(run, source, name, scratch, order="hash(file_row_number)"):
    """Stream the first half of the files, stop, then resume with the rest."""
    staging = os.path.join(scratch, "staging")
    paths = split(source, name, staging, 4, order)
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    work = os.path.join(scratch, "work")
    for p in paths[:2]:
        os.link(p, os.path.join(feed, os.path.basename(p)))
    run(feed, work)
    for p in paths[2:]:
        os.link(p, os.path.join(feed, os.path.basename(p)))
    return run(feed, work)


def test_streaming_route_rollup_resumes(spark, scratch_dir):
    folder = tables_dir("odd")
    result = two_sittings(
        lambda feed, work: streams.streaming_route_rollup(
            spark, feed, work, file_glob="part-*.parquet", max_files_per_trigger=1),
        folder, "shipments", scratch_dir)
    assert_same_rows(result, duck(folder), reports.ROUTE_ROLLUP_SQL)


def test_streaming_at_risk_by_port_resumes(spark, scratch_dir):
    folder = tables_dir("odd")
    result = two_sittings(
        lambda feed, work: streams.streaming_at_risk_by_port(
            spark, feed, work, file_glob="part-*.parquet", max_files_per_trigger=1),
        folder, "shipments", scratch_dir)
    assert_same_rows(result, duck(folder), reports.AT_RISK_BY_PORT_SQL)


def test_streaming_hub_alert_counts_resumes(spark, scratch_dir):
    folder = tables_dir("odd")
    result = two_sittings(
        lambda feed, work: streams.streaming_hub_alert_counts(
            spark, feed, work, file_glob="part-*.parquet", max_files_per_trigger=1),
        folder, "disruption_alerts", scratch_dir)
    sql = f"""SELECT affected_hub, raised_at::DATE AS day, count(*) AS alerts,
                     count(*) FILTER (WHERE full_context) AS full_context_alerts
              FROM ({alert_jobs.CLASSIFIED_ALERTS_SQL}) GROUP BY ALL"""
    assert_same_rows(result, duck(folder), sql,
                     ["affected_hub", "day", "alerts", "full_context_alerts"])


def test_streaming_alert_triage_matches_batch(spark, scratch_dir):
    folder = tables_dir("odd")
    result = two_sittings(
        lambda feed, work: streams.streaming_alert_triage(
            spark, feed, work, file_glob="part-*.parquet", max_files_per_trigger=1,
            static_dir=folder),
        folder, "disruption_alerts", scratch_dir)
    batch = triage_alerts(spark, folder, os.path.join(scratch_dir, "batch"))
    got, want = spark_rows(result), spark_rows(batch)
    assert len(got) == len({r[0] for r in got})
    assert sorted(got) == sorted(want)


def test_streaming_upsert_matches_batch(spark, scratch_dir):
    folder = tables_dir("odd")
    result = two_sittings(
        lambda feed, work: streams.streaming_shipment_upsert(
            spark, feed, work, file_glob="part-*.parquet", max_files_per_trigger=1,
            shipments_dir=folder),
        folder, "shipment_updates", scratch_dir, order="received_at, file_row_number")
    assert_same_rows(result, duck(folder), updates.APPLY_SHIPMENT_UPDATES_SQL)
    unmatched = spark.read.parquet(os.path.join(scratch_dir, "work", "unmatched"))
    assert_same_rows(unmatched.drop("batch_id"), duck(folder), updates.UNMATCHED_UPDATES_SQL)
    merged = os.path.join(scratch_dir, "after-one-batch")
    first = spark.read.parquet(os.path.join(folder, "shipment_updates.parquet")).where("update_id % 3 = 0")
    upserts.merging_sink(read_shipments(spark, folder), merged)(first, 0)
    expected = apply_shipment_updates(read_shipments(spark, folder), first)
    current = spark.read.parquet(os.path.join(merged, "current"))
    assert current.exceptAll(expected).isEmpty() and expected.exceptAll(current).isEmpty()


def test_streaming_triage_survives_a_failed_batch(spark, scratch_dir):
    """A micro-batch that fails after writing part of its output is replayed on restart
    and replaces its own folder, so every alert still appears once."""
    from pyspark.errors import StreamingQueryException

    from seaward.operators.models import model_successes
    from seaward.operators.triage import hub_route_context
    from seaward.sources.tables import read_model_replies, read_shipments
    from seaward.streaming import triage as stream_triage
    from seaward.streaming.sources import batch_folder_sink, run_until_caught_up, stream_table

    folder = tables_dir("odd")
    feed = os.path.join(scratch_dir, "feed")
    split(folder, "disruption_alerts", feed, 3, "hash(file_row_number)")
    context = hub_route_context(read_shipments(spark, folder))
    plans = model_successes(read_model_replies(spark, folder), "plan")
    target = os.path.join(scratch_dir, "triaged")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    write = batch_folder_sink(target, lambda b: stream_triage.triage_batch(b, context, plans))

    def failing(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("made-up failure after the batch was written")

    def stream():
        return stream_triage.distinct_alert_stream(
            stream_table(spark, feed, "disruption_alerts", "part-*.parquet", 1))

    try:
        run_until_caught_up(stream(), failing, checkpoint, "append")
    except StreamingQueryException:
        pass
    else:
        raise AssertionError("the made-up failure did not stop the stream")
    run_until_caught_up(stream(), write, checkpoint, "append")
    result = spark.read.parquet(target).drop("batch_id")
    ids = [r.alert_id for r in result.select("alert_id").collect()]
    assert len(ids) == len(set(ids))
    batch = triage_alerts(spark, folder, os.path.join(scratch_dir, "batch"))
    assert sorted(spark_rows(result.select(*batch.columns))) == sorted(spark_rows(batch))


def test_continuous_run_picks_up_new_files(spark, scratch_dir):
    from seaward.streaming.rollups import at_risk_by_port_stream
    from seaward.streaming.sources import snapshot_sink, start_stream, stream_table

    folder = tables_dir("odd")
    staging = os.path.join(scratch_dir, "staging")
    paths = split(folder, "shipments", staging, 2, "hash(file_row_number)")
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    os.link(paths[0], os.path.join(feed, "part-1.parquet"))
    target = os.path.join(scratch_dir, "result")
    query = start_stream(
        at_risk_by_port_stream(stream_table(spark, feed, "shipments", "part-*.parquet")),
        snapshot_sink(target), os.path.join(scratch_dir, "checkpoint"), "complete", "1 second")
    try:
        query.processAllAvailable()
        os.link(paths[1], os.path.join(feed, "part-2.parquet"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(spark.read.parquet(target), duck(folder), reports.AT_RISK_BY_PORT_SQL)


def test_streaming_route_board_resumes(spark, scratch_dir):
    from seaward.plans import dashboard

    folder = tables_dir("odd")
    result = two_sittings(
        lambda feed, work: streams.streaming_route_board(
            spark, feed, work, file_glob="part-*.parquet", max_files_per_trigger=1,
            alerts_dir=folder),
        folder, "shipments", scratch_dir)
    assert_same_rows(result, duck(folder), dashboard.ROUTE_BOARD_SQL)


@pytest.mark.parametrize("name", ["streaming_at_risk_by_port", "streaming_hub_alert_counts"])
def test_tables_of_several_files_stream_whole(spark, scratch_dir, name):
    for table in ("shipments", "disruption_alerts"):
        rows = spark.read.parquet(os.path.join(tables_dir(), f"{table}.parquet"))
        rows.repartition(3).write.parquet(os.path.join(scratch_dir, f"{table}.parquet"))
    job = getattr(streams, name)
    assert sorted(map(str, job(spark, scratch_dir).collect())) == sorted(map(str, job(spark, tables_dir()).collect()))

"""Incidents: the SQL statement, and gaps of made-up alerts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.operators.incidents import alert_incidents
from seaward.plans import alerts as jobs
from tests.compare import assert_same_rows
from tests.conftest import duck, tables_dir


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_incidents_match_sql(spark, scale):
    folder = tables_dir(scale)
    found = jobs.alert_incidents(spark, folder)
    assert_same_rows(found, duck(folder), jobs.ALERT_INCIDENTS_SQL,
                     ["hub", "disruption_type", "detected_at", "last_raised_at", "alerts", "sources"])
    assert found.agg(F.sum("alerts")).first()[0] == jobs.alerted_hubs(spark, folder).agg(F.sum("alert_count")).first()[0]


def test_gap_counts_from_the_alert_before(spark):
    # Made-up alerts; the gap is exactly 24 hours once, and one microsecond more once.
    start = dt.datetime(2025, 3, 1, 23, 59)
    after = [0, 24, 47, 71, 95]
    times = [start + dt.timedelta(hours=h) for h in after]
    times.append(times[-1] + dt.timedelta(hours=24, microseconds=1))
    rows = [(i, t, "Made-up strike at Busan", True, None, s) for i, (t, s) in enumerate(zip(times, ["b", None, "a", "b", "B", None]))]
    rows += [rows[2], (90, start, "Made-up strike at no port", True, None, "a")]
    table = spark.createDataFrame(rows, S.DISRUPTION_ALERTS)
    found = [tuple(r) for r in alert_incidents(table).orderBy("detected_at").collect()]
    assert found == [("Busan", "Unknown", start, times[4], 5, ["B", "a", "b"]), ("Busan", "Unknown", times[5], times[5], 1, [])]
    assert alert_incidents(table, gap_hours=23).count() == 5
    assert alert_incidents(table, gap_hours=0).count() == 6

"""The command-line runner resolves jobs and parameters."""

from __future__ import annotations

import os

import pytest

from seaward.__main__ import _value, find_job, main
from seaward.plans import reports
from tests.conftest import tables_dir


def test_values_and_jobs():
    assert (_value("30"), _value("false"), _value("True"), _value("Singapore")) == (30, False, True, "Singapore")
    assert find_job("route_rollup") is reports.route_rollup
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_runs_a_job(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    main(["hub_top_routes", tables_dir("sf0.001"), out, "--param", "hub=Busan", "--param", "k=3"])
    assert spark.read.parquet(out).count() <= 3

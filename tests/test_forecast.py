"""Probabilities of late arrivals."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from seaward.operators.forecast import arrival_delay_forecast
from seaward.plans import updates
from seaward.sources.tables import read_shipment_updates, read_shipments
from tests.compare import duck_rows, spark_rows
from tests.conftest import duck, tables_dir

LATE_SQL = """
WITH s AS (SELECT DISTINCT shipment_id, eta_date FROM shipments),
u AS (SELECT shipment_id, arg_max(eta_date, (event_time, update_id)) AS eta FROM shipment_updates WHERE eta_date IS NOT NULL GROUP BY ALL)
SELECT shipment_id, coalesce(u.eta, s.eta_date) > s.eta_date AS late FROM s LEFT JOIN u USING (shipment_id)"""


def test_forecast_beats_the_common_share_on_held_out_shipments(spark):
    folder = tables_dir("sf0.1")
    found = updates.arrival_delay_forecast(spark, folder).toPandas()
    assert list(found) == ["shipment_id", "held_out", "late", "delay_probability"]
    assert found.shipment_id.is_unique and found.delay_probability.between(0, 1, inclusive="neither").all()
    assert 0.18 < found.held_out.mean() < 0.22
    judged = found[found.held_out & found.late.notna()]
    late, chance = judged.late.astype(bool), judged.delay_probability
    share = late.mean()
    assert abs(chance.mean() - share) < 0.01
    loss = -chance.where(late, 1 - chance).map(math.log).mean()
    assert loss < 0.96 * -(share * math.log(share) + (1 - share) * math.log(1 - share))


def test_late_follows_the_updates_and_held_out_ones_teach_nothing(spark):
    folder = tables_dir("odd")
    shipments, changes = read_shipments(spark, folder), read_shipment_updates(spark, folder)
    before = arrival_delay_forecast(shipments, changes)
    assert sorted(spark_rows(before.select("shipment_id", "late")), key=str) == sorted(duck_rows(duck(folder), LATE_SQL), key=str)
    aside = before.filter("held_out").select("shipment_id")
    after = arrival_delay_forecast(shipments, changes.join(aside, "shipment_id", "left_anti").select(*changes.columns))
    kept = ["shipment_id", "held_out", "delay_probability"]
    assert sorted(spark_rows(before.select(*kept))) == sorted(spark_rows(after.select(*kept)))


def test_shares_are_drawn_towards_the_wider_group(spark):
    # Made-up shipments: all planned for one day, every fourth one delayed.
    day = dt.date(2025, 3, 3)
    rows = [(f"S{i}", day, day, "DELAYED" if i % 2 else None) for i in range(400)] + [("none", day, None, None)]
    shipments = spark.createDataFrame(rows, "shipment_id string, departure_date date, eta_date date, status string")
    moved = [(i, f"S{i}", day + dt.timedelta(days=1), dt.datetime(2025, 3, 3)) for i in range(1, 400, 4)]
    changes = spark.createDataFrame(moved, "update_id long, shipment_id string, eta_date date, event_time timestamp_ntz")
    found = {r.shipment_id: r for r in arrival_delay_forecast(shipments, changes, prior=10).collect()}
    learnt = [(i, found[f"S{i}"].late) for i in range(400) if not found[f"S{i}"].held_out]
    chance = (sum(late for _, late in learnt) + 1) / (len(learnt) + 2)
    assert found["none"].late is None and math.isclose(found["none"].delay_probability, chance)
    for some in (learnt, learnt, [x for x in learnt if x[0] % 2]):
        chance = (sum(late for _, late in some) + 10 * chance) / (len(some) + 10)
    assert math.isclose(found["S1"].delay_probability, chance) and found["S0"].delay_probability < 0.05
    assert arrival_delay_forecast(shipments.filter(F.lit(False)), changes).count() == 0

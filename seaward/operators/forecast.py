"""How likely each shipment is to arrive later than planned, from how others fared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seaward.functions.text import normalize_form
from seaward.operators.dedup import distinct_shipments, distinct_updates
from seaward.operators.updates import latest_update_fields

PRIOR = 1000  # shipments that the wider group's share weighs as much as
GROUPS = ["_week", "_days", "_status"]  # each divides the groups of those before it


def arrivals(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Per distinct shipment: its groups, ``held_out`` (a fifth, by a hash of its id) and
    ``late``, whether its updates moved the planned arrival back; null without a plan."""
    planned = distinct_shipments(shipments.select("shipment_id", "departure_date", "eta_date", "status"))
    latest = latest_update_fields(distinct_updates(updates.select("update_id", "shipment_id", "eta_date", "event_time")))
    week = F.floor(F.datediff("eta_date", F.lit("1970-01-05").cast("date")) / 7)
    under_way = F.floor(F.datediff("eta_date", "departure_date") / 5)
    late = F.coalesce(F.col("_set_eta_date.v"), F.col("eta_date")) > F.col("eta_date")
    return planned.join(latest, "shipment_id", "left").select(
        "shipment_id",
        (F.pmod(F.crc32("shipment_id"), F.lit(5)) == 0).alias("held_out"),
        late.alias("late"),
        week.alias("_week"),
        under_way.alias("_days"),
        normalize_form(F.col("status")).alias("_status"),
    )


def arrival_delay_forecast(shipments: DataFrame, updates: DataFrame, prior: int = PRIOR) -> DataFrame:
    """Per distinct shipment: shipment_id, held_out, late and delay_probability.

    The probability is the share of late shipments among those not held out: overall, then of
    the same planned week, days under way and status.  Each group's share is drawn towards that
    of the wider group before it, the more the fewer shipments it has, so one without any has
    the wider group's.  Counts alone are learnt, in one aggregation over all shipments; the
    groups are few however many shipments there are.
    """
    rows = arrivals(shipments, updates).checkpoint()  # read for the counts and for the result
    learnt = ~F.col("held_out") & F.col("late").isNotNull()
    groups = rows.groupBy(*GROUPS).agg(F.count_if(learnt).alias("_n"), F.count_if(learnt & F.col("late")).alias("_late"))
    total = lambda column, keys: F.sum(column).over(Window.partitionBy(F.lit(0), *keys))
    chance = (total("_late", []) + 1) / (total("_n", []) + 2)
    for depth in range(1, len(GROUPS) + 1):
        groups = groups.withColumn("_wider", chance)
        within = GROUPS[:depth]
        chance = (total("_late", within) + prior * F.col("_wider")) / (total("_n", within) + prior)
    found = groups.select(*[F.col(name).alias(f"{name}_of") for name in GROUPS], chance.alias("delay_probability"))
    same = [F.col(name).eqNullSafe(F.col(f"{name}_of")) for name in GROUPS]
    return rows.join(found, same).select("shipment_id", "held_out", "late", "delay_probability")

"""Every shipment's states over time, each with the time from which it held.

All updates of one moment are merged first.  The last value set before an hour gives the
state at the hour's start, so the moments of an hour can be gone through without those before:
a shipment with very many updates is split over its hours, and only one row for each hour of
it is put in order as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seaward.functions.times import micros
from seaward.operators.dedup import distinct_shipments, distinct_updates
from seaward.operators.updates import UPDATABLE

_HOUR_US = 3_600_000_000


def _state_changes(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """The moments at which a known shipment's state became another, with the new state."""
    once = distinct_updates(updates.select("update_id", "shipment_id", "event_time", *UPDATABLE))

    def latest(field: str, order: str):
        return F.max(F.when(F.col(field).isNotNull(), F.struct(order, F.col(field).alias("v"))))["v"]

    moments = once.groupBy("shipment_id", "event_time").agg(*[latest(f, "update_id").alias(f) for f in UPDATABLE])
    moments = moments.withColumn("_hour", F.floor(micros("event_time") / F.lit(_HOUR_US)))
    hours = moments.groupBy("shipment_id", "_hour").agg(*[latest(f, "event_time").alias(f"_set_{f}") for f in UPDATABLE])
    earlier = Window.partitionBy("shipment_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    started = hours.join(shipments, "shipment_id").select(
        "shipment_id", "_hour",
        *[F.coalesce(F.last(f"_set_{f}", ignorenulls=True).over(earlier), F.col(f)).alias(f"_start_{f}") for f in UPDATABLE],
    )
    hour = Window.partitionBy("shipment_id", "_hour").orderBy("event_time")
    reached = moments.join(started, ["shipment_id", "_hour"]).withColumns(
        {f: F.coalesce(F.last(f, ignorenulls=True).over(hour), F.col(f"_start_{f}")) for f in UPDATABLE}
    )
    first = F.row_number().over(hour) == 1
    changed = F.lit(False)
    for f in UPDATABLE:
        before = F.when(first, F.col(f"_start_{f}")).otherwise(F.lag(f).over(hour))
        changed = changed | ~F.col(f).eqNullSafe(before)
    return reached.withColumn("_changed", changed).filter("_changed").select("shipment_id", "_hour", "event_time", *UPDATABLE)


def shipment_history(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Per distinct shipment and version: shipment_id, version, valid_from, valid_to, state.

    Version 0 is the stored state, valid from no given time.  Updates apply by event_time,
    then update_id, and null means unchanged; moments that change nothing start no version.
    The last version is the state that ``apply_shipment_updates`` gives.
    """
    stored = distinct_shipments(shipments.select("shipment_id", *UPDATABLE))
    changes = _state_changes(stored, updates).checkpoint()
    sizes = changes.groupBy("shipment_id", "_hour").agg(F.count(F.lit(1)).alias("_n"), F.min("event_time").alias("_first"))
    hours = Window.partitionBy("shipment_id").orderBy("_hour")
    placed = sizes.select(
        "shipment_id", "_hour",
        F.coalesce(F.sum("_n").over(hours.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(hours).alias("_next"),
    )
    hour = Window.partitionBy("shipment_id", "_hour").orderBy("event_time")
    later = changes.join(placed, ["shipment_id", "_hour"]).select(
        "shipment_id",
        (F.col("_before") + F.row_number().over(hour)).cast("int").alias("version"),
        F.col("event_time").alias("valid_from"),
        F.coalesce(F.lead("event_time").over(hour), F.col("_next")).alias("valid_to"),
        *UPDATABLE,
    )
    ends = sizes.groupBy("shipment_id").agg(F.min("_first").alias("valid_to"))
    first = stored.join(ends, "shipment_id", "left").select(
        "shipment_id", F.lit(0).alias("version"), F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to", *UPDATABLE
    )
    return first.unionByName(later)

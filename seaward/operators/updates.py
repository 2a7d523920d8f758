"""Status updates: the current state of each shipment and the health of the feed.

The upsert is an aggregation, not a sequence of writes.  For each field, the value of
the update with the latest (event_time, update_id) among those that set the field wins;
``max`` over a struct keyed that way is associative, commutative and idempotent, so
arrival order, redelivered updates and late arrivals cannot change the result, and the
aggregation is partial before its shuffle (a shipment with very many updates never
gathers them in one place).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.functions.times import micros
from seaward.operators.dedup import distinct_shipments, distinct_updates
from seaward.operators.filters import recent_columns

UPDATABLE = ["status", "eta_date", "route_risk_score", "disruption_flag"]


def latest_update_fields(updates: DataFrame) -> DataFrame:
    """Per shipment_id: ``_set_<field>`` (latest non-null value of each field, as a
    struct of event_time, update_id and value) and last_update_at."""
    aggs = [
        F.max(
            F.when(F.col(f).isNotNull(), F.struct("event_time", "update_id", F.col(f).alias("v")))
        ).alias(f"_set_{f}")
        for f in UPDATABLE
        if f in updates.columns
    ]
    return updates.groupBy("shipment_id").agg(*aggs, F.max("event_time").alias("last_update_at"))


def merge_updates(shipments: DataFrame, latest: DataFrame) -> DataFrame:
    """Shipments (one row per id) with each updatable field replaced by its latest set
    value, plus last_update_at; ids in ``latest`` without a shipment are not added."""
    merged = shipments.join(latest, "shipment_id", "left")
    values = {f: F.coalesce(F.col(f"_set_{f}.v"), F.col(f)) for f in UPDATABLE if f"_set_{f}" in latest.columns}
    carried = [c for c in S.SHIPMENT_COLUMNS if c in shipments.columns]
    return merged.select(*[values.get(c, F.col(c)).alias(c) for c in carried], "last_update_at")


def apply_shipment_updates(shipments: DataFrame, updates: DataFrame, dedupe: bool = True) -> DataFrame:
    """The current state of every distinct shipment after all its updates.  Both tables may
    be cut down to the columns of interest (and their keys) first.  ``dedupe=False`` is for
    shipments that are already one row each."""
    latest = latest_update_fields(distinct_updates(updates))
    return merge_updates(distinct_shipments(shipments) if dedupe else shipments, latest)


def unmatched_updates(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct updates whose shipment_id matches no stored shipment."""
    known = shipments.select("shipment_id").distinct()
    return distinct_updates(updates).join(known, "shipment_id", "left_anti").select(*S.UPDATE_COLUMNS)


def later_min_received(updates: DataFrame) -> DataFrame:
    """Add ``_later_min_received``: the earliest received_at among updates of the same
    shipment with a strictly later event_time (null when there is none).

    A running minimum over each shipment's events in descending time order gives it,
    but would send all updates of one shipment to one task.  It therefore runs within
    each hour of events; a second one runs over the minimums of the hours (one row each
    per shipment), and the two combine.  Equal event times always fall in the same hour,
    so "strictly later" holds across hours.
    """
    sliced = updates.withColumn("_t", micros("event_time")).withColumn(
        "_slice", F.floor(F.col("_t") / F.lit(3_600_000_000))
    )
    within = Window.partitionBy("shipment_id", "_slice").orderBy(F.col("_t").desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    in_slice = sliced.withColumn("_in_slice", F.min("received_at").over(within))
    later_slices = Window.partitionBy("shipment_id").orderBy(F.col("_slice").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_min = (
        sliced.groupBy("shipment_id", "_slice")
        .agg(F.min("received_at").alias("_slice_min"))
        .withColumn("_after_slice", F.min("_slice_min").over(later_slices))
        .drop("_slice_min")
    )
    joined = in_slice.join(slice_min, ["shipment_id", "_slice"], "left")
    return joined.withColumn(
        "_later_min_received", F.least(F.col("_in_slice"), F.col("_after_slice"))
    ).drop("_t", "_slice", "_in_slice", "_after_slice")


def late_update_report(
    updates: DataFrame,
    late_after_s: int = 24 * 3600,
) -> DataFrame:
    """Per source: distinct updates, late arrivals, out-of-order arrivals, redelivered
    update_ids and the largest arrival lag in whole seconds (rounded down).

    An update is out of order when a later event of the same shipment arrived before
    it (see ``later_min_received``).  The de-duplicated updates are used by several
    branches of that computation, so they are checkpointed once.
    """
    # Copies of an update are exact, so grouping on the columns used keeps one row per
    # update_id (a hash aggregate) and counts its deliveries.
    once = (
        updates.groupBy("update_id", "shipment_id", "source", "event_time", "received_at")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .checkpoint()
    )
    flagged = later_min_received(once).withColumn(
        "_lag_us", F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at"))
    )
    return flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_if(F.col("_lag_us") > F.lit(late_after_s * 1_000_000)).alias("late"),
        F.count_if(F.col("_later_min_received") < F.col("received_at")).alias("out_of_order"),
        F.count_if(F.col("_copies") > 1).alias("redelivered"),
        F.floor(F.max("_lag_us") / F.lit(1_000_000)).cast("long").alias("max_lag_s"),
    )


def eta_slippage_by_route(
    shipments: DataFrame,
    updates: DataFrame,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
) -> DataFrame:
    """Per recent route: how many shipments' current ETA (after updates) is later or
    earlier than the ETA first stored, and by how many days.

    Only the ETA field of the updates is resolved (latest non-null by event_time, then
    update_id), and only recent shipments meet the updates."""
    recent = distinct_shipments(
        recent_columns(shipments, [*S.ROUTE_KEYS, "shipment_id", "eta_date"], as_of, days)
    )
    latest_eta = (
        distinct_updates(updates.select("update_id", "shipment_id", "eta_date", "event_time"))
        .filter(F.col("eta_date").isNotNull())
        .groupBy("shipment_id")
        .agg(F.max(F.struct("event_time", "update_id", "eta_date")).alias("_eta"))
    )
    slip = F.datediff(F.col("_eta.eta_date"), F.col("eta_date"))
    joined = recent.join(latest_eta, "shipment_id", "left").withColumn("_slip", slip)
    return joined.groupBy(*S.ROUTE_KEYS).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("_slip") > 0).alias("slipped"),
        F.count_if(F.col("_slip") < 0).alias("pulled_in"),
        F.avg(F.when(F.col("_slip") > 0, F.col("_slip"))).alias("mean_slip_days"),
        F.max("_slip").cast("int").alias("max_slip_days"),
    )

"""Streaming upsert of status updates into the current shipments table.

Each micro-batch of updates is reduced to one merged row per shipment and logged in a folder
of its own.  The merge (for each field, the set value with the latest event_time, then
update_id) is order-free and idempotent, so late and redelivered updates need no state: the
log is all that is kept.  Then the current table is written anew from the shipments and the
latest change of each.  Updates for unknown shipments never enter it and are kept whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaward.operators.dedup import distinct_shipments
from seaward.operators.updates import UPDATABLE, latest_update_fields, merge_updates, unmatched_updates
from seaward.sources.sinks import write_parquet
from seaward.streaming.sources import batch_folder_sink


def latest_changes(changes: DataFrame) -> DataFrame:
    """Collapse a change log to one merged row per shipment (the same order-free rule
    applied again, so the micro-batch order of the log does not matter)."""
    fields = [F.max(f"_set_{f}").alias(f"_set_{f}") for f in UPDATABLE]
    return changes.groupBy("shipment_id").agg(*fields, F.max("last_update_at").alias("last_update_at"))


def current_shipments(shipments: DataFrame, changes: DataFrame) -> DataFrame:
    """The current state: every distinct shipment with its latest merged update."""
    return merge_updates(distinct_shipments(shipments), latest_changes(changes))


def merging_sink(shipments: DataFrame, work: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that merges each micro-batch of updates into ``work/current``.

    Updates that match no shipment go to ``work/unmatched``, each once, also when a later
    micro-batch delivers it again.  A replayed micro-batch replaces what it wrote before.
    """
    changes = os.path.join(work, "changes")
    log_changes = batch_folder_sink(changes, latest_update_fields)
    unmatched = os.path.join(work, "unmatched")

    def set_aside(batch: DataFrame, batch_id: int) -> None:
        rows = unmatched_updates(shipments, batch)
        if batch_id > 0:
            earlier = shipments.sparkSession.read.parquet(unmatched).filter(F.col("batch_id") < batch_id)
            rows = rows.join(earlier.select("update_id"), "update_id", "left_anti").select(*rows.columns)
        write_parquet(rows, os.path.join(unmatched, f"batch_id={batch_id}"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        log_changes(batch, batch_id)
        set_aside(batch, batch_id)
        logged = shipments.sparkSession.read.parquet(changes).drop("batch_id")
        write_parquet(current_shipments(shipments, logged), os.path.join(work, "current"))

    return merge

"""Dropping repeated deliveries.

Rows that share a key are exact copies, so one row per key is kept by ``distinct`` over
the columns a job carries.  Grouping on all kept columns keeps the aggregation
hash-based (no sort), and it is partial before the shuffle: however many copies of one
row a task holds (a hot key may carry a third of the table), it sends one, so a hot key
never lands whole on one reducer.  Project to the needed columns first; Catalyst does
not prune columns out of a ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row; equal keys are exact copies, so one row per key."""
    return df.distinct()


def distinct_shipments(shipments: DataFrame) -> DataFrame:
    """One row per distinct ``shipment_id``, carried columns unchanged."""
    return drop_copies(shipments)


def distinct_alerts(alerts: DataFrame) -> DataFrame:
    """One row per distinct ``alert_id``; different ids with equal text all stay."""
    return drop_copies(alerts)


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per distinct ``update_id``."""
    return drop_copies(updates)


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One row per distinct ``reply_id``."""
    return drop_copies(replies)

"""Days on which far more trouble than usual was reported for a port's shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.operators.dedup import distinct_updates

BEFORE = 14  # days that tell what is usual


def trouble_by_day(updates: DataFrame, shipments: DataFrame, ports: DataFrame, min_reports: int = 5) -> DataFrame:
    """Per port and day with a trouble report: hub, day, reports, expected and unusual.

    A report is an update to AT_RISK or DELAYED, or one that flags a disruption; it counts for
    the shipment's origin on the day of the event.  ``expected`` is the daily mean of the 14
    days before, and ``unusual`` marks days more than three standard deviations above it,
    decided on whole numbers.  Both need 14 days of updates.  Reports are counted per shipment
    before they meet the shipments.
    """
    once = distinct_updates(updates.select("update_id", "shipment_id", "status", "disruption_flag", "event_time"))
    trouble = F.col("status").isin("AT_RISK", "DELAYED") | F.col("disruption_flag")
    counted = once.filter(trouble).groupBy("shipment_id", F.col("event_time").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    origins = shipments.select("shipment_id", F.col("origin_port").alias("hub")).distinct()
    known = ports.select(F.col("port_name").alias("hub")).distinct()
    daily = counted.join(origins, "shipment_id").join(known, "hub").groupBy("hub", "day").agg(F.sum("n").alias("reports"))

    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy("hub").orderBy("_number").rangeBetween(-BEFORE, -1)
    total = lambda x: F.coalesce(F.sum(x).over(before), F.lit(0))
    start = updates.agg(F.min("event_time").cast("date").alias("_start"))
    rows = daily.withColumn("_number", number).withColumns(
        {"_sum": total(F.col("reports")), "_squares": total(F.col("reports") * F.col("reports"))}
    ).join(F.broadcast(start))  # one row
    judged = F.datediff("day", "_start") >= BEFORE
    above = BEFORE * F.col("reports") - F.col("_sum")
    far = (above > 0) & (above * above > 9 * (BEFORE * F.col("_squares") - F.col("_sum") * F.col("_sum")))
    return rows.select(
        "hub",
        "day",
        "reports",
        F.when(judged, F.col("_sum") / F.lit(float(BEFORE))).alias("expected"),
        (judged & (F.col("reports") >= int(min_reports)) & far).alias("unusual"),
    )


def trouble_alerts(days: DataFrame) -> DataFrame:
    """An alert for each unusual day, in the form of disruption_alerts, raised as the day ends.
    Its number follows from port and day, so the same day always gives the same alert."""
    text = F.format_string("Unusual number of late or disrupted shipments from %s: %d reports on %s.", "hub", "reports", F.col("day").cast("string"))
    return days.filter("unusual").select(
        F.xxhash64("hub", "day").alias("alert_id"),
        F.date_add("day", 1).cast("timestamp_ntz").alias("raised_at"),
        text.alias("disruption_alert"),
        F.lit(True).alias("full_context"),
        F.lit(None).cast("string").alias("model_reply"),
        F.lit("detection").alias("source"),
    ).select(*S.ALERT_COLUMNS)

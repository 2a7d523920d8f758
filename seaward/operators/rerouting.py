"""Ways around blocked routes, and orders to the shipments on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.operators.dedup import distinct_shipments
from seaward.operators.filters import recent_columns

AIR = "air freight"
SEA = "alternate sea port"


def reroute_options(routes: DataFrame, hubs: DataFrame, ports: DataFrame) -> DataFrame:
    """Per route out of an alerted hub, the routes that can take over its cargo, best first.

    ``routes`` is a route rollup, ``hubs`` has a ``hub`` column.  An option has the same
    destination and vessel type and leaves from another port of the region that isn't
    alerted; the least risk comes first, then the most units.  Without any, the cargo flies.
    The rollup is computed once and meets itself, never shipments.
    """
    alerted = hubs.select(F.col("hub").alias("origin_port"), F.lit(True).alias("_alerted")).distinct()
    regions = ports.select(F.col("port_name").alias("origin_port"), F.col("region").alias("_region"))
    known = (
        routes.dropna(subset=S.ROUTE_KEYS)
        .join(alerted, "origin_port", "left")
        .join(regions, "origin_port", "left")
        .select(*S.ROUTE_KEYS, "total_units", "avg_risk", "_alerted", "_region")
        .checkpoint()
    )
    shared = ["destination_port", "vessel_type", "_region"]
    options = known.filter(F.col("_alerted").isNull()).select(
        *shared,
        F.col("origin_port").alias("option_port"),
        F.col("avg_risk").alias("option_avg_risk"),
        F.col("total_units").alias("option_units"),
    )
    blocked = known.filter("_alerted").select(*S.ROUTE_KEYS, "_region", F.col("total_units").alias("blocked_units"))
    best = Window.partitionBy(*S.ROUTE_KEYS).orderBy(
        F.col("option_avg_risk").asc_nulls_last(), F.col("option_units").desc_nulls_last(), "option_port"
    )
    return blocked.join(options, shared, "left").select(
        *S.ROUTE_KEYS,
        "blocked_units",
        F.row_number().over(best).cast("int").alias("option_rank"),
        F.when(F.col("option_port").isNull(), F.lit(AIR)).otherwise(F.lit(SEA)).alias("transport"),
        "option_port",
        "option_avg_risk",
        "option_units",
    )


def reroute_allocation(options: DataFrame, spare_pct: int = 20) -> DataFrame:
    """How many units of each blocked route every option takes, and how many must fly.

    ``options`` is ``reroute_options`` output.  An option takes ``spare_pct`` percent of its own
    units in all.  Routes to one destination with one vessel type from one region have the
    same options in the same order, so serving one route after the other lays their cargo end
    to end along the options' room: what a route and an option share is where the two overlap.
    """
    lane = ["destination_port", "vessel_type"]
    routes = options.filter("option_rank = 1 AND blocked_units > 0")
    # The best option tells apart the regions from which routes leave.
    best = options.filter("option_rank = 1").select(*S.ROUTE_KEYS, F.col("option_port").alias("_best"))
    served = Window.partitionBy(*lane, "_best").orderBy(F.col("blocked_units").desc(), "origin_port")
    cargo = routes.join(best, S.ROUTE_KEYS).select(
        *S.ROUTE_KEYS, "_best", "blocked_units", F.sum("blocked_units").over(served).alias("_cargo_end")
    )
    spare = F.greatest(F.coalesce(F.floor(F.col("option_units") * int(spare_pct) / 100), F.lit(0)), F.lit(0))
    filled = Window.partitionBy(*lane, "_best").orderBy("option_rank")
    room = (
        options.join(best, S.ROUTE_KEYS)
        .filter("option_port IS NOT NULL")
        .select(*lane, "_best", "option_rank", "option_port", spare.alias("_spare"))
        .distinct()
        .withColumn("_room_end", F.sum("_spare").over(filled))
    )
    share = F.least("_cargo_end", "_room_end") - F.greatest(
        F.col("_cargo_end") - F.col("blocked_units"), F.col("_room_end") - F.col("_spare")
    )
    by_sea = cargo.join(room, [*lane, "_best"]).withColumn("units", share).filter("units > 0")
    all_room = room.groupBy(*lane, "_best").agg(F.max("_room_end").alias("_room"))
    left = F.least(F.col("_cargo_end") - F.coalesce("_room", F.lit(0)), F.col("blocked_units"))
    by_air = cargo.join(all_room, [*lane, "_best"], "left").withColumn("units", left).filter("units > 0")
    return by_sea.select(*S.ROUTE_KEYS, F.lit(SEA).alias("transport"), "option_port", "units").unionByName(
        by_air.select(*S.ROUTE_KEYS, F.lit(AIR).alias("transport"), F.lit(None).cast("string").alias("option_port"), "units")
    )


def shipments_bound_for_disruption(current: DataFrame, alerts: DataFrame) -> DataFrame:
    """Shipments under way to a port on a day on which an alert was raised there.

    ``current`` has one row per shipment, ``alerts`` one per alert with affected_hub.  Alerts are
    first reduced to a list of days per hub, so shipments meet one row each.
    """
    named = alerts.filter(F.col("affected_hub") != F.lit("Unknown"))
    daily = named.groupBy("affected_hub", F.col("raised_at").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("raised_at", "alert_id")).alias("first")
    )
    hubs = daily.groupBy(F.col("affected_hub").alias("destination_port")).agg(
        F.array_sort(F.collect_list(F.struct("day", "n", "first"))).alias("_days")
    )
    during = F.filter("_days", lambda d: (d["day"] >= F.col("departure_date")) & (d["day"] <= F.col("eta_date")))
    columns = ["shipment_id", "carrier_id", "origin_port", "destination_port", "units", "eta_date"]
    hit = current.select(*columns, "departure_date").join(hubs, "destination_port").withColumn("_hits", during)
    first = F.get("_hits", 0)["first"]
    return hit.filter(F.size("_hits") > 0).select(
        *columns,
        F.aggregate("_hits", F.lit(0).cast("long"), lambda total, day: total + day["n"]).alias("alerts"),
        first["alert_id"].alias("first_alert_id"),
        first["raised_at"].alias("first_raised_at"),
        F.datediff("eta_date", first["raised_at"].cast("date")).alias("days_left"),
    )


def plans_in_force(triaged: DataFrame) -> DataFrame:
    """Per hub, the latest plan that passed the guardrail: affected_hub, alert_id,
    routing_plan and the routes it covers.  Of alerts raised together, the larger id counts."""
    plan = F.struct("alert_id", "routing_plan", "routes")
    latest = triaged.filter("guardrail_passed").groupBy("affected_hub").agg(
        F.max_by(plan, F.struct("raised_at", "alert_id")).alias("_plan")
    )
    return latest.select("affected_hub", "_plan.*")


def reroute_orders(
    shipments: DataFrame, plans: DataFrame, as_of: str = S.DEFAULT_AS_OF, days: int = S.DEFAULT_DAYS
) -> DataFrame:
    """One order per recent shipment on a route of a plan in force.

    Keys match exactly, null destinations and vessel types included, so the orders of a route
    are the shipments that its figures count."""
    columns = ["shipment_id", "carrier_id", *S.ROUTE_KEYS, "units"]
    recent = distinct_shipments(recent_columns(shipments, columns, as_of, days))
    routes = plans.select("alert_id", F.explode("routes").alias("r")).select(
        "alert_id", *[F.col(f"r.{key}").alias(f"_{key}") for key in S.ROUTE_KEYS]
    )
    same = [F.col("origin_port") == F.col("_origin_port")]
    same += [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in S.ROUTE_KEYS[1:]]
    return recent.join(routes, same).select("shipment_id", "alert_id", "carrier_id", *S.ROUTE_KEYS, "units")


def carrier_notices(orders: DataFrame, plans: DataFrame) -> DataFrame:
    """One notice per carrier and plan: the plan's text, shipments and units to reroute.
    Shipments without a carrier have a notice of their own, for the desk to follow up."""
    totals = orders.groupBy("carrier_id", "alert_id").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("units").alias("units")
    )
    return totals.join(plans.select("alert_id", "routing_plan"), "alert_id").select(
        "carrier_id", "alert_id", "routing_plan", "shipments", "units"
    )

"""Top-k listings and ranked reports.

Ties are always broken by the keys, so a ranking is the same on every run.  Global top-k
uses ``orderBy(...).limit(k)``, which Spark executes as a per-task top-k followed by a
merge of at most k rows per task; the rank is numbered on those k rows only.  The per-hub
top-k uses ``row_number`` over a window partitioned by hub, which Spark trims with a
group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.operators.dedup import distinct_shipments
from seaward.operators.filters import RISK_LISTING_COLUMNS, from_hub, risk_score_3
from seaward.operators.rollups import route_rollup


def _number(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add a 1-based position in ``order``; used on inputs of bounded size only."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _number_report(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add a 1-based position in ``order`` to a report of any size.

    Rows are dealt out by ranges of the order and stored (in the session's checkpoint
    folder), so that a partition keeps its rows.  Each row's position inside its partition
    plus the sizes of the partitions before it gives the rank.
    """
    dealt = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    placed = dealt.withColumn("_inside", inside).join(before, "_part")
    return placed.withColumn(name, (F.col("_inside") + F.col("_before")).cast("int")).drop(
        "_part", "_inside", "_before"
    )


def order_report(df: DataFrame, measure: str, keys: list[str]) -> DataFrame:
    """Sort a report by ``measure`` descending (nulls last), then ``keys`` ascending
    (nulls last), so equal measures always come out in the same order."""
    return df.orderBy(
        F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]
    )


def route_order(include_origin: bool) -> list[Column]:
    """Largest total_units first (nulls last), then the route keys ascending, nulls last."""
    keys = S.ROUTE_KEYS if include_origin else S.ROUTE_KEYS[1:]
    return [F.col("total_units").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def top_risk_shipments(shipments: DataFrame, k: int = S.DEFAULT_TOP_RISK, dedupe: bool = True) -> DataFrame:
    """The k riskiest distinct shipments by unrounded score, then shipment_id.

    Only (shipment_id, score) pairs are de-duplicated across the cluster; the k winning
    pairs (a table of at most k rows, so safe to broadcast) then pick their listing
    rows out of the input, and the copies among those collapse before their own small
    shuffle.  The wide listing columns are never shuffled in full.  ``dedupe=False`` is for
    shipments that are already one row each: nothing but each task's k best is shuffled."""
    listing = shipments.select(
        "shipment_id",
        "origin_port",
        "destination_port",
        "vessel_type",
        "commodity",
        "units",
        "status",
        "route_risk_score",
        "eta_date",
    ).filter(F.col("route_risk_score").isNotNull())
    order = [F.col("route_risk_score").desc(), F.col("shipment_id").asc()]
    pairs = listing.select("shipment_id", "route_risk_score")
    winners = (pairs.distinct() if dedupe else pairs).orderBy(*order).limit(int(k))
    chosen = distinct_shipments(
        listing.join(F.broadcast(winners), ["shipment_id", "route_risk_score"], "left_semi")
    )
    ranked = _number(chosen.orderBy(*order).limit(int(k)), order, "rank")
    return ranked.select(
        "rank",
        *[c if c != "risk_score" else risk_score_3().alias("risk_score") for c in RISK_LISTING_COLUMNS],
    )


def ranked_route_report(routes: DataFrame) -> DataFrame:
    """A route rollup with ``report_rank``: total_units descending, nulls last, then keys."""
    ranked = _number_report(routes, route_order(include_origin=True), "report_rank")
    return ranked.select("report_rank", *S.ROUTE_KEYS, *S.ROUTE_FIELDS[3:])


def ranked_port_status_report(rollup: DataFrame) -> DataFrame:
    """A port-status rollup ranked by total_units, then origin_port and status."""
    order = [
        F.col("total_units").desc_nulls_last(),
        F.col("origin_port").asc_nulls_last(),
        F.col("status").asc_nulls_last(),
    ]
    return _number_report(rollup, order, "report_rank")


def top_routes_per_hub(
    routes: DataFrame, k: int = S.DEFAULT_TOP_ROUTES, within: Sequence[str] = ()
) -> DataFrame:
    """The k largest routes of every non-null origin, with ``route_rank`` from 1; ranked
    separately for each value of the columns ``within``, which are kept."""
    window = Window.partitionBy("origin_port", *within).orderBy(*route_order(include_origin=False))
    ranked = routes.filter(F.col("origin_port").isNotNull()).withColumn(
        "route_rank", F.row_number().over(window).cast("int")
    )
    return ranked.filter(F.col("route_rank") <= int(k)).select(
        "origin_port", *within, "route_rank", *S.ROUTE_FIELDS[1:]
    )


def hub_top_routes(
    shipments: DataFrame,
    hub: str = "Singapore",
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    k: int = S.DEFAULT_TOP_ROUTES,
) -> DataFrame:
    """One hub's k largest recent routes; the hub filter reaches the Parquet scan."""
    routes = route_rollup(from_hub(shipments, hub), as_of, days)
    order = route_order(include_origin=False)
    top = routes.orderBy(*order).limit(int(k))
    return _number(top, order, "route_rank").select("route_rank", *S.ROUTE_FIELDS)

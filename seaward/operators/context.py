"""Route context for triage: per-hub route lists attached to alerts.

Alerts cluster on a few hubs, so they are never joined to shipments: the shipments are
first reduced to at most k ranked routes per hub (one row per hub after packing), and
only that small table is joined to the alerts.  Adaptive execution broadcasts it when
its measured size allows, and otherwise splits a hot hub's partition in the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seaward import schema as S


def route_context(ranked_routes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Per hub (and value of the columns ``within``): its ranked routes as an ordered record list, the count and the JSON.

    ``ranked_routes`` is ``top_routes_per_hub`` output; each hub holds at most k rows,
    so the per-hub list is bounded.
    """
    record = F.struct(*[F.col(c) for c in S.ROUTE_FIELDS])
    packed = ranked_routes.groupBy("origin_port", *within).agg(
        F.sort_array(F.collect_list(F.struct(F.col("route_rank"), record.alias("r")))).alias("_ranked")
    )
    routes = F.transform(F.col("_ranked"), lambda x: x["r"])
    return packed.select(
        "origin_port",
        *within,
        routes.alias("routes"),
        F.size(routes).cast("int").alias("route_count"),
        routes_json(routes).alias("routes_json"),
    )


def routes_json(routes: Column) -> Column:
    """A route list as a JSON array, nulls written out rather than omitted."""
    return F.to_json(routes, {"ignoreNullFields": "false"})


def empty_routes() -> Column:
    """An empty route list of the route record type."""
    return F.array().cast(T.ArrayType(S.ROUTE_RECORD))


def attach_routes(
    classified: DataFrame, context: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Give each alert the route list of the hub equal to its affected_hub (and with equal
    columns ``within``); an alert with no such hub keeps an empty list.  No alert is dropped
    or repeated (the context has one row per hub)."""
    ctx = context.select(
        F.col("origin_port").alias("affected_hub"), *within, F.col("routes").alias("_routes")
    )
    joined = classified.join(ctx, ["affected_hub", *within], "left")
    routes = F.coalesce(F.col("_routes"), empty_routes())
    return joined.withColumn("routes", routes).withColumn(
        "route_count", F.size("routes").cast("int")
    ).drop("_routes")


def limit_context(
    attached: DataFrame, degraded_k: int = S.DEFAULT_DEGRADED_K, mode_col: str = "full_context"
) -> DataFrame:
    """Whole list in full-context mode, its first ``degraded_k`` routes otherwise."""
    kept = F.when(F.col(mode_col), F.col("routes")).otherwise(
        F.slice(F.col("routes"), 1, int(degraded_k))
    )
    return attached.withColumn("routes", kept).withColumn(
        "route_count", F.size("routes").cast("int")
    )


def context_coverage(attached: DataFrame, degraded_k: int = S.DEFAULT_DEGRADED_K) -> DataFrame:
    """Routes available to each alert against routes that reached its context.

    The context count is derived on the same row by ``limit_context``, so no join of the
    two steps is needed."""
    limited = limit_context(
        attached.withColumn("available_routes", F.col("route_count")), degraded_k
    )
    return limited.select(
        "alert_id",
        "full_context",
        "available_routes",
        F.col("route_count").alias("context_routes"),
        F.when(
            F.col("available_routes") > 0, F.col("route_count") / F.col("available_routes")
        ).cast("double").alias("coverage"),
        (F.col("route_count") < F.col("available_routes")).alias("truncated"),
    )

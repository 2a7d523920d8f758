"""Shipment reports: filters, rollups and rankings over the shipments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seaward import schema as S
from seaward.operators import dedup, filters, ranking, rollups
from seaward.sources.tables import read_shipments


def read_shipments_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored shipment row, repeats included, with the declared schema."""
    return read_shipments(spark, tables_dir)


def distinct_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup.distinct_shipments(read_shipments(spark, tables_dir))


def recent_departures(
    spark: SparkSession, tables_dir: str, as_of: str = S.DEFAULT_AS_OF, days: int = S.DEFAULT_DAYS
) -> DataFrame:
    return filters.recent_departures(read_shipments(spark, tables_dir), as_of, days)


def from_hub(spark: SparkSession, tables_dir: str, hub: str = "Singapore") -> DataFrame:
    return filters.from_hub(read_shipments(spark, tables_dir), hub)


def with_status(spark: SparkSession, tables_dir: str, status: str = "AT_RISK") -> DataFrame:
    return filters.with_status(read_shipments(spark, tables_dir), status)


def risk_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.risk_listing(read_shipments(spark, tables_dir))


def route_rollup(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    dedupe: bool = True,
) -> DataFrame:
    """Route rollup of the recent window.  ``dedupe=False`` skips removing repeated
    deliveries, for a folder whose shipments table is already one row per shipment
    (as ``load_shipments`` stores it)."""
    return rollups.route_rollup(read_shipments(spark, tables_dir), as_of, days, dedupe)


def port_status_rollup(spark: SparkSession, tables_dir: str, dedupe: bool = True) -> DataFrame:
    return rollups.port_status_rollup(read_shipments(spark, tables_dir), dedupe)


def at_risk_by_port(spark: SparkSession, tables_dir: str, dedupe: bool = True) -> DataFrame:
    return rollups.at_risk_by_port(read_shipments(spark, tables_dir), dedupe)


def load_check(spark: SparkSession, tables_dir: str, dedupe: bool = True) -> DataFrame:
    return rollups.load_check(read_shipments(spark, tables_dir), dedupe)


def top_risk_shipments(
    spark: SparkSession, tables_dir: str, k: int = S.DEFAULT_TOP_RISK
) -> DataFrame:
    return ranking.top_risk_shipments(read_shipments(spark, tables_dir), k)


def ranked_route_report(
    spark: SparkSession, tables_dir: str, as_of: str = S.DEFAULT_AS_OF, days: int = S.DEFAULT_DAYS
) -> DataFrame:
    return ranking.ranked_route_report(route_rollup(spark, tables_dir, as_of, days))


def hub_top_routes(
    spark: SparkSession,
    tables_dir: str,
    hub: str = "Singapore",
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    k: int = S.DEFAULT_TOP_ROUTES,
) -> DataFrame:
    return ranking.hub_top_routes(read_shipments(spark, tables_dir), hub, as_of, days, k)


def top_routes_per_hub(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
    k: int = S.DEFAULT_TOP_ROUTES,
) -> DataFrame:
    return ranking.top_routes_per_hub(route_rollup(spark, tables_dir, as_of, days), k)


def route_status_mix(
    spark: SparkSession, tables_dir: str, as_of: str = S.DEFAULT_AS_OF, days: int = S.DEFAULT_DAYS
) -> DataFrame:
    return rollups.route_status_mix(read_shipments(spark, tables_dir), as_of, days)


def approx_distinct_shipments_per_route(
    spark: SparkSession, tables_dir: str, as_of: str = S.DEFAULT_AS_OF, days: int = S.DEFAULT_DAYS
) -> DataFrame:
    return rollups.approx_distinct_shipments_per_route(
        read_shipments(spark, tables_dir), as_of, days
    )


def ranked_port_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The port-status rollup with report_rank: total_units descending (nulls last),
    then origin_port and status ascending (nulls last)."""
    return ranking.ranked_port_status_report(port_status_rollup(spark, tables_dir))


def carrier_risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.carrier_risk_report(read_shipments(spark, tables_dir))


def route_risk_trend(
    spark: SparkSession, tables_dir: str, as_of: str = S.DEFAULT_AS_OF, days: int = S.DEFAULT_DAYS
) -> DataFrame:
    return rollups.route_risk_trend(read_shipments(spark, tables_dir), as_of, days)


# --- SQL statements of the same results (DuckDB dialect, default parameters) ---

# Repeated deliveries are exact copies, so DISTINCT * keeps one row per shipment.
_DISTINCT = "SELECT DISTINCT * FROM shipments"
_RECENT = "departure_date >= DATE '2025-03-31' - 90"
_BP = "round(route_risk_score * 10000)::BIGINT"
_AVG3 = (
    f"CASE WHEN count(route_risk_score) > 0 THEN "
    f"sign(sum({_BP})) * ((2 * abs(sum({_BP})) + 10 * count(route_risk_score)) "
    f"// (20 * count(route_risk_score))) / 1000.0 END"
)
AVG_RISK_3_SQL = _AVG3
RECENT_SQL = _RECENT
_R3 = f"sign({_BP}) * ((abs({_BP}) + 5) // 10) / 1000.0"

READ_SHIPMENTS_SQL = "SELECT * FROM shipments"
DISTINCT_SHIPMENTS_SQL = _DISTINCT
RECENT_DEPARTURES_SQL = f"SELECT * FROM shipments WHERE {_RECENT}"
FROM_HUB_SQL = "SELECT * FROM shipments WHERE origin_port = 'Singapore'"
WITH_STATUS_SQL = "SELECT * FROM shipments WHERE status = 'AT_RISK'"
RISK_LISTING_SQL = f"""
SELECT shipment_id, origin_port, destination_port, vessel_type, commodity, units, status,
       {_R3} AS risk_score, eta_date
FROM shipments"""

ROUTE_ROLLUP_SQL = f"""
WITH s AS ({_DISTINCT} WHERE {_RECENT})
SELECT origin_port, destination_port, vessel_type,
       count(*) AS shipment_count,
       sum(units)::BIGINT AS total_units,
       {_AVG3} AS avg_risk,
       count(*) FILTER (WHERE disruption_flag) AS disrupted_count
FROM s GROUP BY origin_port, destination_port, vessel_type"""

PORT_STATUS_ROLLUP_SQL = f"""
WITH s AS ({_DISTINCT})
SELECT origin_port, status, count(*) AS shipments, sum(units)::BIGINT AS total_units,
       {_AVG3} AS avg_risk
FROM s GROUP BY origin_port, status"""

AT_RISK_BY_PORT_SQL = f"""
WITH s AS ({_DISTINCT})
SELECT origin_port, count(*) AS shipments FROM s
WHERE status = 'AT_RISK' AND origin_port IS NOT NULL GROUP BY origin_port"""

LOAD_CHECK_SQL = f"""
WITH s AS ({_DISTINCT})
SELECT count(*) AS cnt, count(*) FILTER (WHERE status = 'AT_RISK') AS at_risk FROM s"""

TOP_RISK_SHIPMENTS_SQL = f"""
WITH s AS ({_DISTINCT} WHERE route_risk_score IS NOT NULL)
SELECT (row_number() OVER (ORDER BY route_risk_score DESC, shipment_id))::INTEGER AS rank,
       shipment_id, origin_port, destination_port, vessel_type, commodity, units, status,
       {_R3} AS risk_score, eta_date
FROM s ORDER BY route_risk_score DESC, shipment_id LIMIT 100"""

RANKED_ROUTE_REPORT_SQL = f"""
WITH r AS ({ROUTE_ROLLUP_SQL})
SELECT (row_number() OVER (ORDER BY total_units DESC NULLS LAST, origin_port ASC NULLS LAST,
        destination_port ASC NULLS LAST, vessel_type ASC NULLS LAST))::INTEGER AS report_rank,
       * FROM r"""

_RANK_IN_HUB = (
    "(row_number() OVER (PARTITION BY origin_port ORDER BY total_units DESC NULLS LAST, "
    "destination_port ASC NULLS LAST, vessel_type ASC NULLS LAST))::INTEGER"
)

HUB_TOP_ROUTES_SQL = f"""
WITH r AS ({ROUTE_ROLLUP_SQL}), k AS (
  SELECT {_RANK_IN_HUB} AS route_rank, * FROM r WHERE origin_port = 'Singapore')
SELECT * FROM k WHERE route_rank <= 10"""

TOP_ROUTES_PER_HUB_SQL = f"""
WITH r AS ({ROUTE_ROLLUP_SQL}), k AS (
  SELECT {_RANK_IN_HUB} AS route_rank, * FROM r WHERE origin_port IS NOT NULL)
SELECT origin_port, route_rank, destination_port, vessel_type, shipment_count, total_units,
       avg_risk, disrupted_count
FROM k WHERE route_rank <= 10"""

ROUTE_STATUS_MIX_SQL = f"""
WITH s AS ({_DISTINCT} WHERE {_RECENT})
SELECT origin_port, destination_port, vessel_type,
       count(*) FILTER (WHERE status = 'AT_RISK') AS at_risk,
       count(*) FILTER (WHERE status = 'DELAYED') AS delayed,
       count(*) FILTER (WHERE status = 'IN_TRANSIT') AS in_transit,
       count(*) FILTER (WHERE status = 'ON_SCHEDULE') AS on_schedule,
       count(*) - count(*) FILTER (WHERE status IN ('AT_RISK', 'DELAYED', 'IN_TRANSIT',
                                                    'ON_SCHEDULE')) AS other_status,
       (count(*) FILTER (WHERE status = 'DELAYED'))::DOUBLE / count(*) AS delayed_share
FROM s GROUP BY origin_port, destination_port, vessel_type"""

RANKED_PORT_STATUS_REPORT_SQL = f"""
WITH r AS ({PORT_STATUS_ROLLUP_SQL})
SELECT *, (row_number() OVER (ORDER BY total_units DESC NULLS LAST,
        origin_port ASC NULLS LAST, status ASC NULLS LAST))::INTEGER AS report_rank
FROM r"""

CARRIER_RISK_REPORT_SQL = f"""
WITH s AS ({_DISTINCT})
SELECT carrier_id, count(*) AS shipments, sum(units)::BIGINT AS total_units,
       count(*) FILTER (WHERE status = 'AT_RISK') AS at_risk,
       count(*) FILTER (WHERE disruption_flag) AS disrupted,
       {_AVG3} AS avg_risk
FROM s GROUP BY carrier_id"""

ROUTE_RISK_TREND_SQL = f"""
WITH s AS ({_DISTINCT} WHERE {_RECENT})
SELECT origin_port, destination_port, vessel_type,
       date_trunc('week', departure_date)::DATE AS week,
       count(*) AS shipment_count,
       sum(units)::BIGINT AS total_units,
       {_AVG3} AS avg_risk,
       count(*) FILTER (WHERE disruption_flag) AS disrupted_count
FROM s GROUP BY origin_port, destination_port, vessel_type, date_trunc('week', departure_date)"""

"""Row filters and the risk-listing projection.

Parameters are bound as literal values, never spliced into query text, so a hub name
with a quote is just a value that matches nothing.  Every filter here is a simple
comparison with a literal, which Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.functions.numeric import risk_bp, round_bp_to_3


def window_start(as_of: str, days: int):
    """First departure day inside a window of ``days`` ending at ``as_of``."""
    return F.date_sub(F.lit(as_of).cast("date"), int(days))


def recent_departures(
    shipments: DataFrame, as_of: str = S.DEFAULT_AS_OF, days: int = S.DEFAULT_DAYS
) -> DataFrame:
    """Departures on or after ``as_of - days``; inclusive, and no upper bound."""
    return shipments.filter(F.col("departure_date") >= window_start(as_of, days))


def recent_columns(
    shipments: DataFrame,
    columns: list[str],
    as_of: str = S.DEFAULT_AS_OF,
    days: int = S.DEFAULT_DAYS,
) -> DataFrame:
    """``columns`` of the recent departures only: the date is used by the filter (which
    reaches the scan) and then dropped, so it is not carried into a later shuffle."""
    wanted = list(dict.fromkeys(columns))
    extra = [] if "departure_date" in wanted else ["departure_date"]
    recent = recent_departures(shipments.select(*wanted, *extra), as_of, days)
    return recent.select(*wanted)


def from_hub(shipments: DataFrame, hub: str = "Singapore") -> DataFrame:
    """Shipments whose origin equals ``hub`` exactly (case and spaces count)."""
    return shipments.filter(F.col("origin_port") == F.lit(hub))


def with_status(df: DataFrame, status: str = "AT_RISK") -> DataFrame:
    """Rows whose status equals ``status`` exactly."""
    return df.filter(F.col("status") == F.lit(status))


RISK_LISTING_COLUMNS = [
    "shipment_id",
    "origin_port",
    "destination_port",
    "vessel_type",
    "commodity",
    "units",
    "status",
    "risk_score",
    "eta_date",
]


def risk_score_3(score_col: str = "route_risk_score"):
    """The score rounded half away from zero to 3 decimals (0.0005 -> 0.001)."""
    return round_bp_to_3(risk_bp(F.col(score_col)))


def risk_listing(shipments: DataFrame) -> DataFrame:
    """Project each row to the nine risk-listing columns."""
    return shipments.select(
        "shipment_id",
        "origin_port",
        "destination_port",
        "vessel_type",
        "commodity",
        "units",
        "status",
        risk_score_3().alias("risk_score"),
        "eta_date",
    )

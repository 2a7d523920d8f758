"""Alert classification reports over the disruption_alerts table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seaward import schema as S
from seaward.functions.text import REPLY_FENCE_CHARS, WHITESPACE_CLASS
from seaward.operators import alerts as ops
from seaward.operators import incidents
from seaward.operators.dedup import distinct_alerts as distinct_alert_rows
from seaward.sources.tables import read_alerts


def distinct_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_alert_rows(read_alerts(spark, tables_dir))


def match_hub_keyword(
    spark: SparkSession, tables_dir: str, hubs: Sequence[str] = S.HUB_KEYWORDS
) -> DataFrame:
    return ops.match_hub_keyword(read_alerts(spark, tables_dir), hubs)


def extract_alert_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.extract_alert_fields(read_alerts(spark, tables_dir))


def reply_parse_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reply_parse_outcomes(read_alerts(spark, tables_dir))


def alerted_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.alerted_hubs(read_alerts(spark, tables_dir))


def alert_incidents(spark: SparkSession, tables_dir: str, gap_hours: float = 24) -> DataFrame:
    """Alerts of the same type at the same hub, joined to incidents while they keep coming."""
    return incidents.alert_incidents(read_alerts(spark, tables_dir), gap_hours)


def model_keyword_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.model_keyword_agreement(read_alerts(spark, tables_dir))


def alert_source_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.alert_source_quality(read_alerts(spark, tables_dir))


# --- SQL statements of the same results (DuckDB dialect) ---

# The same character classes as the Spark expressions (both regex dialects read them).
_WS = WHITESPACE_CLASS


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


_KEYWORD = (
    "CASE "
    + " ".join(
        f"WHEN contains(lower(disruption_alert), '{hub.lower()}') THEN '{hub}'"
        for hub in S.HUB_KEYWORDS
    )
    + " ELSE 'Unknown' END"
)

_FENCE = f"[{REPLY_FENCE_CHARS}]"
_CLEANED = strip_sql(
    "regexp_replace(" + strip_sql("model_reply") + f", '^{_FENCE}+|{_FENCE}+$', '', 'g')"
)


def _kind(key: str) -> str:
    return (
        f"CASE WHEN obj IS NULL THEN 'fail' "
        f"WHEN json_type(obj, '$.{key}') IS NULL THEN 'missing' "
        f"WHEN json_type(obj, '$.{key}') = 'VARCHAR' THEN 'str' ELSE 'bad' END"
    )


PARSED_ALERTS_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM disruption_alerts),
c AS (SELECT *, {_CLEANED} AS cleaned FROM a),
o AS (SELECT *, CASE WHEN cleaned IS NOT NULL AND json_valid(cleaned)
                      AND json_type(cleaned) = 'OBJECT' THEN cleaned END AS obj FROM c)
SELECT *, {_kind('disruption_type')} AS tk, {_kind('affected_hub')} AS hk,
       {_KEYWORD} AS keyword_hub,
       json_extract_string(obj, '$.disruption_type') AS tv,
       json_extract_string(obj, '$.affected_hub') AS hv
FROM o"""

CLASSIFIED_ALERTS_SQL = f"""
WITH p AS ({PARSED_ALERTS_SQL}),
f AS (SELECT *, tk IN ('missing', 'str') AND hk IN ('missing', 'str') AS from_model FROM p)
SELECT *,
  CASE WHEN tk = 'str' THEN {strip_sql('tv')} ELSE 'Unknown' END AS disruption_type,
  CASE WHEN from_model THEN (CASE WHEN hk = 'str' THEN {strip_sql('hv')} ELSE 'Unknown' END)
       ELSE keyword_hub END AS affected_hub,
  CASE WHEN from_model THEN 'model' WHEN keyword_hub <> 'Unknown' THEN 'keyword'
       ELSE 'none' END AS hub_source
FROM f"""

DISTINCT_ALERTS_SQL = "SELECT DISTINCT * FROM disruption_alerts"

MATCH_HUB_KEYWORD_SQL = f"""
SELECT DISTINCT alert_id, {_KEYWORD} AS keyword_hub FROM disruption_alerts"""

EXTRACT_ALERT_FIELDS_SQL = f"""
SELECT alert_id, disruption_type, affected_hub, hub_source FROM ({CLASSIFIED_ALERTS_SQL})"""

REPLY_PARSE_OUTCOMES_SQL = f"""
SELECT alert_id,
  CASE WHEN model_reply IS NULL THEN 'no_reply' WHEN tk = 'fail' THEN 'not_object'
       WHEN tk = 'bad' THEN 'bad_type' WHEN tk = 'missing' THEN 'missing_type'
       WHEN hk = 'bad' THEN 'bad_hub' WHEN hk = 'missing' THEN 'missing_hub' ELSE 'ok' END
    AS outcome,
  coalesce(starts_with({strip_sql('model_reply')}, '```'), false) AS fenced
FROM ({PARSED_ALERTS_SQL})"""

ALERTED_HUBS_SQL = f"""
SELECT affected_hub AS hub, count(*) AS alert_count, min(raised_at) AS first_raised_at,
       max(raised_at) AS last_raised_at
FROM ({CLASSIFIED_ALERTS_SQL}) WHERE affected_hub <> 'Unknown' GROUP BY affected_hub"""

MODEL_KEYWORD_AGREEMENT_SQL = f"""
SELECT alert_id, CASE WHEN hub_source = 'model' THEN affected_hub END AS model_hub,
       keyword_hub,
       CASE WHEN hub_source = 'model' THEN affected_hub = keyword_hub END AS agree
FROM ({CLASSIFIED_ALERTS_SQL})"""

ALERT_SOURCE_QUALITY_SQL = f"""
WITH c AS ({CLASSIFIED_ALERTS_SQL}), o AS ({REPLY_PARSE_OUTCOMES_SQL})
SELECT c.source, count(*) AS alerts,
       count(*) FILTER (WHERE o.outcome = 'ok') AS parsed_ok,
       count(*) FILTER (WHERE o.outcome = 'no_reply') AS no_reply,
       count(*) FILTER (WHERE o.outcome = 'not_object') AS not_object,
       count(*) FILTER (WHERE o.fenced) AS fenced,
       count(*) FILTER (WHERE c.hub_source = 'model') AS hub_from_model,
       count(*) FILTER (WHERE c.hub_source = 'keyword') AS hub_from_keyword,
       count(*) FILTER (WHERE c.affected_hub = 'Unknown') AS hub_unknown
FROM c JOIN o ON c.alert_id = o.alert_id GROUP BY c.source"""

ALERT_INCIDENTS_SQL = f"""
WITH a AS (SELECT * FROM ({CLASSIFIED_ALERTS_SQL}) WHERE affected_hub <> 'Unknown'),
g AS (SELECT *, lag(raised_at) OVER w AS before FROM a
      WINDOW w AS (PARTITION BY affected_hub, disruption_type ORDER BY raised_at, alert_id)),
n AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR raised_at > before + INTERVAL 24 HOUR)
        OVER (PARTITION BY affected_hub, disruption_type ORDER BY raised_at, alert_id) AS incident
      FROM g)
SELECT affected_hub AS hub, disruption_type, min(raised_at) AS detected_at,
       max(raised_at) AS last_raised_at, count(*) AS alerts,
       coalesce(list_sort(list(DISTINCT source) FILTER (WHERE source IS NOT NULL)), []) AS sources
FROM n GROUP BY affected_hub, disruption_type, incident"""

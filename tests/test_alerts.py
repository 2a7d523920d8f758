"""Alert classification: SQL statements and replies with known answers."""

from __future__ import annotations

import pytest

from seaward.plans import alerts as jobs
from seaward.operators.alerts import extract_alert_fields, reply_parse_outcomes
from tests.compare import assert_same_rows
from tests.conftest import duck, tables_dir

CASES = {
    "distinct_alerts": (
        jobs.DISTINCT_ALERTS_SQL,
        ["alert_id", "raised_at", "disruption_alert", "full_context", "model_reply", "source"],
    ),
    "match_hub_keyword": (jobs.MATCH_HUB_KEYWORD_SQL, ["alert_id", "keyword_hub"]),
    "extract_alert_fields": (
        jobs.EXTRACT_ALERT_FIELDS_SQL,
        ["alert_id", "disruption_type", "affected_hub", "hub_source"],
    ),
    "reply_parse_outcomes": (jobs.REPLY_PARSE_OUTCOMES_SQL, ["alert_id", "outcome", "fenced"]),
    "alerted_hubs": (
        jobs.ALERTED_HUBS_SQL,
        ["hub", "alert_count", "first_raised_at", "last_raised_at"],
    ),
    "alert_source_quality": (
        jobs.ALERT_SOURCE_QUALITY_SQL,
        ["source", "alerts", "parsed_ok", "no_reply", "not_object", "fenced", "hub_from_model",
         "hub_from_keyword", "hub_unknown"],
    ),
    "model_keyword_agreement": (
        jobs.MODEL_KEYWORD_AGREEMENT_SQL,
        ["alert_id", "model_hub", "keyword_hub", "agree"],
    ),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_alert_report_matches_sql(spark, name, scale):
    sql, columns = CASES[name]
    folder = tables_dir(scale)
    assert_same_rows(getattr(jobs, name)(spark, folder), duck(folder), sql, columns)


def test_reply_edge_cases(spark):
    # Made-up alerts and replies covering each parse outcome.
    rows = [
        (1, "Strike at Singapore", '{"disruption_type": "Strike", "affected_hub": "Singapore"}'),
        (2, "Strike at Singapore", '```json\n{"disruption_type": " Strike ", "affected_hub": " Busan  "}\n```'),
        (3, "Flood at Tokyo", '{"disruption_type": "Flood"}'),
        (4, "Flood at Tokyo", '{"disruption_type": "Flood", "affected_hub": null}'),
        (5, "tokyo and singapore", '{"disruption_type": 7, "affected_hub": "Hamburg"}'),
        (6, "Delay at Mumbai", "Nothing to report."),
        (7, "Delay at Rotterdam", None),
        (8, "Delay at Busan", '```JSON\n{"disruption_type": "Delay", "affected_hub": "Busan"}\n```'),
        (9, "Strike at Hamburg", '{"affected_hub": "Hamburg"}'),
        (10, "Strike at Hamburg", '["Strike", "Hamburg"]'),
        (11, "Strike at Busan", '{"disruption_type": "Strike", "affected_hub": "Tokyo"} Hope this helps!'),
        (12, "Strike at Busan", '{"disruption_type": "Strike", "affected_hub": "Tokyo"}}'),
        (13, "Strike at Busan", '{"disruption_type": "Strike", "affected_hub": "Tokyo"}] x'),
        (14, "Strike at Busan", '{"disruption_type": "Strike"}, {"affected_hub": "Tokyo"}'),
    ]
    alerts = spark.createDataFrame(rows, "alert_id long, disruption_alert string, model_reply string")
    got = {r.alert_id: (r.disruption_type, r.affected_hub, r.hub_source)
           for r in extract_alert_fields(alerts).collect()}
    assert got == {
        1: ("Strike", "Singapore", "model"),
        2: ("Strike", "Busan", "model"),
        3: ("Flood", "Unknown", "model"),
        4: ("Flood", "Tokyo", "keyword"),
        5: ("Unknown", "Singapore", "keyword"),
        6: ("Unknown", "Unknown", "none"),
        7: ("Unknown", "Rotterdam", "keyword"),
        8: ("Unknown", "Busan", "keyword"),
        9: ("Unknown", "Hamburg", "model"),
        10: ("Unknown", "Hamburg", "keyword"),
        11: ("Unknown", "Busan", "keyword"),
        12: ("Unknown", "Busan", "keyword"),
        13: ("Unknown", "Busan", "keyword"),
        14: ("Unknown", "Busan", "keyword"),
    }
    outcomes = {r.alert_id: (r.outcome, r.fenced) for r in reply_parse_outcomes(alerts).collect()}
    assert outcomes == {
        1: ("ok", False), 2: ("ok", True), 3: ("missing_hub", False), 4: ("bad_hub", False),
        5: ("bad_type", False), 6: ("not_object", False), 7: ("no_reply", False),
        8: ("not_object", True), 9: ("missing_type", False), 10: ("not_object", False),
        11: ("not_object", False), 12: ("not_object", False), 13: ("not_object", False), 14: ("not_object", False),
    }

"""Reading disruption alerts: hub keyword scan, reply parsing and alerted hubs.

Replies are parsed JVM-side with ``try_parse_json`` into a variant, and each key is
typed with ``schema_of_variant``: a missing key reads as SQL null, a JSON null as
``VOID`` and text as ``STRING``.  No Python runs per row, and each reply is parsed once.  The variant parser differs
from a strict JSON parser in two corner cases: it accepts text after a complete value
and rejects an object that repeats a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.functions.reuse import once
from seaward.functions.text import clean_reply, keyword_hub, strip_ws
from seaward.operators.dedup import distinct_alerts


def _key_kind(value: Column, is_object: Column) -> Column:
    """'fail' (reply unusable), 'missing', 'str' or 'bad' (null or not text)."""
    return (
        F.when(~is_object, F.lit("fail"))
        .when(value.isNull(), F.lit("missing"))
        .when(F.schema_of_variant(value) == F.lit("STRING"), F.lit("str"))
        .otherwise(F.lit("bad"))
    )


def _only_value(text: Column) -> Column:
    """The JSON value that makes up the whole text; null if anything else stands there.

    The parser stops after the first value, so text behind it would pass.  Inside brackets
    and inside braces it breaks one of the two at least, whatever it is."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"r":'), text, F.lit("}")))
    return once(
        listed,
        lambda values: F.when(
            named.isNotNull() & F.variant_get(values, "$[1]", "variant").isNull(),
            F.variant_get(values, "$[0]", "variant"),
        ),
    )


def reply_state(reply: Column) -> Column:
    """How a reply parses, as one struct: ``type_kind`` and ``hub_kind`` (see ``_key_kind``)
    and the texts ``type_value`` and ``hub_value``."""

    def keys(parsed: Column) -> Column:
        is_object = F.coalesce(F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT<")), F.lit(False))
        return F.struct(
            is_object.alias("is_object"),
            F.variant_get(parsed, "$.disruption_type", "variant").alias("type"),
            F.variant_get(parsed, "$.affected_hub", "variant").alias("hub"),
        )

    def state(key: Column) -> Column:
        return F.struct(
            _key_kind(key["type"], key["is_object"]).alias("type_kind"),
            F.try_variant_get(key["type"], "$", "string").alias("type_value"),
            _key_kind(key["hub"], key["is_object"]).alias("hub_kind"),
            F.try_variant_get(key["hub"], "$", "string").alias("hub_value"),
        )

    return once(clean_reply(reply), lambda text: once(_only_value(text), lambda parsed: once(keys(parsed), state)))


def with_alert_fields(
    alerts: DataFrame, hubs: Sequence[str] = S.HUB_KEYWORDS, reply_col: str = "model_reply"
) -> DataFrame:
    """Add disruption_type, affected_hub, hub_source and keyword_hub to each alert.

    The type is read first: a missing type is 'Unknown'; a null or non-text type makes
    the type 'Unknown' and sends the hub to the keyword scan.  Then the hub: missing is
    'Unknown' with no scan, text is used stripped, null or non-text goes to the scan.
    An absent, unparsable or non-object reply gives 'Unknown' and the scan.
    """

    def fields(read: Column) -> Column:
        state, keyword = read["state"], read["keyword"]
        type_kind, hub_kind = state["type_kind"], state["hub_kind"]
        from_model = type_kind.isin("missing", "str") & hub_kind.isin("missing", "str")
        unknown = F.lit("Unknown")
        model_hub = F.when(hub_kind == "str", strip_ws(state["hub_value"])).otherwise(unknown)
        return F.struct(
            F.when(type_kind == "str", strip_ws(state["type_value"])).otherwise(unknown).alias("disruption_type"),
            F.when(from_model, model_hub).otherwise(keyword).alias("affected_hub"),
            F.when(from_model, F.lit("model"))
            .when(keyword != unknown, F.lit("keyword"))
            .otherwise(F.lit("none"))
            .alias("hub_source"),
            keyword.alias("keyword_hub"),
        )

    scan = keyword_hub(F.col("disruption_alert"), hubs)
    read = F.struct(reply_state(F.col(reply_col)).alias("state"), scan.alias("keyword"))
    found = alerts.withColumn("_fields", once(read, fields))
    names = ["keyword_hub", "disruption_type", "affected_hub", "hub_source"]
    return found.withColumns({name: F.col(f"_fields.{name}") for name in names}).drop("_fields")


def match_hub_keyword(alerts: DataFrame, hubs: Sequence[str] = S.HUB_KEYWORDS) -> DataFrame:
    """Per distinct alert, the first listed hub named anywhere in its text."""
    return distinct_alerts(alerts.select("alert_id", "disruption_alert")).select(
        "alert_id", keyword_hub(F.col("disruption_alert"), hubs).alias("keyword_hub")
    )


def extract_alert_fields(alerts: DataFrame, hubs: Sequence[str] = S.HUB_KEYWORDS) -> DataFrame:
    """Per distinct alert: disruption_type, affected_hub and where the hub came from."""
    rows = distinct_alerts(alerts.select("alert_id", "disruption_alert", "model_reply"))
    return with_alert_fields(rows, hubs).select(
        "alert_id", "disruption_type", "affected_hub", "hub_source"
    )


def reply_parse_outcomes(alerts: DataFrame) -> DataFrame:
    """How each distinct alert's stored reply parses, and whether it was code-fenced."""
    rows = distinct_alerts(alerts.select("alert_id", "model_reply")).withColumn("_state", reply_state(F.col("model_reply")))
    t, h = F.col("_state.type_kind"), F.col("_state.hub_kind")
    outcome = (
        F.when(F.col("model_reply").isNull(), F.lit("no_reply"))
        .when(t == "fail", F.lit("not_object"))
        .when(t == "bad", F.lit("bad_type"))
        .when(t == "missing", F.lit("missing_type"))
        .when(h == "bad", F.lit("bad_hub"))
        .when(h == "missing", F.lit("missing_hub"))
        .otherwise(F.lit("ok"))
    )
    fenced = F.coalesce(F.startswith(strip_ws(F.col("model_reply")), F.lit("```")), F.lit(False))
    return rows.select("alert_id", outcome.alias("outcome"), fenced.alias("fenced"))


def alerted_hubs(alerts: DataFrame, hubs: Sequence[str] = S.HUB_KEYWORDS) -> DataFrame:
    """Distinct hubs named by classified alerts (not 'Unknown'), with alert counts and
    the first and last time each was raised."""
    rows = distinct_alerts(
        alerts.select("alert_id", "raised_at", "disruption_alert", "model_reply")
    )
    classified = with_alert_fields(rows, hubs).filter(F.col("affected_hub") != F.lit("Unknown"))
    return classified.groupBy(F.col("affected_hub").alias("hub")).agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.min("raised_at").alias("first_raised_at"),
        F.max("raised_at").alias("last_raised_at"),
    )


def model_keyword_agreement(alerts: DataFrame, hubs: Sequence[str] = S.HUB_KEYWORDS) -> DataFrame:
    """Per distinct alert, the model's hub (when it came from the reply) beside the
    keyword scan's, and whether they agree exactly."""
    rows = distinct_alerts(alerts.select("alert_id", "disruption_alert", "model_reply"))
    fields = with_alert_fields(rows, hubs)
    model_hub = F.when(F.col("hub_source") == "model", F.col("affected_hub"))
    return fields.select(
        "alert_id",
        model_hub.alias("model_hub"),
        "keyword_hub",
        (model_hub == F.col("keyword_hub")).alias("agree"),
    )


def alert_source_quality(alerts: DataFrame, hubs: Sequence[str] = S.HUB_KEYWORDS) -> DataFrame:
    """Per alert source (null its own group): distinct alerts, how their stored replies
    parsed and where their hub came from, to see which feeds the extraction struggles
    with."""
    rows = distinct_alerts(alerts.select("alert_id", "source", "disruption_alert", "model_reply"))
    outcomes = reply_parse_outcomes(rows.select("alert_id", "model_reply"))
    fields = with_alert_fields(rows, hubs).select("alert_id", "source", "affected_hub", "hub_source")
    joined = fields.join(outcomes, "alert_id")
    return joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("outcome") == "ok").alias("parsed_ok"),
        F.count_if(F.col("outcome") == "no_reply").alias("no_reply"),
        F.count_if(F.col("outcome") == "not_object").alias("not_object"),
        F.count_if(F.col("fenced")).alias("fenced"),
        F.count_if(F.col("hub_source") == "model").alias("hub_from_model"),
        F.count_if(F.col("hub_source") == "keyword").alias("hub_from_keyword"),
        F.count_if(F.col("affected_hub") == "Unknown").alias("hub_unknown"),
    )

"""Triage with live calls to user-supplied models instead of stored replies.

Models are ``(name, callable)`` pairs tried in order; a callable takes a prompt and
returns the reply text and may raise to hand over to the next model.  Each job sends
every distinct prompt once (see ``models.call_models``), stores the replies under the
target folder, and reads them back before using them, so a re-run task never calls a
model twice for the same stored result.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.functions.text import strip_ws
from seaward.operators import context as ctx
from seaward.operators.alerts import with_alert_fields
from seaward.operators.dedup import distinct_alerts
from seaward.operators.models import Model, call_models, timed_plan_calls
from seaward.operators.planning import apply_guardrail, cost_impact, draft_plans, guardrail_passed, prompt_for
from seaward.operators.triage import TRIAGE_COLUMNS, attach_hub_routes
from seaward.sources.sinks import write_parquet
from seaward.sources.tables import read_alerts, read_shipments
from seaward.sources.workspace import run_dir


def _staged(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` and read it back, so the prompts, the calls and the joins that follow
    all read one stored copy instead of recomputing it."""
    write_parquet(df, path)
    return spark.read.parquet(path)


def _stored_replies(
    spark: SparkSession, prompts: DataFrame, models: Sequence[Model], path: str
) -> DataFrame:
    """Call the models for each distinct prompt, store the replies, join them back."""
    write_parquet(call_models(prompts, "prompt", models), path)
    replies = spark.read.parquet(path)
    return prompts.join(replies, "prompt", "left")


def alert_extraction(
    spark: SparkSession, tables_dir: str, models: Sequence[Model], target_dir: str | None = None
) -> DataFrame:
    """Per distinct alert: the extraction prompt and the first model reply to it."""
    target = target_dir or run_dir(spark, "live-extraction")
    alerts = distinct_alerts(read_alerts(spark, tables_dir).select("alert_id", "disruption_alert"))
    prompts = alerts.select("alert_id", prompt_for("extraction").alias("prompt"))
    return _stored_replies(spark, prompts, models, os.path.join(target, "replies")).select(
        "alert_id", "prompt", "reply", "model_name", "error"
    )


def alert_categorization(
    spark: SparkSession, tables_dir: str, models: Sequence[Model], target_dir: str | None = None
) -> DataFrame:
    """Per distinct alert: the one-word category the models return, whitespace-trimmed."""
    target = target_dir or run_dir(spark, "live-category")
    alerts = distinct_alerts(read_alerts(spark, tables_dir).select("alert_id", "disruption_alert"))
    prompts = alerts.select("alert_id", prompt_for("category").alias("prompt"))
    answered = _stored_replies(spark, prompts, models, os.path.join(target, "replies"))
    return answered.select(
        "alert_id", strip_ws(F.col("reply")).alias("category"), "model_name", "error"
    )


def _plan_replies(
    spark: SparkSession,
    limited: DataFrame,
    primary: Sequence[Model],
    fallback: Sequence[Model],
    path: str,
) -> DataFrame:
    """Live plan replies as ``primary_reply`` / ``fallback_reply`` per alert.

    Full-context alerts with routes get the grounded prompt and try the primary models,
    then the fallback ones; degraded alerts with routes get the partial prompt and only
    the fallback models, as the stored-reply triage does.  Alerts without routes are
    not sent at all."""
    prompt = F.when(F.col("full_context"), prompt_for("grounded")).otherwise(prompt_for("partial"))
    asked = limited.filter(F.col("route_count") > 0).select(
        "alert_id", "full_context", prompt.alias("prompt")
    )
    full = _stored_replies(
        spark,
        asked.filter(F.col("full_context")).select("alert_id", "prompt"),
        list(primary) + list(fallback),
        os.path.join(path, "full"),
    )
    partial = _stored_replies(
        spark,
        asked.filter(~F.col("full_context")).select("alert_id", "prompt"),
        list(fallback),
        os.path.join(path, "partial"),
    )
    primary_names = [name for name, _ in primary]
    return full.select(
        "alert_id",
        F.when(F.col("model_name").isin(*primary_names), F.col("reply")).alias("primary_reply"),
        F.when(~F.col("model_name").isin(*primary_names), F.col("reply")).alias("fallback_reply"),
    ).unionByName(
        partial.select("alert_id", F.lit(None).cast("string").alias("primary_reply"),
                       F.col("reply").alias("fallback_reply"))
    )


def plan_drafting(
    spark: SparkSession,
    tables_dir: str,
    primary: Sequence[Model],
    fallback: Sequence[Model],
    target_dir: str | None = None,
) -> DataFrame:
    """Per distinct alert with stored classification: the live plan and its source."""
    target = target_dir or run_dir(spark, "live-plans")
    classified = with_alert_fields(distinct_alerts(read_alerts(spark, tables_dir)))
    limited = _staged(
        spark,
        ctx.limit_context(attach_hub_routes(classified, read_shipments(spark, tables_dir))),
        os.path.join(target, "context"),
    )
    replies = _plan_replies(spark, limited, primary, fallback, os.path.join(target, "replies"))
    return draft_plans(limited, replies).select(
        "alert_id", "full_context", "route_count", "routing_plan", "plan_source"
    )


def triage_with_models(
    spark: SparkSession,
    tables_dir: str,
    extraction: Sequence[Model],
    primary: Sequence[Model],
    fallback: Sequence[Model],
    target_dir: str | None = None,
    hubs: Sequence[str] = S.HUB_KEYWORDS,
) -> DataFrame:
    """The whole grounded triage with live extraction and plan calls.  The live
    extraction reply takes the place of the stored one; the rest follows the
    stored-reply triage rules."""
    target = target_dir or run_dir(spark, "live-triage")
    alerts = distinct_alerts(read_alerts(spark, tables_dir)).drop("model_reply")
    prompts = _staged(
        spark,
        alerts.select("alert_id", prompt_for("extraction").alias("prompt")),
        os.path.join(target, "extraction_prompts"),
    )
    extracted = _stored_replies(spark, prompts, extraction, os.path.join(target, "extraction"))
    with_reply = alerts.join(
        extracted.select("alert_id", F.col("reply").alias("model_reply")), "alert_id", "left"
    )
    classified = with_alert_fields(with_reply, hubs)
    limited = _staged(
        spark,
        ctx.limit_context(attach_hub_routes(classified, read_shipments(spark, tables_dir))),
        os.path.join(target, "context"),
    )
    replies = _plan_replies(spark, limited, primary, fallback, os.path.join(target, "plans"))
    gated = apply_guardrail(draft_plans(limited, replies))
    result_path = os.path.join(target, "triaged")
    write_parquet(gated.withColumn("routes_json", ctx.routes_json(F.col("routes"))).select(*TRIAGE_COLUMNS), result_path)
    return spark.read.parquet(result_path)


RECORDED_COLUMNS = [
    "run_id",
    "alert_id",
    "full_context",
    "started_at",
    "db_latency",
    "inference_time",
    "throughput",
    "route_count",
    "cost_impact",
    "routing_plan",
    "plan_source",
    "guardrail_passed",
]


def record_triage_runs(
    spark: SparkSession,
    tables_dir: str,
    models: Mapping[str, Callable[[str], str]],
    target_dir: str | None = None,
    tasks: int = 8,
) -> DataFrame:
    """Triage every alert in both modes with live planning models, and measure each run.

    ``models`` maps ``primary-llm`` and ``fallback-llm`` to callables.  Full context tries
    both in this order, degraded context only the fallback; without routes none is called.
    One job fetches the routes of all alerts, so its duration is the fetch time of each run;
    planning time is measured around the run's own calls.  Stored under ``target_dir`` (a
    fresh folder by default): ``triage_runs`` and ``model_replies``, in the form of the tables
    of these names, and ``recorded``, which is returned.
    """
    target = target_dir or run_dir(spark, "recorded-runs")
    path = lambda name: os.path.join(target, name)
    shipments = read_shipments(spark, tables_dir)
    n_rows = shipments.count()
    start = time.perf_counter()
    alerts = distinct_alerts(read_alerts(spark, tables_dir)).drop("full_context")
    attached = attach_hub_routes(with_alert_fields(alerts), shipments)
    both = attached.withColumn("full_context", F.explode(F.array(F.lit(False), F.lit(True))))
    limited = _staged(spark, ctx.limit_context(both), path("context"))
    fetched = time.perf_counter() - start

    def prompt(mode: bool, kind: str):
        asked = (F.col("full_context") == F.lit(mode)) & (F.col("route_count") > 0)
        return F.max(F.when(asked, prompt_for(kind)))

    prompts = limited.groupBy("alert_id").agg(
        prompt(False, "partial").alias("degraded_prompt"), prompt(True, "grounded").alias("full_prompt")
    )
    order = [(name, models[name]) for name in (S.PRIMARY_MODEL, S.FALLBACK_MODEL)]
    calls = _staged(spark, timed_plan_calls(prompts, order, order[1:], tasks), path("calls"))

    tries = calls.select("alert_id", F.explode("tries").alias("t")).select("alert_id", "t.*")
    write_parquet(
        tries.select(
            # An alert has three tries at most.
            (F.col("alert_id") * 4 + F.col("attempt")).alias("reply_id"), "alert_id", F.lit("plan").alias("step"),
            "model_name", "attempt", "reply", "error", "latency_ms",
        ),
        path("model_replies"),
    )
    reply_of = lambda name: F.when(F.col("model_name") == F.lit(name), F.col("reply"))
    replies = calls.select(
        "alert_id", "full_context", "started_at", F.round("seconds", 2).alias("inference_time"),
        reply_of(S.PRIMARY_MODEL).alias("primary_reply"), reply_of(S.FALLBACK_MODEL).alias("fallback_reply"),
    )
    drafted = draft_plans(limited, replies, on=["alert_id", "full_context"])
    measured = drafted.withColumns(
        {
            "run_id": F.col("alert_id") * 2 + F.col("full_context").cast("long"),
            "db_latency": F.lit(round(fetched, 2)),
            "throughput": F.lit(int(n_rows / fetched)).cast("long"),
            "accuracy": F.lit(None).cast("double"),
            "guardrail_passed": guardrail_passed(),
        }
    )
    recorded = _staged(spark, cost_impact(measured).select(*RECORDED_COLUMNS, "accuracy"), path("recorded"))
    write_parquet(recorded.select(*S.RUN_COLUMNS), path("triage_runs"))
    return recorded.select(*RECORDED_COLUMNS)

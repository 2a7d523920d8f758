"""Recorded triage runs and logged model calls: retries, mode comparison and costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaward import schema as S
from seaward.functions.numeric import cents, ratio_half_up_1, round_half_up_1
from seaward.operators.dedup import distinct_replies
from seaward.operators.planning import cost_impact


def latest_triage_runs(runs: DataFrame) -> DataFrame:
    """Per (alert_id, full_context), the run with the latest started_at, then the larger
    run_id.  A max over a struct keeps this a partial aggregate before the shuffle, so a
    pair retried many times never gathers its runs in one place."""
    others = [c for c in S.RUN_COLUMNS if c not in ("alert_id", "full_context")]
    rest = [c for c in others if c not in ("started_at", "run_id")]
    latest = runs.groupBy("alert_id", "full_context").agg(
        F.max(F.struct("started_at", "run_id", *rest)).alias("_r")
    )
    return latest.select("alert_id", "full_context", *[F.col(f"_r.{c}").alias(c) for c in others])


def compare_runs(latest: DataFrame) -> DataFrame:
    """Each alert's degraded (d) and full (f) runs side by side.  The speedup and the
    accuracy gain are rounded half up to 1 decimal exactly: latencies as whole
    hundredths of a second, accuracies as decimals."""
    costed = cost_impact(latest)
    fields = ["db_latency", "throughput", "accuracy", "cost_impact"]
    paired = costed.groupBy("alert_id").agg(
        *[F.max(F.when(~F.col("full_context"), F.struct(*fields))).alias("d")],
        *[F.max(F.when(F.col("full_context"), F.struct(*fields))).alias("f")],
    ).filter(F.col("d").isNotNull() & F.col("f").isNotNull())
    d, f = F.col("d"), F.col("f")
    d_cents, f_cents = cents(d["db_latency"]), cents(f["db_latency"])
    speedup = F.when(f_cents == 0, F.lit(0.0)).otherwise(ratio_half_up_1(d_cents, f_cents))
    return paired.select(
        "alert_id",
        (d["db_latency"] - f["db_latency"]).alias("latency_saved"),
        speedup.alias("speedup"),
        (f["throughput"] - d["throughput"]).alias("throughput_gain"),
        round_half_up_1(f["accuracy"] - d["accuracy"]).alias("accuracy_gain"),
        (d["cost_impact"] - f["cost_impact"]).alias("cost_saved"),
    )


def mode_comparison_summary(compared: DataFrame) -> DataFrame:
    """One row of totals and means over compared alerts (zero alerts: 0, 0 and nulls)."""
    return compared.agg(
        F.count(F.lit(1)).alias("alerts"),
        F.avg("latency_saved").alias("mean_latency_saved"),
        F.avg("speedup").alias("mean_speedup"),
        F.avg("throughput_gain").cast("double").alias("mean_throughput_gain"),
        F.avg("accuracy_gain").alias("mean_accuracy_gain"),
        F.coalesce(F.sum("cost_saved"), F.lit(0)).cast("long").alias("total_cost_saved"),
    )


def model_reply_stats(replies: DataFrame) -> DataFrame:
    """Per (step, model_name): calls, failures, success rate and latency."""
    calls = distinct_replies(
        replies.select("reply_id", "step", "model_name", "reply", "error", "latency_ms")
    )
    failed = F.col("error").isNotNull() | F.col("reply").isNull()
    stats = calls.groupBy("step", "model_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(failed).alias("failures"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )
    return stats.select(
        "step",
        "model_name",
        "calls",
        "failures",
        ((F.col("calls") - F.col("failures")) / F.col("calls")).cast("double").alias("success_rate"),
        "avg_latency_ms",
        "max_latency_ms",
    )


def triage_cost_summary(latest: DataFrame, alert_hubs: DataFrame) -> DataFrame:
    """Cost of the latest runs per (affected_hub, tier); runs of unknown alerts get a
    null hub.  ``alert_hubs`` has one row per alert_id with affected_hub."""
    costed = cost_impact(latest).join(alert_hubs.select("alert_id", "affected_hub"), "alert_id", "left")
    return costed.groupBy("affected_hub", "tier").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("cost_impact").alias("costed_runs"),
        F.coalesce(F.sum("cost_impact"), F.lit(0)).cast("long").alias("total_cost"),
        F.max("cost_impact").alias("max_cost"),
    )


def guardrail_summary(triaged: DataFrame) -> DataFrame:
    """Per (affected_hub, full_context): alerts, passes, halts, model plans, mean routes."""
    model_sources = [S.PRIMARY_MODEL, S.FALLBACK_MODEL]
    return triaged.groupBy("affected_hub", "full_context").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("guardrail_passed")).alias("passed"),
        F.count_if(F.col("plan_source").isin("halt_all", "halt_partial")).alias("halted"),
        F.count_if(F.col("plan_source").isin(*model_sources)).alias("model_plans"),
        F.avg("route_count").alias("mean_route_count"),
    )


def triage_response_lag(latest: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per (affected_hub, full_context): how long after an alert was raised its latest
    run started, in whole seconds (rounded down).  ``alerts`` has one row per alert_id
    with raised_at and affected_hub; runs of unknown alerts are left out."""
    joined = latest.select("alert_id", "full_context", "started_at").join(
        alerts.select("alert_id", "affected_hub", "raised_at"), "alert_id"
    )
    lag_s = F.floor(
        F.timestamp_diff("MICROSECOND", F.col("raised_at"), F.col("started_at")) / F.lit(1_000_000)
    ).cast("long")
    return joined.withColumn("_lag_s", lag_s).groupBy("affected_hub", "full_context").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("_lag_s").alias("mean_lag_s"),
        F.max("_lag_s").alias("max_lag_s"),
        F.count_if(F.col("_lag_s") < 0).alias("started_before_raised"),
    )
